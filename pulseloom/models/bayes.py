"""Scoring with one multinomial naive Bayes model per user.

The features are the one-hot encoded predictions of the three main classifiers: feature
``4 * slot + index`` is set if that slot's classifier predicted the class with that alphabetical index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.activities import ALPHABETICAL_ACTIVITIES, alphabetical_index
from pulseloom.functions.values import is_finite
from pulseloom.operators.joins import BROADCAST_LIMIT_BYTES
from pulseloom.operators.lookup import UserLookup
from pulseloom.operators.predictions import MAIN_SENSORS

CLASS_COUNT = len(ALPHABETICAL_ACTIVITIES)
INDEX_COLUMNS = tuple(f"{sensor}_index" for sensor in MAIN_SENSORS)

# SQL expressions for whether each feature is set, and for the index of each slot's active feature.
FEATURE_PREDICATES = tuple(
    f"{name} = {index}" for name in INDEX_COLUMNS for index in range(CLASS_COUNT)
)
ACTIVE_FEATURE_INDICES = tuple(
    f"{CLASS_COUNT * slot} + {name}" for slot, name in enumerate(INDEX_COLUMNS)
)

# Scores are compared at this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def quantize_score(score: str) -> str:
    """Return SQL that scales a score to a whole number at ``SCORE_DECIMALS`` precision; far cheaper than ``round``."""
    return f"rint(({score}) * 1e{SCORE_DECIMALS})"


def encode_predictions(fused: DataFrame) -> DataFrame:
    """Replace the three predictions with class indexes, and count the missing ones in ``imputed``.

    A missing prediction is imputed with the row's mode, breaking ties by smallest index. With at most
    two predictions left, that is always their minimum. Rows with no predictions keep null indexes.
    """
    indexed = fused.withColumns(
        {sensor: alphabetical_index(sensor) for sensor in MAIN_SENSORS}
    )
    mode = f"least({', '.join(MAIN_SENSORS)})"
    return indexed.selectExpr(
        f"* EXCEPT ({', '.join(MAIN_SENSORS)}, was_empty)",
        *[
            f"coalesce({sensor}, {mode}) AS {name}"
            for sensor, name in zip(MAIN_SENSORS, INDEX_COLUMNS)
        ],
        " + ".join(f"int({sensor} IS NULL)" for sensor in MAIN_SENSORS) + " AS imputed",
    )


def build_feature_rows(fused: DataFrame) -> DataFrame:
    """Encode rows with at least one prediction and add their one-hot ``features``."""
    one_hot = ", ".join(f"int({predicate})" for predicate in FEATURE_PREDICATES)
    non_empty = fused.dropna(how="all", subset=list(MAIN_SENSORS))
    return encode_predictions(non_empty).withColumn(
        "features", F.expr(f"array({one_hot})")
    )


def validate_models(models: DataFrame) -> DataFrame:
    """Add the validity flag ``sound``: the row has a known class, a finite prior and twelve finite weights."""
    return models.withColumn(
        "sound",
        F.col("activity").isin(*ALPHABETICAL_ACTIVITIES)
        & is_finite("log_prior")
        & (F.size("log_theta") == len(FEATURE_PREDICATES))
        & F.forall("log_theta", is_finite),
    )


class BayesScorer:
    """Scores each row with its user's model, ignoring invalid model rows."""

    def __init__(
        self, models: DataFrame, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
    ):
        classes_sql = "sort_array(collect_list(struct(activity, log_prior, log_theta))) AS _classes"
        user_models = (
            validate_models(models)
            .filter("sound")
            .groupBy("user_id")
            .agg(F.expr(classes_sql))
        )
        self._models = UserLookup(user_models, broadcast_limit_bytes)

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add the highest-scoring ``activity`` and its ``log_score``, breaking ties alphabetically.

        Both are null if the row has no sensor predictions or the user has no valid model.
        """
        candidates = []
        for index in range(CLASS_COUNT):
            model = f"get(_classes, {index})"
            terms = [
                f"{model}.log_prior",
                *(f"{model}.log_theta[{i}]" for i in ACTIVE_FEATURE_INDICES),
            ]
            score = " + ".join(terms)
            candidates.append(
                f"struct({quantize_score(score)} AS rounded, {-index} AS precedence, "
                f"{score} AS log_score, {model}.activity AS activity)"
            )
        return (
            self._models.attach(encoded, "left")
            .withColumn("_best", F.expr(f"greatest({', '.join(candidates)})"))
            .selectExpr(
                *encoded.columns,
                "IF(_best.log_score IS NULL, NULL, _best.activity) AS activity",
                "_best.log_score AS log_score",
            )
        )
