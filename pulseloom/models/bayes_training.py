"""Training naive Bayes for all users at once.

A model depends only on counts, so one grouped aggregation trains every user's model, and counts from
different days or folds can simply be added or subtracted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.models.bayes import (
    FEATURE_PREDICATES,
    INDEX_COLUMNS,
    ACTIVE_FEATURE_INDICES,
    quantize_score,
)
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.labels import with_labels

ALPHAS = (0.1, 1.0, 10.0)
FOLDS = 5

# Rows close in time are correlated, so folds are assigned by time block.
FOLD_BLOCK_MS = 20_000


def training_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the feature rows within a labelled session, with the label as ``activity``."""
    labelled = with_labels(
        features.select("user_id", "time_stamp", *INDEX_COLUMNS), labels
    )
    return labelled.filter("true_activity IS NOT NULL").withColumnRenamed(
        "true_activity", "activity"
    )


def count_features(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``training_rows`` and ``feature_counts``, grouped by user, ``keys`` and activity."""
    counts_sql = ", ".join(f"count_if({predicate})" for predicate in FEATURE_PREDICATES)
    return df.groupBy("user_id", *keys, "activity").agg(
        F.count("*").alias("training_rows"),
        F.expr(f"array({counts_sql}) AS feature_counts"),
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_features`` per user and activity."""
    sums_sql = ", ".join(
        f"sum(feature_counts[{i}])" for i in range(len(FEATURE_PREDICATES))
    )
    return counts.groupBy("user_id", "activity").agg(
        F.sum("training_rows").alias("training_rows"),
        F.expr(f"array({sums_sql}) AS feature_counts"),
    )


def with_parameters(counts: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Add ``log_prior`` and ``log_theta``, both smoothed by ``alpha``, to each user's class counts."""
    over_user = "OVER (PARTITION BY user_id)"
    smoothing = f"double({alpha})"
    prior = _log_prior(
        "training_rows",
        f"sum(training_rows) {over_user}",
        f"count(*) {over_user}",
        smoothing,
    )
    return counts.selectExpr(
        "*",
        f"{prior} AS log_prior",
        f"transform(feature_counts, c -> {_log_weight('c', 'training_rows', smoothing)}) AS log_theta",
    )


def fit(df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit models on the output of ``training_rows``, returning one row per user and activity."""
    return with_parameters(count_features(df), alpha).drop("feature_counts")


def cross_validate(
    df: DataFrame,
    alphas: tuple[float, ...] = ALPHAS,
    num_folds: int = FOLDS,
    block_ms: int = FOLD_BLOCK_MS,
) -> DataFrame:
    """Compute k-fold cross-validation accuracy per user and alpha.

    ``best`` flags the alpha with the most correct predictions, breaking ties by smallest alpha. Rows are
    first aggregated into distinct examples, at most 256 per user and fold regardless of data volume.
    """
    fold = F.expr(f"int(pmod(time_stamp div {block_ms}, {num_folds}))").alias("fold")
    examples = df.groupBy("user_id", fold, *INDEX_COLUMNS, "activity").agg(
        F.count("*").alias("n")
    )
    examples = materialize(examples)

    counts_sql = ", ".join(
        f"sum(IF({predicate}, n, 0))" for predicate in FEATURE_PREDICATES
    )
    models = (
        examples.selectExpr(
            "*",
            f"explode(array_remove(sequence(0, {num_folds - 1}), fold)) AS tested_fold",
        )
        .groupBy("user_id", "tested_fold", "activity")
        .agg(F.sum("n").alias("size"), F.expr(f"array({counts_sql}) AS counts"))
        .groupBy("user_id", F.col("tested_fold").alias("fold"))
        .agg(
            F.sum("size").alias("total"),
            F.expr("collect_list(struct(activity, size, counts)) AS classes"),
        )
    )
    terms = [
        _log_prior("c.size", "total", "size(classes)", "alpha"),
        *(
            _log_weight(f"c.counts[{i}]", "c.size", "alpha")
            for i in ACTIVE_FEATURE_INDICES
        ),
    ]
    loss = "-" + quantize_score(" + ".join(terms))
    predicted = f"array_min(transform(classes, c -> struct({loss} AS loss, c.activity AS name))).name"
    rank = "row_number() OVER (PARTITION BY user_id ORDER BY correct DESC, alpha)"
    return (
        shuffle_join(examples, models, ["user_id", "fold"])
        .withColumn("alpha", F.explode(F.lit([float(alpha) for alpha in alphas])))
        .withColumn("predicted", F.expr(predicted))
        .groupBy("user_id", "alpha")
        .agg(
            F.sum("n").alias("tested"),
            F.expr("sum(IF(predicted = activity, n, 0)) AS correct"),
        )
        .selectExpr("*", "correct / tested AS accuracy", f"{rank} = 1 AS best")
    )


def _log_prior(class_rows: str, total_rows: str, num_classes: str, alpha: str) -> str:
    return f"ln(({class_rows} + {alpha}) / ({total_rows} + {num_classes} * {alpha}))"


def _log_weight(count: str, class_rows: str, alpha: str) -> str:
    return f"ln(({count} + {alpha}) / ({len(INDEX_COLUMNS)} * {class_rows} + {len(FEATURE_PREDICATES)} * {alpha}))"
