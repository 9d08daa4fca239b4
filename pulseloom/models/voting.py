"""Weighted voting over aligned predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.functions.activities import ACTIVITIES, activity_name
from pulseloom.operators.lookup import UserLookup

# Weight of a single vote, indexed by class code. Weights are per class, not per sensor.
DEFAULT_WEIGHTS = (3, 3, 0, 0)
EQUAL_WEIGHTS = (1, 1, 1, 1)

_SCORE_COLUMNS = ("score_sitting", "score_walking", "score_up", "score_down")


def select_top_class(score_cols: Sequence[str]) -> dict[str, Column]:
    """Given one score column per class, return ``class_code``, ``activity`` and ``n_tied``.

    Ties are broken by lowest class code; ``n_tied`` counts the classes that share the top score.
    """
    max_score = f"greatest({', '.join(score_cols)})"
    cases = " ".join(
        f"WHEN {score} THEN {code}" for code, score in enumerate(score_cols)
    )
    top_class = F.expr(f"CASE {max_score} {cases} END")
    num_tied = F.expr(" + ".join(f"int({score} = {max_score})" for score in score_cols))
    return {
        "class_code": top_class,
        "activity": activity_name(top_class),
        "n_tied": num_tied,
    }


def vote_per_anchor(
    predictions: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``activity`` and ``n_tied`` to each prediction from a weighted vote per user and anchor."""
    window = Window.partitionBy("user_id", "anchor_ms")
    scores = {
        name: count.over(window) * weight
        for name, count, weight in zip(
            _SCORE_COLUMNS, _vote_counts(), weights, strict=True
        )
    }
    return (
        predictions.withColumns(scores)
        .withColumns(select_top_class(_SCORE_COLUMNS))
        .drop("class_code", *_SCORE_COLUMNS)
    )


def vote_totals(
    predictions: DataFrame,
    keys: Sequence[str],
    weightings: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Compute class scores and the top class per key, for each named ``weighting``."""
    totals = predictions.groupBy(*keys).agg(
        F.count("*").alias("picks"), F.array(*_vote_counts()).alias("tally")
    )
    class_counts = F.col("tally")
    score_structs = [
        F.struct(
            F.lit(weighting).alias("weighting"),
            "picks",
            *[
                (class_counts[code] * weights[code]).alias(name)
                for code, name in enumerate(_SCORE_COLUMNS)
            ],
        )
        for weighting, weights in weightings.items()
    ]
    scored = totals.select(*keys, F.inline(F.array(*score_structs)))
    return scored.withColumns(select_top_class(_SCORE_COLUMNS)).drop("class_code")


def vote_per_user(
    predictions: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``activity`` and ``n_tied`` to each prediction from a weighted vote per user."""
    materialized = materialize(predictions)
    user_votes = vote_totals(materialized, ["user_id"], {"given": weights})
    return UserLookup(user_votes.select("user_id", "activity", "n_tied")).attach(
        materialized
    )


def _vote_counts() -> list[Column]:
    return [
        F.expr(f"count_if(result_code = {code})") for code in range(len(ACTIVITIES))
    ]
