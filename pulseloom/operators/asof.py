"""As-of joins: match each probe row to a candidate with the same join key and a nearby timestamp.

Probes and candidates are unioned into one time series, so the join costs a sort instead of
generating every probe-candidate pair.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.series import SPAN_MS, with_series_columns

# SQL template per direction that selects one of a probe's two neighbours; ``{on}`` is the timestamp column.
DIRECTIONS = {
    "backward": "IF(after IS NULL, NULL, coalesce(before, after))",
    "forward": "after",
    "nearest": "IF({on} - before.{on} <= after.{on} - {on}, before, after)",
    "current": "IF(after.{on} = {on}, after, before)",
}


def with_neighbour_candidates(
    probes: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    on: str = "time_stamp",
    span_ms: int = SPAN_MS,
    *,
    previous: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each probe's neighbouring candidates as struct columns, null where no neighbour exists.

    ``before`` is the latest candidate strictly before the probe, and ``after`` is the earliest at or
    after it. Candidates must be unique on ``join_keys`` and ``on``. ``previous`` and ``running`` are
    passed to ``with_series_columns`` to compute extra columns in the same pass; in those expressions,
    probe-only columns are null on candidate rows.
    """
    struct_columns = [name for name in candidates.columns if name not in join_keys]
    candidate_rows = candidates.select(
        *join_keys, on, F.struct(*struct_columns).alias("_offer")
    )
    combined = probes.unionByName(candidate_rows, allowMissingColumns=True)
    candidate = F.col("_offer")
    series = with_series_columns(
        combined.withColumn("_is_offer", candidate.isNotNull()),
        join_keys,
        [on, "_is_offer"],
        previous={"before": candidate, **(previous or {})},
        following={"after": candidate},
        running=running,
        span_ms=span_ms,
    )
    return series.filter("NOT _is_offer").drop("_offer", "_is_offer")


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    direction: str,
    on: str = "time_stamp",
    span_ms: int = SPAN_MS,
) -> DataFrame:
    """Add the matching candidate's columns to every probe, with its timestamp as ``matched_<on>``.

    * ``backward``: the latest candidate strictly before the probe, falling back to the first candidate.
    * ``forward``: the earliest candidate at or after the probe.
    * ``nearest``: the closer of the two, preferring the earlier one on ties.
    * ``current``: the latest candidate at or before the probe (a point-in-time lookup).

    In the first three directions, a probe after the last candidate is left unmatched: the sensor is
    lagging, so a better match may still arrive.
    """
    if direction not in DIRECTIONS:
        raise ValueError(
            f"unknown direction {direction!r}; use one of {', '.join(DIRECTIONS)}"
        )
    value_columns = [
        name for name in candidates.columns if name not in (*join_keys, on)
    ]
    return (
        with_neighbour_candidates(probes, candidates, join_keys, on, span_ms)
        .withColumn("_match", F.expr(DIRECTIONS[direction].format(on=on)))
        .selectExpr(
            *probes.columns,
            f"_match.{on} AS matched_{on}",
            *[f"_match.{name} AS {name}" for name in value_columns],
        )
    )
