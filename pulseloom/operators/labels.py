"""Ground-truth activity labels reported by users in guided sessions.

Labelled intervals overlap, and some stay open for days. A range join from timestamps to all covering
intervals would grow quadratically with a user's activity, so the intervals are first flattened
into a timeline, which is then looked up with an as-of join.

To flatten them, each interval is split into aligned blocks of 2**level ms, at most two per level. A
timestamp falls in exactly one block per level, so finding its intervals is an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.activities import ACTIVITIES, activity_code, activity_name
from pulseloom.operators.asof import asof_join
from pulseloom.operators.joins import shuffle_join

# Blocks at this level (about nine minutes) and above are resolved once for all timestamps they contain.
_COARSE_LEVEL = 19
_TOP_LEVEL = 62

_BLOCK_KEY = ["block", "level", "user_id"]


def build_label_timeline(labels: DataFrame) -> DataFrame:
    """Return one row per user and ``time_stamp`` at which an interval starts or ends.

    ``true_activity`` is effective from that timestamp and comes from the most recently entered
    covering interval, or is null if there is none. Intervals are ignored unless they have an exact
    class name and start before they end.
    """
    intervals = (
        labels.withColumns(
            {
                "start_ms": F.expr("IF(start_ms < 0, 0, start_ms)"),
                "code": activity_code("activity"),
            }
        )
        .filter("user_id IS NOT NULL AND start_ms < end_ms")
        .filter(F.col("activity").isin(*ACTIVITIES))
    )
    blocks = _split_into_blocks(intervals)
    boundaries = intervals.selectExpr(
        "user_id", "explode(array(start_ms, end_ms)) AS time_stamp"
    )

    coarse_block = f"shiftright(time_stamp, {_COARSE_LEVEL})"
    coarse_starts = boundaries.withColumn(
        "time_stamp", F.expr(f"shiftleft({coarse_block}, {_COARSE_LEVEL})")
    )
    coarse_labels = _find_latest_covering_label(
        coarse_starts, blocks, _COARSE_LEVEL, _TOP_LEVEL
    ).selectExpr(
        "user_id",
        f"{_COARSE_LEVEL} AS level",
        f"{coarse_block} AS block",
        "label_id",
        "code",
    )
    resolved_blocks = blocks.filter(f"level < {_COARSE_LEVEL}").unionByName(
        coarse_labels
    )
    timeline = _find_latest_covering_label(
        boundaries, resolved_blocks, 0, _COARSE_LEVEL
    )
    return timeline.select(
        "user_id", "time_stamp", activity_name("code").alias("true_activity")
    )


def with_labels(
    df: DataFrame, labels: DataFrame, time_column: str = "time_stamp"
) -> DataFrame:
    """Add ``true_activity``: the user's label as of ``time_column``, or null if there is none."""
    timeline = build_label_timeline(labels).withColumnRenamed("time_stamp", time_column)
    return asof_join(df, timeline, ["user_id"], "current", on=time_column).drop(
        f"matched_{time_column}"
    )


def _split_into_blocks(intervals: DataFrame) -> DataFrame:
    """Split each interval into maximal aligned blocks and keep the latest label per block."""
    unpaired_blocks = (
        "array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))"
    )
    blocks = (
        intervals.selectExpr(
            "*", "explode(sequence(0, length(bin(end_ms - start_ms)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "shiftright(start_ms - 1, level) + 1 AS low",
            "shiftright(end_ms, level) AS high",
        )
        .selectExpr("*", f"explode({unpaired_blocks}) AS block")
        .filter("low < high AND block IS NOT NULL")
    )
    return _get_latest_label(blocks, _BLOCK_KEY)


def _find_latest_covering_label(
    timestamps: DataFrame, blocks: DataFrame, min_level: int, max_level: int
) -> DataFrame:
    """Return the latest label for each distinct timestamp among its covering blocks in the level range."""
    probes = (
        timestamps.distinct()
        .selectExpr("*", f"explode(sequence({min_level}, {max_level})) AS level")
        .selectExpr("*", "shiftright(time_stamp, level) AS block")
    )
    return _get_latest_label(
        shuffle_join(probes, blocks, _BLOCK_KEY, "left"), ["user_id", "time_stamp"]
    )


def _get_latest_label(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        F.max("label_id").alias("label_id"), F.max_by("code", "label_id").alias("code")
    )
