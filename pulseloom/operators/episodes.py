"""Aggregate per-timestamp activities into episodes and daily durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.functions.times import DAY_MS, time_bucket_start
from pulseloom.operators.series import SPAN_MS, with_series_columns

# A longer gap between consecutive samples means the band was not being worn.
MAX_GAP_MS = 10_000


def build_episodes(
    activities: DataFrame, max_gap_ms: int = MAX_GAP_MS, span_ms: int = SPAN_MS
) -> DataFrame:
    """Sessionize each user's samples into contiguous episodes of one activity, numbered from 1.

    ``next_activity`` is the next episode's activity if it follows without a gap, otherwise null.
    """
    sample = F.struct("time_stamp", "activity")
    series = with_series_columns(
        activities.select("user_id", "time_stamp", "activity"),
        ["user_id"],
        ["time_stamp"],
        previous={"before": sample},
        following={"after": sample},
        running={"moment_no": F.lit(1)},
        span_ms=span_ms,
    )
    previous_activity = (
        f"IF(time_stamp - before.time_stamp <= {max_gap_ms}, before.activity, NULL)"
    )
    boundaries = (
        series.selectExpr(
            "* EXCEPT (before, after)",
            f"{previous_activity} IS DISTINCT FROM activity AS opens",
            f"IF(after.time_stamp - time_stamp <= {max_gap_ms}, after.activity, NULL) AS next_activity",
        )
        .withColumn("closes", F.expr("next_activity IS DISTINCT FROM activity"))
        .filter("opens OR closes")
    )
    episode_start = F.expr("IF(opens, struct(time_stamp, moment_no), NULL)")
    paired = with_series_columns(
        materialize(boundaries),
        ["user_id"],
        ["time_stamp"],
        previous={"opened": episode_start},
        running={"episode_no": F.expr("int(opens)")},
        span_ms=span_ms,
    )
    return (
        paired.filter("closes")
        .withColumn("opened", F.coalesce(episode_start, "opened"))
        .selectExpr(
            "user_id",
            "episode_no",
            "activity",
            "opened.time_stamp AS start_ms",
            "time_stamp AS end_ms",
            "moment_no - opened.moment_no + 1 AS moments",
            "next_activity",
        )
    )


def sum_daily_durations(
    activities: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Sum the duration per user, UTC day and activity, and compute its share of the daily total.

    A sample lasts until the next one, unless a gap follows, and is attributed to the day it starts in.
    """
    series = with_series_columns(
        activities.select("user_id", "time_stamp", "activity"),
        ["user_id"],
        ["time_stamp"],
        following={"next_ms": F.col("time_stamp")},
    )
    duration = f"IF(next_ms - time_stamp <= {max_gap_ms}, next_ms - time_stamp, 0)"
    share = (
        "try_divide(duration_ms, sum(duration_ms) OVER (PARTITION BY user_id, day_ms))"
    )
    return (
        series.groupBy(
            "user_id",
            time_bucket_start("time_stamp", DAY_MS).alias("day_ms"),
            "activity",
        )
        .agg(F.count("*").alias("moments"), F.expr(f"sum({duration}) AS duration_ms"))
        .withColumn("share", F.expr(share))
    )
