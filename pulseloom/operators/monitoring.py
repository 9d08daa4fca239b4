"""Fleet monitoring reports on received, forwarded and lost data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.sensors import sensor_family
from pulseloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    format_duration,
    time_bucket_start,
)
from pulseloom.functions.values import NOT_AVAILABLE
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.flat import REQUEST_REASONS
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.vitals import CLOCK_TOLERANCE_MS, PERCENTILE_ACCURACY
from pulseloom.schemas import ACCEPTED_STATUS_CODE

# Theta sketches with 2**14 entries are exact up to that many ids, and within about 1 percent above it.
SKETCH_BITS = 14


def compute_throughput(delivery_log: DataFrame) -> DataFrame:
    """Compute successful and failed post counts, elapsed time and successes per second for each sender."""
    return (
        _get_distinct_posts(delivery_log)
        .groupBy("sender")
        .agg(
            F.expr("count_if(acknowledged) AS sent"),
            F.expr("count_if(NOT acknowledged) AS failed"),
            F.expr("max(sent_ms) - min(sent_ms) AS duration_ms"),
        )
        .select(
            "*",
            F.expr(f"try_divide(sent, duration_ms / {SECOND_MS}) AS sent_per_second"),
            format_duration("duration_ms").alias("elapsed"),
        )
    )


def reconcile_deliveries(delivery_log: DataFrame, hub_readings: DataFrame) -> DataFrame:
    """Join the delivery log to the hub readings and count messages per sender, day and outcome.

    An acknowledged post is ``delivered`` if the hub received it, otherwise ``vanished``. An
    unacknowledged post is ``unconfirmed`` if the hub received it, otherwise ``failed``. A message is
    ``unlogged`` if its sender appears in the log but the message does not.
    """
    received = hub_readings.selectExpr(
        "message_id", "sender AS hub_sender", "received_ms"
    ).distinct()
    outcome = """CASE WHEN sent_ms IS NULL THEN 'unlogged'
                      WHEN received_ms IS NULL THEN IF(acknowledged, 'vanished', 'failed')
                      ELSE IF(acknowledged, 'delivered', 'unconfirmed') END"""
    return (
        shuffle_join(
            _get_distinct_posts(delivery_log), received, ["message_id"], "full"
        )
        .selectExpr(
            "coalesce(sender, hub_sender) AS sender",
            "coalesce(sent_ms, received_ms) AS at_ms",
            f"{outcome} AS outcome",
        )
        .groupBy(
            "sender", time_bucket_start("at_ms", DAY_MS).alias("day_ms"), "outcome"
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("at_ms").alias("first_ms"),
            F.max("at_ms").alias("last_ms"),
        )
        .withColumn(
            "logs", F.expr("bool_or(outcome != 'unlogged') OVER (PARTITION BY sender)")
        )
        .filter("logs")
        .drop("logs")
    )


def reconcile_intake(
    validated_requests: DataFrame, validated_envelopes: DataFrame
) -> DataFrame:
    """Count received and rejected requests, and dropped and kept events, per intake, collector and hour."""
    flat_requests = validated_requests.withColumns(
        {
            "intake": F.lit("flat"),
            "opens_request": F.lit(True),
            "rejected": F.coalesce(
                F.col("reason").isin(*REQUEST_REASONS), F.lit(False)
            ),
        }
    )
    envelope_events = validated_envelopes.selectExpr(
        "*",
        "'envelope' AS intake",
        "event_no <= 1 AS opens_request",
        "event_no = 0 AS rejected",
    )
    keys = ["intake", "collector", "hour_ms"]
    count_conditions = {
        "requests": "opens_request",
        "rejected_requests": "rejected",
        "dropped_events": "reason IS NOT NULL AND NOT rejected",
        "kept_events": "reason IS NULL",
    }
    per_device = (
        merge_feeds(flat_requests, envelope_events)
        .withColumn("hour_ms", time_bucket_start("received_ms", HOUR_MS))
        .groupBy(*keys, "device_id")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ]
        )
    )
    return per_device.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        F.expr("count_if(kept_events > 0) AS devices"),
    )


def compute_sensor_volume(feeds_by_path: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds with ``sensor`` and ``user_id``, then count each sensor's rows per path and distinct users."""
    feeds = [
        feed.select("sensor", "user_id", F.lit(path).alias("path"))
        for path, feed in feeds_by_path.items()
    ]
    return (
        merge_feeds(*feeds)
        .groupBy("sensor", sensor_family(F.col("sensor")).alias("family"))
        .agg(
            *[
                F.count_if(F.col("path") == path).alias(f"{path}_rows")
                for path in feeds_by_path
            ],
            F.count_distinct("user_id").alias("users"),
        )
    )


def estimate_active_fleet(hub_readings: DataFrame) -> DataFrame:
    """Estimate distinct users and devices per arrival day and over a trailing seven-day window.

    The table is scanned once to build daily sketches, which are unioned for the seven-day estimates.
    """
    id_columns = {"users": "user_id", "devices": "device_id"}
    daily_sketches = hub_readings.groupBy(
        time_bucket_start("received_ms", DAY_MS).alias("day_ms")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.expr(
                f"theta_sketch_agg(IF({column} != '{NOT_AVAILABLE}', xxhash64({column}), NULL), "
                f"{SKETCH_BITS}) AS {name}"
            )
            for name, column in id_columns.items()
        ],
    )

    def estimate_distinct(sketch: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({sketch}, {SKETCH_BITS}))"

    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr(f"day_ms + age * {DAY_MS}L").alias("day_ms"))
        .agg(
            F.expr("max(IF(age = 0, row_count, NULL)) AS row_count"),
            *[
                F.expr(estimate_distinct(f"IF(age = 0, {name}, NULL)")).alias(name)
                for name in id_columns
            ],
            *[
                F.expr(estimate_distinct(name)).alias(f"{name}_7d")
                for name in id_columns
            ],
        )
        .filter("row_count IS NOT NULL")
    )


def summarise_arrival_delays(
    hub_readings: DataFrame, late_threshold_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Compute approximate band-to-hub latency percentiles and early and late message counts per sender."""
    return (
        hub_readings.filter("time_stamp > 0")
        .selectExpr("message_id", "sender", "received_ms - time_stamp AS delay")
        .distinct()
        .groupBy("sender")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(delay < 0) AS early"),
            F.expr(f"count_if(delay > {late_threshold_ms}) AS late"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_ms", "p[1] AS p90_ms", "p[2] AS p99_ms"
        )
    )


def _get_distinct_posts(delivery_log: DataFrame) -> DataFrame:
    acknowledged = f"status_code <=> {ACCEPTED_STATUS_CODE} AS acknowledged"
    return delivery_log.selectExpr(
        "message_id", "sender", "sent_ms", acknowledged
    ).distinct()
