"""Collector buffer aggregations, with flushes modelled as tumbling windows over arrival time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import time_bucket_start
from pulseloom.operators.vitals import measure

FLAT_FLUSH_MS = 10_000
ENVELOPE_FLUSH_MS = 60_000

# The reading types that a collector forwards to the hub.
FORWARDED_TYPES = (
    "tracking",
    "heartrate",
    "barometer",
    "ambientlight",
    "skintemperature",
    "uv",
    "rrinterval",
)

BUFFER_KEY = ("collector", "window_ms", "device_id", "event_type")


def with_flush_window(readings: DataFrame, period_ms: int) -> DataFrame:
    """Add ``window_ms``, the start of the flush window in which each reading arrived."""
    return readings.withColumn("window_ms", time_bucket_start("received_ms", period_ms))


def is_forwarded(event_types: Sequence[str] = FORWARDED_TYPES) -> Column:
    """Return a predicate that matches readings forwarded to the hub."""
    return F.col("event_type").isin(*event_types)


def count_buffer_readings(readings: DataFrame, period_ms: int) -> DataFrame:
    """Return the reading count and timestamp range for each buffer."""
    buffers = with_flush_window(readings, period_ms).groupBy(*BUFFER_KEY)
    return buffers.agg(
        F.count("*").alias("readings"),
        F.min("time_stamp").alias("first_time_stamp"),
        F.max("time_stamp").alias("last_time_stamp"),
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge partial ``count_buffer_readings`` aggregates from different parts of a feed."""
    return counts.groupBy(*BUFFER_KEY).agg(
        F.sum("readings").alias("readings"),
        F.min("first_time_stamp").alias("first_time_stamp"),
        F.max("last_time_stamp").alias("last_time_stamp"),
    )


def collect_buffer_readings(
    vitals: DataFrame, period_ms: int = FLAT_FLUSH_MS
) -> DataFrame:
    """Collect each buffer's readings in arrival order. Each array covers one device and flush window."""
    entry = F.struct(
        "received_ms", "request_id", "time_stamp", measure().alias("measure")
    )
    return (
        with_flush_window(vitals, period_ms)
        .groupBy(*BUFFER_KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            *BUFFER_KEY,
            "entries.request_id AS request_ids",
            "entries.time_stamp AS time_stamps",
            "entries.measure AS measures",
        )
    )


def get_latest_per_buffer(
    vitals: DataFrame, period_ms: int = FLAT_FLUSH_MS
) -> DataFrame:
    """Return each buffer's latest reading by arrival time, with the number of readings it ``replaced``."""
    entry = F.struct(
        "received_ms", "request_id", "user_id", "time_stamp", measure().alias("measure")
    )
    return (
        with_flush_window(vitals, period_ms)
        .groupBy(*BUFFER_KEY)
        .agg(F.max(entry).alias("last"), F.expr("count(*) - 1 AS replaced"))
        .select(*BUFFER_KEY, "last.*", "replaced")
        .drop("received_ms")
    )


def summarise_forwarding(
    readings: DataFrame,
    period_ms: int = ENVELOPE_FLUSH_MS,
    event_types: Sequence[str] = FORWARDED_TYPES,
) -> DataFrame:
    """Count sent and withheld readings per flush window and device, with a text breakdown by type."""
    counts = (
        with_flush_window(readings, period_ms)
        .groupBy(*BUFFER_KEY)
        .agg(F.count("*").alias("n"))
    )
    is_sent = is_forwarded(event_types)

    def sum_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def format_counts(condition: Column, template: str) -> Column:
        entries = F.collect_list(
            F.when(condition, F.format_string(template, "event_type", "n"))
        )
        return F.array_join(F.sort_array(entries), "")

    withheld_text = F.nullif(format_counts(~is_sent, "%s(%d);"), F.lit(""))
    return counts.groupBy("collector", "window_ms", "device_id").agg(
        sum_counts(is_sent).alias("sent"),
        sum_counts(~is_sent).alias("withheld"),
        format_counts(is_sent, "%1$s(%2$d on %2$d);").alias("sent_text"),
        F.coalesce(withheld_text, F.lit("nil(0 on 0);")).alias("withheld_text"),
    )
