"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def time_bucket_start(time_col: str, width_ms: int) -> Column:
    """Round ``time_col`` down to the start of its epoch-aligned bucket of width ``width_ms``."""
    if width_ms <= 0:
        raise ValueError(f"a span must be longer than 0 ms, not {width_ms}")
    return F.expr(f"{time_col} - pmod({time_col}, {width_ms})")


def epoch_seconds(time_col: str) -> Column:
    """Convert ``time_col`` from epoch milliseconds to seconds, rounding down."""
    return F.expr(f"({time_col} - pmod({time_col}, {SECOND_MS})) div {SECOND_MS}")


def format_utc_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as a UTC timestamp, such as ``2025-03-03T08:05:09``."""
    timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * F.expr(
        "INTERVAL '1' SECOND"
    )
    return F.translate(timestamp.cast("string"), " ", "T")


def format_duration(duration_ms: str) -> Column:
    """Write column ``duration_ms`` like ``161 Hours 5 Minutes 0 Seconds``."""
    return F.format_string(
        "%d Hours %d Minutes %d Seconds",
        F.expr(f"{duration_ms} div {HOUR_MS}"),
        F.expr(f"{duration_ms} div {MINUTE_MS} % 60"),
        F.expr(f"{duration_ms} div {SECOND_MS} % 60"),
    )
