"""Daily totals derived from a band's cumulative counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.functions.times import DAY_MS, time_bucket_start
from pulseloom.operators.envelope import parse_typed_payloads
from pulseloom.operators.latest import keep_latest
from pulseloom.operators.series import with_series_columns
from pulseloom.registry import BAND_SENSORS, SensorRegistry
from pulseloom.schemas import REQUEST_ORDER

# The first field of each of these sensors is cumulative over the band's lifetime.
COUNTERS = SensorRegistry(
    {
        name: BAND_SENSORS.fields[name][:1]
        for name in ("pedometer", "calorie", "distance")
    }
)


def extract_counter_readings(events: DataFrame) -> DataFrame:
    """Return the last received non-negative ``value`` per device, ``counter`` and timestamp."""
    order_columns = [*REQUEST_ORDER, "event_no"]
    readings = parse_typed_payloads(events, COUNTERS).unpivot(
        ["device_id", "time_stamp", *order_columns],
        COUNTERS.columns,
        "counter",
        "value",
    )
    return keep_latest(
        readings.filter("value >= 0"),
        ["device_id", "counter", "time_stamp"],
        order_columns,
    )


def sum_daily_increments(readings: DataFrame) -> DataFrame:
    """Sum each counter's increments per UTC day, treating a decrease as a reset to 0.

    A total that overflows 64 bits can only come from corrupt readings and is returned as null.
    """
    keys = ["device_id", "counter"]
    series = with_series_columns(
        materialize(readings), keys, ["time_stamp"], previous={"before": F.col("value")}
    )
    return series.groupBy(
        *keys, time_bucket_start("time_stamp", DAY_MS).alias("day_ms")
    ).agg(
        F.count("*").alias("readings"),
        F.expr(
            "try_sum(IF(value < before, value, coalesce(value - before, 0))) AS gained"
        ),
        F.expr("count_if(value < before) AS restarts"),
    )
