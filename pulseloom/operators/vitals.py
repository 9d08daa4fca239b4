"""Clean, join and aggregate heart rate, RR interval and skin temperature readings from the hub."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.functions.times import MINUTE_MS, time_bucket_start
from pulseloom.functions.values import NOT_AVAILABLE, is_finite
from pulseloom.operators.asof import asof_join
from pulseloom.operators.latest import keep_latest
from pulseloom.registry import VITAL_SENSORS
from pulseloom.schemas import MESSAGE_ORDER

VITAL_KEY = ("user_id", "device_id", "event_type", "time_stamp")

# A larger gap between event time and arrival time indicates clock skew or a late upload.
CLOCK_TOLERANCE_MS = 10 * MINUTE_MS

# RR intervals outside this range, in seconds, indicate missed or double-counted beats.
BEAT_RANGE = (0.3, 2.0)
MAX_BEAT_GAP_MS = 2_000

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# The field that holds each vital sign's value.
_PRIMARY_FIELDS = {sensor: fields[0] for sensor, fields in VITAL_SENSORS.fields.items()}


def measure() -> Column:
    """Return a reading's vital-sign value, or null for other sensors. Expects a lowercase ``event_type``."""
    cases = " ".join(
        f"WHEN '{sensor}' THEN double({field.column})"
        for sensor, field in _PRIMARY_FIELDS.items()
    )
    return F.expr(f"CASE event_type {cases} END")


def usable_vitals(hub_readings: DataFrame) -> DataFrame:
    """Keep vital-sign readings with a user, a device, a positive timestamp and a finite ``measure``."""
    return (
        hub_readings.filter(
            f"user_id != '{NOT_AVAILABLE}' AND device_id != '{NOT_AVAILABLE}' AND time_stamp > 0"
        )
        .withColumn("event_type", F.lower("event_type"))
        .select(
            *VITAL_KEY,
            *MESSAGE_ORDER,
            measure().alias("measure"),
            "quality",
            "training_mode",
        )
        .filter(is_finite("measure"))
    )


def deduplicate_vitals(hub_readings: DataFrame, sensor: str | None = None) -> DataFrame:
    """Deduplicate valid readings by user, device, event type and timestamp, keeping the latest arrival."""
    vitals = usable_vitals(hub_readings).drop("training_mode")
    if sensor is not None:
        vitals = vitals.filter(F.col("event_type") == sensor)
    return keep_latest(vitals, VITAL_KEY, MESSAGE_ORDER)


def filter_on_time(
    vitals: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Keep readings whose event time is at most ``tolerance_ms`` before or after their arrival time."""
    return vitals.filter(
        f"time_stamp BETWEEN received_ms - {tolerance_ms} AND received_ms + {tolerance_ms}"
    )


def pair_vitals(
    hub_readings: DataFrame, left_sensor: str, right_sensor: str, direction: str
) -> DataFrame:
    """As-of join the readings of two sensors by user and device."""
    vitals = materialize(
        deduplicate_vitals(
            hub_readings.filter(F.lower("event_type").isin(left_sensor, right_sensor))
        )
    )

    def select_series(sensor: str) -> DataFrame:
        field = _PRIMARY_FIELDS[sensor]
        value = F.col("measure").cast(field.data_type).alias(field.column)
        return vitals.filter(F.col("event_type") == sensor).select(
            "user_id", "device_id", "time_stamp", value
        )

    return asof_join(
        select_series(left_sensor),
        select_series(right_sensor),
        ["user_id", "device_id"],
        direction,
    )


def summarise_by_minute(vitals: DataFrame) -> DataFrame:
    """Aggregate the output of ``deduplicate_vitals`` by user, event type and minute, across devices."""
    minute = time_bucket_start("time_stamp", MINUTE_MS).alias("minute_ms")
    return vitals.groupBy("user_id", "event_type", minute).agg(
        F.count("*").alias("readings"),
        F.avg("measure").alias("mean_value"),
        F.min("measure").alias("min_value"),
        F.max("measure").alias("max_value"),
        F.max_by("measure", F.struct("time_stamp", *MESSAGE_ORDER)).alias(
            "latest_value"
        ),
    )


def compute_heart_rate_variability(
    intervals: DataFrame, window_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute heart-rate variability per user, device and window from deduplicated RR intervals.

    ``sdnn`` is the sample standard deviation of the intervals, and ``rmssd`` is the root mean square
    of successive differences. Differences across gaps longer than ``MAX_BEAT_GAP_MS`` are excluded.
    """
    keys = ("user_id", "device_id", "window_ms")
    window_spec = Window.partitionBy(*keys).orderBy("time_stamp")
    is_adjacent = (
        F.col("time_stamp") - F.lag("time_stamp").over(window_spec) <= MAX_BEAT_GAP_MS
    )
    return (
        intervals.filter(F.col("measure").between(*BEAT_RANGE))
        .withColumn("window_ms", time_bucket_start("time_stamp", window_ms))
        .withColumn(
            "change",
            F.when(is_adjacent, F.col("measure") - F.lag("measure").over(window_spec)),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("beats"),
            F.avg("measure").alias("mean_rr"),
            F.stddev_samp("measure").alias("sdnn"),
            F.count("change").alias("pairs"),
            F.expr("sqrt(avg(change * change)) AS rmssd"),
        )
    )


def filter_locked_heart_rates(vitals: DataFrame) -> DataFrame:
    """Keep heart rates measured while the sensor had a signal lock."""
    locked = vitals.filter("event_type = 'heartrate' AND quality = 1")
    return locked.selectExpr(
        "user_id", "device_id", "time_stamp", "int(measure) AS rate"
    )


def summarise_heart_rate_by_activity(
    heart_rates: DataFrame, activities: DataFrame, max_age_ms: int = 10_000
) -> DataFrame:
    """Aggregate locked heart rates by user and as-of activity, using ``UNKNOWN`` if it is stale or missing."""
    # A shared account can have any number of bands, so pre-aggregate to one row per user and timestamp.
    rates_by_timestamp = (
        filter_locked_heart_rates(heart_rates)
        .groupBy("user_id", "time_stamp")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n",
                    "sum(rate) AS total",
                    "min(rate) AS low",
                    "max(rate) AS high",
                ],
            )
        )
    )
    activity_labels = activities.select("user_id", "time_stamp", "activity")
    activity_expr = (
        f"IF(time_stamp - matched_time_stamp <= {max_age_ms}, activity, 'UNKNOWN')"
    )
    return (
        asof_join(rates_by_timestamp, activity_labels, ["user_id"], "current")
        .groupBy("user_id", F.expr(activity_expr).alias("activity"))
        .agg(
            F.sum("n").alias("readings"),
            F.expr("sum(total) / sum(n) AS mean_rate"),
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
        )
    )


def estimate_normal_ranges(vitals: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of ``usable_vitals`` per event type and training mode."""
    mode_expr = (
        "IF(lower(training_mode) NOT IN ('', 'na'), lower(training_mode), 'none')"
    )
    percentiles = F.percentile_approx("measure", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        vitals.selectExpr(
            "message_id", "event_type", f"{mode_expr} AS training_mode", "measure"
        )
        .distinct()
        .groupBy("event_type", "training_mode")
        .agg(F.count("*").alias("readings"), percentiles.alias("p"))
        .selectExpr("* EXCEPT (p)", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )
