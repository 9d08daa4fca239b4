"""Per-patient baselines and outlier detection for vital signs.

Each reading is compared with all readings received in earlier periods. The expected range is bounded by
Tukey's outer fences, three interquartile ranges beyond the quartiles, so past outliers do not widen it.
A new patient starts with the fleet-wide quartiles, and their own gain weight as readings accumulate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.functions.times import MINUTE_MS, time_bucket_start
from pulseloom.operators.joins import SideTable, shuffle_join

PERIOD_MS = MINUTE_MS
IQR_MULTIPLIER = 3.0

# Values are binned to this many significant digits, regardless of unit or magnitude.
DIGITS = 3

# Minimum interquartile range, as a fraction of the quartiles' midpoint. Without it, a patient who
# was only ever measured at rest would trigger an alert by standing up.
MIN_SPREAD_RATIO = {"heartrate": 0.2, "rrinterval": 0.15, "skintemperature": 0.015}

# Prior weight of the fleet-wide quartiles, as an equivalent number of patient readings.
FLEET_WEIGHT = 5

_FLEET = "fleet"
_SERIES_KEY = ["owner", "event_type"]
_MIN_TIMESTAMP_MS = -(2**63)


def tally(vitals: DataFrame) -> DataFrame:
    """Build a histogram of ``value`` per ``owner`` (a patient or the fleet), event type and arrival period."""
    exact_counts = vitals.groupBy(
        _patient_key(), "event_type", _period_start(), "measure"
    ).count()
    binned_value = (
        F.format_string(f"%.{DIGITS - 1}e", "measure").cast("double").alias("value")
    )
    owner_counts = exact_counts.withColumn(
        "owner", F.explode(F.array("owner", F.lit(_FLEET)))
    )
    return owner_counts.groupBy(*_SERIES_KEY, "period_ms", binned_value).agg(
        F.sum("count").alias("n")
    )


def compact_histograms(histograms: DataFrame) -> DataFrame:
    """Merge all but the latest period of each series, as later readings only need their combined counts."""
    latest = "max(period_ms) OVER (PARTITION BY owner, event_type)"
    merged = histograms.withColumn(
        "period_ms",
        F.expr(f"IF(period_ms = {latest}, period_ms, {_MIN_TIMESTAMP_MS}L)"),
    )
    return merged.groupBy(*_SERIES_KEY, "period_ms", "value").agg(F.sum("n").alias("n"))


def flag_outliers(
    vitals: DataFrame, histograms: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``usual_low``, ``usual_high``, ``own_readings`` and ``side``, which is set only for outliers.

    ``histograms`` must be materialized and cover these readings and all earlier ones. The range is null
    only if no patient sent a reading of that type in an earlier period.
    """
    quartiles = materialize(_historical_quartiles(histograms))
    fleet = quartiles.filter(F.col("owner") == _FLEET).selectExpr(
        "event_type", "period_ms", "q1 AS f1", "q3 AS f3"
    )
    baselines = SideTable(fleet).join_to(quartiles, ["event_type", "period_ms"])
    patient_weight = f"own_readings / (own_readings + {FLEET_WEIGHT})"
    q1, q3 = (
        f"({patient_weight} * coalesce(q{n}, 0) + (1 - {patient_weight}) * f{n})"
        for n in (1, 3)
    )
    ratio_cases = " ".join(
        f"WHEN '{name}' THEN {ratio}D" for name, ratio in MIN_SPREAD_RATIO.items()
    )
    margin = f"{iqr_multiplier}D * greatest({q3} - {q1}, abs({q1} + {q3}) / 2 * CASE event_type {ratio_cases} END)"
    ranges = baselines.selectExpr(
        *_SERIES_KEY,
        "period_ms",
        "own_readings",
        f"{q1} - {margin} AS usual_low",
        f"{q3} + {margin} AS usual_high",
    )
    joined = SideTable(ranges).join_to(
        vitals.select("*", _patient_key(), _period_start()),
        [*_SERIES_KEY, "period_ms"],
        "left",
    )
    side = "CASE WHEN measure < usual_low THEN 'low' WHEN measure > usual_high THEN 'high' END AS side"
    return joined.selectExpr(
        *vitals.columns, "usual_low", "usual_high", "own_readings", side
    )


def _historical_quartiles(histograms: DataFrame) -> DataFrame:
    """For each series and period, compute ``q1``, ``q3`` and the count ``own_readings`` over earlier periods.

    Each period is expanded to the series' full histogram, whose size depends only on its value range.
    """
    periods, values = (
        histograms.select(*_SERIES_KEY, column).distinct()
        for column in ("period_ms", "value")
    )
    dense_bins = (
        shuffle_join(periods, values, _SERIES_KEY)
        .withColumn("n", F.lit(0))
        .unionByName(histograms)
    )
    window = "PARTITION BY owner, event_type, period_ms"
    return (
        dense_bins.groupBy(*_SERIES_KEY, "value", "period_ms")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "n",
            F.expr(
                "sum(n) OVER (PARTITION BY owner, event_type, value ORDER BY period_ms) - n"
            ),
        )
        .withColumn(
            "share",
            F.expr(
                f"try_divide(sum(n) OVER ({window} ORDER BY value), sum(n) OVER ({window}))"
            ),
        )
        .groupBy(*_SERIES_KEY, "period_ms")
        .agg(
            F.sum("n").alias("own_readings"),
            F.expr("min(IF(share >= 0.25, value, NULL)) AS q1"),
            F.expr("min(IF(share >= 0.75, value, NULL)) AS q3"),
        )
    )


def _patient_key() -> Column:
    return F.concat(F.lit("patient "), "user_id").alias("owner")


def _period_start() -> Column:
    return time_bucket_start("received_ms", PERIOD_MS).alias("period_ms")
