"""Windowed feature extraction from raw motion and pressure readings for the per-sensor classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.activities import ALPHABETICAL_ACTIVITIES
from pulseloom.functions.times import time_bucket_start
from pulseloom.functions.values import deterministic_uuid
from pulseloom.operators.envelope import parse_typed_payloads
from pulseloom.operators.predictions import (
    MAIN_CLASSIFIERS,
    MAIN_SENSORS,
    VECTOR_WINDOW_MS,
)
from pulseloom.registry import BAND_SENSORS

# Signals aggregated per window: three axes and their magnitude, or pressure and temperature.
SIGNALS = (
    "coalesce(x, air_pressure)",
    "coalesce(y, temperature)",
    "z",
    "hypot(hypot(x, y), z)",
)

# Magnitudes above this are log-compressed, so that every finite value fits the exact decimal sums.
LINEAR_RANGE = 10**6


def motion_windows(events: DataFrame, window_ms: int = VECTOR_WINDOW_MS) -> DataFrame:
    """Compute ``readings``, ``true_activity`` and ``inputs`` per user, main sensor and window.

    The label is the most frequent class among the training modes, with ties broken alphabetically. The
    inputs are each signal's mean, standard deviation, range and trend (covariance with time); the pressure
    trend distinguishes going up from going down. Sums use decimals so that they do not depend on row order.
    """
    names = [f"signal_{index}" for index in range(len(SIGNALS))]
    samples = parse_typed_payloads(events, BAND_SENSORS.only(*MAIN_SENSORS)).select(
        "user_id",
        F.col("event_type").alias("sensor"),
        time_bucket_start("time_stamp", window_ms).alias("window_ms"),
        F.expr(f"int(pmod(time_stamp, {window_ms})) AS elapsed"),
        "training_mode",
        *[
            _to_bounded_decimal(F.expr(signal)).alias(name)
            for signal, name in zip(SIGNALS, names)
        ],
    )
    inputs = ", ".join(
        f"coalesce(double({feature}), 0)"
        for name in names
        for feature in _feature_expressions(name)
    )
    return samples.groupBy("user_id", "sensor", "window_ms").agg(
        F.count("*").alias("readings"),
        F.expr(f"array({inputs}) AS inputs"),
        _most_frequent_label(),
    )


def aggregate_user_windows(
    motion: DataFrame, window_ms: int = VECTOR_WINDOW_MS
) -> DataFrame:
    """Compute ``sensors``, ``readings`` and ``true_activity`` per user and window, across all sensors."""
    return motion.groupBy(
        "user_id", time_bucket_start("time_stamp", window_ms).alias("window_ms")
    ).agg(
        F.size(F.collect_set("event_type")).alias("sensors"),
        F.count("*").alias("readings"),
        _most_frequent_label(),
    )


def to_prediction_messages(predictions: DataFrame) -> DataFrame:
    """Convert classifier predictions to the ensemble's input message schema."""
    processors = F.create_map(
        *[F.lit(part) for entry in MAIN_CLASSIFIERS.items() for part in entry]
    )
    return predictions.filter("activity IS NOT NULL").select(
        deterministic_uuid("user_id", "sensor", "window_ms").alias("eventId"),
        processors[F.col("sensor")].alias("processor_name"),
        F.col("user_id").alias("userid"),
        F.col("activity").alias("result"),
        # The ensemble accepts only positive timestamps, and the first window starts at 0.
        F.greatest("window_ms", F.lit(1)).alias("time_stamp"),
    )


def _most_frequent_label() -> Column:
    candidates = [
        F.struct(
            (-F.count_if(F.upper("training_mode") == name)).alias("against"),
            F.lit(name).alias("name"),
        )
        for name in ALPHABETICAL_ACTIVITIES
    ]
    most_frequent = F.least(*candidates)
    return F.when(most_frequent["against"] < 0, most_frequent["name"]).alias(
        "true_activity"
    )


def _to_bounded_decimal(sample: Column) -> Column:
    magnitude = F.abs(sample)
    compressed = F.when(
        magnitude > LINEAR_RANGE,
        F.signum(sample) * (LINEAR_RANGE + F.log(magnitude / LINEAR_RANGE)),
    )
    return F.coalesce(compressed, sample).try_cast("decimal(13, 6)")


def _feature_expressions(signal: str) -> list[str]:
    def mean(term: str) -> str:
        return f"try_divide(double(sum({term})), count({signal}))"

    elapsed = f"IF({signal} IS NULL, NULL, elapsed)"
    return [
        mean(signal),
        f"sqrt(greatest({mean(f'{signal} * {signal}')} - pow({mean(signal)}, 2), 0))",
        f"max({signal}) - min({signal})",
        f"{mean(f'{signal} * elapsed')} - {mean(signal)} * {mean(elapsed)}",
    ]
