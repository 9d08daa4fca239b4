"""Clean and reshape predictions from the per-sensor classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.activities import activity_code, activity_name
from pulseloom.functions.sensors import sensor_from_processor_name
from pulseloom.functions.times import time_bucket_start
from pulseloom.operators.latest import keep_latest
from pulseloom.operators.series import SPAN_MS, with_series_columns
from pulseloom.schemas import MESSAGE_ORDER

PREDICTION_KEY = ("user_id", "sensor", "time_stamp")
PREDICTION_COLUMNS = (*PREDICTION_KEY, *MESSAGE_ORDER, "event_id", "result_code")

# The three classifiers used as inputs to naive Bayes, in feature order.
MAIN_CLASSIFIERS = {
    "accelerometer": "har_randomforest_accelerometer",
    "gyroscope": "har_randomforest_gyroscope",
    "barometer": "har_randomforest_barometer",
}
MAIN_SENSORS = tuple(MAIN_CLASSIFIERS)

# Maps column name to sensor for the seven slots of the random forest feature vector, in order.
VECTOR_SLOTS = {
    "accelerometer": "accelerometer",
    "gyroscope": "gyroscope",
    "altimeter": "altimeter",
    "ambient_light": "ambientLight",
    "barometer": "barometer",
    "calorie": "calorie",
    "distance": "distance",
}
VECTOR_WINDOW_MS = 10_000


def decode_archive(archive: DataFrame) -> DataFrame:
    """Add ``sensor`` and ``result_code`` to archived predictions, matching parsed messages.

    Rows without a user, a processor or a positive timestamp are dropped, as are results that are not
    a valid class. Null results are kept.
    """
    return (
        archive.filter(
            "user_id IS NOT NULL AND processor_name IS NOT NULL AND time_stamp > 0"
        )
        .withColumns(
            {
                "sensor": sensor_from_processor_name("processor_name"),
                "result_code": activity_code("result_text"),
            }
        )
        .filter("result_text IS NULL OR result_code IS NOT NULL")
        .drop("result_text")
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the most recently received non-null prediction per user, sensor and timestamp."""
    non_null_predictions = predictions.filter("result_code IS NOT NULL").select(
        *PREDICTION_COLUMNS
    )
    return keep_latest(non_null_predictions, PREDICTION_KEY, MESSAGE_ORDER)


def collect_user_batches(archive: DataFrame, batch_ms: int) -> DataFrame:
    """Collect unvalidated predictions into arrays per user and batch, in arrival order."""
    array_columns = {
        "message_id": "message_ids",
        "processor_name": "processor_names",
        "time_stamp": "time_stamps",
        "result_text": "results",
    }
    return (
        archive.dropna(subset=["user_id", *array_columns])
        .groupBy(
            "user_id", time_bucket_start("received_ms", batch_ms).alias("batch_ms")
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("received_ms", *array_columns))).alias(
                "entries"
            )
        )
        .selectExpr(
            "user_id",
            "batch_ms",
            "bigint(size(entries)) AS predictions",
            *[f"entries.{column} AS {name}" for column, name in array_columns.items()],
        )
    )


def build_slot_aggregates(order_by: str = "time_stamp") -> dict[str, Column]:
    """Build one aggregate per slot that returns its sensor's latest class code by ``order_by``, or null."""
    return {
        column: F.expr(
            f"max_by(result_code, IF(sensor = '{sensor}', {order_by}, NULL))"
        )
        for column, sensor in VECTOR_SLOTS.items()
    }


def build_feature_vectors(
    predictions: DataFrame, window_ms: int = VECTOR_WINDOW_MS
) -> DataFrame:
    """Pivot predictions into one seven-slot feature vector per user and window.

    Each slot holds its sensor's latest class code, with timestamp ties broken by latest arrival.
    """
    slots = build_slot_aggregates(f"struct(time_stamp, {', '.join(MESSAGE_ORDER)})")
    return (
        predictions.filter(
            F.col("sensor").isin(*VECTOR_SLOTS.values())
            & F.col("result_code").isNotNull()
        )
        .groupBy(
            time_bucket_start("time_stamp", window_ms).alias("window_ms"), "user_id"
        )
        .agg(
            F.max("time_stamp").alias("last_time_stamp"),
            *[value.alias(name) for name, value in slots.items()],
        )
        .select("user_id", "window_ms", "last_time_stamp", *slots)
    )


def fuse_by_time(
    predictions: DataFrame, partition_by: tuple[str, ...] = (), span_ms: int = SPAN_MS
) -> DataFrame:
    """Pivot the main classifiers' predictions into one row per user and exact timestamp.

    Each classifier's most recently received result is used, even if it is null. A row in which all
    three are null is marked ``was_empty`` and forward-filled from each classifier's last non-null
    result. Columns in ``partition_by``, such as a batch id, split a user's rows into independent groups.
    """
    keys = [*partition_by, "user_id"]
    arrival_order = f"struct({', '.join(MESSAGE_ORDER)})"
    pivoted = (
        predictions.filter(F.col("processor_name").isin(*MAIN_CLASSIFIERS.values()))
        .groupBy("time_stamp", *keys)
        .agg(
            *[
                F.expr(
                    f"max_by(result_code, IF(processor_name = '{name}', {arrival_order}, NULL)) AS {sensor}"
                )
                for sensor, name in MAIN_CLASSIFIERS.items()
            ]
        )
    )
    lag_columns = {f"earlier_{sensor}": F.col(sensor) for sensor in MAIN_SENSORS}
    was_empty = f"coalesce({', '.join(MAIN_SENSORS)}) IS NULL"
    return with_series_columns(
        pivoted, keys, ["time_stamp"], previous=lag_columns, span_ms=span_ms
    ).select(
        *keys,
        "time_stamp",
        *[
            activity_name(F.expr(f"IF({was_empty}, earlier_{sensor}, {sensor})")).alias(
                sensor
            )
            for sensor in MAIN_SENSORS
        ],
        F.expr(was_empty).alias("was_empty"),
    )
