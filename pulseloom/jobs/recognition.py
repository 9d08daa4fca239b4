"""End-to-end activity recognition pipeline, from motion readings to one activity per user and window."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize, run_concurrently
from pulseloom.functions.times import time_bucket_start
from pulseloom.jobs.ensemble import BAYES, Ensemble, EnsembleSettings
from pulseloom.jobs.training import train_sensor_classifiers
from pulseloom.models import bayes_training
from pulseloom.models.bayes import build_feature_rows
from pulseloom.models.evaluation import held_out
from pulseloom.models.motion import to_prediction_messages, aggregate_user_windows
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.messages import classify_messages, select_predictions
from pulseloom.operators.predictions import MAIN_SENSORS, VECTOR_WINDOW_MS, fuse_by_time
from pulseloom.sinks.tables import Output
from pulseloom.sources.topics import ALL_TOPICS

_WINDOW = ["user_id", "window_ms"]


def recognize_activities(events: DataFrame, output: str) -> DataFrame:
    """Train the sensor classifiers and per-user ensembles, and return their predictions for every window.

    The classifiers publish to ``topics/har_<sensor>``, the ensemble's only source of predictions. All models
    are saved under ``models`` and reloaded for scoring; held-out windows are excluded from training.
    Activities are written to the ensemble's standard sinks.
    """
    spark, out = events.sparkSession, Output(output)
    motion = materialize(events.filter(F.col("event_type").isin(*MAIN_SENSORS)))
    windows = materialize(
        aggregate_user_windows(motion).withColumn("held_out", held_out())
    )
    scored = train_sensor_classifiers(motion, output)
    topics = run_concurrently(
        spark,
        [partial(_publish_predictions, scored, sensor, out) for sensor in MAIN_SENSORS],
    )
    predictions = materialize(
        select_predictions(classify_messages(merge_feeds(*topics)))
    )

    fused = materialize(_with_window_start(fuse_by_time(predictions)))
    labels = windows.filter(
        "true_activity IS NOT NULL AND NOT held_out"
    ).withColumnRenamed("true_activity", "activity")
    fitted = bayes_training.fit(
        shuffle_join(build_feature_rows(fused), labels, _WINDOW)
    )
    out.write_table("models/bayes_models.parquet", fitted)

    ensemble = Ensemble(spark, EnsembleSettings(BAYES, ALL_TOPICS, out.place("models")))
    activities = _with_window_start(
        ensemble.publish(ensemble.decide_on_moments(predictions), out)
    )
    with_predictions = shuffle_join(
        windows, fused.select(*_WINDOW, *MAIN_SENSORS), _WINDOW, "left"
    )
    return shuffle_join(
        with_predictions, activities.select(*_WINDOW, "activity"), _WINDOW, "left"
    )


def _publish_predictions(answered: DataFrame, sensor: str, out: Output) -> DataFrame:
    """Write one sensor's predictions to its topic directory and read them back as messages with ``received_ms`` 0."""
    topic = f"har_{sensor}"
    out.write_messages(
        f"topics/{topic}",
        to_prediction_messages(answered.filter(F.col("sensor") == sensor)),
    )
    lines = answered.sparkSession.read.text(out.place(f"topics/{topic}"))
    messages = lines.selectExpr(
        "xxhash64(value) AS message_id", "0L AS received_ms", "value AS payload"
    )
    return messages.withColumn("topic", F.lit(topic))


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window_ms", time_bucket_start("time_stamp", VECTOR_WINDOW_MS))
