"""Queries that clean, align and reshape archived classifier predictions."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions.activities import activity_name
from pulseloom.models import bayes, voting
from pulseloom.operators import alignment, predictions
from pulseloom.operators.control import BATCH_MS
from pulseloom.plans.common import run_stream_replay
from pulseloom.sources.tables import load
from pulseloom.streaming.alignment import SensorAligner


def predictions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate predictions by user, sensor and timestamp, keeping the latest arrival."""
    latest = predictions.deduplicate_predictions(
        _load_decoded_predictions(spark, data_dir)
    ).drop("received_ms")
    return latest.withColumn("result_label", activity_name("result_code"))


def user_prediction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect predictions into arrays per user and logical batch."""
    return predictions.collect_user_batches(
        load(spark, data_dir, "sensor_predictions"), BATCH_MS
    )


def alignment_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's time origin, slowest sensor and anchor timestamps for sensor alignment."""
    anchors = alignment.number_anchors(
        alignment.find_anchors(predictions_latest(spark, data_dir))
    )
    return anchors.select(
        "user_id", "anchor_ms", "round_no", "origin_ms", "anchor_sensor", "ticks"
    )


def sensor_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one prediction per sensor at each anchor timestamp."""
    return alignment.align(predictions_latest(spark, data_dir))


def sensor_alignment_until_stall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one prediction per sensor at each anchor timestamp, stopping at each user's first stall."""
    aligned = alignment.align_until_stall(predictions_latest(spark, data_dir))
    return aligned.select(
        "user_id",
        "round_no",
        "sensor",
        "anchor_ms",
        "time_stamp",
        "result_code",
        "stalled",
    )


def sensor_alignment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align streaming predictions to the barometer's timestamps, dropping late data."""
    return run_stream_replay(spark, data_dir, "sensor_predictions", SensorAligner)


def weighted_vote_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's vote result over all aligned predictions, with both default and equal weights."""
    weightings = {"standard": voting.DEFAULT_WEIGHTS, "equal": voting.EQUAL_WEIGHTS}
    return voting.vote_totals(
        sensor_alignment(spark, data_dir), ["user_id"], weightings
    )


def picks_with_user_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote across each user's aligned predictions and label every row with the winning activity."""
    return voting.vote_per_user(sensor_alignment(spark, data_dir))


def ensemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-element feature vectors used for forest training and scoring."""
    return predictions.build_feature_vectors(_load_decoded_predictions(spark, data_dir))


def fused_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three main classifiers' predictions into columns per timestamp, forward-filling empty rows."""
    return predictions.fuse_by_time(_load_decoded_predictions(spark, data_dir))


def bayes_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build naive Bayes features by label-encoding, imputing and one-hot encoding the fused predictions."""
    return bayes.build_feature_rows(fused_sensor_rows(spark, data_dir))


def _load_decoded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.decode_archive(load(spark, data_dir, "sensor_predictions"))
