"""Queries that run the activity ensemble end to end in each mode, subscribed to all topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.execution import run_concurrently
from pulseloom.jobs.ensemble import (
    ALGORITHMS,
    BAYES,
    FOREST,
    VOTING,
    EnsembleSettings,
    replay_batchwise,
    run_ensemble,
)
from pulseloom.operators.control import FUSION_PROCESSOR
from pulseloom.operators.feeds import merge_feeds
from pulseloom.plans.common import run_stream_replay
from pulseloom.sinks.activities import read_topic
from pulseloom.sources.tables import table_location
from pulseloom.sources.topics import ALL_TOPICS
from pulseloom.storage import make_work_folder
from pulseloom.streaming.ensemble import StreamingEnsemble


def ensemble_voting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each aligned prediction with the activity that wins the vote at its anchor."""
    return _run(spark, data_dir, VOTING, make_work_folder(spark, "ensemble"))


def ensemble_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each aligned prediction with the activity that the user's forest predicts at its anchor."""
    return _run(spark, data_dir, FOREST, make_work_folder(spark, "ensemble"))


def ensemble_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one activity per user and timestamp with naive Bayes over the full history."""
    activities = _run(spark, data_dir, BAYES, make_work_folder(spark, "ensemble"))
    processor = F.lit(FUSION_PROCESSOR).alias("processor_name")
    return activities.select(
        "user_id", "time_stamp", "event_id", processor, "activity", "metric_value"
    )


def ensemble_voting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming voting ensemble, buffering predictions across batches."""
    return _replay_ensemble_stream(spark, data_dir, VOTING)


def ensemble_forest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming forest ensemble, scoring each anchor as it closes."""
    return _replay_ensemble_stream(spark, data_dir, FOREST)


def ensemble_bayes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming naive Bayes ensemble, scoring each logical batch independently."""
    return _replay_ensemble_stream(spark, data_dir, BAYES)


def ensemble_batchwise_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy output: one vote per user and batch, aligning all sensors within each batch."""
    settings = EnsembleSettings(VOTING, ALL_TOPICS, models=data_dir, sensors=None)
    return replay_batchwise(
        spark, table_location(data_dir, "ensemble_messages"), settings
    )


def ensemble_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every algorithm and summarise the published messages by algorithm and activity."""

    def run_and_read_topic(algorithm: str) -> DataFrame:
        output_dir = make_work_folder(spark, algorithm)
        _run(spark, data_dir, algorithm, output_dir)
        return read_topic(spark, output_dir).withColumn("algorithm", F.lit(algorithm))

    topic_dfs = run_concurrently(
        spark, [partial(run_and_read_topic, algorithm) for algorithm in ALGORITHMS]
    )
    return (
        merge_feeds(*topic_dfs)
        .groupBy("algorithm", "activity")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("userid").alias("users"),
            F.min("time_stamp").alias("first_time_stamp"),
            F.max("time_stamp").alias("last_time_stamp"),
        )
    )


def _run(
    spark: SparkSession, data_dir: str, algorithm: str, output_dir: str
) -> DataFrame:
    settings = EnsembleSettings(algorithm, ALL_TOPICS, models=data_dir)
    return run_ensemble(
        spark, table_location(data_dir, "ensemble_messages"), output_dir, settings
    )


def _replay_ensemble_stream(
    spark: SparkSession, data_dir: str, algorithm: str
) -> DataFrame:
    job_factory = partial(
        StreamingEnsemble,
        settings=EnsembleSettings(algorithm, ALL_TOPICS, models=data_dir),
    )
    return run_stream_replay(spark, data_dir, "ensemble_messages", job_factory)
