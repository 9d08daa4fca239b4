"""Queries that deliver and summarise fused activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY_MS, time_bucket_start
from pulseloom.jobs.ensemble import with_event_ids
from pulseloom.jobs.loads import AnswerTable, split_by_day
from pulseloom.operators import episodes
from pulseloom.operators.control import FUSION_PROCESSOR
from pulseloom.operators.feeds import merge_feeds
from pulseloom.plans.common import create_scratch_output
from pulseloom.plans.models import fused_activities
from pulseloom.sinks import activities as sinks
from pulseloom.sinks.posting import make_folder_sender
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import load
from pulseloom.storage import make_work_folder


def activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's activities into episodes, such as a walk or a period of sitting."""
    return episodes.build_episodes(fused_activities(spark, data_dir))


def daily_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total duration per user, activity and day."""
    return episodes.sum_daily_durations(fused_activities(spark, data_dir))


def metric_post_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch activities into POST requests, using a directory in place of the metric store."""
    output = create_scratch_output(spark, "metric-posts")
    metric_sink = sinks.make_metric_store_sink(
        make_folder_sender(spark, output.place("posted"))
    )
    return metric_sink(fused_activities(spark, data_dir), output)


def activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches of predictions by event ID, replay the first batch, and return the table."""
    table = AnswerTable(spark, make_work_folder(spark, "answers"))
    archive = load(spark, data_dir, "sensor_predictions")
    daily_batches = split_by_day(
        archive.withColumn("day_ms", time_bucket_start("received_ms", DAY_MS))
    )
    for _, batch in daily_batches + daily_batches[:1]:
        table.load(batch)
    table.compact()
    return table.read()


def activity_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a topic outage during fan-out, retry delivery, and return the contents of all three sinks."""
    output = create_scratch_output(spark, "fan-out")
    activities = with_event_ids(fused_activities(spark, data_dir))
    activities = activities.withColumn("processor_name", F.lit(FUSION_PROCESSOR))
    try:
        sinks.fan_out(
            activities, output, {**sinks.STANDARD_SINKS, "topic": _failing_topic_sink}
        )
    except sinks.DeliveryError as error:
        if set(error.failures) != {"topic"}:
            raise
    sinks.fan_out(activities, output)

    topic = sinks.read_topic(spark, output.location)
    table = sinks.get_activity_table(spark, output.location).read()
    metrics = sinks.read_metrics(spark, output.location)
    return merge_feeds(
        topic.selectExpr(
            "'topic' AS sink",
            "userid AS user_id",
            "time_stamp",
            "eventId AS event_id",
            "activity",
        ),
        table.selectExpr(
            "'table' AS sink", "user_id", "time_stamp", "event_id", "activity"
        ),
        metrics.selectExpr(
            "'metrics' AS sink",
            "tags.userid AS user_id",
            "timestamp AS time_stamp",
            "value AS metric_value",
        ),
    )


def _failing_topic_sink(activities: DataFrame, output: Output) -> None:
    raise ConnectionError("the topic is down for this drill")
