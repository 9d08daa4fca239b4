"""Sinks that deliver fused activities to a topic, a table and a metric store."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.execution import run_concurrently
from pulseloom.functions.times import HOUR_MS, time_bucket_start
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.metrics import (
    ACTIVITY_METRIC,
    POINTS_PER_POST,
    to_activity_points,
    build_activity_posts,
)
from pulseloom.sinks.keyed import KeyedTable
from pulseloom.sinks.posting import Sender, post_messages
from pulseloom.sinks.tables import Output

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = "eventId string, processor_name string, userid string, time_stamp bigint, activity string"
POINT_SCHEMA = "name string, timestamp bigint, value int, tags map<string,string>"
TABLE_SCHEMA = "event_id string, user_id string, time_stamp bigint, activity string, anchor_ms bigint"

# Takes activities (event_id, processor_name, user_id, time_stamp, activity, anchor_ms) and the
# job's output. It may be retried with the same rows after a failure.
Sink = Callable[[DataFrame, Output], object]


class DeliveryError(RuntimeError):
    """Raised when one or more sinks fail. The others were written, and a rerun delivers the missing rows."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(
                f"sink {name} failed: {error}" for name, error in failures.items()
            )
        )
        self.failures = dict(failures)


def to_activity_messages(activities: DataFrame) -> DataFrame:
    """Convert activities to the message schema that subscribers of the output topic expect."""
    return activities.selectExpr(
        "event_id AS eventId",
        "processor_name",
        "user_id AS userid",
        "time_stamp",
        "activity",
    )


def get_activity_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the activity table under an output location. It keeps the row with the latest anchor per event id."""
    return KeyedTable(
        spark, f"{location}/activities", TABLE_SCHEMA, ["event_id"], ["anchor_ms"]
    )


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read the messages published under an output location."""
    return spark.read.schema(MESSAGE_SCHEMA).json(f"{location}/topic").drop("batch")


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Read the metric points published under an output location."""
    return spark.read.schema(POINT_SCHEMA).json(f"{location}/metrics").drop("batch")


def write_topic(activities: DataFrame, output: Output) -> None:
    """Publish one JSON message per activity to the topic folder."""
    output.write_messages("topic", to_activity_messages(activities))


def write_activities(activities: DataFrame, output: Output) -> None:
    """Upsert into the activity table by event id."""
    get_activity_table(activities.sparkSession, output.location).upsert(activities)


def write_hourly_table(activities: DataFrame, output: Output) -> None:
    """Upsert by event id into a plain Parquet table partitioned by the hour of ``batch_ms``.

    Intended for predictions whose id is derived from their batch and keys: an existing id always means an
    identical row, so only new ids are appended, and only the affected hourly partitions are read.
    """
    spark = activities.sparkSession
    table_path = f"{output.location}/activities"
    batch_hour = time_bucket_start("batch_ms", HOUR_MS).alias("hour")
    df = activities.select("event_id", "user_id", "time_stamp", "activity", batch_hour)
    partition_paths = [
        f"{table_path}/hour={hour}"
        for (hour,) in df.select("hour").distinct().collect()
    ]
    if existing_paths := [
        path for path in partition_paths if storage.is_folder(spark, path)
    ]:
        df = shuffle_join(
            df,
            spark.read.schema("event_id string").parquet(*existing_paths),
            ["event_id"],
            "left_anti",
        )
    df.hint("rebalance", "hour").write.parquet(
        table_path, mode="append", partitionBy="hour"
    )


def write_metrics(
    activities: DataFrame, output: Output, name: str = ACTIVITY_METRIC
) -> None:
    """Publish one time-series point per activity."""
    output.write_messages("metrics", to_activity_points(activities, name))


def make_metric_store_sink(
    sender: Sender, points_per_post: int = POINTS_PER_POST, name: str = ACTIVITY_METRIC
) -> Sink:
    """Return a sink that posts batches of points, storing the requests in ``posts`` and failures in ``refused``."""

    def post_metrics(activities: DataFrame, output: Output) -> DataFrame:
        posts = output.write_table(
            "posts", build_activity_posts(activities, points_per_post, name)
        )
        output.write_table(
            "refused", post_messages(posts.select("user_id", "post_no", "body"), sender)
        )
        return posts

    return post_metrics


STANDARD_SINKS: Mapping[str, Sink] = {
    "topic": write_topic,
    "table": write_activities,
    "metrics": write_metrics,
}


def fan_out(
    activities: DataFrame, output: Output, sinks: Mapping[str, Sink] = STANDARD_SINKS
) -> None:
    """Write to all sinks concurrently, then raise ``DeliveryError`` if any of them failed.

    Every sink reads ``activities``, so materialize or cache it first.
    """

    def run_sink(name: str) -> Exception | None:
        try:
            sinks[name](activities, output)
        except Exception as error:
            log.warning("sink %s failed: %s", name, error)
            return error
        return None

    results = run_concurrently(
        activities.sparkSession, [partial(run_sink, name) for name in sinks]
    )
    failures = {name: error for name, error in zip(sinks, results) if error is not None}
    if failures:
        raise DeliveryError(failures) from next(iter(failures.values()))
