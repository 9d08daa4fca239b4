"""Forwarder and ensemble services that consume raw broker records and are configured by a settings file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.jobs.ensemble import BAYES, EnsembleSettings
from pulseloom.operators import edge
from pulseloom.operators.batching import assign_count_batches, get_pending_buffers
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.metrics import build_activity_posts
from pulseloom.settings_files import FusionFileConfig, GatewayFileConfig
from pulseloom.sinks.activities import (
    to_activity_messages,
    write_hourly_table,
    write_metrics,
)
from pulseloom.sinks.posting import Sender, send_through_outbox
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import empty_table
from pulseloom.sources.topics import to_topic_messages, split_names, subscribe
from pulseloom.streaming.base import Step, StreamJob
from pulseloom.streaming.ensemble import StreamingEnsemble

_RECORD_SCHEMA = "record_offset bigint, topic string, gateway string, sensor string"
_BUFFER_SCHEMA = f"{_RECORD_SCHEMA}, partition int, payload string, arrival bigint, message_no bigint, sent boolean"
_PUBLISHED_SCHEMA = "processor_name string, userid string, time_stamp bigint, activity string, query_id string, answer string"


class GatewayService(StreamJob):
    """Forwards each sensor's records to ``outbox`` in full batches and tracks every consumed record.

    Records are batched in consumption order (by offset within a micro-batch); timestamps are ignored.
    ``ledger`` stores each record's outcome, and ``quarantine`` stores the unparseable records.
    """

    input_schema = schemas.BROKER_RECORDS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        config: GatewayFileConfig,
        sender: Sender | None = None,
    ):
        super().__init__(spark, location)
        self.file = config
        self.sender = sender
        self.limits = {
            sensor: config.batch_sizes[sensor] for sensor in split_names(config.sensors)
        }

    def records(self) -> DataFrame:
        """Return the stream of broker records for the configured topics."""
        return self.file.broker.follow(self.spark, self.file.topics)

    def prepare(self, stream: DataFrame) -> DataFrame:
        records_df = subscribe(stream, self.file.topics).withColumn(
            "gateway", F.lit(self.file.gateway)
        )
        columns = [
            "`offset` AS record_offset",
            "topic",
            "gateway",
            "`partition`",
            "string(value) AS payload",
        ]
        return edge.parse_edge_messages(
            records_df.selectExpr(*columns), aliases={}
        ).drop(edge.PAYLOAD.column)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        parsed_df = materialize(batch_df)
        step.write_table("quarantine", edge.filter_unreadable_messages(parsed_df))

        initial_state_exprs = [
            f"{step.output.batch}L AS arrival",
            "bigint(NULL) AS message_no",
            "false AS sent",
        ]
        buffered_df = step.with_carried(
            "buffers", parsed_df.selectExpr("*", *initial_state_exprs)
        )
        batched_df = assign_count_batches(
            buffered_df,
            [],
            self.limits,
            order=["arrival", "record_offset", "topic", "partition"],
        )
        pending_df = (
            get_pending_buffers(batched_df)
            .drop("sent")
            .withColumnRenamed("released", "sent")
        )
        step.carry("buffers", pending_df.select(buffered_df.columns))

        released_df = batched_df.filter("released AND NOT sent").withColumn(
            "outcome", F.lit("sent")
        )
        step.defer(lambda: self._send(released_df, step.output))
        skipped_df = parsed_df.filter(
            F.col("sensor").isNull() | ~F.col("sensor").isin(*self.limits)
        )
        outcome_expr = "IF(sensor IS NULL, 'unreadable', 'ignored') AS outcome"
        outcomes_df = merge_feeds(released_df, skipped_df.selectExpr("*", outcome_expr))
        step.write_table(
            "ledger",
            outcomes_df.select(
                *parsed_df.drop("payload").columns, "outcome", "batch_no"
            ),
        )

    def result(self) -> DataFrame:
        """Return the ledger plus the unsent buffered records, which have the outcome ``waiting``."""
        buffered_df = self.final_step().with_carried(
            "buffers", empty_table(self.spark, _BUFFER_SCHEMA)
        )
        ledger_df = self.read_output(
            "ledger", f"{_RECORD_SCHEMA}, outcome string, batch_no bigint"
        )
        pending_df = buffered_df.filter("NOT sent").withColumn(
            "outcome", F.lit("waiting")
        )
        return merge_feeds(ledger_df, pending_df).select(ledger_df.columns)

    def _send(self, released_df: DataFrame, output: Output) -> None:
        parsed_df = edge.parse_edge_messages(released_df.drop("sensor"))
        passthrough_columns = [
            "record_offset",
            "topic",
            "partition",
            "gateway",
            "batch_no",
        ]
        send_through_outbox(
            edge.to_typed_records(
                parsed_df, edge.RAW_SENSORS.only(*self.limits), passthrough_columns
            ),
            output,
            self.sender,
        )


class FusionService(StreamingEnsemble):
    """Runs the naive Bayes ensemble and publishes activities and status replies to the broker.

    Also writes ``activities`` (a plain Parquet table), ``metrics`` and size-limited ``posts``.
    """

    input_schema = schemas.BROKER_RECORDS

    def __init__(self, spark: SparkSession, location: str, config: FusionFileConfig):
        self.file = config
        sinks = {
            "topic": self._publish_activities,
            "table": write_hourly_table,
            "metrics": self._write_points,
        }
        shared_settings = {
            name: getattr(config, name)
            for name in ("topics", "models", "processor", "control_topic", "batch_ms")
        }
        super().__init__(
            spark, location, EnsembleSettings(BAYES, sinks=sinks, **shared_settings)
        )

    def records(self) -> DataFrame:
        """Return the stream of broker records for the configured input and control topics."""
        return self.file.broker.follow(
            self.spark, self.file.topics, self.file.control_topic
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_topic_messages(stream)

    def reply(self, replies_df: DataFrame, output: Output) -> None:
        self.file.broker.publish(
            replies_df.drop("message_id"),
            self.file.control_topic,
            output,
            "published/replies",
        )

    def result(self) -> DataFrame:
        """Read and parse the published records."""
        record_dfs = [
            self.read_output(f"published/{name}", "topic string, value binary")
            for name in ("fused", "replies")
        ]
        payload = F.from_json(F.col("value").cast("string"), _PUBLISHED_SCHEMA).alias(
            "sent"
        )
        messages_df = merge_feeds(*record_dfs).select("topic", payload)
        return messages_df.select("topic", "sent.*").withColumnRenamed(
            "userid", "user_id"
        )

    def _publish_activities(self, activities_df: DataFrame, output: Output) -> None:
        self.file.broker.publish(
            to_activity_messages(activities_df),
            self.file.output_topic,
            output,
            "published/fused",
        )

    def _write_points(self, activities_df: DataFrame, output: Output) -> None:
        write_metrics(activities_df, output, self.file.metric_name)
        output.write_table(
            "posts",
            build_activity_posts(
                activities_df, self.file.points_per_post, self.file.metric_name
            ),
        )
