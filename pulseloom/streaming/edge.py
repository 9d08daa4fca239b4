"""Streaming job for the edge forwarder."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.jobs.edge import ForwarderSettings
from pulseloom.operators import edge
from pulseloom.operators.batching import assign_count_batches, get_pending_buffers
from pulseloom.sources.topics import subscribe
from pulseloom.streaming.base import Step, StreamJob


class EdgeForwarder(StreamJob):
    """Forwards messages to ``outbox`` in full batches; partially filled buffers persist across restarts.

    Messages must be in arrival order. Malformed messages go to ``quarantine``.
    """

    input_schema = schemas.EDGE_MESSAGES

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        settings: ForwarderSettings = ForwarderSettings(),
    ):
        super().__init__(spark, location)
        self.settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        return edge.parse_edge_messages(subscribe(stream, self.settings.topics)).drop(
            edge.PAYLOAD.column
        )

    def process(self, batch_df: DataFrame, step: Step) -> None:
        settings = self.settings
        parsed = materialize(batch_df)
        step.write_table("quarantine", edge.filter_unreadable_messages(parsed))

        incoming = settings.select(parsed).selectExpr(
            "*", "bigint(NULL) AS message_no", "false AS sent"
        )
        batched = assign_count_batches(
            step.with_carried("buffers", incoming), ["gateway"], settings.limits
        )
        released = batched.filter("released AND NOT sent").selectExpr(
            "*",
            "max(received_ms) OVER (PARTITION BY gateway, sensor, batch_no) AS released_ms",
        )
        passthrough_columns = [
            "message_id",
            "gateway",
            "batch_no",
            "batch_position",
            "released_ms",
        ]
        step.defer(lambda: settings.send(released, passthrough_columns, step.output))
        pending = (
            get_pending_buffers(batched)
            .drop("sent")
            .withColumnRenamed("released", "sent")
        )
        step.carry("buffers", pending.select(incoming.columns))

    def result(self) -> DataFrame:
        """Return the forwarded messages with their batch number, batch position and release time."""
        string_columns = [
            *edge.COMMON_KEYS,
            *self.settings.registry.columns,
            "topic",
            "iothub_msg_type",
        ]
        schema = "message_id bigint, gateway string, batch_no bigint, batch_position int, released_ms bigint"
        return self.read_output(
            "outbox",
            schema + "".join(f", {name} string" for name in string_columns),
            "json",
        )
