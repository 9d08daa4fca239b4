"""Batch jobs that process sensor topics from edge sites."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pulseloom import schemas
from pulseloom.execution import materialize, materialize_partitioned, run_concurrently
from pulseloom.operators import edge
from pulseloom.operators.batching import BATCH_LIMITS, assign_count_batches
from pulseloom.operators.metrics import to_measurement_points
from pulseloom.registry import SensorRegistry
from pulseloom.sinks.posting import Sender, send_through_outbox
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import read_messages
from pulseloom.sources.topics import split_names, subscribe


@dataclass(frozen=True)
class ForwarderSettings:
    """Settings for forwarding gateway messages to the hub.

    Attributes:
        topics: The topics to read, separated by semicolons.
        sensors: The sensors to forward, separated by semicolons.
        limits: The batch size for each sensor.
        registry: The fields to forward for each sensor.
        message_type: Identifies the sender type to the hub.
        sender: Posts outbox messages to the hub. If ``None``, messages are only written to the outbox.
    """

    topics: str = "iot_band_heartRate; iot_band_rrInterval"
    sensors: str = "heartRate"
    limits: Mapping[str, int] = field(default_factory=BATCH_LIMITS.copy)
    registry: SensorRegistry = edge.GATEWAY_SENSORS
    message_type: str = "edge"
    sender: Sender | None = None

    def select(self, parsed: DataFrame) -> DataFrame:
        """Filter messages to the configured sensors and select the columns needed for buffering."""
        filtered = edge.select_sensors(parsed, split_names(self.sensors))
        return filtered.select(
            "message_id", "gateway", "received_ms", "sensor", "payload"
        )

    def send(
        self, messages: DataFrame, passthrough_cols: Sequence[str], output: Output
    ) -> DataFrame:
        """Map flushed messages to the hub schema, keeping ``passthrough_cols``, and send them through the outbox."""
        records = edge.to_hub_records(
            messages, passthrough_cols, self.message_type, self.registry
        )
        return send_through_outbox(records, output, self.sender)


def forward(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ForwarderSettings = ForwarderSettings(),
) -> DataFrame:
    """Forward each gateway's full batches to the hub, and return the outbox.

    Writes ``outbox`` (one JSON message per forwarded reading) and ``quarantine``.
    """
    out = Output(output)
    messages = subscribe(
        read_messages(spark, source, schemas.EDGE_MESSAGES), settings.topics
    )
    parsed = materialize(edge.parse_edge_messages(messages).drop(edge.PAYLOAD.column))

    def write_outbox() -> DataFrame:
        full_batches = assign_count_batches(
            settings.select(parsed), ["gateway"], settings.limits
        ).filter("released")
        return settings.send(full_batches, ["message_id", "gateway", "batch_no"], out)

    outbox, _ = run_concurrently(
        spark,
        [
            write_outbox,
            lambda: out.write_table(
                "quarantine", edge.filter_unreadable_messages(parsed)
            ),
        ],
    )
    return outbox


def write_raw(
    spark: SparkSession,
    source: str,
    output: str,
    registry: SensorRegistry = edge.RAW_SENSORS,
) -> DataFrame:
    """Store every sensor message, publish each measurement as a metric data point, and return the points.

    Writes ``sensors/<sensor>``, ``metrics`` and ``quarantine``.
    """
    out = Output(output)
    raw_registry = edge.to_raw_registry(registry)
    messages = read_messages(spark, source, schemas.EDGE_MESSAGES)
    validated = edge.validate_raw_messages(
        edge.parse_edge_messages(messages), raw_registry
    )
    by_sensor = materialize_partitioned(validated, "sensor")
    records = by_sensor.filter("sensor IS NOT NULL").selectExpr(
        "*", "sensor AS event_type"
    )
    rejected_messages = by_sensor.filter("sensor IS NULL").select(
        *messages.columns, "reason"
    )
    table_cols = raw_registry.table_columns(
        "message_id", "time_stamp", *edge.TAG_COLUMNS
    )
    points = to_measurement_points(
        records, raw_registry, [*edge.TAG_COLUMNS, "event_type"]
    )
    saved_points, *_ = run_concurrently(
        spark,
        [
            lambda: out.write_messages("metrics", points),
            lambda: Output(out.place("sensors")).write_routes(
                records, "sensor", table_cols
            ),
            lambda: out.write_table("quarantine", rejected_messages),
        ],
    )
    return saved_points
