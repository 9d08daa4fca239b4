"""Queries over the sensor topics of the edge sites."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.execution import materialize
from pulseloom.jobs.edge import forward, write_raw
from pulseloom.operators import edge
from pulseloom.operators.batching import summarise_batches, assign_count_batches
from pulseloom.plans.common import run_stream_replay
from pulseloom.registry import Field
from pulseloom.sources.tables import load_messages, table_location
from pulseloom.storage import make_work_folder
from pulseloom.streaming.edge import EdgeForwarder


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edge messages with their parsed payload fields and sensor type."""
    return edge.parse_edge_messages(load_messages(spark, data_dir, "edge_messages"))


def edge_forwarder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heart-rate messages that the gateways forward in batches of ten."""
    return forward(
        spark,
        table_location(data_dir, "edge_messages"),
        make_work_folder(spark, "forwarder"),
    )


def edge_forwarder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming forwarder and return heart-rate messages with their batch position and release time."""
    return run_stream_replay(spark, data_dir, "edge_messages", EdgeForwarder)


def raw_writer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time-series point per measured field, with tags flattened into columns."""
    points = write_raw(
        spark,
        table_location(data_dir, "edge_messages"),
        make_work_folder(spark, "raw-writer"),
    )
    tags = (
        "user_id",
        "device_id",
        "device_type",
        "event_id",
        "event_type",
        "training_mode",
    )
    return points.selectExpr(
        "message_id",
        "name AS metric",
        "timestamp AS time_stamp",
        "value AS metric_value",
        *[f"tags.{tag} AS {tag}" for tag in tags],
    )


def edge_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed vital-sign records, extending the gateway registry with RR interval and skin temperature."""
    registry = edge.GATEWAY_SENSORS.with_sensor(
        "rrinterval", Field("interval", "rr_interval", "double")
    )
    registry = registry.with_sensor(
        "skintemperature", Field("temperature", "temperature", "double")
    )
    return edge.to_typed_records(parsed_messages(spark, data_dir), registry)


def device_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise count-based batches per gateway, device and sensor, including pending partial batches."""
    device_id_col = edge.PAYLOAD.string(edge.COMMON_KEYS["device_id"]).alias(
        "device_id"
    )
    messages = parsed_messages(spark, data_dir).select(
        "message_id", "received_ms", "gateway", "sensor", device_id_col
    )
    keys = ["gateway", "device_id"]
    return summarise_batches(
        assign_count_batches(materialize(messages.dropna()), keys), keys
    )
