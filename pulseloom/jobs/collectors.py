"""Batch jobs that run the flat and envelope collectors on ingested requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize, materialize_partitioned, run_concurrently
from pulseloom.operators import buffers, envelope, flat
from pulseloom.operators.timer import with_closing_flush
from pulseloom.registry import BAND_SENSORS, SensorRegistry
from pulseloom.sinks.posting import Sender, send_through_outbox
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import read_messages


def collect_flat(
    spark: SparkSession,
    source: str,
    output: str,
    sender: Sender | None = None,
    *,
    period_ms: int = buffers.FLAT_FLUSH_MS,
    event_id: str = "collector",
    device_type: str = "band",
) -> DataFrame:
    """Validate flat requests, assign readings to flush windows, forward them to the hub and return them.

    Writes ``outbox`` (one JSON message per reading), ``quarantine``, ``flushes`` (reading counts per
    flush) and, if a sender is provided, ``refused`` (requests that the hub did not acknowledge).
    """
    out = Output(output)
    requests = read_messages(spark, source, schemas.REQUESTS)
    validated = materialize(
        flat.validate_flat_requests(requests, event_id, device_type)
    )
    readings = flat.select_accepted_readings(validated).filter(buffers.is_forwarded())
    messages = buffers.with_flush_window(readings, period_ms)
    run_concurrently(
        spark,
        [
            lambda: send_through_outbox(messages, out, sender),
            lambda: out.write_table("quarantine", flat.rejected_requests(validated)),
            lambda: out.write_table(
                "flushes", buffers.count_buffer_readings(readings, period_ms)
            ),
        ],
    )
    return messages


def collect_envelopes(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    period_ms: int = buffers.ENVELOPE_FLUSH_MS,
) -> DataFrame:
    """Parse form POST requests, flush them on each collector's timer, and return the flush report.

    Writes ``flushes`` (reading counts per flush, device and event type) and ``quarantine``. Every request
    that passes request-level validation counts toward the timer, even if all of its events are rejected.
    """
    out = Output(output)
    events = envelope.validate_envelopes(read_messages(spark, source, schemas.REQUESTS))
    validated = materialize(
        events.select(
            *flat.REQUEST_COLUMNS, "event_no", "device_id", "event_type", "reason"
        )
    )
    counts_per_request = (
        validated.filter("event_no > 0")
        .groupBy(*flat.REQUEST_COLUMNS, "device_id", "event_type")
        .agg(F.expr("count_if(reason IS NULL) AS readings"))
    )
    report = (
        with_closing_flush(counts_per_request, ["collector"], period_ms)
        .filter("readings > 0")
        .groupBy("collector", "flush_no", "device_id", "event_type", "flushed_ms")
        .agg(F.sum("readings").alias("readings"))
    )
    saved_report, _ = run_concurrently(
        spark,
        [
            lambda: out.write_table("flushes", report),
            lambda: out.write_table("quarantine", envelope.dropped_events(validated)),
        ],
    )
    return saved_report


def store_payloads(
    spark: SparkSession,
    source: str,
    output: str,
    registry: SensorRegistry = BAND_SENSORS,
) -> DataFrame:
    """Write one typed table per sensor from form POST requests, and return them as a single DataFrame."""
    events = envelope.validate_envelopes(
        read_messages(spark, source, schemas.REQUESTS), registry
    )
    common_cols = [
        "request_id",
        "event_no",
        "user_id",
        "device_id",
        "time_stamp",
        "training_mode",
    ]
    payloads = envelope.parse_typed_payloads(envelope.kept_events(events), registry)
    by_sensor = materialize_partitioned(
        payloads.select("event_type", *common_cols, *registry.columns), "event_type"
    )
    return Output(output).write_routes(
        by_sensor, "event_type", registry.table_columns(*common_cols)
    )
