"""Queries over the POST requests that phones send to the collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs.collectors import collect_envelopes, collect_flat, store_payloads
from pulseloom.operators import buffers, counters, envelope, flat
from pulseloom.operators.timer import compute_timer_flushes, with_flush
from pulseloom.plans.common import run_stream_replay, create_scratch_output
from pulseloom.registry import BAND_SENSORS
from pulseloom.sinks.posting import make_folder_sender
from pulseloom.sources.tables import load, load_messages, table_location
from pulseloom.storage import make_work_folder
from pulseloom.streaming.collectors import (
    EnvelopeCollector,
    FlatCollector,
    TimedForwarder,
)


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate all flat requests."""
    return flat.validate_flat_requests(load_messages(spark, data_dir, "flat_requests"))


def checked_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate all events in the envelope requests."""
    return envelope.validate_envelopes(
        load_messages(spark, data_dir, "envelope_requests")
    )


def flat_collector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical readings that the flat collector forwards to the hub."""
    output_dir = make_work_folder(spark, "flat-collector")
    sender = make_folder_sender(spark, f"{output_dir}/posted")
    outbox = collect_flat(
        spark, table_location(data_dir, "flat_requests"), output_dir, sender
    )
    return outbox.drop("window_ms")


def flat_collector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flat requests into the three vital-sign tables and return their rows."""
    readings = run_stream_replay(spark, data_dir, "flat_requests", FlatCollector)
    return readings.select("request_id", "target_table", *flat.READING_COLUMNS)


def flat_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected flat requests and return each with its first validation failure."""
    rejects = flat.rejected_requests(checked_requests(spark, data_dir))
    return create_scratch_output(spark, "flat-rejects").write_table(
        "quarantine", rejects
    )


def tracking_keepalives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handheld device, origin and time of each tracking keepalive."""
    return flat.extract_tracking_records(
        load_messages(spark, data_dir, "flat_requests")
    )


def flat_flush_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and valid readings per batch of each flat collector's request-driven timer."""
    period_ms = buffers.FLAT_FLUSH_MS
    flushes = compute_timer_flushes(
        load(spark, data_dir, "flat_requests"), ["collector"], period_ms
    )
    return (
        with_flush(checked_requests(spark, data_dir), flushes, ["collector"], period_ms)
        .groupBy("collector", "flush_no", "opened_ms", "flushed_ms")
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(reason IS NULL) AS readings"),
        )
    )


def flat_flush_timer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request-driven timer on a stream and return the flushed readings with their wait times."""
    return run_stream_replay(spark, data_dir, "flat_requests", TimedForwarder)


def flush_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect readings into arrays per flush, device and event type, in arrival order."""
    return buffers.collect_buffer_readings(
        flat.select_accepted_readings(checked_requests(spark, data_dir))
    )


def latest_reading_per_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the flat feed to the latest arrival per flush, device and event type."""
    return buffers.get_latest_per_buffer(
        flat.select_accepted_readings(checked_requests(spark, data_dir))
    )


def envelope_collector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the envelope collector and report reading counts per timer flush, device and event type."""
    source = table_location(data_dir, "envelope_requests")
    return collect_envelopes(
        spark, source, make_work_folder(spark, "envelope-collector")
    )


def envelope_collector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream envelope requests and count readings per arrival minute, device and event type."""
    return run_stream_replay(spark, data_dir, "envelope_requests", EnvelopeCollector)


def envelope_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per valid envelope event, with its data field count."""
    readings = envelope.kept_events(checked_envelopes(spark, data_dir))
    return readings.select(
        *envelope.EVENT_COLUMNS, envelope.DATA.size().alias("data_fields")
    )


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the envelope collector's rejected requests and dropped events."""
    rejects = envelope.dropped_events(checked_envelopes(spark, data_dir))
    return create_scratch_output(spark, "envelope-rejects").write_table(
        "quarantine", rejects
    )


def envelope_typed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve per-sensor tables as one wide DataFrame with typed columns."""
    source = table_location(data_dir, "envelope_requests")
    payloads = store_payloads(spark, source, make_work_folder(spark, "sensor-tables"))
    return payloads.select(
        "request_id", "event_no", "event_type", *BAND_SENSORS.columns
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings forwarded to or withheld from the hub, per flush and device."""
    return buffers.summarise_forwarding(
        envelope.kept_events(checked_envelopes(spark, data_dir))
    )


def daily_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total steps, calories and distance per band and day."""
    events = envelope.kept_events(checked_envelopes(spark, data_dir))
    return counters.sum_daily_increments(counters.extract_counter_readings(events))
