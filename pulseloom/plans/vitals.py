"""Queries over the vital signs received by the hub."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import routing, vitals
from pulseloom.plans.common import run_stream_replay
from pulseloom.plans.models import fused_activities
from pulseloom.sources.tables import load
from pulseloom.streaming import vitals as live
from pulseloom.streaming.collectors import HubRouting


def hub_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stream of hub messages into the three vital-sign tables."""
    return run_stream_replay(spark, data_dir, "hub_readings", HubRouting)


def route_heartrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the heart-rate table from the hub's archive."""
    return routing.route(_load_hub_readings(spark, data_dir), "heartrate")


def route_rrinterval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the RR-interval table from the hub's archive."""
    return routing.route(_load_hub_readings(spark, data_dir), "rrinterval")


def route_skintemperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the skin-temperature table from the hub's archive."""
    return routing.route(_load_hub_readings(spark, data_dir), "skintemperature")


def asof_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each heart rate to the latest preceding skin temperature."""
    return vitals.pair_vitals(
        _load_hub_readings(spark, data_dir), "heartrate", "skintemperature", "backward"
    )


def asof_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each skin temperature to the next heart rate."""
    return vitals.pair_vitals(
        _load_hub_readings(spark, data_dir), "skintemperature", "heartrate", "forward"
    )


def asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each RR interval to the heart rate nearest in time."""
    return vitals.pair_vitals(
        _load_hub_readings(spark, data_dir), "rrinterval", "heartrate", "nearest"
    )


def vitals_minute_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's vital signs by minute."""
    return vitals.summarise_by_minute(
        vitals.deduplicate_vitals(_load_hub_readings(spark, data_dir))
    )


def heart_rate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart-rate variability per patient, band and five-minute window."""
    return vitals.compute_heart_rate_variability(
        vitals.deduplicate_vitals(_load_hub_readings(spark, data_dir), "rrinterval")
    )


def heart_rate_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's heart rate while sitting, walking and on stairs."""
    heart_rates = vitals.deduplicate_vitals(
        _load_hub_readings(spark, data_dir), "heartrate"
    )
    return vitals.summarise_heart_rate_by_activity(
        heart_rates, fused_activities(spark, data_dir)
    )


def vitals_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide normal ranges of each vital sign per training mode."""
    return vitals.estimate_normal_ranges(
        vitals.usable_vitals(_load_hub_readings(spark, data_dir))
    )


def vitals_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated vitals table from a stream with redelivered, resent and revised readings."""
    return run_stream_replay(
        spark, data_dir, "hub_readings", live.VitalsUpsertJob
    ).drop("origin")


def latest_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of each patient's latest readings."""
    return run_stream_replay(
        spark, data_dir, "hub_readings", live.LatestVitalsJob
    ).drop("message_id")


def wear_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings by inactivity gap to find when each band was worn."""
    return run_stream_replay(spark, data_dir, "hub_readings", live.WearSessions)


def heart_rate_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-patient heart-rate statistics over one-minute windows that slide every ten seconds."""
    return run_stream_replay(spark, data_dir, "hub_readings", live.RollingHeartRate)


def novelty_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that were anomalous for the patient, based on the model state at arrival time."""
    return run_stream_replay(spark, data_dir, "hub_readings", live.NoveltyAlerts)


def _load_hub_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "hub_readings")
