"""Operational monitoring queries for the device fleet."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import edge, envelope, flat, monitoring
from pulseloom.plans.edge import parsed_messages
from pulseloom.plans.intake import checked_envelopes, checked_requests
from pulseloom.sources.tables import load


def sensor_family_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and users per sensor for each of the three ingestion paths."""
    edge_user_id_col = edge.PAYLOAD.string(edge.COMMON_KEYS["user_id"], 1).alias(
        "user_id"
    )
    collector_readings = {
        "flat": flat.select_accepted_readings(checked_requests(spark, data_dir)),
        "envelope": envelope.kept_events(checked_envelopes(spark, data_dir)),
    }
    readings_by_source = {
        name: df.withColumnRenamed("event_type", "sensor")
        for name, df in collector_readings.items()
    }
    readings_by_source["edge"] = (
        parsed_messages(spark, data_dir)
        .filter("sensor != ''")
        .select("sensor", edge_user_id_col)
    )
    return monitoring.compute_sensor_volume(readings_by_source)


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received, accepted and dropped counts per collector and hour."""
    return monitoring.reconcile_intake(
        checked_requests(spark, data_dir), checked_envelopes(spark, data_dir)
    )


def forwarding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the throughput of each gateway."""
    return monitoring.compute_throughput(load(spark, data_dir, "delivery_log"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gateway delivery log against hub readings by day."""
    return monitoring.reconcile_deliveries(
        load(spark, data_dir, "delivery_log"), load(spark, data_dir, "hub_readings")
    )


def active_fleet_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active patients and bands per day and over the trailing week."""
    return monitoring.estimate_active_fleet(load(spark, data_dir, "hub_readings"))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate band-to-hub latency quantiles per sender, for tuning streaming watermarks."""
    return monitoring.summarise_arrival_delays(load(spark, data_dir, "hub_readings"))
