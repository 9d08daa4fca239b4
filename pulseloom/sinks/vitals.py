"""The persisted vital-signs table."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators.vitals import VITAL_KEY, usable_vitals
from pulseloom.schemas import MESSAGE_ORDER
from pulseloom.sinks.keyed import KeyedTable

SCHEMA = (
    "user_id string, device_id string, event_type string, time_stamp bigint, message_id bigint, "
    "received_ms bigint, measure double, quality int, training_mode string, origin string"
)


class VitalsTable(KeyedTable):
    """Readings keyed by user, device, event type and timestamp, with their ``origin``: the hub or a recording."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, SCHEMA, VITAL_KEY, MESSAGE_ORDER)

    def load_from_hub(self, hub_readings: DataFrame) -> None:
        """Upsert valid readings, keeping the latest arrival per key regardless of load order."""
        self.upsert(usable_vitals(hub_readings).selectExpr("*", "'hub' AS origin"))

    def fill_from_recordings(self, readings: DataFrame) -> None:
        """Backfill missing readings. Their arrival columns are null, so any later hub reading overwrites them."""
        null_arrival_columns = [f"bigint(NULL) AS {column}" for column in MESSAGE_ORDER]
        self.insert_missing(
            readings.selectExpr("*", *null_arrival_columns, "'recording' AS origin")
        )
