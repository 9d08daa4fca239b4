"""Streaming views of the hub's vital signs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.functions.times import MINUTE_MS, SECOND_MS
from pulseloom.models import novelty
from pulseloom.operators.latest import keep_latest
from pulseloom.operators.vitals import (
    CLOCK_TOLERANCE_MS,
    filter_locked_heart_rates,
    filter_on_time,
    usable_vitals,
)
from pulseloom.sinks.keyed import KeyedTable
from pulseloom.sinks.vitals import VitalsTable
from pulseloom.streaming.base import Step, StreamJob

_WATERMARK_SETTINGS = {
    # No-data micro-batches only apply the watermark, which the next batch with data does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Each state version holds a full batch of readings. Retries load older versions from the checkpoint.
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
}


class _TableUpsertJob(StreamJob):
    """Base class for jobs that upsert each micro-batch of the hub feed into a single table."""

    input_schema = schemas.HUB_READINGS
    table: KeyedTable

    def process(self, batch_df: DataFrame, step: Step) -> None:
        self.table.upsert(batch_df)

    def finish(self) -> None:
        """Compact the table into a single snapshot."""
        self.table.compact()

    def result(self) -> DataFrame:
        """Return the table's current rows."""
        return self.table.read()


class VitalsUpsertJob(_TableUpsertJob):
    """Maintains the deduplicated ``vitals`` table. Revisions are applied no matter how late they arrive."""

    ties_in_any_order = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = VitalsTable(spark, f"{self.location}/vitals")

    def process(self, batch_df: DataFrame, step: Step) -> None:
        self.table.load_from_hub(batch_df)


class LatestVitalsJob(_TableUpsertJob):
    """Maintains the ``board`` table with the latest reading per patient and event type.

    Readings timestamped far ahead of their arrival time are ignored, as they would mask valid ones for hours.
    """

    SCHEMA = (
        "user_id string, event_type string, device_id string, time_stamp bigint, "
        "received_ms bigint, measure double, message_id bigint"
    )

    ties_in_any_order = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        version_columns = ["time_stamp", *schemas.MESSAGE_ORDER]
        self.table = KeyedTable(
            spark,
            f"{self.location}/board",
            self.SCHEMA,
            ["user_id", "event_type"],
            version_columns,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = usable_vitals(stream).filter(
            f"time_stamp <= received_ms + {CLOCK_TOLERANCE_MS}"
        )
        return valid_df.select(self.table.columns)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        self.table.upsert(keep_latest(batch_df, self.table.keys, self.table.version))


class RollingHeartRate(_TableUpsertJob):
    """Maintains ``windows``: each patient's locked heart rates aggregated over sliding event-time windows.

    Windows are upserted on every change, so open windows are always up to date.
    """

    SCHEMA = "user_id string, window_ms bigint, readings bigint, mean_rate double, min_rate int, max_rate int"

    output_mode = "update"
    spark_settings = _WATERMARK_SETTINGS
    ties_in_any_order = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length_ms: int = MINUTE_MS,
        slide_ms: int = 10 * SECOND_MS,
    ):
        super().__init__(spark, location)
        self.window = F.window(
            "event_time", f"{length_ms} milliseconds", f"{slide_ms} milliseconds"
        )
        self.table = KeyedTable(
            spark,
            f"{self.location}/windows",
            self.SCHEMA,
            ["user_id", "window_ms"],
            ["readings"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _deduplicate_with_watermark(
                filter_locked_heart_rates(filter_on_time(usable_vitals(stream)))
            )
            .groupBy("user_id", self.window)
            .agg(
                F.count("*").alias("readings"),
                F.avg("rate").alias("mean_rate"),
                F.min("rate").alias("min_rate"),
                F.max("rate").alias("max_rate"),
            )
            .withColumn("window_ms", F.unix_millis("window.start"))
        )


class NoveltyAlerts(_TableUpsertJob):
    """Maintains ``alerts``: one row per message whose reading is outside the patient's usual range.

    Each usable reading is scored, then added to the baseline. Readings whose event type has no baseline yet
    go to ``unscored``. Input must be ordered by arrival time; micro-batch boundaries do not affect results.
    """

    SCHEMA = (
        "message_id bigint, user_id string, device_id string, event_type string, time_stamp bigint, "
        "measure double, usual_low double, usual_high double, own_readings bigint, side string"
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = KeyedTable(
            spark, f"{self.location}/alerts", self.SCHEMA, ["message_id"]
        )

    def process(self, batch_df: DataFrame, step: Step) -> None:
        readings_df = step.cache(usable_vitals(batch_df))
        new_counts_df = step.cache(novelty.tally(readings_df))
        histograms_df = materialize(
            new_counts_df.unionByName(step.recall("tallies", new_counts_df, "owner"))
        )
        step.shelve("tallies", novelty.compact_histograms(histograms_df), "owner")
        scored_df = novelty.flag_outliers(readings_df, histograms_df)
        step.write_table(
            "unscored",
            scored_df.filter("usual_low IS NULL").select(readings_df.columns),
        )
        step.defer(lambda: self.table.upsert(scored_df.filter("side IS NOT NULL")))


class WearSessions(StreamJob):
    """Writes ``sessions``: readings sessionized by user and device with an inactivity gap of ``gap_ms``."""

    input_schema = schemas.HUB_READINGS
    ties_in_any_order = True

    # Merging before the shuffle reduces a high-volume device's readings to a few sessions per task.
    spark_settings = _WATERMARK_SETTINGS | {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(self, spark: SparkSession, location: str, gap_ms: int = MINUTE_MS):
        super().__init__(spark, location)
        self.session = F.session_window("event_time", f"{gap_ms} milliseconds")

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings_df = filter_on_time(usable_vitals(stream)).select(
            "user_id", "device_id", "time_stamp", "message_id"
        )
        return (
            _deduplicate_with_watermark(readings_df)
            .groupBy("user_id", "device_id", self.session)
            .agg(
                F.min("time_stamp").alias("start_ms"),
                F.max("time_stamp").alias("end_ms"),
                F.count("*").alias("messages"),
            )
            .drop("session_window")
        )

    def process(self, batch_df: DataFrame, step: Step) -> None:
        step.write_table("sessions", batch_df)

    def finish(self) -> None:
        """Flush the sessions that the watermark has not yet closed from the query's state store."""
        with self.final_step() as step:
            if step.output.batch > 0:
                state_df = self.spark.read.load(
                    self.checkpoint, "statestore", batchId=step.output.batch - 1
                )
                agg_columns = ["min AS start_ms", "max AS end_ms", "count AS messages"]
                step.write_table(
                    "sessions",
                    state_df.select("value.*").selectExpr(
                        "user_id", "device_id", *agg_columns
                    ),
                )

    def result(self) -> DataFrame:
        """Return one row per session with its distinct message count."""
        schema = "user_id string, device_id string, start_ms bigint, end_ms bigint, messages bigint"
        return self.read_output("sessions", schema)


def _deduplicate_with_watermark(readings_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``event_time`` with a watermark that never drops an on-time reading.

    Input is ordered by arrival time. The watermark delay covers twice the clock skew tolerance, because one
    clock may advance the watermark by running that far ahead while another runs equally far behind.
    """
    # Streaming dropDuplicates shuffles every duplicate, so deduplicate locally first in case of mass redelivery.
    return (
        readings_df.mapInArrow(_deduplicate_within_batches, readings_df.schema)
        .withColumn("event_time", F.timestamp_millis("time_stamp"))
        .withWatermark("event_time", f"{2 * CLOCK_TOLERANCE_MS + 1} milliseconds")
        .dropDuplicates()
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
