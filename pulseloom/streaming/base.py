"""Shared infrastructure for streaming jobs: idempotent writes and state kept between micro-batches.

Jobs use Spark's built-in stateful operators where possible. Timers, count-based buffers and alignment
have none, and keyed Python state would send all rows for a hot key (a collector or account) through
one task. Those jobs instead save pending rows to a state table, union them with the next micro-batch
and run the same parallel operators as the batch jobs.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pulseloom import storage, tiers
from pulseloom.execution import cached, run_concurrently
from pulseloom.operators.joins import SideTable
from pulseloom.session import with_settings
from pulseloom.sinks.tables import Output
from pulseloom.sources.tables import empty_table, read_table


class Step:
    """Context for one micro-batch: its previous state, next state and deferred writes.

    State alternates between two folders. A batch reads one and overwrites the other, so a retry sees
    the same input and old state does not accumulate. Cold state that most batches do not need, such
    as that of idle users, is stored separately in tiers that are rarely rewritten.

    Attributes:
        output: Writer for this batch's partition of each output.
        final: True for the step that runs after the input ends. No state is saved in that step.
        notes: Small JSON-serializable metadata passed from batch to batch.
    """

    def __init__(
        self, spark: SparkSession, location: str, batch_id: int, *, final: bool = False
    ):
        self.output = Output(location, batch_id)
        self.final = final
        self._spark = spark
        self._shelves = Output(f"{location}/shelves")
        self._inherited = (
            Output(f"{location}/state/{(batch_id - 1) % 2}") if batch_id else None
        )
        self._bequeathed = Output(f"{location}/state/{batch_id % 2}")
        self._pending: list[Callable[[], object]] = []
        self._caches = ExitStack()
        self.notes = {}
        if self._inherited:
            self.notes = json.loads(
                storage.read_text(spark, self._inherited.place("notes.json"))
            )

    def __enter__(self) -> "Step":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._caches:
            if exc_value is None:
                run_concurrently(self._spark, self._pending)
                if not self.final:
                    metadata_json = json.dumps(
                        self.notes | {"batch_id": self.output.batch}
                    )
                    storage.write_text(
                        self._spark, self._bequeathed.place("notes.json"), metadata_json
                    )

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until this step's writes complete."""
        return self._caches.enter_context(cached(df))

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the named state table from the previous batch."""
        if self._inherited is None:
            return df
        return df.unionByName(
            read_table(self._spark, self._inherited.place(name), df.schema)
        )

    def carry(self, name: str, df: DataFrame) -> None:
        """Save rows as state for the next batch."""
        if not self.final:
            self.defer(partial(self._bequeathed.write_table, name, df))

    def shelve(self, name: str, df: DataFrame, key: str) -> None:
        """Upsert rows into cold state, replacing all stored rows with the same ``key`` values."""
        if not self.final:
            part = self.output.batch + 1
            to_compact = self._shelved(
                name, df.schema, tiers.get_parts_to_compact(part)
            )
            merged = _keep_latest_part_per_key(
                df.withColumn("_part", F.lit(part).cast("bigint")).unionByName(
                    to_compact
                ),
                key,
            )
            self.defer(
                partial(self._shelves.write_table, f"{name}/{tiers.slot(part)}", merged)
            )

    def recall(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Load cold state from earlier batches for the ``key`` values in ``df``, with the same columns."""
        cold_state = self._shelved(
            name, df.schema, tiers.get_live_parts(self.output.batch)
        )
        if self.output.batch:
            cold_state = _keep_latest_part_per_key(
                SideTable(df.select(key).distinct()).join_to(
                    cold_state, [key], "left_semi"
                ),
                key,
            )
        return cold_state.select(df.columns)

    def write_table(self, name: str, df: DataFrame) -> None:
        """Append rows to a Parquet output."""
        self.defer(partial(self.output.write_table, name, df))

    def write_messages(self, name: str, df: DataFrame) -> None:
        """Append rows to a folder of JSON messages."""
        self.defer(partial(self.output.write_messages, name, df))

    def defer(self, action: Callable[[], object]) -> None:
        """Schedule an action to run at the end of the step, concurrently with its other writes."""
        self._pending.append(action)

    def advance_clock(self, df: DataFrame) -> int:
        """Update and return the maximum ``received_ms`` across ``df`` and all earlier batches."""
        max_received_ms = df.agg(F.max("received_ms")).first()[0]
        self.notes["clock_ms"] = max(
            self.notes.get("clock_ms", 0), max_received_ms or 0
        )
        return self.notes["clock_ms"]

    def _shelved(self, name: str, schema: StructType, parts: list[int]) -> DataFrame:
        part_schema = StructType([*schema]).add("_part", "long")
        folders = [self._shelves.place(f"{name}/{tiers.slot(part)}") for part in parts]
        return (
            self._spark.read.schema(part_schema).parquet(*folders)
            if parts
            else empty_table(self._spark, part_schema)
        )


def _keep_latest_part_per_key(df: DataFrame, key: str) -> DataFrame:
    return (
        df.selectExpr("*", f"max(_part) OVER (PARTITION BY {key}) AS _last")
        .filter("_part = _last")
        .drop("_last")
    )


class StreamJob(ABC):
    """A streaming job that stores its outputs, state and checkpoint under one location.

    Attributes:
        input_schema: The schema of the input stream.
        output_mode: The output mode of the plan that ``prepare`` builds.
        spark_settings: Spark settings that apply to this query only.
        ties_in_any_order: True if rows with the same arrival time may be processed in any order and in different
            micro-batches. A replay may then split them across batches; otherwise it keeps them in one.
    """

    input_schema: str
    output_mode = "append"
    spark_settings: Mapping[str, str] = {}
    ties_in_any_order = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Output(location).location.rstrip("/")

    @property
    def checkpoint(self) -> str:
        """The streaming query's checkpoint location."""
        return f"{self.location}/checkpoint"

    def start(
        self,
        stream: DataFrame,
        after_batch: Callable[[], None] | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. ``trigger`` is passed to the writer.

        ``after_batch`` runs at the end of each micro-batch, before the query polls for more input.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.run_batch(batch_df, batch_id)
            if after_batch:
                after_batch()

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(handle_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with with_settings(self.spark, self.spark_settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        with Step(self.spark, self.location, batch_id) as step:
            self.process(batch_df, step)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, step: Step) -> None:
        """Transform one micro-batch of prepared rows and schedule its writes."""

    def finish(self) -> None:
        """Flush pending results after the input has ended and the query has stopped.

        State is left unchanged: if the job is later resumed, its next batch overwrites these rows.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output."""

    def final_step(self) -> Step:
        """Create the step that follows the last completed micro-batch."""
        metadata_paths = storage.glob_paths(
            self.spark, f"{self.location}/state/*/notes.json"
        )
        completed_batch_ids = [
            json.loads(storage.read_text(self.spark, path))["batch_id"]
            for path in metadata_paths
        ]
        return Step(
            self.spark,
            self.location,
            max(completed_batch_ids, default=-1) + 1,
            final=True,
        )

    def drain(self) -> None:
        """Run ``process`` on an empty batch as the final step."""
        with self.final_step() as step:
            self.process(self.prepare(empty_table(self.spark, self.input_schema)), step)

    def read_output(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read all batches of the named output with the given schema."""
        path = f"{self.location}/{name}"
        if not storage.is_folder(self.spark, path):
            return empty_table(self.spark, schema)
        return self.spark.read.load(path, file_format, schema).drop("batch")
