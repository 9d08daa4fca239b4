"""Upserts on plain Parquet."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseloom import storage, tiers
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.latest import keep_latest
from pulseloom.session import with_settings
from pulseloom.sources.tables import empty_table

# Target row count per merge task, since each task sorts all of its rows.
MERGE_ROWS_PER_TASK = 500_000


class KeyedTable:
    """A Parquet table that keeps the row with the highest ``version`` columns for each key.

    Each load is written to a numbered folder, and recent folders are compacted in tiers, so the cost of an upsert
    is roughly proportional to the load, regardless of table size or age. A load is visible only once its commit
    marker is written: an interrupted load leaves the table unchanged. On a version tie, the later load wins.
    Concurrent writers are not supported. Folders that ``read`` no longer scans can safely expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.version = list(version)

    def read(self) -> DataFrame:
        """Return the current rows. Rows in a compacted base are shuffled only if their key has since been upserted."""
        latest_part, snapshot = self._progress()
        parts = _parts_from_snapshot(snapshot, tiers.get_live_parts(latest_part))
        if not parts or not (
            parts[0] == snapshot or tiers.get_parts_to_compact(parts[0])
        ):
            return self._merged(self._scan(parts)).select(self.columns)
        base = self._scan(parts[:1])
        changes = self._scan(parts[1:])
        if len(parts) == 1:
            return base.select(self.columns)
        key_hash = F.xxhash64(*self.keys).alias("_key")
        changed_keys = SideTable(changes.select(key_hash).distinct())
        unchanged, stale = (
            changed_keys.join_to(base.select("*", key_hash), ["_key"], how)
            for how in ("left_anti", "left_semi")
        )
        return (
            self._merged(changes.unionByName(stale.drop("_key")))
            .unionByName(unchanged.drop("_key"))
            .select(self.columns)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones, creating the table if needed."""
        latest_part, snapshot = self._progress()
        load_df = df.select(
            *self.columns, F.lit(latest_part + 1).cast("bigint").alias("load_no")
        )
        next_live_parts = _parts_from_snapshot(
            snapshot, tiers.get_live_parts(latest_part + 1)
        )
        parts_to_merge = [
            part
            for part in _parts_from_snapshot(
                snapshot, tiers.get_live_parts(latest_part)
            )
            if part not in next_live_parts
        ]
        if tiers.get_parts_to_compact(latest_part + 1):
            load_df = self._merged(load_df.unionByName(self._scan(parts_to_merge)))
        with self._tasks_to_merge(parts_to_merge, load_df.sparkSession):
            self._commit(load_df, latest_part + 1, snapshot)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged."""
        latest_part, snapshot = self._progress()
        existing_keys = (
            self._scan(
                _parts_from_snapshot(snapshot, tiers.get_live_parts(latest_part))
            )
            .select(self.keys)
            .distinct()
        )
        self.upsert(shuffle_join(df, existing_keys, self.keys, "left_anti"))

    def compact(self) -> str:
        """Write a snapshot folder with one row per key, usable by any Parquet reader, and return its path."""
        latest_part, snapshot = self._progress()
        part = latest_part + 1
        with self._tasks_to_merge(
            _parts_from_snapshot(snapshot, tiers.get_live_parts(latest_part)),
            self.spark,
        ):
            self._commit(
                self.read().withColumn("load_no", F.lit(part).cast("bigint")),
                part,
                part,
            )
        return self._folder(part)

    @contextmanager
    def _tasks_to_merge(
        self, parts: list[int], writer_session: SparkSession
    ) -> Iterator[None]:
        """Increase scan and shuffle parallelism to limit task size. A stream has its own ``writer_session``."""
        n_tasks = (
            math.ceil(self._scan(parts).count() / MERGE_ROWS_PER_TASK) if parts else 0
        )
        if n_tasks <= self.spark.sparkContext.defaultParallelism:
            yield
            return
        scan_settings = {"spark.sql.files.minPartitionNum": str(n_tasks)}
        # The row count excludes the incoming load, so never go below the configured number of partitions.
        configured_partitions = int(
            writer_session.conf.get("spark.sql.shuffle.partitions")
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(max(n_tasks, configured_partitions)),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with with_settings(self.spark, scan_settings), with_settings(
            writer_session, shuffle_settings
        ):
            yield

    def _merged(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys, [*self.version, "load_no"])

    def _scan(self, parts: list[int]) -> DataFrame:
        schema = f"{self.schema}, load_no bigint"
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, parts))

    def _folder(self, part: int) -> str:
        return f"{self.location}/{part:010d}"

    def _progress(self) -> tuple[int, int]:
        """Return the latest part and snapshot. Two commit markers alternate, so a crash can only empty the older."""
        marker_paths = storage.glob_paths(self.spark, f"{self.location}/_notes/*")
        markers = [storage.read_text(self.spark, path) for path in marker_paths]
        return max(
            (tuple(json.loads(marker)) for marker in markers if marker), default=(0, 0)
        )

    def _commit(self, df: DataFrame, part: int, snapshot: int) -> None:
        df.write.parquet(self._folder(part), mode="overwrite")
        storage.write_text(
            self.spark,
            f"{self.location}/_notes/{part % 2}.json",
            json.dumps([part, snapshot]),
        )


def _parts_from_snapshot(snapshot: int, parts: list[int]) -> list[int]:
    """Replace the parts covered by the snapshot with the snapshot itself."""
    return sorted({max(part, snapshot) for part in parts})
