"""Executor-side writers for text files whose paths come from the data."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.paths import escape_path
from pulseloom.task_files import open_whole

_CURRENT = "_CURRENT"


def publish_files(chunks: DataFrame, folder: str, *, escape: bool = True) -> None:
    """Run ``write_files`` into a new numbered version under ``folder``, then mark that version as current.

    A rerun therefore replaces the whole set of files at once, and no stale files remain visible.
    Older versions are left to expire.
    """
    spark = chunks.sparkSession
    existing_versions = [
        int(path.rpartition("-")[2])
        for path in storage.glob_paths(spark, f"{folder}/edition-[0-9]*")
    ]
    version_name = f"edition-{max(existing_versions, default=0) + 1:06d}"
    write_files(chunks, f"{folder}/{version_name}", escape=escape)
    storage.write_text(spark, f"{folder}/{_CURRENT}", version_name)


def get_current_version_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder written by the last successful ``publish_files`` call."""
    return f"{folder}/{storage.read_text(spark, f'{folder}/{_CURRENT}')}"


def write_files(chunks: DataFrame, folder: str, *, escape: bool = True) -> None:
    """Write one file per ``file_path`` by concatenating its ``text`` chunks in ``piece_no`` order.

    Chunks are streamed from a sort that can spill to disk, so no file has to fit in memory. A file becomes
    visible only once complete, and overwrites any file of the same name. Disable ``escape`` only for paths
    that were read from a file system.
    """
    spark = chunks.sparkSession
    storage.make_folder(spark, folder)
    root = storage.qualify(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            with open_whole(root, escape_path(path) if escape else path) as stream:
                for _, text in file_rows:
                    stream.write(text.encode())
        return iter(())

    sorted_df = chunks.repartition("file_path").sortWithinPartitions(
        "file_path", "piece_no"
    )
    result_df = sorted_df.select("file_path", "text").mapInArrow(
        write_partition, "file_path string"
    )
    result_df.write.format("noop").mode("append").save()
