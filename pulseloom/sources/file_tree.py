"""Distributed listing and reading of text files on the executors, without collecting file names to the driver."""

import fnmatch
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom.execution import repartition_across_cores
from pulseloom.task_files import resolve_file_system

ANY_DEPTH = "**"
BLOCK_BYTES = 32 * 2**20
ROWS_PER_BATCH = 4096

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_LINE_SCHEMA = pa.schema(
    {"path": pa.string(), "block": pa.int64(), "line": pa.binary()}
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def list_files(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    """Return the relative ``path`` and ``size`` of each matching file under a fully qualified root.

    Each glob pattern matches one path segment, and the folders at each depth are listed in parallel.
    A trailing ``**`` pattern matches recursively. Names starting with a dot or an underscore are skipped.
    """
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size"
    )
    for depth, pattern in enumerate(patterns):
        entries = _expand_folders(
            repartition_across_cores(entries, "path") if depth else entries,
            root,
            pattern,
        )
    return entries.where("size IS NOT NULL")


def read_lines(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files into ``path``, ``block`` and ``line`` rows, contiguous and ordered within each block.

    Lines end at LF or CRLF, and a leading byte-order mark is dropped.
    """

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_file_system(root)

        def iter_lines() -> Iterator[tuple]:
            for path, start in _rows(batches):
                with io.BufferedReader(
                    file_system.open_input_file(f"{folder}/{path}")
                ) as stream:
                    yield from (
                        (path, start, line)
                        for line in _read_lines_in_range(
                            stream, start, start + block_bytes
                        )
                    )

        return _to_record_batches(iter_lines(), _LINE_SCHEMA)

    block_offsets = F.explode(F.expr(f"sequence(0L, size - 1, {block_bytes}L)")).alias(
        "block"
    )
    blocks = repartition_across_cores(
        files.where("size > 0").select("path", block_offsets), "path", "block"
    )
    return blocks.mapInArrow(read_blocks, from_arrow_schema(_LINE_SCHEMA)).withColumn(
        "line", F.col("line").cast("string")
    )


def _expand_folders(entries: DataFrame, root: str, pattern: str) -> DataFrame:
    """Replace each folder (an entry with a null size) with its contents that match the pattern."""
    is_recursive = pattern == ANY_DEPTH
    matches = re.compile(
        "|".join(map(fnmatch.translate, _expand_braces(pattern)))
    ).match

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        file_system, folder = resolve_file_system(root)
        prefix = folder.rstrip("/") + "/"
        for path, size in _rows(batches):
            if size is None:
                for entry in file_system.get_file_info(
                    fs.FileSelector(prefix + path, recursive=is_recursive)
                ):
                    relative_path = entry.path.removeprefix(prefix)
                    if matches(entry.base_name) and not re.search(
                        "(^|/)[._]", relative_path
                    ):
                        yield relative_path, entry.size if entry.is_file else None
            elif is_recursive:
                yield path, size

    return entries.mapInArrow(
        lambda batches: _to_record_batches(iter_entries(batches), _ENTRY_SCHEMA),
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def _expand_braces(pattern: str) -> list[str]:
    """Expand brace alternatives such as ``{a,b}`` into separate patterns."""
    if not (brace_match := re.search(r"\{([^{}]*)}", pattern)):
        return [pattern]
    prefix = pattern[: brace_match.start()]
    suffix = pattern[brace_match.end() :]
    return [
        expanded
        for option in brace_match[1].split(",")
        for expanded in _expand_braces(prefix + option + suffix)
    ]


def _read_lines_in_range(
    stream: io.BufferedReader, start: int, end: int
) -> Iterator[bytes]:
    if start:
        stream.seek(start - 1)
        start += len(stream.readline()) - 1
    while start < end and (raw_line := stream.readline()):
        if line := raw_line if start else raw_line.removeprefix(_BYTE_ORDER_MARK):
            yield line.removesuffix(b"\n").removesuffix(b"\r")
        start += len(raw_line)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, ROWS_PER_BATCH)
    )
