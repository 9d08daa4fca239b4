"""JSON-lines recordings saved by phones, as files or packed into an archive table."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import storage
from pulseloom.execution import materialize
from pulseloom.operators.numbering import number_runs
from pulseloom.paths import unescape_path
from pulseloom.sources.file_tree import ANY_DEPTH, BLOCK_BYTES, list_files, read_lines

_WILDCARD = re.compile(r"[*?\[{]")

Parser = Callable[[DataFrame], DataFrame]


class Recordings(ABC):
    """A set of recordings, each identified by a relative ``file_path``.

    Attributes:
        has_safe_names: Whether the paths can be written to a file system without escaping.
    """

    has_safe_names = False

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per ``file_path``, including empty recordings."""

    @abstractmethod
    def lines(self, parse: Parser = lambda lines: lines) -> DataFrame:
        """Return one row per line, with ``file_path``, 1-based ``line_no`` and ``line``.

        Lines end at LF or CRLF, and a leading byte-order mark is dropped. They are read once and
        materialized, along with any columns that ``parse`` adds.
        """


class RecordingArchive(Recordings):
    """Recordings stored in a table of ``file_path`` and ``file_text``, suitable for fleet-scale data."""

    def __init__(self, archive: DataFrame):
        self._archive = archive

    def files(self) -> DataFrame:
        return self._archive.select("file_path")

    def lines(self, parse: Parser = lambda lines: lines) -> DataFrame:
        text = F.regexp_replace("file_text", "^\ufeff", "")
        line_array = F.split(F.regexp_replace(text, r"\r?\n\z", ""), r"\r?\n")
        exploded = self._archive.filter(text != "").select(
            "file_path", F.posexplode(line_array)
        )
        return materialize(
            parse(
                exploded.selectExpr(
                    "file_path", "bigint(pos + 1) AS line_no", "col AS line"
                )
            )
        )


class RecordingFiles(Recordings):
    """Recordings read from a single file, the top level of a folder, or a glob pattern.

    File paths are relative to the location's last folder before any wildcard. With ``tree``, the
    location is a folder written by ``sinks.files``: it is read recursively and paths are unescaped.
    A missing location raises ``FileNotFoundError``; an empty folder yields no recordings.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        tree: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ):
        segments = storage.qualify(spark, location).split("/")
        if storage.is_folder(spark, location):
            root_segments = segments
            patterns = ["*", ANY_DEPTH] if tree else ["*"]
        else:
            root_segments = list(
                takewhile(lambda segment: not _WILDCARD.search(segment), segments[:-1])
            )
            patterns = segments[len(root_segments) :]
        self.has_safe_names = not tree
        self._block_bytes = block_bytes
        self._root = "/".join(root_segments)
        self._files = list_files(spark, self._root, patterns)
        if root_segments != segments and (
            not storage.is_folder(spark, self._root) or self._files.isEmpty()
        ):
            raise FileNotFoundError(f"no recordings at {location}")

    def files(self) -> DataFrame:
        return self._named(self._files.select("path"))

    def lines(self, parse: Parser = lambda lines: lines) -> DataFrame:
        # Large files are read in parallel blocks, so line numbers are derived from per-block line counts.
        raw_lines = self._named(read_lines(self._files, self._root, self._block_bytes))
        return number_runs(
            parse(raw_lines), ["file_path"], F.col("block"), "line_no"
        ).drop("block", "last_line_no")

    def _named(self, df: DataFrame) -> DataFrame:
        path = F.col("path")
        return df.withColumn(
            "file_path", path if self.has_safe_names else unescape_path(path)
        ).drop("path")
