"""Vectorised formatting of chat turns into training text with a loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.llm.columnar import (
    ROW_OVERHEAD_BYTES,
    as_lists,
    byte_lengths,
    split_by_weight,
    offsets,
    segment_indices,
)
from pulseloom.llm.texts import text_or_empty
from pulseloom.operators.joins import SideTable

BUFFER_BYTES = 2**21
SECTION_TURNS = 1024
PART_BYTES = 2**22

FORMATTED_SCHEMA = "conv_id long, section long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opener``, role, ``divider``, text, ``closer`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of any marker. This prevents marker injection and is reversible with ``unescape``.
    """

    opener: str = "<turn>"
    divider: str = "<text>"
    closer: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        reserved = {marker[:1] for marker in self.markers} | {"\\"}
        if any(
            len(marker) < 2 or marker[0] == "\\" or reserved & set(marker[1:])
            for marker in self.markers
        ):
            raise ValueError(
                "a marker needs two characters, no backslash, and no marker's first character inside it"
            )
        if sum(
            marker.startswith(prefix)
            for marker in self.markers
            for prefix in self.markers
        ) > len(self.markers):
            raise ValueError("no marker may begin with another")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings that delimit a turn."""
        return self.opener, self.divider, self.closer

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and markers in an array of strings."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for marker in self.markers:
            texts = pc.replace_substring(texts, marker, f"{marker[0]}\\{marker[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into ``(role, text)`` pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, flags=re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = SECTION_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation normally produces one row with its ``text``, ``n_turns`` and ``loss_spans``: the
    half-open code point ranges covering the text of ``loss_roles`` turns. Large conversations are distributed
    across tasks in sections of ``section_turns`` turn numbers and split into parts of about ``part_bytes``.
    Concatenate the rows by ``section`` (nulls last) and ``part`` to get the full text. Turns are never split.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn div {section_turns}").alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    row_bytes = F.octet_length("role") + F.octet_length("text") + ROW_OVERHEAD_BYTES
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    byte_offset = (
        F.sum(row_bytes).over(section_window.rowsBetween(Window.unboundedPreceding, 0))
        - row_bytes
    )
    per_part = rows.withColumn("part", F.floor(byte_offset / part_bytes)).groupBy(
        "conv_id", "section", "part"
    )
    parts = per_part.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
        F.sum(row_bytes).alias("n_bytes"),
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_weight(
                batch["n_bytes"].to_numpy(), BUFFER_BYTES
            ):
                yield _build_formatted_batch(batch.slice(start, stop - start), template)

    return parts.mapInArrow(format_batches, FORMATTED_SCHEMA)


def audit_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums of each one's training content.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Parts are streamed rather than collected in memory.
    """
    return _audit_partitions(formatted.repartition("conv_id"), template)


def format_and_audit(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = SECTION_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the result of ``format_conversations`` followed by ``audit_formatted``, with one fewer shuffle.

    Single-section conversations are audited in the task that formatted them. Only conversations whose
    turn numbers indicate that they may span tasks are shuffled again.
    """
    # Use a struct as a null-safe join key, so rows with a null id stay together.
    keyed = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("conversation")
    )
    outside_section_zero = keyed.filter(
        f"turn IS NULL OR turn <= {-section_turns} OR turn >= {section_turns}"
    )
    keys_to_shuffle = SideTable(outside_section_zero.select("conversation").distinct())

    def format_subset(how: str) -> DataFrame:
        subset = keys_to_shuffle.join_to(keyed, ["conversation"], how)
        return format_conversations(
            subset, template, section_turns=section_turns, part_bytes=part_bytes
        )

    return _audit_partitions(format_subset("left_anti"), template).union(
        audit_formatted(format_subset("left_semi"), template)
    )


def _audit_partitions(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Audit conversations without a shuffle. All parts of a conversation must be in the same partition."""

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = {"long": pa.int64(), "string": pa.string()}
        schema = pa.schema(
            [
                (name, arrow_types[dtype])
                for name, dtype in map(str.split, AUDIT_SCHEMA.split(","))
            ]
        )
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *_compute_digests(group, template))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(rows, 4096):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    ordered = formatted.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return ordered.select("conv_id", "text", "loss_spans").mapInArrow(
        audit_batches, AUDIT_SCHEMA
    )


def _build_formatted_batch(
    parts: pa.RecordBatch, template: ChatTemplate
) -> pa.RecordBatch:
    """Scatter the five segments of every turn into one buffer that backs the text column without another copy."""
    turns = parts["turns"].flatten()
    n_turns = pc.list_value_length(parts["turns"]).to_numpy().astype(np.int64)
    segments = [
        pa.repeat(template.opener, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.divider, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.closer + "\n", len(turns)),
    ]
    stride, text_idx = len(segments), 3

    lengths = np.column_stack([byte_lengths(segment) for segment in segments])
    byte_offsets = offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        buffer_view[segment_indices(byte_offsets[i:-1:stride], lengths[:, i])] = (
            _string_bytes(segment)
        )
    bounds = pa.array(byte_offsets[offsets(n_turns) * stride], pa.int32())
    text = pa.StringArray.from_buffers(len(parts), bounds.buffers()[1], buffer)

    char_offsets = offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    part_starts = np.repeat(char_offsets[offsets(n_turns)[:-1] * stride], n_turns)
    span_bounds = [
        char_offsets[text_idx::stride] - part_starts,
        char_offsets[text_idx + 1 :: stride] - part_starts,
    ]
    has_loss = pc.is_in(turns.field("role"), pa.array(template.loss_roles, pa.string()))
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"]).filter(has_loss)
    n_spans = np.diff(
        offsets(has_loss.to_numpy(zero_copy_only=False))[offsets(n_turns)]
    )

    keys = {name: parts[name] for name in ("conv_id", "section", "part")}
    return pa.record_batch(
        keys
        | {"n_turns": n_turns, "text": text, "loss_spans": as_lists(n_spans, spans)}
    )


def _string_bytes(strings: pa.StringArray) -> np.ndarray:
    _, offsets_buffer, data_buffer = strings.buffers()
    start, stop = np.frombuffer(offsets_buffer, np.int32)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data_buffer, np.uint8)[start:stop]


def _compute_digests(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
