"""Read and write WARC archives of web pages, deduplicating payloads on write."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom import storage
from pulseloom.execution import materialize, repartition_across_cores
from pulseloom.functions.values import deterministic_uuid
from pulseloom.llm.columnar import ROW_OVERHEAD_BYTES, slice_text_batches
from pulseloom.llm.texts import text_or_empty
from pulseloom.llm.warc_format import BLANK_LINE, as_uri, decode_records, encode_record
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.task_files import open_input_stream, open_whole

SLICE_BYTES = 2**21
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_ms": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``). Return each ``archive`` and its size.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the rest as revisits. The optional ``time_column`` holds the capture time in epoch milliseconds.
    A file gets its final name only once complete, and a retried task overwrites its own files. Other files are
    left untouched, so use the returned list to identify the archives from this run.

    Null html defaults to an empty payload, a null URL to ``about:blank`` and a null time to the epoch. Long
    pages are not truncated. Duplicate rows produce identical records, and a row with a null id is always a
    response. Empty input produces no archives.
    """
    spark = pages.sparkSession
    storage.make_folder(spark, output_dir)
    root = storage.qualify(spark, output_dir)
    captures = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        F.coalesce(F.col(time_column) if time_column else F.lit(None), F.lit(0))
        .cast("long")
        .alias("fetched_ms"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    captures = captures.withColumn(
        "uuid", deterministic_uuid("page_id", "url", "fetched_ms", "digest")
    )

    by_digest = captures.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    ).groupBy("digest")
    original = F.min(F.struct("page_id", "url", "fetched_ms", "uuid")).alias("original")
    originals = SideTable(
        by_digest.agg(original, F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_text_batches(batches, SLICE_BYTES, "payload")
            for row in batch.to_pylist()
        )
        records = map(_encode_capture_record, rows)
        file_numbers = count()
        for first_record in records:
            name = f"pages-{TaskContext.get().partitionId():06d}-{next(file_numbers):04d}.warc.gz"
            with open_whole(root, name) as stream:
                bytes_written = stream.write(
                    _encode_warcinfo_record(root, name) + first_record
                )
                while bytes_written < archive_bytes and (record := next(records, None)):
                    bytes_written += stream.write(record)
            yield pa.record_batch(
                {"archive": [f"{root}/{name}"], "n_bytes": [bytes_written]}
            )

    with_originals = originals.join_to(captures, ["digest"], "left")
    return materialize(
        with_originals.mapInArrow(write_partition, "archive string, n_bytes long")
    )


def read_archives(archives: DataFrame, *, with_payloads: bool = True) -> DataFrame:
    """Stream response and revisit records from the ``.warc.gz`` files listed in the ``archive`` column.

    The output follows ``RECORD_SCHEMA``. A response's size and SHA-256 are computed from the bytes read; a
    revisit has its declared digest and no payload. A corrupt archive fails the job with an error naming the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for row in _read_captures(archive):
                rows.append(row if with_payloads else row | {"payload": None})
                batch_bytes += (row["payload_bytes"] or 0) + ROW_OVERHEAD_BYTES
                if batch_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return repartition_across_cores(archives.select("archive"), "archive").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich materialized revisit records with their response's ``payload_bytes`` and page id (``refers_to``)."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload_bytes"
    )
    referenced = shuffle_join(
        originals, revisits.select("original_id").distinct(), ["original_id"]
    )
    resolved = SideTable(referenced.distinct()).join_to(
        revisits.drop("payload_bytes"), ["original_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _encode_capture_record(row: dict) -> bytes:
    original = row["original"]
    page_id = row["page_id"]
    is_revisit = (
        original is not None and page_id is not None and original["page_id"] < page_id
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{row['uuid']}>",
        "WARC-Date": _format_warc_date(row["fetched_ms"]),
        "WARC-Target-URI": as_uri(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{original['uuid']}>",
            "WARC-Refers-To-Target-URI": as_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["fetched_ms"]),
        }
    http_header = HTTP_HEADER_TEMPLATE.format(len(row["payload"])).encode()
    return encode_record(
        fields, http_header if is_revisit else http_header + row["payload"]
    )


def _encode_warcinfo_record(root: str, name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{root}/{name}').urn}>",
        "WARC-Date": _format_warc_date(0),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: pulseloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_warc_date(epoch_ms: int) -> str:
    return (
        (_EPOCH + timedelta(milliseconds=epoch_ms))
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )


def _read_captures(archive: str) -> Iterator[dict]:
    try:
        with open_input_stream(archive) as stream:
            for offset, length, fields, block in decode_records(stream):
                if fields["warc-type"] in ("response", "revisit"):
                    yield {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    } | _parse_capture(fields, block)
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(f"{archive} is damaged: {error!r}") from error


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    payload = None
    if fields["warc-type"] == "response":
        payload = block.partition(BLANK_LINE)[2]
        declared_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        if len(declared_digest) == len(digest) and declared_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "original_id": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "fetched_ms": (datetime.fromisoformat(fields["warc-date"]) - _EPOCH)
        // timedelta(milliseconds=1),
        "payload_digest": digest or None,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
