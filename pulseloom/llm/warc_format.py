"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member for random access by offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

CHUNK_BYTES = 2**15
COMPRESSION_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def as_uri(url: str | None) -> str:
    """Percent-encode characters not allowed in a header. A missing URL becomes ``about:blank``."""
    return quote(url or "about:blank", safe=punctuation)


def decode_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's file offset, compressed length, header fields (lowercase keys) and content block."""
    for offset, length, member in _gzip_members(stream):
        start = 0
        while start < len(member):
            header_end = member.find(BLANK_LINE, start)
            if not member.startswith(b"WARC/", start) or header_end < 0:
                raise ValueError(f"no WARC record in the member at byte {offset}")
            lines = (
                line.partition(":")
                for line in member[start:header_end]
                .decode(errors="replace")
                .split("\r\n")[1:]
            )
            fields = {name.lower(): value.strip() for name, _, value in lines}
            block_start = header_end + len(BLANK_LINE)
            block_end = block_start + int(fields["content-length"])
            if block_end < block_start or not member.startswith(BLANK_LINE, block_end):
                raise ValueError(
                    f"a record in the member at byte {offset} has the wrong length"
                )
            yield offset, length, fields, member[block_start:block_end]
            start = block_end + len(BLANK_LINE)


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, buffer = 0, stream.read(CHUNK_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the archive ends inside the member at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(CHUNK_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length
