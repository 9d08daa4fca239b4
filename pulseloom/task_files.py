"""Opening files from inside tasks, on any file system that PyArrow can reach."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 2**16


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Split a location that ``storage.qualify`` returned into its file system and its path there."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))


def open_input_stream(location: str) -> pa.NativeFile:
    """Open a file at a qualified location as a stream of its bytes, compressed or not."""
    files, path = resolve_file_system(location)
    return files.open_input_stream(path, compression=None, buffer_size=BUFFER_BYTES)


@contextmanager
def open_whole(root: str, relative_path: str) -> Iterator[pa.NativeFile]:
    """Open a file below a qualified folder for writing; it takes its name when closed."""
    files, folder = resolve_file_system(root)
    target = posixpath.join(folder, relative_path)
    draft = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}")
    files.create_dir(posixpath.dirname(target))
    with files.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    files.move(draft, target)
