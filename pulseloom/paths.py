"""Escape and unescape file paths derived from untrusted data."""

import re
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks an empty path segment or a suffix added by escaping. This byte never occurs in valid UTF-8.
_PADDING_MARKER = "%FF"
_SUFFIX = ".json"

# Escaped segments that are too long for the file system are split across nested directories.
_MAX_SEGMENT_LENGTH = 200
_CONTINUATION_MARKER = "%FE/%FE"


def escape_path(path: str) -> str:
    """Escape any string as a Spark-readable relative path that is safe from directory traversal.

    No segment starts with a dot or underscore, which Spark treats as hidden. File names always end in
    ``.json`` and directory names never do, so they cannot collide. Typical recording names are unchanged.
    """
    escaped = "/".join(
        quote(segment, safe="@,") or _PADDING_MARKER for segment in path.split("/")
    )
    escaped = re.sub(
        r"(?<![^/])[._]|\.(?=json/)", lambda match: f"%{ord(match[0]):02X}", escaped
    )
    escaped = re.sub(
        f"[^/]{{{_MAX_SEGMENT_LENGTH}}}(?=[^/]{{{len(_SUFFIX)}}})",
        rf"\g<0>{_CONTINUATION_MARKER}",
        escaped,
    )
    return escaped if escaped.endswith(_SUFFIX) else escaped + _PADDING_MARKER + _SUFFIX


def unescape_path(path: Column) -> Column:
    """Reverse ``escape_path`` on a column of paths."""
    rejoined_path = F.replace(path, F.lit(_CONTINUATION_MARKER))
    return F.coalesce(
        F.try_url_decode(
            F.regexp_replace(
                rejoined_path, f"{_PADDING_MARKER}({re.escape(_SUFFIX)})?", ""
            )
        ),
        path,
    )
