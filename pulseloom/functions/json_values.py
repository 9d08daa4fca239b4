"""Strict, typed access to untrusted JSON.

``from_json`` cannot distinguish ``69`` from ``"69"``, or a missing key from a null value, and ingestion
validation depends on both. Instead, the text is parsed once into a variant, and ``JsonObject`` extracts
typed fields from it. A field of the wrong type returns null; malformed data never raises an error.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline

MEMBER_MAP = "map<string,variant>"

_INTEGER = r"-?(0|[1-9][0-9]*)"
_NUMBER = _INTEGER + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_FRACTIONAL = "^(DECIMAL|DOUBLE)"

# Matches the next unquoted number after the previous match, skipping strings and punctuation.
_NEXT_BARE_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Randomly generated per application so that input cannot spoof it. Results do not depend on its value.
_END_SENTINEL = secrets.token_hex(12)


def with_json(
    df: DataFrame, text: Column | str, name: str, *, unwrap_lists: bool = False
) -> DataFrame:
    """Parse ``text`` into variant column ``name``, which is null unless the text is exactly one valid JSON value.

    With ``unwrap_lists``, an array is replaced by its first element. Duplicate keys keep their last value.
    Spark only supports this through a session-wide config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Wrap the text in an array and append a sentinel
    # to detect trailing content.
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    )
    paths = ["$[0][0]", "$[0]"] if unwrap_lists else ["$[0]"]
    candidates_sql = ", ".join(f"variant_get(_parsed, '{path}')" for path in paths)
    value = F.expr(
        f"""IF(variant_get(_parsed, '$[1]["{_END_SENTINEL}"]') IS NULL, NULL, coalesce({candidates_sql}))"""
    )
    return with_columns_no_inline(df.withColumn("_parsed", parsed), {name: value}).drop(
        "_parsed"
    )


def quote_numbers(text: Column | str) -> Column:
    """Quote every number in valid JSON text, so that values like ``72.50`` keep their original formatting."""
    return F.regexp_replace(text, _NEXT_BARE_NUMBER, '$1"$2"')


def to_json_message(*columns: Column | str) -> Column:
    """Serialize columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


class JsonObject:
    """Typed field accessors for a variant column. Keys are case-sensitive; non-object values have no fields."""

    def __init__(self, column: str):
        self.column = column

    def exists(self) -> Column:
        """Return whether the value is a JSON object."""
        return F.expr(
            f"try_variant_get({self.column}, '$', 'struct<_:variant>') IS NOT NULL"
        )

    def size(self) -> Column:
        """Return the number of keys, or 0 if the value is not an object."""
        return F.expr(
            f"greatest(size(try_variant_get({self.column}, '$', '{MEMBER_MAP}')), 0)"
        )

    def has(self, key: str) -> Column:
        """Return whether the key is present, even with a null value."""
        return F.expr(f"{self._get(key)} IS NOT NULL")

    def member(self, key: str) -> Column:
        """Extract a field of any type as a variant, for use with another ``JsonObject``."""
        return F.expr(self._get(key))

    def text(self, key: str) -> Column:
        """Extract a field of any type as a string, or null if it is missing or null."""
        return F.expr(self._get(key, "string"))

    def as_written(self, key: str, source: str) -> Column:
        """Like ``text``, but preserve number formatting from the raw JSON in column ``source``.

        The raw JSON may also be an array whose first element is the object. Parsing loses the formatting
        of decimals, exponents and ``-0``, so only those are re-read from the raw JSON.
        """
        is_lossy = F.expr(
            f"CASE {self._kind(key)} WHEN 'STRING' THEN false WHEN 'BIGINT' THEN {self._get(key, 'bigint')} = 0 "
            f"ELSE {self._kind(key)} RLIKE '{_FRACTIONAL}' END"
        )
        raw_values = [
            F.get_json_object(quote_numbers(source), f"{root}['{key}']")
            for root in ("$", "$[0]")
        ]
        return F.when(is_lossy, F.coalesce(*raw_values)).otherwise(self.text(key))

    def string(self, key: str, min_length: int = 0) -> Column:
        """Extract a JSON string of at least ``min_length`` characters."""
        # Any field can be cast to string, but only a JSON string can be cast to binary.
        value = f"string({self._get(key, 'binary')})"
        return F.expr(
            f"regexp_substr({value}, '(?s).{{{min_length},}}')" if min_length else value
        )

    def integer(self, key: str) -> Column:
        """Extract a 64-bit integer written without quotes, a decimal point or an exponent."""
        return F.expr(
            f"IF({self._kind(key)} = 'BIGINT', {self._get(key, 'bigint')}, NULL)"
        )

    def whole_number(self, key: str, data_type: str = "int") -> Column:
        """Extract a number truncated toward zero, or a quoted integer, if it fits in ``data_type``."""
        return F.expr(rf"""CASE WHEN {self._get(key, "string")} RLIKE r'^{_INTEGER}\z'
                        OR {self._kind(key)} RLIKE '{_FRACTIONAL}'
                      THEN {self._get(key, data_type)} END""")

    def number(self, key: str) -> Column:
        """Extract a finite number, quoted or unquoted, as a double."""
        number_text = rf"regexp_extract({self._get(key, 'string')}, r'^{_NUMBER}\z', 0)"
        # Removing infinities from a single-element array evaluates the field once; a conditional would do so twice.
        value = f"array(try_cast({number_text} AS double))"
        return F.expr(
            f"get(array_remove(array_remove({value}, double('inf')), double('-inf')), 0)"
        )

    def items(self, key: str) -> Column:
        """Extract a JSON array as an array of variants."""
        return F.expr(self._get(key, "array<variant>"))

    def _kind(self, key: str) -> str:
        return f"schema_of_variant({self._get(key)})"

    def _get(self, key: str, data_type: str = "variant") -> str:
        if not key or set(key) & set("\"'?\\"):
            raise ValueError(f"cannot address the key {key!r}")
        return f"""try_variant_get({self.column}, '$["{key}"]', '{data_type}')"""
