"""Repair, audit, time-shift and order the lines of phone recording files for replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.json_values import MEMBER_MAP, JsonObject, with_json
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.numbering import number_rows
from pulseloom.operators.series import with_series_columns, span_index

# Phones sometimes write a literal "null" at the start or end of a line.
STRAY_CHARACTERS = "nul"

# Large files are processed in chunks of this many lines.
LINES_PER_PART = 50_000

_TIMESTAMP_MEMBER = r'([{,]\s*"timestamp"\s*:\s*)-?[0-9]+'


def repair_line(line: Column | str) -> Column:
    """Strip the stray characters from both ends of a line."""
    return F.btrim(line, F.lit(STRAY_CHARACTERS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``time_stamp``, null unless the repaired line is a JSON object with an integer timestamp."""
    record = JsonObject("_record")
    parsed = with_json(lines, repair_line("line"), record.column)
    return parsed.select(
        *lines.columns, record.integer("timestamp").alias("time_stamp")
    )


def replace_timestamp(line: Column | str, time_stamp: Column) -> Column:
    """Repair a parseable line and replace its timestamp.

    Normally only the digits change. If a nested ``timestamp`` field or an escaped key makes the
    regex match ambiguous, the object is re-serialised with its other values unchanged.
    """
    text = repair_line(line)
    is_unambiguous = (
        F.regexp_count(text, F.lit(_TIMESTAMP_MEMBER)) == 1
    ) & ~text.rlike(r"\\u00[67]")
    patched = F.regexp_replace(
        text, _TIMESTAMP_MEMBER, F.concat(F.lit("$1\\"), time_stamp.cast("string"))
    )
    members = F.transform_values(
        F.try_parse_json(text).cast(MEMBER_MAP),
        lambda key, value: F.when(
            key == "timestamp", time_stamp.cast("variant")
        ).otherwise(value),
    )
    return F.when(is_unambiguous, patched).otherwise(F.to_json(members))


def rebase(parsed: DataFrame, now_ms: int) -> DataFrame:
    """Add ``new_time_stamp`` to parseable lines, shifted so that each file's first line is at ``now_ms``.

    The first line need not have the earliest timestamp. Relative timing within a file is preserved.
    """
    valid_lines = parsed.filter("time_stamp IS NOT NULL")
    chunked = valid_lines.withColumn("_part", span_index("line_no", LINES_PER_PART))
    first_timestamp = (
        "first(_first) OVER (PARTITION BY file_path ORDER BY _part) AS _first"
    )
    file_starts = (
        chunked.groupBy("file_path", "_part")
        .agg(F.min_by("time_stamp", "line_no").alias("_first"))
        .selectExpr("file_path", "_part", first_timestamp)
    )
    shifted = f"try_cast(CAST(time_stamp AS decimal(20)) - _first + {now_ms}L AS bigint) AS new_time_stamp"
    return (
        SideTable(file_starts)
        .join_to(chunked, ["file_path", "_part"], "left")
        .selectExpr(*parsed.columns, shifted)
    )


def replay_order(parsed: DataFrame) -> DataFrame:
    """Add ``folder`` and ``replay_no``, the 1-based position within that folder, to parseable lines.

    Files are ordered by the start time in their name, which is the text before the first underscore.
    """
    file_name = F.substring_index("file_path", "/", -1)
    valid_lines = parsed.filter("time_stamp IS NOT NULL").withColumns(
        {
            "folder": F.regexp_extract("file_path", "(?s)^(.*)/", 1),
            "_started": F.substring_index(file_name, "_", 1),
        }
    )
    order_by = ["_started", "file_path", "line_no"]
    return number_rows(valid_lines, ["folder"], order_by, "replay_no").drop(
        "_started", "last_replay_no"
    )


def audit(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count the total, parseable, duplicate and out-of-order lines in each file."""
    series = with_series_columns(
        parsed,
        ["file_path"],
        ["line_no"],
        previous={"before": F.col("time_stamp")},
        span_ms=LINES_PER_PART,
    )
    valid_text = F.when(F.col("time_stamp").isNotNull(), repair_line("line"))
    counts = {
        "line_count": F.count("*"),
        "readable": F.count("time_stamp"),
        "repeated": F.count("time_stamp") - F.count_distinct(valid_text),
        "out_of_order": F.expr("count_if(time_stamp < before)"),
    }
    per_file = series.groupBy("file_path").agg(
        *[value.alias(name) for name, value in counts.items()],
        F.expr(
            "min_by(time_stamp, IF(time_stamp IS NULL, NULL, line_no)) AS first_time_stamp"
        ),
        F.min("time_stamp").alias("min_time_stamp"),
        F.max("time_stamp").alias("max_time_stamp"),
    )
    return shuffle_join(files, per_file, ["file_path"], "left").fillna(0, list(counts))
