"""Jobs that process recording files from phones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import run_concurrently
from pulseloom.operators import flat, recordings
from pulseloom.operators.latest import keep_latest
from pulseloom.operators.vitals import VITAL_KEY, measure
from pulseloom.sinks.files import publish_files, write_files
from pulseloom.sinks.tables import Output
from pulseloom.sinks.vitals import VitalsTable
from pulseloom.sources.recordings import RecordingFiles, Recordings


def unpack_archive(archive: DataFrame, output: str) -> RecordingFiles:
    """Extract the files in an archive table (``file_path``, ``file_text``) to the ``output`` directory."""
    write_files(
        archive.selectExpr("file_path", "0 AS piece_no", "file_text AS text"), output
    )
    return RecordingFiles(archive.sparkSession, output, tree=True)


def audit_files(source: Recordings) -> DataFrame:
    """Count the valid, duplicate and out-of-order lines in each file."""
    return recordings.audit(source.files(), source.lines(recordings.parse_lines))


def rebase_files(source: Recordings, output: str, now_ms: int) -> DataFrame:
    """Shift every recording to start at ``now_ms`` and return the old and new timestamps.

    Writes a new version of ``recordings`` (one file per input with parseable lines, under the same relative
    path) and ``quarantine`` (lines that cannot be parsed or whose new timestamp overflows 64 bits).
    """
    out = Output(output)
    parsed = source.lines(recordings.parse_lines)
    rebased = recordings.rebase(parsed, now_ms)
    output_lines = rebased.filter("new_time_stamp IS NOT NULL").select(
        "file_path",
        F.col("line_no").alias("piece_no"),
        _restamp_line(F.col("new_time_stamp")),
    )
    malformed = parsed.filter("time_stamp IS NULL").selectExpr(
        "file_path", "line_no", "line", "'unreadable' AS reason"
    )
    overflowing = rebased.filter("new_time_stamp IS NULL").selectExpr(
        "file_path", "line_no", "line", "'time_overflow'"
    )
    run_concurrently(
        parsed.sparkSession,
        [
            lambda: publish_files(
                output_lines, out.place("recordings"), escape=not source.has_safe_names
            ),
            lambda: out.write_table("quarantine", malformed.union(overflowing)),
        ],
    )
    return rebased.selectExpr(
        "file_path", "line_no", "time_stamp AS old_time_stamp", "new_time_stamp"
    )


def prepare_replay(source: Recordings, output: str, send_ms: int) -> DataFrame:
    """Write each folder's lines in replay order with their timestamps set to ``send_ms``, and return that order.

    A folder's messages are written to ``<folder>/replay-000000.json`` in a new version of the output, rolling
    over to further numbered part files as needed.
    """
    ordered = recordings.replay_order(source.lines(recordings.parse_lines))
    send_time = F.lit(send_ms).cast("bigint")
    file_name_expr = f"format_string('replay-%06d.json', (replay_no - 1) div {recordings.LINES_PER_PART})"
    output_lines = ordered.select(
        F.expr(f"concat_ws('/', nullif(folder, ''), {file_name_expr})").alias(
            "file_path"
        ),
        F.col("replay_no").alias("piece_no"),
        _restamp_line(send_time),
    )
    publish_files(output_lines, output, escape=not source.has_safe_names)
    return ordered.selectExpr(
        "folder",
        "replay_no",
        "file_path",
        "line_no",
        "time_stamp AS recorded_time_stamp",
    ).withColumn("time_stamp", send_time)


def backfill_vitals(source: Recordings, vitals: VitalsTable, output: str) -> DataFrame:
    """Insert recorded readings that are missing from the vitals table and return the table.

    Lines are validated as flat requests, and invalid ones are written to ``quarantine``. Readings are
    deduplicated by keeping the last line in file path and line number order.
    """
    validated = source.lines(_validate_as_flat_requests)
    position_columns = ["file_path", "line_no"]
    readings = validated.filter("reason IS NULL").select(
        *VITAL_KEY,
        *position_columns,
        measure().alias("measure"),
        "quality",
        "training_mode",
    )
    rejects = validated.filter("reason IS NOT NULL").select(
        *position_columns, "reason", "body"
    )
    run_concurrently(
        validated.sparkSession,
        [
            lambda: vitals.fill_from_recordings(
                keep_latest(readings, VITAL_KEY, position_columns)
            ),
            lambda: Output(output).write_table("quarantine", rejects),
        ],
    )
    return vitals.read()


def _validate_as_flat_requests(lines: DataFrame) -> DataFrame:
    return flat.validate_flat_requests(
        lines.withColumn("body", recordings.repair_line("line")).drop("line")
    )


def _restamp_line(time_stamp: Column) -> Column:
    return F.concat(
        recordings.replace_timestamp("line", time_stamp), F.lit("\n")
    ).alias("text")
