"""Queries over phone recordings. Auditing and rebasing operate on files, so they unpack the archive first."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs import recordings
from pulseloom.operators.vitals import VITAL_KEY
from pulseloom.sinks.vitals import VitalsTable
from pulseloom.sources.recordings import RecordingArchive, Recordings
from pulseloom.sources.tables import load, load_messages
from pulseloom.storage import make_work_folder

# Start time for rebased recordings: 1 January 2026, 00:00 UTC.
REPLAY_START_MS = 1_767_225_600_000


def recording_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, duplicate and out-of-order lines in each file."""
    return recordings.audit_files(_load_unpacked_recordings(spark, data_dir))


def recording_rebase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase recordings to the replay start and return each parseable line's original and new timestamps."""
    output_dir = make_work_folder(spark, "rebased")
    return recordings.rebase_files(
        _load_unpacked_recordings(spark, data_dir), output_dir, REPLAY_START_MS
    )


def recording_replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory's parseable lines in replay order."""
    output_dir = make_work_folder(spark, "replay-order")
    return recordings.prepare_replay(
        _load_archived_recordings(spark, data_dir), output_dir, REPLAY_START_MS
    )


def recording_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub's vital signs, with missing readings backfilled from recordings."""
    output_dir = make_work_folder(spark, "backfill")
    vitals_table = VitalsTable(spark, f"{output_dir}/vitals")
    vitals_table.load_from_hub(load(spark, data_dir, "hub_readings"))
    merged = recordings.backfill_vitals(
        _load_archived_recordings(spark, data_dir), vitals_table, output_dir
    )
    return merged.select(*VITAL_KEY, "measure", "origin")


def _load_archived_recordings(spark: SparkSession, data_dir: str) -> Recordings:
    return RecordingArchive(load_messages(spark, data_dir, "recordings"))


def _load_unpacked_recordings(spark: SparkSession, data_dir: str) -> Recordings:
    return recordings.unpack_archive(
        load(spark, data_dir, "recordings"), make_work_folder(spark, "recordings")
    )
