"""Tests that replaying a larger archive adds batches and tasks without increasing their size. All data is synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulseloom import schemas
from pulseloom.session import with_settings
from pulseloom.sources.tables import read_stream
from pulseloom.streaming import vitals
from pulseloom.streaming.base import StreamJob
from pulseloom.streaming.collectors import HubRouting
from pulseloom.streaming.replay import replay
from tests.by_hand.rows import (
    MIDNIGHT_MS,
    assert_result_rows,
    with_row_numbers,
    reading,
)
from tests.support import write_parquet

ROWS_PER_TASK = 100


def largest_task(folder: Path) -> int:
    """Return the maximum number of rows written by a single task under a folder."""
    rows_by_task = Counter()
    for file in folder.rglob("part-*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Provide a function that replays readings through a job and returns the landing directory."""
    monkeypatch.setattr("pulseloom.streaming.replay.BATCH_ROWS_PER_CORE", ROWS_PER_TASK)

    def replay_rows(job: StreamJob, rows: list[tuple]) -> Path:
        archive = write_parquet(
            tmp_path / "archive.parquet", schemas.HUB_READINGS, rows
        )
        landing = tmp_path / "landing"
        landing.mkdir()
        stream_df = read_stream(
            spark, str(landing), job.input_schema, recursiveFileLookup=True
        )
        replay(job, archive, landing=str(landing), stream=stream_df)
        return landing

    return replay_rows


def test_heart_rate_windows_aggregate_across_small_batches(spark, tmp_path, feed):
    job = vitals.RollingHeartRate(spark, str(tmp_path / "job"))
    landing = feed(
        job,
        with_row_numbers(
            [reading("heartrate", second * 1_000, 60) for second in range(2_000)]
        ),
    )

    starts = range(-50, 2_000, 10)
    windows = [
        (MIDNIGHT_MS + start * 1_000, min(start + 60, 2_000) - max(start, 0))
        for start in starts
    ]
    assert_result_rows(job.result(), "window_ms readings", windows)
    assert largest_task(landing) <= 1.5 * ROWS_PER_TASK


def test_routing_distributes_duplicates_across_tasks(spark, tmp_path, feed):
    job = HubRouting(spark, str(tmp_path / "job"))
    landing = feed(job, with_row_numbers([reading("heartrate", 0, 60)]) * 400)

    assert_result_rows(job.result(), "target_table rate", [("heartrate", 60)] * 400)
    assert largest_task(landing) <= 1.5 * ROWS_PER_TASK


def test_vitals_merge_and_compaction_limit_rows_per_task(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr("pulseloom.sinks.keyed.MERGE_ROWS_PER_TASK", ROWS_PER_TASK)
    job = vitals.VitalsUpsertJob(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    initial_rows = [reading("heartrate", ts, 60) for ts in range(1_800)]
    updated_rows = [reading("heartrate", ts, 61, delay=5_000) for ts in range(1_800)]
    feed(job, with_row_numbers(initial_rows + updated_rows))

    assert_result_rows(
        job.result(),
        "time_stamp measure",
        [(MIDNIGHT_MS + ts, 61.0) for ts in range(1_800)],
    )
    load_dirs = list((tmp_path / "job" / "vitals").glob("0*"))
    assert max(map(largest_task, load_dirs)) <= 1.5 * ROWS_PER_TASK
    assert len(load_dirs) == 10
    assert spark.conf.getAll == original_conf


def test_wear_sessions_merge_across_small_batches(spark, tmp_path, feed):
    job = vitals.WearSessions(spark, str(tmp_path / "job"))
    seconds = [*range(500), *range(5_000, 6_500)]
    landing = feed(
        job,
        with_row_numbers(
            [reading("rrinterval", second * 1_000, 0.8) for second in seconds]
        ),
    )

    sessions = [
        (MIDNIGHT_MS, MIDNIGHT_MS + 499_000, 500),
        (MIDNIGHT_MS + 5_000_000, MIDNIGHT_MS + 6_499_000, 1_500),
    ]
    assert_result_rows(job.result(), "start_ms end_ms messages", sessions)
    assert largest_task(landing) <= 1.5 * ROWS_PER_TASK


def test_latest_vitals_ignores_stale_readings_across_small_batches(
    spark, tmp_path, feed
):
    job = vitals.LatestVitalsJob(spark, str(tmp_path / "job"))
    stale_rows = [
        reading("heartrate", -age, 60, delay=100 + 2 * age) for age in range(1, 2_000)
    ]
    landing = feed(job, with_row_numbers([reading("heartrate", 0, 90), *stale_rows]))

    assert_result_rows(job.result(), "time_stamp measure", [(MIDNIGHT_MS, 90.0)])
    assert largest_task(landing) <= 1.5 * ROWS_PER_TASK


def test_large_load_stays_partitioned_during_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pulseloom.sinks.keyed.MERGE_ROWS_PER_TASK", ROWS_PER_TASK)
    table = vitals.VitalsUpsertJob(spark, str(tmp_path)).table
    rows = with_row_numbers([reading("heartrate", ts, 60) for ts in range(2_000)])
    archive_df = spark.read.parquet(
        write_parquet(tmp_path / "archive.parquet", schemas.HUB_READINGS, rows)
    )
    with with_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        for load_id in range(8):
            table.load_from_hub(
                archive_df.filter(
                    f"least(message_id div {ROWS_PER_TASK}, 7) = {load_id}"
                )
            )

    assert_result_rows(
        table.read(), "time_stamp", [(MIDNIGHT_MS + ts,) for ts in range(2_000)]
    )
    assert largest_task(tmp_path / "vitals" / "0000000008") <= 1.5 * ROWS_PER_TASK


def burst_between_readings() -> list[tuple]:
    """Return 1,800 heart rate readings with the same arrival time, plus 100 earlier and 100 later readings."""
    burst = [reading("heartrate", ts, 60, delay=2_000 - ts) for ts in range(100, 1_900)]
    return with_row_numbers(
        burst
        + [reading("heartrate", ts, 70) for ts in (*range(100), *range(1_901, 2_001))]
    )


def test_burst_is_routed_in_small_batches_in_arrival_order(spark, tmp_path, feed):
    job = HubRouting(spark, str(tmp_path / "job"))
    landing = feed(job, burst_between_readings())

    assert_result_rows(
        job.result(),
        "time_stamp",
        [(MIDNIGHT_MS + ts,) for ts in range(2_001) if ts != 1_900],
    )
    assert largest_task(landing) <= 2 * ROWS_PER_TASK
    batch_dirs = sorted(landing.iterdir(), key=lambda path: int(path.name))
    arrival_times = [
        ts
        for path in batch_dirs
        for ts in sorted(pq.read_table(path)["received_ms"].to_pylist())
    ]
    assert arrival_times == sorted(arrival_times)


def test_burst_stays_in_one_batch_for_order_sensitive_job(spark, tmp_path, feed):
    job = HubRouting(spark, str(tmp_path / "job"))
    job.ties_in_any_order = False
    landing = feed(job, burst_between_readings())

    assert (
        sum(
            60 in pq.read_table(batch_dir)["rate"].to_pylist()
            for batch_dir in landing.iterdir()
        )
        == 1
    )


def repeated_upload() -> list[tuple]:
    """Return five copies of two heart rate series, one at each clock tolerance limit, with the same arrival time."""
    seconds = [*range(-600, -400), *range(401, 601)]
    return (
        with_row_numbers(
            [
                reading("heartrate", second * 1_000, 60, delay=-second * 1_000)
                for second in seconds
            ]
        )
        * 5
    )


def test_wear_sessions_deduplicate_uploads_across_small_batches(spark, tmp_path, feed):
    job = vitals.WearSessions(spark, str(tmp_path / "job"))
    landing = feed(job, repeated_upload())

    sessions = [
        (MIDNIGHT_MS - 600_000, MIDNIGHT_MS - 401_000, 200),
        (MIDNIGHT_MS + 401_000, MIDNIGHT_MS + 600_000, 200),
    ]
    assert_result_rows(job.result(), "start_ms end_ms messages", sessions)
    assert largest_task(landing) <= 2 * ROWS_PER_TASK


def test_heart_rate_windows_deduplicate_uploads_across_small_batches(
    spark, tmp_path, feed
):
    job = vitals.RollingHeartRate(
        spark, str(tmp_path / "job"), length_ms=600_000, slide_ms=600_000
    )
    landing = feed(job, repeated_upload())

    assert_result_rows(
        job.result(),
        "window_ms readings",
        [(MIDNIGHT_MS - 600_000, 200), (MIDNIGHT_MS, 199), (MIDNIGHT_MS + 600_000, 1)],
    )
    assert largest_task(landing) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("make_job", [vitals.LatestVitalsJob, vitals.VitalsUpsertJob])
def test_keeps_last_message_of_burst_across_small_batches(
    spark, tmp_path, feed, make_job
):
    job = make_job(spark, str(tmp_path / "job"))
    users = [f"user {i}" for i in range(20)]
    landing = feed(
        job,
        with_row_numbers(
            [
                reading("heartrate", 0, 150 - n, user=user)
                for n in range(100)
                for user in users
            ]
        ),
    )

    assert_result_rows(
        job.result(), "user_id measure", [(user, 51.0) for user in users]
    )
    assert largest_task(landing) <= 2 * ROWS_PER_TASK
