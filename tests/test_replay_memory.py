"""Check that splitting an archive into batches does not buffer rows in memory. All readings are synthetic."""

import json
from collections.abc import Iterable
from itertools import takewhile

import pyarrow.parquet as pq
import pytest

from pulseloom import schemas
from pulseloom.session import with_settings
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


def peak_task_memory(events: Iterable[dict]) -> int:
    """Return the highest peak execution memory (sorts, joins, aggregations) of any task, in bytes."""
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def events_before_stream_start(events: Iterable[dict]) -> Iterable[dict]:
    return takewhile(
        lambda event: not event["Event"].endswith("QueryStartedEvent"), events
    )


@pytest.fixture
def logged_replay(spark, tmp_path):
    """Provide a function that replays readings through a job and returns the Spark event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def run_replay(
        job: StreamJob, rows: list[tuple], row_group_size: int | None = None
    ) -> list[dict]:
        archive = write_parquet(
            tmp_path / "archive.parquet", schemas.HUB_READINGS, rows
        )
        if row_group_size:
            pq.write_table(
                pq.read_table(archive), archive, row_group_size=row_group_size
            )
        log_dir = jvm.java.net.URI(tmp_path.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_dir, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            replay(job, archive)
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in (tmp_path / "events").read_text().splitlines()
        ]

    return run_replay


def test_heart_rates_are_batched_without_buffering(spark, tmp_path, logged_replay):
    job = vitals.RollingHeartRate(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    events = logged_replay(
        job,
        with_row_numbers(
            [reading("heartrate", second * 1_000, 60 + second) for second in range(10)]
        ),
    )

    windows = [(MIDNIGHT_MS - offset * 10_000, 10, 64.5) for offset in range(6)]
    assert_result_rows(job.result(), "window_ms readings mean_rate", windows)
    assert peak_task_memory(events_before_stream_start(events)) == 0
    assert spark.conf.getAll == original_conf


def test_unsplittable_burst_is_routed_without_buffering(spark, tmp_path, logged_replay):
    job = HubRouting(spark, str(tmp_path / "job"))
    events = logged_replay(
        job,
        with_row_numbers([reading("heartrate", 0, 60), reading("rrinterval", 0, 0.8)])
        * 200,
    )

    assert_result_rows(
        job.result(),
        "target_table rate rr_interval",
        [("heartrate", 60, None), ("rrinterval", None, 0.8)] * 200,
    )
    assert peak_task_memory(events) == 0


def test_bulk_uploaded_sessions_are_staged_without_buffering(
    spark, tmp_path, logged_replay
):
    job = vitals.WearSessions(spark, str(tmp_path / "job"))
    readings = [
        reading("rrinterval", ts, 0.8, delay=200_000 - ts)
        for ts in (0, 60_000, 120_001, 130_000)
    ]
    events = logged_replay(job, with_row_numbers(readings) * 50)

    sessions = [
        (MIDNIGHT_MS, MIDNIGHT_MS + 60_000, 2),
        (MIDNIGHT_MS + 120_001, MIDNIGHT_MS + 130_000, 2),
    ]
    assert_result_rows(job.result(), "start_ms end_ms messages", sessions)
    assert peak_task_memory(events_before_stream_start(events)) == 0


def test_unordered_archive_is_staged_for_latest_vitals_without_buffering(
    spark, tmp_path, logged_replay
):
    job = vitals.LatestVitalsJob(spark, str(tmp_path / "job"))
    seconds = [i * 7 % 90 for i in range(90)]
    events = logged_replay(
        job,
        with_row_numbers(
            [reading("heartrate", second * 1_000, 60 + second) for second in seconds]
        ),
    )

    assert_result_rows(
        job.result(), "time_stamp measure", [(MIDNIGHT_MS + 89_000, 149.0)]
    )
    assert peak_task_memory(events_before_stream_start(events)) == 0


def test_sessions_keep_only_latest_state_version_in_memory(
    spark, tmp_path, logged_replay
):
    job = vitals.WearSessions(spark, str(tmp_path / "job"))
    events = logged_replay(
        job,
        with_row_numbers(
            [reading("rrinterval", minute * 60_000, 0.8) for minute in range(3_000)]
        ),
    )

    assert_result_rows(
        job.result(),
        "start_ms end_ms messages",
        [(MIDNIGHT_MS, MIDNIGHT_MS + 2_999 * 60_000, 3_000)],
    )
    batches = [
        event["progress"]["stateOperators"] for event in events if "progress" in event
    ]
    memory_used_bytes = max(
        sum(state["memoryUsedBytes"] for state in batch) for batch in batches
    )
    current_version_bytes = max(
        sum(state["customMetrics"]["stateOnCurrentVersionSizeBytes"] for state in batch)
        for batch in batches
    )
    assert memory_used_bytes <= 1.2 * current_version_bytes


def test_large_archive_scan_limits_rows_per_task(
    spark, tmp_path, logged_replay, monkeypatch
):
    monkeypatch.setattr("pulseloom.streaming.replay.BATCH_ROWS_PER_CORE", 100)
    job = HubRouting(spark, str(tmp_path / "job"))
    rows = with_row_numbers([reading("heartrate", ts, 60) for ts in range(2_000)])
    with with_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        events = logged_replay(job, rows, row_group_size=50)

    assert_result_rows(
        job.result(), "time_stamp", [(MIDNIGHT_MS + ts,) for ts in range(2_000)]
    )
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert max(metrics["Shuffle Records Written"] for metrics in shuffle_metrics) <= 200
