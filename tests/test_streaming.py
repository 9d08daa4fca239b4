"""Tests for streaming jobs under uneven micro-batch boundaries, crashes and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulseloom import schemas
from pulseloom.jobs.ensemble import EnsembleSettings
from pulseloom.operators.alignment import find_anchors
from pulseloom.plans import sql
from pulseloom.sources.tables import read_stream
from pulseloom.streaming import alignment, collectors, vitals
from pulseloom.streaming.alignment import SensorAligner
from pulseloom.streaming.base import Step
from pulseloom.streaming.control import StatusResponder
from pulseloom.streaming.edge import EdgeForwarder
from pulseloom.streaming.ensemble import StreamingEnsemble
from tests.support import (
    query_duckdb,
    assert_same_rows,
    read_json_lines,
    collect_sorted_rows,
    table,
)

JOBS = {
    "ensemble_voting_stream": ("ensemble_messages", "voting"),
    "ensemble_forest_stream": ("ensemble_messages", "randomforest"),
    "ensemble_bayes_stream": ("ensemble_messages", "naivebayes"),
    "sensor_alignment_stream": ("sensor_predictions", SensorAligner),
    "flat_flush_timer_stream": ("flat_requests", collectors.TimedForwarder),
    "flat_collector_stream": ("flat_requests", collectors.FlatCollector),
    "envelope_collector_stream": ("envelope_requests", collectors.EnvelopeCollector),
    "edge_forwarder_stream": ("edge_messages", EdgeForwarder),
    "processor_status_stream": ("ensemble_messages", StatusResponder),
    "vitals_dedupe_stream": ("hub_readings", vitals.VitalsUpsertJob),
    "latest_vitals_stream": ("hub_readings", vitals.LatestVitalsJob),
    "wear_sessions_stream": ("hub_readings", vitals.WearSessions),
    "heart_rate_sliding_stream": ("hub_readings", vitals.RollingHeartRate),
}


def run_available_now(job, landing) -> None:
    job.start(
        read_stream(job.spark, str(landing), job.input_schema), availableNow=True
    ).awaitTermination()


def run_roughly(make_job, archive: str, landing):
    """Replay uneven batches that split arrival-time ties, restarting the job for each and injecting one crash."""
    rows = pq.read_table(archive)
    rows = rows.sort_by(
        [("received_ms", "ascending"), (rows.column_names[0], "ascending")]
    )
    boundaries = [int(fraction * len(rows)) for fraction in (0, 0.36, 0.47, 0.62, 1)]
    for batch_id, (start, end) in enumerate(pairwise(boundaries)):
        pq.write_table(rows[start:end], landing / f"{batch_id}.parquet")
        if batch_id == 2:
            failing_job = make_job()
            failing_job.run_batch = partial(crash_after, failing_job.run_batch)
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                run_available_now(failing_job, landing)
        job = make_job()
        run_available_now(job, landing)
    job.finish()
    return job


def crash_after(run_batch, rows, batch_id):
    run_batch(rows, batch_id)
    raise ConnectionError("lost before the commit")


@pytest.fixture(scope="module")
def rough_runs(request, spark, hostile_fleet, tmp_path_factory):
    """Run the selected jobs in a thread pool and yield (output directory, future) pairs keyed by job name."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "rough_runs" in item.fixturenames
    ]
    pool, runs = ThreadPoolExecutor(4), {}
    for name in job_names:
        source, job = JOBS[name]
        if isinstance(job, str):
            job = partial(
                StreamingEnsemble, settings=EnsembleSettings(job, "*", hostile_fleet)
            )
        output_dir = tmp_path_factory.mktemp("output")
        landing = tmp_path_factory.mktemp("landing")
        archive = f"{hostile_fleet}/{source}.parquet"
        runs[name] = output_dir, pool.submit(
            run_roughly, partial(job, spark, str(output_dir)), archive, landing
        )
    yield runs
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batch_boundaries_crashes_and_restarts(
    rough_runs, hostile_fleet, name
):
    output_dir, future = rough_runs[name]
    columns, expected = query_duckdb(hostile_fleet, sql.statement(name))
    assert_same_rows(collect_sorted_rows(future.result().result(), *columns), expected)
    if name.startswith("ensemble"):
        assert (
            len(read_json_lines(output_dir / "topic"))
            == len(read_json_lines(output_dir / "metrics"))
            == len(expected)
        )


def test_alignment_state_is_bounded_and_retains_pending_anchor_for_days(
    spark, tmp_path
):
    def make_predictions(user: str, sensors: list[str], timestamps) -> list[tuple]:
        return [
            (ts, ts, "e", sensor, user, "0", ts)
            for ts in timestamps
            for sensor in sensors
        ]

    first_hour = range(5_000, 3_600_001, 5_000)
    both_sensors = ["accelerometer", "barometer"]
    batches = [
        make_predictions("worn", both_sensors, first_hour)
        + make_predictions("no barometer", both_sensors[:1], first_hour),
        make_predictions("clock", ["uv"], [86_400_000]),
        make_predictions("worn", both_sensors, [259_200_000])
        + [(1, 259_200_000, "late", "uv", "worn", "0", 3_600_000)],
    ]
    job = SensorAligner(spark, str(tmp_path))
    for batch_id, rows in enumerate(batches):
        job.run_batch(table(spark, schemas.SENSOR_PREDICTIONS, rows), batch_id)
    assert (
        spark.read.parquet(str(tmp_path / "state" / "1" / "predictions")).count()
        <= 3 * 6 + 1
    )
    pending_anchor_filter = "anchor_ms = 3600000"
    assert job.result().filter(pending_anchor_filter).count() == 0
    job.finish()
    assert collect_sorted_rows(
        job.result().filter(pending_anchor_filter), "sensor"
    ) == [(sensor,) for sensor in both_sensors]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "late")), "event_id"
    ) == [("late",)]


def test_idle_users_are_neither_realigned_nor_rewritten(spark, tmp_path, monkeypatch):
    def spy_find_anchors(latest_df, rules):
        aligned_users.append(
            {user for (user,) in collect_sorted_rows(latest_df, "user_id")}
        )
        return find_anchors(latest_df, rules)

    def make_predictions(user: str, ts: int) -> list[tuple]:
        return [
            (ts, ts, "e", sensor, user, "0", ts)
            for sensor in ("accelerometer", "barometer")
        ]

    aligned_users = []
    job = SensorAligner(spark, str(tmp_path))
    monkeypatch.setattr(alignment, "find_anchors", spy_find_anchors)
    idle_rows = [row for i in range(50) for row in make_predictions(f"idle {i}", 5_000)]
    for batch_id, rows in enumerate(
        [
            idle_rows + make_predictions("busy", 10**6),
            make_predictions("busy", 2 * 10**6) + make_predictions("new", 10**7),
        ]
    ):
        job.run_batch(table(spark, schemas.SENSOR_PREDICTIONS, rows), batch_id)
    assert [len(aligned_users[0]), aligned_users[1]] == [50, {"busy"}]
    written_users = [
        pq.read_table(tmp_path / path)["user_id"]
        for path in ("state/1/predictions", "shelves/idle/2")
    ]
    assert [users.unique().to_pylist() for users in written_users] == [
        ["new"],
        ["busy"],
    ]


def test_keyed_state_survives_merges_and_retries(spark, tmp_path):
    schema = "k string, batch int"
    for batch_id in [*range(8), 7, 8]:
        with Step(spark, str(tmp_path), batch_id) as step:
            step.shelve(
                "s",
                table(
                    spark,
                    schema,
                    [("always", batch_id), (f"only {batch_id}", batch_id)],
                ),
                "k",
            )
    keys_df = table(
        spark, schema, [("always", None), ("only 0", None), ("never", None)]
    )
    assert collect_sorted_rows(
        Step(spark, str(tmp_path), 9).recall("s", keys_df, "k")
    ) == [("always", 8), ("only 0", 0)]


def test_late_reading_merges_two_sessions_after_finish(spark, tmp_path):
    def ingest_readings(*timestamps: int) -> None:
        rows = [
            (
                ts,
                "s",
                500_000,
                "e",
                "heartrate",
                "u",
                "d",
                "b",
                ts,
                None,
                60,
                1,
                None,
                None,
            )
            for ts in timestamps
        ]
        table(spark, schemas.HUB_READINGS, rows).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        run_available_now(job, tmp_path / "in")
        job.finish()

    job = vitals.WearSessions(spark, str(tmp_path / "out"))
    ingest_readings(100_000, 220_000, 280_001)
    assert job.result().count() == 3
    ingest_readings(160_000, 160_000)
    assert collect_sorted_rows(job.result()) == [
        ("u", "d", 100_000, 220_000, 3),
        ("u", "d", 280_001, 280_001, 1),
    ]
