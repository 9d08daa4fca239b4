"""Tests for the output written by the batch jobs and the CLI."""

import json
from collections import Counter
from contextlib import nullcontext

import pytest

from pulseloom import schemas
from pulseloom.cli import main
from pulseloom.jobs.collectors import collect_flat
from pulseloom.jobs.edge import ForwarderSettings, forward
from pulseloom.jobs.ensemble import EnsembleSettings, run_ensemble
from pulseloom.registry import BAND_SENSORS
from pulseloom.sinks.activities import get_activity_table
from pulseloom.sinks.posting import make_folder_sender
from tests.support import (
    assert_same_rows,
    read_json_lines,
    collect_sorted_rows,
    query_reference_rows,
    write_parquet,
)


def stored(spark, folder):
    return spark.read.parquet(str(folder))


def test_flat_collector_outputs_or_quarantines_each_request_once(
    spark, hostile_fleet, tmp_path
):
    def send(body: str) -> int:
        return 503 if '"skintemperature"' in body else 204

    source = f"{hostile_fleet}/flat_requests.parquet"
    for _ in range(2):
        collect_flat(spark, source, str(tmp_path), lambda: nullcontext(send))
    outbox = read_json_lines(tmp_path / "outbox")
    rejected_ids = collect_sorted_rows(
        stored(spark, tmp_path / "quarantine"), "request_id"
    )
    assert sorted(
        [(message["request_id"],) for message in outbox] + rejected_ids
    ) == collect_sorted_rows(stored(spark, source), "request_id")
    assert sum(
        count
        for (count,) in collect_sorted_rows(
            stored(spark, tmp_path / "flushes"), "readings"
        )
    ) == len(outbox)
    expected_failures = sorted(
        (message["request_id"], 503)
        for message in outbox
        if message["event_type"] == "skintemperature"
    )
    failed_requests = collect_sorted_rows(
        stored(spark, tmp_path / "refused"), "body", "status_code"
    )
    assert (
        sorted((json.loads(body)["request_id"], code) for body, code in failed_requests)
        == expected_failures
    )


def test_envelope_collector_rerun_overwrites_report(spark, hostile_fleet, tmp_path):
    args = [
        "envelope-collector",
        f"{hostile_fleet}/envelope_requests.parquet",
        str(tmp_path),
    ]
    main([*args, "--period-ms", "5000"])
    main(args)
    assert collect_sorted_rows(
        stored(spark, tmp_path / "flushes")
    ) == query_reference_rows(hostile_fleet, "envelope_collector_job")
    assert collect_sorted_rows(
        stored(spark, tmp_path / "quarantine")
    ) == query_reference_rows(hostile_fleet, "envelope_rejects")


def test_writes_one_table_per_sensor_with_sensor_specific_columns(
    spark, hostile_fleet, tmp_path
):
    main(["sensor-tables", f"{hostile_fleet}/envelope_requests.parquet", str(tmp_path)])
    assert {entry.name for entry in tmp_path.iterdir()} == set(BAND_SENSORS.sensors)
    assert stored(spark, tmp_path / "barometer").columns[-3:] == [
        "training_mode",
        "temperature",
        "air_pressure",
    ]


def test_raw_writer_stores_or_quarantines_each_message_once(
    spark, hostile_fleet, tmp_path
):
    source = f"{hostile_fleet}/edge_messages.parquet"
    for _ in range(2):
        main(["raw-writer", source, str(tmp_path)])
    folders = [tmp_path / "quarantine", *(tmp_path / "sensors").iterdir()]
    written_ids = [
        row
        for folder in folders
        for row in collect_sorted_rows(stored(spark, folder), "message_id")
    ]
    assert sorted(written_ids) == collect_sorted_rows(
        stored(spark, source), "message_id"
    )
    assert len(read_json_lines(tmp_path / "metrics")) == len(
        query_reference_rows(hostile_fleet, "raw_writer_job")
    )


def test_forwarder_preserves_raw_values(spark, tmp_path):
    # Synthetic messages; the second is deliberately truncated.
    payloads = [
        '{"eventtype": " HeartRate\\t", "userid": null, "timestamp": 1.0E3, "rate": 72.50}',
        '{"event',
    ]
    rows = [
        (message_id, "g", "pulse", 1, payload)
        for message_id, payload in enumerate(payloads)
    ]
    source = write_parquet(tmp_path / "in.parquet", schemas.EDGE_MESSAGES, rows)
    sender = make_folder_sender(spark, str(tmp_path / "hub"))
    settings = ForwarderSettings(
        " pulse ; other", "heartRate;", {"heartrate": 1}, sender=sender
    )
    forward(spark, source, str(tmp_path), settings)
    (message,) = read_json_lines(tmp_path / "outbox")
    assert read_json_lines(tmp_path / "hub") == [message]
    expected = {
        "event_type": " HeartRate\t",
        "user_id": None,
        "device_id": "NA",
        "time_stamp": "1.0E3",
    }
    assert (
        message.items()
        >= (expected | {"rate": "72.50", "quality": None, "topic": "heartrate"}).items()
    )
    assert collect_sorted_rows(stored(spark, tmp_path / "quarantine"), "payload") == [
        ('{"event',)
    ]


def test_ensemble_writes_to_three_sinks_idempotently(spark, hostile_fleet, tmp_path):
    args = [
        "ensemble",
        f"{hostile_fleet}/ensemble_messages.parquet",
        str(tmp_path),
        "--topics",
        "*",
    ]
    for _ in range(2):
        main([*args, "--algorithm", "randomforest", "--models", hostile_fleet])
    expected = query_reference_rows(hostile_fleet, "ensemble_forest_job")
    published = [
        (m["userid"], m["eventId"], m["time_stamp"], m["activity"])
        for m in read_json_lines(tmp_path / "topic")
    ]
    assert_same_rows(published, [(row[0], *row[3:6]) for row in expected])
    assert Counter(
        point["value"] for point in read_json_lines(tmp_path / "metrics")
    ) == Counter(row[7] for row in expected)
    latest_anchors = dict(sorted((row[3], row[1]) for row in expected))
    assert collect_sorted_rows(
        get_activity_table(spark, str(tmp_path)).read(), "event_id", "anchor_ms"
    ) == list(latest_anchors.items())
    candidate_count = len(query_reference_rows(hostile_fleet, "ensemble_voting_job"))
    assert (
        stored(spark, tmp_path / "unscored").count()
        == candidate_count - len(expected)
        > 0
    )
    assert collect_sorted_rows(
        stored(spark, tmp_path / "quarantine").select("reason").distinct()
    ) == [("empty",), ("invalid",)]


@pytest.mark.parametrize(
    ("changed", "error", "text"),
    [
        ({"algorithm": "Voting"}, ValueError, "unknown algorithm 'Voting'"),
        ({"topics": ""}, ValueError, "missing setting: topics"),
        ({"window_ms": None}, ValueError, "missing setting: window_ms"),
        ({"window_ms": -1}, ValueError, "longer than 0 ms"),
        (
            {"models": "/no/such/folder"},
            FileNotFoundError,
            "/no/such/folder/model_files.parquet",
        ),
    ],
)
def test_ensemble_rejects_invalid_settings_before_writing(
    spark, hostile_fleet, tmp_path, changed, error, text
):
    settings = {"algorithm": "voting", "topics": "*", "models": hostile_fleet} | changed
    with pytest.raises(error, match=text):
        run_ensemble(
            spark,
            f"{hostile_fleet}/ensemble_messages.parquet",
            str(tmp_path),
            EnsembleSettings(**settings),
        )
    assert not list(tmp_path.iterdir())


def test_cli_runs_queries_and_streams(spark, hostile_fleet, tmp_path):
    main(
        [
            "query",
            hostile_fleet,
            str(tmp_path / "rates"),
            "--name",
            "monitoring.forwarding_rate",
        ]
    )
    assert_same_rows(
        collect_sorted_rows(stored(spark, tmp_path / "rates")),
        query_reference_rows(hostile_fleet, "forwarding_rate"),
    )
    for _ in range(2):
        main(
            [
                "stream",
                f"{hostile_fleet}/hub_*",
                str(tmp_path / "live"),
                "--job",
                "hub-routing",
            ]
        )
    routed_df = stored(spark, tmp_path / "live" / "heartrate").drop("batch")
    assert_same_rows(
        collect_sorted_rows(routed_df),
        query_reference_rows(hostile_fleet, "route_heartrate"),
    )
