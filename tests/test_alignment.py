"""Tests for sensor alignment against worked examples and a brute-force reference that enumerates every tick."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from pulseloom import schemas
from pulseloom.jobs.ensemble import EnsembleSettings, replay_batchwise
from pulseloom.models.voting import EQUAL_WEIGHTS, vote_per_anchor
from pulseloom.operators import batchwise
from pulseloom.operators.alignment import (
    AlignmentRules,
    align,
    align_until_stall,
    find_anchors,
)
from pulseloom.operators.batchwise import align_batchwise, walk_users
from pulseloom.plans import sql
from pulseloom.plans.ensemble import ensemble_batchwise_replay
from pulseloom.streaming.alignment import StreamingAlignment, SensorAligner
from tests.hostile import USERS
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_sorted_rows,
    table,
    write_parquet,
)

MAIN_SENSORS = ("accelerometer", "barometer", "gyroscope")
RULES = AlignmentRules(window_ms=100, span_ms=130)
ALL_SENSOR_RULES = AlignmentRules(window_ms=100, span_ms=130, anchor_sensors=None)
BATCHED_SCHEMA = (
    "received_ms bigint, message_id bigint, batch_ms bigint, user_id string, sensor string, "
    "time_stamp bigint, result_code int"
)
BASELINE_TIMESTAMPS = {
    "accelerometer": range(1000, 1281, 40),
    "gyroscope": range(1010, 1251, 60),
    "barometer": [1050, 1150, 1260],
}


def answers(spark, users: dict):
    rows = [
        (user, sensor, ts, "e", 0)
        for user, readings in users.items()
        for sensor, timestamps in readings.items()
        for ts in timestamps
    ]
    return table(
        spark,
        "user_id string, sensor string, time_stamp bigint, event_id string, result_code int",
        rows,
    )


def compute_anchors(timestamps, origin_ms: int, window_ms: int) -> list[int]:
    ticks = range(origin_ms + window_ms, max(timestamps) + 1, window_ms)
    return [
        max((ts for ts in timestamps if ts < tick), default=min(timestamps))
        for tick in ticks
    ]


def compute_sparsest_sensor_anchors(
    readings: dict, window_ms: int = 100, required_sensors=MAIN_SENSORS
) -> list[int]:
    if not all(readings.get(sensor) for sensor in ("accelerometer", *required_sensors)):
        return []
    return compute_anchors(
        min((readings[sensor] for sensor in sorted(required_sensors)), key=len),
        min(readings["accelerometer"]),
        window_ms,
    )


def each_once(anchors: list[int]) -> list[int]:
    return sorted(set(anchors))


def until_stall(anchors: list[int]) -> list[int]:
    repeat_indices = [i for i in range(1, len(anchors)) if anchors[i] == anchors[i - 1]]
    return anchors[: repeat_indices[0] + 1] if repeat_indices else anchors


def select_readings_at_anchors(anchors: list[int], readings: dict) -> list[tuple]:
    selected = []
    for round_no, (previous_anchor, anchor) in enumerate(
        zip([0, *anchors], anchors), 1
    ):
        for sensor, timestamps in readings.items():
            candidates = [ts for ts in timestamps if ts > previous_anchor]
            if any(ts >= anchor for ts in candidates):
                selected.append(
                    (
                        round_no,
                        anchor,
                        sensor,
                        min(candidates, key=lambda ts: (abs(ts - anchor), ts)),
                    )
                )
    return selected


def reference_alignment(
    rows: list[tuple], window_ms: int, sensor_scope: str = "main"
) -> list[tuple]:
    """Align rows one batch at a time. Input tuples follow ``BATCHED_SCHEMA``."""
    aligned_rows = []
    buffers = defaultdict(lambda: defaultdict(dict))
    for batch, user in sorted({row[2:4] for row in rows}):
        readings = buffers[user]
        for row in sorted(row for row in rows if row[2:4] == (batch, user)):
            readings[row[4]][row[5]] = row[6]
        required_sensors = {
            "main": MAIN_SENSORS,
            "own": set(readings),
            "all": {row[4] for row in rows if row[2] <= batch},
        }[sensor_scope]
        anchors = until_stall(
            compute_sparsest_sensor_anchors(readings, window_ms, required_sensors)
        )
        selected = select_readings_at_anchors(anchors, readings)
        aligned_rows += [
            (user, batch, anchor, sensor, ts, readings[sensor][ts])
            for _, anchor, sensor, ts in selected
        ]
        eviction_cutoffs = {sensor: anchor for _, anchor, sensor, _ in selected}
        eviction_cutoffs |= {
            sensor: max(anchors, default=0)
            for sensor in readings
            if sensor not in required_sensors
        }
        for sensor, anchor in eviction_cutoffs.items():
            readings[sensor] = {
                ts: code for ts, code in readings[sensor].items() if ts > anchor
            }
    return aligned_rows


def served_answers(data_dir: str) -> list[tuple]:
    columns = (
        "received_ms, message_id, batch_ms, user_id, sensor, time_stamp, result_code"
    )
    return query_duckdb(
        data_dir, f"SELECT {columns} FROM ({sql.statement('served_answers')})"
    )[1]


def random_users(seed: int) -> dict:
    rng = random.Random(seed)
    timestamps = range(10, 1_200, 10)
    return {
        f"u{n}": {
            sensor: rng.sample(timestamps, rng.choice([0, 1, 4, 15, 25, 25, 40]))
            for sensor in (*MAIN_SENSORS, "uv")
        }
        for n in range(150)
    }


def test_alignment_matches_worked_examples(spark):
    users = {
        "plain": BASELINE_TIMESTAMPS,
        "stall": BASELINE_TIMESTAMPS | {"barometer": [1050, 1260]},
        "eviction": BASELINE_TIMESTAMPS | {"accelerometer": [1000, 1040, 1400, 1410]},
        "ends early": BASELINE_TIMESTAMPS | {"gyroscope": [1010, 1020, 1030, 1040]},
        "no barometer": BASELINE_TIMESTAMPS | {"barometer": []},
    }
    actual = defaultdict(list)
    aligned_df = align(answers(spark, users), RULES)
    for user, anchor, _, ts in collect_sorted_rows(
        aligned_df, "user_id", "anchor_ms", "sensor", "time_stamp"
    ):
        actual[user, anchor].append(ts)
    assert actual == {
        ("plain", 1050): [1040, 1050, 1070],
        ("plain", 1150): [1160, 1150, 1130],
        ("stall", 1050): [1040, 1050, 1070],
        ("eviction", 1050): [1040, 1050, 1070],
        ("eviction", 1150): [1400, 1150, 1130],
        ("ends early", 1050): [1040, 1050],
        ("ends early", 1150): [1160, 1150],
    }


@pytest.mark.parametrize(
    ("operator", "choose"), [(align, each_once), (align_until_stall, until_stall)]
)
def test_alignment_matches_brute_force(spark, operator, choose):
    users = random_users(1)
    expected = [
        (user, *row)
        for user, readings in users.items()
        for row in select_readings_at_anchors(
            choose(compute_sparsest_sensor_anchors(readings)), readings
        )
    ]
    aligned_df = operator(answers(spark, users), RULES)
    assert_same_rows(
        collect_sorted_rows(
            aligned_df, "user_id", "round_no", "anchor_ms", "sensor", "time_stamp"
        ),
        expected,
    )


def test_extreme_clock_skew_does_not_materialize_every_tick(spark):
    now = 1_741_046_400_000
    users = {
        "u": {
            "accelerometer": [100, now, now + 1],
            "gyroscope": [now, now + 1],
            "barometer": [now, now + 100],
        }
    }
    assert collect_sorted_rows(
        find_anchors(answers(spark, users), RULES), "anchor_ms", "ticks"
    ) == [(now, now // 100)]


def test_stall_at_max_timestamp_emits_no_further_rows(spark):
    max_timestamp = 2**63 - 1
    users = {
        "u": {
            "accelerometer": [1, 2],
            "gyroscope": [1, max_timestamp],
            "barometer": [max_timestamp],
        }
    }
    aligned_df = align_until_stall(answers(spark, users), RULES)
    assert collect_sorted_rows(aligned_df, "sensor", "time_stamp", "stalled") == [
        ("barometer", max_timestamp, False),
        ("gyroscope", max_timestamp, False),
    ]


@pytest.mark.parametrize(
    "rows_per_chunk, needs",
    [(90, "main"), (100_000, "main"), (200, "own"), (200, "all")],
)
def test_batchwise_alignment_matches_unchunked_reference(spark, rows_per_chunk, needs):
    rng = random.Random(5)
    rows = []
    for message_id in range(1_500):
        ts = rng.randrange(10, 3_000, 10)
        received_ms = ts + rng.choice([0, 0, 0, 30, 400])
        sensor = rng.choice([*MAIN_SENSORS * 4, "uv"])
        rows.append(
            (
                received_ms,
                message_id,
                received_ms // 150 * 150,
                rng.choice("aabc"),
                sensor,
                ts,
                rng.randrange(4),
            )
        )

    predictions_df = table(spark, BATCHED_SCHEMA, rows)
    rules = RULES if needs == "main" else ALL_SENSOR_RULES
    aligned_df = align_batchwise(
        predictions_df,
        rules,
        rows_per_chunk,
        predictions_df if needs == "all" else None,
    )
    assert_same_rows(
        collect_sorted_rows(aligned_df), reference_alignment(rows, 100, needs)
    )


def test_sparse_extra_sensor_provides_anchors_when_all_sensors_are_required(spark):
    # The ticks are 1100 and 1200. The sparsest sensor's last reading before 1100 is at 1090, and that
    # sensor has not reached 1200 yet. Users without that sensor are skipped.
    readings = BASELINE_TIMESTAMPS | {"uv": [1090, 1190]}
    expected = [
        ("u", 1090, *reading)
        for reading in zip((*MAIN_SENSORS, "uv"), (1080, 1050, 1070, 1090))
    ]
    columns = ("user_id", "anchor_ms", "sensor", "time_stamp")
    assert (
        collect_sorted_rows(
            align(
                answers(spark, {"u": readings, "without": BASELINE_TIMESTAMPS}),
                ALL_SENSOR_RULES,
            ),
            *columns,
        )
        == expected
    )
    rows = [
        (0, ts, 0, "u", sensor, ts, 0)
        for sensor, timestamps in readings.items()
        for ts in timestamps
    ]
    assert (
        collect_sorted_rows(
            align_batchwise(table(spark, BATCHED_SCHEMA, rows), ALL_SENSOR_RULES),
            *columns,
        )
        == expected
    )


def test_predictions_are_processed_about_once_across_chunks(spark, monkeypatch):
    def spy_walk_users(df, rules):
        chunk_row_counts.append(df.count())
        return walk_users(df, rules)

    intervals_ms = {"accelerometer": 10, "gyroscope": 10, "barometer": 20}
    rows = [
        (ts, ts, ts // 130 * 130, "steady", sensor, ts, 0)
        for sensor in MAIN_SENSORS
        for ts in range(10, 1300, intervals_ms[sensor])
    ]
    rows += [
        (*row[:3], "no barometer", *row[4:]) for row in rows if row[4] != "barometer"
    ]
    chunk_row_counts = []
    monkeypatch.setattr(batchwise, "walk_users", spy_walk_users)
    assert_same_rows(
        collect_sorted_rows(
            align_batchwise(table(spark, BATCHED_SCHEMA, rows), RULES, 20)
        ),
        reference_alignment(rows, 100),
    )
    assert len(chunk_row_counts) == 10
    assert max(chunk_row_counts) < 2 * len(rows) / len(chunk_row_counts)


def test_state_eviction_between_micro_batches_preserves_alignment(spark, tmp_path):
    rng, users = random.Random(8), random_users(8)
    events = [
        (user, sensor, ts)
        for user, readings in users.items()
        for sensor, timestamps in readings.items()
        for ts in timestamps
    ]
    predictions = [
        (0, ts + rng.choice([-300, 0, 0, 20, 40]), "e", sensor, user, "0", ts)
        for user, sensor, ts in events
    ]
    job = SensorAligner(
        spark, str(tmp_path), StreamingAlignment(RULES, timeout_ms=70, lateness_ms=40)
    )
    for batch_id, (start, end) in enumerate(pairwise([-300, *range(170, 1_400, 170)])):
        job.run_batch(
            table(
                spark,
                schemas.SENSOR_PREDICTIONS,
                [row for row in predictions if start <= row[1] < end],
            ),
            batch_id,
        )
    job.finish()

    expected = []
    for user, readings in users.items():
        if readings["accelerometer"] and readings["barometer"]:
            anchors = each_once(
                compute_anchors(
                    readings["barometer"], min(readings["accelerometer"]), 100
                )
            )
            for _, anchor, sensor, ts in select_readings_at_anchors(anchors, readings):
                if any(
                    anchor <= reading_ts <= anchor + 70
                    for reading_ts in readings[sensor]
                ):
                    expected.append((user, anchor, sensor, ts))
    assert_same_rows(
        collect_sorted_rows(
            job.result(), "user_id", "anchor_ms", "sensor", "time_stamp"
        ),
        expected,
    )


def test_batchwise_replay_votes_once_per_user_and_batch(spark, hostile_fleet):
    votes = defaultdict(list)
    for user, batch, *_, code in reference_alignment(
        served_answers(hostile_fleet), 10_000, "own"
    ):
        votes[user, batch].append(code)
    expected = [
        (*key, len(codes), "WALKING" if codes.count(1) > codes.count(0) else "SITTING")
        for key, codes in votes.items()
    ]
    result_df = ensemble_batchwise_replay(spark, hostile_fleet)
    assert expected
    assert_same_rows(
        collect_sorted_rows(result_df, "user_id", "batch_ms", "picks", "activity"),
        expected,
    )


def test_batchwise_replay_passes_last_aligned_prediction_per_sensor_to_forest(
    spark, hostile_fleet, tmp_path
):
    user = USERS[0]
    tree_nodes = [
        (user, 0, 1, 0, 0.5, None),
        (user, 0, 2, None, None, 0),
        (user, 0, 3, None, None, 1),
    ]
    write_parquet(tmp_path / "forest_nodes.parquet", schemas.FOREST_NODES, tree_nodes)
    write_parquet(
        tmp_path / "model_files.parquet",
        schemas.MODEL_FILES,
        [(1, "local", f"sk_uv_{user}_rf_model")],
    )
    aligned_rows = [
        row
        for row in reference_alignment(served_answers(hostile_fleet), 10_000)
        if row[0] == user
    ]
    last_code_by_batch = {
        batch: code
        for _, batch, _, sensor, _, code in aligned_rows
        if sensor == "accelerometer"
    }
    expected = {
        (row[1], "SITTING" if last_code_by_batch.get(row[1]) == 0 else "WALKING")
        for row in aligned_rows
    }

    settings = EnsembleSettings("randomforest", "*", str(tmp_path))
    result_df = replay_batchwise(
        spark, f"{hostile_fleet}/ensemble_messages.parquet", settings
    )
    assert expected
    assert_same_rows(collect_sorted_rows(result_df, "batch_ms", "activity"), expected)


def test_voting_uses_class_weights_and_breaks_ties_by_lowest_code(spark):
    votes = [(0, 0, 1), (1, 2, 2, 2), (0, 1), (2, 3)]
    rows = [("u", anchor, code) for anchor, codes in enumerate(votes) for code in codes]
    aligned_df = table(spark, "user_id string, anchor_ms bigint, result_code int", rows)

    def collect_vote_results(*weights) -> list[tuple]:
        return [
            row[2:]
            for row in collect_sorted_rows(
                vote_per_anchor(aligned_df, *weights).drop("result_code").distinct()
            )
        ]

    assert collect_vote_results() == [
        ("SITTING", 1),
        ("WALKING", 1),
        ("SITTING", 2),
        ("SITTING", 4),
    ]
    assert collect_vote_results(EQUAL_WEIGHTS) == [
        ("SITTING", 1),
        ("WALKING_UP", 1),
        ("SITTING", 2),
        ("WALKING_UP", 2),
    ]


@pytest.mark.parametrize(
    "wrong", [{"window_ms": 0}, {"reference_sensor": ""}, {"anchor_sensors": ()}]
)
def test_rejects_invalid_alignment_rules(wrong):
    with pytest.raises(ValueError):
        AlignmentRules(**wrong)
