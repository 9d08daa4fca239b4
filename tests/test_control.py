"""Tests for topic subscriptions, processor state transitions and filtering rows by processor state."""

import datetime
import time
from random import Random

import pytest

from pulseloom.operators import control
from pulseloom.operators.control import (
    FUSION_PROCESSOR,
    compact_commands,
    gate,
    build_state_timeline,
)
from pulseloom.sources.topics import (
    to_topic_messages,
    build_kafka_options,
    split_names,
    subscribe,
    with_ingestion_time,
)
from tests.support import collect_sorted_rows, table

COMMANDS_SCHEMA = (
    "message_id bigint, received_ms bigint, processor_name string, control_msg string"
)


def commands(spark, timed_commands, processor=FUSION_PROCESSOR):
    rows = [
        (message_id, ts, processor, f"{command}_processor")
        for message_id, (ts, command) in enumerate(timed_commands)
    ]
    return table(spark, COMMANDS_SCHEMA, rows)


@pytest.mark.parametrize("batch_ms", [1, 2, 100])
def test_applies_only_valid_state_transitions(spark, batch_ms):
    commands_df = commands(
        spark,
        enumerate(["stop", "pause", "start", "pause", "stop", "start", "destroy"]),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            build_state_timeline(commands_df, batch_ms),
            "message_id",
            "outcome",
            "state_after",
        )
    ] == [
        ("refused", "STARTED"),
        ("applied", "PAUSED"),
        ("applied", "STARTED"),
        ("applied", "PAUSED"),
        ("applied", "STOPPED"),
        ("refused", "STOPPED"),
        ("refused", "STOPPED"),
    ]


def test_compaction_keeps_last_applied_commands(spark):
    commands_df = commands(
        spark, enumerate(["pause", "start"] * 20 + ["pause", "pause", "stop", "start"])
    )
    assert collect_sorted_rows(
        compact_commands(build_state_timeline(commands_df)), "message_id"
    ) == [(39,), (40,), (42,)]


def test_command_applies_to_entire_batch(spark):
    input_df = table(
        spark, "received_ms bigint", [(ts,) for ts in (5, 11, 25, 31, 45, 55, 99)]
    )
    commands_df = commands(
        spark,
        [
            (19, "pause"),
            (39, "start"),
            (41, "pause"),
            (49, "start"),
            (58, "pause"),
            (59, "stop"),
        ],
    )
    assert collect_sorted_rows(
        gate(input_df, commands_df, batch_ms=10), "received_ms"
    ) == [(5,), (31,), (45,)]


@pytest.mark.parametrize("max_turns", [2, 4096])
def test_gate_applies_commands_with_filter_and_join_strategies(
    spark, monkeypatch, max_turns
):
    monkeypatch.setattr(control, "MAX_FILTER_TURNS", max_turns)
    rng = Random(4)
    timed_commands = [
        (ts, rng.choice(["start", "pause"]))
        for ts in sorted(rng.sample(range(-300, 300), 70))
    ]
    arrival_times = range(-350, 350, 3)

    def get_latest_command(received_ms: int) -> str:
        return [
            "pause",
            *[
                command
                for ts, command in timed_commands
                if ts // 10 <= received_ms // 10
            ],
        ][-1]

    input_df = table(
        spark, "received_ms bigint", [(ts,) for ts in (None, *arrival_times)]
    )
    filtered_df = gate(
        input_df, commands(spark, [(None, "pause"), *timed_commands]), batch_ms=10
    )
    assert collect_sorted_rows(filtered_df, "received_ms") == [
        (None,),
        *[(ts,) for ts in arrival_times if get_latest_command(ts) == "start"],
    ]


def test_gate_does_not_eagerly_evaluate_input(spark):
    unreadable_df = spark.range(1).selectExpr(
        "bigint(raise_error('the rows were read')) AS received_ms"
    )
    assert gate(unreadable_df, commands(spark, [(1, "pause")])).columns == [
        "batch_ms",
        "received_ms",
    ]


def test_gate_ignores_commands_for_other_processors(spark):
    input_df = table(spark, "received_ms bigint", [(5,), (5,)])
    assert gate(input_df, commands(spark, [(1, "pause")], "another")).count() == 2


def test_subscription_trims_whitespace_and_adds_control_topic(spark):
    messages_df = table(spark, "topic string", [("a",), ("A",), ("b",), ("control",)])
    assert split_names(" a ;; b;a;") == ["a", "b"]
    assert collect_sorted_rows(subscribe(messages_df, " a ;", "control")) == [
        ("a",),
        ("control",),
    ]
    assert subscribe(messages_df, "*").count() == 4
    with pytest.raises(ValueError, match="empty"):
        subscribe(messages_df, " ; ", "control")


def test_kafka_messages_use_ingestion_time_instead_of_producer_timestamp(spark):
    options = build_kafka_options("host:1", "a; b", "control")
    assert options == {"kafka.bootstrap.servers": "host:1", "subscribe": "a,b,control"}
    future_ts = datetime.datetime.now(datetime.UTC) + datetime.timedelta(days=1)
    records_df = spark.createDataFrame(
        [
            ("a", 0, 0, future_ts, b"{}"),
            ("a", 0, 1, future_ts, None),
            ("a", 1, 0, future_ts, b""),
            ("b", 0, 0, future_ts, b""),
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages = to_topic_messages(with_ingestion_time(records_df)).collect()
    assert messages[0][1:] == (
        "a",
        pytest.approx(time.time() * 1000, abs=600_000),
        "{}",
    )
    assert messages[0].message_id < messages[1].message_id
    assert len({message.message_id for message in messages}) == 4
