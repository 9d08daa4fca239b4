"""Tests for sink output, failure handling and idempotency."""

import json
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pulseloom import tiers
from pulseloom.operators.metrics import build_activity_posts
from pulseloom.sinks import activities as sinks
from pulseloom.sinks.keyed import KeyedTable
from pulseloom.sinks.posting import make_folder_sender, post_messages
from pulseloom.sinks.tables import Output
from tests.support import read_json_lines, collect_sorted_rows, table

VERSIONED_SCHEMA = "k string, version int, v string"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), VERSIONED_SCHEMA, ["k"], ["version"]
    )


@pytest.fixture
def activities(spark):
    rows = [
        ("e1", "u", 5, "SITTING", 1),
        ("e1", "u", 5, "WALKING_UP", 2),
        ("e2", "u", 6, "WALKING", 2),
    ]
    return table(spark, sinks.TABLE_SCHEMA, rows).withColumn(
        "processor_name", F.lit("p")
    )


def test_upsert_keeps_highest_version_regardless_of_order(spark, keyed):
    assert collect_sorted_rows(keyed.read()) == []
    keyed.upsert(
        table(
            spark,
            VERSIONED_SCHEMA,
            [("a", 2, "new"), ("b", 1, "second"), ("b", 1, "second")],
        )
    )
    keyed.upsert(
        table(
            spark,
            VERSIONED_SCHEMA,
            [("a", 1, "old"), ("b", 1, "again"), ("c", 1, None)],
        )
    )
    assert collect_sorted_rows(keyed.read()) == [
        ("a", 2, "new"),
        ("b", 1, "again"),
        ("c", 1, None),
    ]


def test_insert_missing_preserves_existing_rows(spark, keyed):
    keyed.upsert(table(spark, VERSIONED_SCHEMA, [("a", 1, "stored")]))
    for _ in range(2):
        keyed.insert_missing(
            table(spark, VERSIONED_SCHEMA, [("a", 9, "offered"), ("b", 9, "offered")])
        )
        assert collect_sorted_rows(keyed.read()) == [
            ("a", 1, "stored"),
            ("b", 9, "offered"),
        ]


def test_upsert_is_atomic_and_retryable(spark, keyed):
    keyed.upsert(table(spark, VERSIONED_SCHEMA, [("0", 1, "before")]))
    updates_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "string(id) AS k", "2 AS version", "'after' AS v"
    )
    with pytest.raises(PySparkException):
        keyed.upsert(
            updates_df.withColumn("v", F.expr("IF(k = '3', raise_error('lost'), v)"))
        )
    assert collect_sorted_rows(keyed.read()) == [("0", 1, "before")]
    keyed.upsert(updates_df)
    assert collect_sorted_rows(keyed.read()) == collect_sorted_rows(updates_df)


def test_small_loads_are_merged_to_limit_read_amplification(spark, keyed):
    for load_id in range(1, 19):
        keyed.upsert(
            table(
                spark,
                VERSIONED_SCHEMA,
                [("a", 1, f"load {load_id}"), (f"k{load_id}", 1, None)],
            )
        )
        if load_id == 10:
            assert len(pq.read_table(keyed.compact())) == 11
    assert collect_sorted_rows(keyed.read()) == sorted(
        [("a", 1, "load 18"), *[(f"k{load_id}", 1, None) for load_id in range(1, 19)]]
    )
    assert len({file.rpartition("/")[0] for file in keyed.read().inputFiles()}) == 5
    assert (
        max(len(tiers.get_live_parts(num_loads)) for num_loads in range(8_640 * 3)) < 35
    )


def test_compaction_preserves_rows_and_supersedes_earlier_files(spark, keyed):
    for version in (1, 2):
        keyed.upsert(table(spark, VERSIONED_SCHEMA, [("a", version, "x")]))
    original_files = set(keyed.read().inputFiles())
    keyed.compact()
    keyed.upsert(table(spark, VERSIONED_SCHEMA, [("a", 1, "stale"), ("b", 1, "x")]))
    assert collect_sorted_rows(keyed.read()) == [("a", 2, "x"), ("b", 1, "x")]
    assert original_files.isdisjoint(keyed.read().inputFiles())


def test_table_auto_compacts_at_fan_in_threshold(spark, keyed):
    for version in range(tiers.FAN_IN):
        keyed.upsert(table(spark, VERSIONED_SCHEMA, [("a", version, "x")]))
    (compacted_dir,) = {file.rpartition("/")[0] for file in keyed.read().inputFiles()}
    assert (
        collect_sorted_rows(spark.read.parquet(compacted_dir), *keyed.columns)
        == collect_sorted_rows(keyed.read())
        == [("a", version, "x")]
    )


def test_write_routes_selects_columns_per_route(spark, tmp_path):
    df = table(
        spark,
        "target string, a int, b int",
        [("one", 1, 2), ("two", 3, 4), ("none", 5, 6)],
    )
    for _ in range(2):
        Output(str(tmp_path)).write_routes(
            df, "target", {"one": ["a"], "two": ["b"], "empty": ["a"]}
        )
    rows_by_route = {
        path.name: collect_sorted_rows(spark.read.parquet(str(path)))
        for path in tmp_path.iterdir()
    }
    assert rows_by_route == {"one": [(1,)], "two": [(4,)], "empty": []}


def test_sink_failure_is_isolated_and_retry_is_idempotent(spark, tmp_path, activities):
    def failing_sink(df, output):
        raise ConnectionError("down")

    output = Output(str(tmp_path))
    with pytest.raises(sinks.DeliveryError, match="sink topic failed: down"):
        sinks.fan_out(
            activities, output, {**sinks.STANDARD_SINKS, "topic": failing_sink}
        )
    assert not (tmp_path / "topic").exists()
    assert len(read_json_lines(tmp_path / "metrics")) == 3

    sinks.fan_out(activities, output)
    messages = read_json_lines(tmp_path / "topic")
    points = read_json_lines(tmp_path / "metrics")
    assert len(messages) == len(points) == 3
    assert {
        "eventId": "e2",
        "processor_name": "p",
        "userid": "u",
        "time_stamp": 6,
        "activity": "WALKING",
    } in messages
    assert {
        "name": "har_prediction",
        "timestamp": 6,
        "value": 2,
        "tags": {"userid": "u"},
    } in points
    stored_df = sinks.get_activity_table(spark, output.location).read()
    assert collect_sorted_rows(stored_df, "event_id", "activity") == [
        ("e1", "WALKING_UP"),
        ("e2", "WALKING"),
    ]


def test_failed_posts_are_recorded_and_not_retried(spark, tmp_path):
    def send(body: str) -> int | None:
        (tmp_path / body).touch(exist_ok=False)
        return {"fine": 204, "busy": 429, "slow": None}[body]

    bodies_df = table(
        spark, "body string", [("fine",), ("busy",), ("slow",), ("crash",)]
    )
    failed_df = post_messages(bodies_df, lambda: nullcontext(send))
    assert collect_sorted_rows(failed_df) == [
        ("busy", 429, None),
        ("crash", None, "KeyError('crash')"),
        ("slow", None, None),
    ]
    assert len(list(tmp_path.iterdir())) == 4


def test_metric_points_are_posted_in_size_limited_batches(spark, tmp_path):
    rows = [("u", ts, "WALKING") for ts in range(5)]
    activities_df = table(
        spark, "user_id string, time_stamp bigint, activity string", rows
    )
    assert (
        post_messages(
            build_activity_posts(activities_df, size=2),
            make_folder_sender(spark, str(tmp_path)),
        ).collect()
        == []
    )
    bodies = read_json_lines(tmp_path)
    assert sorted([point["timestamp"] for point in body] for body in bodies) == [
        [0, 1],
        [2, 3],
        [4],
    ]
    full_batches_df = build_activity_posts(activities_df, size=2, force=False)
    assert [
        len(json.loads(body))
        for (body,) in collect_sorted_rows(full_batches_df, "body")
    ] == [2, 2]
