"""Tests for query plan properties that matter at scale, and for empty inputs."""

import re

import pytest

from pulseloom import schemas
from pulseloom.plans import (
    activities,
    ensemble,
    intake,
    models,
    monitoring,
    predictions,
    recordings,
    training,
    vitals,
)
from tests.support import write_parquet


def final_plan(frame) -> str:
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def all_plans(spark, small_fleet, monkeypatch):
    """Provide a function that runs a query and returns the final plans of its result and checkpointed DataFrames."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda frame: checkpointed_dfs.append(frame) or original_checkpoint(frame),
    )
    return lambda query: "".join(
        map(final_plan, [query(spark, small_fleet), *checkpointed_dfs])
    )


@pytest.mark.parametrize(
    "query",
    [
        activities.activity_episodes,
        intake.daily_counter_totals,
        intake.flat_flush_timer,
        predictions.sensor_alignment,
        training.classifier_confusion,
        vitals.asof_nearest,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(all_plans, query):
    plan = all_plans(query)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_asof_join_scans_table_once(all_plans):
    assert all_plans(vitals.asof_nearest).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [intake.flush_buffers, intake.envelope_readings, intake.tracking_keepalives],
)
def test_json_is_parsed_once(spark, small_fleet, query):
    assert final_plan(query(spark, small_fleet)).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [predictions.bayes_features, vitals.asof_backward, intake.daily_counter_totals],
)
def test_series_and_summary_reuse_shuffle_exchange(spark, small_fleet, query):
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(_span",
        final_plan(query(spark, small_fleet)),
    )


@pytest.mark.parametrize(
    ("query", "measured_tables"),
    [
        (intake.flat_flush_timer, 1),
        (models.forest_leaf_rules, 0),
        (training.classifier_confusion, 0),
    ],
)
def test_broadcasts_only_with_explicit_hint(spark, small_fleet, query, measured_tables):
    frame = query(spark, small_fleet)
    hint_count = (
        frame._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")
    )
    assert final_plan(frame).count("BroadcastExchange") == hint_count == measured_tables


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_fleet):
    plan = final_plan(monitoring.arrival_delay_quantiles(spark, small_fleet))
    assert "GreaterThan(time_stamp,0)" in plan
    assert (
        "ReadSchema: struct<message_id:bigint,sender:string,received_ms:bigint,time_stamp:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        activities.activity_upsert,
        ensemble.ensemble_batchwise_replay,
        ensemble.ensemble_forest_stream,
        intake.envelope_collector_job,
        recordings.recording_rebase_job,
        training.sensor_classifier_job,
        vitals.wear_sessions_stream,
    ],
)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    for name, schema in schemas.TABLES.items():
        write_parquet(tmp_path / f"{name}.parquet", schema, [])
    assert query(spark, str(tmp_path)).collect() == []
