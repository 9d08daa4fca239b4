"""Tests for scoring, training and estimates that have no exact SQL equivalent."""

import math
import random
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context
from itertools import groupby, product

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.cli import main
from pulseloom.execution import materialize
from pulseloom.functions.activities import ACTIVITIES, alphabetical_index
from pulseloom.jobs import training as jobs
from pulseloom.models import bayes, bayes_training
from pulseloom.models.forest import ForestScorer, validate_trees
from pulseloom.models.novelty import MIN_SPREAD_RATIO
from pulseloom.models.reliability import estimate_reliability
from pulseloom.operators.envelope import kept_events
from pulseloom.operators.messages import classify_messages, select_predictions
from pulseloom.operators.monitoring import estimate_active_fleet
from pulseloom.operators.predictions import MAIN_SENSORS, VECTOR_SLOTS
from pulseloom.plans import intake, monitoring, training, vitals
from pulseloom.sources.models import ModelStore
from pulseloom.streaming.vitals import NoveltyAlerts
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_sorted_rows,
    query_reference_rows,
    table,
)

FUSED_SCHEMA = "user_id string, time_stamp bigint, accelerometer string, gyroscope string, barometer string, was_empty boolean"
VECTORS_SCHEMA = (
    "user_id string, window_ms bigint, last_time_stamp bigint, "
    + ", ".join(f"{s} int" for s in VECTOR_SLOTS)
)


@pytest.fixture(params=["medium_fleet", "hostile_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


def accuracy_over_baseline(predictions: list[tuple]) -> float:
    """Return held-out accuracy minus that of the majority training class; rows end in (label, held_out, prediction)."""
    labelled = [row[-3:] for row in predictions if row[-3]]
    ((majority_label, _),) = Counter(
        label for label, held_out, _ in labelled if not held_out
    ).most_common(1)
    test_pairs = [
        (label, prediction) for label, held_out, prediction in labelled if held_out
    ]
    assert len(test_pairs) >= 200
    return sum(
        (label == prediction) - (label == majority_label)
        for label, prediction in test_pairs
    ) / len(test_pairs)


def assert_percentiles(values: list, estimates: dict) -> None:
    values = sorted(values)
    for quantile, estimate in estimates.items():
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert any(
            abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
            for rank in ranks
        )


def test_missing_prediction_is_imputed_with_smallest_modal_index(spark):
    rows = [
        ("u", 1, "WALKING_UP", None, "WALKING_DOWN", False),
        ("u", 2, None, None, None, True),
    ]
    one_hot = [int(i in (3, 6, 10)) for i in range(12)]
    assert collect_sorted_rows(
        bayes.build_feature_rows(table(spark, FUSED_SCHEMA, rows))
    ) == [("u", 1, 3, 2, 2, 1, one_hot)]


def test_naive_bayes_matches_mllib(spark):
    rng = random.Random(2)
    rows = [
        ("u", ts, *rng.choices(ACTIVITIES, [5, 3, 2, 1], k=3), False)
        for ts in range(200)
    ]
    labelled_df = bayes.build_feature_rows(table(spark, FUSED_SCHEMA, rows)).withColumn(
        "activity",
        F.expr("IF(gyroscope_index = 0 AND time_stamp % 7 > 0, 'SITTING', 'WALKING')"),
    )
    train_df = labelled_df.withColumns(
        {
            "features": array_to_vector("features"),
            "label": alphabetical_index("activity"),
        }
    )
    model = NaiveBayes(smoothing=0.5).fit(train_df)
    expected = zip(
        ["SITTING", "WALKING"],
        model.pi.toArray().tolist(),
        model.theta.toArray().tolist(),
    )
    assert_same_rows(
        collect_sorted_rows(
            bayes_training.fit(labelled_df, 0.5), "activity", "log_prior", "log_theta"
        ),
        expected,
    )


def test_tree_traversal_reaches_max_depth(spark):
    split_nodes = [("u", 0, 2**depth - 1, 0, 0.5, None) for depth in range(1, 63)]
    nodes_df = table(
        spark, schemas.FOREST_NODES, [*split_nodes, ("u", 0, 2**63 - 1, None, None, 3)]
    )
    vectors_df = table(
        spark, VECTORS_SCHEMA, [("u", code, 0, code, *[None] * 6) for code in (0, 1)]
    )
    assert collect_sorted_rows(
        ForestScorer(nodes_df).predict(vectors_df), "window_ms", "activity"
    ) == [(0, None), (1, "WALKING_DOWN")]


def test_large_forest_sums_votes_across_tree_groups(spark):
    nodes_df = table(
        spark,
        schemas.FOREST_NODES,
        [("u", tree, 1, None, None, tree % 3) for tree in range(-20, 80)],
    )
    predictions_df = ForestScorer(nodes_df).predict(
        table(spark, VECTORS_SCHEMA, [("u", 0, 0, *[None] * 7)])
    )
    assert collect_sorted_rows(
        predictions_df, "activity", "votes", "trees", "n_tied"
    ) == [("WALKING", 34, 100, 1)]


@pytest.mark.parametrize("train", [jobs.train_user_forests, jobs.train_shared_forest])
def test_forests_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path, train
):
    rng = random.Random(4)
    window_starts = range(10_000, 1_000_000, 10_000)
    windows = [
        (user, ts, ts, *rng.choices([0, 1, 2, None], k=7))
        for user in "ab"
        for ts in window_starts
    ]

    def train_and_predict(held_out_label: str, num_partitions: int) -> list[tuple]:
        labels = [
            (
                n,
                user,
                ts,
                ts + 1,
                ACTIVITIES[(code or 0) % 2] if ts % 50_000 else held_out_label,
            )
            for n, (user, ts, _, code, *_) in enumerate(windows)
        ]
        vectors_df = table(spark, VECTORS_SCHEMA, windows).repartition(num_partitions)
        predictions_df = train(
            vectors_df, table(spark, schemas.ACTIVITY_LABELS, labels), str(tmp_path)
        )
        return collect_sorted_rows(predictions_df, "user_id", "window_ms", "activity")

    first_run = train_and_predict("WALKING_UP", 1)
    assert first_run == train_and_predict("WALKING_DOWN", 5)
    assert {row[2] for row in first_run} == {"SITTING", "WALKING"}
    if train is jobs.train_user_forests:
        assert (
            collect_sorted_rows(
                validate_trees(ModelStore(spark, str(tmp_path)).forest_nodes()).filter(
                    "NOT sound"
                )
            )
            == []
        )


def test_per_user_forests_beat_baseline_on_held_out_windows(spark, large_fleet):
    predictions = collect_sorted_rows(training.forest_fit_per_user(spark, large_fleet))
    labelled = [
        row for row in query_reference_rows(large_fleet, "labelled_vectors") if row[2]
    ]
    training_labels = {
        (user, label) for user, _, label, held_out in labelled if not held_out
    }
    users = {user for user, _ in training_labels}
    assert [row[:4] for row in predictions] == [
        row for row in labelled if row[0] in users
    ]
    assert {(row[0], row[4]) for row in predictions} <= training_labels
    assert accuracy_over_baseline(predictions) >= 0.3


def test_shared_forest_beats_baseline_on_held_out_windows(spark, large_fleet):
    predictions = collect_sorted_rows(training.forest_fit_shared(spark, large_fleet))
    assert [row[:4] for row in predictions] == query_reference_rows(
        large_fleet, "labelled_vectors"
    )
    assert accuracy_over_baseline(predictions) >= 0.3


def test_sensor_classifiers_beat_baseline_and_write_valid_ensemble_input(
    spark, large_fleet, tmp_path
):
    events_df = kept_events(intake.checked_envelopes(spark, large_fleet))
    predictions = collect_sorted_rows(
        jobs.train_sensor_classifiers(events_df, str(tmp_path))
    )
    assert [row[:6] for row in predictions] == query_reference_rows(
        large_fleet, "motion_windows"
    )
    for sensor in ("accelerometer", "gyroscope"):
        assert (
            accuracy_over_baseline([row for row in predictions if row[1] == sensor])
            >= 0.25
        )

    lines_df = spark.read.text(str(tmp_path / "predictions"))
    messages_df = lines_df.selectExpr(
        "0 AS message_id", "0 AS received_ms", "value AS payload"
    )
    parsed_df = select_predictions(classify_messages(messages_df))
    assert collect_sorted_rows(
        parsed_df, "user_id", "sensor", "time_stamp", "result_label"
    ) == [(*row[:3], row[6]) for row in predictions]
    assert (
        collect_sorted_rows(
            jobs.train_sensor_classifiers(events_df.repartition(7), str(tmp_path))
        )
        == predictions
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (training.forest_fit_per_user, "labelled_vectors"),
        (training.forest_fit_shared, "labelled_vectors"),
        (training.sensor_classifier_job, "motion_windows"),
    ],
)
def test_training_on_dirty_data_scores_every_window(
    spark, hostile_fleet, query, statement
):
    predictions, windows = collect_sorted_rows(
        query(spark, hostile_fleet)
    ), query_reference_rows(hostile_fleet, statement)
    if query is training.forest_fit_per_user:
        windows = [row for row in windows if row[2]]
    assert [row[:-1] for row in predictions] == windows
    assert {row[-1] for row in predictions} <= set(ACTIVITIES)


@pytest.mark.parametrize(
    ("labels", "answer"),
    [([], None), ([(1, "u", 0, 20_000, "WALKING_UP")], "WALKING_UP")],
)
def test_shared_forest_handles_zero_or_one_training_row(
    spark, tmp_path, labels, answer
):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [("u", ts, ts, code, *[None] * 6) for ts, code in [(10_000, 1), (30_000, 2)]],
    )
    predictions_df = jobs.train_shared_forest(
        vectors_df, table(spark, schemas.ACTIVITY_LABELS, labels), str(tmp_path)
    )
    assert collect_sorted_rows(predictions_df, "activity") == [(answer,)] * 2


def test_reliability_is_uniform_for_empty_input(spark):
    assert (
        collect_sorted_rows(
            estimate_reliability(table(spark, FUSED_SCHEMA, [])), "prior", "probability"
        )
        == [(0.25, 0.25)] * 48
    )


def test_reliability_matches_row_by_row_expectation_maximization(spark, hostile_fleet):
    rows = query_reference_rows(hostile_fleet, "fused_sensor_rows")
    items = [row[2:5] for row in rows if not row[5] and row[2:5].count(None) < 2]
    weights = [{label: item.count(label) for label in ACTIVITIES} for item in items]
    for _ in range(10):
        weights = [
            {label: w / sum(item_weights.values()) for label, w in item_weights.items()}
            for item_weights in weights
        ]
        prior = {
            label: (1 + sum(w[label] for w in weights)) / (4 + len(items))
            for label in ACTIVITIES
        }
        likelihood = {
            (slot, label, pred): (
                1
                + sum(w[label] for w, item in zip(weights, items) if item[slot] == pred)
            )
            / (4 + sum(w[label] for w, item in zip(weights, items) if item[slot]))
            for slot, label, pred in product(range(3), ACTIVITIES, ACTIVITIES)
        }
        weights = [
            {
                label: prior[label]
                * math.prod(
                    likelihood[slot, label, pred]
                    for slot, pred in enumerate(item)
                    if pred
                )
                for label in ACTIVITIES
            }
            for item in items
        ]
    expected = [
        (MAIN_SENSORS[slot], label, pred, prior[label], p)
        for (slot, label, pred), p in likelihood.items()
    ]
    assert_same_rows(
        collect_sorted_rows(training.sensor_reliability(spark, hostile_fleet)), expected
    )


@pytest.mark.parametrize("cut", [0, 217])
def test_readings_are_scored_against_history_or_written_as_unscored(
    spark, tmp_path, cut
):
    first_minute = [("in ms", "rrinterval", 800 + n % 40) for n in range(200)] + [
        ("calm", "heartrate", 60)
    ] * 29
    later_readings = [
        ("in ms", "rrinterval", 839),
        ("in ms", "rrinterval", 2400),
        ("calm", "heartrate", 250),
    ]
    later_readings += [
        ("late joiner", "heartrate", 70),
        ("late joiner", "heartrate", 10),
    ]
    timestamped = [*enumerate(first_minute, 1), *enumerate(later_readings, 600_000)]
    rows = [
        (ts, "s", ts, "e", event_type, user, "d", "b", ts, None, n, 1, n, None)
        for ts, (user, event_type, n) in timestamped
    ]
    job = NoveltyAlerts(spark, str(tmp_path))
    for batch_id, batch_rows in enumerate(filter(None, (rows[:cut], rows[cut:]))):
        job.run_batch(table(spark, schemas.HUB_READINGS, batch_rows), batch_id)
    assert collect_sorted_rows(
        job.result(), "user_id", "measure", "own_readings", "side"
    ) == [
        ("calm", 250, 29, "high"),
        ("in ms", 2400, 200, "high"),
        ("late joiner", 10, 0, "low"),
    ]
    assert spark.read.parquet(str(tmp_path / "unscored")).count() == len(first_minute)


def test_novelty_stream_matches_row_by_row_reference(spark, fleet):
    def quantile(values: list[float], probability: float) -> float:
        return values[math.ceil(probability * len(values)) - 1] if values else 0

    history, expected = defaultdict(list), set()
    readings = sorted(
        query_reference_rows(fleet, "usable_vitals"), key=lambda row: row[5]
    )
    for minute_rows in (
        list(rows) for _, rows in groupby(readings, key=lambda row: row[5] // 60_000)
    ):
        for user, _, event_type, _, message_id, _, value, *_ in minute_rows:
            user_values, global_values = (
                history[user, event_type],
                history[None, event_type],
            )
            user_weight = len(user_values) / (len(user_values) + 5)
            q1, q3 = (
                user_weight * quantile(user_values, q)
                + (1 - user_weight) * quantile(global_values, q)
                for q in (0.25, 0.75)
            )
            margin = 3 * max(q3 - q1, abs(q1 + q3) / 2 * MIN_SPREAD_RATIO[event_type])
            if global_values and not q1 - margin <= value <= q3 + margin:
                expected.add((message_id, q1 - margin, q3 + margin))
        for user, _, event_type, _, _, _, value, *_ in minute_rows:
            for user_key in (user, None):
                insort(
                    history[user_key, event_type],
                    float(Context(3, ROUND_HALF_UP).create_decimal(repr(value))),
                )
    alerts_df = vitals.novelty_detector_job(spark, fleet)
    assert expected
    assert_same_rows(
        collect_sorted_rows(alerts_df, "message_id", "usual_low", "usual_high"),
        expected,
    )


def test_bayes_scorer_handles_near_tie_and_malformed_model_row(spark):
    weights = [-(i + 1) / 16 for i in range(12)]
    models = [
        ("plain", "SITTING", -2.0, weights),
        ("plain", "WALKING", -1.0, weights[::-1]),
    ]
    models += [
        ("tied", "WALKING_UP", -1 + 1e-11, weights),
        ("tied", "WALKING_DOWN", -1.0, weights),
    ]
    models += [
        ("damaged", "SITTING", 0.0, weights[:11]),
        ("damaged", "WALKING", -9.0, weights),
    ]
    schema = "user_id string, time_stamp bigint, accelerometer_index int, gyroscope_index int, barometer_index int"
    features_df = table(
        spark,
        schema,
        [(user, 1, 0, 1, 3) for user in ("plain", "tied", "damaged", "unknown")],
    )
    scored_df = bayes.BayesScorer(table(spark, schemas.BAYES_MODELS, models)).predict(
        features_df
    )
    # Active features 0, 5 and 11 contribute -(1 + 6 + 12) / 16, or -(12 + 7 + 1) / 16 with the weights reversed.
    assert collect_sorted_rows(scored_df, "user_id", "activity", "log_score") == [
        ("damaged", "WALKING", -9 - 19 / 16),
        ("plain", "WALKING", -1 - 20 / 16),
        ("tied", "WALKING_DOWN", -1 - 19 / 16),
        ("unknown", None, None),
    ]


def test_forest_scoring_spreads_skewed_user_across_partitions(spark):
    stump = [(1, 0, 1.5, None), (2, None, None, 0), (3, None, None, 1)]
    nodes = [("u", tree, *node) for tree in range(15) for node in stump]
    scorer = ForestScorer(table(spark, schemas.FOREST_NODES, nodes))
    feature_exprs = [
        f"int(id div {5**i} % 5) AS {slot}" for i, slot in enumerate(VECTOR_SLOTS)
    ]
    vectors_df = materialize(
        spark.range(5**5).selectExpr("'u' AS user_id", "id AS _values", *feature_exprs)
    )
    partition_counts_df = (
        scorer.meetings(vectors_df.select("user_id", "_values"))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.count() >= 3
    predictions_df = (
        scorer.predict(vectors_df.drop("_values"))
        .selectExpr("accelerometer > 1", "activity", "votes")
        .distinct()
    )
    assert collect_sorted_rows(predictions_df) == [
        (False, "SITTING", 15),
        (True, "WALKING", 15),
    ]


def test_recognition_pipeline_covers_all_windows_and_meets_held_out_accuracy(
    spark, large_fleet
):
    windows = training.motion_to_activity_job(spark, large_fleet).collect()
    reading_counts = Counter()
    for user, _, window_ms, count, *_ in query_reference_rows(
        large_fleet, "motion_windows"
    ):
        reading_counts[user, window_ms] += count
    assert sorted(reading_counts.items()) == sorted(
        ((row.user_id, row.window_ms), row.readings) for row in windows
    )
    training_users = {
        row.user_id for row in windows if row.true_activity and not row.held_out
    }
    assert all(
        (row.activity is not None) == (row.user_id in training_users) for row in windows
    )
    held_out = [
        row for row in windows if row.held_out and row.true_activity and row.activity
    ]
    is_correct = [row.activity == row.true_activity for row in held_out]
    assert sum(is_correct) > 0.8 * len(is_correct) > 0


def test_cli_persists_trained_and_promoted_models(spark, small_fleet, tmp_path):
    trained_dir = str(tmp_path / "trained")
    promoted_dir = str(tmp_path / "promoted")
    main(["train", small_fleet, trained_dir, "--model", "bayes"])
    main(["promote", small_fleet, promoted_dir, "--models", trained_dir])
    users = [
        collect_sorted_rows(
            spark.read.parquet(f"{folder}/bayes_models.parquet"), "user_id"
        )
        for folder in (trained_dir, promoted_dir)
    ]
    assert set(users[0]) == set(users[1]) != set()
    with pytest.raises(ValueError, match="must differ"):
        main(["promote", small_fleet, trained_dir, "--models", trained_dir])


def test_vital_percentiles_are_within_rank_error(spark, fleet):
    groups = defaultdict(list)
    for row in set(query_reference_rows(fleet, "usable_vitals")):
        mode = (row[8] or "na").lower()
        groups[row[2], "none" if mode == "na" else mode].append(row[6])
    actual = collect_sorted_rows(vitals.vitals_percentiles(spark, fleet))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        assert_percentiles(groups[row[:2]], dict(zip((0.05, 0.5, 0.95), row[3:])))


def test_delay_percentiles_are_within_rank_error(spark, hostile_fleet):
    statement = """SELECT sender, list(received_ms - time_stamp) FROM (SELECT DISTINCT * FROM hub_readings)
                   WHERE time_stamp > 0 GROUP BY sender"""
    actual = collect_sorted_rows(
        monitoring.arrival_delay_quantiles(spark, hostile_fleet)
    )
    for row, (sender, delays) in zip(
        actual, query_duckdb(hostile_fleet, statement)[1], strict=True
    ):
        assert row[:4] == (
            sender,
            len(delays),
            sum(d < 0 for d in delays),
            sum(d > 600_000 for d in delays),
        )
        assert_percentiles(delays, dict(zip((0.5, 0.9, 0.99), row[4:])))


def test_fleet_estimates_are_exact_at_low_cardinality(spark, fleet):
    _, rows = query_duckdb(
        fleet, "SELECT received_ms // 86400000, user_id, device_id FROM hub_readings"
    )

    def count_distinct(day: int, window_days: int) -> list[int]:
        return [
            len(
                {row[i] for row in rows if 0 <= day - row[0] < window_days}
                - {None, "NA"}
            )
            for i in (1, 2)
        ]

    daily_counts = Counter(row[0] for row in rows)
    expected = [
        (day * 86_400_000, count, *count_distinct(day, 1), *count_distinct(day, 7))
        for day, count in daily_counts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(monitoring.active_fleet_estimate(spark, fleet)), expected
    )


def test_fleet_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    day_ms = 86_400_000
    readings_df = spark.range(200_000).selectExpr(
        f"array(0, 6, 7, 30)[id % 4] * {day_ms}L AS received_ms",
        "IF(id % 4 = 3, IF(id % 8 = 3, 'NA', NULL), string(id)) AS user_id",
        "IF(id % 4 = 3, '', string(id % 3)) AS device_id",
    )
    actual = collect_sorted_rows(estimate_active_fleet(readings_df))
    expected = [
        (0, 50_000, 3, 50_000, 3),
        (6, 50_000, 3, 100_000, 3),
        (7, 50_000, 3, 100_000, 3),
        (30, 0, 1, 0, 1),
    ]
    for row, (day, *counts) in zip(actual, expected, strict=True):
        assert row[:2] == (day * day_ms, 50_000)
        assert row[2:] == pytest.approx(counts, rel=0.05)
    with_duplicates = collect_sorted_rows(
        estimate_active_fleet(readings_df.union(readings_df).repartition(5))
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]
