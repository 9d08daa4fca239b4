"""Tests for training, validating and evaluating per-user models."""

from math import log, nan

from pulseloom.plans import activities, models, predictions, training
from tests.by_hand.rows import (
    DAY_MS,
    MIDNIGHT_MS,
    answer,
    majority_vote_model,
    assert_result_rows,
    label,
    with_row_numbers,
    make_unanimous_predictions,
)
from tests.support import write_data_folder, collect_sorted_rows


def decision_stump(
    user: str, tree_id: int, class_if_sitting: int, default_class: int
) -> list[tuple]:
    """Build a tree with a single split on whether the accelerometer predicts sitting."""
    nodes = [
        (1, 0, 0.5, None),
        (2, None, None, class_if_sitting),
        (3, None, None, default_class),
    ]
    return [(user, tree_id, *node) for node in nodes]


def test_cross_validation_excludes_test_fold_from_training(spark, tmp_path):
    # Walking occurs in only one fold, so models tested on that fold were never trained on the class.
    prediction_rows = make_unanimous_predictions(
        {0: "SITTING", 20_000: "SITTING", 40_000: "WALKING", 140_000: "WALKING"}
    )
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=with_row_numbers(
            prediction_rows
            + make_unanimous_predictions({0: "SITTING", 100_000: "SITTING"}, "one fold")
        ),
        activity_labels=with_row_numbers(
            [
                label(0, 40_000, "SITTING"),
                label(40_000, DAY_MS, "WALKING"),
                label(0, DAY_MS, "SITTING", "one fold"),
            ]
        ),
    )
    expected = [("ann", alpha, 4, 2, 0.5, alpha == 0.1) for alpha in (0.1, 1.0, 10.0)]
    assert_result_rows(
        training.bayes_cross_validation(spark, folder),
        "user_id alpha tested correct accuracy best",
        expected,
    )


def test_model_refresh_trains_on_cumulative_history(spark, tmp_path):
    prediction_rows = make_unanimous_predictions(
        {0: "SITTING", DAY_MS: "SITTING", DAY_MS + 5_000: "WALKING"}
    ) + make_unanimous_predictions({0: "SITTING"}, "bob")
    labels = [
        label(0, 2 * DAY_MS, "SITTING"),
        label(DAY_MS + 1, 2 * DAY_MS, "WALKING"),
        label(0, 1, "SITTING", "bob"),
    ]
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=with_row_numbers(prediction_rows),
        activity_labels=with_row_numbers(labels),
    )
    single_sitting_log_theta = [log(count / 15) for count in (2, 1, 1, 1)] * 3
    expected = [
        ("ann", MIDNIGHT_MS, "SITTING", 1, 0.0, single_sitting_log_theta, False),
        (
            "ann",
            MIDNIGHT_MS + DAY_MS,
            "SITTING",
            2,
            log(3 / 5),
            [log(count / 18) for count in (3, 1, 1, 1)] * 3,
            True,
        ),
        (
            "ann",
            MIDNIGHT_MS + DAY_MS,
            "WALKING",
            1,
            log(2 / 5),
            [log(count / 15) for count in (1, 2, 1, 1)] * 3,
            True,
        ),
        ("bob", MIDNIGHT_MS, "SITTING", 1, 0.0, single_sitting_log_theta, True),
    ]
    columns = "user_id day_ms activity training_rows log_prior log_theta is_current"
    assert_result_rows(training.bayes_refresh(spark, folder), columns, expected)


def test_confusion_matrix_computes_recall_and_precision_using_latest_label(
    spark, tmp_path
):
    predicted = ["SITTING", "SITTING", "WALKING", "WALKING", "WALKING"]
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=with_row_numbers(
            [answer(1_000 * second, result) for second, result in enumerate(predicted)]
        ),
        activity_labels=with_row_numbers(
            [
                label(0, 4_000, "SITTING"),
                label(3_000, 4_000, "WALKING"),
                label(0, DAY_MS, "NONE"),
            ]
        ),
    )
    expected = [
        ("SITTING", "SITTING", 2, 2 / 3, 1.0),
        ("SITTING", "WALKING", 1, 1 / 3, 0.5),
        ("WALKING", "WALKING", 1, 1.0, 0.5),
    ]
    columns = (
        "true_activity predicted_activity predictions share_of_true share_of_predicted"
    )
    assert_result_rows(training.classifier_confusion(spark, folder), columns, expected)


def test_ensemble_accuracy_evaluates_each_mode_on_its_labelled_predictions(
    spark, tmp_path
):
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=with_row_numbers(
            make_unanimous_predictions(
                {0: "SITTING", 10_000: "WALKING", 20_000: "WALKING"}
            )
        ),
        activity_labels=with_row_numbers(
            [label(0, 1, "SITTING"), label(10_000, 10_001, "WALKING")]
        ),
        bayes_models=majority_vote_model(),
        forest_nodes=decision_stump("ann", 0, 0, 2),
    )
    accuracy_df = training.ensemble_accuracy(spark, folder)
    expected = [
        ("naivebayes", 2, 2, 1.0),
        ("voting", 2, 2, 1.0),
        ("randomforest", 2, 1, 0.5),
    ]
    assert_result_rows(accuracy_df, "algorithm labelled correct accuracy", expected)


def test_user_vote_uses_all_aligned_predictions_and_forest_uses_only_latest(
    spark, tmp_path
):
    # An anchor is strictly earlier than its tick, so the predictions at 40 seconds are not selected.
    prediction_rows = make_unanimous_predictions(
        {
            0: "WALKING",
            10_000: "WALKING",
            20_000: "WALKING",
            30_000: "SITTING",
            40_000: "WALKING",
        }
    )
    trees = (
        decision_stump("ann", 0, 3, 1)
        + decision_stump("ann", 1, 3, 1)
        + decision_stump("ann", 2, 0, 1)
    )
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=with_row_numbers(prediction_rows),
        forest_nodes=trees,
    )
    assert (
        collect_sorted_rows(
            predictions.picks_with_user_verdict(spark, folder), "activity"
        )
        == [("WALKING",)] * 12
    )
    assert_result_rows(
        models.forest_verdict_by_user(spark, folder),
        "activity votes trees",
        [("WALKING_DOWN", 2, 3)],
    )


def test_model_coverage_classifies_users_as_served_skipped_or_idle(spark, tmp_path):
    prediction_rows = with_row_numbers(
        [answer(0, "SITTING"), answer(1, "no class"), answer(0, "SITTING", user="bob")]
    )
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=prediction_rows + prediction_rows[:1],
        model_files=[(1, "local", "sk_accelerometer_ann_rf_model")],
        bayes_models=majority_vote_model("bob"),
        forest_nodes=decision_stump("Ann", 0, 0, 1),
    )
    expected = [
        ("ann", 2, 1, 0, 0, "served"),
        ("bob", 1, 0, 2, 0, "skipped"),
        ("Ann", 0, 0, 0, 1, "idle"),
    ]
    columns = "user_id messages catalog_sensors bayes_classes forest_trees coverage"
    assert_result_rows(models.model_coverage(spark, folder), columns, expected)


def test_model_store_check_counts_invalid_classes_and_trees(spark, tmp_path):
    invalid_classes = [
        ("ann", "WALKING_UP", -1.0, [-1.0] * 11),
        ("ann", "WALKING_DOWN", nan, [-1.0] * 12),
    ]
    invalid_trees = (
        decision_stump("ann", 1, 0, 1)[:2]
        + decision_stump("ann", 2, 0, 1)[1:]
        + decision_stump("ann", 3, 0, 4)
    )
    folder = write_data_folder(
        tmp_path,
        bayes_models=majority_vote_model()
        + invalid_classes
        + majority_vote_model("bob"),
        forest_nodes=decision_stump("ann", 0, 0, 1) + invalid_trees,
    )
    expected = [
        ("ann", "naivebayes", 4, 2, False),
        ("ann", "randomforest", 4, 3, False),
        ("bob", "naivebayes", 2, 0, True),
    ]
    assert_result_rows(
        models.model_store_check(spark, folder),
        "user_id kind components damaged sound",
        expected,
    )


def test_activity_duration_is_attributed_to_start_day(spark, tmp_path):
    results_by_offset = {
        0: "SITTING",
        10_000: "WALKING",
        DAY_MS - 1_000: "WALKING",
        DAY_MS + 4_000: "SITTING",
    }
    folder = write_data_folder(
        tmp_path,
        sensor_predictions=with_row_numbers(
            make_unanimous_predictions(results_by_offset)
        ),
        bayes_models=majority_vote_model(),
    )
    expected = [
        (MIDNIGHT_MS, "SITTING", 1, 10_000, 2 / 3),
        (MIDNIGHT_MS, "WALKING", 2, 5_000, 1 / 3),
        (MIDNIGHT_MS + DAY_MS, "SITTING", 1, 0, None),
    ]
    assert_result_rows(
        activities.daily_activity_time(spark, folder),
        "day_ms activity moments duration_ms share",
        expected,
    )
