"""Example-based tests for cleaning and reshaping classifier predictions, and for the model catalog."""

from pulseloom import schemas
from pulseloom.models.catalog import build_legacy_catalog, build_local_catalog
from pulseloom.operators.predictions import (
    decode_archive,
    build_feature_vectors,
    fuse_by_time,
    deduplicate_predictions,
)
from tests.support import collect_sorted_rows, table


def arrivals(spark, *predictions):
    """Build one user's decoded predictions from (sensor, timestamp, result) tuples in arrival order."""
    rows = [
        (-n, n, "e", f"har_randomforest_{sensor}", "u", result, ts)
        for n, (sensor, ts, result) in enumerate(predictions)
    ]
    return decode_archive(table(spark, schemas.SENSOR_PREDICTIONS, rows))


def test_deduplication_keeps_last_arrival_with_valid_class(spark):
    predictions_df = arrivals(
        spark,
        ("uv", 1, "SITTING"),
        ("uv", 1, "1.5"),
        ("uv", 1, None),
        ("uv", 1, "4"),
        ("UV", 1, "3"),
    )
    assert collect_sorted_rows(
        deduplicate_predictions(predictions_df), "sensor", "result_code"
    ) == [("UV", 3), ("uv", 1)]


def test_feature_vector_uses_latest_class_per_supported_sensor(spark):
    predictions_df = arrivals(
        spark,
        ("gyroscope", 3, "3"),
        ("gyroscope", 1, "1"),
        ("accelerometer", 2, "2"),
        ("uv", 4, "0"),
    )
    assert collect_sorted_rows(build_feature_vectors(predictions_df)) == [
        ("u", 0, 3, 2, 3, None, None, None, None, None)
    ]


def test_forward_fills_only_when_all_sensors_are_null(spark):
    predictions_df = arrivals(
        spark,
        ("accelerometer", 1, "0"),
        ("gyroscope", 2, "1"),
        ("barometer", 10**9, None),
    )
    assert [row[2:] for row in collect_sorted_rows(fuse_by_time(predictions_df))] == [
        ("SITTING", None, None, False),
        (None, "WALKING", None, False),
        ("SITTING", "WALKING", None, True),
    ]


def test_catalogs_keep_last_path_for_valid_model_names(spark):
    lines = [
        ("local", "sk_gyroscope_user1_rf_model"),
        ("local", "sk_gyroscope_user1_rf_backup"),
        ("local", "sk_aggr_user1_mnbModel"),
        (
            "legacy",
            "drwxr-xr-x   - owner group    0 2025-01-06 20:52 /old_store/barometer_user2.MDL",
        ),
        ("legacy", "Found 1 items"),
    ]
    listing_df = table(
        spark, schemas.MODEL_FILES, [(i, *line) for i, line in enumerate(lines)]
    )
    assert collect_sorted_rows(build_local_catalog(listing_df, "/m")) == [
        ("user1", "gyroscope", "/m/sk_gyroscope_user1_rf_model", 2)
    ]
    assert collect_sorted_rows(build_legacy_catalog(listing_df)) == [
        ("user2", "barometer", "/old_store/barometer_user2.MDL", 1)
    ]
