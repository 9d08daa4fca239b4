"""Tests for the vital-sign tables, summaries and streaming views."""

import math

from pulseloom.plans import vitals
from tests.by_hand.rows import (
    MIDNIGHT_MS,
    majority_vote_model,
    assert_result_rows,
    with_row_numbers,
    reading,
    make_unanimous_predictions,
)
from tests.support import write_data_folder


def test_routing_ignores_case_but_not_whitespace_and_keeps_duplicates(spark, tmp_path):
    heart_rate_rows = [
        reading("heartRate", 0, 70),
        reading(" heartrate", 0, 71),
        reading("HEARTRATE", 0, None, user="NA"),
    ]
    rows = with_row_numbers(
        [
            *heart_rate_rows,
            reading("rrInterval", 0, 0.8),
            reading("skintemperature", 0, 33.5),
            reading("uv", 0, 1),
        ]
    )
    folder = write_data_folder(tmp_path, hub_readings=rows + rows[:1])
    expected = [
        ("heartRate", "ann", 70),
        ("heartRate", "ann", 70),
        ("HEARTRATE", "NA", None),
    ]
    assert_result_rows(
        vitals.route_heartrate(spark, folder), "event_type user_id rate", expected
    )
    assert_result_rows(vitals.route_rrinterval(spark, folder), "rr_interval", [(0.8,)])
    assert_result_rows(
        vitals.route_skintemperature(spark, folder), "temperature", [(33.5,)]
    )


def test_late_revision_replaces_reading_in_its_event_time_minute(spark, tmp_path):
    rows = [
        reading("heartrate", 1_000, 200),
        reading("heartRate", 1_000, 60, delay=500_000),
        reading("heartrate", 59_999, 90, device="band2"),
        reading("heartrate", 60_000, 80),
        reading("heartrate", 2_000, 10, device="NA"),
    ]
    summaries_df = vitals.vitals_minute_dashboard(
        spark, write_data_folder(tmp_path, hub_readings=with_row_numbers(rows))
    )
    expected = [
        (MIDNIGHT_MS, 2, 75.0, 60.0, 90.0, 90.0),
        (MIDNIGHT_MS + 60_000, 1, 80.0, 80.0, 80.0, 80.0),
    ]
    assert_result_rows(
        summaries_df,
        "minute_ms readings mean_value min_value max_value latest_value",
        expected,
    )


def test_hrv_pairs_only_valid_beats_within_max_gap_and_same_window(spark, tmp_path):
    intervals_by_offset = {
        0: 0.8,
        1_000: 2.5,
        2_000: 1.1,
        3_000: 0.7,
        299_999: 1.0,
        300_000: 2.0,
    }
    rows = with_row_numbers(
        [
            reading("rrinterval", offset_ms, seconds)
            for offset_ms, seconds in intervals_by_offset.items()
        ]
    )
    hrv_df = vitals.heart_rate_variability(
        spark, write_data_folder(tmp_path, hub_readings=rows)
    )
    sdnn = math.sqrt((0.01 + 0.04 + 0.04 + 0.01) / 3)
    rmssd = math.sqrt((0.09 + 0.16) / 2)
    expected = [
        (MIDNIGHT_MS, 4, 0.9, sdnn, 2, rmssd),
        (MIDNIGHT_MS + 300_000, 1, 2.0, None, 0, None),
    ]
    assert_result_rows(hrv_df, "window_ms beats mean_rr sdnn pairs rmssd", expected)


def test_heart_rates_join_to_latest_activity_within_ten_seconds(spark, tmp_path):
    rates_by_offset = {
        999: 50,
        1_000: 60,
        4_999: 64,
        5_000: 100,
        15_000: 110,
        15_001: 90,
    }
    readings = [
        reading("heartrate", offset_ms, rate)
        for offset_ms, rate in rates_by_offset.items()
    ]
    folder = write_data_folder(
        tmp_path,
        hub_readings=with_row_numbers(
            [*readings, reading("heartrate", 2_000, 250, quality=0)]
        ),
        sensor_predictions=with_row_numbers(
            make_unanimous_predictions({1_000: "SITTING", 5_000: "WALKING"})
        ),
        bayes_models=majority_vote_model(),
    )
    expected = [
        ("SITTING", 2, 62.0, 60, 64),
        ("WALKING", 2, 105.0, 100, 110),
        ("UNKNOWN", 2, 70.0, 50, 90),
    ]
    assert_result_rows(
        vitals.heart_rate_by_activity(spark, folder),
        "activity readings mean_rate min_rate max_rate",
        expected,
    )


def test_heart_rate_is_counted_once_in_each_of_six_sliding_windows(spark, tmp_path):
    rows = [
        reading("heartrate", 0, 60),
        reading("heartrate", 0, 60, delay=400_000),
        reading("heartrate", 50_000, 80, delay=600_000),
        reading("heartrate", 51_000, 200, delay=600_001),
    ]
    windows_df = vitals.heart_rate_sliding_stream(
        spark, write_data_folder(tmp_path, hub_readings=with_row_numbers(rows))
    )
    earlier_windows = [(MIDNIGHT_MS - step * 10_000, 1, 60.0) for step in range(1, 6)]
    later_windows = [(MIDNIGHT_MS + step * 10_000, 1, 80.0) for step in range(1, 6)]
    assert_result_rows(
        windows_df,
        "window_ms readings mean_rate",
        [*earlier_windows, (MIDNIGHT_MS, 2, 70.0), *later_windows],
    )


def test_latest_vitals_ignores_stale_readings_and_far_future_timestamps(
    spark, tmp_path
):
    rows = [
        reading("heartRate", 5_000, 72, device="band2"),
        reading("heartrate", 1_000, 60, delay=900_000),
        reading("heartrate", 700_000, 99, delay=-600_001),
        reading("skintemperature", 700_000, 33.0, delay=-600_000),
    ]
    latest_df = vitals.latest_vitals_stream(
        spark, write_data_folder(tmp_path, hub_readings=with_row_numbers(rows))
    )
    assert_result_rows(
        latest_df,
        "event_type device_id measure",
        [("heartrate", "band2", 72.0), ("skintemperature", "band1", 33.0)],
    )
