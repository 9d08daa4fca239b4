"""Tests for the buffers, ledgers and reports of collectors, gateways and ensemble topics."""

import json
from urllib.parse import quote

from pulseloom.plans import control, edge, intake, monitoring, predictions
from tests.by_hand.rows import (
    DAY_MS,
    HOUR_MS,
    MIDNIGHT_MS,
    answer,
    assert_result_rows,
    with_row_numbers,
    reading,
    skin_temperature_request,
)
from tests.support import write_data_folder


def edge_message(**payload) -> tuple:
    return "gate", "iot_band_uv", MIDNIGHT_MS, json.dumps(payload)


def test_delivery_reconciliation_assigns_each_post_one_of_five_outcomes(
    spark, tmp_path
):
    received_rows = [
        (message_id, *reading("heartrate", DAY_MS, 70, delay=0))
        for message_id in (1, 1, 3, 6)
    ]
    statuses = [(1, 204), (1, 204), (2, 204), (3, None), (4, 500), (5, None)]
    folder = write_data_folder(
        tmp_path,
        hub_readings=[
            *received_rows,
            (7, *reading("heartrate", 0, 70, sender="keeps no log")),
        ],
        delivery_log=[
            (message_id, "gate", MIDNIGHT_MS + message_id, status, "")
            for message_id, status in statuses
        ],
    )
    expected = [
        (MIDNIGHT_MS, "delivered", 1, MIDNIGHT_MS + 1),
        (MIDNIGHT_MS, "vanished", 1, MIDNIGHT_MS + 2),
        (MIDNIGHT_MS, "unconfirmed", 1, MIDNIGHT_MS + 3),
        (MIDNIGHT_MS, "failed", 2, MIDNIGHT_MS + 5),
        (MIDNIGHT_MS + DAY_MS, "unlogged", 1, MIDNIGHT_MS + DAY_MS),
    ]
    assert_result_rows(
        monitoring.delivery_reconciliation(spark, folder),
        "day_ms outcome messages last_ms",
        expected,
    )


def test_throughput_includes_failed_posts_in_elapsed_time_and_deduplicates_log(
    spark, tmp_path
):
    log_rows = with_row_numbers(
        [
            ("gate", 0, 204, ""),
            ("gate", 5, 204, ""),
            ("gate", 90_061_500, None, ""),
            ("new", 7, 204, ""),
        ]
    )
    rates_df = monitoring.forwarding_rate(
        spark, write_data_folder(tmp_path, delivery_log=log_rows + log_rows)
    )
    expected = [
        ("gate", 2, 1, 2 / 90_061.5, "25 Hours 1 Minutes 1 Seconds"),
        ("new", 1, 0, None, "0 Hours 0 Minutes 0 Seconds"),
    ]
    assert_result_rows(rates_df, "sender sent failed sent_per_second elapsed", expected)


def test_ingest_volume_is_reported_by_hour_and_by_sensor(spark, tmp_path):
    metadata = {"timeStamp": MIDNIGHT_MS, "trainingMode": "NONE"}
    events = [
        metadata | {"eventType": "skinTemperature", "data": {"temperature": 33.0}}
    ] * 2 + [None]
    envelope = quote(
        json.dumps({"deviceID": "band3", "userID": "bob", "events": events})
    )
    requests = [
        skin_temperature_request(0, 0, 33.0),
        skin_temperature_request(1, 0, 33.0, device="band2"),
        skin_temperature_request(2, 0, "warm", device="band4"),
    ]
    folder = write_data_folder(
        tmp_path,
        flat_requests=with_row_numbers(
            [*requests, ("web", MIDNIGHT_MS + HOUR_MS, "{")]
        ),
        envelope_requests=with_row_numbers(
            [("web", MIDNIGHT_MS, envelope), ("web", MIDNIGHT_MS, None)]
        ),
        edge_messages=with_row_numbers(
            [
                edge_message(eventtype=" Accel", userid="ann"),
                edge_message(eventtype="x"),
                edge_message(eventtype=" "),
            ]
        ),
    )
    expected_by_hour = [
        ("flat", MIDNIGHT_MS, 3, 0, 1, 2, 2),
        ("flat", MIDNIGHT_MS + HOUR_MS, 1, 1, 0, 0, 0),
        ("envelope", MIDNIGHT_MS, 2, 1, 1, 2, 1),
    ]
    columns = (
        "intake hour_ms requests rejected_requests dropped_events kept_events devices"
    )
    assert_result_rows(
        monitoring.ingest_reconciliation(spark, folder), columns, expected_by_hour
    )
    expected_by_sensor = [
        ("skintemperature", "physiological", 2, 2, 0, 2),
        ("accelerometer", "activity", 0, 0, 1, 1),
        ("x", None, 0, 0, 1, 0),
    ]
    columns = "sensor family flat_rows envelope_rows edge_rows users"
    assert_result_rows(
        monitoring.sensor_family_volume(spark, folder), columns, expected_by_sensor
    )


def test_flush_orders_readings_by_arrival_time_not_event_time(spark, tmp_path):
    requests = [
        skin_temperature_request(9_999, 1, 31.0),
        skin_temperature_request(5, 9, 32.0),
        skin_temperature_request(9_999, 2, 33.0),
        skin_temperature_request(10_000, 3, 34.0),
    ]
    folder = write_data_folder(tmp_path, flat_requests=with_row_numbers(requests))
    expected_buffers = [
        (MIDNIGHT_MS, [2, 1, 3], [32.0, 31.0, 33.0]),
        (MIDNIGHT_MS + 10_000, [4], [34.0]),
    ]
    assert_result_rows(
        intake.flush_buffers(spark, folder),
        "window_ms request_ids measures",
        expected_buffers,
    )
    expected_latest = [(MIDNIGHT_MS, 3, 33.0, 2), (MIDNIGHT_MS + 10_000, 4, 34.0, 0)]
    assert_result_rows(
        intake.latest_reading_per_flush(spark, folder),
        "window_ms request_id measure replaced",
        expected_latest,
    )


def test_batches_list_deduplicated_unvalidated_predictions_in_arrival_order(
    spark, tmp_path
):
    rows = with_row_numbers(
        [
            answer(0, "1.0", delay=900),
            answer(5, "no class"),
            answer(6, None),
            answer(9_900, "SITTING"),
        ]
    )
    batches_df = predictions.user_prediction_batches(
        spark, write_data_folder(tmp_path, sensor_predictions=rows + rows[:1])
    )
    expected = [
        (MIDNIGHT_MS, 2, [2, 1], ["no class", "1.0"]),
        (MIDNIGHT_MS + 10_000, 1, [4], ["SITTING"]),
    ]
    assert_result_rows(batches_df, "batch_ms predictions message_ids results", expected)


def test_registry_casts_fields_and_distinguishes_missing_from_invalid_strings(
    spark, tmp_path
):
    messages = [
        edge_message(eventtype="heartRate\t", userid="ann", rate=71.9, temperature=30),
        edge_message(eventtype="heartrate", userid=7, rate="71.9"),
        edge_message(eventtype="rrInterval", interval="0.8"),
        edge_message(eventtype="uv", index=3),
    ]
    records_df = edge.edge_registry_records(
        spark, write_data_folder(tmp_path, edge_messages=with_row_numbers(messages))
    )
    expected = [
        (1, "ann", 71, None, None),
        (2, None, None, None, None),
        (3, "NA", None, 0.8, None),
    ]
    assert_result_rows(
        records_df, "message_id user_id rate rr_interval temperature", expected
    )


def test_control_messages_are_classified_on_all_topics_but_counted_only_on_subscribed_topics(
    spark, tmp_path
):
    command = {
        "control_msg": "pause_processor",
        "processor_name": "fuser",
        "query_id": None,
    }
    metadata = {
        "eventId": "event",
        "processor_name": "har_randomforest_gyroscope",
        "userid": "ann",
    }
    payloads = [
        ("har_uv", command),
        ("control", {"control_msg": "pause_processor", "processor_name": "fuser"}),
        ("control", command | {"control_msg": "get_processor_status", "answer": None}),
        ("har_gyroscope", command | {"control_msg": "Pause_processor"}),
        ("har_gyroscope", metadata | {"result": "WALKING", "time_stamp": MIDNIGHT_MS}),
        ("har_gyroscope", metadata),
    ]
    messages = [
        (topic, MIDNIGHT_MS, json.dumps(payload)) for topic, payload in payloads
    ]
    folder = write_data_folder(
        tmp_path,
        ensemble_messages=with_row_numbers(
            [*messages, ("control", MIDNIGHT_MS + HOUR_MS, "")]
        ),
    )
    expected_verdicts = [(1, "command"), (2, "malformed"), (3, "reply"), (4, "unknown")]
    assert_result_rows(
        control.control_commands(spark, folder), "message_id verdict", expected_verdicts
    )
    expected_counts = [
        ("har_gyroscope", MIDNIGHT_MS, kind, 1)
        for kind in ("control", "prediction", "invalid")
    ]
    expected_counts += [
        ("control", MIDNIGHT_MS, "control", 2),
        ("control", MIDNIGHT_MS + HOUR_MS, "empty", 1),
    ]
    assert_result_rows(
        control.topic_message_census(spark, folder),
        "topic hour_ms kind messages",
        expected_counts,
    )
