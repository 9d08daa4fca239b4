"""Tests for collector request validation. All requests, including malformed ones, are synthetic."""

import json
from urllib.parse import quote_plus

import pytest

from pulseloom import schemas
from pulseloom.operators import buffers, counters, envelope, flat
from pulseloom.operators.edge import parse_edge_messages
from pulseloom.operators.messages import classify_messages
from pulseloom.operators.recordings import parse_lines
from tests.support import collect_sorted_rows, table

HEART_RATE_EVENT = {
    "eventtype": "heartRate",
    "userid": "uu",
    "deviceid": "dd",
    "timestamp": 5,
    "rate": "69",
    "quality": 1,
}


def requests(spark, bodies):
    return table(
        spark,
        schemas.REQUESTS,
        [(request_id, "c", 1_999, body) for request_id, body in enumerate(bodies)],
    )


def form(*events, **overrides) -> str:
    return quote_plus(
        json.dumps(
            {"deviceID": "dd", "userID": "a+b c", "events": list(events)} | overrides
        )
    )


def event(sensor: str, ts: int = 5, **data) -> dict:
    return {"eventType": sensor, "timeStamp": ts, "data": data}


def test_flat_request_rejection_reports_first_failed_check(spark):
    overrides = [
        {"deviceid": "😀", "timestamp": 0},
        {"timestamp": "5", "eventtype": "uv"},
        {"eventtype": "heartRate "},
        {"rate": "69.9"},
        {"rate": 69.9, "trainingMode": "SITTING ", "temperature": 30},
    ]
    bodies = [
        '{"alive": true}',
        *(json.dumps(HEART_RATE_EVENT | override) for override in overrides),
    ]
    validated_df = flat.validate_flat_requests(requests(spark, bodies))
    reasons = ["bad_body", "bad_identity", "bad_event", "unknown_sensor", "bad_payload"]
    assert [
        row[3:] for row in collect_sorted_rows(flat.rejected_requests(validated_df))
    ] == list(zip(reasons, bodies))
    assert collect_sorted_rows(flat.select_accepted_readings(validated_df)) == [
        (
            5,
            "c",
            1_999,
            "collector",
            "heartrate",
            "uu",
            "dd",
            "band",
            5,
            "sitting ",
            69,
            1,
            None,
            None,
        )
    ]


def test_tracks_handheld_even_when_reading_is_invalid(spark):
    overrides = [
        {"rate": None},
        {
            "macAddress": "0A:0B",
            "locationOfHandheld": {"longitude": "1.5", "latitude": "n"},
        },
    ]
    tracking_df = flat.extract_tracking_records(
        requests(
            spark, [json.dumps(HEART_RATE_EVENT | override) for override in overrides]
        )
    )
    assert [row[3:] for row in collect_sorted_rows(tracking_df)] == [
        ("00:00:00:00:00:00", 0, 0, 1, "1970-01-01T00:00:01"),
        ("0a:0b", 1.5, None, 1, "1970-01-01T00:00:01"),
    ]


def test_invalid_event_does_not_drop_other_events_in_envelope(spark):
    valid_event = event("UV", index=3)
    bodies = [
        f"{form(valid_event)}&x",
        "%7B%zz",
        form(valid_event, userID="u"),
        form(),
        f"{form(None, event('gsr', a=1), valid_event)}=",
    ]
    validated_df = envelope.validate_envelopes(requests(spark, bodies))
    assert collect_sorted_rows(
        envelope.dropped_events(validated_df), "request_id", "event_no", "reason"
    ) == [
        (0, 0, "bad_form"),
        (1, 0, "bad_json"),
        (2, 0, "bad_identity"),
        (3, 0, "no_events"),
        (4, 1, "bad_event"),
        (4, 2, "unknown_sensor"),
    ]
    assert collect_sorted_rows(
        envelope.kept_events(validated_df), "event_no", "user_id", "event_type"
    ) == [(3, "a+b c", "uv")]


def test_payload_field_type_depends_on_sensor(spark):
    body = form(
        event("heartRate", rate=70.9, quality="LOCKED"), event("altimeter", rate="70.9")
    )
    typed_df = envelope.parse_typed_payloads(
        envelope.kept_events(envelope.validate_envelopes(requests(spark, [body])))
    )
    assert collect_sorted_rows(
        typed_df, "event_no", "rate", "quality", "climb_rate"
    ) == [(1, 70, None, None), (2, None, None, 70.9)]


def test_delivery_report_lists_forwarded_and_unforwarded_events(spark):
    mixed_body = form(
        event("uv", a=1), *[event("heartRate", a=1)] * 3, event("gyroscope", a=1)
    )
    bodies = [mixed_body, form(event("uv", a=1), deviceID="ee")]
    report_df = buffers.summarise_forwarding(
        envelope.kept_events(envelope.validate_envelopes(requests(spark, bodies)))
    )
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        ("dd", 4, 1, "heartrate(3 on 3);uv(1 on 1);", "gyroscope(1);"),
        ("ee", 1, 0, "uv(1 on 1);", "nil(0 on 0);"),
    ]


def test_counter_decrease_is_treated_as_reset(spark):
    day_ms = 86_400_000
    step_readings = [(1, 100), (2, 130), (3, -1), (day_ms, 150), (day_ms + 1, 7)]
    body = form(
        *[event("pedometer", ts, totalSteps=total) for ts, total in step_readings]
    )
    events_df = envelope.kept_events(
        envelope.validate_envelopes(requests(spark, [body, body]))
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            counters.sum_daily_increments(counters.extract_counter_readings(events_df))
        )
    ] == [
        (0, 2, 30, 0),
        (day_ms, 2, 27, 1),
    ]


@pytest.mark.parametrize(
    "tail",
    [
        ',{"end of the JSON text":0}',
        ',{"end of the JSON text":0}] junk',
        ",{}] junk",
        "]",
    ],
)
def test_all_parsers_reject_trailing_content_after_json(spark, tail):
    event = {"timeStamp": 1, "eventType": "uv", "data": {"index": 1}}
    envelope_fields = {"userID": "uu", "deviceID": "dd", "events": [event]}
    valid_body = json.dumps(
        HEART_RATE_EVENT
        | envelope_fields
        | {"eventId": "e", "processor_name": "p", "time_stamp": 1}
    )
    requests_df = requests(spark, [valid_body + tail, valid_body])
    messages_df = requests_df.selectExpr(
        "request_id", "body AS payload", "body AS line"
    )
    accepted_dfs = [
        flat.select_accepted_readings(flat.validate_flat_requests(requests_df)),
        envelope.kept_events(envelope.validate_envelopes(requests_df)),
        parse_edge_messages(messages_df).filter("sensor IS NOT NULL"),
        classify_messages(messages_df).filter("kind = 'prediction'"),
        parse_lines(messages_df).filter("time_stamp IS NOT NULL"),
    ]
    assert [collect_sorted_rows(df, "request_id") for df in accepted_dfs] == [
        [(1,)]
    ] * len(accepted_dfs)
