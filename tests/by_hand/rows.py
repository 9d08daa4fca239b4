"""Helpers for building synthetic input rows. Times are millisecond offsets from ``MIDNIGHT_MS``."""

import json

from pyspark.sql import DataFrame

from tests.support import assert_same_rows, collect_sorted_rows

MIDNIGHT_MS = 1_741_046_400_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
MAIN_SENSORS = ("accelerometer", "gyroscope", "barometer")


def assert_result_rows(
    result_df: DataFrame, columns: str, expected: list[tuple]
) -> None:
    assert_same_rows(collect_sorted_rows(result_df, *columns.split()), expected)


def with_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def reading(
    event_type,
    offset_ms,
    value,
    *,
    user="ann",
    device="band1",
    quality=1,
    delay=100,
    sender="gate",
) -> tuple:
    """Build a ``hub_readings`` row without its id."""
    rate, interval, temperature = (
        value if event_type.lower().strip() == name else None
        for name in ("heartrate", "rrinterval", "skintemperature")
    )
    metadata = (
        "event",
        event_type,
        user,
        device,
        "band",
        MIDNIGHT_MS + offset_ms,
        "none",
    )
    return (
        sender,
        MIDNIGHT_MS + offset_ms + delay,
        *metadata,
        rate,
        quality,
        interval,
        temperature,
    )


def answer(
    offset_ms, result, sensor="accelerometer", *, user="ann", delay=100
) -> tuple:
    """Build a ``sensor_predictions`` row without its id."""
    return (
        MIDNIGHT_MS + offset_ms + delay,
        "event",
        f"har_randomforest_{sensor}",
        user,
        result,
        MIDNIGHT_MS + offset_ms,
    )


def make_unanimous_predictions(
    results_by_offset: dict[int, str], user: str = "ann"
) -> list[tuple]:
    """Build matching predictions from the three main sensors at each time offset."""
    return [
        answer(offset_ms, result, sensor, user=user)
        for offset_ms, result in results_by_offset.items()
        for sensor in MAIN_SENSORS
    ]


def label(
    start_offset_ms: int, end_offset_ms: int, activity: str, user: str = "ann"
) -> tuple:
    """Build an ``activity_labels`` row without its id."""
    return user, MIDNIGHT_MS + start_offset_ms, MIDNIGHT_MS + end_offset_ms, activity


def majority_vote_model(user: str = "ann") -> list[tuple]:
    """Build a naive Bayes model that follows the sensors' majority vote between sitting and walking."""
    weights = {"SITTING": [-1.0, -5.0, -5.0, -5.0], "WALKING": [-5.0, -1.0, -5.0, -5.0]}
    return [
        (user, activity, -0.7, sensor_weights * 3)
        for activity, sensor_weights in weights.items()
    ]


def skin_temperature_request(
    arrival_offset_ms: int,
    event_offset_ms: int,
    temperature,
    user: str = "ann",
    device: str = "band1",
) -> tuple:
    """Build a ``flat_requests`` row without its id."""
    metadata = {
        "userid": user,
        "deviceid": device,
        "timestamp": MIDNIGHT_MS + event_offset_ms,
        "trainingMode": "NONE",
    }
    return (
        "web",
        MIDNIGHT_MS + arrival_offset_ms,
        json.dumps(
            metadata | {"eventtype": "skinTemperature", "temperature": temperature}
        ),
    )
