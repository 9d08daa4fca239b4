"""Parse and validate flat requests (one JSON reading each). Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline
from pulseloom.functions.json_values import JsonObject, with_json
from pulseloom.functions.times import epoch_seconds, format_utc_timestamp
from pulseloom.functions.values import first_failed_check
from pulseloom.registry import VITAL_SENSORS

# Single-character ids and type names are placeholders.
MIN_NAME_LENGTH = 2

NO_TRAINING_MODE = "none"
NO_MAC_ADDRESS = "00:00:00:00:00:00"

REQUEST_COLUMNS = ("request_id", "collector", "received_ms")

# Columns shared by all canonical readings, regardless of sensor.
COMMON_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "device_id",
    "device_type",
    "time_stamp",
    "training_mode",
)
READING_COLUMNS = (*COMMON_COLUMNS, *VITAL_SENSORS.columns)

# Request-level rejection reasons, checked before the reading is validated.
REQUEST_REASONS = ("bad_body", "bad_identity")

_BODY = JsonObject("_body")


def validate_flat_requests(
    requests: DataFrame, event_id: str = "collector", device_type: str = "band"
) -> DataFrame:
    """Parse each ``body`` into a canonical reading and add its rejection ``reason``, if any.

    The reason is the first of these that applies:

    * ``bad_body``: the body is not a JSON object with at least two keys.
    * ``bad_identity``: the device or user id is not a string longer than one character.
    * ``bad_event``: the event type fails the same check, or the timestamp is not a positive integer.
    * ``unknown_sensor``: the event type is not a vital sign.
    * ``bad_payload``: one of that sensor's fields is missing or not a number. Ranges are not checked.

    Only rejected requests keep their body. Phones send neither an event id nor a device type, so
    all readings get the given constants.
    """
    normalised = with_columns_no_inline(
        with_json(requests, "body", _BODY.column),
        {
            "event_type": F.lower(_BODY.string("eventtype", MIN_NAME_LENGTH)),
            **_identity_columns(),
            "time_stamp": _BODY.integer("timestamp"),
        },
    )
    typed = with_columns_no_inline(
        normalised, VITAL_SENSORS.typed_columns("event_type", _BODY)
    )
    has_identity = F.expr("device_id IS NOT NULL AND user_id IS NOT NULL")
    reason = first_failed_check(
        {
            "bad_body": has_identity | (_BODY.size() > 1),
            "bad_identity": has_identity,
            "bad_event": F.expr("event_type IS NOT NULL AND time_stamp > 0"),
            "unknown_sensor": F.col("event_type").isin(VITAL_SENSORS.sensors),
            "bad_payload": _has_complete_payload(),
        }
    )
    extra_columns = {
        "event_id": F.lit(event_id),
        "device_type": F.lit(device_type),
        "training_mode": training_mode(_BODY),
        "reason": reason,
    }
    validated = typed.withColumns(extra_columns).drop(_BODY.column)
    return validated.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))


def select_accepted_readings(validated: DataFrame) -> DataFrame:
    """Return the canonical readings from requests that passed validation."""
    return validated.filter("reason IS NULL").select(*REQUEST_COLUMNS, *READING_COLUMNS)


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their rejection reason and raw body."""
    return validated.filter("reason IS NOT NULL").select(
        *REQUEST_COLUMNS, "reason", "body"
    )


def training_mode(event: JsonObject) -> Column:
    """Return the user-reported training mode in lower case, defaulting to ``none``."""
    return F.coalesce(F.lower(event.string("trainingMode", 1)), F.lit(NO_TRAINING_MODE))


def extract_tracking_records(requests: DataFrame) -> DataFrame:
    """Extract the handheld's identifiers, location and arrival time from requests with a valid identity.

    The reading itself need not be valid. A missing location defaults to (0, 0).
    """
    location = JsonObject("_place")
    identified = with_columns_no_inline(
        with_json(requests, "body", _BODY.column),
        {**_identity_columns(), location.column: _BODY.member("locationOfHandheld")},
    ).filter("device_id IS NOT NULL AND user_id IS NOT NULL")
    mac_address = F.coalesce(
        F.lower(_BODY.string("macAddress", 1)), F.lit(NO_MAC_ADDRESS)
    )
    received_seconds = epoch_seconds("received_ms")
    return identified.select(
        "request_id",
        "device_id",
        "user_id",
        mac_address.alias("mac_address"),
        *[
            F.when(location.size() > 0, location.number(axis))
            .otherwise(0.0)
            .alias(axis)
            for axis in ("longitude", "latitude")
        ],
        received_seconds.alias("ts_utc_epoch"),
        format_utc_timestamp(received_seconds).alias("ts_utc_iso"),
    )


def _identity_columns() -> dict[str, Column]:
    return {
        "user_id": _BODY.string("userid", MIN_NAME_LENGTH),
        "device_id": _BODY.string("deviceid", MIN_NAME_LENGTH),
    }


def _has_complete_payload() -> Column:
    cases = [
        f"WHEN '{sensor}' THEN "
        + " AND ".join(f"{column} IS NOT NULL" for column in columns)
        for sensor, columns in VITAL_SENSORS.table_columns().items()
    ]
    return F.expr(f"CASE event_type {' '.join(cases)} END")
