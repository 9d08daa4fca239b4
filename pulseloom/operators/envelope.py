"""Parsing of envelopes: form POSTs containing a list of readings. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline
from pulseloom.functions.json_values import JsonObject, with_json
from pulseloom.functions.values import first_failed_check
from pulseloom.operators.flat import MIN_NAME_LENGTH, REQUEST_COLUMNS, training_mode
from pulseloom.registry import BAND_SENSORS, SensorRegistry

EVENT_COLUMNS = (
    "request_id",
    "event_no",
    "collector",
    "received_ms",
    "device_id",
    "user_id",
    "event_type",
    "time_stamp",
    "training_mode",
)

DATA = JsonObject("data")
_ENVELOPE = JsonObject("_envelope")
_EVENT = JsonObject("_event")


def parse_envelopes(requests: DataFrame) -> DataFrame:
    """Parse each request into ``device_id``, ``user_id`` and ``events``, with a ``reason`` if rejected.

    Phones send the JSON text as the *name* of the form's only parameter. The reason is the first of:

    * ``bad_form``: the body is empty or has multiple parameters.
    * ``bad_json``: the parameter name does not decode to a JSON object.
    * ``bad_identity``: the device or user id is not a string longer than one character.
    * ``no_events``: the event list is missing or empty.
    """
    json_text = F.expr("try_url_decode(substring_index(body, '=', 1))")
    parsed = with_columns_no_inline(
        with_json(requests, json_text, _ENVELOPE.column),
        {
            "device_id": _ENVELOPE.string("deviceID", MIN_NAME_LENGTH),
            "user_id": _ENVELOPE.string("userID", MIN_NAME_LENGTH),
            "events": _ENVELOPE.items("events"),
        },
    )
    reason = first_failed_check(
        {
            "bad_form": F.expr("body != '' AND NOT contains(body, '&')"),
            "bad_json": _ENVELOPE.exists(),
            "bad_identity": F.expr("device_id IS NOT NULL AND user_id IS NOT NULL"),
            "no_events": F.expr("array_size(events) > 0"),
        }
    )
    return parsed.select(
        *REQUEST_COLUMNS, "device_id", "user_id", "events", reason.alias("reason")
    )


def validate_envelopes(
    requests: DataFrame, registry: SensorRegistry = BAND_SENSORS
) -> DataFrame:
    """Explode requests into one row per event, with a 1-based ``event_no``, ``data`` and ``reason``.

    A rejected request produces a single row with ``event_no`` 0. An event is a ``bad_event`` if it
    lacks a type, a positive timestamp or non-empty data, and an ``unknown_sensor`` if its type is not
    in the registry. An invalid event does not affect other events in the same request.
    """
    exploded = parse_envelopes(requests).selectExpr(
        *REQUEST_COLUMNS,
        "device_id",
        "user_id",
        "reason",
        f"posexplode_outer(IF(reason IS NULL, events, NULL)) AS (_place, {_EVENT.column})",
    )
    events = with_columns_no_inline(
        exploded,
        {
            "event_no": F.expr("coalesce(_place + 1, 0)"),
            "event_type": F.lower(_EVENT.string("eventType", MIN_NAME_LENGTH)),
            "time_stamp": _EVENT.integer("timeStamp"),
            DATA.column: _EVENT.member("data"),
        },
    )
    reason = first_failed_check(
        {
            "bad_event": F.expr("event_type IS NOT NULL AND time_stamp > 0")
            & (DATA.size() > 0),
            "unknown_sensor": F.col("event_type").isin(registry.sensors),
        }
    )
    validated = events.withColumns(
        {"training_mode": training_mode(_EVENT), "reason": F.coalesce("reason", reason)}
    )
    return validated.select(*EVENT_COLUMNS, DATA.column, "reason")


def kept_events(validated: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def dropped_events(validated: DataFrame) -> DataFrame:
    """Return the requests and events that failed validation, with their rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "request_id", "event_no", "collector", "reason"
    )


def parse_typed_payloads(
    readings: DataFrame, registry: SensorRegistry = BAND_SENSORS
) -> DataFrame:
    """Filter to registered sensors and parse ``data`` into typed columns.

    An invalid field becomes null, and its row is retained.
    """
    registered = readings.filter(F.col("event_type").isin(registry.sensors))
    return with_columns_no_inline(
        registered, registry.typed_columns("event_type", DATA)
    ).drop(DATA.column)
