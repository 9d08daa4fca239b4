"""Parsing and validation of messages from edge sensor topics. Supports batch and streaming DataFrames."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline
from pulseloom.functions.json_values import JsonObject, with_json
from pulseloom.functions.sensors import SENSOR_ALIASES, normalize_sensor_name
from pulseloom.functions.values import NOT_AVAILABLE, first_failed_check
from pulseloom.registry import BAND_SENSORS, Field, SensorRegistry

# Maps hub column names to the optional payload keys common to all sensors.
COMMON_KEYS = {
    "event_id": "eventId",
    "device_type": "deviceType",
    "device_id": "deviceid",
    "event_type": "eventtype",
    "time_stamp": "timestamp",
    "user_id": "userid",
    "training_mode": "trainingMode",
}

TAG_COLUMNS = ("event_id", "device_type", "device_id", "user_id", "training_mode")

# A gateway's default registry, before its operator registers additional sensors.
GATEWAY_SENSORS = BAND_SENSORS.only("heartrate")

# Sensors whose fields appear at the top level of an edge message.
RAW_SENSORS = BAND_SENSORS.only(
    "heartrate",
    "rrinterval",
    "skintemperature",
    "accelerometer",
    "gyroscope",
    "barometer",
    "ambientlight",
    "uv",
)

PAYLOAD = JsonObject("members")


def parse_edge_messages(
    messages: DataFrame, aliases: Mapping[str, str] = SENSOR_ALIASES
) -> DataFrame:
    """Parse each payload into ``members`` and add the normalised ``sensor``, null if it is unreadable.

    The sensor is read from the payload because readings are sometimes published to the wrong topic.
    """
    parsed = with_json(messages, "payload", PAYLOAD.column)
    return with_columns_no_inline(
        parsed, {"sensor": normalize_sensor_name(PAYLOAD.string("eventtype"), aliases)}
    )


def filter_unreadable_messages(parsed: DataFrame) -> DataFrame:
    """Return messages whose payload is not a JSON object with a string event type."""
    return parsed.filter("sensor IS NULL").drop(PAYLOAD.column, "sensor")


def select_sensors(parsed: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Filter messages to the given sensors, normalising case, surrounding whitespace and aliases."""
    names = [name.strip().lower() for name in sensors]
    return parsed.filter(
        F.col("sensor").isin([SENSOR_ALIASES.get(name, name) for name in names])
    )


def to_hub_records(
    messages: DataFrame,
    passthrough_columns: Sequence[str],
    message_type: str = "edge",
    registry: SensorRegistry = GATEWAY_SENSORS,
) -> DataFrame:
    """Map the fields of readable payloads to the hub schema, retaining ``passthrough_columns``.

    Gateways do not validate values: all are forwarded as strings, and numbers keep their original
    formatting. A missing common field becomes ``NA``, while an explicit null stays null.
    """
    read_raw = partial(PAYLOAD.as_written, source="payload")
    fields = {
        name: _read_or_not_available(read_raw, key) for name, key in COMMON_KEYS.items()
    }
    fields |= registry.read_columns("sensor", lambda field: read_raw(field.key))
    renamed = with_columns_no_inline(
        with_json(messages, "payload", PAYLOAD.column), fields
    )
    return renamed.select(
        *passthrough_columns,
        *fields,
        F.col("sensor").alias("topic"),
        F.lit(message_type).alias("iothub_msg_type")
    )


def to_typed_records(
    parsed: DataFrame,
    registry: SensorRegistry = GATEWAY_SENSORS,
    passthrough_columns: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Convert messages from registered sensors to typed rows. Invalid values become null."""
    columns = {**_common_columns(), **registry.typed_columns("sensor", PAYLOAD)}
    return select_sensors(parsed, registry.sensors).select(
        *passthrough_columns,
        "sensor",
        *[value.alias(name) for name, value in columns.items()]
    )


def to_raw_registry(registry: SensorRegistry) -> SensorRegistry:
    """Redeclare all fields as doubles to avoid truncation, naming each after its key in snake_case."""

    def to_raw_field(field: Field) -> Field:
        return Field(field.key, re.sub("([A-Z])", r"_\1", field.key).lower(), "double")

    return SensorRegistry(
        {
            name: tuple(map(to_raw_field, fields))
            for name, fields in registry.fields.items()
        }
    )


def validate_raw_messages(parsed: DataFrame, registry: SensorRegistry) -> DataFrame:
    """Add tag, timestamp and measurement columns, plus a rejection ``reason`` for invalid messages.

    Rejected messages keep ``payload`` and have a null ``sensor``; valid messages are the reverse.
    """
    reason = first_failed_check(
        {
            "unreadable": F.expr("sensor IS NOT NULL"),
            "bad_timestamp": F.expr("time_stamp > 0"),
            "unknown_sensor": F.col("sensor").isin(registry.sensors),
        }
    )
    typed = with_columns_no_inline(
        parsed, {**_common_columns(), **registry.typed_columns("sensor", PAYLOAD)}
    )
    column_overrides = {
        "sensor": F.expr("IF(reason IS NULL, sensor, NULL)"),
        "payload": F.expr("IF(reason IS NULL, NULL, payload)"),
    }
    return (
        typed.withColumn("reason", reason)
        .withColumns(column_overrides)
        .drop(PAYLOAD.column)
    )


def _common_columns() -> dict[str, Column]:
    tags = {
        name: _read_or_not_available(PAYLOAD.string, COMMON_KEYS[name])
        for name in TAG_COLUMNS
    }
    return {**tags, "time_stamp": PAYLOAD.integer(COMMON_KEYS["time_stamp"])}


def _read_or_not_available(read_field: Callable[[str], Column], key: str) -> Column:
    return F.when(PAYLOAD.has(key), read_field(key)).otherwise(NOT_AVAILABLE)
