"""Sensor names and families."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band sensors grouped by measurement category.
SENSOR_FAMILIES = {
    "activity": (
        "accelerometer",
        "gyroscope",
        "altimeter",
        "ambientlight",
        "barometer",
        "calorie",
        "distance",
        "uv",
        "contact",
        "pedometer",
    ),
    "physiological": ("skintemperature", "heartrate", "gsr", "rrinterval"),
}

# Short names that some bands use.
SENSOR_ALIASES = {"accel": "accelerometer"}

WHITE_SPACE = " \t\n\r\f\v"


def normalize_sensor_name(
    event_type: Column | str, aliases: Mapping[str, str] = SENSOR_ALIASES
) -> Column:
    """Normalize an event type from an edge site: trim whitespace, lowercase and expand aliases."""
    name = F.lower(F.btrim(event_type, F.lit(WHITE_SPACE)))
    for alias, sensor in aliases.items():
        name = F.regexp_replace(name, rf"^{alias}\z", sensor)
    return name


def sensor_from_processor_name(processor_name: Column | str) -> Column:
    """Extract a classifier's sensor from the last ``_``-delimited part of its name, preserving case."""
    return F.substring_index(processor_name, "_", -1)


def sensor_family(sensor: Column) -> Column:
    """Return ``activity`` or ``physiological``, or null if the sensor is in neither family."""
    return F.coalesce(
        *[
            F.when(sensor.isin(*members), family)
            for family, members in SENSOR_FAMILIES.items()
        ]
    )
