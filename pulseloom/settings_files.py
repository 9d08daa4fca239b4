"""Configuration for the broker services, read from TOML files and validated before startup."""

import tomllib
from dataclasses import MISSING, dataclass, fields, is_dataclass
from typing import get_origin

from pyspark.sql import SparkSession

from pulseloom import storage
from pulseloom.operators.control import BATCH_MS, FUSION_PROCESSOR
from pulseloom.operators.edge import RAW_SENSORS
from pulseloom.operators.metrics import ACTIVITY_METRIC, POINTS_PER_POST
from pulseloom.sources.topics import CONTROL_TOPIC, Broker, split_names


@dataclass(frozen=True)
class GatewayFileConfig:
    """Configuration for a gateway's forwarder. ``topics`` and ``sensors`` are semicolon-separated."""

    broker: Broker
    gateway: str
    topics: str
    sensors: str
    batch_sizes: dict[str, int]

    def __post_init__(self):
        if not split_names(self.topics) or not split_names(self.sensors):
            raise ValueError("topics and sensors must each name at least one")
        for sensor in split_names(self.sensors):
            if sensor not in RAW_SENSORS.sensors:
                raise ValueError(
                    f"unknown sensor {sensor!r}; use some of {', '.join(RAW_SENSORS.sensors)}"
                )
            _validate_setting(
                f"batch_sizes.{sensor}", self.batch_sizes.get(sensor), int
            )


@dataclass(frozen=True)
class FusionFileConfig:
    """Configuration for the fusion processor. ``topics`` is semicolon-separated; ``models`` is the model folder."""

    broker: Broker
    topics: str
    output_topic: str
    models: str
    control_topic: str = CONTROL_TOPIC
    processor: str = FUSION_PROCESSOR
    batch_ms: int = BATCH_MS
    metric_name: str = ACTIVITY_METRIC
    points_per_post: int = POINTS_PER_POST

    def __post_init__(self):
        if not split_names(self.topics):
            raise ValueError("topics must name at least one")


def read_settings[Settings](
    spark: SparkSession, location: str, settings_cls: type[Settings]
) -> Settings:
    """Read a settings file. Raise ``ValueError`` naming a missing, unknown, empty or wrongly typed setting."""
    return _build_settings(
        settings_cls, tomllib.loads(storage.read_text(spark, location))
    )


def _build_settings[Settings](settings_cls: type[Settings], values: dict) -> Settings:
    known_fields = {field.name: field for field in fields(settings_cls)}
    if unknown := sorted(values.keys() - known_fields.keys()):
        raise ValueError(f"unknown setting: {', '.join(unknown)}")
    if missing := [
        name
        for name, field in known_fields.items()
        if field.default is MISSING and name not in values
    ]:
        raise ValueError(f"missing setting: {', '.join(missing)}")
    return settings_cls(
        **{
            name: _validate_setting(name, value, known_fields[name].type)
            for name, value in values.items()
        }
    )


def _validate_setting(name: str, value: object, declared_type: type) -> object:
    expected_type = (
        dict
        if is_dataclass(declared_type)
        else get_origin(declared_type) or declared_type
    )
    if (
        type(value) is not expected_type
        or not value
        or (expected_type is int and value < 0)
    ):
        descriptions = {
            int: "a positive integer",
            str: "a text that is not empty",
            dict: "a section that is not empty",
        }
        raise ValueError(f"setting {name} must be {descriptions[expected_type]}")
    return (
        _build_settings(declared_type, value) if is_dataclass(declared_type) else value
    )
