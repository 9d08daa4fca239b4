"""Registry of the fields each sensor reports, used to generate typed columns and per-sensor tables."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions.json_values import JsonObject

FIELD_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class Field:
    """A sensor field: its JSON key, target column and data type."""

    key: str
    column: str
    data_type: str

    def __post_init__(self):
        if self.data_type not in FIELD_TYPES:
            raise ValueError(
                f"{self.column}: the type must be one of {', '.join(FIELD_TYPES)}"
            )

    def read(self, payload: JsonObject) -> Column:
        """Return the typed value, or null if it is missing, non-numeric or overflows the type."""
        if self.data_type == "double":
            return payload.number(self.key)
        return payload.whole_number(self.key, self.data_type)


@dataclass(frozen=True)
class SensorRegistry:
    """A mapping of lower-case sensor names to their fields. Extending a registry returns a new one."""

    fields: Mapping[str, tuple[Field, ...]]

    def __post_init__(self):
        column_types = {}
        for field in self._sensors_by_field():
            if (
                column_types.setdefault(field.column, field.data_type)
                != field.data_type
            ):
                raise ValueError(f"column {field.column} is declared with two types")

    @property
    def sensors(self) -> list[str]:
        """The registered sensor names."""
        return list(self.fields)

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all sensors."""
        return list(dict.fromkeys(field.column for field in self._sensors_by_field()))

    def with_sensor(self, name: str, *fields: Field) -> "SensorRegistry":
        """Return a new registry with the sensor added or its fields replaced."""
        return SensorRegistry({**self.fields, name.strip().lower(): fields})

    def only(self, *names: str) -> "SensorRegistry":
        """Return a new registry containing only the given sensors."""
        return SensorRegistry({name: self.fields[name] for name in names})

    def table_columns(self, *common_columns: str) -> dict[str, list[str]]:
        """Return the columns of each sensor's table: common columns first, then sensor-specific ones."""
        return {
            name: [*common_columns, *(field.column for field in fields)]
            for name, fields in self.fields.items()
        }

    def typed_columns(
        self, sensor_column: str, payload: JsonObject
    ) -> dict[str, Column]:
        """Extract typed columns for the sensor named in ``sensor_column``; other sensors' columns are null."""
        return self.read_columns(sensor_column, lambda field: field.read(payload))

    def read_columns(
        self, sensor_column: str, read_field: Callable[[Field], Column]
    ) -> dict[str, Column]:
        """Build columns like ``typed_columns``, using ``read_field`` to extract each field."""
        sensor_name = F.col(sensor_column)
        exprs_by_column = defaultdict(list)
        for field, sensors in self._sensors_by_field().items():
            exprs_by_column[field.column].append(
                F.when(sensor_name.isin(sensors), read_field(field))
            )
        return {column: F.coalesce(*exprs) for column, exprs in exprs_by_column.items()}

    def _sensors_by_field(self) -> dict[Field, list[str]]:
        sensors = defaultdict(list)
        for name, fields in self.fields.items():
            for field in fields:
                sensors[field].append(name)
        return sensors


_AXES = (
    Field("x", "x", "double"),
    Field("y", "y", "double"),
    Field("z", "z", "double"),
)

# The payload keys of the band's twelve sensors.
BAND_SENSORS = SensorRegistry(
    {
        "accelerometer": _AXES,
        "gyroscope": _AXES,
        "barometer": (
            Field("temperature", "temperature", "double"),
            Field("airPressure", "air_pressure", "double"),
        ),
        "ambientlight": (Field("brightness", "brightness", "int"),),
        "heartrate": (Field("rate", "rate", "int"), Field("quality", "quality", "int")),
        "rrinterval": (Field("interval", "rr_interval", "double"),),
        "skintemperature": (Field("temperature", "temperature", "double"),),
        "uv": (Field("index", "uv_index", "int"),),
        "pedometer": (Field("totalSteps", "total_steps", "bigint"),),
        "calorie": (Field("calories", "calories", "bigint"),),
        "distance": (
            Field("totalDistance", "total_distance", "bigint"),
            Field("currentMotion", "current_motion", "int"),
            Field("speed", "speed", "double"),
            Field("pace", "pace", "double"),
        ),
        "altimeter": (
            Field("rate", "climb_rate", "double"),
            Field("stepsAscended", "steps_ascended", "bigint"),
            Field("stepsDescended", "steps_descended", "bigint"),
            Field("flightsAscended", "flights_ascended", "bigint"),
            Field("flightsDescended", "flights_descended", "bigint"),
            Field("totalGain", "total_gain", "bigint"),
            Field("totalLoss", "total_loss", "bigint"),
            Field("steppingGain", "stepping_gain", "bigint"),
            Field("steppingLoss", "stepping_loss", "bigint"),
        ),
    }
)

VITAL_SENSORS = BAND_SENSORS.only("heartrate", "rrinterval", "skintemperature")
