"""Route canonical readings to one table per vital sign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.flat import COMMON_COLUMNS
from pulseloom.registry import VITAL_SENSORS


def get_vital_table_columns(*leading_columns: str) -> dict[str, list[str]]:
    """Return each table's columns in order: leading, common, then sensor-specific."""
    return VITAL_SENSORS.table_columns(*leading_columns, *COMMON_COLUMNS)


def with_target_table(readings: DataFrame) -> DataFrame:
    """Filter to vital-sign readings and add ``target_table``. Ignores case, which varies by sender."""
    target = F.lower("event_type")
    return readings.filter(target.isin(VITAL_SENSORS.sensors)).withColumn(
        "target_table", target
    )


def route(readings: DataFrame, table: str) -> DataFrame:
    """Select the rows and columns for ``table`` without modifying or validating their values."""
    table_columns = get_vital_table_columns()
    if table not in table_columns:
        raise ValueError(
            f"unknown table {table!r}; use one of {', '.join(table_columns)}"
        )
    return (
        with_target_table(readings)
        .filter(F.col("target_table") == table)
        .select(table_columns[table])
    )
