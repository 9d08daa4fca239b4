"""Build data points (``name``, ``timestamp``, ``value``, ``tags``) for a time-series database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.activities import metric_value
from pulseloom.operators.series import with_series_columns
from pulseloom.registry import SensorRegistry

ACTIVITY_METRIC = "har_prediction"
POINTS_PER_POST = 50


def to_activity_points(activities: DataFrame, name: str = ACTIVITY_METRIC) -> DataFrame:
    """Convert each activity row to a data point tagged with its user id."""
    point = _activity_point(name, F.col("time_stamp"), metric_value("activity"))
    return activities.select(point.alias("point")).select("point.*")


def to_measurement_points(
    records: DataFrame, registry: SensorRegistry, tags: Sequence[str]
) -> DataFrame:
    """Unpivot to one point per ``message_id`` and non-null field, named like ``raw_barometer_air_pressure``."""
    tag_map = F.create_map(
        *[column for tag in tags for column in (F.lit(tag), F.col(tag))]
    )
    return (
        records.unpivot(
            ["message_id", "sensor", "time_stamp", *tags],
            registry.columns,
            "field",
            "value",
        )
        .filter("value IS NOT NULL")
        .select(
            "message_id",
            F.expr("concat_ws('_', 'raw', sensor, field) AS name"),
            F.col("time_stamp").alias("timestamp"),
            "value",
            tag_map.alias("tags"),
        )
    )


def build_activity_posts(
    activities: DataFrame,
    size: int = POINTS_PER_POST,
    name: str = ACTIVITY_METRIC,
    force: bool = True,
) -> DataFrame:
    """Batch each user's points, in time order, into JSON arrays (``body``) of ``size`` points.

    With ``force``, the final partial batch is included and marked ``forced``.
    """
    if size < 1:
        raise ValueError(f"a post must hold at least one point, not {size}")
    values = activities.select(
        "user_id", "time_stamp", metric_value("activity").alias("value")
    )
    body = F.transform(
        "entries", lambda entry: _activity_point(name, entry.time_stamp, entry.value)
    )
    posts = (
        with_series_columns(
            values, ["user_id"], ["time_stamp"], running={"point_no": F.lit(1)}
        )
        .groupBy("user_id", F.expr(f"(point_no - 1) div {size} + 1").alias("post_no"))
        .agg(F.expr("sort_array(collect_list(struct(time_stamp, value))) AS entries"))
        .withColumn("body", F.to_json(body))
        .selectExpr(
            "user_id",
            "post_no",
            "size(entries) AS points",
            f"size(entries) < {size} AS forced",
            "element_at(entries, 1).time_stamp AS first_time_stamp",
            "element_at(entries, -1).time_stamp AS last_time_stamp",
            "entries.value AS point_values",
            "body",
        )
    )
    return posts if force else posts.filter("NOT forced")


def _activity_point(name: str, time_stamp: Column, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("name"),
        time_stamp.alias("timestamp"),
        value.alias("value"),
        F.create_map(F.lit("userid"), "user_id").alias("tags"),
    )
