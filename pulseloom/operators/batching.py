"""Count-based batching: full batches are released, and a trailing partial batch stays pending."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.numbering import number_rows
from pulseloom.schemas import MESSAGE_ORDER

# Batch size, in messages, for each sensor that a gateway buffers.
BATCH_LIMITS = dict.fromkeys(
    (
        "accelerometer",
        "gyroscope",
        "altimeter",
        "ambientlight",
        "barometer",
        "calorie",
        "distance",
        "uv",
        "skintemperature",
        "gsr",
        "heartrate",
        "rrinterval",
    ),
    10,
)


def batch_limit(sensor_column: str, limits: Mapping[str, int]) -> Column:
    """Look up the batch size for the sensor in ``sensor_column``; null if none is configured."""
    if not limits or min(limits.values()) < 1:
        raise ValueError("batch limits must name at least one sensor and be 1 or more")
    return F.create_map(*[F.lit(item) for entry in limits.items() for item in entry])[
        F.col(sensor_column)
    ]


def assign_count_batches(
    messages: DataFrame,
    keys: Sequence[str],
    limits: Mapping[str, int] = BATCH_LIMITS,
    order: Sequence[str] = MESSAGE_ORDER,
) -> DataFrame:
    """Assign messages to fixed-size batches per key and ``sensor``, in arrival order.

    Adds ``message_no``, ``batch_no`` and ``batch_position`` (all 1-based), ``batch_limit``, and
    ``released``, which is false for a partial batch. Sensors without a limit are dropped. To resume
    from an earlier call, include the rows that ``get_pending_buffers`` returns for its output.
    """
    with_limits = messages.withColumn("batch_limit", batch_limit("sensor", limits))
    numbered = number_rows(
        with_limits.filter("batch_limit IS NOT NULL"),
        [*keys, "sensor"],
        order,
        "message_no",
    )
    batch_no = "((message_no - 1) div batch_limit + 1)"
    return numbered.selectExpr(
        "*",
        f"{batch_no} AS batch_no",
        "int((message_no - 1) % batch_limit + 1) AS batch_position",
        f"{batch_no} * batch_limit <= last_message_no AS released",
    )


def get_pending_buffers(batched: DataFrame) -> DataFrame:
    """Return each partial batch plus the last released message, which preserves the running count."""
    return batched.filter(
        "message_no >= last_message_no - last_message_no % batch_limit"
    )


def summarise_batches(batched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per batch with its ordered message ids. ``released_ms`` is null for a partial batch."""
    return batched.groupBy(*keys, "sensor", "batch_no", "batch_limit").agg(
        F.expr("int(count(*)) AS messages"),
        F.expr(
            "sort_array(collect_list(struct(message_no, message_id))).message_id AS message_ids"
        ),
        F.expr("min(received_ms) AS opened_ms"),
        F.expr("max(IF(released, received_ms, NULL)) AS released_ms"),
    )
