"""Parse messages from the classifier and control topics. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline
from pulseloom.functions.activities import activity_code, activity_name
from pulseloom.functions.json_values import JsonObject, with_json
from pulseloom.functions.sensors import sensor_from_processor_name
from pulseloom.functions.times import HOUR_MS, time_bucket_start

# Commands supported by a processor.
GET_STATUS = "get_processor_status"
START = "start_processor"
PAUSE = "pause_processor"
STOP = "stop_processor"
DESTROY = "destroy_processor"
COMMANDS = (GET_STATUS, START, PAUSE, STOP, DESTROY)

_MESSAGE = JsonObject("_message")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload once and assign it a ``kind``, regardless of its topic.

    * ``empty``: no payload.
    * ``control``: an object with the key ``control_msg``. Its ``verdict`` is ``malformed`` without
      a processor name or query id, ``reply`` for an answered status query, ``command`` for a
      supported command and otherwise ``unknown``.
    * ``prediction``: an object, or a list that starts with one, with an event id, a processor, a
      user, a positive timestamp and a result that is a valid class, absent or null.
    * ``invalid``: everything else. Only these keep their ``payload``.
    """
    parsed = with_columns_no_inline(
        with_json(messages, "payload", _MESSAGE.column, unwrap_lists=True),
        {
            "event_id": _MESSAGE.string("eventId"),
            "processor_name": _MESSAGE.string("processor_name"),
            "user_id": _MESSAGE.string("userid"),
            "time_stamp": _MESSAGE.integer("time_stamp"),
            "control_msg": _MESSAGE.string("control_msg"),
            "query_id": _MESSAGE.string("query_id"),
            "_result": _MESSAGE.as_written("result", "payload"),
        },
    )
    encoded = with_columns_no_inline(parsed, {"result_code": activity_code("_result")})
    has_control_key = _MESSAGE.has("control_msg")
    is_valid_prediction = F.expr(
        """event_id IS NOT NULL AND processor_name IS NOT NULL AND user_id IS NOT NULL
           AND time_stamp > 0 AND (_result IS NULL OR result_code IS NOT NULL)"""
    )
    kind = (
        F.when(F.expr("payload IS NULL OR payload = ''"), "empty")
        .when(has_control_key & F.col("payload").rlike(r"^\s*\{"), "control")
        .when(~has_control_key & is_valid_prediction, "prediction")
        .otherwise("invalid")
    )
    verdict = (
        F.when(F.expr("kind != 'control'"), None)
        .when(F.expr("processor_name IS NULL") | ~_MESSAGE.has("query_id"), "malformed")
        .when(F.expr(f"control_msg = '{GET_STATUS}'") & _MESSAGE.has("answer"), "reply")
        .when(F.col("control_msg").isin(*COMMANDS), "command")
        .otherwise("unknown")
    )
    return (
        with_columns_no_inline(encoded, {"kind": kind})
        .withColumns(
            {
                "verdict": verdict,
                "payload": F.expr("IF(kind = 'invalid', payload, NULL)"),
            }
        )
        .drop(_MESSAGE.column, "_result")
    )


def filter_control_candidates(messages: DataFrame) -> DataFrame:
    """Prefilter, without parsing, to payloads that may contain a literal or Unicode-escaped ``control_msg``."""
    return messages.filter(F.col("payload").rlike(r"control_msg|\\u00[5-7]"))


def select_predictions(classified: DataFrame) -> DataFrame:
    """Return the prediction messages with their sensor, class code and class label."""
    return classified.filter("kind = 'prediction'").select(
        "message_id",
        "received_ms",
        "event_id",
        "processor_name",
        sensor_from_processor_name("processor_name").alias("sensor"),
        "user_id",
        "time_stamp",
        "result_code",
        activity_name("result_code").alias("result_label"),
    )


def select_control_log(classified: DataFrame) -> DataFrame:
    """Return the control messages with their ``verdict``."""
    return classified.filter("kind = 'control'").select(
        "message_id",
        "received_ms",
        "control_msg",
        "processor_name",
        "query_id",
        "verdict",
    )


def select_commands(classified: DataFrame) -> DataFrame:
    """Return the control messages that a processor must execute."""
    return select_control_log(classified).filter("verdict = 'command'").drop("verdict")


def select_unusable_messages(classified: DataFrame) -> DataFrame:
    """Return the empty and invalid messages with their rejection reason."""
    return classified.filter("kind IN ('empty', 'invalid')").selectExpr(
        "message_id", "topic", "received_ms", "kind AS reason", "payload"
    )


def count_hourly_messages(classified: DataFrame) -> DataFrame:
    """Count messages per topic, arrival hour and kind."""
    hour = time_bucket_start("received_ms", HOUR_MS).alias("hour_ms")
    return classified.groupBy("topic", hour, "kind").agg(F.count("*").alias("messages"))
