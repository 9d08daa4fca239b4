"""Queries over the raw classifier and control topics."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.execution import materialize
from pulseloom.operators import control, messages
from pulseloom.plans.common import run_stream_replay, create_scratch_output
from pulseloom.sources.tables import load, load_messages
from pulseloom.sources.topics import CONTROL_TOPIC, subscribe
from pulseloom.streaming.control import StatusResponder

MAIN_TOPICS = "har_accelerometer; har_gyroscope; har_barometer;"


def prediction_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed predictions from raw messages and quarantine all other non-control messages."""
    classified = materialize(_load_classified_messages(spark, data_dir))
    create_scratch_output(spark, "predictions").write_table(
        "quarantine", messages.select_unusable_messages(classified)
    )
    return messages.select_predictions(classified)


def topic_message_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by hour and kind on the main data topics and the control topic."""
    subscribed = subscribe(
        load_messages(spark, data_dir, "ensemble_messages"), MAIN_TOPICS, CONTROL_TOPIC
    )
    return messages.count_hourly_messages(messages.classify_messages(subscribed))


def control_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control log, with each message classified as command, reply, malformed or unknown."""
    return messages.select_control_log(
        _load_classified_control_messages(spark, data_dir)
    )


def processor_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command with the processor state before and after it, and whether it was rejected."""
    commands = messages.select_commands(
        _load_classified_control_messages(spark, data_dir)
    )
    command_log = materialize(
        commands.select("message_id", "processor_name", "received_ms", "control_msg")
    )
    return control.build_state_timeline(command_log)


def processor_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the control topic and return the response to each status query."""
    return run_stream_replay(spark, data_dir, "ensemble_messages", StatusResponder)


def predictions_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions received while the fusion processor is running."""
    classified = materialize(_load_classified_messages(spark, data_dir))
    gated = control.gate(
        messages.select_predictions(classified), messages.select_commands(classified)
    )
    return gated.selectExpr(
        "message_id", "received_ms", "* EXCEPT (message_id, received_ms)"
    )


def _load_classified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.classify_messages(
        load_messages(spark, data_dir, "ensemble_messages")
    )


def _load_classified_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.classify_messages(
        messages.filter_control_candidates(load(spark, data_dir, "ensemble_messages"))
    )
