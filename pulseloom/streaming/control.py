"""Streaming job that responds to status queries on the control topic."""

from pyspark.sql import DataFrame

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.operators.control import (
    compact_commands,
    build_state_timeline,
    build_status_replies,
)
from pulseloom.operators.messages import (
    classify_messages,
    select_commands,
    filter_control_candidates,
)
from pulseloom.streaming.base import Step, StreamJob


class StatusResponder(StreamJob):
    """Tracks each processor's state and writes one JSON reply per status query to ``replies``.

    Commands must be in arrival order. State is saved between batches as a compacted log of the
    commands that determine each processor's state.
    """

    input_schema = schemas.TOPIC_MESSAGES

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_commands(classify_messages(filter_control_candidates(stream)))

    def process(self, batch_df: DataFrame, step: Step) -> None:
        timeline = materialize(
            build_state_timeline(step.with_carried("commands", step.cache(batch_df)))
        )
        step.write_messages("replies", build_status_replies(timeline))
        step.carry("commands", compact_commands(timeline))

    def result(self) -> DataFrame:
        """Return the replies, each with the message ID of its query."""
        schema = (
            "message_id bigint, processor_name string, query_id string, answer string"
        )
        return self.read_output("replies", schema, "json")
