"""Streaming job for the activity ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.jobs.ensemble import Ensemble, EnsembleSettings
from pulseloom.operators.control import (
    can_change_state,
    compact_commands,
    build_state_timeline,
    build_status_replies,
)
from pulseloom.operators.messages import select_commands, select_unusable_messages
from pulseloom.sinks.tables import Output
from pulseloom.streaming.alignment import StreamingAlignment
from pulseloom.streaming.base import Step, StreamJob

_PICK_SCHEMA = (
    "user_id string, anchor_ms bigint, sensor string, event_id string, time_stamp bigint, "
    "activity string, n_tied int, metric_value int"
)
_MOMENT_SCHEMA = (
    "batch_ms bigint, user_id string, time_stamp bigint, event_id string, activity string, "
    "metric_value int"
)


class StreamingEnsemble(StreamJob):
    """Fuses incoming predictions, applies control messages and writes to the same sinks as the batch job.

    Messages are grouped into logical batches by arrival time. The latest batch is buffered until a later
    message closes it, so results do not depend on micro-batch boundaries. Naive Bayes scores each
    logical batch independently; the other modes align across batches. Input must be ordered by
    arrival time.
    """

    input_schema = schemas.TOPIC_MESSAGES

    def __init__(self, spark: SparkSession, location: str, settings: EnsembleSettings):
        super().__init__(spark, location)
        self.settings = settings
        self.ensemble = Ensemble(spark, settings)
        self.alignment = StreamingAlignment(self.ensemble.rules)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        ensemble = self.ensemble
        messages_df = materialize(
            step.with_carried("messages", ensemble.classify(batch_df))
        )
        step.write_table("quarantine", select_unusable_messages(messages_df))
        commands_df = select_commands(messages_df).filter(
            F.col("processor_name") == self.settings.processor
        )
        step.defer(
            lambda: self.reply(
                build_status_replies(build_state_timeline(commands_df)), step.output
            )
        )

        clock_ms = step.advance_clock(messages_df)
        open_batch_ms = clock_ms - clock_ms % self.settings.batch_ms
        if not step.final:
            step.carry("messages", self._unfinished(messages_df, open_batch_ms))
            messages_df = messages_df.filter(f"received_ms < {open_batch_ms}")

        accepted_df = ensemble.admit(ensemble.hear(messages_df))
        if ensemble.aligns:
            on_time_df = self.alignment.punctual(accepted_df, step)
            fused_df = ensemble.decide_on_picks(
                self.alignment.advance(on_time_df, step, open_batch_ms)
            )
        else:
            fused_df = ensemble.decide_on_moments(accepted_df, within=("batch_ms",))
        step.defer(lambda: ensemble.publish(fused_df, step.output))

    def reply(self, replies_df: DataFrame, output: Output) -> None:
        """Write replies to status queries, regardless of the processor's state."""
        output.write_messages("replies", replies_df)

    def finish(self) -> None:
        self.drain()

    def result(self) -> DataFrame:
        """Return the published activities."""
        verdicts_df = self.read_output(
            "verdicts", _PICK_SCHEMA if self.ensemble.aligns else _MOMENT_SCHEMA
        )
        return verdicts_df.filter("activity IS NOT NULL")

    def _unfinished(self, messages_df: DataFrame, open_batch_ms: int) -> DataFrame:
        """Return the open logical batch and the earlier commands that determine its initial state."""
        is_state_command = (F.col("verdict") == "command") & can_change_state(
            self.settings.processor
        )
        is_open = F.col("received_ms") >= open_batch_ms
        compacted_df = compact_commands(
            build_state_timeline(messages_df.filter(is_state_command & ~is_open))
        )
        pending_df = messages_df.filter(
            is_open & (is_state_command | (F.col("kind") == "prediction"))
        )
        return pending_df.unionByName(compacted_df)
