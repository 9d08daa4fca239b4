"""Streaming sensor alignment.

Predictions that exceed the allowed lateness go to a separate output. Data with an event time before
the watermark (``horizon_ms``, the latest arrival time minus the allowed lateness) is therefore final,
and each micro-batch aligns it with the batch operators. An anchor is emitted once, when the watermark
has passed both its timeout and the prediction that confirms it. Users with no open anchors are moved
to cold state and need no processing until they send new data.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.functions.times import MINUTE_MS
from pulseloom.operators.alignment import (
    DEFAULT_RULES,
    AlignmentRules,
    find_anchors,
    select_nearest_predictions,
)
from pulseloom.operators.joins import shuffle_join
from pulseloom.operators.predictions import (
    PREDICTION_COLUMNS,
    decode_archive,
    deduplicate_predictions,
)
from pulseloom.operators.series import repartition_by_span
from pulseloom.streaming.base import Step, StreamJob


@dataclass(frozen=True)
class StreamingAlignment:
    """Aligns predictions incrementally across micro-batches. Input must be in arrival order.

    A stream cannot know which sensor will have the fewest predictions, or wait indefinitely for an
    inactive one, so the anchor sensor is fixed and sensors time out.
    """

    base: AlignmentRules = DEFAULT_RULES
    anchor_sensor: str = "barometer"
    timeout_ms: int = MINUTE_MS
    lateness_ms: int = MINUTE_MS

    @property
    def rules(self) -> AlignmentRules:
        """The equivalent batch alignment rules."""
        return replace(
            self.base, anchor_sensors=(self.anchor_sensor,), timeout_ms=self.timeout_ms
        )

    def punctual(self, df: DataFrame, step: Step) -> DataFrame:
        """Write late rows to the ``late`` output and return the on-time rows."""
        cutoff_sql = f"greatest(received_ms - {self.lateness_ms}, {step.notes.get('horizon_ms', 'NULL')})"
        is_late = F.expr(f"(time_stamp < {cutoff_sql}) IS TRUE")
        step.write_table("late", df.filter(is_late))
        return df.filter(~is_late)

    def advance(self, predictions: DataFrame, step: Step, clock_ms: int) -> DataFrame:
        """Advance the watermark and return the aligned predictions for newly closed anchors.

        Subsequent rows must arrive at or after ``clock_ms``.
        """
        incoming = predictions.select(*PREDICTION_COLUMNS)
        combined = step.with_carried(
            "predictions",
            incoming.unionByName(step.recall("idle", incoming, "user_id")),
        )
        deduplicated = materialize(deduplicate_predictions(combined))
        watermark_ms = clock_ms - self.lateness_ms
        finalized = (
            deduplicated
            if step.final
            else deduplicated.filter(f"time_stamp < {watermark_ms}")
        )

        aligned = select_nearest_predictions(
            find_anchors(finalized, self.rules),
            finalized,
            self.rules,
            keep=("confirmed_ms",),
        )
        if "horizon_ms" in step.notes:
            aligned = aligned.filter(
                f"NOT ({self._closed_at(step.notes['horizon_ms'])})"
            )
        if not step.final:
            aligned = aligned.filter(self._closed_at(watermark_ms))
            step.notes["horizon_ms"] = watermark_ms
            self._hand_on(deduplicated, step, watermark_ms)
        return aligned.drop("round_no", "confirmed_ms")

    def _closed_at(self, watermark_ms: int) -> str:
        return f"anchor_ms < {watermark_ms - self.timeout_ms} AND confirmed_ms < {watermark_ms}"

    def _hand_on(self, predictions: DataFrame, step: Step, watermark_ms: int) -> None:
        """Save state for the next batch for users with recent predictions, and move idle users to cold state."""
        is_old = F.expr(f"time_stamp < {watermark_ms - self.timeout_ms}")
        active_users = (
            predictions.filter(~is_old)
            .selectExpr("user_id", "true AS is_busy")
            .distinct()
        )
        retained = step.cache(
            shuffle_join(
                self._still_needed(predictions.filter(is_old)),
                active_users,
                ["user_id"],
                "left",
            )
        )
        step.carry(
            "predictions",
            predictions.filter(~is_old).unionByName(
                retained.filter("is_busy").drop("is_busy")
            ),
        )
        step.shelve(
            "idle", retained.filter("is_busy IS NULL").drop("is_busy"), "user_id"
        )

    def _still_needed(self, old_predictions: DataFrame) -> DataFrame:
        """Evict old predictions, retaining at most six per user and sensor.

        Of the anchor sensor's old predictions, only the latest can still become an anchor. It splits
        the history into three intervals: earlier ticks, its own tick, and the time since. The first and
        last predictions of each cover the origin, the previous anchor and every nearest-neighbour candidate.
        """
        rules = self.rules
        partitioned = repartition_by_span(
            old_predictions, ["user_id"], "time_stamp", rules.span_ms
        )
        sensor = F.col("sensor")
        time_stamp = F.col("time_stamp")
        user_bounds = (
            partitioned.groupBy("_span", "user_id")
            .agg(
                F.min(F.when(sensor == rules.reference_sensor, time_stamp)).alias(
                    "origin_ms"
                ),
                F.max(F.when(sensor == self.anchor_sensor, time_stamp)).alias(
                    "newest_ms"
                ),
            )
            .selectExpr(
                "_span",
                "user_id",
                "min(origin_ms) OVER (PARTITION BY user_id) AS origin_ms",
                "max(newest_ms) OVER (PARTITION BY user_id) AS newest_ms",
            )
        )
        interval_sql = f"""CASE WHEN time_stamp >= newest_ms THEN 'since'
                           WHEN {rules.ticks_until("time_stamp")} < {rules.ticks_until("newest_ms")}
                           THEN 'earlier' ELSE 'own' END"""
        prediction_sql = (
            "struct(time_stamp, received_ms, message_id, event_id, result_code)"
        )
        return (
            shuffle_join(partitioned, user_bounds, ["_span", "user_id"], "left")
            .groupBy("user_id", "sensor", F.expr(interval_sql).alias("stretch"))
            .agg(
                F.expr(
                    f"array_distinct(array(min({prediction_sql}), max({prediction_sql}))) AS ends"
                )
            )
            .selectExpr("user_id", "sensor", "inline(ends)")
        )


class SensorAligner(StreamJob):
    """Decodes and aligns classifier predictions, writing results to ``picks`` and late rows to ``late``."""

    input_schema = schemas.SENSOR_PREDICTIONS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        alignment: StreamingAlignment = StreamingAlignment(),
    ):
        super().__init__(spark, location)
        self.alignment = alignment

    def process(self, batch_df: DataFrame, step: Step) -> None:
        incoming = step.cache(batch_df)
        predictions = decode_archive(self.alignment.punctual(incoming, step))
        step.write_table(
            "picks",
            self.alignment.advance(predictions, step, step.advance_clock(incoming)),
        )

    def finish(self) -> None:
        self.drain()

    def result(self) -> DataFrame:
        """Return one row per anchor and sensor with a matched prediction."""
        schema = (
            "user_id string, anchor_ms bigint, sensor string, time_stamp bigint, "
            "event_id string, result_code int"
        )
        return self.read_output("picks", schema)
