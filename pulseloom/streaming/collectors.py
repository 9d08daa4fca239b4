"""Streaming jobs for the collectors and hub routing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.execution import materialize
from pulseloom.operators import buffers, envelope, flat
from pulseloom.operators.feeds import merge_feeds
from pulseloom.operators.routing import get_vital_table_columns, with_target_table
from pulseloom.operators.timer import compute_timer_flushes, with_flush
from pulseloom.sinks.posting import Sender, send_through_outbox
from pulseloom.streaming.base import Step, StreamJob

_READING_SCHEMA = (
    "event_id string, event_type string, user_id string, device_id string, device_type string, "
    "time_stamp bigint, training_mode string, rate int, quality int, rr_interval double, "
    "temperature double"
)


class HubRouting(StreamJob):
    """Routes hub messages to the ``heartrate``, ``rrinterval`` and ``skintemperature`` tables."""

    input_schema = schemas.HUB_READINGS
    ties_in_any_order = True
    routes: Mapping[str, Sequence[str]] = get_vital_table_columns()
    result_schema = _READING_SCHEMA

    def process(self, batch_df: DataFrame, step: Step) -> None:
        self.route(step.cache(with_target_table(batch_df)), step)

    def route(self, readings: DataFrame, step: Step) -> None:
        """Append each reading to its target table."""
        step.defer(
            lambda: step.output.write_routes(readings, "target_table", self.routes)
        )

    def result(self) -> DataFrame:
        """Return the union of the three tables, tagged with ``target_table``. Missing columns are null."""
        tables = [
            self.read_output(name, self.result_schema).select(
                F.lit(name).alias("target_table"), "*"
            )
            for name in self.routes
        ]
        return merge_feeds(*tables)


class FlatCollector(HubRouting):
    """Routes valid flat requests directly to the three vital-sign tables, and invalid ones to ``quarantine``."""

    input_schema = schemas.REQUESTS
    routes = get_vital_table_columns("request_id")
    result_schema = f"request_id bigint, {_READING_SCHEMA}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flat.validate_flat_requests(stream)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        validated = step.cache(batch_df)
        step.write_table("quarantine", flat.rejected_requests(validated))
        self.route(with_target_table(flat.select_accepted_readings(validated)), step)


class TimedForwarder(StreamJob):
    """Buffers flat requests and flushes them to ``outbox`` when their collector's timer fires.

    State holds the pending batch and the request that opened it, which is enough to restore the timer.
    Requests must be in arrival order.
    """

    input_schema = schemas.REQUESTS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sender: Sender | None = None,
        period_ms: int = buffers.FLAT_FLUSH_MS,
    ):
        super().__init__(spark, location)
        self.sender = sender
        self.period_ms = period_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flat.validate_flat_requests(stream)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        requests = materialize(
            step.with_carried(
                "buffer", batch_df.selectExpr("*", "bigint(NULL) AS flush_no")
            )
        )
        step.write_table(
            "quarantine", flat.rejected_requests(requests.filter("flush_no IS NULL"))
        )

        flushes = compute_timer_flushes(requests, ["collector"], self.period_ms)
        batched = with_flush(
            requests.drop("flush_no"), flushes, ["collector"], self.period_ms
        )
        flushed = batched.filter(
            "flushed_ms IS NOT NULL AND reason IS NULL"
        ).selectExpr(
            "* EXCEPT (body, reason, opened_ms)",
            "flushed_ms - received_ms AS waited_ms",
        )
        pending = batched.filter(
            "flushed_ms IS NULL AND (reason IS NULL OR received_ms = opened_ms)"
        )
        step.defer(lambda: send_through_outbox(flushed, step.output, self.sender))
        step.carry("buffer", pending.select(requests.columns))

    def result(self) -> DataFrame:
        """Return the flushed readings with their flush number, flush time and buffering latency."""
        schema = (
            "request_id bigint, collector string, device_id string, event_type string, "
            "flush_no bigint, flushed_ms bigint, waited_ms bigint"
        )
        return self.read_output("outbox", schema, "json")


class EnvelopeCollector(StreamJob):
    """Parses form POST requests into ``readings`` and ``quarantine``, and writes per-flush ``counts``.

    Each batch appends partial counts, so late readings are always counted.
    """

    input_schema = schemas.REQUESTS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        period_ms: int = buffers.ENVELOPE_FLUSH_MS,
    ):
        super().__init__(spark, location)
        self.period_ms = period_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        return envelope.validate_envelopes(stream).withColumn(
            "data", F.to_json(envelope.DATA.column)
        )

    def process(self, batch_df: DataFrame, step: Step) -> None:
        validated = step.cache(batch_df)
        readings = envelope.kept_events(validated)
        step.write_table("quarantine", envelope.dropped_events(validated))
        step.write_table("readings", readings)
        step.write_table(
            "counts", buffers.count_buffer_readings(readings, self.period_ms)
        )

    def result(self) -> DataFrame:
        """Return reading counts per collector, flush window, device and event type, including open windows."""
        schema = (
            "collector string, window_ms bigint, device_id string, event_type string, "
            "readings bigint, first_time_stamp bigint, last_time_stamp bigint"
        )
        return buffers.merge_counts(self.read_output("counts", schema))
