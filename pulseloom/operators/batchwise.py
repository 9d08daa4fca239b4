"""Micro-batch alignment, for comparison with published results that were computed that way.

Each batch recomputes the origin and the slowest sensor from the buffered predictions, stops at the
first stall, and carries the remainder over to the next batch. Its matches depend on every earlier
batch, so there is no closed form and each history must be replayed sequentially.

Users are processed in parallel. Long histories are split into chunks, each processed once and in order.
While a user is blocked on an idle sensor, their chunks and buffer state remain in storage.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom import storage
from pulseloom.execution import materialize_partitioned, repartition_across_cores
from pulseloom.operators.alignment import DEFAULT_RULES, AlignmentRules
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.latest import keep_latest
from pulseloom.operators.predictions import PREDICTION_KEY
from pulseloom.operators.series import with_series_columns, repartition_by_span
from pulseloom.schemas import MESSAGE_ORDER
from pulseloom.sources.tables import empty_table, read_table

ROWS_PER_CHUNK = 100_000

# ``kind`` is ``pick`` (a match), ``held`` (a buffered prediction) or ``awaits`` (the resume condition). A user
# resumes on a prediction from a sensor not in ``sated``, or on a reference prediction before ``time_stamp``.
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "user_id": pa.string(),
        "kind": pa.string(),
        "batch_ms": pa.int64(),
        "anchor_ms": pa.int64(),
        "sensor": pa.string(),
        "time_stamp": pa.int64(),
        "result_code": pa.int32(),
        "sated": pa.list_(pa.string()),
    }
)


def align_batchwise(
    predictions: DataFrame,
    rules: AlignmentRules = DEFAULT_RULES,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    heard: DataFrame | None = None,
) -> DataFrame:
    """Return the matches for each ``batch_ms`` in which a user had new classified predictions.

    If the rules specify no anchor sensors, a user needs an unconsumed prediction from every sensor they
    have reported so far. Passing all received predictions as ``heard`` extends this requirement to every
    sensor reported so far by any user.
    """
    spark = predictions.sparkSession
    chunked = _assign_chunks(predictions, rules.span_ms, rows_per_chunk)
    if heard is None:
        chunked = chunked.withColumn("sensors_seen", F.lit(0))
    else:
        chunked = SideTable(_count_sensors_seen(heard, rules.span_ms)).join_to(
            chunked, ["batch_ms"]
        )
    partitioned = materialize_partitioned(chunked, "chunk")
    work_dir = storage.make_work_folder(spark, "walks")

    def read_results() -> DataFrame:
        return read_table(
            spark,
            work_dir,
            from_arrow_schema(_ALIGNMENT_SCHEMA).add("chunk", "integer"),
        )

    user_state = empty_table(
        spark, "user_id string, done int, sated array<string>, origin_ms bigint"
    )
    precedes_origin = (F.col("sensor") == rules.reference_sensor) & F.expr(
        "time_stamp < origin_ms"
    )
    for chunk in range(1, (partitioned.agg(F.max("chunk")).first()[0] or 0) + 1):
        state_lookup = SideTable(user_state)
        incoming = state_lookup.join_to(
            partitioned.where(f"chunk = {chunk}"), ["user_id"], "left"
        )
        trigger_rows = incoming.where(
            F.expr("sated IS NULL OR NOT array_contains(sated, sensor)")
            | precedes_origin
        )
        ready_users = SideTable(
            trigger_rows.selectExpr("user_id", "coalesce(done, 0) AS done").distinct()
        )
        oldest_chunk = ready_users.rows.agg(F.min("done")).first()[0]
        if oldest_chunk is None:
            continue
        stored_rows = partitioned.unionByName(
            read_results().where("kind = 'held'"), allowMissingColumns=True
        )
        ready_user_rows = ready_users.join_to(
            stored_rows.where(F.col("chunk").between(oldest_chunk, chunk)), ["user_id"]
        )
        pending_rows = ready_user_rows.where(
            "IF(kind = 'held', chunk = done, chunk > done)"
        )
        walk_users(pending_rows, rules).write.parquet(f"{work_dir}/chunk={chunk}")
        state_updates = (
            read_results()
            .where(f"chunk = {chunk} AND kind = 'awaits'")
            .select("user_id", "chunk", "sated", "time_stamp")
        )
        user_state = keep_latest(
            state_lookup.rows.union(state_updates), ["user_id"], ["done"]
        )
    return read_results().where("kind = 'pick'").drop("kind", "chunk", "sated")


def walk_users(df: DataFrame, rules: AlignmentRules) -> DataFrame:
    """Replay each user's batches through a buffer initialised from their rows with a null ``batch_ms``."""
    user_groups = repartition_across_cores(df, "user_id").groupBy("user_id")
    return user_groups.applyInArrow(
        lambda user_table: _align_user_chunk(user_table, rules),
        from_arrow_schema(_ALIGNMENT_SCHEMA),
    )


def _count_sensors_seen(heard: DataFrame, span_ms: int) -> DataFrame:
    """Count the distinct sensors seen across all users by the end of each batch."""
    batch_sensors = heard.select("batch_ms", "sensor").distinct()
    first_seen_flags = batch_sensors.selectExpr(
        "batch_ms", "batch_ms = min(batch_ms) OVER (PARTITION BY sensor) AS is_new"
    )
    new_sensor_counts = first_seen_flags.groupBy(
        F.lit(0).alias("fleet"), "batch_ms"
    ).agg(F.count_if("is_new").alias("new"))
    running_counts = with_series_columns(
        new_sensor_counts,
        ["fleet"],
        ["batch_ms"],
        running={"sensors_seen": F.col("new")},
        span_ms=span_ms,
    )
    return running_counts.select("batch_ms", "sensors_seen")


def _assign_chunks(
    predictions: DataFrame, span_ms: int, rows_per_chunk: int
) -> DataFrame:
    """Deduplicate per batch and group each user's time buckets into chunks.

    Adds a 1-based ``chunk`` number and ``has_next``, which is true if the user has a later chunk.
    """
    dedup_keys = ["batch_ms", *PREDICTION_KEY]
    latest = keep_latest(
        predictions.select(*dedup_keys, *MESSAGE_ORDER, "result_code"),
        dedup_keys,
        MESSAGE_ORDER,
    )
    bucketed = repartition_by_span(
        latest.drop(*MESSAGE_ORDER), ["user_id"], "batch_ms", span_ms
    )
    user_window = "PARTITION BY user_id"
    chunks = (
        bucketed.groupBy("_span", "user_id")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({user_window} ORDER BY _span) div {rows_per_chunk} AS filled",
        )
        .selectExpr(
            "_span",
            "user_id",
            f"dense_rank() OVER ({user_window} ORDER BY filled) AS chunk",
        )
        .selectExpr("*", f"chunk < max(chunk) OVER ({user_window}) AS has_next")
    )
    return shuffle_join(bucketed, chunks, ["_span", "user_id"], "left").drop("_span")


def _align_user_chunk(user_table: pa.Table, rules: AlignmentRules) -> pa.Table:
    ordered = user_table.sort_by("batch_ms", null_placement="at_start")
    columns = ordered.select(
        ["batch_ms", "sensors_seen", "sensor", "time_stamp", "result_code"]
    )
    buffer, rows = _PredictionBuffer(rules), []
    for (batch_ms, sensors_seen), batch_rows in groupby(
        zip(*columns.to_pydict().values()), key=itemgetter(0, 1)
    ):
        for prediction in batch_rows:
            buffer.add(*prediction[2:])
        if batch_ms is not None and buffer.is_complete(sensors_seen):
            rows += [("pick", batch_ms, *match) for match in buffer.consume()]
    if ordered["has_next"][-1].as_py():
        rows += [("held", None, None, *prediction) for prediction in buffer.contents()]
        non_blocking_sensors, origin = buffer.standstill(sensors_seen)
        rows.append(("awaits", None, None, None, origin, None, non_blocking_sensors))
    user_id = user_table["user_id"][0].as_py()
    return pa.Table.from_pylist(
        [dict(zip(_ALIGNMENT_SCHEMA.names, (user_id, *row))) for row in rows],
        _ALIGNMENT_SCHEMA,
    )


class _PredictionBuffer:
    """Buffer of one user's unconsumed predictions."""

    def __init__(self, rules: AlignmentRules):
        self._codes: dict[tuple[str, int], int] = {}
        self._rules = rules
        self._times: dict[str, list[int]] = defaultdict(list)

    def add(self, sensor: str, timestamp: int | None, code: int | None) -> None:
        timestamps = self._times[sensor]
        if timestamp is not None:
            if (sensor, timestamp) not in self._codes:
                insort(timestamps, timestamp)
            self._codes[sensor, timestamp] = code

    def contents(self) -> list[tuple]:
        """Return the entries needed to restore the buffer. A drained sensor has a ``None`` timestamp."""
        drained_sensors = [
            (sensor, None, None)
            for sensor, timestamps in self._times.items()
            if not timestamps
        ]
        return drained_sensors + [(*key, code) for key, code in self._codes.items()]

    def is_complete(self, sensors_seen: int) -> bool:
        has_enough_sensors = (
            self._rules.anchor_sensors is not None
            or len(self._present()) >= sensors_seen
        )
        return has_enough_sensors and all(
            self._times[sensor] for sensor in self._required()
        )

    def consume(self) -> Iterator[tuple]:
        """Yield one batch's matches as (anchor, sensor, timestamp, code) and evict consumed predictions."""
        anchors = self._anchors_until_stall()
        required_sensors = self._required()
        for sensor, timestamps in self._times.items():
            n_consumed = 0
            for anchor in anchors:
                next_index = bisect_left(timestamps, anchor, n_consumed)
                if next_index < len(timestamps):
                    nearest = min(
                        timestamps[max(next_index - 1, n_consumed) : next_index + 1],
                        key=lambda ts: abs(ts - anchor),
                    )
                    yield anchor, sensor, nearest, self._codes[sensor, nearest]
                # Retain a lagging sensor's predictions only if it is required; others may never report again.
                if next_index < len(timestamps) or sensor not in required_sensors:
                    n_consumed = bisect_right(timestamps, anchor)
            for timestamp in timestamps[:n_consumed]:
                del self._codes[sensor, timestamp]
            del timestamps[:n_consumed]

    def standstill(self, sensors_seen: int) -> tuple[list[str], int | None]:
        """Return the resume condition as (non-blocking sensors, origin).

        New predictions from these sensors cannot produce an anchor unless they move the origin earlier.
        The origin is ``None`` when it does not affect the condition.
        """
        if not self.is_complete(sensors_seen):
            return self._present(), None
        if self._anchors_until_stall():
            return [], None
        return (
            sorted({*self._present()} - {self._slowest()}),
            self._times[self._rules.reference_sensor][0],
        )

    def _present(self) -> list[str]:
        return [sensor for sensor, timestamps in self._times.items() if timestamps]

    def _required(self) -> list[str]:
        return [
            self._rules.reference_sensor,
            *(self._rules.anchor_sensors or self._times),
        ]

    def _slowest(self) -> str:
        return min(
            sorted(self._rules.anchor_sensors or self._times),
            key=lambda sensor: len(self._times[sensor]),
        )

    def _anchors_until_stall(self) -> list[int]:
        """Return the buffered anchors up to the first stall. A stalled anchor appears twice, at the end."""
        origin = self._times[self._rules.reference_sensor][0]
        timestamps = self._times[self._slowest()]
        anchors, ticks_covered = [], 0
        for timestamp, next_timestamp in zip(
            timestamps, chain(islice(timestamps, 1, None), timestamps[-1:])
        ):
            ticks_to_next = max(next_timestamp - origin, 0) // self._rules.window_ms
            anchors += [timestamp] * min(ticks_to_next - ticks_covered, 2)
            if ticks_to_next - ticks_covered > 1:
                break
            ticks_covered = ticks_to_next
        return anchors
