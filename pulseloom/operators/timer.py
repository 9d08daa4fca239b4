"""Compute flush batches for the collectors' request-driven timer.

The first request starts a timer. The first request more than one period later flushes the buffer
and restarts the timer, so every flush depends on the previous one. To parallelise this sequential
dependency, each collector's arrivals are partitioned into time spans:

1. For each candidate first restart in a span, compute the timer state at the end of the span. The
   only candidates are the requests in the span's first period and the request right after them.
2. Scan the span summaries once to resolve the actual first restart of each span.
3. List each span's restarts, starting from that first restart.

Arrival times are deduplicated first, which bounds a span's size by its length in milliseconds.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.series import span_index

PERIODS_PER_SPAN = 60


def compute_timer_flushes(
    requests: DataFrame,
    keys: Sequence[str],
    period_ms: int,
    periods_per_span: int = PERIODS_PER_SPAN,
) -> DataFrame:
    """Return one row per key and batch, with a 1-based ``flush_no``, ``opened_ms`` and ``flushed_ms``.

    ``flushed_ms`` is the next batch's ``opened_ms``, or null for the final, pending batch. If the
    input has a ``flush_no`` column, numbering for each key resumes from the value in its earliest
    requests.
    """
    if period_ms <= 0:
        raise ValueError(f"the flush period must be longer than 0 ms, not {period_ms}")

    @F.pandas_udf("entries array<bigint>, exits array<bigint>, restarts array<bigint>")
    def compute_outcomes_udf(arrivals: pd.Series) -> pd.DataFrame:
        rows = [
            _compute_restart_outcomes(timestamps, period_ms) for timestamps in arrivals
        ]
        return pd.DataFrame(rows, columns=["entries", "exits", "restarts"])

    @F.pandas_udf("array<bigint>")
    def list_restarts_udf(arrivals: pd.Series, entry_ms: pd.Series) -> pd.Series:
        return pd.Series(
            [_list_restarts(*span, period_ms) for span in zip(arrivals, entry_ms)]
        )

    span_col = span_index("received_ms", period_ms * periods_per_span).alias("span")
    first_flush_no_expr = "min(flush_no)" if "flush_no" in requests.columns else "NULL"
    spans = requests.groupBy(F.struct(*keys).alias("key"), span_col).agg(
        F.expr("sort_array(collect_set(received_ms)) AS arrivals"),
        F.expr(f"coalesce({first_flush_no_expr}, 1) AS first_no"),
    )
    key_type = spans.schema["key"].dataType.simpleString()
    span_entries = (
        spans.select(
            "key", "span", "first_no", compute_outcomes_udf("arrivals").alias("outcome")
        )
        .select("key", "span", "first_no", "outcome.*")
        .repartition("key")
        .sortWithinPartitions("key", "span")
        .mapInPandas(
            partial(_resolve_span_entries, period_ms=period_ms),
            f"key {key_type}, span bigint, entry_ms bigint, flush_no bigint, next_ms bigint",
        )
    )
    return (
        shuffle_join(spans, span_entries, ["key", "span"])
        .select(
            "key",
            "flush_no",
            "next_ms",
            list_restarts_udf("arrivals", "entry_ms").alias("restarts"),
        )
        .selectExpr("*", "posexplode(restarts) AS (place, opened_ms)")
        .selectExpr(
            "key.*",
            "flush_no + place AS flush_no",
            "opened_ms",
            "coalesce(get(restarts, place + 1), next_ms) AS flushed_ms",
        )
    )


def with_flush(
    df: DataFrame, flushes: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Join each row to the batch that was open after a request at its ``received_ms``.

    A batch covers at most one period, so it overlaps at most two time buckets of that length. This
    turns the range join into an equi-join with at most two candidates per row.
    """
    bucket_ms = period_ms + 1
    buckets_expr = f"sequence(floor(opened_ms / {bucket_ms}), floor((opened_ms + {period_ms}) / {bucket_ms}))"
    batches = SideTable(flushes.withColumn("_slot", F.expr(f"explode({buckets_expr})")))
    candidates = batches.join_to(
        df.withColumn("_slot", F.expr(f"floor(received_ms / {bucket_ms})")),
        ["_slot", *keys],
    )
    return candidates.where(f"received_ms - opened_ms BETWEEN 0 AND {period_ms}").drop(
        "_slot"
    )


def with_closing_flush(
    requests: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Add ``flush_no`` and ``flushed_ms`` for a collector that checks its timer after buffering.

    The request that triggers a flush is included in the batch it closes. A request may have
    multiple rows. The input is read more than once, so materialize it first.
    """
    first_requests = requests.groupBy(
        *keys, F.col("received_ms").alias("opened_ms")
    ).agg(F.min("request_id").alias("_trigger"))
    flushes = shuffle_join(
        compute_timer_flushes(requests, keys, period_ms),
        first_requests,
        [*keys, "opened_ms"],
    )
    closes_previous = "request_id = _trigger AND flush_no > 1"
    adjusted_columns = {
        "flush_no": F.expr(f"IF({closes_previous}, flush_no - 1, flush_no)"),
        "flushed_ms": F.expr(f"IF({closes_previous}, opened_ms, flushed_ms)"),
    }
    batched = with_flush(requests, flushes, keys, period_ms)
    return batched.withColumns(adjusted_columns).drop("_trigger", "opened_ms")


def _compute_restart_outcomes(
    arrivals: np.ndarray, period_ms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a span's candidate first restarts, with the last restart and restart count for each."""
    next_indices = np.searchsorted(arrivals, arrivals + period_ms, side="right")
    entry_indices = np.arange(min(next_indices[0] + 1, len(arrivals)))
    positions = entry_indices.copy()
    restart_counts = np.ones_like(entry_indices)
    while (has_next := next_indices[positions] < len(arrivals)).any():
        positions[has_next] = next_indices[positions[has_next]]
        restart_counts += has_next
    return arrivals[entry_indices], arrivals[positions], restart_counts


def _resolve_span_entries(
    chunks: Iterator[pd.DataFrame], period_ms: int
) -> Iterator[pd.DataFrame]:
    """Resolve each span's first restart by scanning sorted summaries, buffering one span at a time."""
    columns = ["key", "span", "entry_ms", "flush_no", "next_ms"]
    pending_row = None
    last_restart_ms = 0
    flush_no = 0
    for chunk in chunks:
        resolved_rows = []
        for span in chunk.itertuples():
            is_same_key = pending_row is not None and pending_row[0] == span.key
            entry_index = (
                np.searchsorted(span.entries, last_restart_ms + period_ms, "right")
                if is_same_key
                else 0
            )
            if entry_index == len(span.entries):
                continue
            if pending_row is not None:
                resolved_rows.append(
                    (*pending_row, span.entries[entry_index] if is_same_key else None)
                )
            flush_no = flush_no if is_same_key else span.first_no
            pending_row = (span.key, span.span, span.entries[entry_index], flush_no)
            last_restart_ms = span.exits[entry_index]
            flush_no = flush_no + span.restarts[entry_index]
        if resolved_rows:
            yield pd.DataFrame(resolved_rows, columns=columns, dtype=object)
    if pending_row is not None:
        yield pd.DataFrame([(*pending_row, None)], columns=columns, dtype=object)


def _list_restarts(arrivals: np.ndarray, entry_ms: int, period_ms: int) -> list[int]:
    """Return a span's restart times, starting from its first restart at ``entry_ms``."""
    restarts = [entry_ms]
    while (
        position := np.searchsorted(arrivals, restarts[-1] + period_ms, "right")
    ) < len(arrivals):
        restarts.append(arrivals[position])
    return restarts
