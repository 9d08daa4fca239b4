"""Tests comparing operators that partition a key's time series against naive reference implementations."""

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseloom import schemas
from pulseloom.functions.activities import ACTIVITIES
from pulseloom.operators.asof import asof_join, with_neighbour_candidates
from pulseloom.operators.batching import summarise_batches, assign_count_batches
from pulseloom.operators.episodes import build_episodes
from pulseloom.operators.labels import with_labels
from pulseloom.operators.lookup import UserLookup
from pulseloom.operators.numbering import number_rows
from pulseloom.operators.series import with_series_columns, repartition_by_span
from pulseloom.operators.timer import (
    compute_timer_flushes,
    with_closing_flush,
    with_flush,
)
from pulseloom.session import with_settings
from tests.support import assert_same_rows, collect_sorted_rows, table

REQUESTS_SCHEMA = "collector string, received_ms bigint, request_id bigint"
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "9",
}
TIMES = st.integers(-20, 40)


@pytest.mark.parametrize("span_ms", [1, 7, 10_000])
def test_series_values_propagate_across_spans(spark, span_ms):
    rng = random.Random(span_ms)
    rows = [
        (key, ts, rng.choice([None, None, None, ts]))
        for key in "ab"
        for ts in rng.sample(range(-50, 300), 70)
    ]
    rows.append(("only nulls", 5, None))
    expected = []
    for key, ts, value in rows:
        non_null_values = sorted(v for k, _, v in rows if k == key and v is not None)
        before = [v for v in non_null_values if v < ts]
        after = [v for v in non_null_values if v > ts]
        running_total = sum(before) + (value or 0)
        expected.append(
            (
                key,
                ts,
                value,
                max(before, default=None),
                min(after, default=None),
                running_total,
            )
        )

    v = F.col("v")
    df = table(spark, "k string, t bigint, v bigint", rows)
    result_df = with_series_columns(
        df,
        ["k"],
        ["t"],
        previous={"p": v},
        following={"f": v},
        running={"r": v},
        span_ms=span_ms,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("span_ms", [100, 600_000])
@pytest.mark.parametrize(
    ("direction", "matches"),
    [
        ("backward", [1200, 1200, 1200, 1200, 1300, 1500, None]),
        ("forward", [1200, 1200, 1300, 1300, 1500, 1700, None]),
        ("nearest", [1200, 1200, 1300, 1300, 1300, 1700, None]),
        ("current", [None, 1200, 1200, 1300, 1300, 1700, 1700]),
    ],
)
def test_asof_join_directions_and_boundaries(spark, direction, matches, span_ms):
    timestamps = [1100, 1200, 1260, 1300, 1400, 1700, 1701]
    probes_df = table(
        spark,
        "k string, t bigint",
        [("a", ts) for ts in timestamps] + [("lonely", 1300)],
    )
    candidates_df = table(
        spark,
        "k string, t bigint, v bigint",
        [("a", ts, ts) for ts in (1200, 1300, 1500, 1700)],
    )
    expected = [("a", ts, match, match) for ts, match in zip(timestamps, matches)] + [
        ("lonely", 1300, None, None)
    ]
    assert (
        collect_sorted_rows(
            asof_join(probes_df, candidates_df, ["k"], direction, "t", span_ms)
        )
        == expected
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    series=st.lists(
        st.tuples(st.lists(TIMES), st.sets(TIMES)), min_size=25, max_size=40
    )
)
def test_neighbour_candidates_match_brute_force_search(spark, series):
    probes_df = table(
        spark,
        "k int, t bigint",
        [
            (key, ts)
            for key, (probe_times, _) in enumerate(series)
            for ts in probe_times
        ],
    )
    candidates_df = table(
        spark,
        "k int, t bigint",
        [
            (key, ts)
            for key, (_, candidate_times) in enumerate(series)
            for ts in candidate_times
        ],
    )
    expected = [
        (
            key,
            ts,
            max((t for t in candidate_times if t < ts), default=None),
            min((t for t in candidate_times if t >= ts), default=None),
        )
        for key, (probe_times, candidate_times) in enumerate(series)
        for ts in probe_times
    ]
    result_df = with_neighbour_candidates(
        probes_df, candidates_df, ["k"], "t", span_ms=5
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "k", "t", "before.t", "after.t"), expected
    )


def test_asof_join_rejects_unknown_direction(spark):
    with pytest.raises(ValueError, match="sideways"):
        asof_join(spark.range(1), spark.range(1), ["id"], "sideways")


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "'shared account' AS user_id", "id * 10000 AS time_stamp"
    )
    with with_settings(spark, MULTI_PARTITION_CONF):
        counts_df = (
            repartition_by_span(skewed_df, ["user_id"], "time_stamp")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(collect_sorted_rows(counts_df, "count")) < (60_000 / 6,)


def test_hot_key_rows_are_numbered_across_partitions(spark):
    rows = [("hot", 5, n) for n in range(600)] + [
        (f"k{n % 7}", -n, n) for n in range(600, 700)
    ]
    expected = [
        (*row, n)
        for _, group in groupby(sorted(rows), lambda row: row[0])
        for n, row in enumerate(group, 1)
    ]
    with with_settings(spark, MULTI_PARTITION_CONF):
        numbered_df = number_rows(
            table(spark, REQUESTS_SCHEMA, rows),
            ["collector"],
            schemas.REQUEST_ORDER,
            "n",
        )
        assert collect_sorted_rows(numbered_df.drop("last_n")) == expected


def test_count_batches_use_per_sensor_size_and_buffer_partial_batch(spark):
    rows = [
        ("g", sensor, 100 - n, n)
        for sensor, count in [("a", 25), ("b", 4), ("unknown", 3)]
        for n in range(count)
    ]
    messages_df = table(
        spark,
        "gateway string, sensor string, received_ms bigint, message_id bigint",
        rows,
    )
    batches_df = summarise_batches(
        assign_count_batches(messages_df, ["gateway"], {"a": 10, "b": 2}), ["gateway"]
    )
    assert collect_sorted_rows(
        batches_df, "sensor", "batch_no", "messages", "released_ms"
    ) == [
        ("a", 1, 10, 85),
        ("a", 2, 10, 95),
        ("a", 3, 5, None),
        ("b", 1, 2, 98),
        ("b", 2, 2, 100),
    ]


def test_request_triggering_flush_opens_next_batch_or_closes_current_batch(spark):
    requests_df = table(
        spark, REQUESTS_SCHEMA, [("c", ts, ts) for ts in (0, 4, 10, 11, 15, 22)]
    )
    opening_df = with_flush(
        requests_df,
        compute_timer_flushes(requests_df, ["collector"], 10),
        ["collector"],
        10,
    )
    closing_df = with_closing_flush(requests_df, ["collector"], 10)
    assert [
        row[1] for row in collect_sorted_rows(opening_df, "received_ms", "flush_no")
    ] == [1, 1, 1, 2, 2, 3]
    assert [
        row[1] for row in collect_sorted_rows(closing_df, "received_ms", "flush_no")
    ] == [1, 1, 1, 1, 2, 2]


@pytest.mark.parametrize("periods_per_span", [1, 3, 60])
def test_timer_flushes_match_sequential_reference(spark, periods_per_span):
    rng = random.Random(periods_per_span)
    arrival_times = {
        "never quiet": list(range(-40, 500)),
        "busy": rng.choices(range(1_000), k=400),
        "sparse": rng.choices(range(5_000), k=150),
        "single": [2**60],
    }
    expected = []
    for collector, timestamps in arrival_times.items():
        starts = [min(timestamps)]
        for ts in sorted(timestamps):
            if ts > starts[-1] + 10:
                starts.append(ts)
        expected += [
            (collector, n, *bounds)
            for n, bounds in enumerate(zip(starts, starts[1:] + [None]), 1)
        ]

    requests_df = table(
        spark,
        REQUESTS_SCHEMA,
        [
            (name, ts, 0)
            for name, timestamps in arrival_times.items()
            for ts in timestamps
        ],
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            collect_sorted_rows(
                compute_timer_flushes(requests_df, ["collector"], 10, periods_per_span)
            ),
            expected,
        )


def test_event_gets_most_recently_entered_covering_label(spark):
    rng = random.Random(3)
    starts = [rng.randrange(-5, 400) for _ in range(40)]
    label_names = [*ACTIVITIES, "NONE"]
    labels = [
        (n, "u", ts, ts + rng.randrange(-2, 33), rng.choice(label_names))
        for n, ts in enumerate(starts)
    ]
    labels += [
        (-1, "u", 380, 2**63 - 1, "SITTING"),
        (99, "u", 0, None, "WALKING"),
        (98, "other", 0, 999, "WALKING"),
    ]

    def get_expected_label(ts: int) -> str | None:
        covering_labels = [
            row for row in labels[:-2] if row[2] <= ts < row[3] and row[4] in ACTIVITIES
        ]
        return max(covering_labels)[4] if covering_labels else None

    events = [("u", ts) for ts in [*range(1, 450), 2**62]]
    result_df = with_labels(
        table(spark, "user_id string, time_stamp bigint", events),
        table(spark, schemas.ACTIVITY_LABELS, labels),
    )
    assert collect_sorted_rows(result_df) == [
        (user, ts, get_expected_label(ts)) for user, ts in events
    ]


@pytest.mark.parametrize("span_ms", [4, 1_000])
def test_episodes_end_on_activity_change_or_gap(spark, span_ms):
    events = [
        (0, "A"),
        (10, "A"),
        (20, "A"),
        (30, "B"),
        (41, "B"),
        (42, "B"),
        (60, "A"),
    ]
    df = table(
        spark,
        "user_id string, time_stamp bigint, activity string",
        [("u", *row) for row in events],
    )
    assert collect_sorted_rows(build_episodes(df, max_gap_ms=10, span_ms=span_ms)) == [
        ("u", 1, "A", 0, 20, 3, "B"),
        ("u", 2, "B", 30, 30, 1, None),
        ("u", 3, "B", 41, 42, 2, None),
        ("u", 4, "A", 60, 60, 1, None),
    ]


@pytest.mark.parametrize(("limit", "broadcasts"), [(0, False), (10_000, True)])
def test_lookup_broadcasts_only_below_threshold(spark, limit, broadcasts):
    events_df = table(
        spark,
        "user_id string, time_stamp bigint",
        [("a", 1), ("a", 1), ("a", 10**9), ("b", 1)],
    )
    lookup = UserLookup(
        table(spark, "user_id string, v int", [("a", 7), ("c", 8)]), limit
    )
    joined_df = lookup.attach(events_df, "left")
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == broadcasts
    assert collect_sorted_rows(joined_df) == [
        ("a", 1, 7),
        ("a", 1, 7),
        ("a", 10**9, 7),
        ("b", 1, None),
    ]
    assert lookup.attach(events_df).count() == 3
