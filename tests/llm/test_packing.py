"""Test that sequence packing preserves all tokens, respects capacity and uses the smallest length that fits."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseloom.llm import queries
from pulseloom.llm.packing import best_fit_decreasing, pack_documents, sequence_costs
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows, table

COSTS = {4: 5.0, 8: 9.0, 16: 20.0}


def counts(spark, rows):
    return with_clashing_columns(table(spark, "doc_id bigint, n_tokens bigint", rows))


def assert_tightly_packed(placements, costs):
    """Assert that each sequence has contiguous chunks and the smallest allowed length that fits them.

    ``placements`` contains (sequence_id, sequence_length, offset, n_tokens) tuples.
    """
    sequences = defaultdict(list)
    for sequence_id, length, offset, size in sorted(placements):
        sequences[sequence_id, length].append((offset, size))
    assert len(sequences) == len({sequence_id for sequence_id, _ in sequences})
    for (_, length), chunks in sequences.items():
        *expected_offsets, total_tokens = accumulate(
            (size for _, size in chunks), initial=0
        )
        assert expected_offsets == [offset for offset, _ in chunks]
        assert length == min(capacity for capacity in costs if capacity >= total_tokens)


def test_best_fit_decreasing_matches_worked_example():
    # Item 13 needs a 16-token bin. Item 6 opens an 8-token bin, the cheapest per token. Best fit puts 3 with 13 and 2 with 6.
    # The other 3 fits no open bin, and with only the 2 left to pack, another 8-token bin is not cost-effective.
    assert best_fit_decreasing([2, 3, 3, 6, 13], COSTS) == (
        [1, 2, 0, 1, 0],
        [6, 0, 13, 0, 0],
        [16, 8, 4],
    )


def test_downsizes_underfilled_bin():
    # Item 4 opens an 8-token bin to leave room for the 2s, but best fit then places them with the 6s.
    assert best_fit_decreasing([2, 2, 4, 6, 6], COSTS)[2] == [8, 8, 4]


@given(st.lists(st.integers(1, 16), max_size=40).map(sorted))
def test_best_fit_decreasing_packs_tightly(sizes):
    bin_ids, offsets, lengths = best_fit_decreasing(sizes, COSTS)
    assert_tightly_packed(
        zip(bin_ids, [lengths[bin_id] for bin_id in bin_ids], offsets, sizes), COSTS
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, 16_003), (None, 7), *[(4, 5)] * 300]
    packed_df = pack_documents(counts(spark, rows), COSTS, pieces_per_shard=50)
    assert collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "doc_id", "n_tokens"
    ) == [(1, 0), (2, 0)]
    chunks = collect_sorted_rows(
        packed_df.filter("doc_id = 3"), "piece_no", "first_token", "n_tokens"
    )
    assert chunks == [(n, 16 * n, 16) for n in range(1000)] + [(1000, 16_000, 3)]
    assert collect_sorted_rows(packed_df.groupBy("doc_id").sum("n_tokens")) == [
        (None, 7),
        (1, 0),
        (2, 0),
        (3, 16_003),
        (4, 1500),
    ]
    assert_tightly_packed(
        collect_sorted_rows(
            packed_df.filter("n_tokens > 0"),
            "sequence_id",
            "sequence_length",
            "offset",
            "n_tokens",
        ),
        COSTS,
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_documents(counts(spark, rows).repartition(4), COSTS, pieces_per_shard=50)
    )
    assert pack_documents(counts(spark, [])).count() == 0
    with pytest.raises(ValueError):
        pack_documents(counts(spark, rows), {})


def test_query_packs_all_tokens_with_low_padding(spark, medium_fleet):
    chunks = queries.packed_sequences(spark, medium_fleet).collect()
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert sorted(token_counts.items()) == collect_sorted_rows(
        queries.document_token_counts(spark, medium_fleet), "doc_id", "n_tokens"
    )
    assert_tightly_packed(
        [(c.sequence_id, c.sequence_length, c.offset, c.n_tokens) for c in chunks],
        sequence_costs(),
    )
    assert token_counts.total() > 0.98 * sum(
        {chunk.sequence_id: chunk.sequence_length for chunk in chunks}.values()
    )
