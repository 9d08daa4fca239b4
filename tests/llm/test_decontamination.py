"""Test benchmark decontamination against a brute-force reference. All benchmark items are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseloom.llm import queries
from pulseloom.llm.decontamination import WINDOW_LENGTHS, find_leaks, flag_contaminated
from pulseloom.llm.simhash import (
    BLOCK_BITS,
    BLOCKS,
    multiprobe_masks,
    window_fingerprints,
)
from pulseloom.llm.texts import read_corpus_table
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows, table


def benchmark(spark, rows):
    return with_clashing_columns(table(spark, "item_id bigint, text string", rows))


def test_fingerprints_match_bitwise_majority(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 90)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            length,
            start,
            int(
                np.packbits(bits[start : start + length].mean(axis=0) > 0.5).view(
                    np.int64
                )[0]
            ),
        )
        for length in WINDOW_LENGTHS
        for start in range(len(hashes) - length + 1)
    ]
    windows_df = window_fingerprints(
        spark.createDataFrame([(hashes.tolist(),)], "hashes array<long>"),
        WINDOW_LENGTHS,
    )
    assert collect_sorted_rows(windows_df, "length", "start", "fingerprint") == expected


@given(st.sets(st.integers(0, 63), max_size=11))
def test_multiprobe_masks_cover_fingerprints_within_hamming_distance(flipped_bits):
    xor_mask = sum(1 << bit for bit in flipped_bits)
    blocks = {
        xor_mask >> block * BLOCK_BITS & 2**BLOCK_BITS - 1 for block in range(BLOCKS)
    }
    assert blocks & set(multiprobe_masks(len(flipped_bits)))


@pytest.mark.parametrize("keys_per_shard", [2**20, 2**13])
def test_finds_items_of_varying_length_at_correct_offsets(spark, keys_per_shard):
    items = [(n, random_text(n, n, 10**9)) for n in (2, 8, 13, 18, 40, 200)]
    rows = [
        (
            n,
            f"{random_text(1, n % 4)} {text.upper().replace(' ', ', ')}! {random_text(2, n % 3)}",
        )
        for n, text in items
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, items), keys_per_shard=keys_per_shard
    )
    assert collect_sorted_rows(leaks_df) == [(n, n, n % 4, 1.0) for n, _ in items]


def test_matches_edited_items_but_not_shuffled_or_truncated_ones(spark):
    rng = Random(5)
    items = [(n, random_text(n, 30 + n)) for n in range(40)]
    rows = []
    for n, text in items:
        words = text.split()
        edited = words[:]
        edited[rng.randrange(len(words))] = rng.choice(["", "other", "two more"])
        rows += [
            (
                n,
                f"{random_text(-1 - n, 9, 77)} {' '.join(edited)} {random_text(n, 9, 99)}",
            )
        ]
        rows += [
            (100 + n, " ".join(rng.sample(words, len(words)))),
            (200 + n, " ".join(words[: len(words) // 2])),
        ]
    matches = collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark(spark, items)), "doc_id", "item_id"
    )
    assert set(matches) <= {(n, n) for n in range(40)}
    assert len(matches) >= 36


def test_shared_template_is_not_flagged_as_leak(spark):
    template = random_text(1, 36)
    items = [(n, f"{template} {random_text(10 + n, 8)}") for n in range(50)]
    rows = [(1, f"{template} {random_text(99, 8)}"), (2, items[3][1])]
    assert collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark(spark, items)), "doc_id", "item_id"
    ) == [(2, 3)]


def test_handles_edge_case_rows(spark):
    item = random_text(1, 20)
    items_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "?!")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{random_text(2, 200_000)} {item}"),
        (4, f"{item} {item}"),
        (4, item),
        (None, item),
    ]
    docs_df = documents(spark, rows)
    leaks_df = find_leaks(docs_df, items_df).cache()
    assert collect_sorted_rows(leaks_df.filter("item_id = 1")) == [
        (None, 1, 0, 1.0),
        (3, 1, 200_000, 1.0),
        (4, 1, 0, 1.0),
    ]
    flags = collect_sorted_rows(
        flag_contaminated(docs_df, leaks_df), "doc_id", "contaminated", "n_items"
    )
    assert flags == [
        (None, True, 2),
        (1, False, 0),
        (2, False, 0),
        (3, True, 2),
        (4, True, 2),
    ]
    assert (
        find_leaks(docs_df, benchmark(spark, [])).count()
        == find_leaks(documents(spark, []), items_df).count()
        == 0
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_fleet):
    items = [
        text.upper()
        for (text,) in collect_sorted_rows(
            read_corpus_table(spark, medium_fleet, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(
        read_corpus_table(spark, medium_fleet, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(text.upper().__contains__, items))) for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, medium_fleet),
            "doc_id",
            "contaminated",
        )
        == expected
    )
