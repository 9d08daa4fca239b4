"""Test the Jaccard similarity join against a brute-force reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseloom.llm import jaccard, queries, statements
from pulseloom.llm.components import connected_components
from pulseloom.llm.incidence import Incidence
from pulseloom.llm.jaccard import jaccard_join
from pulseloom.llm.rarity import sort_shared_grams_by_frequency
from tests.llm.support import assert_matches_sql, documents, random_text
from tests.support import collect_sorted_rows, table

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(
    rows: list[tuple[int, str]], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    roots, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_pct * len(shingle_sets[left] | shingle_sets[right]):
            degrees[left] += 1
            degrees[right] += 1
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate clusters of edited, truncated and exact duplicates. Half of the base texts share a passage."""
    rng = Random(seed)
    texts = [
        random_text(n, rng.randint(3, 90)) + f" {random_text(999, 40)}" * (n % 2)
        for n in range(40)
    ]
    for _ in range(260):
        words = rng.choice(texts[rng.choice([0, -5]) :]).split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            words[rng.randrange(len(words))] = random_text(rng.randrange(10**6), 1)
        texts.append(" ".join(words[rng.choice([0, 0, 0, len(words) // 6]) :]))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, block_rows", [(5, 75, 1024), (5, 75, 7), (2, 40, 16), (1, 100, 3)]
)
def test_link_counts_and_components_match_brute_force(
    spark, width, percent, block_rows
):
    rows = generate_near_duplicates(width + block_rows)
    result_df = jaccard_join(
        documents(spark, rows).repartition(3), width, percent, block_rows=block_rows
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_components(
        rows, width, percent
    )


def test_counts_links_for_documents_with_identical_shared_shingles(spark):
    def make_variants(seed: int, n_unique_words: int) -> list[str]:
        return [
            f"{random_text(seed, 44)} {random_text(100 * seed + n_unique_words * 7 + n, n_unique_words, 10**9)}"
            for n in range(5)
        ]

    clique = make_variants(1, 2) + make_variants(1, 3)
    star = [*make_variants(2, 10), random_text(2, 44)]
    isolated = make_variants(3, 10)
    texts = [
        *clique,
        *star,
        *isolated,
        *make_variants(4, 1),
        clique[0],
        star[1],
        isolated[2],
    ]
    rows = list(zip(Random(1).sample(range(100), len(texts)), texts))
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), block_rows=2), *RESULT_COLUMNS
    ) == brute_force_components(rows, 5, 75)


def test_documents_differing_only_by_serial_number_collapse_to_one_matrix_row(
    spark, monkeypatch
):
    original_multiply = jaccard._JaccardJoin.multiply
    row_counts = []

    def multiply_spy(join, rows_df, representatives_df):
        row_counts.append(representatives_df.count())
        return original_multiply(join, rows_df, representatives_df)

    monkeypatch.setattr(jaccard._JaccardJoin, "multiply", multiply_spy)
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", f"concat('{random_text(1, 60)} ', id) AS text"
    )
    assert collect_sorted_rows(
        jaccard_join(docs_df, block_rows=64), *RESULT_COLUMNS
    ) == [(doc_id, 57, 0, 4999) for doc_id in range(5000)]
    assert row_counts == [1]


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 300_000, 10**9)
    eight_words = random_text(2, 8)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One  TWO"),
        (5, "one\ntwo"),
        (6, "É"),
        (7, "é"),
        (None, "one two"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " end"),
        (10, "again"),
        (10, "again"),
        (11, "a"),
        (11, "a b c d e f"),
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    rows += [
        (12, eight_words),
        (13, eight_words.rsplit(" ", 1)[0]),
        (14, eight_words.rsplit(" ", 2)[0]),
    ]
    assert collect_sorted_rows(jaccard_join(documents(spark, rows))) == [
        *[(doc_id, 0, doc_id, 0, 1) for doc_id in (1, 2, 3)],
        *[(4, 1, 4, 1, 1), (5, 1, 4, 1, 1), (6, 1, 6, 0, 1), (7, 1, 7, 0, 1)],
        *[
            (8, 299_996, 8, 1, 1),
            (9, 299_997, 8, 1, 1),
            (10, 1, 10, 0, 2),
            (11, 2, 11, 0, 2),
        ],
        *[(12, 4, 12, 1, 1), (13, 3, 12, 1, 1), (14, 2, 14, 0, 1)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


@given(
    st.lists(st.text("abAÉ \n\x0b\x1c", max_size=30), min_size=1, max_size=30),
    st.integers(1, 5),
)
def test_block_product_counts_shared_shingles(texts, width):
    matrix = Incidence.of_texts(pa.array(texts), width)
    shingle_sets = [shingles(text, width) for text in texts]
    assert np.array_equal(
        matrix.overlaps(matrix),
        [[len(left & right) for right in shingle_sets] for left in shingle_sets],
    )


def test_shared_gram_order_is_consistent_across_bands(spark):
    rng = Random(5)
    gram_hashes = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    rows = [
        (row % 7, row, [gram_hashes[0], *rng.sample(gram_hashes[1:], row % 13)])
        for row in range(90)
    ]
    rows.append((7, 90, [12345]))
    counts = Counter(gram for _, _, grams in rows for gram in grams)
    shared_grams = [
        gram
        for count, gram in sorted((count, gram) for gram, count in counts.items())
        if count > 1
    ]
    sorted_df = sort_shared_grams_by_frequency(
        spark.createDataFrame(rows, "band long, row long, grams array<long>"),
        n_blocks=5,
    )
    expected = [
        (row, [gram for gram in shared_grams if gram in grams])
        for _, row, grams in rows
    ]
    assert collect_sorted_rows(sorted_df, "row", "grams") == expected


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = Random(3).sample(range(60), 60)
    edges_df = table(
        spark,
        "node bigint, root bigint",
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert collect_sorted_rows(connected_components(edges_df), "node", "root") == [
        (node, 0) for node in range(1, 60)
    ]


def test_query_matches_reference_sql(spark, medium_fleet):
    result_df = queries.near_duplicate_groups(spark, medium_fleet)
    assert_matches_sql(result_df, medium_fleet, statements.NEAR_DUPLICATE_GROUPS)
