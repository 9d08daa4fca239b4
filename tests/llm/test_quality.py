"""Tests for quality metrics and the risk guarantee of learned cutoffs. The low-quality texts are synthetic."""

from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from pulseloom.llm import queries, statements
from pulseloom.llm.quality import evaluate_quality
from pulseloom.llm.risk_control import binomial_upper_bound, certify_cutoffs
from pulseloom.llm.text_signals import measure_texts
from tests.llm.support import (
    assert_matches_sql,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, table


def corpus(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id bigint, text string, lang string", rows)
    )


def labels(spark, rows):
    return with_clashing_columns(table(spark, "doc_id bigint, quality int", rows))


def test_text_metrics_match_expected_values(spark):
    text = "a b c d e f g h É1\n \n<x> <x>\n \n<x> <x>\nz a b c d e f g h"
    assert measure_texts(documents(spark, [(1, text)]), "doc_id").first().asDict() == {
        **{
            "doc_id": 1,
            "n_words": 22,
            "word_chars": 31,
            "n_symbols": 8,
            "n_capitals": 1,
            "n_digits": 1,
        },
        **{"n_lines": 4, "n_dup_lines": 1, "n_stutters": 3, "n_repeat_words": 16},
    }


def test_repeated_word_count_matches_brute_force(spark):
    def count_repeated_words(words: list[str]) -> int:
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for offset in range(8)
            }
        )

    rows = [(n, random_text(n, n, 2)) for n in range(80)]
    metrics_df = measure_texts(documents(spark, rows), "doc_id")
    assert collect_sorted_rows(metrics_df, "doc_id", "n_repeat_words") == [
        (n, count_repeated_words(text.split())) for n, text in rows
    ]


def test_upper_bound_matches_exact_binomial_bound(spark):
    cases_df = table(
        spark, "k bigint, n bigint", [(0, 0), (0, 59), (3, 40), (60, 900), (5, 5)]
    )
    for k, n, bound in collect_sorted_rows(
        cases_df.withColumn("bound", binomial_upper_bound(F.col("k"), F.col("n"), 0.05))
    ):
        tail_probability = sum(
            comb(n, events) * bound**events * (1 - bound) ** (n - events)
            for events in range(k + 1)
        )
        assert (
            bound == 1 if k == n else tail_probability == pytest.approx(0.05, rel=1e-5)
        )


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    # Noise is uniform for good rows, so cutoff c has a true false rejection rate of 1 - c. Bad rows favor low cutoffs.
    rng, rows = Random(1), []
    for stratum in range(12):
        rows += [(stratum, True, n % 3 > 0, rng.random()) for n in range(600)]
        rows += [
            (stratum, False, n % 3 > 0, 1 - rng.random() * 0.01 * (stratum + 1))
            for n in range(900)
        ]
    examples_df = table(
        spark, "stratum int, is_good boolean, in_holdout boolean, noise double", rows
    )
    certified = certify_cutoffs(
        examples_df, ["noise"], risk=0.06, confidence=0.95
    ).collect()
    assert any(row.cutoffs for row in certified)
    assert all(
        1 - row.cutoffs.get("noise", 1) <= row.risk_bound <= 0.06 for row in certified
    )


def test_learns_rules_per_stratum_with_enough_labels(spark):
    def text_with_symbols(seed: int) -> str:
        return random_text(seed, 40).replace(" ", " | ")

    rows = [
        (n, text_with_symbols(n) if n % 10 == 0 else random_text(n, 40), None)
        for n in range(400)
    ]
    rows += [(n, text_with_symbols(n), "tables") for n in range(401, 800) if n % 10]
    rows += [
        (n, text_with_symbols(n) if n % 10 == 0 else random_text(n, 40), "rare")
        for n in range(800, 840)
    ]
    label_rows = [(n, int(n % 10 > 0)) for n in range(20, 840)]
    result_df = evaluate_quality(corpus(spark, rows), labels(spark, label_rows))
    rejected = collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "broken_rules"
    )
    assert rejected == [(n, ["symbols"]) for n in range(0, 400, 10)]
    assert collect_sorted_rows(result_df.filter("risk_bound IS NULL"), "doc_id") == [
        (n,) for n in range(800, 840)
    ]


def test_handles_edge_case_rows(spark):
    valid_text = random_text(1, 20)
    long_text = random_text(2, 100_000, 10**9)
    text_at_limit = f"{random_text(3, 15)} {random_text(4, 70)} {random_text(3, 15)}"
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, f"{long_text} {long_text}", "a"),
        (None, valid_text, "a"),
        (5, text_at_limit, "a"),
    ]
    labels_df = labels(spark, [(4, 1), (4, 0), (5, None), (None, 1)])
    result_df = evaluate_quality(
        corpus(spark, rows + [(4, valid_text, None)] * 2), labels_df
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_repeat_words", "kept"
    ) == [
        *[
            (None, 20, 0, True),
            (1, 0, 0, False),
            (2, 0, 0, False),
            (3, 200_000, 200_000, False),
        ],
        *[(4, 20, 0, True), (4, 20, 0, True), (5, 100, 30, True)],
    ]
    assert evaluate_quality(corpus(spark, []), labels(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_fleet):
    result_df = queries.document_quality(spark, medium_fleet)
    assert_matches_sql(result_df, medium_fleet, statements.BASE_QUALITY_MEASURES)
