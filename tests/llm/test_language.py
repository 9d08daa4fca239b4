"""Test language identification, including accuracy on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseloom.llm import char_ngrams, queries
from pulseloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from pulseloom.llm.softmax_regression import Ftrl, fit_temperature, softmax
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows, table

LATIN_TO_GREEK = str.maketrans("aeioustrnl", "αειουστρνλ")


def labelled(spark, rows):
    return with_clashing_columns(table(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(random_text(n, 30), "latin") for n in range(40)] + [
        (random_text(n, 30).translate(LATIN_TO_GREEK), "greek") for n in range(40)
    ]
    return labelled(
        spark,
        [
            *rows,
            *rows[:5],
            (None, "void"),
            ("123", "digits"),
            (random_text(1, 30), None),
        ],
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_fleet):
    ground_truth_df = spark.read.parquet(f"{medium_fleet}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, medium_fleet)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    n_docs, accuracy, confidence = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert 150 < n_docs < 250
    assert accuracy > 0.98
    assert abs(accuracy - confidence) < 0.03


def test_handles_edge_case_rows(spark, examples):
    model = fit_language_model(examples)
    assert model.languages == ("greek", "latin")
    greek_after_digits = "1 " * 300_000 + random_text(7, 3000).translate(LATIN_TO_GREEK)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 €"),
            (4, greek_after_digits),
            (None, random_text(50, 9)),
        ]
        * 2,
    )
    predictions_df = identify_languages(docs_df, model)
    expected = [(None, "latin"), (1, "und"), (2, "und"), (3, "und"), (4, "greek")]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred")[::2]
        == collect_sorted_rows(predictions_df, "doc_id", "lang_pred")[1::2]
        == expected
    )
    assert collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'").agg(F.max("score"))
    ) == [(0.0,)]
    assert collect_sorted_rows(filter_by_language_score(docs_df, model), "doc_id") == [
        (None,),
        (None,),
        (4,),
        (4,),
    ]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "words")]), fit_language_model(labelled(spark, []))
    )
    assert collect_sorted_rows(predictions_df) == [(1, "und", 0.0)]


def test_model_is_independent_of_partitioning(examples):
    model_a, model_b = (
        fit_language_model(examples.repartition(n), max_training_rows=30)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.idf, model_b.idf)
    assert np.array_equal(model_a.weights, model_b.weights)


def test_ngrams_span_chunk_boundaries_but_not_texts(monkeypatch):
    monkeypatch.setattr(char_ngrams, "CHARACTERS_PER_STEP", 7)
    texts = ["AbabAB abé", "", "x", "ababababababab😀"]
    actual = char_ngrams.count_ngrams(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        expected = Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(actual.values[actual.rows == row]) == sorted(expected.values())


def test_l1_penalty_removes_uninformative_features():
    labels = np.arange(200) % 2
    features = np.column_stack([labels, 10 + np.arange(200)]).ravel()
    selected_features, weights = Ftrl(l1=3).fit(
        np.full(200, 2), features, np.ones(400), labels, 2
    )
    assert selected_features.tolist() == weights.argmax(axis=0).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3))
    labels = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
