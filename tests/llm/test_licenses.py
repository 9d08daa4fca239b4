"""Test license scanning against a brute-force search. All license notices are synthetic."""

from random import Random

import pytest

from pulseloom.llm import queries, statements
from pulseloom.llm.license_templates import TEMPLATES, LicenseTemplate
from pulseloom.llm.licenses import scan_licenses, summarize_licenses
from tests.llm.support import assert_matches_sql, documents, random_text
from tests.support import collect_sorted_rows


def plain_search(words: list[str]) -> list[tuple[int, str]]:
    return sorted(
        (start + template.key_phrases()[0][0], template.label)
        for template in TEMPLATES
        for start in range(-template.key_phrases()[0][0], len(words))
        if all(
            words[start + offset : start + offset + len(phrase)] == phrase
            for offset, phrase in template.key_phrases()
        )
    )


@pytest.mark.parametrize("rare_words", [1, 3])
def test_indexed_scan_matches_brute_force(spark, rare_words):
    rng = Random(rare_words)
    notices = [
        [word for template in rng.choices(TEMPLATES, k=4) for word in template.words()]
        for _ in range(60)
    ]
    corrupted = [[word for word in words if rng.random() < 0.93] for words in notices]
    docs_df = documents(spark, enumerate(map(" ".join, corrupted)))
    matches_by_doc = dict(
        collect_sorted_rows(
            scan_licenses(docs_df, rare_words=rare_words, min_score=0),
            "doc_id",
            "matches",
        )
    )
    assert [
        [(match.word, match.label) for match in matches_by_doc[n]] for n in range(60)
    ] == list(map(plain_search, corrupted))


def test_optional_words_increase_score_and_key_phrases_are_required(spark):
    template = LicenseTemplate("own", "shared under {fair terms} of {edition 7}")
    texts = [
        "Shared under fair terms of edition 7",
        "fair terms, in edition 7",
        "shared under fair terms of edition 8",
    ]
    summary_df = summarize_licenses(
        scan_licenses(documents(spark, enumerate(texts)), [template], min_score=0.3)
    )
    full_score, partial_score, other_edition_score = (
        score for _, score in collect_sorted_rows(summary_df, "doc_id", "score")
    )
    assert full_score == 1 > partial_score > other_edition_score == 0


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC-BY cc_by-SA; MIT licenses, émit license"),
        (None, "Apache\nLicense"),
    ]
    rows += [(4, random_text(1, 200_000) + " mit license")] * 2
    assert collect_sorted_rows(
        summarize_licenses(scan_licenses(documents(spark, rows)))
    ) == [
        (None, 2, 1, 0, 0, "apache", "apache", 1.0),
        *[(doc_id, 0, 0, None, None, "", "", 0.0) for doc_id in (1, 2)],
        (3, 9, 2, 0, 2, "cc-by", "cc-by,cc-by-sa", 1.0),
        *[(4, 200_002, 1, 200_000, 200_000, "mit", "mit", 1.0)] * 2,
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError):
        LicenseTemplate("loose", "no braces here")


def test_query_matches_reference_sql(spark, medium_fleet):
    result_df = queries.license_findings(spark, medium_fleet)
    assert_matches_sql(result_df, medium_fleet, statements.BASE_LICENSE_PLACES)
