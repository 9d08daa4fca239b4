"""Licence scans through a positional index of rare words, in built-in functions only.

The index holds, for each template, the rarest words of its key phrases and where they stand in it.
Each such word in a file votes for a template beginning at a certain word. Where all of a template's
votes agree, its key phrases are verified. Texts are never shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline
from pulseloom.llm.license_templates import (
    WORD_SEPARATOR_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)
from pulseloom.llm.texts import (
    one_based_sequence,
    phrase_at,
    split_words,
    text_or_empty,
)

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int, quorum: int>>>"
_CATALOG_SCHEMA = """array<struct<
    label: string, is_base: boolean, key_phrases: array<struct<offset: int, length: int, text: string>>,
    words: array<struct<offset: int, text: string, weight: double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    rare_words: int = 3,
    min_score: float = 0.5
) -> DataFrame:
    """Find the licence notices in each row of ``docs`` (``doc_id``, ``text``).

    The result has ``doc_id``, ``n_words`` and ``matches``: in text order, every place where a template's
    key phrases stand, as ``word`` (where the first of them starts, from 0), ``label``, ``is_base`` and
    ``score``. The score is the share of the template's words that are in place, weighted by their inverse
    document frequency in all of ``docs``, and is at least ``min_score``. ``rare_words`` per template are
    indexed; that number changes the work, not the result.

    A null or empty text has no words and no matches. Long texts are scanned whole, and overlapping
    matches all count. Repeated rows and rows without an id each get a result. No rows give no rows.
    """
    lowered = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = split_words(lowered, WORD_SEPARATOR_PATTERN)
    rows = with_columns_no_inline(docs.select("doc_id", "text"), {"words": words}).drop(
        "text"
    )
    rarity = _inverse_document_frequencies(
        rows, sorted({word for one in templates for word in one.words()})
    )
    postings = _build_postings(templates, rarity, rare_words)
    catalog = _nested_literal(
        [_build_catalog_entry(template, rarity) for template in templates],
        _CATALOG_SCHEMA,
    )

    rows = with_columns_no_inline(rows, {"votes": _candidate_votes(postings)})
    candidates = F.filter(
        "votes", lambda vote, index: vote == F.get("votes", index + vote["quorum"] - 1)
    )
    verified = F.transform(
        candidates,
        lambda vote: _verify_match(F.get(catalog, vote["template"]), vote["start"]),
    )
    matches = F.sort_array(
        F.filter(verified, lambda match: match["score"] >= min_score)
    )
    rows = with_columns_no_inline(rows, {"matches": matches})
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "matches"
    )


def summarize_licenses(scans: DataFrame) -> DataFrame:
    """Reduce the matches of each scanned row to counts, places, sorted labels and the best score."""

    def joined(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base = F.filter("matches", lambda match: match["is_base"])
    return scans.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["score"]), F.lit(0.0)).alias("score"),
    )


def _inverse_document_frequencies(
    rows: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """One count per word of the templates reaches the driver. The empty word counts the documents."""
    present = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    counts = dict(
        rows.select(F.explode(F.array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((counts.get("", 0) + 2) / (counts.get(word, 0) + 1)) + 1
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], rarity: Mapping[str, float], rare_words: int
) -> dict[str, list]:
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        mandatory = [
            place
            for first, words in template.key_phrases()
            for place in enumerate(words, first)
        ]
        rarest = sorted(mandatory, key=lambda place: -rarity[place[1]])[:rare_words]
        for offset, word in rarest:
            postings[word].append(
                {"template": number, "offset": offset, "quorum": len(rarest)}
            )
    return postings


def _build_catalog_entry(
    template: LicenseTemplate, rarity: Mapping[str, float]
) -> dict:
    total = sum(rarity[word] for word in template.words())
    phrases = [
        {"offset": at, "length": len(words), "text": " ".join(words)}
        for at, words in template.key_phrases()
    ]
    words = [
        {"offset": at, "text": word, "weight": rarity[word] / total}
        for at, word in enumerate(template.words())
    ]
    return {
        "label": template.label,
        "is_base": template.is_base,
        "key_phrases": phrases,
        "words": words,
    }


def _nested_literal(value: object, schema: str) -> Column:
    """A nested literal; the optimizer folds it before any row is read."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _candidate_votes(postings: Mapping[str, list]) -> Column:
    """Sorted ``(template, start)`` votes of the file's indexed words; equal votes are an intersection."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)

    def votes_of(place: Column) -> Column:
        return F.transform(
            index[F.element_at("words", place)],
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (place - posting["offset"]).alias("start"),
                posting["quorum"].alias("quorum"),
            ),
        )

    places = F.filter(
        one_based_sequence(F.size("words")),
        lambda place: F.element_at("words", place).isin(list(postings)),
    )
    return F.sort_array(F.flatten(F.transform(places, votes_of)))


def _verify_match(template: Column, start: Column) -> Column:
    """The match of a template whose first word is word ``start``, from 1; null if a key phrase is missing."""

    def is_present(phrase: Column) -> Column:
        first = start + phrase["offset"]
        return F.when(
            first >= 1, phrase_at("words", first, phrase["length"]) == phrase["text"]
        ).otherwise(False)

    def add_weight(total: Column, word: Column) -> Column:
        return total + F.when(
            F.get("words", start + word["offset"] - 1) == word["text"], word["weight"]
        ).otherwise(0.0)

    match = F.struct(
        (start + template["key_phrases"][0]["offset"] - 1).cast("long").alias("word"),
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        F.round(F.aggregate(template["words"], F.lit(0.0), add_weight), 6).alias(
            "score"
        ),
    )
    return F.when(F.forall(template["key_phrases"], is_present), match)
