"""Tests that token counts match the tokenizer libraries and that the cache avoids re-encoding."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulseloom.llm import token_counts
from pulseloom.llm.queries import load_default_tokenizer
from pulseloom.llm.token_counts import TokenCountCache
from pulseloom.llm.tokenizing import TokenizerFile, encode_and_count
from pulseloom.session import with_settings
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic tokenizer edge cases: special tokens, combining marks after spaces and unusual whitespace.
TEXTS = [
    "",
    " \n",
    "It's  12\tO'CLOCK ",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "e ́é ΟΔΟΣ İ",
    "a\xa0b\x1cc\x85d\x00😀",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, drops_spaces",
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_edge_case_counts_match_tokenizer_library(spark, tmp_path, name, drops_spaces):
    path = tokenizer_path(name)
    reference_tokenizer = (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
    rows = [
        *enumerate(TEXTS),
        (10, None),
        (None, "no id ~ a~ ~"),
        (11, random_text(1, 100_000)),
        *[(12, "twice")] * 2,
    ]
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile(path, drops_spaces))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(cache.count_tokens(documents(spark, rows))), expected
    )
    assert cache.count_tokens(documents(spark, [])).count() == 0


def test_encodes_only_distinct_cache_misses(spark, tmp_path, monkeypatch):
    encoded_row_counts = []

    def spy_encode_and_count(df, key, tokenizer):
        encoded_row_counts.append(df.count())
        return encode_and_count(df, key, tokenizer)

    monkeypatch.setattr(token_counts, "encode_and_count", spy_encode_and_count)
    initial_rows = [(1, "one two"), (2, " one\n two"), (3, "three")]
    for rows in (initial_rows, initial_rows, [*initial_rows, (4, "four five six")]):
        cache = TokenCountCache(spark, str(tmp_path), load_default_tokenizer())
        counts = collect_sorted_rows(
            cache.count_tokens(documents(spark, rows)), "doc_id", "n_tokens"
        )
    assert counts == [(1, 2), (2, 2), (3, 1), (4, 3)]
    assert encoded_row_counts == [2, 1]
    assert cache.entries().count() == 3
    assert (
        TokenCountCache(
            spark, str(tmp_path), TokenizerFile(tokenizer_path("byte_bpe_50k.json"))
        )
        .entries()
        .isEmpty()
    )


def test_duplicate_texts_are_spread_across_partitions(spark, tmp_path):
    duplicates_df = spark.range(1200, numPartitions=12).selectExpr(
        "id AS doc_id", "'one two' AS text", "'extra' AS salt"
    )
    cache = TokenCountCache(spark, str(tmp_path), load_default_tokenizer())
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts = collect_sorted_rows(
            cache.count_tokens(duplicates_df).select(
                "doc_id", "n_tokens", F.spark_partition_id()
            )
        )
    assert [row[:2] for row in counts] == [(doc_id, 2) for doc_id in range(1200)]
    assert len({partition_id for _, _, partition_id in counts}) > 1


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"]
)
def test_rejects_incorrect_drops_spaces_flag_or_unknown_format(name):
    with pytest.raises(ValueError):
        TokenizerFile(tokenizer_path(name), drops_spaces=True)
