"""Shared input builders and assertions for the text operator tests. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, table

CORPUS_TABLES = ("documents", "pages", "conversations", "labels", "benchmark")
# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_NAMES = (
    "size words hashes row rank digest key keys item start count score label kept stratum section part shard "
    "position n_words component_id original cutoffs symbols votes total copy"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(table(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random words containing only letters."""
    word_ids = Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeioustrnl")
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches a DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in CORPUS_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query)
        assert_same_rows(
            collect_sorted_rows(actual_df, *expected.columns), expected.fetchall()
        )
