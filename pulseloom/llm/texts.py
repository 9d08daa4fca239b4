"""Column expressions for text processing and a reader for corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.sources.tables import repartition_scan, table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations``, ``labels`` or ``benchmark`` from ``data_dir``."""
    location = table_location(data_dir, name)
    return repartition_scan(spark.read.parquet(location), location)


def text_or_empty(column: str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column | str, delimiter_pattern: str) -> Column:
    """Split ``text`` on a regex and drop empty strings."""
    return F.array_remove(F.split(text, delimiter_pattern), "")


def one_based_sequence(stop: Column) -> Column:
    """Return the array 1, 2, ..., ``stop``, or an empty array if ``stop`` is less than 1."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop.cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def phrase_at(words: Column | str, start: Column, length: Column | int) -> Column:
    """Join up to ``length`` words with spaces, beginning at the 1-based index ``start``."""
    return F.array_join(F.slice(words, start, length), " ")
