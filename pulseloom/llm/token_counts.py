"""Persistent cache of token counts, keyed by content digest and tokenizer version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import storage
from pulseloom.execution import materialize
from pulseloom.llm.texts import text_or_empty
from pulseloom.llm.tokenizing import TokenizerFile, encode_and_count
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.sources.tables import read_table


class TokenCountCache:
    """A Parquet table of ``digest`` and ``n_tokens`` under ``location``, partitioned by tokenizer version.

    The table is append-only. If two jobs append the same entry, it is deduplicated on lookup.
    """

    def __init__(self, spark: SparkSession, location: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._tokenizer = tokenizer
        self._partition = (
            f"{location.rstrip('/')}/tokenizer={tokenizer.version_digest()}"
        )
        storage.make_folder(spark, self._partition)

    def entries(self) -> DataFrame:
        """Return the cached entries for this tokenizer version."""
        return read_table(self._spark, self._partition, "digest binary, n_tokens long")

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

        Only digests are joined to the cache. One text per missing digest is then tokenized, and the new
        counts are appended before this method returns.

        Null text is treated as empty and has no tokens. Long texts are not truncated. Duplicate rows and rows
        with a null id each get a result. Empty input returns no rows and leaves the cache unchanged.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
            {
                "digest": F.unhex(
                    F.sha2(self._tokenizer.normalized(F.col("text")), 256)
                ),
                "row_hash": F.xxhash64("doc_id", "text"),
            }
        )
        digests = texts.select(
            "doc_id", "digest", "row_hash", F.octet_length("text").alias("n_bytes")
        )
        # Salt by partition id to limit skew: each join key gets at most one input partition's copies of a text.
        digests = materialize(digests.withColumn("salt", F.spark_partition_id()))
        unique_digests = digests.groupBy("digest").agg(
            F.min("row_hash").alias("row_hash")
        )
        cache_misses = SideTable(
            shuffle_join(
                unique_digests, self.entries(), ["digest"], "left_anti"
            ).select("row_hash")
        )
        if cache_misses.rows.count():
            new_counts = encode_and_count(
                cache_misses.join_to(texts, ["row_hash"], "left_semi"),
                "digest",
                self._tokenizer,
            )
            new_counts.distinct().write.mode("append").parquet(self._partition)

        # With a semi-join, the optimizer would drop the aggregate and shuffle every duplicate digest.
        salted_counts = shuffle_join(
            self.entries(), digests.select("digest", "salt").distinct(), ["digest"]
        ).distinct()
        counts = shuffle_join(digests, materialize(salted_counts), ["digest", "salt"])
        return counts.select("doc_id", F.col("n_bytes").cast("long"), "n_tokens")
