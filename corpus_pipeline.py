"""Five-stage pipeline that turns raw documents into packed training sequences using ``pulseloom.llm``.

Each stage takes the previous stage's output and the data directory containing the reference tables. The
four filter stages preserve the input schema, including any extra columns, process long texts without
truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom import storage
from pulseloom.llm.decontamination import find_leaks
from pulseloom.llm.filtering import deduplicate_by_group, exclude_documents
from pulseloom.llm.jaccard import jaccard_join
from pulseloom.llm.language import fit_language_model, filter_by_language_score
from pulseloom.llm.packing import pack_documents
from pulseloom.llm.quality import evaluate_quality
from pulseloom.llm.queries import load_default_tokenizer
from pulseloom.llm.texts import read_corpus_table
from pulseloom.llm.tokenizing import encode_and_count
from pulseloom.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts, and rows with a null ID.

    If any row is rejected, all rows with the same ID are dropped.
    """
    quality_results = evaluate_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, quality_results.filter("NOT kept"))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with a probability above 0.5.

    The model is trained on rows with a ``lang`` label and scores every row using only its text. If no rows
    are labeled, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per group of exact or near duplicates.

    Null and empty texts never match other documents. Rows with a null ID are dropped.
    """
    return deduplicate_by_group(docs, jaccard_join(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents containing a benchmark item, and rows with a null ID. Keep null and empty texts."""
    return exclude_documents(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack each row into a training sequence. A null or empty text yields a row with no sequence."""
    return pack_documents(encode_and_count(docs, "doc_id", load_default_tokenizer()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to shared storage."""
    work_dir = storage.make_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = read_table(spark, f"{work_dir}/{name}", result.schema)
    return docs
