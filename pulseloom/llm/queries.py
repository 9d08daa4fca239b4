"""Predefined queries that each run one operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom import storage
from pulseloom.execution import materialize
from pulseloom.llm.capture_index import build_capture_index
from pulseloom.llm.decontamination import find_leaks, flag_contaminated
from pulseloom.llm.jaccard import jaccard_join
from pulseloom.llm.language import fit_language_model, identify_languages
from pulseloom.llm.licenses import scan_licenses, summarize_licenses
from pulseloom.llm.main_text import (
    generate_labelled_pages,
    extract_main_text,
    fit_extractor,
)
from pulseloom.llm.packing import pack_documents
from pulseloom.llm.quality import evaluate_quality
from pulseloom.llm.texts import read_corpus_table
from pulseloom.llm.token_counts import TokenCountCache
from pulseloom.llm.tokenizing import TokenizerFile, encode_and_count
from pulseloom.llm.warc import read_archives, resolve_revisits, write_archives

CONTEXT_TOKENS = 2048
LANGUAGE_FOLDS = 5


def load_default_tokenizer(folder: str | None = None) -> TokenizerFile:
    """Load the tokenizer for token counting and packing from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return TokenizerFile(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        drops_spaces=True,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard 0.75) and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).drop("n_rows")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_extractor(generate_labelled_pages(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their positions."""
    return summarize_licenses(
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and learned cutoffs."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).withColumn(
        "broken_rules", F.array_join("broken_rules", ",")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return each page's entry in the merged capture index."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        storage.make_work_folder(spark, "archives"),
    )
    index = materialize(
        build_capture_index(read_archives(archives, with_payloads=False))
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "shard",
        "position",
    ]
    return resolve_revisits(index).select(columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 4,096 tokens and return the assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(encode_and_count(docs, "doc_id", load_default_tokenizer()))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from a cold cache."""
    cache = TokenCountCache(
        spark, storage.make_work_folder(spark, "token-counts"), load_default_tokenizer()
    )
    counts = cache.count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
