"""Text metrics for quality rules, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline
from pulseloom.llm.texts import (
    one_based_sequence,
    phrase_at,
    split_words,
    text_or_empty,
)

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


def measure_texts(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``keys`` and the following counts over each row's full ``text``. All counts are 0 for null text.

    * ``n_words``: words delimited by ASCII whitespace; ``word_chars``: their total code points.
    * ``n_symbols``, ``n_capitals`` and ``n_digits``: characters in each class.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_stutters``: words identical to the previous word.
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    """
    df = docs.select(F.struct(*keys).alias("keys"), text_or_empty().alias("text"))
    words = F.col("words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    df = with_columns_no_inline(
        df, {"words": split_words("text", r"\s+"), "lines": lines}
    )
    df = with_columns_no_inline(df, {"windows": _windows_sorted_by_text(words)})
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_matches(SYMBOL),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_digits": _count_matches("[0-9]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_stutters": F.size(
            F.filter(words, lambda word, index: word == F.get(words, index - 1))
        ),
        "n_repeat_words": _count_covered_words(_repeated_starts(F.col("windows"))),
    }
    return df.select(
        "keys.*", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def _count_matches(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _windows_sorted_by_text(words: Column) -> Column:
    """Return all windows sorted by text, or null if their hashes rule out duplicates (the common case)."""
    starts = one_based_sequence(F.size(words) - REPEAT_WINDOW_WORDS + 1)
    windows = F.transform(
        starts,
        lambda start: F.struct(
            phrase_at(words, start, REPEAT_WINDOW_WORDS).alias("text"),
            start.alias("start"),
        ),
    )
    return F.when(
        F.size(F.array_distinct(_window_hashes(words))) < F.size(words),
        F.sort_array(windows),
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by successively combining 1-, 2- and 4-gram hashes."""

    def combine_hashes(hashes: Column, length: Column) -> Column:
        shifted = F.slice(hashes, length + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    lengths = [2**step for step in range(REPEAT_WINDOW_WORDS.bit_length() - 1)]
    return F.aggregate(
        F.lit(lengths),
        F.transform(words, lambda word: F.xxhash64(word)),
        combine_hashes,
    )


def _repeated_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            F.get(windows, index - 1)["text"], F.get(windows, index + 1)["text"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be sorted ascending."""

    def add_window(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW_WORDS
        return F.struct(
            (acc["n"] + end - F.greatest(start, acc["end"])).alias("n"),
            end.alias("end"),
        )

    coverage = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add_window
    )
    return F.coalesce(coverage["n"], F.lit(0))
