"""Finding benchmark items inside training documents, in built-in functions only.

Windows as long as the items slide over every document, word by word. A window whose SimHash is near an
item's is a candidate, and is verified on the words themselves. Documents are never shuffled: the
benchmark's index goes to them, one shard of bounded size at a time, and only candidates leave the scan.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline, materialize
from pulseloom.llm.simhash import (
    BLOCKS,
    multiprobe_masks,
    block_keys,
    window_fingerprints,
)
from pulseloom.llm.texts import (
    one_based_sequence,
    phrase_at,
    split_words,
    text_or_empty,
)
from pulseloom.operators.joins import SideTable, shuffle_join

WORD_SEPARATOR_PATTERN = r"(?U)\W+"
# An item's length is rounded down to one of these, which are odd so that votes cannot tie. The item is
# indexed by each of its own windows of that length, so the rounding loses no copy of it.
WINDOW_LENGTHS = (1, 3, 5, 7, 9, 13, 19, 27, 39)
INDEX_KEYS_PER_SHARD = 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
    keys_per_shard: int = INDEX_KEYS_PER_SHARD,
) -> DataFrame:
    """Find items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Words are runs of word characters, without regard to case. Every window within ``radius`` bits of
    an item's is found. Its ``similarity`` is the share of the item's shingles that the passage around it
    holds, each weighted by its rarity among the items, so that a template which they share counts little.
    The result has one row per ``doc_id`` and ``item_id`` with at least ``min_similarity``, and the
    ``first_word`` (from 0) of the most similar passage; the nearest fingerprint, then the earliest, wins a tie.

    Null and wordless texts match nothing. Long texts are searched whole. An item shorter than a shingle
    must occur as it is. Rows that share an id, or have none, count as one document. Repeated items
    count once, and an empty table on either side gives no rows.
    """
    distinct = _with_words(benchmark, "item_id").filter(F.size("words") > 0).distinct()
    items = materialize(distinct.withColumn("item", F.monotonically_increasing_id()))
    item_shingles = SideTable(_weighted_shingles(items, shingle_words))
    *earlier, last = [
        _score_candidates(candidates, item_shingles, shingle_words).filter(
            F.col("similarity") >= min_similarity
        )
        for candidates in _find_candidates(
            _with_words(docs, "doc_id"), items, radius, keys_per_shard
        )
    ]
    # A plan holds all its broadcasts at once, so each shard gets a job of its own.
    verified = reduce(DataFrame.unionByName, map(materialize, earlier), last)
    best = F.min(F.struct(-F.col("similarity"), "distance", "first_word"))["first_word"]
    return verified.groupBy("doc_id", "item_id").agg(
        best.alias("first_word"), F.max("similarity").alias("similarity")
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Give each ``doc_id`` of ``docs`` its verdict: ``contaminated``, ``n_items`` and the highest ``similarity``."""
    evidence = docs.select("doc_id").unionByName(
        leaks.select("doc_id", "similarity"), allowMissingColumns=True
    )
    return evidence.groupBy("doc_id").agg(
        (F.count("similarity") > 0).alias("contaminated"),
        F.count("similarity").alias("n_items"),
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("similarity"),
    )


def _with_words(rows: DataFrame, key: str) -> DataFrame:
    # Upper case folds more pairs than lower case does, such as "ß" and "SS".
    words = split_words(F.upper(text_or_empty()), WORD_SEPARATOR_PATTERN)
    split = with_columns_no_inline(rows.select(key, "text"), {"words": words}).drop(
        "text"
    )
    return with_columns_no_inline(
        split, {"hashes": F.transform("words", lambda word: F.xxhash64(word))}
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, radius: int, keys_per_shard: int
) -> list[DataFrame]:
    """Per shard, the ``words`` of a document where an ``item`` would lie, for each two windows that are near enough."""
    own_length = F.array_max(
        F.filter(F.lit(list(WINDOW_LENGTHS)), lambda length: length <= F.size("hashes"))
    )
    lengths = [
        length for (length,) in items.select(own_length).distinct().collect()
    ] or WINDOW_LENGTHS[-1:]
    of_items = window_fingerprints(
        items.select("item", "hashes", own_length.alias("own_length")), lengths
    )
    entries = of_items.filter("length = own_length").selectExpr(
        "item", "size(hashes) AS item_words", "start AS offset", "length", "fingerprint"
    )
    entries = materialize(entries.withColumn("number", F.monotonically_increasing_id()))
    flips = multiprobe_masks(radius)
    n_shards = max(1, math.ceil(entries.count() * BLOCKS * len(flips) / keys_per_shard))
    probes = window_fingerprints(docs, lengths).withColumn(
        "key", F.explode(block_keys())
    )

    def search(shard: int) -> DataFrame:
        keyed = entries.filter(F.col("number") % n_shards == shard).withColumn(
            "key", F.explode(block_keys())
        )
        varied = keyed.withColumn("flip", F.explode(F.lit(flips)))
        index = varied.selectExpr(
            "key ^ flip AS key", "fingerprint AS wanted", "item", "item_words", "offset"
        )
        met = probes.join(F.broadcast(index), "key").withColumn(
            "distance", F.expr("bit_count(fingerprint ^ wanted)")
        )
        # The margin of an eighth on either side leaves room for words that were put in.
        passage = "slice(words, greatest(start - offset - (item_words >> 3), 0) + 1, item_words + (item_words >> 2))"
        return met.filter(F.col("distance") <= radius).selectExpr(
            "doc_id",
            "item",
            "distance",
            "bigint(greatest(start - offset, 0)) AS first_word",
            f"{passage} AS words",
        )

    return [search(shard) for shard in range(n_shards)]


def _score_candidates(
    candidates: DataFrame, item_shingles: SideTable, width: int
) -> DataFrame:
    """The weighted share of its item's shingles that each distinct candidate passage holds."""
    passages = candidates.groupBy("doc_id", "item", "first_word", "words").agg(
        F.min("distance").alias("distance")
    )
    shingled = with_columns_no_inline(passages, {"found": _shingles(width)}).drop(
        "words"
    )
    weights = F.filter(
        "weighted", lambda entry: F.array_contains("found", entry["shingle"])
    )["weight"]
    similarity = F.round(
        F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)
        / F.col("total"),
        9,
    )
    measured = with_columns_no_inline(
        item_shingles.join_to(shingled, ["item"]), {"similarity": similarity}
    )
    return measured.select("doc_id", "item_id", "first_word", "distance", "similarity")


def _shingles(width: int) -> Column:
    starts = one_based_sequence(F.greatest(F.size("words") - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: phrase_at("words", start, width))
    )


def _weighted_shingles(items: DataFrame, width: int) -> DataFrame:
    cells = items.select(
        "item", "item_id", F.explode(_shingles(width)).alias("shingle")
    )
    rarity = cells.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    per_item = shuffle_join(cells, materialize(rarity), ["shingle"]).groupBy(
        "item", "item_id"
    )
    return per_item.agg(
        F.collect_list(F.struct("shingle", "weight")).alias("weighted"),
        F.sum("weight").alias("total"),
    )
