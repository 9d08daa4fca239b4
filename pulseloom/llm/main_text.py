"""Main text extraction: score DOM nodes with boosted trees, then select them subject to the DOM structure."""

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.boosting import BoostedTrees
from pulseloom.llm.columnar import slice_text_batches
from pulseloom.llm.dom import Forest
from pulseloom.llm.dom_features import node_features
from pulseloom.llm.page_layouts import SyntheticPageGenerator
from pulseloom.llm.texts import text_or_empty

SLICE_BYTES = 2**19
MAX_FILLER_WORD_LENGTH = 40


def generate_labelled_pages(pages: DataFrame, n_pages: int = 1200) -> DataFrame:
    """Generate about ``n_pages`` synthetic labelled pages.

    Words come from a hash-based sample of at most ``n_pages`` rows of ``pages`` (``html``).
    """
    hashed = pages.select(text_or_empty("html").alias("html")).withColumn(
        "draw", F.xxhash64("html")
    )
    hashes = [
        page_hash
        for (page_hash,) in hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(n_pages)
        .collect()
    ]
    sample = hashed.filter(F.col("draw") <= max(hashes, default=0)).distinct()
    layouts_per_page = math.ceil(n_pages / max(1, len(hashes)))

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES, "html"):
            for html, seed in zip(*batch.to_pydict().values()):
                words = " ".join(Forest.of_pages([html]).texts).split()
                words = [word for word in words if len(word) <= MAX_FILLER_WORD_LENGTH]
                yield pa.record_batch(
                    {
                        "html": [
                            SyntheticPageGenerator(words, seed + n).page()
                            for n in range(layouts_per_page)
                        ]
                    }
                )

    return sample.mapInArrow(generate_pages, "html string")


def fit_extractor(labelled: DataFrame, max_pages: int = 1200) -> BoostedTrees | None:
    """Train the main text node classifier in one task on a hash-based sample of at most ``max_pages`` pages.

    In the ``html`` of a labelled page, each element that directly contains main text has the attribute
    ``data-main-text``. Returns ``None`` if the input is empty.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in slice_text_batches(batches, SLICE_BYTES, "html"):
            forest = Forest.of_pages(batch["html"].to_pylist())
            features.append(node_features(forest))
            labels.append(
                forest.below(
                    forest.is_kind("text") * forest.is_labelled[forest.parents]
                )
                > 0
            )
        if features:
            model = BoostedTrees.fit(np.hstack(features), np.concatenate(labels))
            yield pa.record_batch(
                {name: list(values) for name, values in vars(model).items()}
            )

    sample = (
        labelled.select(text_or_empty("html").alias("html"))
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    trees = sample.mapInArrow(
        train, "features array<long>, thresholds array<float>, leaves array<float>"
    ).toArrow()
    return (
        BoostedTrees(*[np.stack(column.to_numpy()) for column in trees.columns])
        if len(trees)
        else None
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace is collapsed, and the selected blocks are joined with
    single spaces in document order. If ``model`` is ``None``, all visible text is kept.

    Null, empty and textless pages yield an empty string. Long or malformed pages are parsed in full. Ties
    between including and excluding a node resolve to exclusion. Duplicate rows and rows with a null id
    or URL are preserved. Empty input returns an empty DataFrame.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES, "html"):
            forest = Forest.of_pages(batch["html"].to_pylist())
            log_odds = (
                model.log_odds(node_features(forest))
                if model
                else np.ones(len(forest.texts))
            )
            is_selected = decode(forest.parents.tolist(), log_odds.tolist())
            spans = [
                slice(root, forest.ends[root])
                for root in np.flatnonzero(forest.is_kind("page"))
            ]
            texts = [
                " ".join(filter(None, compress(forest.texts[span], is_selected[span])))
                for span in spans
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return df.mapInArrow(extract, "page_id long, url string, text string")


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the most likely main text nodes under the tree constraints.

    A node can be selected only if its parent is, and an internal node only if at least one child is.
    Parents must precede their children, and a root is its own parent.
    """
    gains, best_child = list(log_odds), {}
    for node in reversed(range(len(parents))):
        if node in best_child:
            gains[node] += min(gains[best_child[node]], 0)
        parent = parents[node]
        if parent != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] >= gains[best_child.get(parent, node)]:
                best_child[parent] = node
    is_selected = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_child.get(parent) == node
        is_selected.append(is_candidate and (parent == node or is_selected[parent]))
    return is_selected
