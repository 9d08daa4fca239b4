"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

For the document-by-n-gram incidence matrix ``A``, ``A @ A.T`` gives the overlap of every document pair.
Almost all entries are zero or below the threshold, and are pruned using bounds derived from set sizes:

1. Deduplicate identical sets into one row, weighted by document count.
2. Prune rows with too many unique n-grams to reach the threshold. This removes most of a corpus.
3. Group equivalent rows ("twins"), which have the same size and differ only in n-grams unique to each row.
   They have identical overlaps with every other row, so only one representative (the "lead") is multiplied.
   For example, copies of a page that differ only in a serial number collapse into one row.
4. Partition the representatives into blocks of roughly equal size, co-locating similar rows.
5. Apply prefix and size filtering: compare a row with another block only if that block has a row of
   compatible size containing one of its rarest n-grams.
6. Multiply each tile (pair of blocks) in one task. Tasks emit link counts and a spanning forest instead of
   individual pairs, and the forests are merged into connected components.

No step introduces false negatives. N-grams are compared by 64-bit hashes and sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize, repartition_across_cores
from pulseloom.llm.columnar import as_lists, run_starts, slice_text_batches
from pulseloom.llm.components import connected_components
from pulseloom.llm.incidence import Incidence
from pulseloom.llm.rarity import sort_shared_grams_by_frequency
from pulseloom.llm.texts import text_or_empty
from pulseloom.operators.joins import SideTable, shuffle_join

SLICE_BYTES = 4 * 2**20
GRAMS_PER_COLUMN_BLOCK = 2**21
MIN_COLUMN_BLOCKS = 256
EXAMINED_MARGIN_PERCENT = 15
CELLS_PER_BLOCK_ROW = 256
# A family of similar rows gets dedicated blocks once it exceeds this fraction of a block's capacity.
LARGE_FAMILY_LOAD = 0.25

_DIGEST_COLUMNS = ["digest", "digest_rest"]
# Digest of a row's size and shared columns, used as the grouping key for equivalent rows.
_PATTERN_COLUMNS = ["pattern", "pattern_rest"]
# Sentinel used in place of a row digest when a column occurs in multiple rows.
_SEVERAL = 0


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, *, block_rows: int = 1024
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other documents it links to) and ``n_rows`` (the number of rows with its id).
    ``block_rows`` bounds per-task memory and does not affect the result.

    Texts with fewer than ``width`` words produce one shingle. Texts that are null or have no words produce none
    and are never linked. Long texts are not truncated. Rows with the same id are treated as one document, using
    their largest shingle set. Rows with a null id are dropped, and empty input produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100 or block_rows < 1:
        raise ValueError(
            "width and block_rows must be positive, and percent between 1 and 100"
        )
    join = _JaccardJoin(width, percent, block_rows)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).filter("doc_id IS NOT NULL")

    doc_stats = materialize(join.describe(texts))
    per_set = doc_stats.filter("size > 0").groupBy(
        *_DIGEST_COLUMNS, "size", "n_examined"
    )
    sets = materialize(
        per_set.agg(F.min("doc_id").alias("row"), F.count("*").alias("weight"))
    )
    rows = materialize(join.shared_columns(texts, join.linkable(texts, sets)))
    representatives = materialize(join.leads(rows))
    links = materialize(join.multiply(rows, representatives))

    roots = connected_components(
        links.filter("root < row").selectExpr("row AS node", "root")
    )
    duplicate_links = sets.filter("weight > 1").selectExpr(
        "row", "row AS root", "weight - 1 AS n_links"
    )
    rep_links = links.unionByName(
        roots.selectExpr("node AS row", "root", "0 AS n_links")
    )
    totals = _aggregate_links(
        rep_links.unionByName(duplicate_links).unionByName(
            join.twin_links(rows, representatives, rep_links)
        )
    )
    set_results = shuffle_join(sets.select("row", *_DIGEST_COLUMNS), totals, ["row"])
    return shuffle_join(doc_stats, set_results, _DIGEST_COLUMNS, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_rows",
    )


@dataclass(frozen=True)
class _JaccardJoin:
    width: int
    percent: int
    block_rows: int

    def describe(self, texts: DataFrame) -> DataFrame:
        """Compute the ``size`` and digest of each document's shingle set."""
        schema = (
            "doc_id long, size long, digest long, digest_rest long, n_examined long"
        )
        per_document = texts.mapInArrow(self._describe, schema).groupBy("doc_id")
        largest_set = F.max(F.struct("size", *_DIGEST_COLUMNS, "n_examined")).alias(
            "set"
        )
        return per_document.agg(largest_set, F.count("*").alias("n_rows")).select(
            "doc_id", "set.*", "n_rows"
        )

    def linkable(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the sets that may share enough n-grams with other sets to reach the threshold.

        A set can be pruned once too many of its n-grams are found to be unique, so examining a fixed subset
        of the columns is sufficient. Each text slice emits each column only once, which avoids hot keys.
        """
        n_blocks = _n_column_blocks(sets, "n_examined")
        schema = "block long, keys array<int>, digests array<long>"
        # Slicing must be deterministic across task retries, or both attempts could miss a shared cell.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        column_blocks = sorted_texts.mapInArrow(
            lambda batches: self._column_blocks(batches, n_blocks), schema
        )
        counts = (
            repartition_across_cores(column_blocks, "block")
            .groupBy("block")
            .applyInArrow(_count_shared, "digest long, n long")
        )
        shared_counts = counts.groupBy("digest").agg(F.sum("n").alias("n_shared"))
        is_candidate = (
            F.expr("size - n_examined + coalesce(n_shared, 0)") >= self._least_overlap()
        )
        candidates = shuffle_join(sets, shared_counts, ["digest"], "left").filter(
            is_candidate
        )
        return candidates.select("row", "digest", "size", "weight")

    def shared_columns(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Build matrix rows for ``sets``, keeping only ``grams`` shared with another set, by ascending frequency."""
        sets = SideTable(sets)
        candidate_texts = sets.join_to(
            texts.withColumnRenamed("doc_id", "row"), ["row"]
        )
        schema = "band long, row long, size long, weight long, grams array<long>"
        full_rows = materialize(candidate_texts.mapInArrow(self._whole_rows, schema))
        rows = sort_shared_grams_by_frequency(
            full_rows, _n_column_blocks(sets.rows, "size")
        ).drop("band")
        return rows.filter(F.size("grams") >= self._least_overlap()).dropDuplicates(
            ["row"]
        )

    def leads(self, rows: DataFrame) -> DataFrame:
        """Return the smallest ``row``, total ``weight`` and ``family`` key of each group of equivalent rows.

        ``family`` is the minimum hash among the columns just after the prefix, which near-duplicates usually share.
        """
        family = F.array_min(
            F.slice("grams", self._head_length(), F.expr("int(size div 4) + 1"))
        ).alias("family")
        groups = _with_pattern(rows).groupBy(
            *_PATTERN_COLUMNS, "size", F.size("grams").alias("n_cells"), family
        )
        return groups.agg(
            F.min("row").alias("row"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("n_twins"),
        )

    def multiply(self, rows: DataFrame, representatives: DataFrame) -> DataFrame:
        """Compute the per-tile ``n_links`` and ``root`` (smallest reachable row) of each linked representative."""
        assignments = materialize(self._homes(representatives))
        probes = self._visits(rows, assignments).unionByName(
            assignments.withColumn("other", F.col("block"))
        )
        tile_keys = probes.selectExpr(
            "row",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        weighted = shuffle_join(
            rows.drop("weight"), representatives.select("row", "weight"), ["row"]
        )
        tiles = repartition_across_cores(
            shuffle_join(weighted, tile_keys, ["row"]), "low", "high"
        ).groupBy("low", "high")
        return tiles.applyInArrow(
            lambda tile: self._link_tile(tile), "row long, root long, n_links long"
        )

    def twin_links(
        self, rows: DataFrame, representatives: DataFrame, rep_links: DataFrame
    ) -> DataFrame:
        """Propagate each representative's ``root`` and ``n_links`` to its group, and add within-group links."""
        groups = shuffle_join(
            representatives.filter("n_twins > 1"),
            _aggregate_links(rep_links),
            ["row"],
            "left",
        ).selectExpr(
            *_PATTERN_COLUMNS,
            "row AS lead",
            "root",
            "coalesce(n_links, 0) AS n_outside",
            "weight AS group_weight",
            f"100L * n_cells >= {self.percent} * (2 * size - n_cells) AS are_linked",
        )
        members = SideTable(groups).join_to(
            _with_pattern(rows).drop("grams"), _PATTERN_COLUMNS
        )
        return members.selectExpr(
            "row",
            "coalesce(root, IF(are_linked, lead, row)) AS root",
            "IF(row = lead, 0, n_outside) + IF(are_linked, group_weight - weight, 0) AS n_links",
        )

    def _least_overlap(self) -> Column:
        return F.expr(f"(size * {self.percent} + 99) div 100")

    def _head_length(self) -> Column:
        """Return the prefix filter length: linked rows must share a column in their rarest-first prefixes."""
        return (F.size("grams") - self._least_overlap() + 1).cast("int")

    def _homes(self, representatives: DataFrame) -> DataFrame:
        """Assign each representative to a ``block``. Small families share blocks; large ones get dedicated blocks."""
        load = (
            F.greatest(F.col("n_cells") / CELLS_PER_BLOCK_ROW, F.lit(1.0))
            / self.block_rows
        )
        members = representatives.select("row", "family", load.alias("load"))
        family_loads = materialize(
            members.groupBy("family").agg(F.sum("load").alias("load"))
        )
        n_shared_blocks = family_loads.agg(F.ceil(F.sum("load"))).first()[0] or 1
        dedicated_block = F.xxhash64(
            "family", F.pmod(F.xxhash64("row"), F.ceil("load"))
        )
        shared_block = F.pmod(F.xxhash64("family"), n_shared_blocks)
        block = F.when(F.col("load") > LARGE_FAMILY_LOAD, dedicated_block).otherwise(
            shared_block
        )
        return shuffle_join(members.drop("load"), family_loads, ["family"]).select(
            "row", block.alias("block")
        )

    def _visits(self, rows: DataFrame, assignments: DataFrame) -> DataFrame:
        """Find the ``other`` blocks that may contain matches for each row by joining blocks on prefix n-grams."""
        prefix = F.slice("grams", 1, self._head_length()).alias("head")
        assigned_rows = shuffle_join(
            rows.select("row", "size", F.size("grams").alias("n_cells"), prefix),
            assignments,
            ["row"],
        )
        # Positional filter: the maximum size of a matching row if this is the first column the two rows share.
        max_match_size = F.expr(
            f"(n_cells - place) * {100 + self.percent}L div {self.percent} - size"
        ).alias("reach")
        prefix_groups = assigned_rows.select(
            "*", F.posexplode("head").alias("place", "gram")
        ).groupBy("gram", "block")
        postings = materialize(
            prefix_groups.agg(
                F.collect_list(F.struct("row", "size", max_match_size)).alias("cells")
            )
        )
        size_bounds = postings.selectExpr(
            "gram",
            "block AS other",
            "array_min(cells.size) AS least_size",
            "array_max(cells.reach) AS most_reach",
        )
        candidate_rows = F.expr(
            "filter(cells, cell -> least_size <= cell.reach AND cell.size <= most_reach).row"
        )
        tiles = (
            shuffle_join(postings, size_bounds, ["gram"])
            .filter("other != block")
            .groupBy("block", "other")
        )
        return tiles.agg(
            F.explode(F.array_distinct(F.flatten(F.collect_set(candidate_rows)))).alias(
                "row"
            )
        )

    def _examined_below(self) -> int:
        """Return the hash cutoff for ``linkable``, which covers more than the allowed fraction of unique n-grams."""
        return (
            (2**64 - 1) * min(100, 100 - self.percent + EXAMINED_MARGIN_PERCENT) // 100
        )

    def _matrices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Incidence]]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield batch, Incidence.of_texts(batch["text"], self.width)

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in self._matrices(batches):
            n_examined = np.bincount(
                matrix.cell_rows()[matrix.grams < self._examined_below()],
                minlength=len(batch),
            )
            columns = [batch["doc_id"], matrix.sizes, *matrix.digests().T, n_examined]
            yield pa.record_batch(
                columns, names=["doc_id", "size", *_DIGEST_COLUMNS, "n_examined"]
            )

    def _column_blocks(
        self, batches: Iterator[pa.RecordBatch], n_blocks: int
    ) -> Iterator[pa.RecordBatch]:
        """Partition columns into blocks by hash range. Cells known to be shared go to any block, without keys."""
        for batch, matrix in self._matrices(batches):
            cells = np.flatnonzero(matrix.grams < self._examined_below())
            cells = cells[np.argsort(matrix.grams[cells])]
            grams = matrix.grams[cells]
            digests = matrix.digests()[matrix.cell_rows()[cells], 0]
            is_shared = _is_shared(grams, digests)
            column_starts = run_starts(grams)
            blocks = (
                grams[column_starts] // (self._examined_below() // n_blocks + 1)
            ).astype(np.int64)
            block_ids, lengths = np.unique(blocks, return_counts=True)
            column_digests = np.where(
                is_shared[column_starts], _SEVERAL, digests[column_starts]
            )
            arrays = [
                np.append(block_ids, batch["doc_id"][0].as_py() % n_blocks),
                as_lists(np.append(lengths, 0), grams[column_starts].astype(np.int32)),
                as_lists(
                    np.append(lengths, is_shared.sum()),
                    np.append(column_digests, digests[is_shared]),
                ),
            ]
            yield pa.record_batch(arrays, names=["block", "keys", "digests"])

    def _whole_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert each text slice into a batch of full matrix rows with a unique ``band`` id."""
        for band, (batch, matrix) in enumerate(
            self._matrices(batches), TaskContext.get().partitionId() << 32
        ):
            matches_digest = matrix.digests()[:, 0] == batch["digest"].to_numpy()
            metadata = {"band": np.full(len(batch), band)} | {
                name: batch[name] for name in ("row", "size", "weight")
            }
            yield pa.record_batch(metadata | {"grams": matrix.to_lists()}).filter(
                matches_digest
            )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("row")
        rows, sizes, weights = (
            tile[name].to_numpy() for name in ("row", "size", "weight")
        )
        left, right = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("low", "high")
        )
        overlap = Incidence.of_lists(tile["grams"].take(left)).overlaps(
            Incidence.of_lists(tile["grams"].take(right))
        )
        adjacency = np.zeros((len(rows), len(rows)), bool)
        adjacency[np.ix_(left, right)] = 100 * overlap >= self.percent * (
            sizes[left, None] + sizes[right] - overlap
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        n_links = adjacency @ weights
        return pa.table(
            {
                "row": rows,
                "root": rows[_label_components(adjacency)],
                "n_links": n_links,
            }
        ).filter(n_links > 0)


def _with_pattern(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict(
            zip(
                _PATTERN_COLUMNS,
                [F.xxhash64("size", "grams"), F.xxhash64("grams", "size")],
            )
        )
    )


def _aggregate_links(links: DataFrame) -> DataFrame:
    return links.groupBy("row").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("n_links")
    )


def _n_column_blocks(sets: DataFrame, count_column: str) -> int:
    total = sets.agg(F.sum(count_column)).first()[0] or 0
    return max(MIN_COLUMN_BLOCKS, total // GRAMS_PER_COLUMN_BLOCK)


def _is_shared(keys: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return a mask of the cells whose column key also occurs in another set. Cells must be sorted by key."""
    starts = run_starts(keys)
    has_multiple_sets = np.minimum.reduceat(digests, starts) != np.maximum.reduceat(
        digests, starts
    )
    return np.repeat(has_multiple_sets, np.diff(starts, append=len(keys)))


def _count_shared(block: pa.Table) -> pa.Table:
    """Count each set's shared cells. Truncated-key collisions and duplicates can only overcount, which is safe."""
    has_keys = pc.greater(pc.list_value_length(block["keys"]), 0)
    keys, digests = (
        pc.list_flatten(block[name].filter(has_keys)).to_numpy()
        for name in ("keys", "digests")
    )
    order = np.argsort(keys)
    newly_shared = digests[order][_is_shared(keys[order], digests[order])]
    known_shared = pc.list_flatten(
        block["digests"].filter(pc.invert(has_keys))
    ).to_numpy()
    return pa.table(
        list(np.unique(np.append(newly_shared, known_shared), return_counts=True)),
        names=["digest", "n"],
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(is_unvisited):
        frontier = [root] if is_unvisited[root] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
