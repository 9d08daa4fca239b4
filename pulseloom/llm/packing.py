"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize, repartition_across_cores

PACKED_SCHEMA = "doc_id long, piece_no long, first_token long, n_tokens long, sequence_id long, sequence_length long, offset long"


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096),
    overhead: float = 64,
    model_width: int = 4096,
) -> dict[int, float]:
    """Estimate the training cost of each length, in tokens: fixed overhead + length + quadratic attention cost."""
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def pack_documents(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack ``token_counts`` (``doc_id``, ``n_tokens``) into sequences whose lengths are keys of ``costs``.

    No tokens are dropped, and a document is split only if it exceeds the maximum sequence length. Returns
    one row per piece: its ``piece_no``, ``first_token`` and ``n_tokens`` within the document, and its
    assigned ``sequence_id``, ``sequence_length`` and ``offset``. Pieces are hash-partitioned into shards
    of about ``pieces_per_shard`` that are packed independently, so the output is deterministic.

    A document with a null or non-positive count gets one row with 0 tokens and no sequence. Duplicate
    rows and rows with a null id are all packed. Ties are broken by ``doc_id`` and ``piece_no``. Empty
    input returns an empty DataFrame.
    """
    costs = dict(sorted((sequence_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "at least one length is needed, and lengths and costs must be positive"
        )
    max_length = max(costs)
    doc_sizes = token_counts.selectExpr(
        "bigint(doc_id)", "bigint(greatest(n_tokens, 0)) AS total"
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("doc_id", "total").agg(F.count("*").alias("copies"))
    )
    last_piece = F.expr(f"greatest(total - 1, 0) div {max_length}")
    n_pieces = (
        distinct_docs.agg(F.sum((last_piece + 1) * F.col("copies"))).first()[0] or 1
    )

    # Salt duplicate rows with a copy number so they can hash to different shards.
    salted_docs = distinct_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    pieces = salted_docs.withColumn(
        "piece_no", F.explode(F.sequence(F.lit(0), last_piece))
    ).selectExpr(
        "doc_id",
        "piece_no",
        f"piece_no * {max_length} AS first_token",
        f"least(total - piece_no * {max_length}, {max_length}) AS n_tokens",
        f"pmod(xxhash64(doc_id, total, copy, piece_no), {math.ceil(n_pieces / pieces_per_shard)}) AS shard",
    )
    shards = repartition_across_cores(pieces.filter("n_tokens > 0"), "shard").groupBy(
        "shard"
    )
    packed = shards.applyInArrow(lambda shard: _pack_shard(shard, costs), PACKED_SCHEMA)
    return packed.unionByName(
        pieces.filter("n_tokens = 0").drop("shard"), allowMissingColumns=True
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` (sorted ascending), largest first. Return each piece's bin and offset, and each bin's length.

    Each piece goes to the bin with the least free space that fits it. If none does, a new bin is opened
    with the length that has the lowest estimated cost per token, given the remaining pieces. Finally,
    each bin is resized to the cheapest length that fits its contents.
    """
    prefix_sums = [0, *accumulate(sizes)]
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    loads = []
    open_bins = []

    def estimate_token_cost(length: int, piece: int) -> float:
        n_candidates = bisect_right(sizes, length - sizes[piece], hi=piece)
        return costs[length] / min(length, sizes[piece] + prefix_sums[n_candidates])

    for piece, size in reversed(list(enumerate(sizes))):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (estimate_token_cost(length, piece), length)
                for length in costs
                if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids[piece], offsets[piece] = bin_id, loads[bin_id]
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [
            min((length for length in costs if length >= load), key=costs.get)
            for load in loads
        ],
    )


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("n_tokens", "ascending"),
            ("doc_id", "descending"),
            ("piece_no", "descending"),
        ]
    )
    bin_ids, offsets, lengths = map(
        np.array, best_fit_decreasing(pieces["n_tokens"].to_numpy().tolist(), costs)
    )
    assignments = {
        "sequence_id": (pieces["shard"][0].as_py() << 32) + bin_ids,
        "sequence_length": lengths[bin_ids],
        "offset": offsets,
    }
    return pa.table(
        {
            name: pieces[name]
            for name in ("doc_id", "piece_no", "first_token", "n_tokens")
        }
        | assignments
    )
