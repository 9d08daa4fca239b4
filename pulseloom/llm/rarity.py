"""Sort the entries of a sparse matrix by column frequency without shuffling individual entries.

Rows are grouped into bands of bounded size. Each band sends partial key counts to each column block and
receives the global counts of the keys that occur more than once. Counts are pre-aggregated per band, so
even a column present in a third of all rows does not become a hot key.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulseloom.execution import repartition_across_cores
from pulseloom.llm.columnar import as_lists, offsets, run_starts
from pulseloom.llm.incidence import Incidence

_COUNTS_SCHEMA = "band long, block long, keys array<int>, counts array<int>"
_KEY_BITS = np.uint64(32)


def sort_shared_grams_by_frequency(df: DataFrame, n_blocks: int) -> DataFrame:
    """Drop the ``grams`` unique to each row and sort the rest by ascending frequency.

    ``df`` must be materialized, and each ``band`` must fit in one task. All rows use the same sort order.
    Columns are counted by truncated keys. A collision only inflates counts, so no shared entry is lost.
    """
    partial_counts = df.select("band", "grams").mapInArrow(
        lambda batches: _count_grams(batches, n_blocks), _COUNTS_SCHEMA
    )
    totals = (
        repartition_across_cores(partial_counts, "block")
        .groupBy("block")
        .applyInArrow(_merge_counts, _COUNTS_SCHEMA)
    )
    bands = (
        repartition_across_cores(df, "band")
        .groupBy("band")
        .cogroup(repartition_across_cores(totals, "band").groupBy("band"))
    )
    return bands.applyInArrow(
        lambda band, band_totals: _reorder_band_grams(band, band_totals, n_blocks),
        df.schema,
    )


def _short_keys(grams: np.ndarray, n_blocks: int) -> np.ndarray:
    """Pack each column's block index and the low 32 bits of its hash into one key."""
    return ((grams >> _KEY_BITS) % np.uint64(n_blocks)) << _KEY_BITS | grams.astype(
        np.uint32
    )


def _count_grams(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bands = batch["band"].to_numpy()
        for start, stop in pairwise([*run_starts(bands), len(bands)]):
            grams = Incidence.of_lists(batch["grams"][start:stop]).grams
            keys, counts = np.unique(_short_keys(grams, n_blocks), return_counts=True)
            blocks, lengths = np.unique(
                (keys >> _KEY_BITS).astype(np.int64), return_counts=True
            )
            yield pa.record_batch(
                _build_count_columns(
                    np.full(len(blocks), bands[start]), blocks, lengths, keys, counts
                )
            )


def _merge_counts(block: pa.Table) -> pa.Table:
    keys, counts = (
        pc.list_flatten(block[name]).to_numpy() for name in ("keys", "counts")
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    lengths = np.diff(
        offsets(is_shared)[offsets(pc.list_value_length(block["keys"]).to_numpy())]
    )
    return pa.table(
        _build_count_columns(
            block["band"], block["block"], lengths, keys[is_shared], totals[is_shared]
        )
    )


def _build_count_columns(
    bands: np.ndarray,
    blocks: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> dict:
    # Counts are only used for sorting, so ties from clipping to int32 are harmless.
    clipped_counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    list_columns = {
        "keys": as_lists(lengths, keys.astype(np.int32)),
        "counts": as_lists(lengths, clipped_counts),
    }
    return {"band": bands, "block": blocks} | list_columns


def _reorder_band_grams(band: pa.Table, totals: pa.Table, n_blocks: int) -> pa.Table:
    matrix = Incidence.of_lists(band["grams"])
    keys, key_indices = np.unique(
        _short_keys(matrix.grams, n_blocks), return_inverse=True
    )
    blocks = np.repeat(
        totals["block"].to_numpy(), pc.list_value_length(totals["keys"]).to_numpy()
    )
    shared_keys = blocks.astype(np.uint64) << _KEY_BITS | pc.list_flatten(
        totals["keys"]
    ).to_numpy().view(np.uint32)
    counts = np.zeros(len(keys), np.int32)
    counts[np.searchsorted(keys, shared_keys)] = pc.list_flatten(
        totals["counts"]
    ).to_numpy()

    shared_indices = np.flatnonzero(counts[key_indices])
    grams = matrix.grams[shared_indices].view(np.int64)
    row_indices = matrix.cell_rows()[shared_indices]
    sorted_grams = grams[
        np.lexsort((grams, counts[key_indices[shared_indices]], row_indices))
    ]
    gram_lists = as_lists(np.bincount(row_indices, minlength=len(band)), sorted_grams)
    return band.set_column(band.schema.get_field_index("grams"), "grams", gram_lists)
