"""Shared NumPy and Arrow helpers used by the operators inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Estimated size of a row excluding its text, so that slices of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 64


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of all segments."""
    output_offsets = offsets(lengths)
    return np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` ranges with a total weight of at most ``limit``. An oversized item gets its own range."""
    prefix_sums = offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
        )
        yield start, stop
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a task's memory usage does not depend on Spark's batch size."""
    for batch in batches:
        for start, stop in split_by_weight(
            byte_lengths(batch[column]) + ROW_OVERHEAD_BYTES, max_bytes
        ):
            yield batch.slice(start, stop - start)


def as_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)
