"""Sparse TF-IDF vectors of hashed character n-grams."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseloom.llm.columnar import ROW_OVERHEAD_BYTES, offsets, run_starts

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
CHARACTERS_PER_STEP = 2**18
# Limit the rows per slice so that the row and feature indices fit together in a 32-bit sort key.
SLICE_BYTES = min(CHARACTERS_PER_STEP, 2 ** (32 - FEATURE_BITS) * ROW_OVERHEAD_BYTES)

# A prime near 2**32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return np.bincount(self.rows, values, self.height)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute a dot product per row and class, for ``weights`` of shape (classes, features)."""
        return np.column_stack(
            [
                self.row_sums(coefficients[self.features] * self.values)
                for coefficients in weights
            ]
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalised TF-IDF values with sublinear term frequency scaling."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        return replace(
            self,
            values=values
            / np.sqrt(self.row_sums(values**2), dtype=np.float32)[self.rows],
        )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count character n-grams of length 1 to 3 in a slice of texts, each lowercased and padded with spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    bounds = offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    joined = "".join(padded)
    keys, counts = _count_chunk_ngrams(joined, bounds, 0)
    for start in range(CHARACTERS_PER_STEP, len(joined), CHARACTERS_PER_STEP):
        chunk_keys, chunk_counts = _count_chunk_ngrams(joined, bounds, start)
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    keys = keys.astype(np.intp)
    return SparseRows(
        len(padded), keys >> FEATURE_BITS, keys & (N_FEATURES - 1), counts
    )


def _count_chunk_ngrams(
    joined: str, bounds: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) keys and counts of the n-grams that start in one chunk of text."""
    chunk = joined[start : start + CHARACTERS_PER_STEP + MAX_NGRAM_LENGTH - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    lengths = np.diff(np.clip(bounds, start, start + len(code_points)))
    rows = np.repeat(np.arange(len(lengths), dtype=np.uint32) << FEATURE_BITS, lengths)
    hashes = np.ones(min(len(code_points), CHARACTERS_PER_STEP), np.uint32)
    keys = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        n_grams = min(len(hashes), len(code_points) - offset)
        hashes = (
            hashes[:n_grams] * _HASH_MULTIPLIER ^ code_points[offset : offset + n_grams]
        ) * _HASH_MULTIPLIER
        is_same_row = rows[:n_grams] == rows[offset : offset + n_grams]
        keys.append((rows[:n_grams] | hashes >> (32 - FEATURE_BITS))[is_same_row])
    sorted_keys = np.sort(np.concatenate(keys))
    first_indices = run_starts(sorted_keys)
    return sorted_keys[first_indices], np.diff(first_indices, append=len(sorted_keys))
