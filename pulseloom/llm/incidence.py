"""Build and multiply blocks of the document-by-n-gram incidence matrix."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pulseloom.llm.columnar import (
    as_lists,
    byte_lengths,
    split_by_weight,
    offsets,
    segment_indices,
)

# Use dense multiplication for columns that contribute to more than this fraction of the product's entries.
DENSITY_THRESHOLD = 1 / 128
DENSE_COLUMNS_PER_STEP = 2048
SPARSE_PRODUCTS_PER_STEP = 2**20

# 2**64 divided by the golden ratio, the standard odd multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Incidence:
    """Sparse binary matrix in row-major order. Row ``i`` has ``sizes[i]`` distinct 64-bit column keys in ``grams``."""

    sizes: np.ndarray
    grams: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Incidence":
        """Build one row per text, containing the sorted hashes of its distinct ``width``-word shingles."""
        n_words, hashes = _word_hashes(texts)
        # Zero padding separates consecutive texts and fills out the single shingle of a short text.
        starts = offsets(n_words + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[segment_indices(starts[:-1], n_words)] = hashes
        grams = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            grams += padded[shift : shift + len(grams)]
            grams *= _HASH_MULTIPLIER
            grams ^= grams >> np.uint64(32)
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        return cls._without_repeats(counts, grams[segment_indices(starts[:-1], counts)])

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> "Incidence":
        """Build a matrix from Arrow lists. Inverse of ``to_lists``."""
        return cls(
            pc.list_value_length(lists).to_numpy(),
            pc.list_flatten(lists).to_numpy().view(np.uint64),
        )

    @classmethod
    def _without_repeats(cls, counts: np.ndarray, grams: np.ndarray) -> "Incidence":
        bounds = offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            grams[start:stop].sort()
        is_first = np.ones(len(grams), bool)
        is_first[1:] = grams[1:] != grams[:-1]
        is_first[bounds[:-1][counts > 0]] = True
        return cls(np.diff(offsets(is_first)[bounds]), grams[is_first])

    def to_lists(self) -> pa.ListArray:
        """Return the rows as Arrow lists of signed integers."""
        return as_lists(self.sizes, self.grams.view(np.int64))

    def cell_rows(self) -> np.ndarray:
        """Return the row index of each entry in ``grams``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each row as two 64-bit integers."""
        bounds = pairwise(offsets(self.sizes).tolist())
        digest_bytes = b"".join(
            xxhash.xxh3_128_digest(self.grams[start:stop]) for start, stop in bounds
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Multiply by the transpose of ``other`` to get the intersection size of every pair of rows."""
        keys, columns = np.unique(
            np.concatenate([self.grams, other.grams]), return_inverse=True
        )
        left = _ByColumn.of(self, columns[: len(self.grams)], len(keys))
        right = _ByColumn.of(other, columns[len(self.grams) :], len(keys))
        product = np.zeros((left.height, right.height), np.int64)
        pair_counts = left.counts * right.counts
        is_dense = pair_counts > DENSITY_THRESHOLD * product.size

        dense_columns = np.flatnonzero(is_dense)
        for start in range(0, len(dense_columns), DENSE_COLUMNS_PER_STEP):
            chunk = dense_columns[start : start + DENSE_COLUMNS_PER_STEP]
            product += (left.dense(chunk) @ right.dense(chunk).T).astype(np.int64)

        sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
        for start, stop in split_by_weight(
            pair_counts[sparse_columns], SPARSE_PRODUCTS_PER_STEP
        ):
            chunk = sparse_columns[start:stop]
            left_cell_columns = np.repeat(chunk, left.counts[chunk])
            flat_indices = (
                np.repeat(left.rows_in(chunk), right.counts[left_cell_columns])
                * right.height
            )
            flat_indices += right.rows_in(left_cell_columns)
            product += np.bincount(flat_indices, minlength=product.size).reshape(
                product.shape
            )
        return product


@dataclass(frozen=True)
class _ByColumn:
    """An incidence matrix in compressed sparse column (CSC) format."""

    height: int
    counts: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, matrix: Incidence, columns: np.ndarray, n_columns: int) -> "_ByColumn":
        counts = np.bincount(columns, minlength=n_columns)
        return cls(
            len(matrix.sizes),
            counts,
            offsets(counts),
            matrix.cell_rows()[np.argsort(columns)],
        )

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[segment_indices(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return matrix


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the hashes of all words in order."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = byte_lengths(words) > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    n_words = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return n_words, hashes[encoded.indices.to_numpy()[is_word]]
