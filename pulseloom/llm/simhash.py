"""SimHash fingerprints of sliding word windows and their Hamming index keys, using only built-in functions.

A fingerprint bit is set if a majority of the window's word hashes have it set. All 64 positions are counted
in parallel with bit-sliced adders, which store one 64-bit column per binary digit of the count. This takes
about five operations per word, shared between windows that start at the same word.
"""

from collections.abc import Sequence
from itertools import batched, combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Counting more words in one step would generate a method too long for the JVM to compile.
WORDS_PER_STEP = 16


def window_fingerprints(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode to one row per window of ``hashes``, adding ``start`` (0-based), ``length`` and ``fingerprint``."""
    lengths = sorted(lengths)
    last_start = F.size("hashes") - lengths[0]
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    counter = _BitCounter(df.select("*", starts.alias("start")))
    majority_columns = []
    for prev_length, length in zip([0, *lengths], lengths):
        for offsets in batched(range(prev_length, length), WORDS_PER_STEP):
            majority_bits = counter.add(
                [
                    F.coalesce(F.get("hashes", F.col("start") + i), F.lit(0))
                    for i in offsets
                ]
            )
        majority_columns.append(majority_bits)
    fingerprints = F.posexplode(F.array(*majority_columns)).alias("rung", "fingerprint")
    windows = counter.rows.select(*df.columns, "start", fingerprints)
    with_length = windows.withColumn("length", F.lit(lengths)[F.col("rung")]).drop(
        "rung"
    )
    return with_length.filter(F.col("start") + F.col("length") <= F.size("hashes"))


def block_keys() -> Column:
    """Build one index key per ``fingerprint`` block from the window ``length``, block index and block bits."""
    bits = [
        F.shiftright("fingerprint", block * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(BLOCKS)
    ]
    prefixes = [
        F.shiftleft(F.col("length") * BLOCKS + block, BLOCK_BITS)
        for block in range(BLOCKS)
    ]
    return F.array(*[prefix.bitwiseOR(value) for prefix, value in zip(prefixes, bits)])


def multiprobe_masks(radius: int) -> list[int]:
    """Return the XOR masks to apply to each key to find all fingerprints within Hamming distance ``radius``.

    If two fingerprints differ in at most that many bits, some block differs in at most ``radius // BLOCKS``
    (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
    """
    bit_flips = (
        bits
        for n_bits in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_bits)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_flips]


class _BitCounter:
    """Builds the columns that count, for each of 64 bit positions, how many values have that bit set."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._n_values = 0
        self._digits: list[Column] = []
        self._names = (f"bits_{number}" for number in count())

    def add(self, values: list[Column]) -> Column:
        """Add values to the counter and return the bits set in more than half of all values so far."""
        self._n_values += len(values)
        carries, digits = self._named(values), []
        for position in range(self._n_values.bit_length()):
            terms, carries = carries + self._digits[position : position + 1], []
            while len(terms) > 1:
                n_added = max(2, len(terms) - len(terms) % 3)
                outputs = self._named(
                    [
                        bits
                        for i in range(0, n_added, 3)
                        for bits in _full_adder(*terms[i : i + 3])
                    ]
                )
                terms, carries = terms[n_added:] + outputs[::2], carries + outputs[1::2]
            digits += terms
        self._digits = digits
        return self._at_least(self._n_values // 2 + 1)

    def _at_least(self, threshold: int) -> Column:
        mask, name = F.lit(-1), next(self._names)
        for position, digit in enumerate(self._digits):
            mask = (
                digit.bitwiseAND(mask)
                if threshold >> position & 1
                else digit.bitwiseOR(mask)
            )
        # The explode forces Spark's codegen to start a new method.
        self.rows = self.rows.withColumn(name, F.explode(F.array(mask)))
        return F.col(name)

    def _named(self, values: list[Column]) -> list[Column]:
        """Project values as named columns so that each reference does not duplicate the whole expression."""
        columns = {next(self._names): value for value in values}
        self.rows = self.rows.withColumns(columns)
        return [F.col(name) for name in columns]


def _full_adder(
    a: Column, b: Column, carry_in: Column | None = None
) -> tuple[Column, Column]:
    """Return the bitwise sum and carry of two or three inputs."""
    partial_sum = a.bitwiseXOR(b)
    carry = a.bitwiseAND(b)
    if carry_in is None:
        return partial_sum, carry
    return partial_sum.bitwiseXOR(carry_in), carry.bitwiseOR(
        partial_sum.bitwiseAND(carry_in)
    )
