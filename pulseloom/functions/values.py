"""General-purpose validation and ID expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that gateways write for a missing message field.
NOT_AVAILABLE = "NA"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *[F.when(condition, None).otherwise(name) for name, condition in checks.items()]
    )


def deterministic_uuid(*keys: Column | str) -> Column:
    """Hash the keys into a UUID-formatted ID that is stable across retries and reruns."""
    digest = F.md5(F.to_json(F.struct(*keys)))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def search_sorted(sorted_values: Sequence[int], column: str) -> Column:
    """Binary search ascending ``sorted_values`` for the count of values <= the column's value; 0 for null."""
    if not sorted_values:
        return F.lit(0)
    sorted_array = F.expr(
        f"array({', '.join(f'{number}L' for number in sorted_values)})"
    )
    strides = [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride - 1) <= F.col(column), index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance_index)
