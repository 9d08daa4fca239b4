"""Build a sorted index of captures across archives using an external merge sort.

Each input task sorts its captures into a run in the shared directory. All runs are range-partitioned on the
same sampled boundary keys, and one task per shard merges that shard's run segments using a loser tree.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pulseloom.execution import materialize, repartition_across_cores
from pulseloom.llm.columnar import as_lists, offsets

SAMPLES_PER_SHARD = 16

_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalise a URL into a SURT-style key that sorts by domain, such as ``org,example)/a?x=1``.

    Lowercases the URL, strips the scheme, user info, ``www``, default ports and fragment, and sorts query parameters.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL, group) for group in (1, 2, 3, 4)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    key = F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def build_capture_index(
    records: DataFrame, captures_per_shard: int = 50_000
) -> DataFrame:
    """Sort ``records`` (``url``, ``fetched_ms``, ``archive``, ``offset``) by ``url_key`` and fetch time.

    Ordered by ``shard`` and ``position``, the result lists each URL's captures together, oldest first.
    Other columns pass through, except ``payload`` and any whose names collide with generated columns. A
    frequently captured URL can span several shards. The driver collects one key per shard.

    A null URL gets an empty key, and null timestamps sort first. Ties are broken by archive and offset.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    keyed = records.drop("payload", "shard", "position", "sort_key").withColumn(
        "url_key", url_key(F.col("url"))
    )
    sort_key = F.concat_ws(
        " ",
        "url_key",
        _to_sortable_hex("fetched_ms"),
        "archive",
        _to_sortable_hex("offset"),
    )
    runs = materialize(
        keyed.withColumn("sort_key", sort_key.cast("binary")).sortWithinPartitions(
            "sort_key"
        )
    )
    n_captures = runs.count()
    n_shards = max(
        records.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_captures / captures_per_shard),
    )
    boundaries = records.sparkSession.sparkContext.broadcast(
        _sample_shard_boundaries(runs, n_captures, n_shards)
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches:
            shard_ids = [
                bisect_left(boundaries.value, key)
                for key in run["sort_key"].to_pylist()
            ]
            shards, lengths = np.unique(
                np.array(shard_ids, np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"shard": shards, "stretch": as_lists(lengths, run.to_struct_array())}
            )

    segments = runs.mapInArrow(
        split_runs,
        StructType().add("shard", "long").add("stretch", ArrayType(runs.schema)),
    )
    output_schema = (
        StructType([*keyed.schema])
        .add("shard", "long")
        .add("position", "long")
        .toNullable()
    )
    return (
        repartition_across_cores(segments, "shard")
        .groupBy("shard")
        .applyInArrow(_merge_shard, output_schema)
    )


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs using a loser tree (Knuth, vol. 3, 5.4.1). Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner only repeats the
    comparisons on its path to the root: one per level.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple[bool, Item | None, int]:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    n_runs = len(iterators)
    winners = [None] * n_runs + [next_entry(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run = winners[1] if n_runs else (True, None, 0)
    while not is_exhausted:
        yield item
        winner = next_entry(run)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, item, run = winner


def _to_sortable_hex(column: str) -> Column:
    """Encode a signed integer as 16 hex digits that preserve its sort order."""
    return F.lpad(
        F.hex(F.coalesce(F.col(column).cast("long").bitwiseXOR(-(2**63)), F.lit(0))),
        16,
        "0",
    )


def _sample_shard_boundaries(
    runs: DataFrame, n_captures: int, n_shards: int
) -> list[bytes]:
    def take_every_nth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.arange(len(batch) - 1, -1, -SAMPLES_PER_SHARD))
            for batch in batches
        )

    step = max(1, n_captures // (n_shards * SAMPLES_PER_SHARD))
    sample = (
        runs.select("sort_key")
        .filter(F.pmod(F.xxhash64("sort_key"), step) == 0)
        .orderBy("sort_key")
    )
    return sorted(
        {
            bytes(key)
            for (key,) in sample.mapInArrow(take_every_nth, sample.schema).collect()
        }
    )


def _merge_shard(stretches: pa.Table) -> pa.Table:
    captures = pa.Table.from_struct_array(pc.list_flatten(stretches["stretch"]))
    keys = list(zip(captures["sort_key"].to_pylist(), range(len(captures))))
    bounds = offsets(pc.list_value_length(stretches["stretch"]).to_numpy())
    order = [
        row
        for _, row in merge_runs([keys[start:stop] for start, stop in pairwise(bounds)])
    ]
    columns = {
        name: captures[name].take(order)
        for name in captures.column_names
        if name != "sort_key"
    }
    position_columns = {
        "shard": pa.repeat(stretches["shard"][0], len(order)),
        "position": np.arange(len(order)),
    }
    return pa.table(columns | position_columns)
