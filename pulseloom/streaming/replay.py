"""Replay an archived table through a streaming job to rebuild its outputs or test a change."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom import storage
from pulseloom.session import with_settings
from pulseloom.sources.tables import read_stream, read_table
from pulseloom.streaming.base import StreamJob

# Approximate per-core limits on the stored bytes and rows in a replay micro-batch. Bytes alone are a poor
# estimate of memory use: a reading takes over ten times its stored size in a sort or in the state store.
BATCH_BYTES_PER_CORE = 64 * 2**20
BATCH_ROWS_PER_CORE = 500_000

_ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


def replay(
    job: StreamJob,
    archive: str,
    *,
    min_batches: int = 3,
    order: str = "received_ms",
    landing: str | None = None,
    stream: DataFrame | None = None,
) -> None:
    """Replay an archive through a job, ordered by the ``order`` column, then finalize the job.

    The archive is delivered one slice at a time to a landing folder that the job reads as a stream. For a job
    with its own source, pass that ``stream`` and its empty ``landing`` folder. The job is stopped halfway
    and restarted from its checkpoint, so every replay also tests recovery.
    """
    spark = job.spark
    folder = storage.make_work_folder(spark, "replay")
    slice_paths = _split_into_slices(
        job, archive, f"{folder}/waiting", min_batches, order
    )
    if stream is None:
        landing = f"{folder}/landed"
        storage.make_folder(spark, landing)
        stream = read_stream(spark, landing, job.input_schema, recursiveFileLookup=True)
    midpoint = math.ceil(len(slice_paths) / 2)
    for run_paths in filter(None, (slice_paths[:midpoint], slice_paths[midpoint:])):
        _process_slices(job, stream, run_paths, landing)
    job.finish()


def _process_slices(
    job: StreamJob, stream: DataFrame, slice_paths: Sequence[str], landing: str
) -> None:
    """Run the job until it has processed the given slices, one per micro-batch.

    Folder moves are not atomic on object stores, so a slice is moved only while the query cannot be listing
    files: the first before the query starts, and each later one from within the preceding batch.
    """
    spark = job.spark
    pending_paths = iter(slice_paths)

    def move_next_slice() -> None:
        if slice_path := next(pending_paths, None):
            storage.move(spark, slice_path, f"{landing}/{_parse_slice_no(slice_path)}")

    move_next_slice()
    # Batch size scales with the core count, so shuffle and state partitions do too.
    with with_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        query = job.start(stream, after_batch=move_next_slice)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _split_into_slices(
    job: StreamJob, archive: str, folder: str, min_batches: int, order: str
) -> list[str]:
    spark = job.spark
    num_cores = spark.sparkContext.defaultParallelism
    df = read_table(spark, archive, job.input_schema)
    single_core_batches = max(
        storage.byte_size(spark, archive) / BATCH_BYTES_PER_CORE,
        df.count() / BATCH_ROWS_PER_CORE,
    )
    num_slices = max(min_batches, math.ceil(single_core_batches / num_cores), 1)
    percentiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = (
        df.agg(F.percentile_approx(order, percentiles)).first()[0]
        if percentiles
        else None
    )
    slice_no = F.expr(_build_slice_search_sql(order, boundaries or [], 0))
    if boundaries and job.ties_in_any_order:
        slice_no += _slice_offset_for_ties(order, boundaries)
    sliced_df = df.withColumn("slice", slice_no)
    # Each slice gets at most one file per core, regardless of the archive's order. Salting the hash with the
    # row's position in the archive prevents skew even when there are many duplicates.
    bucket = F.pmod(F.xxhash64(order, *_ROW_POSITION_COLUMNS), num_cores)
    # Use one task per output file. Allowing one more concurrent writer than needed lets a task stream its rows;
    # otherwise it would buffer them all to sort by slice.
    partition_id = (F.col("slice") * num_cores + bucket).cast("int")
    write_settings = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    # A task that shuffles into hundreds of partitions buffers its whole input, so split the scan into as many tasks.
    scan_settings = {"spark.sql.files.minPartitionNum": str(num_slices * num_cores)}
    with with_settings(spark, write_settings | scan_settings):
        sliced_df.repartitionById(
            num_slices * num_cores, partition_id
        ).write.partitionBy("slice").parquet(folder)
    return sorted(storage.glob_paths(spark, f"{folder}/slice=*"), key=_parse_slice_no)


def _build_slice_search_sql(
    order: str, boundaries: Sequence[int], first_slice: int
) -> str:
    """Build a SQL expression that finds a row's slice by binary search over the slice boundaries."""
    if not boundaries:
        return str(first_slice)
    mid = len(boundaries) // 2
    left_sql = _build_slice_search_sql(order, boundaries[:mid], first_slice)
    right_sql = _build_slice_search_sql(
        order, boundaries[mid + 1 :], first_slice + mid + 1
    )
    return f"IF(`{order}` <= {boundaries[mid]}, {left_sql}, {right_sql})"


def _slice_offset_for_ties(order: str, boundaries: Sequence[int]) -> Column:
    """Return a slice offset that spreads the rows of a repeated boundary value over one slice per occurrence."""
    tie_cases = [
        F.when(F.col(order) == value, num_slices)
        for value, num_slices in Counter(boundaries).items()
        if num_slices > 1
    ]
    # This hash must differ from the file bucket hash, or a slice would fill only some of its files.
    return (
        F.pmod(F.hash(*_ROW_POSITION_COLUMNS), F.coalesce(*tie_cases, F.lit(1)))
        if tie_cases
        else F.lit(0)
    )


def _parse_slice_no(folder: str) -> int:
    return int(folder.rpartition("=")[2])
