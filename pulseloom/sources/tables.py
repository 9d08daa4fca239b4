"""Batch and streaming readers for Parquet tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseloom import schemas, storage

# Below this size, a table with few Parquet files may have too few row groups to use all cores.
REPARTITION_THRESHOLD_BYTES_PER_CORE = 128 * 2**20


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES`` from a data folder."""
    return read_table(spark, table_location(data_dir, name), schemas.TABLES[name])


def load_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw message table like ``load``, repartitioning it for parsing if needed."""
    return read_messages(spark, table_location(data_dir, name), schemas.TABLES[name])


def read_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.schema(schema).parquet(location)


def read_messages(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read raw messages, repartitioning them for parsing if needed."""
    return repartition_scan(read_table(spark, location, schema), location)


def repartition_scan(df: DataFrame, location: str) -> DataFrame:
    """Increase a scan's parallelism before work that costs far more than the scan, such as parsing.

    A small table with fewer files than cores is repartitioned across all cores. Other tables keep
    their input partitioning to avoid a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.byte_size(spark, location)
        < cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
    )
    return (
        df.repartition(cores)
        if is_small and storage.file_count(spark, location) < cores
        else df
    )


def read_stream(
    spark: SparkSession, location: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files from a folder, passing options such as ``maxBytesPerTrigger`` to the reader."""
    return spark.readStream.schema(schema).options(**options).parquet(location)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)
