"""File system utilities for any location Spark can access, including the cluster's shared folder."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="pulseloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_work_folder(spark: SparkSession, label: str) -> str:
    """Create a unique folder inside the shared folder. It is deleted when the application exits."""
    location = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    fs, path = _open(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents."""
    fs, path = _open(spark, location)
    fs.mkdirs(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing folder."""
    fs, path = _open(spark, location)
    return fs.isDirectory(path)


def qualify(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path with its scheme."""
    fs, path = _open(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a path or glob pattern."""
    fs, path = _open(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def byte_size(spark: SparkSession, pattern: str) -> int:
    """Return the number of bytes stored under a path or glob pattern."""
    return sum(
        summary.getLength() for summary in _get_content_summaries(spark, pattern)
    )


def file_count(spark: SparkSession, pattern: str) -> int:
    """Return the number of files stored under a path or glob pattern."""
    return sum(
        summary.getFileCount() for summary in _get_content_summaries(spark, pattern)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, path = _open(spark, source)
    if not fs.rename(path, _open(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    fs, path = _open(spark, location)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_content_summaries(spark: SparkSession, pattern: str) -> list:
    fs, path = _open(spark, pattern)
    return [
        fs.getContentSummary(status.getPath()) for status in fs.globStatus(path) or []
    ]


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
