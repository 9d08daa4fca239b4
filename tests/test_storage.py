"""Tests for the shared checkpoint directory and the escaping of paths derived from data."""

from pathlib import Path, PurePosixPath
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseloom import storage
from pulseloom.execution import materialize, run_concurrently
from pulseloom.paths import escape_path, unescape_path
from pulseloom.sources.tables import read_messages
from tests.support import table

NAME_FRAGMENTS = st.lists(
    st.sampled_from(
        ["/", ".", "..", "_", ".json", "%FF", "%", "+", " ", "a", "é", "😀", "*", "\n"]
    )
)


def mock_spark_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = mock_spark_session("yarn", "hdfs:///scratch/")
    assert storage.get_shared_folder(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark_session(master, None))


def test_materialize_checkpoints_to_shared_folder(spark):
    materialized_df = materialize(
        spark.range(3).select(F.expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    assert materialized_df.collect() == materialized_df.select("*").collect()
    assert list(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


@pytest.mark.parametrize(("files", "is_spread"), [(1, True), (16, False)])
def test_read_messages_repartitions_only_when_too_few_files_for_cores(
    spark, tmp_path, files, is_spread
):
    bodies_df = spark.range(0, 20_000, numPartitions=files).selectExpr(
        "id", "md5(string(id)) AS body"
    )
    bodies_df.write.parquet(str(tmp_path / "landed"))
    messages_df = read_messages(spark, str(tmp_path / "landed"), bodies_df.schema)
    assert (
        "Repartition" in messages_df._jdf.queryExecution().analyzed().toString()
    ) == is_spread
    assert messages_df.select(F.spark_partition_id()).distinct().count() > 1


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(names=st.lists(NAME_FRAGMENTS.map("".join), min_size=20, max_size=40))
def test_escaped_paths_round_trip_without_hidden_names_or_collisions(spark, names):
    paths = [PurePosixPath(escape_path(name)) for name in names]
    assert not any(segment[0] in "/._" for path in paths for segment in path.parts)
    assert set(paths).isdisjoint(parent for path in paths for parent in path.parents)
    unescaped_df = table(spark, "path string", [(str(path),) for path in paths]).select(
        unescape_path(F.col("path"))
    )
    assert [row[0] for row in unescaped_df.collect()] == names
