"""Tests for replaying an archive through a streaming job."""

import time

from pyspark.sql import DataFrame

from pulseloom import storage
from pulseloom.streaming.base import Step, StreamJob
from pulseloom.streaming.replay import replay


class PassthroughJob(StreamJob):
    input_schema = "received_ms bigint"

    def process(self, batch_df: DataFrame, step: Step) -> None:
        step.write_table(
            "copies",
            batch_df.selectExpr("received_ms", f"{step.output.batch} AS batch_no"),
        )

    def result(self) -> DataFrame:
        return self.read_output("copies", "received_ms bigint, batch_no int")


def test_replay_preserves_batch_boundaries_with_non_atomic_moves(
    spark, tmp_path, monkeypatch
):
    original_move = storage.move

    def move_non_atomically(session, source, target):
        storage.make_folder(session, target)
        for file in storage.glob_paths(session, f"{source}/*.parquet"):
            original_move(session, file, f"{target}/{file.rpartition('/')[2]}")
            time.sleep(0.3)

    monkeypatch.setattr(storage, "move", move_non_atomically)
    archive = str(tmp_path / "archive")
    job = PassthroughJob(spark, str(tmp_path / "job"))
    spark.range(600).selectExpr("id * 7 % 600 AS received_ms").write.parquet(archive)
    replay(job, archive, min_batches=5)

    timestamps, batch_ids = zip(*sorted(job.result().collect()))
    assert timestamps == tuple(range(600))
    assert list(batch_ids) == sorted(batch_ids)
    assert set(batch_ids) == set(range(5))
