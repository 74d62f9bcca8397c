"""Tests for materializing intermediate results in the shared scratch directory."""

import time

from hourbook.sources.storage import (
    materialize,
    materialize_with_shuffle_cleanup,
    materialize_steps,
)
from tests.support import collect_sorted


def test_materialize_steps_retains_only_input_and_latest_result(
    spark, tmp_path, monkeypatch
):
    scratch_paths = (f"{tmp_path}/{index}" for index in range(9))
    monkeypatch.setattr(
        "hourbook.sources.storage.scratch_folder", lambda *_: next(scratch_paths)
    )
    dir_listings = []

    def double_ids(df):
        dir_listings.append(sorted(path.name for path in tmp_path.iterdir()))
        return df.selectExpr("2 * id as id")

    input_df = materialize(spark.range(3))
    assert collect_sorted(materialize_steps(input_df, [double_ids] * 4)) == [
        (0,),
        (16,),
        (32,),
    ]
    assert dir_listings == [["0"], ["0", "1"], ["0", "2"], ["0", "3"]]
    assert collect_sorted(materialize_steps(input_df, [])) == [(0,), (1,), (2,)]


def test_materialized_result_is_readable_after_shuffle_cleanup(spark):
    def list_shuffle_files() -> set[str]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            path
            for path in disk_manager.getAllFiles().mkString("|").split("|")
            if "shuffle_" in path
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 30
    counts_df = (
        spark.range(1000, numPartitions=4)
        .selectExpr("id % 2 as id")
        .groupBy("id")
        .count()
    )
    materialized_df = materialize_with_shuffle_cleanup(counts_df)
    while list_shuffle_files() - initial_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    assert (
        collect_sorted(materialized_df)
        == collect_sorted(counts_df)
        == [(0, 500), (1, 500)]
    )
    assert list_shuffle_files() - initial_files
