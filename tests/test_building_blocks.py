import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from tallydock.operators.delivery import deliver
from tallydock.operators.keys import with_surrogate_ids
from tallydock.runtime.scratch import (
    materialize,
    materialize_all,
    new_work_folder,
    releasing_scratch,
)
from tallydock.runtime.sizing import repartition_by_cost
from tallydock.sinks.store import TableStore
from tests.support.made_up_intake import read_files_recursively


def test_pointer_file_references_latest_export(spark, tmp_path):
    for row_count in (3, 2):
        with TableStore(spark, str(tmp_path)).commit() as txn:
            txn.export("numbers", spark.range(row_count).write.format("csv"))
    assert (
        spark.read.csv((tmp_path / "numbers.current").read_text().strip()).count() == 2
    )


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="made to fail"), store.commit() as txn:
        txn.append("fine", spark.range(3))
        txn.append(
            "broken", spark.range(3).where(F.raise_error("made to fail").isNull())
        )
    assert not store.has("fine")


def test_detects_concurrent_writer(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), store.commit() as slow_txn:
        slow_txn.append("numbers", spark.range(5))
        with store.commit() as fast_txn:
            fast_txn.append("numbers", spark.range(1))
    assert store.read("numbers").count() == 1


def test_work_folder_uses_checkpoint_dir_and_requires_it_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs://shared/"}
    )
    assert new_work_folder(configured_spark, "x").startswith("hdfs://shared/tallydock/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=cluster_context, conf={}), "x")


def test_job_releases_only_its_own_scratch_tables(spark):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    @releasing_scratch
    def job(spark):
        scratch_dfs = [
            materialize(existing_df, "one"),
            *materialize_all(two=existing_df, three=existing_df),
        ]
        assert all(map(files_exist, scratch_dfs))
        return scratch_dfs

    existing_df = materialize(spark.range(3), "earlier")
    assert not any(map(files_exist, job(spark))) and files_exist(existing_df)


def test_partition_count_scales_with_cost_and_is_at_least_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        repartition_by_cost(spark.range(n), F.lit(0.5), "id").rdd.getNumPartitions()
        for n in (1, 20 * cores)
    ]
    assert partition_counts == [cores, 10 * cores]


def test_surrogate_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    existing_ids_df = spark.createDataFrame([(500,), (None,)], "new_id bigint")
    first, second = (
        dict(
            with_surrogate_ids(
                spark.range(20_000).repartition(num_partitions),
                "new_id",
                ["id"],
                above=[existing_ids_df],
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert first == second and len(set(first.values())) == 20_000
    assert 500 < min(first.values()) and max(first.values()) < 500 + 30_000


def test_retried_file_does_not_overwrite_newer_delivery(spark, tmp_path):
    base_schema = "file_id bigint, destination string, target_name string"
    retried_df = spark.createDataFrame(
        [(1, "d", "a", b"old")], f"{base_schema}, payload binary"
    )
    history_df = spark.createDataFrame(
        [(1, "d", "a", "failed"), (2, "d", "a", "delivered")],
        f"{base_schema}, status string",
    )
    delivery = deliver(
        retried_df.drop("payload"), retried_df, ["file_id"], str(tmp_path), history_df
    )
    assert (
        delivery.manifest.first().status == "superseded"
        and read_files_recursively(tmp_path) == {}
    )
