"""Test table publishing and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.rows import day
from tidemark.sources import files
from tidemark.sources.scratch import (
    materialize,
    materialize_partitioned,
    scratch_scope,
    get_scratch_root,
)
from tidemark.sources.store import Table, TableStore, weekly_table

UNPARTITIONED_TABLE = Table("plain")
WEEKLY_TABLE = weekly_table("weekly", "date")


def create_amounts_df(spark, *rows):
    return spark.createDataFrame(rows, "date date, amount bigint")


def test_writes_are_invisible_until_committed_and_old_versions_are_retained(
    spark, tmp_path
):
    root = str(tmp_path)
    store = TableStore(spark, root)
    store.publish(UNPARTITIONED_TABLE, spark.range(1))
    store.replace(UNPARTITIONED_TABLE, spark.range(5))
    assert TableStore(spark, root).read(UNPARTITIONED_TABLE).count() == 1

    store.commit(reason="more rows")
    assert TableStore(spark, root).read(UNPARTITIONED_TABLE).count() == 5
    assert TableStore(spark, root).notes == {"reason": "more rows"}
    assert TableStore(spark, root, version=1).read(UNPARTITIONED_TABLE).count() == 1
    assert store.obsolete_folders() == TableStore(spark, root, version=1).paths(
        UNPARTITIONED_TABLE
    )
    assert store.obsolete_folders(keep_versions=2) == []


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upsert_writes_only_changes(spark, tmp_path):
    def sum_by_date(df):
        return df.groupBy("date").agg(F.sum("amount").alias("amount"))

    store = TableStore(spark, str(tmp_path))
    totals_table = weekly_table("totals", "date", combine=sum_by_date)
    store.append(
        totals_table,
        create_amounts_df(spark, (day(0), 1), (day(7), 2), (day(8), 3), (None, 4)),
    )
    initial_paths = set(store.paths(totals_table))
    store.append(
        totals_table, create_amounts_df(spark, (day(7), 4), (day(7), 6), (day(14), 20))
    )

    expected = [(day(0), 1), (day(7), 12), (day(8), 3), (day(14), 20), (None, 4)]
    assert_same_rows(store.read(totals_table), expected)
    assert initial_paths < set(store.paths(totals_table))
    written_df = spark.read.parquet(*set(store.paths(totals_table)) - initial_paths)
    assert_same_rows(written_df, [(day(7), 10), (day(14), 20)])


def test_store_opens_latest_version(spark, tmp_path):
    for expected_version in range(19):
        store = TableStore(spark, str(tmp_path))
        assert store.version == expected_version
        store.commit()


def test_appends_are_compacted_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.sources.store.MAX_FOLDERS_PER_TIER", 2)
    store = TableStore(spark, str(tmp_path))
    added_rows = [(day(d), d) for d in (7, 0, 1, 2, 3)]
    for row in added_rows:
        store.append(WEEKLY_TABLE, create_amounts_df(spark, row))
    assert_same_rows(store.read(WEEKLY_TABLE), added_rows)
    assert len(store.paths(WEEKLY_TABLE)) == 3


def test_read_added_returns_only_new_rows_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidemark.sources.store.MAX_FOLDERS_PER_TIER", 1)
    TableStore(spark, str(tmp_path)).publish(
        WEEKLY_TABLE, create_amounts_df(spark, (day(0), 1))
    )
    store = TableStore(spark, str(tmp_path))
    added_rows = [(day(1), 2), (day(7), 3), (None, 4)]
    store.replace(UNPARTITIONED_TABLE, spark.range(1))
    assert store.read_added(WEEKLY_TABLE).isEmpty()

    store.append(WEEKLY_TABLE, create_amounts_df(spark, *added_rows))
    assert len(store.paths(WEEKLY_TABLE)) == 3
    assert_same_rows(store.read_added(WEEKLY_TABLE), added_rows)


def test_reading_unpublished_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read(UNPARTITIONED_TABLE)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        folder = materialize(spark.range(3)).inputFiles()[0].rpartition("/")[0]
        assert get_scratch_root(spark).removeprefix("file:") in folder
        assert files.list_names(spark, folder)
    assert not files.list_names(spark, folder)
    assert unscoped_df.count() == 3


def test_materialize_partitioned_preserves_rows_and_restores_config(spark):
    df = spark.createDataFrame(
        [("a", 1), (None, 2), ("a", 1)], "kind string, amount bigint"
    )
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with scratch_scope():
        partitioned_df = materialize_partitioned(df.coalesce(1), ["kind"], groups=2)
        written_files = partitioned_df.inputFiles()
        assert_same_rows(partitioned_df, df)
        assert (
            materialize_partitioned(df.limit(0), ["kind"], groups=2)
            .where("kind = 'a'")
            .isEmpty()
        )
    assert [files.exists(spark, file) for file in written_files] == [False, False]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert get_scratch_root(configured_spark) == "hdfs:///shared"
