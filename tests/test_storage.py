"""Tests for versioned tables, the database sink and the shared scratch directory."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from fieldobs.plans.exports import embedded_database_url
from fieldobs.sources import versioned
from fieldobs.sources.outputs import arranged_for, write_parquet
from fieldobs.sources.per_species import write_per_species
from fieldobs.sources.schemas import INT, TEXT, columns
from fieldobs.sources.scratch import (
    estimated_bytes,
    materialize,
    scratch_folder,
    shared_folder,
)
from fieldobs.sources.versioned import VersionedTable
from tests.building import file_mtimes
from tests.comparing import sorted_rows

SCHEMA = columns(name=TEXT, year=INT)


def open_table(spark, table_dir):
    return VersionedTable(spark, str(table_dir), SCHEMA, ["year"])


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    open_table(spark, tmp_path).append(
        spark.createDataFrame([("a", 1), ("b", 2), ("c", None), ("d", -3)], SCHEMA)
    )
    mtimes_before = file_mtimes(tmp_path)
    open_table(spark, tmp_path).replace(
        spark.createDataFrame([("e", 2), ("f", 1)], SCHEMA), partitions=[(2,), (None,)]
    )
    assert sorted_rows(open_table(spark, tmp_path).read()) == [
        ("a", 1),
        ("d", -3),
        ("e", 2),
        ("f", 1),
    ]
    assert sorted_rows(open_table(spark, tmp_path).read([(-3,), (9,)])) == [("d", -3)]
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 0, 2, 1, 2):
        open_table(spark, tmp_path).append(
            spark.createDataFrame([("a", batch_id)], SCHEMA), batch=batch_id
        )
    assert sorted_rows(open_table(spark, tmp_path).read()) == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
    ]


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MOST_FOLDERS", 3)
    for name in "abcdefg":
        open_table(spark, tmp_path).append(
            spark.sql(f"SELECT '{name}' AS name, 1 AS year")
        )
    table = open_table(spark, tmp_path)
    assert (table.version, len(table.paths())) == (7, 1)
    assert sorted_rows(table.read()) == [(name, 1) for name in "abcdefg"]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    open_table(spark, tmp_path).replace(spark.createDataFrame([("a", 1)], SCHEMA))
    with pytest.raises(SparkRuntimeException):
        open_table(spark, tmp_path).replace(
            spark.range(9).selectExpr(
                "if(id < 8, 'x', raise_error('no')) AS name", "1 AS year"
            )
        )
    spark.createDataFrame([("left over",)], "name string").write.parquet(
        str(tmp_path / "data/version=2/year=7")
    )
    assert sorted_rows(open_table(spark, tmp_path).read()) == [("a", 1)]
    open_table(spark, tmp_path).replace(spark.createDataFrame([("b", 2)], SCHEMA))
    assert sorted_rows(open_table(spark, tmp_path).read()) == [("b", 2)]


def test_stale_writer_fails_without_modifying_table(spark, tmp_path):
    stale_table = open_table(spark, tmp_path)
    assert stale_table.version == 0
    open_table(spark, tmp_path).append(spark.createDataFrame([("a", 1)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_table.append(spark.createDataFrame([("b", 1)], SCHEMA))
    assert sorted_rows(open_table(spark, tmp_path).read()) == [("a", 1)]


def test_only_large_species_partitions_are_split_across_tasks(spark, tmp_path):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "if(id % 100 = 0, 'rare', 'common') AS slug"
    )
    df = df.selectExpr("slug", "if(slug = 'rare', 8, 792) AS total")
    write_per_species(df, str(tmp_path), species_rows="total", rows_per_writer=100)
    assert len(list(tmp_path.glob("species=rare/*.csv"))) == 1
    assert len(list(tmp_path.glob("species=common/*.csv"))) > 1


def test_write_succeeds_when_concurrent_direct_write_finishes(spark, tmp_path):
    def wait_for_marker(marker):
        deadline = time.monotonic() + 60
        while not (tmp_path / marker).exists():
            if time.monotonic() > deadline:
                raise TimeoutError(marker)
            time.sleep(0.05)

    def block_until_released(batches):
        (tmp_path / "started").touch()
        wait_for_marker("released")
        yield from batches

    df = spark.range(0, 30, numPartitions=1).selectExpr("id", "id % 3 AS bucket")
    blocking_df = df.mapInArrow(block_until_released, df.schema).repartition(2, "id")
    with ThreadPoolExecutor(1) as pool:
        with arranged_for(df, ["bucket"], direct=True) as prepared_df:
            direct_df = write_parquet(prepared_df, str(tmp_path / "direct"), "bucket")
            write_future = pool.submit(
                write_parquet, blocking_df, str(tmp_path / "other"), "bucket"
            )
            wait_for_marker("started")
        (tmp_path / "released").touch()
        assert (
            sorted_rows(write_future.result())
            == sorted_rows(direct_df)
            == sorted_rows(df)
        )


def birds(spark, *rows):
    return spark.createDataFrame(rows, "name string, value double")


def test_size_estimates_stay_bounded_across_chained_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert estimated_bytes(df) < 2**63 and sorted_rows(df) == [(0,), (1,), (2,)]


def stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = stub_session("yarn", "hdfs:///shared/")
    first = scratch_folder(cluster_session, "job")
    second = scratch_folder(cluster_session, "job")
    assert first != second and first.startswith("hdfs:///shared/fieldobs-job-")


def test_cluster_never_falls_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(stub_session("yarn", None))
    with pytest.raises(RuntimeError, match="database.url"):
        embedded_database_url(
            stub_session("yarn", "hdfs:///shared"), "hdfs:///shared/database"
        )
