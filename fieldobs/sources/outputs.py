"""Helpers for writing outputs that overwrite those of a previous run."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from fieldobs.sources import filesystem

# Maximum number of partition directories a task may write to concurrently.
MOST_OPEN_FOLDERS = 16

# Threads share a session, so the first direct write overrides this setting and the last write of any kind restores it.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_writes_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()
_previous_max_open_files: dict[SparkSession, str] = {}


def replacing(
    rows: DataFrame, path: str, *, keep_other_partitions: bool = False
) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` contains anything other than a previous output."""
    filesystem.check_replaceable(rows.sparkSession, path)
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    return rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


@contextmanager
def arranged_for(
    rows: DataFrame, partition_by: Sequence[str], *, direct: bool
) -> Iterator[DataFrame]:
    """Yield ``rows`` prepared for a write partitioned by ``partition_by``. Run the write inside this context.

    Rows are rebalanced on the partition columns to reduce the file count. For up to ``MOST_OPEN_FOLDERS`` partitions,
    ``direct`` can skip the shuffle and sort: each task keeps one file open per partition instead.
    """
    with writing_folders(rows.sparkSession, direct=direct):
        yield (
            rows.hint("rebalance", *partition_by)
            if partition_by and not direct
            else rows
        )


@contextmanager
def writing_folders(spark: SparkSession, *, direct: bool = False) -> Iterator[None]:
    """Prevent the concurrent file writer limit, which ``direct`` raises, from dropping during a partitioned write.

    A write planned under the raised limit skips the partition sort, and fails if it runs under the original limit.
    """
    with _writes_lock:
        if direct and spark not in _previous_max_open_files:
            _previous_max_open_files[spark] = spark.conf.get(_OPEN_FILES_SETTING)
            # Add one because Spark falls back to sorting as soon as the limit is reached.
            spark.conf.set(_OPEN_FILES_SETTING, MOST_OPEN_FOLDERS + 1)
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                if spark in _previous_max_open_files:
                    spark.conf.set(
                        _OPEN_FILES_SETTING, _previous_max_open_files.pop(spark)
                    )


def write_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when writing a large output."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    with writing_folders(rows.sparkSession):
        replacing(rows, path).parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it hasn't been written yet."""
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst recognizes as empty and prunes from any query plan."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).filter("false").selectExpr(*null_exprs)
