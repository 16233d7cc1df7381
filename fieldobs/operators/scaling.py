"""Helpers for increasing parallelism and avoiding repeated computation."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

Item = TypeVar("Item")
Result = TypeVar("Result")


def repartition_scan(scan_df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Select ``required_columns`` from a small or unsplittable file scan and repartition across all cores.

    A scan with at least half as many partitions as cores is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    projected = scan_df.selectExpr(*required_columns)
    return (
        projected.repartition(parallelism)
        if projected.rdd.getNumPartitions() < parallelism / 2
        else scan_df
    )


def over_all_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores; Spark would otherwise use only one or two tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst pushes filters and join conditions below the projection that defines a column, inlining its
    expression at every reference. Passing the values through a generator blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
