"""Skew-resistant window operations for groups that may be too large for one task.

A standard window shuffles an entire group to one task. These operators instead range-partition the rows into
evenly sized chunks and apply the window within each chunk. State from earlier chunks is joined in from a
carry-over table with at most one row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from fieldobs.sources.scratch import materialize

_ROWS_PER_STRETCH = 100_000


def with_ordered_chunk_id(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``chunk``, which is non-decreasing along ``order``."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("chunk", spark_partition_id())
    )


def with_previous_row(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``order`` and ``columns`` from the key's previous row, or null for its first."""
    chunks = with_ordered_chunk_id(rows, [key, *order])
    row_struct = struct(*order, *columns)
    carry = lag("_summary").over(Window.partitionBy(key).orderBy("chunk"))
    windowed = chunks.withColumn(
        "previous",
        lag(row_struct).over(Window.partitionBy("chunk", key).orderBy(*order)),
    )
    joined = _with_chunk_carry(windowed, chunks, key, F.max(row_struct), carry)
    return joined.withColumn("previous", coalesce("previous", "_carry")).drop(
        "chunk", "_carry"
    )


def with_running_total(
    rows: DataFrame, key: str, order: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add column ``name``: the running total of ``amount`` per key, including the current row and its ties."""
    chunks = with_ordered_chunk_id(rows, [key, *order])
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed = chunks.withColumn(
        name, F.sum(amount).over(Window.partitionBy("chunk", key).orderBy(*order))
    )
    joined = _with_chunk_carry(
        windowed, chunks, key, F.sum(amount), F.sum("_summary").over(preceding_window)
    )
    return joined.withColumn(name, expr(f"{name} + coalesce(_carry, 0)")).drop(
        "chunk", "_carry"
    )


def with_neighbouring_rows(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], reach: int
) -> DataFrame:
    """Add ``around``: an array of ``order`` and ``columns`` for the key's rows at offsets ``-reach`` to ``reach``.

    Offsets beyond the key's first or last row are null. ``order`` must have no ties. The rows are numbered and split
    into fixed-size buckets, each padded with ``reach`` rows from both adjacent buckets.
    """
    numbered = with_running_total(
        rows.withColumn("_one", lit(1)), key, order, "_one", "_place"
    )
    first_bucket, row_bucket, last_bucket = (
        f"(_place + {shift}) DIV {_ROWS_PER_STRETCH}" for shift in (0, reach, 2 * reach)
    )
    window = Window.partitionBy(key, "_stretch").orderBy("_place")
    neighbours = array(
        *(
            lead(struct(*order, *columns), offset).over(window)
            for offset in range(-reach, reach + 1)
        )
    )
    return (
        numbered.withColumn(
            "_stretch", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
        )
        .withColumn("around", neighbours)
        .filter(f"_stretch = {row_bucket}")
        .drop("_one", "_place", "_stretch")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``rank``.

    Spark applies the group limit in each task before the shuffle, so no task receives all rows of a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {count}")


def _with_chunk_carry(
    windowed: DataFrame, chunks: DataFrame, key: str, summary: Column, carry: Column
) -> DataFrame:
    """Add ``_carry`` to rows whose key starts in an earlier chunk; each chunk has at most one such key."""
    carry_by_chunk = (
        chunks.groupBy("chunk", key)
        .agg(summary.alias("_summary"))
        .select(
            col("chunk").alias("_chunk"), col(key).alias("_key"), carry.alias("_carry")
        )
        .filter("_carry IS NOT NULL")
    )
    return windowed.join(
        carry_by_chunk, expr(f"chunk = _chunk AND {key} <=> _key"), "left"
    ).drop("_chunk", "_key")
