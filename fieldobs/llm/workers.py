"""Helpers for sending tokenizer files and size-bounded batches of text to the Python workers."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldobs.llm.arrays import iter_bounded_slices
from fieldobs.sources.shipping import ship_package

# Bytes of text that a task processes at a time. Its intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASKS_PER_PARTITION = 4


def configure_text_session(spark: SparkSession) -> None:
    """Ship the package and default to small Arrow batches, since several copies of each batch are held in memory."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file, by default from ``TOKENIZER_DIR``. Only the submitting machine needs the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer's path, or set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that it needs no Python workers and has a known size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_groups_round_robin(
    df: DataFrame, group_id: Column, num_groups: int
) -> DataFrame:
    """Assign integer group ids below ``num_groups`` round-robin to a bounded number of partitions, avoiding hash skew."""
    num_partitions = min(
        num_groups,
        _TASKS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartitionById(max(num_partitions, 1), group_id)


def group_round_robin(df: DataFrame, group_column: str, num_groups: int) -> GroupedData:
    """Group by an integer id below ``num_groups``, partitioning with ``repartition_groups_round_robin``."""
    return repartition_groups_round_robin(df, col(group_column), num_groups).groupBy(
        group_column
    )


def sanitize_text(column: str) -> Column:
    """Convert a column to the non-null, valid UTF-8 strings that workers expect."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes``, releasing unused Arrow memory after each slice."""
    for chunk in iter_bounded_slices(pc.binary_length(texts).to_numpy(), target_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, struct_column)
    return struct_df.withColumns(
        {
            name: col(temp_column)[name]
            for name in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_text_columns(
    docs: DataFrame, text: str, schema_ddl: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``compute`` to each slice of texts, without a shuffle."""
    configure_text_session(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts):
                values = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(texts[chunk]), fields)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)

    # Mark the UDF nondeterministic so that Catalyst doesn't evaluate it again for a filter on its result.
    return with_struct_fields(
        docs, compute_columns.asNondeterministic()(sanitize_text(text))
    )
