"""Plain text readers that produce one row per line or one row per file."""

from collections.abc import Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from fieldobs.sources.scratch import materialize

# Spark reports URI-encoded file names, where '+' is a literal and must not be decoded as a space.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def with_line_no(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` that runs across files in path order, regardless of how Spark splits them.

    Rows are numbered within each split, then shifted by a per-split offset. Only the offsets table (one row per split)
    goes through the unpartitioned window that Spark warns about. Plans that never use ``line_no`` skip this work.
    """
    indexed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _id",
    )
    offsets_df = (
        indexed_df.groupBy("_file", "_block")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .selectExpr(
            "_file",
            "_block",
            "sum(_rows) OVER (ORDER BY _file, _block) - _last_id AS _offset",
        )
    )
    numbered_df = indexed_df.join(offsets_df, ["_file", "_block"], "left").withColumn(
        "line_no", expr("_id + _offset")
    )
    return numbered_df.drop("_file", "_block", "_id", "_offset")


def read_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read UTF-8 files as rows of ``line_no``, ``file_name`` and ``line``, including blank lines."""
    scan_df = spark.read.text(path, lineSep=line_break)
    return with_line_no(scan_df.selectExpr(_FILE_NAME_EXPR, "value AS line"))


def stream_lines(
    spark: SparkSession, folder: str, options: Mapping[str, int]
) -> DataFrame:
    """Stream incoming files as rows of ``file_name`` and ``line``. A file never spans micro-batches, however large."""
    scan_df = spark.readStream.options(**options).text(folder, lineSep="\n")
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return scan_df.selectExpr(
        _FILE_NAME_EXPR, line_expr, "_metadata.file_block_start AS _block"
    )


def stream_paths(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``path`` of each non-empty incoming file, once per split, without reading its content."""
    schema_ddl = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.load(
        folder, "binaryFile", schema_ddl, maxFilesPerTrigger=files_per_batch
    ).select("path")


def with_position_in_file(batch_df: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based line number within each file, to a micro-batch from ``stream_lines``."""
    indexed_df = materialize(batch_df.withColumn("_id", monotonically_increasing_id()))
    offset_expr = (
        "sum(_rows) OVER (PARTITION BY file_name ORDER BY _block) - _last_id AS _offset"
    )
    splits_df = indexed_df.groupBy("file_name", "_block").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    joined_df = indexed_df.join(
        splits_df.selectExpr("file_name", "_block", offset_expr),
        ["file_name", "_block"],
    )
    return joined_df.selectExpr("file_name", "line", "_id + _offset AS place")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a directory as one row of ``file_name`` and ``body``.

    Spark scans skip empty files, but an empty download must be distinguishable from a missing one, so
    the file names come from the scan's existing file listing.
    """
    scan_df = spark.read.text(folder, wholetext=True)
    file_names = pa.array(
        [unquote(path.rpartition("/")[2]) for path in scan_df.inputFiles()], pa.string()
    )
    files_df = spark.createDataFrame(pa.table({"file_name": file_names}))
    bodies_df = scan_df.selectExpr(_FILE_NAME_EXPR, "value")
    return files_df.join(bodies_df, "file_name", "left").selectExpr(
        "file_name", "coalesce(value, '') AS body"
    )
