"""Read and write standard quoted CSV and TSV. Written values round-trip unchanged."""

import csv
import logging
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fieldobs.operators.scaling import with_columns_evaluated_once
from fieldobs.sources import filesystem
from fieldobs.sources.csv_layouts import DELIVERY_COLUMNS, CsvFormat, cast_text
from fieldobs.sources.csv_records import read_records
from fieldobs.sources.outputs import replacing
from fieldobs.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel is a Unicode noncharacter.
_NULL_SENTINEL = chr(0xFFFE)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_options(separator: str) -> dict[str, str]:
    """Return options for Spark's CSV reader, which reads each file in one task and so only suits moderate file sizes."""
    field_options = {"sep": separator, "escape": '"', "nullValue": _NULL_SENTINEL}
    return {
        **field_options,
        "header": "true",
        "multiLine": "true",
        "enforceSchema": "false",
    }


def write_options(separator: str) -> dict[str, str]:
    return {
        "sep": separator,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        # Skip checksum files on the local file system: they would make the output unreadable after a manual edit.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    """Return the header fields of a file, or of a directory's first non-empty file in name order."""
    files = sorted(spark.read.text(path).inputFiles())
    line = next(
        filter(
            None, (filesystem.read_first_line(spark, unquote(file)) for file in files)
        ),
        "",
    )
    return next(
        csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")], delimiter=separator)
    )


def column_names(
    header: list[str],
    path: str,
    schema: StructType,
    renames: Mapping[str, str],
    spare: Sequence[str] = DELIVERY_COLUMNS,
) -> list[str]:
    """Rename and normalize a header's columns. Raise if a schema column is missing, unless it is listed in ``spare``."""
    names = [
        renames.get(name, name).strip().lower().replace(" ", "_") for name in header
    ]
    if missing := [name for name in schema.names if name not in (*names, *spare)]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return names


def parse_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    separator: str = ",",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse every record in a file or directory of any size, skipping blank lines.

    Returns the ``file``, a 1-based ``record_no``, the typed ``row`` and, for invalid records, the ``problem`` and raw
    ``text``. In order of precedence, the problems are 'other_header', 'quoting', 'field_count' and 'bad_value'.

    The first file must have a header. Later files either have their own or use the first file's layout. Columns are
    resolved by name after applying ``renames``, ignoring order and extra columns and normalizing case and spaces
    ('Scientific name'). A column missing from the first file raises an error, while one missing from a later file flags
    all of that file's records as 'other_header'. Only delivery metadata columns are optional: ``line_no`` defaults to
    the record number and ``received_at`` to the file's modification time. Without a schema, the first file's columns
    are read as strings.
    """
    header = read_header(spark, path, separator)
    if schema is None:
        names = [
            name or f"column_{position}" for position, name in enumerate(header, 1)
        ]
        schema = StructType([StructField(name, StringType()) for name in names])
    else:
        names = column_names(header, path, schema, renames or {})
    return _parse_records(
        spark, path, CsvFormat(schema, separator, renames or {}, header, names)
    )


def parse_deliveries(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    separator: str,
    renames: Mapping[str, str],
    line_offset: int = 0,
) -> DataFrame:
    """Parse files like ``parse_delimited``, except that each needs its own header and missing columns never raise.

    ``line_no`` defaults to the record number plus ``line_offset``. File names are treated as literals, not globs.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    return _parse_records(
        spark, escaped_paths, CsvFormat(schema, separator, renames), line_offset
    )


def validate_records(parsed_df: DataFrame) -> DataFrame:
    """Raise on structurally malformed records, and warn about values that failed to cast and became null."""
    by_problem = parsed_df.filter("problem IS NOT NULL").groupBy("problem")
    for problem, count, first in sorted(
        by_problem.agg(F.count("*"), expr("min(struct(record_no, file))")).collect()
    ):
        message = f"{count} records have the problem '{problem}', first record {first.record_no} in {first.file}"
        if problem != "bad_value":
            raise ValueError(
                f"{message}; the conversion job can set such records aside"
            )
        log.warning("%s; those values are read as null", message)
    return parsed_df


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the typed rows from ``parse_delimited``, raising if any record is structurally malformed."""
    return validate_records(
        parse_delimited(spark, path, schema, separator, renames)
    ).select("row.*")


def stream_delimited(
    reader: DataStreamReader,
    path: str,
    header: list[str],
    schema: StructType,
    separator: str,
    renames: Mapping[str, str],
) -> DataFrame:
    """Stream files that share one ``header``, resolving columns and casting values as ``read_delimited`` does.

    Raises if the header is missing a column. A mismatched header or a malformed record fails the stream with an error
    that names the file. An unclosed quote in the last field leaves the field count unchanged, so it is detected as a
    line break in a non-string column.
    """
    names = column_names(header, path, schema, renames, spare=())
    raw_schema = StructType(
        [StructField(name or _NULL_SENTINEL, StringType()) for name in header]
    )
    strict_reader = reader.options(
        **read_options(separator), mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR"
    )
    raw_df = (
        strict_reader.schema(raw_schema)
        .csv(path)
        .toDF(*(f"field_{i}" for i in range(len(header))))
    )
    column_map = {f"field_{names.index(column.name)}": column for column in schema}
    typed_cols = (
        field for field, column in column_map.items() if column.dataType != StringType()
    )
    error = raise_error(concat(lit("A quote is never closed in "), input_file_name()))
    row = struct(
        *(
            cast_text(field, column.dataType).alias(column.name)
            for field, column in column_map.items()
        )
    )
    # Block predicate pushdown into the parser, which would silently skip malformed records that a filter excludes.
    valid_df = with_columns_evaluated_once(
        raw_df,
        row=when(concat_ws("", *typed_cols).contains("\n"), error).otherwise(row),
    )
    return valid_df.select("row.*")


def write_delimited(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str | Column],
    *,
    separator: str = ",",
    omit: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the directory ``path`` with ``df`` sorted by ``sort_cols``, and return the data read back from it.

    Concatenating the part files in name order gives a single CSV at any size: the header is the first line of the first
    file, even if there are no rows. Columns in ``omit`` are available for sorting but are not written.
    """
    spark = df.sparkSession
    schema = df.drop(*omit).schema
    body_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    header_df = spark.range(1, numPartitions=1).selectExpr("bigint(NULL) AS _place")
    is_header = isnull("_place")
    sorted_df = body_df.unionByName(header_df, allowMissingColumns=True).orderBy(
        ~is_header, *sort_cols, "_place"
    )
    fields = (
        when(is_header, column.name)
        .otherwise(_format_as_text(column))
        .alias(column.name)
        for column in schema
    )
    replacing(sorted_df.select(*fields), path).options(**write_options(separator)).csv(
        path, header=False
    )
    return read_written(spark, path, schema, separator)


def read_written(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Lazily read ``write_delimited`` output with a known schema, using one task per file."""
    first, *rest = (
        f"{path}/{name}"
        for name in filesystem.list_names(spark, path)
        if name.startswith("part-")
    )
    reader = spark.read.options(**read_options(separator), lineSep="\n").schema(schema)
    first_df = reader.csv(first)
    return first_df.union(reader.csv(rest, header=False)) if rest else first_df


def _parse_records(
    spark: SparkSession, path: str | list[str], fmt: CsvFormat, line_offset: int = 0
) -> DataFrame:
    records_df = read_records(spark, path, fmt.separator, fmt.typed, fmt.layout)
    row = fmt.row(line_no=col("record_no") + line_offset, received_at=col("written_at"))
    return records_df.select("file", "record_no", row.alias("row"), "problem", "text")


def _format_as_text(column: StructField) -> Column:
    value = col(f"`{column.name.replace('`', '``')}`")
    is_timestamp = column.dataType == TimestampType()
    return (
        nullif(to_csv(struct(value), write_options(",")), lit(""))
        if is_timestamp
        else value.cast("string")
    )
