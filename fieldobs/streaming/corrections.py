"""Apply incoming recording corrections to the stored observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from fieldobs.operators.corrections import (
    PRECEDENCE_COLUMNS,
    apply_corrections,
    get_latest_corrections,
)
from fieldobs.operators.uploads import parse_uploads
from fieldobs.plans.job import job
from fieldobs.sources import inputs
from fieldobs.sources.buckets import (
    DEFAULT_BUCKETS,
    should_write_without_shuffle,
    recording_bucket,
)
from fieldobs.sources.outputs import write_parquet
from fieldobs.sources.schemas import BIGINT, GRIDDED_OBSERVATIONS, INT, TEXT, columns
from fieldobs.sources.scratch import materialize
from fieldobs.sources.text_files import stream_lines, with_position_in_file
from fieldobs.sources.versioned import VersionedTable
from fieldobs.streaming.arrivals import batch_limit_options, for_each_batch

CORRECTED_OBSERVATIONS = columns(
    GRIDDED_OBSERVATIONS, upload_line_no=BIGINT, upload_order=TEXT, bucket=INT
)

_LEDGER = inputs.Input("ledger", columns(file_name=TEXT, place=BIGINT, line_no=BIGINT))


@job
def run_stream_corrections(
    spark: SparkSession,
    *,
    source: str,
    deliveries: str,
    store: str,
    source_columns: Sequence[str] = (),
    delivery_columns: Sequence[str] = (),
    ledger: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update stored observations and their grid squares from incoming recording CSVs, each with its own header.

    The store is initialized from the source's gridded observations, and other jobs can read it in the same way. Each
    batch rewrites only the affected buckets and needs no raw export. Invalid lines go to the store's quarantine.
    Column mappings for the source and the deliveries are given as old=new.

    For each recording, the last correction by file name and then line number takes precedence, regardless of arrival
    order. For a custom order, a ledger maps each file_name and 1-based place to a line_no, and the highest is used.
    """
    table = VersionedTable(spark, store, CORRECTED_OBSERVATIONS, ["bucket"])
    initial_df = (
        None
        if table.version
        else inputs.GRIDDED_OBSERVATIONS.read(spark, source, renames=source_columns)
    )
    renames = inputs.column_mapping(spark, delivery_columns)
    bucket_col = recording_bucket(spark, store, buckets)
    if initial_df is not None:
        uncorrected_df = initial_df.withColumns(
            {**dict.fromkeys(PRECEDENCE_COLUMNS, lit(None)), "bucket": bucket_col}
        )
        table.replace(
            uncorrected_df, direct=should_write_without_shuffle(initial_df, buckets)
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        parsed_df = materialize(
            parse_uploads(_lookup_line_numbers(batch_df, ledger), renames)
        )
        invalid_df = parsed_df.filter("problem IS NOT NULL").select(
            "file_name", "line_no", "problem", "line"
        )
        write_parquet(invalid_df, f"{store}/quarantine/batch={batch_id}")
        precedence_cols = lit("") if ledger else col("file_name"), col("line_no")
        valid_df = parsed_df.filter("problem IS NULL").withColumns(
            dict(zip(PRECEDENCE_COLUMNS, precedence_cols))
        )
        affected_partitions = table.partitions_of(
            valid_df.withColumn("bucket", bucket_col)
        )
        existing_df = table.read(affected_partitions)
        corrected_df = apply_corrections(existing_df, get_latest_corrections(valid_df))
        table.replace(
            corrected_df,
            partitions=affected_partitions,
            batch=batch_id,
            direct=should_write_without_shuffle(existing_df, len(affected_partitions)),
        )

    for_each_batch(
        stream_lines(spark, deliveries, batch_limit_options(files_per_batch)),
        apply_batch,
        store,
        interval,
    )
    return table.read().drop("upload_order", "bucket")


def _lookup_line_numbers(batch_df: DataFrame, ledger: str | None) -> DataFrame:
    """Add ``line_no`` to a micro-batch. A line missing from the ledger fails the stream until the ledger is fixed."""
    lines_df = with_position_in_file(batch_df)
    if ledger is None:
        return lines_df.withColumnRenamed("place", "line_no")
    joined_df = lines_df.join(
        _LEDGER.read(batch_df.sparkSession, ledger), ["file_name", "place"], "left"
    )
    missing_line_error = expr(
        "raise_error('The ledger lacks line ' || place || ' of ' || file_name)"
    )
    return materialize(
        joined_df.withColumn("line_no", coalesce("line_no", missing_line_error))
    )
