"""Helpers for streaming incoming export files and running micro-batch queries on them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldobs.functions.predicates import confidence_at_least
from fieldobs.operators.joins import prefilter_by_keys
from fieldobs.operators.observations import (
    IDENTIFICATION_SOURCE_COLUMNS,
    RECORDING_SOURCE_COLUMNS,
    build_observations,
)
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.buckets import pruned_file_glob
from fieldobs.sources.csv_layouts import DELIVERY_COLUMNS
from fieldobs.sources.outputs import empty_dataframe

# Approximate micro-batch size for processing a backlog when no file limit is set.
BYTES_PER_BATCH = 64 * 2**30


def read_arrivals(
    spark: SparkSession,
    dataset: inputs.Input,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an export's files, oldest first. Columns are resolved by name, and a missing column raises an error."""
    return dataset.stream(spark, path, batch_limit_options(files_per_batch))


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )


def read_export_snapshot(
    spark: SparkSession, dataset: inputs.Input, path: str
) -> DataFrame:
    """Read all files received so far as a static DataFrame."""
    return (
        dataset.read(spark, path)
        if filesystem.sample_entry_names(spark, path)
        else empty_dataframe(spark, dataset.schema)
    )


def read_confident_identifications(
    spark: SparkSession, path: str, min_confidence: float, files_per_batch: int | None
) -> DataFrame:
    """Stream identifications that meet ``min_confidence``.

    The filter and projection are applied to the stream because they can't be pushed down to the file scan later.
    """
    stream_df = read_arrivals(spark, inputs.IDENTIFICATIONS, path, files_per_batch)
    return stream_df.filter(confidence_at_least(min_confidence)).selectExpr(
        *IDENTIFICATION_SOURCE_COLUMNS, *DELIVERY_COLUMNS
    )


def build_batch_observations(
    batch_df: DataFrame, recordings: str, species_list: str
) -> DataFrame:
    """Build observations for a micro-batch, re-reading the recordings and species list to pick up new data.

    Recordings are prefiltered by the batch's ``rec_id`` values, so a small batch never shuffles the full table.
    If the recordings are bucketed, unrelated buckets are pruned too.
    """
    recordings_df = inputs.RECORDINGS.read(
        batch_df.sparkSession,
        pruned_file_glob(batch_df, recordings),
        ["line_no", *RECORDING_SOURCE_COLUMNS],
    )
    return build_observations(
        prefilter_by_keys(recordings_df, batch_df, "rec_id"),
        batch_df,
        inputs.SPECIES_LIST.read(batch_df.sparkSession, species_list),
        extra=DELIVERY_COLUMNS,
        recording_extra=["line_no"],
    )


def for_each_batch(
    rows: DataFrame,
    apply: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> None:
    """Call ``apply`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    with running(rows, apply, output, interval) as query:
        query.awaitTermination()


@contextmanager
def running(
    rows: DataFrame,
    apply: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> Iterator[StreamingQuery]:
    """Start and yield the streaming query used by ``for_each_batch``, and stop it on exit."""
    writer = rows.writeStream.foreachBatch(apply)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).start()
    try:
        yield query
    finally:
        query.stop()
