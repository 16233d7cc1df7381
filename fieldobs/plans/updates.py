"""Incremental updates of stored tables from new and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldobs.operators.uploads import (
    RECORDING_FIELDS,
    get_latest_recordings,
    get_latest_results,
    merge_recordings,
    parse_uploads,
)
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.job import job
from fieldobs.sources import inputs, schemas
from fieldobs.sources.buckets import DEFAULT_BUCKETS, recording_bucket, write_bucketed
from fieldobs.sources.outputs import write_parquet
from fieldobs.sources.scratch import materialize
from fieldobs.sources.versioned import VersionedTable

STORED_RECORDINGS = schemas.columns(
    **{name: schemas.RECORDINGS[name].dataType for name in RECORDING_FIELDS},
    action=schemas.TEXT,
    changed_in=schemas.INT,
    bucket=schemas.INT,
)


@job
def run_upload_parsing(
    spark: SparkSession, *, upload_lines: str, output: str
) -> DataFrame:
    """Parse uploaded CSV files, writing valid rows to the typed table 'sound' and invalid lines to 'quarantine'."""
    parsed_df = materialize(
        parse_uploads(inputs.UPLOAD_LINES.read(spark, upload_lines))
    )
    write_parquet(
        parsed_df.filter("problem IS NULL").drop("problem", "line"),
        f"{output}/sound.parquet",
    )
    _quarantine_invalid_lines(parsed_df, f"{output}/quarantine.parquet")
    return parsed_df.drop("line")


@job
def run_recording_merge(
    spark: SparkSession,
    *,
    recordings: str,
    upload_lines: str,
    store: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert uploaded recordings into the stored table, initialising it from the recordings export on the first run.

    The merge reads and rewrites only buckets that contain a changed recording. The previous version stays current
    until the merge completes, so an interrupted merge is safe to rerun. Invalid upload lines are written to the
    store's quarantine, partitioned by the version they were rejected from.
    """
    table = VersionedTable(spark, store, STORED_RECORDINGS, ["bucket"])
    bucket = recording_bucket(spark, store, buckets)

    def add_storage_columns(df: DataFrame) -> DataFrame:
        return df.withColumns({"changed_in": lit(table.version + 1), "bucket": bucket})

    if not table.version:
        exported_df = get_latest_recordings(inputs.RECORDINGS.read(spark, recordings))
        table.replace(
            add_storage_columns(exported_df.withColumn("action", lit("kept")))
        )
    parsed_df = materialize(
        parse_uploads(inputs.UPLOAD_LINES.read(spark, upload_lines))
    )
    _quarantine_invalid_lines(
        parsed_df, f"{store}/quarantine/version={table.version + 1}"
    )
    changes_df = get_latest_recordings(parsed_df.filter("problem IS NULL"))
    partitions = table.partitions_of(add_storage_columns(changes_df))
    table.replace(
        add_storage_columns(merge_recordings(table.read(partitions), changes_df)),
        partitions=partitions,
    )
    return table.read().selectExpr(
        *RECORDING_FIELDS, f"if(changed_in = {table.version}, action, 'kept') AS action"
    )


@job
def run_recording_bucketing(
    spark: SparkSession, *, recordings: str, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write the recordings bucketed by rec_id, so a streaming micro-batch reads only the files for its recordings.

    Any job can read the output in place of the export. The output path must end in '.parquet'.
    """
    if buckets < 1 or not output.rstrip("/").endswith(".parquet"):
        raise ValueError(
            "Bucketed recordings need at least one bucket, and a folder whose name ends in '.parquet'"
        )
    write_bucketed(inputs.RECORDINGS.read(spark, recordings), output, buckets)
    return inputs.RECORDINGS.read(spark, output)


def read_recording_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded line as a typed recording, or with the reason it failed validation."""
    data = Dataset(spark, data_dir)
    return run_upload_parsing(
        spark, **data.paths("upload_lines"), output=data.scratch("uploads")
    )


def upsert_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads and return one row per recording, marked 'inserted', 'updated' or 'kept'."""
    data = Dataset(spark, data_dir)
    return run_recording_merge(
        spark,
        **data.paths("recordings", "upload_lines"),
        store=data.scratch("recordings"),
    )


def latest_identifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each result, deduplicating redelivered and rescored rows."""
    return get_latest_results(Dataset(spark, data_dir).table("identifications"))


def _quarantine_invalid_lines(parsed_df: DataFrame, path: str) -> None:
    write_parquet(
        parsed_df.filter("problem IS NOT NULL").select(
            "line_no", "file_name", "problem", "line"
        ),
        path,
    )
