"""Convert incoming CSV files of any size and column layout to Parquet for downstream streams and jobs."""

from pyspark.sql import DataFrame, SparkSession

from fieldobs.plans.job import job, log
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.delimited import parse_deliveries
from fieldobs.sources.outputs import read_output, write_parquet
from fieldobs.sources.text_files import stream_paths
from fieldobs.streaming.arrivals import for_each_batch

# Size of the line_no range reserved for each micro-batch, used to number records that have no line_no.
LINES_PER_BATCH = 10**12


@job
def run_stream_conversion(
    spark: SparkSession,
    *,
    name: str,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Convert an input's incoming CSV files to Parquet using each file's header, and quarantine invalid records.

    Large files are read in parallel. Malformed records, type mismatches, and all records from files with a missing
    column go to the output's quarantine with their file, raw text and error, without stopping the stream. A missing
    line_no is assigned a value unique within the stream, and a missing received_at defaults to the file's
    modification time.

    Each batch is published atomically to the output's rows.parquet and never rewritten, so other streams can use
    that directory as a source. This requires a file system with atomic directory renames.
    """
    dataset = inputs.get_input(name)
    if not dataset.separator:
        raise ValueError(f"{name} isn't delivered as CSV")
    renames = inputs.column_mapping(spark)
    rows_path = f"{output}/rows.parquet"
    filesystem.make_folder(spark, rows_path)

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_paths = [row.path for row in batch_df.distinct().collect()]
        if not file_paths or filesystem.exists(spark, f"{rows_path}/batch={batch_id}"):
            return
        parsed_df = parse_deliveries(
            spark,
            file_paths,
            dataset.schema,
            dataset.separator,
            renames,
            batch_id * LINES_PER_BATCH,
        )
        invalid_df = write_parquet(
            parsed_df.filter("problem IS NOT NULL").drop("row"),
            f"{output}/quarantine/batch={batch_id}",
        )
        with filesystem.publishing(
            spark, f"{rows_path}/batch={batch_id}"
        ) as staging_path:
            parsed_df.filter("problem IS NULL").select("row.*").write.parquet(
                staging_path
            )
        log.info(
            "Batch %d: %d files, %d records, %d quarantined",
            batch_id,
            len(file_paths),
            parsed_df.count(),
            invalid_df.count(),
        )

    for_each_batch(
        stream_paths(spark, source, files_per_batch), convert_batch, output, interval
    )
    return read_output(spark, rows_path, dataset.schema)
