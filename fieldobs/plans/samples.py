"""Sampling jobs for development and manual review."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldobs import rules
from fieldobs.operators.sampling import (
    head_sample,
    draw_stratified_sample,
    random_sample,
)
from fieldobs.operators.scaling import run_concurrently
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.job import job
from fieldobs.sources import inputs
from fieldobs.sources.delimited import (
    parse_delimited,
    validate_records,
    write_delimited,
)

# Maps each export to its free-text column.
_NOTE_COLUMNS = {"recordings": "point_count_loc", "identifications": "feedback"}


@job
def run_sampling(
    spark: SparkSession,
    *,
    recordings: str,
    identifications: str,
    output: str,
    rows: int = rules.SAMPLE_ROWS,
    seed: int | None = None,
) -> DataFrame:
    """Write the first rows of each export, or a random sample if a seed is given, as CSV that other jobs can read.

    No cleaning is applied. Returns every written row with its source export and free-text value.
    """
    paths = {"recordings": recordings, "identifications": identifications}

    def write_sample(name: str) -> DataFrame:
        export_df = inputs.INPUTS_BY_NAME[name].read(spark, paths[name])
        sample_df = (
            head_sample(export_df, rows)
            if seed is None
            else random_sample(export_df, rows, seed)
        )
        written_df = write_delimited(sample_df, f"{output}/{name}.csv", ["line_no"])
        return written_df.selectExpr(
            f"'{name}' AS source", "line_no", "rec_id", f"{_NOTE_COLUMNS[name]} AS note"
        )

    return DataFrame.union(*run_concurrently(spark, write_sample, paths))


@job
def run_csv_sampling(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    rows: int = rules.SAMPLE_ROWS,
    seed: int | None = None,
    separator: str = ",",
) -> DataFrame:
    """Write the first records of any CSV, or a random sample if a seed is given, with only its original columns."""
    records_df = validate_records(parse_delimited(spark, source, None, separator))
    sampler = head_sample if seed is None else partial(random_sample, seed=seed)
    sample_df = sampler(records_df, rows, position="record_no").select(
        "row.*", col("record_no").alias("_record_no")
    )
    return write_delimited(
        sample_df, output, ["_record_no"], separator=separator, omit=["_record_no"]
    )


def extract_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 100,000 rows of each export and read them back."""
    dataset = Dataset(spark, data_dir)
    return run_sampling(
        spark, **dataset.paths(*_NOTE_COLUMNS), output=dataset.scratch("samples")
    )


def extract_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 100,000 random rows of each export and read them back."""
    dataset = Dataset(spark, data_dir)
    return run_sampling(
        spark,
        **dataset.paths(*_NOTE_COLUMNS),
        output=dataset.scratch("samples"),
        seed=0,
    ).drop("note")


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random identifications per species and confidence band for manual review, with sampling weights."""
    return draw_stratified_sample(
        *Dataset(spark, data_dir).tables("identifications", "species_list")
    )
