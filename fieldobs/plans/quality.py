"""Data quality checks for the source exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fieldobs.operators.quality import (
    check_identifications,
    check_recordings,
    compute_cleaning_funnel,
    profile_delivery_lags,
)
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs
from fieldobs.sources.outputs import write_parquet


@job
def run_recording_validation(
    spark: SparkSession, *, recordings: str, output: str
) -> DataFrame:
    """Write recordings to the 'rows=clean' and 'rows=quarantine' partitions and return the rule violations."""
    return _write_valid_and_quarantined(
        check_recordings(inputs.RECORDINGS.read(spark, recordings)), "rec_id", output
    )


@job
def run_identification_validation(
    spark: SparkSession,
    *,
    identifications: str,
    recordings: str,
    species_list: str,
    output: str
) -> DataFrame:
    """Write identifications to the 'rows=clean' and 'rows=quarantine' partitions and return the rule violations."""
    checked_df = check_identifications(
        inputs.IDENTIFICATIONS.read(spark, identifications),
        inputs.RECORDINGS.read(spark, recordings),
        inputs.SPECIES_LIST.read(spark, species_list),
    )
    return _write_valid_and_quarantined(checked_df, "result_id", output)


def validate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recordings export against its documented format and return one row per violation."""
    dataset = Dataset(spark, data_dir)
    return run_recording_validation(
        spark, **dataset.paths("recordings"), output=dataset.scratch("recordings")
    )


def validate_identifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid values and references to unknown recordings or species in the identifications export."""
    dataset = Dataset(spark, data_dir)
    return run_identification_validation(
        spark,
        **dataset.paths(*OBSERVATION_INPUTS),
        output=dataset.scratch("identifications")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the identifications dropped by each filter between the export and the statistics."""
    return compute_cleaning_funnel(
        *Dataset(spark, data_dir).tables(
            "identifications", "recordings", "species_list"
        )
    )


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile identification-to-recording arrival lag against streaming join windows from an hour to a month."""
    return profile_delivery_lags(
        *Dataset(spark, data_dir).tables("identifications", "recordings")
    )


def _write_valid_and_quarantined(
    checked_df: DataFrame, key: str, output: str
) -> DataFrame:
    """Write clean and quarantined rows in one pass so they commit together, and return the rule violations."""
    with_status = checked_df.withColumn(
        "rows", expr("if(size(rules) = 0, 'clean', 'quarantine')")
    )
    quarantined = write_parquet(with_status, output, "rows").filter(
        "rows = 'quarantine'"
    )
    violations = quarantined.selectExpr("line_no", "explode(rules) AS rule", key)
    log.info(
        "Rows per broken rule: %s",
        dict(sorted(violations.groupBy("rule").count().collect())),
    )
    return violations
