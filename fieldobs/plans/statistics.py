"""Observation counts and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fieldobs import rules
from fieldobs.operators import participation, statistics
from fieldobs.operators.observations import CLEANING_COLUMNS
from fieldobs.plans.dataset import Dataset, read_clean
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs
from fieldobs.sources.delimited import write_delimited
from fieldobs.sources.outputs import write_parquet
from fieldobs.sources.per_species import read_per_species, write_per_species

_PROFILE_COLUMNS = ("user_anon", "accepted_species", "month")


@job
def run_species_counts(
    spark: SparkSession,
    *,
    observations: str,
    output: str,
    confidence: float = rules.CLEAN_CONFIDENCE
) -> DataFrame:
    """Write the number of clean observations of each species as CSV, commonest first, and log their total."""
    clean_df = read_clean(spark, observations, confidence)
    counts_df = write_delimited(
        statistics.count_per_species(clean_df),
        output,
        [desc("count"), "accepted_species"],
    )
    log.info(
        "%d clean observations",
        counts_df.selectExpr("coalesce(sum(count), 0)").first()[0],
    )
    return counts_df


@job
def run_confidence_histogram(
    spark: SparkSession,
    *,
    observations: str,
    output: str,
    confidence: float = rules.CLEAN_CONFIDENCE,
    bins: int = 100
) -> DataFrame:
    """Write the distribution of the clean observations' confidence as CSV."""
    clean_df = read_clean(spark, observations, confidence)
    return write_delimited(
        statistics.compute_histogram(clean_df, bins=bins), output, ["bin"]
    )


@job
def run_monthly_profiles(
    spark: SparkSession, *, observations: str, output: str
) -> DataFrame:
    """Write one CSV per species with its twelve monthly counts."""
    profiles_df = statistics.compute_monthly_profile(
        inputs.OBSERVATIONS.read(spark, observations, _PROFILE_COLUMNS)
    )
    write_per_species(profiles_df, output, ["month", "accepted_species"])
    return read_per_species(spark, output, profiles_df.schema)


@job
def run_reach_sketches(
    spark: SparkSession, *, observations: str, output: str
) -> DataFrame:
    """Write mergeable sketches of users and recordings per species and year, and estimate distinct counts from them."""
    return _estimate_reach(
        read_clean(spark, observations, further=["rec_id", "date", "year"]), output
    )


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of clean observations of each species."""
    dataset = Dataset(spark, data_dir)
    observations_path = dataset.store_observations(CLEANING_COLUMNS)
    return run_species_counts(
        spark, observations=observations_path, output=dataset.scratch("species_counts")
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the confidence of the clean observations is distributed over 100 equal bins."""
    return statistics.compute_histogram(Dataset(spark, data_dir).clean())


def monthly_species_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per species for each of the twelve months, across all years."""
    dataset = Dataset(spark, data_dir)
    observations_path = dataset.store_observations(_PROFILE_COLUMNS)
    return run_monthly_profiles(
        spark,
        observations=observations_path,
        output=dataset.scratch("monthly_profiles"),
    )


def top_species_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most observed species and the ten most active users."""
    return statistics.rank_species_and_users(Dataset(spark, data_dir).clean())


def species_slug_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed species with their filename-safe slugs, flagging slug collisions."""
    return statistics.build_slug_catalog(
        *Dataset(spark, data_dir).tables("identifications", "species_list")
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and recordings per species and year, per species, and overall."""
    dataset = Dataset(spark, data_dir)
    return _estimate_reach(dataset.clean(), dataset.scratch("reach_sketches"))


def approx_frequent_user_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-species pairs frequent enough to skew the statistics, e.g. from a recorder beside a nest."""
    return participation.find_frequent_pairs(Dataset(spark, data_dir).clean())


def _estimate_reach(clean_df: DataFrame, store: str) -> DataFrame:
    return participation.estimate_reach_from_sketches(
        write_parquet(participation.reach_sketches(clean_df), store)
    )
