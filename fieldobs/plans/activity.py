"""Queries on bird and user activity over time."""

from pyspark.sql import DataFrame, SparkSession

from fieldobs.operators import activity, movements
from fieldobs.operators.corroboration import flag_corroborated_sightings
from fieldobs.plans.dataset import Dataset


def weekly_detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' weekly detections as a share of recordings, to correct for recording effort."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_weekly_rates(
        dataset.table("recordings"), dataset.held_species()
    )


def hourly_species_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' detection rate by hour of day, corrected for recording effort."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_hourly_rates(
        dataset.table("recordings"), dataset.held_species()
    )


def point_count_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recording effort and species diversity for each named point-count site and year."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_site_diversity(
        dataset.table("recordings"), dataset.held_species()
    )


def spring_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each species' spring arrival date per year and degree of latitude."""
    return activity.compute_arrival_dates(Dataset(spark, data_dir).clean())


def independent_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's repeated detections of a species into encounters."""
    return movements.sessionize_detections(Dataset(spark, data_dir).clean())


def corroborated_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sightings, flagging those where another user observed the species within 2 km and 3 days."""
    return flag_corroborated_sightings(Dataset(spark, data_dir).clean())


def implausible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely position errors: consecutive recordings by one user that imply a speed above 300 km/h."""
    return movements.find_implausible_jumps(
        Dataset(spark, data_dir).table("recordings")
    )


def repaired_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for recordings with swapped coordinates or an isolated position outlier within a session."""
    return movements.suggest_position_repairs(
        Dataset(spark, data_dir).table("recordings")
    )
