"""Breeding ranges, recording effort and bird communities on the national grid."""

from pyspark.sql import DataFrame, SparkSession

from fieldobs.operators import ranges
from fieldobs.operators.communities import compute_cooccurrence
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.similarity import find_most_similar_squares
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset


def square_survey_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breeding-season recording effort and species counts for each listed square."""
    return ranges.compute_recording_effort(
        *Dataset(spark, data_dir).tables(*OBSERVATION_INPUTS, "atlas_squares")
    )


def square_list_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the completeness of each square's breeding species list to show where more recording would help."""
    return ranges.estimate_list_completeness(Dataset(spark, data_dir).breeding())


def square_species_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate breeding evidence into one atlas-style record per square, species and year."""
    return ranges.summarize_breeding_evidence(Dataset(spark, data_dir).breeding())


def occupancy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the squares each species gained, retained and lost between consecutive breeding seasons."""
    return ranges.compute_yearly_turnover(Dataset(spark, data_dir).breeding())


def species_range_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' breeding-season area of occupancy and extent of occurrence."""
    return ranges.compute_range_sizes(Dataset(spark, data_dir).breeding())


def species_range_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each species' breeding range into connected components to separate its core from isolated records."""
    return ranges.find_range_patches(Dataset(spark, data_dir).breeding())


def recording_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find birding hotspots of any shape as connected components of densely recorded 1 km cells."""
    return ranges.find_hotspots(Dataset(spark, data_dir).table("recordings"))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species co-occurrence within recordings. High lift suggests shared habitats or easily confused songs."""
    return compute_cooccurrence(Dataset(spark, data_dir).held_species())


def similar_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each square, find the five squares with the most similar set of observed species."""
    return find_most_similar_squares(with_grid_square(Dataset(spark, data_dir).clean()))
