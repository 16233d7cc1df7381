"""Evaluation queries for the identification model."""

from pyspark.sql import DataFrame, SparkSession

from fieldobs.models.calibration import calibrate
from fieldobs.operators import confidence
from fieldobs.plans.dataset import Dataset


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retained counts and feedback-based precision for each species and confidence threshold."""
    return confidence.sweep_thresholds(
        Dataset(spark, data_dir).table("identifications")
    )


def species_safe_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest confidence threshold per species at which feedback supports at least 90% precision."""
    return confidence.find_safe_thresholds(
        Dataset(spark, data_dir).table("identifications")
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions by identification volume, score adjustment and ROC AUC."""
    return confidence.compare_model_versions(
        Dataset(spark, data_dir).table("identifications")
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles by species and model version to detect drift."""
    return confidence.compute_confidence_quantiles(
        Dataset(spark, data_dir).table("identifications")
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of positive feedback at each raw confidence score, per model version."""
    return calibrate(Dataset(spark, data_dir).table("identifications"))
