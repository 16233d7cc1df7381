"""Training, scoring and evaluation of the statistical models."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fieldobs.functions.predicates import confidence_is_valid
from fieldobs.models import anomalies, feedback, presence
from fieldobs.models.clusters import cluster_squares
from fieldobs.models.occupancy import estimate_occupancy
from fieldobs.models.trends import compute_trend_indices
from fieldobs.operators.confidence import labelled
from fieldobs.operators.documents import parse_square_documents, get_valid_squares
from fieldobs.operators.grid import with_grid_square
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset
from fieldobs.plans.job import job, log
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.outputs import write_parquet
from fieldobs.sources.scratch import materialize

# Hold out every fifth square, in a pattern that surrounds each held-out square with training squares.
_HELD_OUT_SQUARES = "(n + 2L * e) % 5 = 0"


@job
def run_feedback_training(
    spark: SparkSession,
    *,
    identifications: str,
    model: str,
    output: str,
    test_from: str = "2025-01-01",
) -> DataFrame:
    """Train and save the feedback model on rows received before the UTC date ``test_from``, and score later rows.

    Test-set error and ROC AUC are saved with the model, alongside those of the raw confidence and base rate baselines.
    """
    labelled_df = labelled(inputs.IDENTIFICATIONS.read(spark, identifications)).drop(
        "feedback"
    )
    is_test = f"received_at >= TIMESTAMP '{date.fromisoformat(test_from)}T00:00:00Z'"
    train_df = materialize(labelled_df.filter(f"label IS NOT NULL AND NOT {is_test}"))
    fitted_model = feedback.FeedbackModel.train(train_df)
    fitted_model.save(model)
    scores = fitted_model.score(labelled_df.filter(is_test)).select(
        "line_no", "result_id", "probability", "prediction", "label"
    )
    saved_scores = write_parquet(scores, output)
    base_rate = train_df.selectExpr("coalesce(avg(label), 0.5D)").first()[0]
    _report_metrics(feedback.quality(saved_scores, base_rate), f"{model}/quality.jsonl")
    return saved_scores


@job
def run_feedback_scoring(
    spark: SparkSession, *, identifications: str, model: str, output: str
) -> DataFrame:
    """Score identifications with a saved feedback model and write the probability that each is correct."""
    valid_df = inputs.IDENTIFICATIONS.read(spark, identifications).filter(
        confidence_is_valid()
    )
    scores = feedback.FeedbackModel.load(spark, model).score(valid_df)
    return write_parquet(scores.select("line_no", "result_id", "probability"), output)


@job
def run_presence_model(
    spark: SparkSession,
    *,
    gridded_observations: str,
    square_documents: str,
    species_list: str,
    output: str,
) -> DataFrame:
    """Hold out every fifth square, predict its atlas records from the rest, and report model and baseline MSE."""
    predictions = presence.predict_presence(
        get_valid_squares(
            parse_square_documents(
                inputs.SQUARE_DOCUMENTS.read(spark, square_documents)
            )
        ),
        inputs.SPECIES_LIST.read(spark, species_list),
        inputs.GRIDDED_OBSERVATIONS.read(
            spark, gridded_observations, presence.OBSERVATION_COLUMNS
        ),
        held_out=expr(_HELD_OUT_SQUARES),
    )
    saved_predictions = write_parquet(predictions, f"{output}/predictions.parquet")
    _report_metrics(
        presence.compute_mean_squared_errors(saved_predictions),
        f"{output}/quality.jsonl",
    )
    return saved_predictions


def feedback_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each identification received since 2025 is correct, using earlier feedback."""
    dataset = Dataset(spark, data_dir)
    scores = run_feedback_training(
        spark,
        **dataset.paths("identifications"),
        model=dataset.scratch("feedback_model"),
        output=dataset.scratch("scores"),
    )
    return scores.select("line_no", "result_id", "probability")


def atlas_presence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which species the atlas records in every fifth square, training on the remaining squares."""
    dataset = Dataset(spark, data_dir)
    return run_presence_model(
        spark,
        gridded_observations=dataset.store_gridded(presence.OBSERVATION_COLUMNS),
        **dataset.paths("square_documents", "species_list"),
        output=dataset.scratch("presence"),
    ).drop("baseline")


def occupancy_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of squares each species occupies, accounting for imperfect detection."""
    return estimate_occupancy(Dataset(spark, data_dir).breeding())


def square_community_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster well-observed squares into eight bird community types."""
    return cluster_squares(with_grid_square(Dataset(spark, data_dir).clean()))


def unusual_observation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for observations to highlight rarities and misidentifications."""
    observations_path = Dataset(spark, data_dir).store_observations(
        anomalies.OBSERVATION_COLUMNS
    )
    return anomalies.score_anomalies(
        inputs.OBSERVATIONS.read(
            spark, observations_path, anomalies.OBSERVATION_COLUMNS
        )
    )


def species_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly detection index per species, adjusted for recording effort and location."""
    return compute_trend_indices(*Dataset(spark, data_dir).tables(*OBSERVATION_INPUTS))


def _report_metrics(metrics: DataFrame, path: str) -> None:
    """Collect a small DataFrame of evaluation metrics, log it and write it as JSON Lines."""
    lines = [json.dumps(row.asDict()) for row in sorted(metrics.collect())]
    log.info("Quality on held-out rows: %s", ", ".join(lines))
    filesystem.write_text(
        metrics.sparkSession, path, "".join(f"{line}\n" for line in lines)
    )
