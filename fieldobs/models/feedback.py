"""A model trained on reviewer feedback to predict whether an identification is correct."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from fieldobs.functions.numbers import double
from fieldobs.models.logistic import MAX_ROWS, LogOdds, sigmoid
from fieldobs.operators.confidence import compute_roc_auc
from fieldobs.operators.joins import prepare_lookup
from fieldobs.sources import filesystem
from fieldobs.sources.outputs import write_parquet

_CLAMPED_PREDICTION = "least(greatest(prediction, 0.01D), 0.99D)"

# SQL expression for each feature. Missing optional inputs never produce a null.
_FEATURES = {
    "confidence": "prediction",
    "confidence_log_odds": f"ln({_CLAMPED_PREDICTION} / (1 - {_CLAMPED_PREDICTION}))",
    "adjustment": "if(orig_prediction BETWEEN 0 AND 1, prediction - orig_prediction, 0D)",
    "marked_seen": "double(isseen IS TRUE)",
    "marked_not_seen": "double(isseen IS FALSE)",
    "marked_heard": "double(isheard IS TRUE)",
    "marked_not_heard": "double(isheard IS FALSE)",
}

# The prior on each species offset has mean zero and a standard deviation of 0.3 in log odds.
_OFFSET_PRECISION = 1 / 0.3**2


@dataclass(frozen=True)
class FeedbackModel:
    """Logistic regression on confidence, its adjustment and the user's seen/heard flags, with per-species offsets.

    An offset captures how much easier or harder than average a species is to identify. It is shrunk towards
    zero for species with few labels, and is zero for species absent from the training data.
    """

    log_odds: LogOdds
    species_offsets: DataFrame

    @classmethod
    def train(cls, reviewed: DataFrame, max_rows: int = MAX_ROWS) -> "FeedbackModel":
        """Train on labelled rows, sampling up to about ``max_rows`` for the weights and using all for the offsets."""
        training = _with_features(reviewed.filter("label IS NOT NULL"))
        log_odds = LogOdds.fit(training, "label", list(_FEATURES), max_rows)
        newton_step = f"sum(label - fitted) / (sum(fitted * (1 - fitted)) + {double(_OFFSET_PRECISION)})"
        fitted = training.withColumn("fitted", sigmoid(log_odds.column()))
        return cls(
            log_odds,
            prepare_lookup(
                fitted.groupBy("species").agg(expr(f"{newton_step} AS species_offset"))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeedbackModel":
        log_odds = LogOdds(
            **json.loads(filesystem.read_text(spark, f"{path}/log_odds.json"))
        )
        return cls(log_odds, spark.read.parquet(f"{path}/species_offsets.parquet"))

    def save(self, path: str) -> None:
        write_parquet(self.species_offsets, f"{path}/species_offsets.parquet")
        weights_json = json.dumps(asdict(self.log_odds), indent=1)
        filesystem.write_text(
            self.species_offsets.sparkSession, f"{path}/log_odds.json", weights_json
        )

    def score(self, identifications: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that a reviewer would label the identification correct."""
        features = _with_features(identifications).join(
            self.species_offsets, "species", "left"
        )
        probability = sigmoid(
            self.log_odds.column() + expr("coalesce(species_offset, 0)")
        )
        return features.select(
            *identifications.columns, probability.alias("probability")
        )


def quality(scored: DataFrame, base_rate: float) -> DataFrame:
    """Compute mean squared error and ROC AUC on labelled rows for the model and its two baselines."""
    unpivot_sql = f"stack(3, 'model', probability, 'raw confidence', prediction, 'base rate', {double(base_rate)})"
    scores = scored.filter("label IS NOT NULL").selectExpr(
        "label", f"{unpivot_sql} AS (scorer, score)"
    )
    errors = scores.groupBy("scorer").agg(
        count("*").alias("rows"), expr("avg(pow(score - label, 2)) AS squared_error")
    )
    return errors.join(compute_roc_auc(scores, "scorer", "score"), "scorer")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: expr(expression) for name, expression in _FEATURES.items()}
    )
