"""Evaluation of the identification model's confidence scores against listener feedback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from fieldobs import rules
from fieldobs.functions.numbers import double
from fieldobs.functions.predicates import confidence_is_valid
from fieldobs.functions.text import feedback_label
from fieldobs.operators.ordering import with_running_total

_QUANTILE_ACCURACY = 1000


def labelled(identifications: DataFrame) -> DataFrame:
    """Keep identifications with a valid confidence and add ``label``: 1 correct, 0 incorrect, null unreviewed."""
    return identifications.filter(confidence_is_valid()).withColumn(
        "label", feedback_label()
    )


def sweep_thresholds(
    identifications: DataFrame, percents: Sequence[int] = (50, 70, 80, 90, 95, 99)
) -> DataFrame:
    """Compute retained counts and precision on reviewed rows for each species and confidence threshold.

    Rows are aggregated once, by the highest threshold they meet; only the aggregates are exploded across thresholds.
    """
    cases = " ".join(
        f"WHEN prediction >= {double(percent / 100)} THEN {percent}"
        for percent in sorted(percents)[::-1]
    )
    df = (
        labelled(identifications)
        .filter("species IS NOT NULL")
        .withColumn("reached", expr(f"CASE {cases} END"))
    )
    identification_counts = df.groupBy("species", "reached").agg(
        count("*").alias("kept"),
        count("label").alias("reviewed"),
        F.sum("label").alias("correct"),
    )
    recording_counts = (
        df.filter("rec_id IS NOT NULL AND reached IS NOT NULL")
        .groupBy("species", "rec_id")
        .agg(F.max("reached").alias("reached"))
        .groupBy("species", "reached")
        .agg(count("*").alias("recordings"))
    )
    totals = (
        expr(
            f"coalesce(sum({name}) FILTER (WHERE reached >= threshold_pct), 0) AS {name}"
        )
        for name in ("kept", "recordings", "reviewed", "correct")
    )
    return (
        identification_counts.unionByName(recording_counts, allowMissingColumns=True)
        .withColumn("threshold_pct", explode(lit(list(percents))))
        .groupBy("species", "threshold_pct")
        .agg(*totals)
        .withColumn("correct_share", try_divide("correct", "reviewed"))
        .drop("correct")
    )


def compute_roc_auc(scored: DataFrame, key: str, score_col: str) -> DataFrame:
    """Compute ROC ``auc`` per ``key``: the fraction of (positive, negative) pairs ranked correctly; ties count half."""
    counts = (
        scored.filter("label IS NOT NULL")
        .groupBy(key, score_col)
        .agg(
            expr("count_if(label = 1) AS correct"), expr("count_if(label = 0) AS wrong")
        )
    )
    return (
        with_running_total(counts, key, [score_col], "wrong", "wrong_so_far")
        .groupBy(key)
        .agg(
            expr(
                "try_divide(sum(correct * (wrong_so_far - wrong / 2)), double(sum(correct)) * sum(wrong)) AS auc"
            )
        )
    )


def compare_model_versions(identifications: DataFrame) -> DataFrame:
    """Report volume, ROC AUC and how often the score adjustment crosses the ingest threshold, per model version."""
    df = labelled(identifications)
    threshold = double(rules.INGEST_CONFIDENCE)
    version_stats = df.groupBy("model_version").agg(
        count("*").alias("identifications"),
        expr(
            f"count_if(prediction > {double(rules.CLEAN_CONFIDENCE)}) / count(*) AS confident_share"
        ),
        expr(
            f"count_if(prediction >= {threshold} AND orig_prediction < {threshold}) AS raised"
        ),
        expr(
            f"count_if(prediction < {threshold} AND nanvl(orig_prediction, NULL) >= {threshold}) AS lowered"
        ),
        count("label").alias("reviewed"),
    )
    auc_df = compute_roc_auc(
        df.selectExpr("model_version AS version", "prediction", "label"),
        "version",
        "prediction",
    )
    return version_stats.join(auc_df, expr("model_version <=> version"), "left").drop(
        "version"
    )


def find_safe_thresholds(
    identifications: DataFrame, precision: float = 0.9, z_score: float = 1.645
) -> DataFrame:
    """Find the lowest whole-percent threshold that reliably achieves ``precision`` for each reviewed species.

    A threshold qualifies if the lower bound of the Wilson interval for its observed precision is at least
    ``precision``. Species with too few reviews or too low a precision have no such threshold and get nulls.
    """
    desc_window = "OVER (PARTITION BY species ORDER BY threshold_pct DESC)"
    z = double(z_score)
    margin = f"{z} * sqrt(correct * (1 - correct / reviewed) + {z} * {z} / 4)"
    candidate = "struct(threshold_pct, reviewed, correct / reviewed AS correct_share, lower_bound)"
    return (
        labelled(identifications)
        .filter("species IS NOT NULL AND label IS NOT NULL")
        .withColumn("nearest", expr("int(rint(prediction * 100))"))
        .groupBy(
            "species",
            expr(
                "if(prediction >= nearest / 100, nearest, nearest - 1) AS threshold_pct"
            ),
        )
        .agg(count("*").alias("rows"), F.sum("label").alias("hits"))
        .selectExpr(
            "*",
            f"sum(rows) {desc_window} AS reviewed",
            f"sum(hits) {desc_window} AS correct",
        )
        .withColumn(
            "lower_bound",
            expr(f"(correct + {z} * {z} / 2 - {margin}) / (reviewed + {z} * {z})"),
        )
        .groupBy("species")
        .agg(
            expr(
                f"min({candidate}) FILTER (WHERE lower_bound >= {double(precision)}) AS choice"
            )
        )
        .select("species", "choice.*")
    )


def compute_confidence_quantiles(identifications: DataFrame) -> DataFrame:
    """Approximate p10, p50 and p90 of confidence per species and model version, with a relative rank error of 0.001."""
    return (
        identifications.filter(confidence_is_valid())
        .filter("species IS NOT NULL")
        .groupBy("species", "model_version")
        .agg(
            count("*").alias("identifications"),
            percentile_approx("prediction", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "species",
            "model_version",
            "identifications",
            "at[0] AS p10",
            "at[1] AS p50",
            "at[2] AS p90",
        )
    )
