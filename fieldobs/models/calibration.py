"""Isotonic calibration of raw model confidence scores against reviewer labels."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fieldobs.operators.confidence import labelled
from fieldobs.operators.ordering import with_ordered_chunk_id

_BLOCK_SCHEMA = "model_version string, prediction double, reviewed bigint, correct bigint, chunk int, last_chunk int"


def calibrate(identifications: DataFrame, fan_in: int = 32) -> DataFrame:
    """Fit an isotonic regression per model version and return the calibrated ``probability`` for each confidence.

    Uses the pool adjacent violators algorithm (PAVA), whose result is independent of the merge order.
    Each chunk of consecutive values is therefore pooled separately, and the few remaining blocks are merged,
    ``fan_in`` chunks at a time, until a single group covers each model version.
    """
    counts = (
        labelled(identifications)
        .where("label IS NOT NULL")
        .groupBy("model_version", "prediction")
        .agg(count("*").alias("reviewed"), F.sum("label").alias("correct"))
    )
    chunked_counts = with_ordered_chunk_id(counts, ["model_version", "prediction"])
    num_chunks = chunked_counts.selectExpr("coalesce(max(chunk), 0) + 1").first()[0]

    blocks = chunked_counts.withColumn("last_chunk", col("chunk"))
    span = 1
    while True:
        groups = blocks.withColumn("stretch", expr(f"chunk DIV {span}")).groupBy(
            "model_version", "stretch"
        )
        blocks = groups.applyInPandas(_make_pooling_function(), _BLOCK_SCHEMA)
        if span >= num_chunks:
            break
        span *= fan_in

    steps = blocks.selectExpr(
        "model_version",
        "prediction",
        "correct / reviewed AS step",
        "explode(sequence(chunk, last_chunk)) AS chunk",
    )
    return (
        chunked_counts.unionByName(steps, allowMissingColumns=True)
        .withColumn(
            "probability",
            expr(
                "max(step) OVER (PARTITION BY chunk, model_version ORDER BY prediction)"
            ),
        )
        .where("reviewed IS NOT NULL")
        .select("model_version", "prediction", "reviewed", "correct", "probability")
    )


def _make_pooling_function() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return the per-group PAVA function. It is nested so that executors don't need this package installed."""

    def pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("prediction")
        pooled = []
        for end, (total, correct) in enumerate(
            zip(blocks["reviewed"].tolist(), blocks["correct"].tolist())
        ):
            start = end
            while pooled and pooled[-1][3] * total >= correct * pooled[-1][2]:
                start, _, prev_total, prev_correct = pooled.pop()
                total = total + prev_total
                correct = correct + prev_correct
            pooled.append((start, end, total, correct))
        starts, ends, totals, correct_counts = map(list, zip(*pooled))
        return (
            blocks.iloc[starts]
            .drop(columns="stretch")
            .assign(
                reviewed=totals,
                correct=correct_counts,
                last_chunk=blocks["last_chunk"].to_numpy()[ends],
            )
        )

    return pool_adjacent_violators
