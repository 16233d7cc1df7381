"""Species presence prediction for atlas squares, without using the target square's own atlas records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_set, count, explode, expr

from fieldobs import rules
from fieldobs.functions.predicates import confidence_at_least, in_months
from fieldobs.models.logistic import LogOdds, sigmoid
from fieldobs.operators.atlas import SQUARE_KEYS, SQUARE_SPECIES_KEYS
from fieldobs.operators.scaling import over_all_cores
from fieldobs.sources.scratch import materialize

OBSERVATION_COLUMNS = (*SQUARE_SPECIES_KEYS, "month", "prediction")

# Block side length, in squares. A neighbourhood is 3x3 blocks.
_BLOCK_SQUARES = 8
_BLOCK = ["block_n", "block_e"]

# Pseudo-count, in squares, that shrinks small-sample local prevalence towards the nationwide average.
_PRIOR_SQUARES = 10

_FEATURES = ("nationwide", "nearby", "thoroughness", "heard", "heard_breeding")


def predict_presence(
    squares: DataFrame, species_list: DataFrame, gridded: DataFrame, held_out: Column
) -> DataFrame:
    """Return the ``recorded`` label, ``probability`` and ``baseline`` for each held-out square and listed species.

    Fits a logistic regression on the species' nationwide and local prevalence, the survey completeness of squares
    in the same activity category, and the app's detections in the square. The baseline is the fraction of training
    squares where the species is recorded.
    """
    sites = materialize(_build_sites(squares, species_list, held_out))
    examples = materialize(_build_examples(sites, gridded))
    log_odds = LogOdds.fit(examples.filter("NOT held_out"), "recorded", _FEATURES)
    probability = sigmoid(log_odds.column()).alias("probability")
    return examples.filter("held_out").select(
        *SQUARE_SPECIES_KEYS, "recorded", probability, "baseline"
    )


def compute_mean_squared_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of the baseline."""
    return predictions.selectExpr(
        "count(*) AS rows",
        "avg(pow(probability - int(recorded), 2)) AS squared_error",
        "avg(pow(baseline - int(recorded), 2)) AS baseline_squared_error",
    )


def _build_sites(
    squares: DataFrame, species_list: DataFrame, held_out: Column
) -> DataFrame:
    """Return each square with the ``listed`` species, the subset ``found`` in it, and training-set statistics."""
    listed_species = species_list.agg(collect_set("identifier")).scalar()
    sites = materialize(
        squares.withColumns(
            {"held_out": held_out, "listed": listed_species}
        ).selectExpr(
            *SQUARE_KEYS,
            "activity_category",
            "held_out",
            "listed",
            "array_intersect(recorded, listed) AS found",
            f"n DIV {_BLOCK_SQUARES} AS block_n",
            f"e DIV {_BLOCK_SQUARES} AS block_e",
        )
    )
    training = sites.filter("NOT held_out")
    overall_stats = training.selectExpr(
        "struct(count(*) AS squares, avg(size(found)) AS richness)"
    )
    category_stats = expr(
        "struct(count(*) AS squares, sum(size(found)) AS records) AS alike"
    )
    thoroughness_sql = (
        "ln((try_divide(alike.records, overall.richness) + 1) / (alike.squares + 1))"
    )
    return (
        sites.withColumn("overall", overall_stats.scalar())
        .join(
            training.groupBy("activity_category").agg(category_stats),
            "activity_category",
            "left",
        )
        .join(_count_in_neighbourhood(training, "squares_around"), _BLOCK, "left")
        .withColumn("thoroughness", expr(f"coalesce({thoroughness_sql}, 0)"))
        .transform(over_all_cores, *SQUARE_KEYS)
    )


def _build_examples(sites: DataFrame, gridded: DataFrame) -> DataFrame:
    """Build labels and features per square and listed species. Neighbourhoods exclude the square to avoid leakage."""
    records = sites.filter("NOT held_out").selectExpr(
        *_BLOCK, "explode(found) AS identifier"
    )
    app_detections = gridded.groupBy(*SQUARE_SPECIES_KEYS).agg(
        count("*").alias("observations"),
        bool_or(in_months() & confidence_at_least(rules.ATLAS_CONFIDENCE)).alias(
            "in_season"
        ),
    )
    local_prevalence = f"""(coalesce(records_around, 0) - int(recorded AND NOT held_out) + {_PRIOR_SQUARES} * share)
                      / (coalesce(squares_around, 0) - int(NOT held_out) + {_PRIOR_SQUARES})"""
    return (
        sites.withColumn("identifier", explode("listed"))
        .withColumn("recorded", expr("array_contains(found, identifier)"))
        .join(
            records.groupBy("identifier").agg(count("*").alias("records")),
            "identifier",
            "left",
        )
        .join(
            _count_in_neighbourhood(records, "records_around", "identifier"),
            [*_BLOCK, "identifier"],
            "left",
        )
        .join(app_detections, SQUARE_SPECIES_KEYS, "left")
        .withColumn(
            "share", expr("(coalesce(records, 0) + 0.5D) / (overall.squares + 1)")
        )
        .selectExpr(
            *SQUARE_SPECIES_KEYS,
            "held_out",
            "recorded",
            "coalesce(try_divide(records, overall.squares), 0) AS baseline",
            "-ln(1 / share - 1) AS nationwide",
            f"-ln(1 / ({local_prevalence}) - 1) AS nearby",
            "thoroughness",
            "ln(1 + coalesce(observations, 0)) AS heard",
            "double(in_season IS TRUE) AS heard_breeding",
        )
    )


def _count_in_neighbourhood(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Count the rows in each block's 3x3 neighbourhood, grouped by ``keys``."""
    counts = df.groupBy(*_BLOCK, *keys).count()
    for axis in _BLOCK:
        counts = counts.withColumn(
            axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    return counts.groupBy(*_BLOCK, *keys).agg(F.sum("count").alias(output_col))
