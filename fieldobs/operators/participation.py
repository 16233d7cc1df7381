"""User participation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg, xxhash64

from fieldobs.functions.numbers import double
from fieldobs.operators.observations import filter_valid_dates

# HyperLogLog sketches with 2 ** 14 registers take at most 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {"users": "user_anon", "recordings": "rec_id"}


def reach_sketches(observations: DataFrame) -> DataFrame:
    """Count cleaned observations and build mergeable HLL sketches of users and recordings per species and year.

    The keys are hashed first because sketches ignore empty strings.
    """
    sketches = (
        hll_sketch_agg(xxhash64(key), _SKETCH_BITS).alias(f"{name}_sketch")
        for name, key in _SKETCH_COLUMNS.items()
    )
    return (
        filter_valid_dates(observations)
        .groupBy("accepted_species", "year")
        .agg(count("*").alias("observations"), *sketches)
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and recordings per species and year, per species (null year) and overall (null species).

    The sketches may come from any number of separate loads.
    """
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name}_sketch)) AS {name}")
        for name in _SKETCH_COLUMNS
    )
    # A rollup over empty input produces no grand total, so always add a zero-count row.
    zero_row = sketches.sparkSession.range(1).selectExpr("0L AS observations")
    return (
        sketches.unionByName(zero_row, allowMissingColumns=True)
        .rollup("accepted_species", "year")
        .agg(
            F.sum("observations").alias("observations"),
            *estimates,
            expr("grouping(accepted_species) = 1 AS is_total"),
        )
        .filter("observations > 0 OR is_total")
        .drop("is_total")
    )


def find_frequent_pairs(observations: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (user, species) pairs that each account for at least ``min_share`` of the cleaned observations.

    Counts are exact. Partial aggregation reduces the shuffle, and hot keys benefit the most.
    """
    counts = observations.groupBy("user_anon", "accepted_species").agg(
        count("*").alias("observations")
    )
    total = counts.agg(F.sum("observations")).scalar()
    return counts.withColumn("total", total).filter(
        f"observations / total >= {double(min_share)}"
    )
