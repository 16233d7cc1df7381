"""Exact-size sampling. Results are deterministic for a given seed, regardless of input partitioning or order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, when

from fieldobs import rules
from fieldobs.functions.predicates import (
    confidence_above,
    confidence_at_least,
    confidence_is_valid,
)
from fieldobs.operators.joins import join_by_species
from fieldobs.operators.ordering import top_n_per_group

_BUCKET_BITS = 12


def head_sample(
    rows: DataFrame, count: int = rules.SAMPLE_ROWS, position: str = "line_no"
) -> DataFrame:
    """Return the first ``count`` rows by ``position``, which must be a unique integer column."""
    return _filter_n_smallest(rows, col(position), count)


def random_sample(
    rows: DataFrame,
    count: int = rules.SAMPLE_ROWS,
    seed: int = 0,
    position: str = "line_no",
) -> DataFrame:
    """Sample ``count`` rows uniformly without replacement; ``position`` must be a unique integer column."""
    return _filter_n_smallest(rows, _random_sort_key(seed, position), count)


def draw_stratified_sample(
    identifications: DataFrame, species_list: DataFrame, count: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``count`` identifications per listed species and confidence band, so rare species are reviewed too.

    ``weight`` is the number of identifications that each sampled row represents.
    """
    band = (
        when(confidence_at_least(rules.ATLAS_CONFIDENCE), "high")
        .when(confidence_above(rules.CLEAN_CONFIDENCE), "middle")
        .otherwise("low")
    )
    population = (
        join_by_species(identifications, species_list, "left_semi")
        .filter(confidence_at_least(rules.INGEST_CONFIDENCE) & confidence_is_valid())
        .select("line_no", "species", band.alias("band"), "rec_id", "prediction")
    )
    stratum_keys = ["species", "band"]
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    sampled = top_n_per_group(
        population, stratum_keys, [_random_sort_key(seed, "line_no")], count
    )
    return sampled.join(stratum_sizes, stratum_keys).selectExpr(
        *population.columns,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {count}) AS weight",
    )


def _random_sort_key(seed: int, position: str) -> Column:
    """Hash ``position`` into a sort key. For a fixed seed, xxHash64 permutes the 64-bit integers, so none collide."""
    return expr(f"xxhash64({seed}L, cast({position} AS BIGINT))")


def _filter_n_smallest(rows: DataFrame, key: Column, count: int) -> DataFrame:
    """Filter to the ``count`` rows with the smallest ``key``, which must be a unique integer.

    Sorting with a limit would shuffle ``count`` full rows from every task to a single one. Instead, the cut-off
    is found by iteratively refining a histogram of the keys, which takes at most six scans of shrinking key ranges.
    """
    if count <= 0:
        return rows.limit(0)
    keys = rows.select(key.cast("bigint").alias("key"))
    size, low, high = keys.selectExpr("count(*)", "min(key)", "max(key)").first()
    if size <= count:
        return rows
    while size > count and low < high:
        shift = max(0, (high - low).bit_length() - _BUCKET_BITS)
        histogram = (
            keys.filter(col("key").between(low, high))
            .groupBy(shiftright("key", shift))
            .agg(F.count("*"), F.min("key"), F.max("key"))
        )
        for _, size, low, high in sorted(histogram.collect()):
            if size >= count:
                break
            count -= size
    return rows.filter(key <= high)
