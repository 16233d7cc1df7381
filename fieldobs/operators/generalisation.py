"""Spatial generalisation for k-anonymity: coarsen positions until no cell identifies an individual user."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, struct, year

from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.joins import balanced_join
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize


def generalise_to_cells(
    clean: DataFrame, sizes_km: Sequence[int], min_users: int
) -> DataFrame:
    """Count ``observations`` and ``users`` per species and year in the finest cells that have enough users.

    Sizes are processed in ascending order. A cell is published if its still unassigned observations come from at least
    ``min_users`` users, so differencing coarse and fine cells reveals nothing. Suppressed observations are counted
    in a row with null ``cell_km``, ``n`` and ``e``. Observations without a valid date are excluded.

    Observations are projected and pre-aggregated once, by user and 1 km cell; each size processes only the remainder.
    """
    if min_users < 1 or min(sizes_km, default=0) < 1:
        raise ValueError("Cells need a size of at least 1 km, and at least one user")
    agg_exprs = F.sum("observations").alias("observations"), count_distinct(
        "user_anon"
    ).alias("users")
    unassigned = materialize(
        with_grid_square(filter_valid_dates(clean), 1000)
        .groupBy("accepted_species", year("date").alias("year"), "n", "e", "user_anon")
        .agg(count("*").alias("observations"))
    )
    published = []
    for size in sorted(set(sizes_km)):
        indices = (
            floor(col(axis) / size).cast("int").alias(axis) for axis in ("n", "e")
        )
        binned = unassigned.withColumn(
            "cell",
            struct("accepted_species", "year", lit(size).alias("cell_km"), *indices),
        )
        cells = materialize(
            binned.groupBy("cell").agg(*agg_exprs).filter(col("users") >= min_users)
        )
        published.append(cells.select("cell.*", "observations", "users"))
        joined = balanced_join(binned, cells.select("cell", "users"), "cell", "left")
        unassigned = materialize(
            joined.filter("users IS NULL").select(*unassigned.columns)
        )
    suppressed = unassigned.groupBy("accepted_species", "year").agg(*agg_exprs)
    return reduce(DataFrame.union, published).unionByName(
        suppressed, allowMissingColumns=True
    )
