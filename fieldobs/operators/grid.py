"""Project positions onto the national grid (EPSG:2393) and aggregate them by grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    radians,
    when,
)

from fieldobs import rules
from fieldobs.functions.geodesy import national_grid_steps
from fieldobs.functions.predicates import has_position, in_box
from fieldobs.operators.scaling import with_columns_evaluated_once

# Within 40 degrees of the grid's central meridian and away from the poles, the projection is accurate to 1 mm.
PROJECTION_BOUNDS = rules.BoundingBox(lat_min=-84, lat_max=84, lon_min=-13, lon_max=67)


def with_grid_metres(df: DataFrame) -> DataFrame:
    """Add ``northing`` and ``easting`` projected from ``lat`` and ``lon``; null outside the projection bounds."""
    # If the position folds to a constant, e.g. after an outer join with an empty table, Catalyst inlines each step
    # into all its uses and the expression tree blows up. This optimisation barrier prevents that constant folding.
    df = with_columns_evaluated_once(
        df, _lat=when(in_box(PROJECTION_BOUNDS), radians("lat")), _lon=radians("lon")
    )
    steps = national_grid_steps()
    for step in steps:
        df = df.withColumns({name: expr(sql) for name, sql in step.items()})
    projected = with_columns_evaluated_once(
        df, northing=col("_northing"), easting=col("_easting")
    )
    return projected.drop("_lat", "_lon", *(name for step in steps for name in step))


def with_grid_cell(df: DataFrame, cell_size_m: int = rules.SQUARE_METRES) -> DataFrame:
    """Add ``northing``, ``easting`` and the cell indices ``n`` and ``e`` for the given cell size."""
    return with_grid_metres(df).selectExpr(
        "*",
        f"cast(floor(northing / {cell_size_m}) AS INT) AS n",
        f"cast(floor(easting / {cell_size_m}) AS INT) AS e",
    )


def with_grid_square(
    df: DataFrame, cell_size_m: int = rules.SQUARE_METRES
) -> DataFrame:
    """Keep rows with a position and add their square indices ``n`` and ``e``; null outside the projection bounds."""
    return with_grid_cell(df.filter(has_position()), cell_size_m).drop(
        "northing", "easting"
    )


def find_busiest_square(gridded: DataFrame) -> tuple[int, int] | None:
    """Return the square with the most rows, breaking ties by southernmost, then westernmost."""
    counts = gridded.filter("n IS NOT NULL AND e IS NOT NULL").groupBy("n", "e").count()
    top_square = counts.orderBy(desc("count"), "n", "e").first()
    return top_square and (top_square.n, top_square.e)


def build_density_pyramid(
    clean: DataFrame, sizes_km: Sequence[int] = (1, 10, 50, 100)
) -> DataFrame:
    """Count observations, distinct species and distinct users per non-empty cell, at several cell sizes.

    Observations are projected and pre-aggregated once, by species and by user within each 1 km cell; coarser
    cells are rolled up from those aggregates.
    """
    base_counts = (
        with_grid_square(clean, 1000)
        .groupingSets(
            [("n", "e", "accepted_species"), ("n", "e", "user_anon")],
            "n",
            "e",
            "accepted_species",
            "user_anon",
        )
        .agg(expr("if(grouping(user_anon) = 1, count(*), 0) AS observations"))
    )
    return (
        base_counts.withColumn("cell_km", explode(lit(list(sizes_km))))
        .groupBy(
            "cell_km",
            expr("cast(floor(n / cell_km) AS INT) AS n"),
            expr("cast(floor(e / cell_km) AS INT) AS e"),
        )
        .agg(
            F.sum("observations").alias("observations"),
            count_distinct("accepted_species").alias("species"),
            count_distinct("user_anon").alias("users"),
        )
    )
