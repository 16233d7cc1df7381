"""Detect territories from repeat observations of a species at one location, days apart within the same year."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, unix_date

from fieldobs.functions.geodesy import EARTH_RADIUS_KM, great_circle_km
from fieldobs.functions.numbers import double
from fieldobs.operators.atlas import SQUARE_SPECIES_KEYS
from fieldobs.operators.joins import prepare_lookup
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize

_GROUP_KEYS = [*SQUARE_SPECIES_KEYS, "year"]

# Cartesian coordinates of a position, in Earth radii.
_UNIT_VECTOR_EXPRS = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def compute_territory_spans(
    breeding_df: DataFrame, *, radius_km: float = 0.2, min_days: int = 7
) -> DataFrame:
    """Return the longest ``span_days`` between observations at most ``radius_km`` apart, per square, species and year.

    ``first_date`` is the earliest start date of such a span. Spans shorter than ``min_days`` are dropped.

    Positions are bucketed into 3D cells small enough that all points in a cell are within the radius of each
    other, so per-cell spans give a lower bound without a self-join. Denser squares give higher bounds, and only
    locations that could still exceed the bound are joined.
    """
    locations = materialize(
        filter_valid_dates(breeding_df)
        .groupBy(*_GROUP_KEYS, "lat", "lon")
        .agg(
            F.min(unix_date("date")).alias("first"),
            F.max(unix_date("date")).alias("last"),
        )
        .withColumns(
            {
                axis: expr(f"{coord_expr} * {double(EARTH_RADIUS_KM / radius_km)}")
                for axis, coord_expr in _UNIT_VECTOR_EXPRS.items()
            }
        )
    )
    span_expr = "named_struct('days', last - first, 'earliness', -first)"
    lower_bounds = prepare_lookup(
        locations.groupBy(
            *_GROUP_KEYS,
            *(floor(col(axis) * math.sqrt(3)) for axis in _UNIT_VECTOR_EXPRS),
        )
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr(f"max({span_expr}) AS bar"),
            F.min("first").alias("opening"),
            F.max("last").alias("closing"),
        )
        .filter(f"closing - opening >= {min_days}")
    )

    locations_with_bounds = locations.join(lower_bounds, _GROUP_KEYS)
    start_candidates = locations_with_bounds.filter(
        "named_struct('days', closing - first, 'earliness', -first) > bar"
    )
    for axis in _UNIT_VECTOR_EXPRS:
        neighbor_cells = array(floor((col(axis) - 1) / 2), floor((col(axis) + 1) / 2))
        start_candidates = start_candidates.withColumn(axis, explode(neighbor_cells))
    end_candidates = locations_with_bounds.filter(
        "named_struct('days', last - opening, 'earliness', -opening) > bar"
    ).selectExpr(
        *_GROUP_KEYS,
        *(f"floor({axis} / 2) AS {axis}" for axis in _UNIT_VECTOR_EXPRS),
        "last",
        "lat AS end_lat",
        "lon AS end_lon",
    )
    pairs = start_candidates.drop("last").join(
        end_candidates, [*_GROUP_KEYS, *_UNIT_VECTOR_EXPRS]
    )
    return (
        pairs.filter(great_circle_km("lat", "lon", "end_lat", "end_lon") <= radius_km)
        .selectExpr(*_GROUP_KEYS, f"{span_expr} AS span")
        .union(lower_bounds.select(*_GROUP_KEYS, "bar"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.max("span").alias("span"))
        .filter(f"span.days >= {min_days}")
        .selectExpr(
            *_GROUP_KEYS,
            "span.days AS span_days",
            "date_from_unix_date(-span.earliness) AS first_date",
        )
    )
