"""Breeding ranges and recording effort by grid square."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    month,
    struct,
)

from fieldobs import rules
from fieldobs.functions.predicates import confidence_at_least, in_box
from fieldobs.operators.atlas import SQUARE_KEYS, SQUARE_SPECIES_KEYS
from fieldobs.operators.components import connected_cells
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.joins import join_by_species, prepare_lookup
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize

_SQUARE_KM2 = (rules.SQUARE_METRES // 1000) ** 2


def compute_recording_effort(
    recordings: DataFrame,
    identifications: DataFrame,
    species_list: DataFrame,
    square_list: DataFrame,
) -> DataFrame:
    """Count distinct breeding-season recordings, users, days and detected species for each listed square."""
    dated = filter_valid_dates(recordings.filter("rec_id IS NOT NULL"))
    in_season = dated.filter(month("date").isin(*rules.BREEDING_MONTHS))
    gridded = with_grid_square(in_season).select(
        *SQUARE_KEYS, "rec_id", "user_anon", "date"
    )
    effort = gridded.groupBy(*SQUARE_KEYS).agg(
        count_distinct("rec_id").alias("recordings"),
        count_distinct("user_anon").alias("users"),
        count_distinct("date").alias("days"),
    )
    detections = join_by_species(
        identifications.filter(confidence_at_least(rules.ATLAS_CONFIDENCE)),
        species_list,
    )
    species_counts = (
        gridded.select(*SQUARE_KEYS, "rec_id")
        .distinct()
        .join(detections.select("rec_id", "identifier").distinct(), "rec_id")
        .groupBy(*SQUARE_KEYS)
        .agg(count_distinct("identifier").alias("species"))
    )
    listed_squares = (
        square_list.selectExpr("ykj_n AS n", "ykj_e AS e").dropna().distinct()
    )
    return (
        listed_squares.join(effort, SQUARE_KEYS, "left")
        .join(species_counts, SQUARE_KEYS, "left")
        .fillna(0)
    )


def estimate_list_completeness(breeding_observations: DataFrame) -> DataFrame:
    """Compute observed and estimated species richness per square, and their ratio as ``completeness``.

    Uses the bias-corrected Chao2 estimator (Chao 1987), treating each day of breeding observations as one sample.
    Many species detected on only one day, and few on exactly two, imply that many more remain undetected.
    """
    grouped = filter_valid_dates(breeding_observations).groupingSets(
        [SQUARE_KEYS, SQUARE_SPECIES_KEYS], *SQUARE_SPECIES_KEYS
    )
    undetected_species = (
        "(days - 1) / days * found_once * (found_once - 1) / (2 * (found_twice + 1))"
    )
    return (
        grouped.agg(count_distinct("date").alias("days"))
        .groupBy(*SQUARE_KEYS)
        .agg(
            F.max("days").alias("days"),
            count("identifier").alias("species"),
            expr("count(identifier) FILTER (WHERE days = 1) AS found_once"),
            expr("count(identifier) FILTER (WHERE days = 2) AS found_twice"),
        )
        .withColumn("estimated_species", expr(f"species + {undetected_species}"))
        .withColumn("completeness", expr("species / estimated_species"))
    )


def summarize_breeding_evidence(breeding_observations: DataFrame) -> DataFrame:
    """Build one atlas-style record per square, species and year; ``confirmed`` if a user also saw or heard the bird."""
    return (
        filter_valid_dates(breeding_observations)
        .groupBy(*SQUARE_SPECIES_KEYS, "year")
        .agg(
            count("*").alias("observations"),
            count_distinct("rec_id").alias("recordings"),
            count_distinct("user_anon").alias("users"),
            count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("prediction").alias("best_prediction"),
            expr("bool_or(isseen IS TRUE OR isheard IS TRUE) AS confirmed"),
        )
    )


def compute_yearly_turnover(breeding_observations: DataFrame) -> DataFrame:
    """Count the squares each species kept, gained and lost year over year, among those with data in both years."""
    square_window = "OVER (PARTITION BY n, e ORDER BY year)"
    return (
        breeding_observations.filter("year IS NOT NULL")
        .select(*SQUARE_SPECIES_KEYS, "year")
        .distinct()
        .groupBy(*SQUARE_KEYS, "year")
        .agg(collect_list("identifier").alias("present"))
        .selectExpr(
            "year",
            "present",
            f"lag(present) {square_window} AS earlier",
            f"lag(year) {square_window} AS earlier_year",
        )
        .filter("earlier_year = year - 1")
        .selectExpr(
            "year",
            "present",
            "earlier",
            "explode(array_union(present, earlier)) AS identifier",
        )
        .selectExpr(
            "identifier",
            "year",
            "array_contains(present, identifier) AS now",
            "array_contains(earlier, identifier) AS was",
        )
        .groupBy("identifier", "year")
        .agg(
            expr("count_if(now AND was) AS kept"),
            expr("count_if(NOT was) AS gained"),
            expr("count_if(NOT now) AS lost"),
        )
    )


def compute_range_sizes(breeding_observations: DataFrame) -> DataFrame:
    """Compute the area of each species' occupied squares in the national bounding box, and of their convex hull.

    Only the westernmost and easternmost corners on each grid line can be hull vertices, so a species'
    outline has at most two points for every 10 km of the box's height.
    """
    grid_lines = (
        breeding_observations.filter(in_box())
        .select(*SQUARE_SPECIES_KEYS)
        .distinct()
        .selectExpr("*", "explode(array(n, n + 1)) AS line")
        .groupBy("identifier", "line")
        .agg(
            expr("min(e) AS west"),
            expr("max(e) + 1 AS east"),
            expr("count_if(line = n) AS squares"),
        )
    )
    outlines = grid_lines.groupBy("identifier").agg(
        F.sum("squares").alias("squares"),
        expr("max(line) - 1 AS north_n"),
        expr("min(line) AS south_n"),
        expr("sort_array(collect_list(struct(line, east AS reach))) AS east_side"),
        expr("sort_array(collect_list(struct(line, -west AS reach))) AS west_side"),
    )
    hulls = outlines.withColumns(
        {side: expr(_convex_hull_chain(side)) for side in ("east_side", "west_side")}
    )
    return hulls.selectExpr(
        "identifier",
        "squares",
        f"squares * {_SQUARE_KM2} AS occupied_km2",
        f"({_area_under_chain('east_side')} + {_area_under_chain('west_side')}) * {_SQUARE_KM2} AS extent_km2",
        "north_n",
        "south_n",
    )


def find_range_patches(breeding_observations: DataFrame) -> DataFrame:
    """Label each species' occupied squares with their patch (connected component of adjacent squares)."""
    squares = connected_cells(
        breeding_observations.select("identifier", *SQUARE_KEYS).distinct(),
        within=["identifier"],
    )
    patches = squares.groupBy("component").agg(
        F.min(struct(*SQUARE_KEYS)).alias("first"), count("*").alias("patch_squares")
    )
    return squares.join(patches, "component").selectExpr(
        "identifier",
        *SQUARE_KEYS,
        "first.n AS patch_n",
        "first.e AS patch_e",
        "patch_squares",
    )


def find_hotspots(
    recordings: DataFrame, *, cell_metres: int = 1000, min_recordings: int = 5
) -> DataFrame:
    """Find birding sites: connected components of grid cells with at least ``min_recordings`` recordings per cell."""
    located = with_grid_square(
        recordings.filter("rec_id IS NOT NULL").filter(in_box()), cell_metres
    )
    gridded = materialize(located.select(*SQUARE_KEYS, "rec_id", "user_anon"))
    counts = gridded.groupBy(*SQUARE_KEYS).agg(count_distinct("rec_id").alias("count"))
    sites = connected_cells(counts.filter(f"count >= {min_recordings}").drop("count"))
    return (
        gridded.join(prepare_lookup(sites), SQUARE_KEYS)
        .groupBy("component")
        .agg(
            F.min(struct(*SQUARE_KEYS)).alias("first"),
            count_distinct(*SQUARE_KEYS).alias("cells"),
            count_distinct("rec_id").alias("recordings"),
            count_distinct("user_anon").alias("users"),
        )
        .selectExpr(
            "first.n AS cell_n", "first.e AS cell_e", "cells", "recordings", "users"
        )
    )


def _convex_hull_chain(points: str) -> str:
    """Build SQL for the upper convex hull (greatest ``reach``) of ``points``, which must be sorted by ``line``."""
    is_convex = """(corner.reach - chain[i - 1].reach) * (next.line - chain[i - 1].line)
                > (next.reach - chain[i - 1].reach) * (corner.line - chain[i - 1].line)"""
    return f"""aggregate({points}, slice({points}, 1, 0),
                   (chain, next) -> concat(filter(chain, (corner, i) -> if(i = 0, true, {is_convex})), array(next)))"""


def _area_under_chain(chain: str) -> str:
    trapezoid_area = f"({chain}[i].line - {chain}[i - 1].line) * ({chain}[i].reach + {chain}[i - 1].reach) / 2"
    return f"aggregate(sequence(1, size({chain}) - 1), 0D, (area, i) -> area + {trapezoid_area})"
