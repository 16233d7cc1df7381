"""Descriptive statistics of the observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    struct,
)

from fieldobs import rules
from fieldobs.functions.numbers import double
from fieldobs.functions.predicates import confidence_at_least, in_box, in_months
from fieldobs.functions.text import slug
from fieldobs.operators.joins import broadcast_if_small
from fieldobs.operators.ordering import top_n_per_group


def count_per_species(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy("accepted_species").count()


def compute_histogram(
    df: DataFrame, column: str = "prediction", bins: int = 100
) -> DataFrame:
    """Count finite values in ``bins`` equal-width bins from min to max; only the last bin includes its upper edge.

    The range is widened by 0.5 each way if all values are equal, and is 0 to 1 if there are none. One pass finds
    the range and a second one counts, so a task shuffles at most one row per bin.
    """
    values = df.filter(f"abs({column}) < double('Infinity')").select(
        col(column).alias("value")
    )
    low, high = values.selectExpr(
        "coalesce(min(value), 0)", "coalesce(max(value), 1)"
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    start = double(low)
    width = double((high - low) / bins)

    def edge_sql(index: str) -> str:
        return f"{start} + ({index}) * {width}"

    # Floating-point division can put a boundary value in the wrong bin, so check the estimate against the bin edges.
    estimated_bin = (
        f"int(least({bins - 1}, floor(try_divide(value - {start}, {width}))))"
    )
    corrected_bin = f"""if({edge_sql("guess")} <= value AND value < {edge_sql("guess + 1")}, guess,
                     size(filter(sequence(0, {bins - 1}), i -> {edge_sql("i")} <= value)) - 1)"""
    binned = values.selectExpr("value", f"{estimated_bin} AS guess").selectExpr(
        f"{corrected_bin} AS bin", "1L AS count"
    )
    return (
        binned.unionByName(
            df.sparkSession.range(bins).selectExpr("int(id) AS bin", "0L AS count")
        )
        .groupBy("bin")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "bin",
            f"{edge_sql('bin')} AS lower",
            f"if(bin = {bins - 1}, {double(high)}, {edge_sql('bin + 1')}) AS upper",
            "count",
        )
    )


def compute_monthly_profile(observations: DataFrame) -> DataFrame:
    """Count observations per species for all twelve months, pooling years and ignoring position and confidence."""
    month_structs = ", ".join(
        f"struct({month} AS month, count_if(month = {month}) AS count)"
        for month in range(1, 13)
    )
    return (
        observations.filter(
            "user_anon IS NOT NULL AND accepted_species IS NOT NULL AND month IS NOT NULL"
        )
        .groupBy("accepted_species")
        .agg(slug().alias("slug"), expr(f"array({month_structs}) AS months"))
        .selectExpr("accepted_species", "slug", "inline(months)")
    )


def rank_species_and_users(clean_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` species and users by observation count, labeled by ``kind``. Ties are broken by name."""
    names = clean_df.selectExpr(
        "stack(2, 'species', accepted_species, 'user', user_anon) AS (kind, name)"
    )
    ranked = top_n_per_group(
        names.groupBy("kind", "name").count(), ["kind"], [desc("count"), "name"], top_n
    )
    return ranked.select("kind", "rank", "name", "count")


def summarize_density(clean_df: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row of figures about the clean observations and the ``coverage`` of their density map."""
    stats = clean_df.selectExpr(
        "count(*) AS observations",
        "count(DISTINCT accepted_species) AS species",
        "count(DISTINCT user_anon) AS users",
        "min(lat) AS lat_min",
        "max(lat) AS lat_max",
        "min(lon) AS lon_min",
        "max(lon) AS lon_max",
        "avg(prediction) AS prediction_mean",
        "stddev_samp(prediction) AS prediction_std",
    )
    summary = stats.withColumn("map", coverage.select(struct("*")).scalar()).select(
        *stats.columns, "map.*"
    )
    return summary.withColumn("uncounted", expr("observations - counted")).drop(
        "counted"
    )


def filter_mappable_observations(
    observations: DataFrame,
    *,
    months: Sequence[int] = rules.BREEDING_MONTHS,
    box: rules.BoundingBox = rules.NATIONAL_BOX,
) -> DataFrame:
    """Return observations counted on the species' summer maps, at any confidence. Only rows with a user are plotted."""
    filtered = (
        observations.filter("accepted_species IS NOT NULL")
        .filter(in_months(months))
        .filter(in_box(box))
    )
    return filtered.selectExpr(
        "accepted_species", "lon", "lat", "user_anon IS NOT NULL AS is_point"
    )


def compute_map_totals(mappable: DataFrame) -> DataFrame:
    """Return each species' observation total (shown in the map title) and number of plotted points."""
    return mappable.groupBy("accepted_species").agg(
        slug().alias("slug"),
        count("*").alias("map_total"),
        count_if("is_point").alias("points"),
    )


def get_map_points(mappable: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner-join the map points to the materialized per-species ``totals``."""
    return (
        mappable.filter("is_point")
        .drop("is_point")
        .join(broadcast_if_small(totals), "accepted_species")
    )


def build_slug_catalog(
    identifications: DataFrame, species_list: DataFrame
) -> DataFrame:
    """List the observed species with their filename-safe slugs, flagging slug collisions."""
    observed_species = (
        identifications.filter(confidence_at_least(rules.INGEST_CONFIDENCE))
        .select("species")
        .distinct()
    )
    return (
        observed_species.join(
            species_list.filter("accepted_species IS NOT NULL"), "species"
        )
        .groupBy("accepted_species")
        .agg(slug().alias("slug"), count_distinct("species").alias("app_names"))
        .withColumn("shares_slug", expr("count(*) OVER (PARTITION BY slug) > 1"))
    )
