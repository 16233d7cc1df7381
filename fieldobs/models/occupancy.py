"""Occupancy model with imperfect detection (MacKenzie et al. 2002), fitted by expectation maximisation (EM)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from fieldobs.functions.predicates import in_box
from fieldobs.operators.atlas import SQUARE_KEYS, SQUARE_SPECIES_KEYS
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize


def estimate_occupancy(observations: DataFrame, num_iter: int = 30) -> DataFrame:
    """Estimate each species' occupancy rate and its per-visit detection probability in occupied squares.

    A visit is a day on which any species was detected in the square. Squares where a species was never detected
    differ only in their visit count, so each species is fitted from a small histogram, without
    further passes over the data.
    """
    day_counts = materialize(
        filter_valid_dates(observations.filter(in_box()))
        .groupingSets([SQUARE_KEYS, SQUARE_SPECIES_KEYS], *SQUARE_SPECIES_KEYS)
        .agg(count_distinct("date").alias("days"))
    )
    site_visits = day_counts.filter("identifier IS NULL").selectExpr(
        *SQUARE_KEYS, "days AS visits"
    )
    histogram = (
        site_visits.groupBy("visits")
        .count()
        .agg(expr("sort_array(collect_list(struct(visits, count)))"))
    )
    species_stats = (
        day_counts.filter("identifier IS NOT NULL")
        .join(site_visits, SQUARE_KEYS)
        .groupBy("identifier", "visits")
        .agg(count("*").alias("count"), F.sum("days").alias("days"))
        .groupBy("identifier")
        .agg(
            F.sum("count").alias("detected_sites"),
            F.sum("days").alias("detections"),
            expr("sum(count * visits) AS visits_where_detected"),
            expr("map_from_entries(collect_list(struct(visits, count))) AS detected"),
        )
        .withColumn("all_sites", histogram.scalar())
    )
    undetected = "transform(all_sites, bin -> struct(bin.visits, bin.count - coalesce(detected[bin.visits], 0) AS count))"
    initial = "struct(0.5D AS occupancy, 0.5D AS detection)"
    return (
        species_stats.selectExpr(
            "*",
            f"{undetected} AS silent",
            "aggregate(all_sites.count, 0L, (a, b) -> a + b) AS sites",
        )
        .withColumn(
            "fit",
            expr(
                f"aggregate(sequence(1, {num_iter}), {initial}, (fit, step) -> {_em_step_sql('fit')})"
            ),
        )
        .select(
            "identifier", "sites", "detected_sites", "fit.occupancy", "fit.detection"
        )
    )


def _em_step_sql(params: str) -> str:
    """Build SQL for one EM iteration, weighting squares with no detections (``silent``) by posterior occupancy."""
    p_missed = f"{params}.occupancy * pow(1 - {params}.detection, bin.visits)"
    expected_occupied = f"bin.count * coalesce(try_divide({p_missed}, {p_missed} + (1 - {params}.occupancy)), 0)"
    return f"""aggregate(
        silent,
        struct(double(detected_sites) AS sites, double(visits_where_detected) AS visits),
        (occupied, bin) -> struct(occupied.sites + {expected_occupied} AS sites,
                                  occupied.visits + {expected_occupied} * bin.visits AS visits),
        occupied -> struct(occupied.sites / sites AS occupancy, detections / occupied.visits AS detection))"""
