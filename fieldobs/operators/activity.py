"""Temporal and spatial patterns of species detections, normalised by recording effort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    try_divide,
)

from fieldobs import rules
from fieldobs.functions.dates import hour_of_day
from fieldobs.functions.predicates import confidence_above, in_box
from fieldobs.operators.joins import join_by_species
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize

_LAST_SPRING_MONTH = 6

# A species' arrival date is the first date on which its cumulative user-days reach 1/N of its spring total.
_ARRIVAL_QUANTILE_DENOMINATOR = 20


def collect_species_per_recording(
    identifications: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Collect high-confidence accepted names per ``rec_id`` into ``held``, sorted and bounded by the species list."""
    return (
        join_by_species(identifications, species_list)
        .filter(confidence_above(rules.CLEAN_CONFIDENCE))
        .filter("rec_id IS NOT NULL AND accepted_species IS NOT NULL")
        .groupBy("rec_id")
        .agg(expr("sort_array(collect_set(accepted_species)) AS held"))
    )


def compute_weekly_rates(
    recordings: DataFrame, recording_species: DataFrame
) -> DataFrame:
    """Compute the fraction of each week's recordings containing each species, raw and smoothed over three weeks."""
    valid_recordings = filter_valid_dates(recordings.filter(in_box()))
    visits = valid_recordings.selectExpr(
        "rec_id", "date_sub(date, weekday(date)) AS week_start"
    )
    counts = _zero_fill_species(
        _count_detections(visits, recording_species, ["week_start"]), ["week_start"]
    )
    window = """OVER (PARTITION BY accepted_species ORDER BY unix_date(week_start)
                      RANGE BETWEEN 7 PRECEDING AND 7 FOLLOWING)"""
    return counts.selectExpr(
        "*",
        "detections / recordings AS rate",
        f"sum(detections) {window} / sum(recordings) {window} AS smoothed_rate",
    )


def compute_hourly_rates(
    recordings: DataFrame, recording_species: DataFrame
) -> DataFrame:
    """Compute the fraction of each hour's recordings containing each species, and flag the species' peak hour."""
    visits = (
        recordings.filter(in_box())
        .select("rec_id", hour_of_day().alias("hour"))
        .filter("hour IS NOT NULL")
    )
    hours = recordings.sparkSession.range(24).selectExpr("int(id) AS hour")
    counts = hours.join(
        _count_detections(visits, recording_species, ["hour"]), "hour", "left"
    ).fillna(0, ["recordings"])
    return (
        _zero_fill_species(counts, ["hour"])
        .withColumn("rate", try_divide("detections", "recordings"))
        .withColumn(
            "is_peak",
            expr(
                "row_number() OVER (PARTITION BY accepted_species ORDER BY rate DESC, hour) = 1"
            ),
        )
    )


def compute_site_diversity(
    recordings: DataFrame, recording_species: DataFrame
) -> DataFrame:
    """Compute effort, species richness, Shannon diversity and the top species per named point-count site and year."""
    visits = (
        filter_valid_dates(recordings.filter("rec_type = 'point'"))
        .selectExpr(
            "rec_id", "lower(trim(point_count_loc)) AS site", "year(date) AS year"
        )
        .filter("site <> ''")
    )
    return (
        _count_detections(visits, recording_species, ["site", "year"])
        .selectExpr(
            "*", "aggregate(map_values(detections), 0L, (a, b) -> a + b) AS total"
        )
        .selectExpr(
            "site",
            "year",
            "recordings",
            "total",
            "explode_outer(detections) AS (accepted_species, count)",
        )
        .groupBy("site", "year", "recordings")
        .agg(
            count("accepted_species").alias("species"),
            expr("sum(count / total * ln(total / count)) AS shannon"),
            expr(
                "min_by(accepted_species, struct(-count, accepted_species)) AS top_species"
            ),
        )
    )


def compute_arrival_dates(clean_observations: DataFrame) -> DataFrame:
    """Compute each species' first, arrival and median spring dates per year and one-degree latitude band.

    Date quantiles are weighted by distinct user-days, which limits the effect of a single false positive or
    a very active user on the arrival date.
    """
    group_keys = ["accepted_species", "year", "lat_band"]
    partition = f"PARTITION BY {', '.join(group_keys)}"
    return (
        filter_valid_dates(clean_observations)
        .filter(f"month <= {_LAST_SPRING_MONTH}")
        .withColumn("lat_band", expr("int(floor(lat))"))
        .groupBy(*group_keys, "date")
        .agg(count_distinct("user_anon").alias("users"))
        .selectExpr(
            "*",
            f"sum(users) OVER ({partition} ORDER BY date) AS so_far",
            f"sum(users) OVER ({partition}) AS user_days",
        )
        .groupBy(*group_keys, "user_days")
        .agg(
            F.min("date").alias("first_date"),
            expr(
                f"min(if(so_far * {_ARRIVAL_QUANTILE_DENOMINATOR} >= user_days, date, NULL)) AS arrival_date"
            ),
            expr("min(if(so_far * 2 >= user_days, date, NULL)) AS median_date"),
        )
    )


def _count_detections(
    visits: DataFrame, recording_species: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count distinct ``recordings`` per key and build a ``detections`` map from species to recording count.

    Every recording is also counted once under a null species, which yields the total effort in the same pass.
    """
    entries_sql = "collect_list(struct(accepted_species, count)) FILTER (WHERE accepted_species IS NOT NULL)"
    return materialize(
        visits.filter("rec_id IS NOT NULL")
        .distinct()
        .join(recording_species, "rec_id", "left")
        .selectExpr(
            *keys,
            "explode(array_append(coalesce(held, array()), string(NULL))) AS accepted_species",
        )
        .groupBy(*keys, "accepted_species")
        .count()
        .groupBy(*keys)
        .agg(
            F.max("count").alias("recordings"),
            expr(f"map_from_entries({entries_sql}) AS detections"),
        )
    )


def _zero_fill_species(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and species detected under any key, filling missing detection counts with zero."""
    all_species = (
        counts.selectExpr("explode(detections)").agg(collect_set("key")).scalar()
    )
    return counts.withColumn("accepted_species", explode(all_species)).selectExpr(
        "accepted_species",
        *keys,
        "recordings",
        "coalesce(detections[accepted_species], 0) AS detections",
    )
