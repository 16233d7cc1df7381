"""Anomaly scores for observations, based on location, season, time of day, species range and species rarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    sqrt,
    when,
)

from fieldobs import rules
from fieldobs.functions.dates import hour_of_day, parse_date
from fieldobs.functions.geodesy import great_circle_km
from fieldobs.functions.predicates import in_box
from fieldobs.operators.joins import prepare_lookup
from fieldobs.sources.scratch import materialize

_DETAIL_COLUMNS = (
    "result_id",
    "rec_id",
    "accepted_species",
    "date",
    "time",
    "lat",
    "lon",
    "prediction",
)
OBSERVATION_COLUMNS = (*_DETAIL_COLUMNS, "user_anon")

# Minimum fraction of a species' reports for a grid cell to be in its range. The top cell is always included.
_RANGE_SHARE = 0.02

# Approximate distance between adjacent grid cells.
_NEARBY_KM = 150


def score_anomalies(observations: DataFrame) -> DataFrame:
    """Return each observation that has a species with five log-scale anomaly scores and their sum ``score``.

    A score of 0 is normal. Observations are binned by grid cell (about 110 by 100 km), half-month and three-hour
    interval. ``place_score``, ``season_score`` and ``hour_score`` measure the ratio of expected to observed other
    users reporting the species in that bin, given its overall frequency. They are uninformative in cells with no other
    users, so ``range_score`` measures the cell's distance from the species' range, decaying as the cell's report count
    grows. ``rarity_score`` measures the ratio of the average species' user count to that of this species.

    Distinct users are counted, so one user's repeated error can't make itself look normal. An unknown location, date
    or time scores 0. The input is scanned twice.
    """
    date = parse_date()
    facets = {
        "place": when(
            in_box(rules.GLOBAL_BOX),
            expr("floor(lat + 90) * 1000 + floor(lon / 2 + 90)"),
        ),
        "season": (month(date) * 2 + (dayofmonth(date) > 15).cast("int")).cast(
            "bigint"
        ),
        "hour": floor(hour_of_day() / 3),
        "anywhere": lit(0).cast("bigint"),
    }
    binned_df = observations.filter("accepted_species IS NOT NULL").withColumns(facets)
    user_counts = materialize(
        binned_df.unpivot(
            ["accepted_species", "user_anon"], list(facets), "facet", "bin"
        )
        .filter("bin IS NOT NULL")
        .groupBy("facet", "bin", "accepted_species")
        .agg(expr("count(DISTINCT coalesce(user_anon, '')) AS users"))
    )
    counts_by_facet = {
        facet: user_counts.filter(col("facet") == facet) for facet in facets
    }
    components = {
        **{
            f"{facet}_score": (facet, _compute_shortfall(counts_by_facet[facet]))
            for facet in ("place", "season", "hour")
        },
        "range_score": ("place", _compute_remoteness(counts_by_facet["place"])),
        "rarity_score": ("anywhere", _compute_rarity(counts_by_facet["anywhere"])),
    }
    for name, (facet, ratios) in components.items():
        scores = ratios.filter("ratio > 1").selectExpr(
            "accepted_species", f"bin AS {facet}", f"ln(ratio) AS {name}"
        )
        binned_df = binned_df.join(
            prepare_lookup(scores), ["accepted_species", facet], "left"
        )
    return binned_df.fillna(0.0, list(components)).selectExpr(
        *_DETAIL_COLUMNS, *components, f"{' + '.join(components)} AS score"
    )


def _compute_shortfall(user_counts: DataFrame) -> DataFrame:
    species_share = "sum(users) OVER (PARTITION BY accepted_species) / total"
    ratio = f"((sum(users) OVER (PARTITION BY bin) - 1) * {species_share} + 1) / users"
    return user_counts.withColumn(
        "total", user_counts.agg(F.sum("users")).scalar()
    ).withColumn("ratio", expr(ratio))


def _compute_remoteness(user_counts: DataFrame) -> DataFrame:
    """Compute each cell's scaled distance to the species' range. Ranges have few cells, so all pairs are compared."""
    species_window = "PARTITION BY accepted_species"
    cells = user_counts.selectExpr(
        "accepted_species",
        "bin",
        "users",
        "bin DIV 1000 - 89.5D AS lat",
        "bin % 1000 * 2 - 179D AS lon",
        "sum(users) OVER (PARTITION BY bin) AS reports",
    ).selectExpr(
        "*",
        f"""users > 1 AND users >= {_RANGE_SHARE} * sum(users) OVER ({species_window})
            OR row_number() OVER ({species_window} ORDER BY users DESC, reports DESC, bin) = 1 AS in_range""",
    )
    range_cells = cells.filter("in_range").selectExpr(
        "accepted_species", "lat AS range_lat", "lon AS range_lon"
    )
    min_distance_km = F.min(great_circle_km("lat", "lon", "range_lat", "range_lon"))
    by_cell = cells.join(range_cells, "accepted_species").groupBy(
        "accepted_species", "bin", "reports"
    )
    return by_cell.agg((min_distance_km / _NEARBY_KM / sqrt("reports")).alias("ratio"))


def _compute_rarity(user_counts: DataFrame) -> DataFrame:
    return user_counts.withColumn(
        "ratio", user_counts.agg(avg("users")).scalar() / col("users")
    )
