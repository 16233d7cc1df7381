"""Spatial operations on polygon regions, treating longitude and latitude as planar coordinates.

A region consists of its outer rings (``ring_no`` 0), each minus the holes of the same polygon. Rings are
implicitly closed and may use either winding order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    explode_outer,
    expr,
    struct,
)

from fieldobs.functions.numbers import double
from fieldobs.functions.predicates import has_position, in_box
from fieldobs.operators.joins import prepare_lookup
from fieldobs.operators.observations import build_observations

RING_KEYS = ("name", "polygon_no", "ring_no")

# Tolerance so that floating-point error cannot exclude an edge from a band that it touches.
_BAND_MARGIN = 1e-9


def build_ring_edges(boundaries: DataFrame) -> DataFrame:
    """Return one row per edge, from each vertex (``x1``, ``y1``) to the next (``x2``, ``y2``); x is longitude."""
    ring_window = f"OVER (PARTITION BY {', '.join(RING_KEYS)} ORDER BY vertex_no)"
    return boundaries.selectExpr(
        *RING_KEYS,
        "vertex_no",
        "lon AS x1",
        "lat AS y1",
        f"coalesce(lead(lon) {ring_window}, first(lon) {ring_window}) AS x2",
        f"coalesce(lead(lat) {ring_window}, first(lat) {ring_window}) AS y2",
    )


def describe_regions(boundaries: DataFrame) -> DataFrame:
    """Return each region's polygon, hole and vertex counts, bounding box and area in square degrees."""
    rings = (
        build_ring_edges(boundaries)
        .groupBy(*RING_KEYS)
        .agg(
            count("*").alias("vertices"),
            expr(
                "struct(min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north) AS box"
            ),
            expr("abs(sum((x1 - x2) * (y1 + y2))) / 2 AS area"),
        )
    )
    return rings.groupBy("name").agg(
        expr("int(count_if(ring_no = 0)) AS polygons"),
        expr("int(count_if(ring_no <> 0)) AS holes"),
        F.sum("vertices").alias("vertices"),
        F.min("box.west").alias("lon_min"),
        F.min("box.south").alias("lat_min"),
        F.max("box.east").alias("lon_max"),
        F.max("box.north").alias("lat_max"),
        expr("sum(if(ring_no = 0, area, -area)) AS area"),
    )


def split_rings_by_band(
    boundaries: DataFrame, origin_lat: float, band_degrees: float
) -> DataFrame:
    """Bucket ring edges into latitude bands, which turns a spatial join into an equi-join on ``band``.

    Band b starts at ``origin_lat + b * band_degrees``. ``rings`` holds every ring that intersects the band,
    with its intersecting ``edges`` in vertex order.
    """

    def band_index(latitude: str, margin: float) -> str:
        return f"floor(({latitude} - {double(origin_lat)}) / {double(band_degrees)} + {double(margin)})"

    edge_bands = f"sequence({band_index('least(y1, y2)', -_BAND_MARGIN)}, {band_index('greatest(y1, y2)', _BAND_MARGIN)})"
    return (
        build_ring_edges(boundaries)
        .withColumn("band", expr(f"explode({edge_bands})"))
        .repartition("band")
        .groupBy("band", *RING_KEYS)
        .agg(
            expr("sort_array(collect_list(struct(vertex_no, x1, y1, x2, y2))) AS edges")
        )
        .groupBy("band")
        .agg(collect_list(struct(*RING_KEYS, "edges")).alias("rings"))
    )


def with_enclosing_regions(rows: DataFrame, lon: str, lat: str) -> DataFrame:
    """Add ``regions``: the names of the regions containing each point. Rows must include their band's ``rings``.

    Uses ray casting: a point is inside a ring if an eastward ray from it crosses the ring an odd number of times.
    """
    crosses_ray = f"""(edge.y1 > {lat}) <> (edge.y2 > {lat}) AND (edge.y2 > edge.y1) =
                  ((edge.x2 - edge.x1) * ({lat} - edge.y1) > ({lon} - edge.x1) * (edge.y2 - edge.y1))"""
    enclosing_rings = f"filter(coalesce(rings, array()), ring -> size(filter(ring.edges, edge -> {crosses_ray})) % 2 = 1)"
    same_polygon = "hole.name = ring.name AND hole.polygon_no = ring.polygon_no"
    in_hole = f"exists(_around, hole -> hole.ring_no <> 0 AND {same_polygon})"
    regions = f"array_distinct(filter(_around, ring -> ring.ring_no = 0 AND NOT {in_hole}).name)"
    return (
        rows.withColumn("_around", expr(enclosing_rings))
        .withColumn("regions", expr(regions))
        .drop("_around")
    )


def with_regions(
    rows: DataFrame, boundaries: DataFrame, band_degrees: float = 0.02
) -> DataFrame:
    """Add ``regions``: the names of all regions that contain the row's position."""
    bands = prepare_lookup(split_rings_by_band(boundaries, 0, band_degrees))
    banded = rows.withColumn("band", expr(f"floor(lat / {double(band_degrees)})")).join(
        bands, "band", "left"
    )
    return with_enclosing_regions(banded, "lon", "lat").drop("band", "rings")


def count_by_region(
    recordings: DataFrame,
    identifications: DataFrame,
    species_list: DataFrame,
    boundaries: DataFrame,
) -> DataFrame:
    """Count observations, species and users per region (null if none), inside and outside the national bounding box.

    Regions are assigned before the join because there are several times as many identifications as recordings.
    """
    located = with_regions(recordings, boundaries)
    return (
        build_observations(
            located, identifications, species_list, recording_extra=["regions"]
        )
        .filter(has_position())
        .withColumns({"region": explode_outer("recording_regions"), "in_box": in_box()})
        .groupBy("region", "in_box")
        .agg(
            count("*").alias("observations"),
            count_distinct("accepted_species").alias("species"),
            count_distinct("user_anon").alias("users"),
        )
    )
