"""Clipping of the density map's hexagonal cells to the region boundary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldobs.functions.numbers import double
from fieldobs.operators.hexagons import CELL_KEYS, HexGrid
from fieldobs.operators.scaling import with_columns_evaluated_once
from fieldobs.sources.scratch import materialize

# Slivers below this fraction of a hexagon's area are floating-point error along a touching edge.
_MIN_AREA_SHARE = double(1e-12)

_NEXT_POINTS = "transform(points, (p, i) -> points[(i + 1) % size(points)])"
_DEDUPLICATED_POINTS = "filter(points, (p, i) -> p <> points[(i + 1) % size(points)])"


def clip_cells(cells: DataFrame, grid: HexGrid) -> DataFrame:
    """Return the cells that intersect the region, with the intersection's ``area_share`` and WKT ``shape``.

    Only border cells are clipped, each against the boundary edges that cross its grid row
    (Sutherland and Hodgman 1974). Parts of a concave ring may be connected by zero-width edges.
    """
    intersecting = materialize(grid.place(cells).filter("meets_region"))
    radius = double(grid.width / 2)
    vertices = f"""transform(sequence(0, 300, 60), angle ->
                      struct({radius} * cos(radians(angle)) AS x, {radius} * sin(radians(angle)) AS y))"""
    return intersecting.join(
        _clip_border_cells(intersecting.filter("on_border"), grid), CELL_KEYS, "left"
    ).selectExpr(
        *cells.columns,
        "if(on_border, coalesce(share, 0D), 1D) AS area_share",
        f"'MULTIPOLYGON ' || if(on_border, coalesce(text, 'EMPTY'), '((' || {_ring_to_wkt(vertices)} || '))') AS shape",
    )


def _clip_border_cells(border_cells: DataFrame, grid: HexGrid) -> DataFrame:
    """Return area ``share`` and WKT ``text`` per non-empty clipped cell. Clipping uses centre-relative coordinates."""
    clipped = border_cells.selectExpr(
        *CELL_KEYS, "center_lon", "center_lat", "inline(rings)"
    )
    clipped = clipped.withColumn("points", expr(_clamp_ring_to_row(grid.height / 2)))
    for normal_x in (math.sqrt(3), -math.sqrt(3)):
        for normal_y in (1, -1):
            clipped = clipped.withColumn(
                "points", expr(_clip_to_half_plane(normal_x, normal_y, grid.height))
            )

    twice_area = f"aggregate(zip_with(points, {_NEXT_POINTS}, (p, q) -> p.x * q.y - q.x * p.y), 0D, (a, b) -> a + b)"
    share_sql = f"if(ring_no = 0, 1, -1) * abs({twice_area}) / {double(1.5 * grid.width * grid.height)}"
    rings = with_columns_evaluated_once(
        clipped, share=expr(share_sql), text=expr(_ring_to_wkt(_DEDUPLICATED_POINTS))
    )
    polygons = _aggregate_wkt_parts(
        rings.filter(f"abs(share) > {_MIN_AREA_SHARE}"),
        [*CELL_KEYS, "polygon_no"],
        order="ring_no",
    )
    return _aggregate_wkt_parts(
        polygons.filter(f"share > {_MIN_AREA_SHARE}"), CELL_KEYS, order="polygon_no"
    )


def _clamp_ring_to_row(half_height: float) -> str:
    """Build SQL that converts a ring's ``edges`` to points, clamping each endpoint along its edge to the grid row."""

    def clamp_endpoint(endpoint_no: int) -> str:
        x = f"(edge.x{endpoint_no} - center_lon)"
        y = f"(edge.y{endpoint_no} - center_lat)"
        clamped_y = (
            f"greatest({double(-half_height)}, least({double(half_height)}, {y}))"
        )
        slope = "coalesce(try_divide(edge.x2 - edge.x1, edge.y2 - edge.y1), 0D)"
        return f"struct({x} + ({clamped_y} - {y}) * {slope} AS x, {clamped_y} AS y)"

    return f"flatten(transform(edges, edge -> array({clamp_endpoint(1)}, {clamp_endpoint(2)})))"


def _clip_to_half_plane(normal_x: float, normal_y: float, offset: float) -> str:
    """Build SQL that clips the ring ``points`` to the half-plane ``normal_x * x + normal_y * y <= offset``."""
    p, q = (
        f"({double(normal_x)} * {point}.x + {double(normal_y)} * {point}.y - {double(offset)})"
        for point in "pq"
    )
    edge_fraction = f"{p} / ({p} - {q})"
    intersection = f"struct(p.x + (q.x - p.x) * {edge_fraction} AS x, p.y + (q.y - p.y) * {edge_fraction} AS y)"
    output_points = (
        f"array(if({p} <= 0, p, NULL), if({p} * {q} < 0, {intersection}, NULL))"
    )
    return f"array_compact(flatten(zip_with(points, {_NEXT_POINTS}, (p, q) -> {output_points})))"


def _ring_to_wkt(points: str) -> str:
    closed = f"concat({points}, slice({points}, 1, 1))"
    return f"'(' || array_join(transform({closed}, p -> (center_lon + p.x) || ' ' || (center_lat + p.y)), ', ') || ')'"


def _aggregate_wkt_parts(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Sum the area shares per key, capped at 1, and concatenate the WKT fragments into a parenthesised list."""
    return parts.groupBy(*keys).agg(
        expr("least(1D, sum(share)) AS share"),
        expr(
            f"'(' || array_join(sort_array(collect_list(struct({order}, text))).text, ', ') || ')' AS text"
        ),
    )
