"""Hexagonal binning for the density map.

Hexagons are regular and flat-topped in unprojected degrees. Their centres are one width apart within a row, and odd
rows are offset by three quarters of a width. This layout covers only three quarters of the plane: points that
fall in the gaps are not counted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fieldobs import rules
from fieldobs.functions.numbers import double
from fieldobs.functions.predicates import in_box
from fieldobs.operators.regions import split_rings_by_band, with_enclosing_regions

CELL_KEYS = ["hex_row", "hex_col"]

_ODD_ROW_SHIFT = 0.75
_SQRT_3 = math.sqrt(3)

# Floating-point tolerance in degrees: a point this far outside an edge still belongs to the hexagon.
_EDGE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class HexGrid:
    """Grid of hexagons ``width`` degrees wide over ``outline``; cell (0, 0) is centred on its south-west corner."""

    outline: DataFrame
    width: float
    west: float = 0.0
    south: float = 0.0
    rows: int = 0
    columns: int = 0

    @classmethod
    def over(
        cls,
        boundaries: DataFrame,
        region: str = rules.COUNTRY,
        width: float = rules.HEXAGON_DEGREES,
    ) -> "HexGrid":
        """Build the grid covering a region's bounding box. The grid is empty if the region is not found."""
        if not width > 0:
            raise ValueError(f"Hexagons need a positive width, not {width}")
        outline = boundaries.filter(col("name") == region)
        west, south, east, north = outline.selectExpr(
            "min(lon)", "min(lat)", "max(lon)", "max(lat)"
        ).first()
        if west is None:
            return cls(outline, width)
        num_rows = math.floor((north - south) / (width * _SQRT_3 / 2)) + 2
        return cls(
            outline,
            width,
            west,
            south,
            num_rows,
            columns=math.floor((east - west) / width) + 2,
        )

    @property
    def height(self) -> float:
        return self.width * _SQRT_3 / 2

    def cells(self) -> DataFrame:
        """Return one row per grid cell."""
        cell_ids = self.outline.sparkSession.range(self.rows * self.columns)
        return cell_ids.selectExpr(
            f"int(id DIV {self.columns}) AS hex_row",
            f"int(id % {self.columns}) AS hex_col",
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing hexagon: none in a gap, and possibly two if it is ``on_edge``.

        A point can only fall in the rows and columns on either side of it, so four candidate cells are tested.
        """
        dx = f"abs(lon - {self._center_lon('hex_col')})"
        dy = f"abs(lat - {self._center_lat})"
        signed_distance = f"greatest({dy}, ({double(_SQRT_3)} * {dx} + {dy}) / 2) - {double(self.height / 2)}"
        row_index = f"floor((lat - {double(self.south)}) / {double(self.height)})"
        col_index = f"floor((lon - {self._center_lon('0')}) / {double(self.width)})"
        padded_bounds = rules.BoundingBox(
            self.south - self.height,
            self.south + self.rows * self.height,
            self.west - self.width,
            self.west + (self.columns + 1) * self.width,
        )
        return (
            points.filter(in_box(padded_bounds))
            .selectExpr(
                "*",
                f"explode(array(int({row_index}), int({row_index}) + 1)) AS hex_row",
            )
            .filter(
                f"hex_row >= 0 AND hex_row < {self.rows} AND {dy} <= {double(self.height / 2 + _EDGE_TOLERANCE)}"
            )
            .selectExpr(
                "*",
                f"explode(array(int({col_index}), int({col_index}) + 1)) AS hex_col",
            )
            .filter(f"hex_col >= 0 AND hex_col < {self.columns}")
            .filter(f"{signed_distance} <= {double(_EDGE_TOLERANCE)}")
            .withColumn(
                "on_edge", expr(f"{signed_distance} >= {double(-10 * _EDGE_TOLERANCE)}")
            )
        )

    def with_centers(self, cells: DataFrame) -> DataFrame:
        return cells.selectExpr(
            "*",
            f"{self._center_lon('hex_col')} AS center_lon",
            f"{self._center_lat} AS center_lat",
        )

    def with_vertices(self, cell_centers: DataFrame) -> DataFrame:
        """Explode each cell into six vertex rows, numbered anticlockwise from the eastern vertex."""
        radius = double(self.width / 2)
        return cell_centers.selectExpr(
            "*", "explode(sequence(0, 5)) AS vertex_no"
        ).selectExpr(
            "*",
            f"center_lon + {radius} * cos(radians(60 * vertex_no)) AS lon",
            f"center_lat + {radius} * sin(radians(60 * vertex_no)) AS lat",
        )

    def place(self, cells: DataFrame) -> DataFrame:
        """Add each cell's centre, the outline's ``rings`` in its row, ``on_border`` and ``meets_region``.

        A hexagon that intersects no outline edge is entirely inside or outside, so testing its centre is enough.
        """
        bands = split_rings_by_band(
            self.outline, self.south - self.height / 2, self.height
        )
        cells_with_rings = self.with_centers(cells).join(
            bands, expr("hex_row = band"), "left"
        )
        on_border = f"exists(coalesce(rings, array()), ring -> exists(ring.edges, edge -> {self._edge_touches()}))"
        return (
            with_enclosing_regions(cells_with_rings, "center_lon", "center_lat")
            .withColumn("on_border", expr(on_border))
            .withColumn("meets_region", expr("on_border OR size(regions) > 0"))
            .drop("band", "regions")
        )

    def count(self, points: DataFrame) -> DataFrame:
        """Count the points in each non-empty hexagon."""
        return (
            self.assign(points)
            .groupBy(*CELL_KEYS)
            .agg(F.count("*").alias("observation_count"))
        )

    def density(self, points: DataFrame) -> DataFrame:
        """Return counts and centres of non-empty hexagons intersecting the region, including points outside it."""
        region_counts = self.place(self.count(points)).filter("meets_region")
        return region_counts.select(
            *CELL_KEYS, "center_lon", "center_lat", "observation_count"
        )

    def coverage(self, points: DataFrame) -> DataFrame:
        """Summarise ``density`` in one row: number of hexagons, their mean and maximum count, and points ``counted``.

        Edge points are grouped by position to avoid double-counting a point shared by two hexagons.
        """
        edge_point = expr("if(on_edge, struct(lon, lat), NULL) AS edge_point")
        counts = self.place(
            self.assign(points).groupBy(*CELL_KEYS, edge_point).count()
        ).filter("meets_region")
        return (
            counts.groupingSets([CELL_KEYS, ["edge_point"]], *CELL_KEYS, "edge_point")
            .agg(
                expr("if(hex_row IS NULL, NULL, sum(count)) AS in_hexagon"),
                expr(
                    "if(hex_row IS NULL, if(edge_point IS NULL, sum(count), max(count)), 0) AS once"
                ),
            )
            .selectExpr(
                "count(in_hexagon) AS active_hexagons",
                "avg(in_hexagon) AS hexagon_mean",
                "max(in_hexagon) AS hexagon_max",
                "coalesce(sum(once), 0) AS counted",
            )
        )

    @property
    def _center_lat(self) -> str:
        return f"({double(self.south)} + hex_row * {double(self.height)})"

    def _center_lon(self, col_index: str) -> str:
        shift = f"(hex_row & 1) * {double(_ODD_ROW_SHIFT * self.width)}"
        return f"({double(self.west)} + {col_index} * {double(self.width)} + {shift})"

    def _edge_touches(self) -> str:
        """Return SQL for the separating axis test: an edge intersects a hexagon if they overlap on every axis."""
        radius = double(self.width / 2)
        apothem = double(self.height / 2 + _EDGE_TOLERANCE)
        overlaps = []
        for x, y in ((0, 1), (_SQRT_3 / 2, 0.5), (_SQRT_3 / 2, -0.5)):
            projections = ", ".join(
                f"{double(x)} * (edge.x{end} - center_lon) + {double(y)} * (edge.y{end} - center_lat)"
                for end in (1, 2)
            )
            overlaps.append(
                f"least({projections}) <= {apothem} AND greatest({projections}) >= -{apothem}"
            )
        dx = "(edge.x2 - edge.x1)"
        dy = "(edge.y2 - edge.y1)"
        offset = f"abs({dx} * (edge.y1 - center_lat) - {dy} * (edge.x1 - center_lon))"
        extent = f"greatest(abs({dy}) * {radius}, abs({dy}) * {radius} / 2 + abs({dx}) * {apothem})"
        return " AND ".join([*overlaps, f"{offset} <= {extent}"])
