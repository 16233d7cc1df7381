"""Tests for the hexagonal grid layout and for clipping cells to a boundary."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldobs.operators.clipping import clip_cells
from fieldobs.operators.hexagons import CELL_KEYS, HexGrid
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.density import hex_clipped_shapes
from fieldobs.plans.density_sql import HEX_DENSITY
from tests.building import make_dataframe, make_ring
from tests.comparing import sorted_rows, run_sql

HEIGHT = 0.1 * math.sqrt(3)
HEXAGON_AREA = 0.15 * HEIGHT


@pytest.fixture
def unit_grid(spark):
    return HexGrid.over(
        make_dataframe(
            spark,
            "boundaries",
            make_ring("Unit", 0, 0, [(0, 0), (1, 0), (1, 1), (0, 1)]),
        ),
        "Unit",
    )


def test_assign_handles_points_in_cells_in_gaps_and_on_shared_edges(spark, unit_grid):
    points = {
        "centre": (0.0, 0.0),
        "odd row": (0.15, 0.17),
        "gap": (0.1, 0.05),
        "corner": (0.1, 0.0),
        "far": (1e300, -5.0),
    }
    points_df = spark.createDataFrame(
        [(name, *point) for name, point in points.items()],
        "name string, lon double, lat double",
    )
    assert sorted_rows(unit_grid.assign(points_df), "name", "hex_row", "hex_col") == [
        ("centre", 0, 0),
        ("corner", 0, 0),
        ("corner", 0, 1),
        ("odd row", 1, 0),
    ]
    assert sorted_rows(
        unit_grid.coverage(points_df.union(points_df)),
        "active_hexagons",
        "hexagon_max",
        "counted",
    ) == [(3, 4, 6)]


def test_area_share_of_corner_edge_and_interior_cells(unit_grid):
    assert (unit_grid.rows, unit_grid.columns) == (7, 7)
    area_shares = {
        row[:2]: row[2] for row in sorted_rows(clip_cells(unit_grid.cells(), unit_grid))
    }
    assert [area_shares[0, 0], area_shares[0, 2], area_shares[2, 2]] == pytest.approx(
        [0.25, 0.5, 1]
    )
    assert (0, 6) not in area_shares


def test_cell_that_only_touches_boundary_has_zero_area(spark):
    grid = HexGrid.over(
        make_dataframe(
            spark,
            "boundaries",
            make_ring("Narrow", 0, 0, [(0, 0), (0.1, 0), (0.1, 1), (0, 1)]),
        ),
        "Narrow",
    )
    assert (2, 1, 0.0, "MULTIPOLYGON EMPTY") in sorted_rows(
        clip_cells(grid.cells(), grid)
    )


def area_of(wkt: str) -> float:
    """Return the area of a WKT geometry, excluding holes. All rings must be closed."""
    total = 0.0
    for open_parens, ring_text in re.findall(r"(\(+)([^()]+)\)", wkt):
        x, y = np.array([point.split() for point in ring_text.split(",")], float).T
        assert len(x) >= 4 and (x[0], y[0]) == (x[-1], y[-1])
        total += (1 if len(open_parens) > 1 else -1) * abs(np.trapezoid(y - y[0], x))
    return total


def scanline_coverage(
    rings: list[np.ndarray], lons: np.ndarray, lat: float, num_scanlines: int = 2000
) -> list[float]:
    """For each hexagon in a grid row, estimate the area fraction inside the rings using horizontal scanlines."""
    y = lat + HEIGHT * ((np.arange(num_scanlines) + 0.5) / num_scanlines - 0.5)[:, None]
    half_width = 0.1 - abs(y - lat) / math.sqrt(3)
    (x1, y1), (x2, y2) = (
        np.concatenate(rings).T,
        np.concatenate([np.roll(points, -1, 0) for points in rings]).T,
    )
    crosses = (y1 > y) != (y2 > y)
    crossings = np.where(
        crosses, x1 + (y - y1) * (x2 - x1) / np.where(y1 == y2, 1, y2 - y1), np.inf
    )
    sorted_crossings = np.sort(crossings)[:, : crosses.sum(1).max()]
    lengths = (
        np.diff(np.clip(sorted_crossings, lon - half_width, lon + half_width))[
            :, ::2
        ].sum()
        for lon in lons
    )
    return [length * HEIGHT / num_scanlines / HEXAGON_AREA for length in lengths]


def test_clipped_shapes_match_scanline_coverage(spark, data):
    boundary = (
        pq.read_table(data / "boundaries.parquet")
        .to_pandas()
        .query("name == 'Finland'")
        .sort_values("vertex_no")
    )
    rings = [
        points[["lon", "lat"]].to_numpy()
        for _, points in boundary.groupby(["polygon_no", "ring_no"])
    ]
    grid = HexGrid.over(Dataset(spark, data).table("boundaries"))
    cells = (
        grid.with_centers(grid.cells())
        .join(clip_cells(grid.cells(), grid), CELL_KEYS, "left")
        .toPandas()
    )

    for lat, row_cells in cells.groupby("center_lat"):
        assert list(row_cells["area_share"].fillna(0)) == pytest.approx(
            scanline_coverage(rings, row_cells["center_lon"], lat), abs=1e-3
        )
    for cell in cells.dropna().itertuples():
        assert area_of(cell.shape) / HEXAGON_AREA == pytest.approx(
            cell.area_share, abs=1e-9
        )
        points = np.array(re.findall(r"([\d.]+) ([\d.]+)", cell.shape), float).reshape(
            -1, 2
        )
        dx, dy = abs(points - (cell.center_lon, cell.center_lat)).T
        assert (dy <= HEIGHT / 2 + 1e-9).all() and (
            math.sqrt(3) * dx + dy <= HEIGHT + 1e-9
        ).all()


def test_clipping_preserves_density_map_cells_and_counts(spark, awkward_data):
    columns = ("hex_row", "hex_col", "observation_count")
    assert sorted_rows(
        hex_clipped_shapes(spark, awkward_data), *columns
    ) == sorted_rows(run_sql(HEX_DENSITY, awkward_data), *columns)
