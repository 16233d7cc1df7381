"""Tests for the national grid projection, verified against an independent inverse transform."""

import numpy as np
import pyarrow as pa
import pytest

from fieldobs.operators.grid import (
    find_busiest_square,
    with_grid_metres,
    with_grid_square,
)
from tests.building import make_dataframe
from tests.comparing import sorted_rows


def to_degrees(
    northing: np.ndarray, easting: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Invert the projection using the complex meridian arc (no series expansion), then shift the datum to WGS84."""
    a, e2 = 6378388.0, (2 - 1 / 297) / 297
    e = np.sqrt(e2)
    nodes, weights = np.polynomial.legendre.leggauss(40)

    def meridional_radius(phi):
        return a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5

    target = northing + 1j * (easting - 3_500_000)
    phi = target / a
    for _ in range(8):
        arc = phi / 2 * (meridional_radius(np.outer(phi, (nodes + 1) / 2)) @ weights)
        phi = phi - (arc - target) / meridional_radius(phi)
    isometric = np.log(np.tan(np.pi / 4 + phi / 2)) - e * np.arctanh(e * np.sin(phi))
    lon = isometric.imag + np.radians(27)
    lat = np.zeros(len(phi))
    for _ in range(12):
        lat = np.arcsin(np.tanh(isometric.real + e * np.arctanh(e * np.sin(lat))))

    normal_radius = a / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    local_xyz = (
        normal_radius
        * np.array(
            [
                np.cos(lat) * np.cos(lon),
                np.cos(lat) * np.sin(lon),
                (1 - e2) * np.sin(lat),
            ]
        )
    ).T
    rotation = np.radians(np.array([4.801, 0.345, -1.376]) / 3600)
    x, y, z = (
        (1 + 1.496e-6) * (local_xyz + np.cross(rotation, local_xyz))
        + [-96.062, -82.428, -121.753]
    ).T
    wgs_e2 = (2 - 1 / 298.257223563) / 298.257223563
    for _ in range(12):
        lat = np.arctan2(
            z + wgs_e2 * 6378137 * np.sin(lat) / np.sqrt(1 - wgs_e2 * np.sin(lat) ** 2),
            np.hypot(x, y),
        )
    return np.degrees(lat), np.degrees(np.arctan2(y, x))


def test_projection_matches_known_coordinates(spark):
    row = with_grid_metres(
        make_dataframe(spark, "recordings", [{"lat": 60.1699, "lon": 24.9384}])
    ).first()
    assert (row.northing, row.easting) == pytest.approx(
        (6674920.37, 3385734.80), abs=0.01
    )


def test_projection_round_trip_error_is_under_two_centimetres(spark):
    rng = np.random.default_rng(0)
    points = pa.table(
        {"lat": rng.uniform(-84, 84, 3000), "lon": rng.uniform(-13, 67, 3000)}
    )
    result = with_grid_metres(spark.createDataFrame(points)).toPandas()
    lat, lon = to_degrees(result["northing"].to_numpy(), result["easting"].to_numpy())
    error_metres = 111_320 * np.hypot(
        lat - result["lat"], (lon - result["lon"]) * np.cos(np.radians(lat))
    )
    assert error_metres.max(skipna=False) < 0.02


def test_drops_rows_missing_coordinates_and_keeps_rows_outside_grid(spark):
    positions = [
        (69.9086, 27.0284),
        (None, 25.0),
        (float("nan"), 25.0),
        (999.0, 999.0),
        (60.0, float("inf")),
    ]
    df = make_dataframe(
        spark, "recordings", [{"lat": lat, "lon": lon} for lat, lon in positions]
    )
    assert sorted_rows(with_grid_square(df), "line_no", "n", "e") == [
        (1, 775, 350),
        (4, None, None),
        (5, None, None),
    ]


def test_grid_square_filters_and_joins_do_not_duplicate_projection_in_plan(
    spark, sample_data
):
    gridded_df = with_grid_square(
        spark.read.parquet(str(sample_data / "recordings.parquet"))
    )
    joined_df = gridded_df.where("n > 660").join(
        spark.range(700).selectExpr("int(id) AS n", "338 AS e"), ["n", "e"]
    )
    assert (
        joined_df._jdf.queryExecution().optimizedPlan().toString().count("ATAN2") == 1
    )


def test_projection_handles_left_join_with_empty_table(spark, awkward_data, empty_data):
    identifications_df = spark.read.parquet(
        str(awkward_data / "identifications.parquet")
    )
    joined_df = identifications_df.join(
        spark.read.parquet(str(empty_data / "recordings.parquet")), "rec_id", "left"
    )
    assert (
        sorted_rows(with_grid_metres(joined_df), "northing", "easting")
        == [(None, None)] * identifications_df.count()
    )


def test_busiest_square_breaks_ties_by_lowest_northing_then_easting(spark):
    squares = [
        (2, 1),
        (2, 1),
        (1, 3),
        (1, 3),
        (1, 2),
        (1, 2),
        (0, 0),
        *[(None, None)] * 3,
    ]
    assert find_busiest_square(spark.createDataFrame(squares, "n int, e int")) == (1, 2)
