"""Great-circle distances and the coordinate transformation from WGS84 degrees to the national grid (EPSG:2393)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from fieldobs.functions.numbers import double

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Ellipsoid:
    radius: float
    flattening: float

    @property
    def polar_radius(self) -> float:
        return self.radius * (1 - self.flattening)

    @property
    def eccentricity_squared(self) -> float:
        return self.flattening * (2 - self.flattening)


WGS84 = Ellipsoid(6378137.0, 1 / 298.257223563)
INTERNATIONAL_1924 = Ellipsoid(6378388.0, 1 / 297.0)

# Helmert transformation parameters from the KKJ datum to WGS84, in the position vector convention.
_HELMERT_TRANSLATION_METRES = (-96.062, -82.428, -121.753)
_HELMERT_ROTATION_ARC_SECONDS = (4.801, 0.345, -1.376)
_HELMERT_SCALE_PPM = 1.496

# Parameters of the grid's transverse Mercator projection. The scale factor on the central meridian is 1.
_CENTRAL_MERIDIAN_DEGREES = 27.0
_FALSE_EASTING_METRES = 3_500_000.0


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between two points, in kilometres."""
    return haversine_km(f"{lat2} - {lat1}", f"{lon2} - {lon1}", lat1, lat2)


def haversine_km(delta_lat: str, delta_lon: str, lat1: str, lat2: str) -> Column:
    """Return the haversine distance. It increases with both deltas and decreases as either latitude nears a pole."""
    lat_term = f"pow(sin(radians({delta_lat}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({delta_lon}) / 2), 2)"
    distance = f"{double(2 * EARTH_RADIUS_KM)} * asin(sqrt(least(1D, {lat_term} + {lon_term})))"
    return expr(f"if(({delta_lat}) + ({delta_lon}) IS NULL, NULL, {distance})")


def national_grid_steps() -> list[dict[str, str]]:
    """Build SQL steps that convert ``_lat`` and ``_lon`` (radians) to ``_northing`` and ``_easting`` (metres).

    Each step defines new columns in terms of earlier ones, so that no intermediate value is computed twice.
    """
    return [
        *_to_geocentric(WGS84),
        _to_local_datum(),
        *_to_latitude(INTERNATIONAL_1924),
        *_project(INTERNATIONAL_1924),
    ]


def _to_geocentric(ellipsoid: Ellipsoid) -> list[dict[str, str]]:
    e2 = double(ellipsoid.eccentricity_squared)
    return [
        {"_sin": "sin(_lat)", "_cos": "cos(_lat)"},
        {"_normal": f"{double(ellipsoid.radius)} / sqrt(1 - {e2} * _sin * _sin)"},
        {
            "_wgs_x": "_normal * _cos * cos(_lon)",
            "_wgs_y": "_normal * _cos * sin(_lon)",
            "_wgs_z": f"_normal * (1 - {e2}) * _sin",
        },
    ]


def _to_local_datum() -> dict[str, str]:
    """Build one affine map that inverts the Helmert transformation and rotates the x axis to the central meridian."""
    rx, ry, rz = np.radians(np.array(_HELMERT_ROTATION_ARC_SECONDS) / 3600)
    helmert = (1 + _HELMERT_SCALE_PPM * 1e-6) * np.array(
        [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
    )
    sin = math.sin(math.radians(_CENTRAL_MERIDIAN_DEGREES))
    cos = math.cos(math.radians(_CENTRAL_MERIDIAN_DEGREES))
    matrix = np.array([[cos, sin, 0], [-sin, cos, 0], [0, 0, 1]]) @ np.linalg.inv(
        helmert
    )
    offsets = -matrix @ np.array(_HELMERT_TRANSLATION_METRES)
    return {
        name: f"{double(x)} * _wgs_x + {double(y)} * _wgs_y + {double(z)} * _wgs_z + {double(offset)}"
        for name, (x, y, z), offset in zip(("_x", "_y", "_z"), matrix, offsets)
    }


def _to_latitude(ellipsoid: Ellipsoid) -> list[dict[str, str]]:
    """Build SQL steps that compute the tangent of the latitude using Bowring's formula (1976)."""
    a, b = ellipsoid.radius, ellipsoid.polar_radius
    focal_squared = a * a - b * b
    return [
        {"_axis": "sqrt(_x * _x + _y * _y)"},
        {"_tan_reduced": f"_z * {double(a / b)} / _axis"},
        {"_cos3_reduced": "pow(1 + _tan_reduced * _tan_reduced, -1.5D)"},
        {
            "_tan": f"(_z + {double(focal_squared / b)} * pow(_tan_reduced, 3) * _cos3_reduced)"
            f" / (_axis - {double(focal_squared / a)} * _cos3_reduced)"
        },
    ]


def _project(ellipsoid: Ellipsoid) -> list[dict[str, str]]:
    """Build SQL steps for the transverse Mercator projection using the fourth-order Krueger series (Karney 2011)."""
    e = double(math.sqrt(ellipsoid.eccentricity_squared))
    n = ellipsoid.flattening / (2 - ellipsoid.flattening)
    scale = double(ellipsoid.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64))
    coefficients = {
        2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        4: 13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        6: 61 * n**3 / 240 - 103 * n**4 / 140,
        8: 49561 * n**4 / 161280,
    }
    north = " + ".join(
        f"{double(coeff)} * sin({k} * _xi) * cosh({k} * _eta)"
        for k, coeff in coefficients.items()
    )
    east = " + ".join(
        f"{double(coeff)} * cos({k} * _xi) * sinh({k} * _eta)"
        for k, coeff in coefficients.items()
    )
    return [
        {
            "_tan_conformal": f"sinh(asinh(_tan) - {e} * atanh({e} * _tan / sqrt(1 + _tan * _tan)))"
        },
        {
            "_xi": "atan2(_tan_conformal, _x / _axis)",
            "_eta": "atanh(_y / _axis / sqrt(1 + _tan_conformal * _tan_conformal))",
        },
        {
            "_northing": f"{scale} * (_xi + {north})",
            "_easting": f"{scale} * (_eta + {east}) + {double(_FALSE_EASTING_METRES)}",
        },
    ]
