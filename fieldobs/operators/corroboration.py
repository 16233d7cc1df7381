"""Find sightings corroborated by another user: the same species, nearby, at about the same time.

Sightings are binned into spatiotemporal cells, and each probes the few cells within range. Sparse cells are
searched directly. Dense cells are split into subcells, each summarised by its bounding box and two representative
sightings from different users. The summaries resolve nearly all probes; the rest continue at the next level. The
result is exact and avoids pairwise comparison within dense cells.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id, struct

from fieldobs import rules
from fieldobs.functions.geodesy import EARTH_RADIUS_KM, great_circle_km, haversine_km
from fieldobs.functions.numbers import double
from fieldobs.functions.predicates import in_box
from fieldobs.operators.joins import prepare_lookup
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize

CROWD = 512

_CELL = ["accepted_species", "cell_day", "cell_lat", "cell_lon"]
_AXES = ("day", "lat", "lon")
_PARTS_PER_SPLIT = 4

# After this many splits a cell is 0.1 mm wide, and the few unresolved sightings fall back to a direct search.
_MOST_SPLITS = 13


@dataclass(frozen=True)
class _ProximityLimits:
    """Maximum distance and time difference at which one sighting corroborates another."""

    km: float
    days: int
    box: rules.BoundingBox

    def along(self, axis: str) -> float:
        """Return the maximum difference along an axis between two sightings within range."""
        angle = self.km / EARTH_RADIUS_KM
        min_cos_lat = math.cos(
            math.radians(max(abs(self.box.lat_min), abs(self.box.lat_max)))
        )
        max_lon_delta = math.degrees(math.asin(math.sin(angle) / min_cos_lat))
        return {
            "day": self.days + 0.5,
            "lat": math.degrees(angle),
            "lon": max_lon_delta,
        }[axis]

    def index(self, axis: str, level: int = 0, shift: float = 0) -> str:
        """Return SQL for the cell index along an axis. At level 0 the cell width is twice the search radius."""
        return f"floor(({axis} + {double(shift)}) / {double(2 * self.along(axis) / _PARTS_PER_SPLIT**level)})"

    def backed_by(self, other: str) -> Column:
        is_nearby = (
            great_circle_km("lat", "lon", f"{other}.lat", f"{other}.lon") <= self.km
        )
        return (
            expr(
                f"{other}.user_anon <> user_anon AND abs({other}.day - day) <= {self.days}"
            )
            & is_nearby
        )

    def meets_bounds(self) -> Column:
        """Return a predicate that is false only if the bounding box ``low`` to ``high`` is entirely out of range."""
        day_gap, lat_gap, lon_gap = (
            f"greatest(0, low.{axis} - {axis}, {axis} - high.{axis})" for axis in _AXES
        )
        is_nearby = (
            haversine_km(
                lat_gap, lon_gap, "lat", "greatest(abs(low.lat), abs(high.lat))"
            )
            <= self.km
        )
        return expr(f"{day_gap} <= {self.days}") & is_nearby


def flag_corroborated_sightings(
    clean: DataFrame,
    *,
    km: float = 2,
    days: int = 3,
    box: rules.BoundingBox = rules.NATIONAL_BOX,
    crowd: int = CROWD,
) -> DataFrame:
    """Return one row per user, species, day and position in ``box``, flagged if ``corroborated`` by another user."""
    sightings = materialize(
        filter_valid_dates(clean.filter(in_box(box)))
        .groupBy("user_anon", "accepted_species", "date", "lat", "lon")
        .agg(count("*").alias("observations"))
        .withColumn("sighting", monotonically_increasing_id())
    )
    points = sightings.selectExpr(
        "sighting",
        "user_anon",
        "accepted_species",
        "unix_date(date) AS day",
        "lat",
        "lon",
    )
    matches = _find_corroborated_ids(
        points, _ProximityLimits(km, days, box), crowd
    ).withColumn("corroborated", lit(True))
    return (
        sightings.join(matches, "sighting", "left")
        .fillna(False, ["corroborated"])
        .drop("sighting")
    )


def _find_corroborated_ids(
    points: DataFrame, reach: _ProximityLimits, crowd: int
) -> DataFrame:
    """Return the corroborated ``sighting`` IDs. ``probes`` has one row per sighting and cell still to be searched."""
    candidates = points.selectExpr(
        "accepted_species",
        "user_anon",
        *_AXES,
        *(f"{reach.index(axis)} AS cell_{axis}" for axis in _AXES),
    )
    probes = points
    for axis in _AXES:
        first_cell = reach.index(axis, shift=-reach.along(axis))
        probes = probes.selectExpr(
            "*", f"explode(array({first_cell}, {first_cell} + 1)) AS cell_{axis}"
        )

    matches = []
    for level in range(1, _MOST_SPLITS + 1):
        dense_cells = prepare_lookup(
            candidates.groupBy(*_CELL).count().filter(f"count > {crowd}").drop("count")
        )
        matches.append(
            _match_within_cells(
                *(
                    df.join(dense_cells, _CELL, "left_anti")
                    for df in (probes, candidates)
                ),
                reach,
            )
        )
        if dense_cells.isEmpty():
            break

        subcell_cols = {
            f"part_{axis}": expr(reach.index(axis, level)) for axis in _AXES
        }
        candidates = materialize(
            candidates.join(dense_cells, _CELL, "left_semi").withColumns(subcell_cols)
        )
        subcell_probes = materialize(
            probes.join(dense_cells, _CELL, "left_semi")
            .join(prepare_lookup(_summarize_subcells(candidates)), _CELL)
            .filter("one.user_anon <> user_anon OR another.user_anon <> user_anon")
            .filter(reach.meets_bounds())
            .select(
                *points.columns,
                *subcell_cols,
                (reach.backed_by("one") | reach.backed_by("another")).alias("backed"),
            )
        )
        matches.append(subcell_probes.filter("backed").select("sighting"))
        probes = _descend_to_subcells(
            subcell_probes.join(matches[-1], "sighting", "left_anti").drop("backed")
        )
        if probes.isEmpty():
            break
        candidates = _descend_to_subcells(candidates)
    else:
        matches.append(_match_within_cells(probes, candidates, reach))
    return reduce(DataFrame.union, matches).distinct()


def _match_within_cells(
    probes: DataFrame, candidates: DataFrame, reach: _ProximityLimits
) -> DataFrame:
    """Return IDs of probes corroborated by a candidate in the same cell. The semi join stops at the first match."""
    others = candidates.select(*_CELL, struct("user_anon", *_AXES).alias("other"))
    same_cell = expr(" AND ".join(f"{column} = other_{column}" for column in _CELL))
    renamed = others.withColumnsRenamed({column: f"other_{column}" for column in _CELL})
    return probes.join(
        renamed, same_cell & reach.backed_by("other"), "left_semi"
    ).select("sighting")


def _summarize_subcells(candidates: DataFrame) -> DataFrame:
    """Return each subcell's bounding box and two representative sightings, from different users where possible."""
    sighting = struct("user_anon", *_AXES)
    return candidates.groupBy(*_CELL, *(f"part_{axis}" for axis in _AXES)).agg(
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(sighting).alias("one"),
        F.max(sighting).alias("another"),
    )


def _descend_to_subcells(rows: DataFrame) -> DataFrame:
    """Replace the cell indices with the subcell indices for the next level."""
    return rows.drop(*_CELL[1:]).withColumnsRenamed(
        {f"part_{axis}": f"cell_{axis}" for axis in _AXES}
    )
