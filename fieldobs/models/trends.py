"""Annual species trend indices, adjusted for recording effort and spatial coverage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, month, year

from fieldobs import rules
from fieldobs.functions.predicates import confidence_at_least, in_box
from fieldobs.operators.atlas import SQUARE_KEYS, SQUARE_SPECIES_KEYS
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.joins import balanced_join, join_by_species
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.sources.scratch import materialize, store
from fieldobs.sources.shipping import ship_package

_MAX_ITERATIONS = 50


def compute_trend_indices(
    recordings: DataFrame, identifications: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Compute ``trend_index`` per species and year, normalised to 1 in the first year with a detection.

    The detection rate in a square's breeding-season recordings is modelled as a square effect times a year effect,
    over the squares where the species was ever detected. Both are estimated by iterative proportional fitting.
    Each species group has one row per square and year, so its size is bounded by the number of squares and years.
    """
    ship_package(recordings.sparkSession)
    valid_recordings = filter_valid_dates(
        recordings.filter("rec_id IS NOT NULL").filter(in_box())
    )
    visits = store(
        with_grid_square(
            valid_recordings.filter(month("date").isin(*rules.BREEDING_MONTHS))
        )
        .select("rec_id", *SQUARE_KEYS, year("date").alias("year"))
        .distinct()
    )
    high_confidence = join_by_species(
        identifications.filter(confidence_at_least(rules.ATLAS_CONFIDENCE)),
        species_list,
    )
    detections = materialize(
        balanced_join(
            high_confidence.select("rec_id", "identifier").dropna().distinct(),
            visits,
            "rec_id",
        )
        .groupBy(*SQUARE_SPECIES_KEYS, "year")
        .agg(count("*").alias("detections"))
    )
    effort = visits.groupBy(*SQUARE_KEYS, "year").agg(count("*").alias("recordings"))
    return (
        detections.select(*SQUARE_SPECIES_KEYS)
        .distinct()
        .join(effort, SQUARE_KEYS)
        .join(detections, [*SQUARE_SPECIES_KEYS, "year"], "left")
        .fillna(0, ["detections"])
        .groupBy("identifier")
        .applyInArrow(
            _fit_trend_model,
            "identifier string, year int, squares long, recordings long, detections long, trend_index double",
        )
    )


def _fit_trend_model(cells: pa.Table) -> pa.Table:
    effort = cells["recordings"].to_numpy()
    detections = cells["detections"].to_numpy()
    years, year_idx = np.unique(cells["year"], return_inverse=True)
    square_idx = np.unique(
        np.column_stack([cells["n"], cells["e"]]), axis=0, return_inverse=True
    )[1]
    square_totals = np.bincount(square_idx, detections)
    year_totals = np.bincount(year_idx, detections)
    year_effects = np.ones(len(years))
    for _ in range(_MAX_ITERATIONS):
        square_effects = square_totals / np.bincount(
            square_idx, effort * year_effects[year_idx]
        )
        year_effects = year_totals / np.bincount(
            year_idx, effort * square_effects[square_idx]
        )
    return pa.table(
        {
            "identifier": pa.repeat(cells["identifier"][0], len(years)),
            "year": years,
            "squares": np.bincount(year_idx),
            "recordings": np.bincount(year_idx, effort).astype(np.int64),
            "detections": year_totals.astype(np.int64),
            "trend_index": year_effects / year_effects[np.argmax(year_totals > 0)],
        }
    )
