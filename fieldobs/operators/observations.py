"""The observation table (one row per species identified in a recording) and its standard filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from fieldobs import rules
from fieldobs.functions.dates import extract_date_part, parse_date
from fieldobs.functions.predicates import (
    confidence_above,
    confidence_at_least,
    in_box,
    in_months,
)
from fieldobs.operators.joins import balanced_join, join_by_species
from fieldobs.sources.schemas import OBSERVATIONS

RECORDING_SOURCE_COLUMNS = (
    "rec_id",
    "user_anon",
    "date",
    "time",
    "rec_type",
    "point_count_loc",
    "lat",
    "lon",
    "url",
)
IDENTIFICATION_SOURCE_COLUMNS = (
    "species",
    "prediction",
    "song_start",
    "rec_id",
    "result_id",
    "isseen",
    "isheard",
)
CLEANING_COLUMNS = ("user_anon", "accepted_species", "lat", "lon", "prediction")

_DATE_PARTS = ("year", "month", "day")


def build_observations(
    recordings: DataFrame,
    identifications: DataFrame,
    species_list: DataFrame,
    *,
    min_confidence: float = rules.INGEST_CONFIDENCE,
    strict_dates: bool = False,
    extra: Sequence[str] = (),
    recording_extra: Sequence[str] = (),
) -> DataFrame:
    """Join identifications that meet ``min_confidence`` to their recordings and accepted species names.

    Unmatched identifications are kept, and duplicate join keys fan out. Unparseable date parts become null,
    or fail the job if ``strict_dates`` is set. ``extra`` lists additional identification columns to include;
    ``recording_extra`` lists additional recording columns, which are prefixed with 'recording_'.
    """
    date_parts = [extract_date_part(index) for index in range(len(_DATE_PARTS))]
    if strict_dates:
        date_parts = [_require_date_part(date_part) for date_part in date_parts]
    prefixed_names = {
        name: f"recording_{name}"
        for name in recordings.columns
        if name not in RECORDING_SOURCE_COLUMNS
    }
    dated = recordings.withColumnsRenamed(prefixed_names).withColumns(
        dict(zip(_DATE_PARTS, date_parts))
    )
    confident = identifications.filter(confidence_at_least(min_confidence))
    joined = balanced_join(confident, dated, "rec_id", "left")
    enriched = join_by_species(
        joined,
        species_list.selectExpr("species", "accepted_species", "identifier"),
        "left",
    )
    return enriched.selectExpr(
        *OBSERVATIONS.names, *extra, *(prefixed_names[name] for name in recording_extra)
    )


def clean_observations(
    observations: DataFrame,
    *,
    confidence: float = rules.CLEAN_CONFIDENCE,
    box: rules.BoundingBox = rules.NATIONAL_BOX,
) -> DataFrame:
    """Keep the observations used in statistics: known user and species, inside ``box`` and above ``confidence``."""
    complete = observations.filter(
        "user_anon IS NOT NULL AND accepted_species IS NOT NULL"
    )
    return complete.filter(confidence_above(confidence)).filter(in_box(box))


def filter_breeding_season(
    observations: DataFrame,
    *,
    months: Sequence[int] = rules.BREEDING_MONTHS,
    min_confidence: float = rules.ATLAS_CONFIDENCE,
) -> DataFrame:
    """Keep observations that meet ``min_confidence`` and fall in the breeding ``months`` of any year."""
    return observations.filter(in_months(months)).filter(
        confidence_at_least(min_confidence)
    )


def filter_species_breeding_season(
    observations: DataFrame,
    species_list: DataFrame,
    seasons: Mapping[str, Sequence[int]],
    default_months: Sequence[int],
) -> DataFrame:
    """Keep high-confidence observations that fall in their species' breeding season.

    ``seasons`` maps ``breedingtime`` to months; unmapped species use ``default_months``. If a species has
    several mapped ``breedingtime`` values, the first alphabetically is used.
    """
    mapped_species = species_list.filter(col("breedingtime").isin(*seasons))
    species_seasons = mapped_species.groupBy("species").agg(
        F.min("breedingtime").alias("breedingtime")
    )
    candidates = filter_breeding_season(
        observations, months=sorted(set(default_months).union(*seasons.values()))
    )
    season_checks = (
        when(col("breedingtime") == season, in_months(months))
        for season, months in seasons.items()
    )
    return join_by_species(candidates, species_seasons, "left").filter(
        coalesce(*season_checks, in_months(default_months))
    )


def relabel_species(observations: DataFrame, species_list: DataFrame) -> DataFrame:
    """Relabel stored observations from a revised species list, keeping ``old_species`` and ``old_identifier``.

    Unlisted species get a null accepted name and identifier. If a species has several entries, the first
    alphabetically is used, with nulls last.
    """
    preferred_names = "min(struct(accepted_species IS NULL, accepted_species, identifier IS NULL, identifier)) AS names"
    name_lookup = species_list.groupBy("species").agg(expr(preferred_names))
    column_renames = {"accepted_species": "old_species", "identifier": "old_identifier"}
    joined = join_by_species(
        observations.withColumnsRenamed(column_renames), name_lookup, "left"
    )
    return joined.withColumns(
        {name: col("names")[name] for name in column_renames}
    ).selectExpr(
        *observations.columns,
        *column_renames.values(),
        "NOT (accepted_species <=> old_species AND identifier <=> old_identifier) AS relabelled",
    )


def filter_breeding_observations(gridded: DataFrame) -> DataFrame:
    """Keep breeding-season observations with a known taxon and grid square."""
    return filter_breeding_season(gridded).filter(
        "n IS NOT NULL AND e IS NOT NULL AND identifier IS NOT NULL"
    )


def filter_valid_dates(rows: DataFrame) -> DataFrame:
    """Parse the ``date`` string column into a date and drop rows where it is missing or invalid."""
    return rows.withColumn("date", parse_date()).filter("date IS NOT NULL")


def _require_date_part(date_part: Column) -> Column:
    return coalesce(
        date_part,
        expr("if(date IS NULL, NULL, raise_error('Malformed date: ' || date))"),
    )
