"""Nearest-neighbour search for a species' atlas records, with no distance limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from fieldobs import rules
from fieldobs.operators.atlas import (
    SQUARE_KEYS,
    SQUARE_SPECIES_KEYS,
    get_recorded_species,
)
from fieldobs.sources.scratch import materialize

_BLOCK_KEYS = ["identifier", "level", "block_n", "block_e"]
_SQUARED_DISTANCE = (
    "bigint(record_n - n) * (record_n - n) + bigint(record_e - e) * (record_e - e)"
)


def find_nearest_records(
    breeding_observations: DataFrame, squares: DataFrame
) -> DataFrame:
    """For each species observed in a square with no atlas record of it, find the nearest square that has one.

    Records are indexed in blocks of 1, 2, 4, ... squares per side. Any record in a block containing the query
    square gives an upper bound on the distance, so only the few blocks within that radius are searched.
    """
    squares = materialize(squares.select(*SQUARE_KEYS, "recorded"))
    missing_from_atlas = materialize(
        breeding_observations.groupBy(*SQUARE_SPECIES_KEYS)
        .agg(count("*").alias("observations"))
        .join(squares, SQUARE_KEYS)
        .filter("NOT array_contains(recorded, identifier)")
        .drop("recorded")
    )
    max_level = (squares.selectExpr("max(greatest(n, e))").first()[0] or 0).bit_length()
    records = _assign_blocks(
        get_recorded_species(squares), max_level
    ).withColumnsRenamed({"n": "record_n", "e": "record_e"})
    block_representatives = records.groupBy(*_BLOCK_KEYS).agg(
        F.min("record_n").alias("record_n"),
        min_by("record_e", "record_n").alias("record_e"),
    )
    nearest = (
        _assign_blocks(missing_from_atlas, max_level)
        .join(block_representatives, _BLOCK_KEYS)
        .groupBy(*SQUARE_SPECIES_KEYS)
        .agg(expr(f"ceil(sqrt(min({_SQUARED_DISTANCE}))) AS reach"))
        .withColumn("level", expr(f"least({max_level}, int(ceil(log2(reach))))"))
        .withColumn(
            "block_n",
            expr(
                "explode(sequence(shiftright(n - reach, level), shiftright(n + reach, level)))"
            ),
        )
        .withColumn(
            "block_e",
            expr(
                "explode(sequence(shiftright(e - reach, level), shiftright(e + reach, level)))"
            ),
        )
        .join(records, _BLOCK_KEYS)
        .groupBy(*SQUARE_SPECIES_KEYS)
        .agg(
            expr(
                f"min(struct({_SQUARED_DISTANCE} AS squared, record_n, record_e)) AS nearest"
            )
        )
    )
    return missing_from_atlas.join(nearest, SQUARE_SPECIES_KEYS, "left").selectExpr(
        *SQUARE_SPECIES_KEYS,
        "observations",
        "nearest.record_n AS nearest_n",
        "nearest.record_e AS nearest_e",
        f"{rules.SQUARE_METRES // 1000} * sqrt(nearest.squared) AS distance_km",
    )


def _assign_blocks(rows: DataFrame, max_level: int) -> DataFrame:
    return rows.selectExpr(
        *SQUARE_SPECIES_KEYS, f"explode(sequence(0, {max_level})) AS level"
    ).selectExpr(
        "*",
        "shiftright(bigint(n), level) AS block_n",
        "shiftright(bigint(e), level) AS block_e",
    )
