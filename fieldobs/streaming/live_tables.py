"""Streaming jobs that incrementally update a stored table.

Rows can arrive months late and must not be dropped, so state cannot be evicted with a watermark. The stored table is
therefore the only state: each micro-batch is aggregated independently and merged into the affected partitions.
Writes are idempotent because the table commits each batch ID only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_diff, expr

from fieldobs import rules
from fieldobs.functions.dates import SECONDS_PER_DAY, utc_day
from fieldobs.operators.atlas import SQUARE_SPECIES_KEYS, ExclusionRule
from fieldobs.operators.grid import with_grid_square
from fieldobs.operators.hexagons import CELL_KEYS, HexGrid
from fieldobs.operators.joins import prepare_lookup
from fieldobs.operators.movements import OUTING_COUNT_COLUMNS, merge_outings, outings
from fieldobs.operators.observations import (
    clean_observations,
    filter_breeding_season,
    filter_valid_dates,
)
from fieldobs.plans.atlas import load_atlas
from fieldobs.plans.dataset import ATLAS_INPUTS, OBSERVATION_INPUTS, Dataset
from fieldobs.plans.job import job
from fieldobs.sources import inputs
from fieldobs.sources.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TIMESTAMP, columns
from fieldobs.sources.scratch import materialize
from fieldobs.sources.versioned import VersionedTable
from fieldobs.streaming.arrivals import (
    read_confident_identifications,
    for_each_batch,
    build_batch_observations,
    read_arrivals,
)

DAILY_COUNTS = columns(
    date=DATE,
    accepted_species=TEXT,
    observations=BIGINT,
    late=BIGINT,
    best_prediction=DOUBLE,
    year=INT,
)
HEXAGON_COUNTS = columns(
    hex_row=INT, hex_col=INT, observation_count=BIGINT, last_received_at=TIMESTAMP
)
ALERTS = columns(
    n=INT,
    e=INT,
    identifier=TEXT,
    finnish_name=TEXT,
    line_no=BIGINT,
    rec_id=TEXT,
    prediction=DOUBLE,
    received_at=TIMESTAMP,
)
OUTINGS = columns(
    user_anon=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    recordings=BIGINT,
    point_counts=BIGINT,
    first_period=INT,
    last_period=INT,
)

# Outings are partitioned by the first and last 30-day period since the epoch in which a recording could extend them.
_PERIODS = ("first_period", "last_period")
_PERIOD_SECONDS = 30 * SECONDS_PER_DAY


@job
def run_stream_daily_counts(
    spark: SparkSession,
    *,
    identifications: str,
    recordings: str,
    species_list: str,
    output: str,
    late_after_days: int = 7,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the clean observations per recording date and species, correcting past days when late rows arrive."""
    table = VersionedTable(spark, output, DAILY_COUNTS, ["year"])
    group_keys = ["year", "date", "accepted_species"]
    is_late = date_diff(utc_day("received_at"), "date") > late_after_days

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = materialize(
            filter_valid_dates(
                clean_observations(
                    build_batch_observations(batch_df, recordings, species_list)
                )
            )
            .groupBy(*group_keys)
            .agg(
                count("*").alias("observations"),
                count_if(is_late).alias("late"),
                F.max("prediction").alias("best_prediction"),
            )
        )
        affected_partitions = table.partitions_of(counts)
        merged = (
            counts.unionByName(table.read(affected_partitions))
            .groupBy(*group_keys)
            .agg(
                F.sum("observations").alias("observations"),
                F.sum("late").alias("late"),
                F.max("best_prediction").alias("best_prediction"),
            )
        )
        table.replace(merged, partitions=affected_partitions, batch=batch_id)

    stream = read_confident_identifications(
        spark, identifications, rules.CLEAN_CONFIDENCE, files_per_batch
    )
    for_each_batch(stream, merge_batch, output, interval)
    return table.read().drop("year")


@job
def run_stream_hex_density(
    spark: SparkSession,
    *,
    identifications: str,
    recordings: str,
    species_list: str,
    boundaries: str,
    output: str,
    region: str = rules.COUNTRY,
    hexagon_size: float = rules.HEXAGON_DEGREES,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the density map's hexagon counts as identifications arrive."""
    table = VersionedTable(spark, output, HEXAGON_COUNTS)
    grid = HexGrid.over(inputs.BOUNDARIES.read(spark, boundaries), region, hexagon_size)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        points = grid.assign(
            clean_observations(
                build_batch_observations(batch_df, recordings, species_list)
            )
        )
        merged = (
            points.selectExpr(
                *CELL_KEYS, "1L AS observation_count", "received_at AS last_received_at"
            )
            .unionByName(table.read())
            .groupBy(*CELL_KEYS)
            .agg(
                F.sum("observation_count").alias("observation_count"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        table.replace(grid.place(merged).filter("meets_region"), batch=batch_id)

    stream = read_confident_identifications(
        spark, identifications, rules.CLEAN_CONFIDENCE, files_per_batch
    )
    for_each_batch(stream, merge_batch, output, interval)
    return table.read()


@job
def run_stream_atlas_alerts(
    spark: SparkSession,
    *,
    identifications: str,
    recordings: str,
    species_list: str,
    atlas_squares: str,
    square_documents: str,
    prediction_documents: str,
    finnish_name_lines: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one alert when a species that the atlas predicts but hasn't recorded is first detected in a square."""
    table = VersionedTable(spark, output, ALERTS)
    atlas = load_atlas(
        spark,
        atlas_squares=atlas_squares,
        square_documents=square_documents,
        prediction_documents=prediction_documents,
        finnish_name_lines=finnish_name_lines,
    )
    wanted_species = prepare_lookup(
        atlas.wanted_species(ExclusionRule.RECORDED).select(
            *SQUARE_SPECIES_KEYS, "finnish_name"
        )
    )

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        first_detections = (
            filter_breeding_season(
                with_grid_square(
                    build_batch_observations(batch_df, recordings, species_list)
                )
            )
            .join(wanted_species, SQUARE_SPECIES_KEYS)
            .groupBy(*SQUARE_SPECIES_KEYS, "finnish_name")
            .agg(expr("min(struct(received_at, line_no, rec_id, prediction)) AS first"))
            .select(*SQUARE_SPECIES_KEYS, "finnish_name", "first.*")
        )
        alerts = materialize(
            first_detections.join(table.read(), SQUARE_SPECIES_KEYS, "left_anti")
        )
        if not alerts.isEmpty():
            table.append(alerts, batch=batch_id)

    stream = read_confident_identifications(
        spark, identifications, rules.ATLAS_CONFIDENCE, files_per_batch
    )
    for_each_batch(stream, append_new_alerts, output, interval)
    return table.read()


@job
def run_stream_outings(
    spark: SparkSession,
    *,
    recordings: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each user's recordings into outings, replacing any that late recordings extend or merge."""
    table = VersionedTable(spark, output, OUTINGS, _PERIODS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_outings = materialize(_spans_to_outings(outings(batch_df)))
        affected_periods = {
            period
            for first, last in table.partitions_of(new_outings)
            for period in range(first, last + 1)
        }
        affected_partitions = [
            (first, last)
            for first, last in table.partitions()
            if affected_periods.intersection(range(first, last + 1))
        ]
        merged = merge_outings(
            _outings_to_spans(new_outings.unionByName(table.read(affected_partitions)))
        )
        table.replace(
            _spans_to_outings(merged), partitions=affected_partitions, batch=batch_id
        )

    stream = read_arrivals(spark, inputs.RECORDINGS, recordings, files_per_batch)
    for_each_batch(
        stream.select("user_anon", "date", "time", "rec_type"),
        merge_batch,
        output,
        interval,
    )
    return table.read().drop(*_PERIODS)


def stream_daily_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all identifications and return the daily counts per species."""
    dataset = Dataset(spark, data_dir)
    return run_stream_daily_counts(
        spark,
        **dataset.paths(*OBSERVATION_INPUTS),
        output=dataset.scratch("daily_counts"),
    )


def stream_hex_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all identifications and return the density map's hexagon counts."""
    dataset = Dataset(spark, data_dir)
    return run_stream_hex_density(
        spark,
        **dataset.paths(*OBSERVATION_INPUTS, "boundaries"),
        output=dataset.scratch("hexagons"),
    )


def stream_atlas_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all identifications and return the alerts for species not yet recorded in a square."""
    dataset = Dataset(spark, data_dir)
    return run_stream_atlas_alerts(
        spark,
        **dataset.paths(*OBSERVATION_INPUTS, *ATLAS_INPUTS),
        output=dataset.scratch("alerts"),
    )


def stream_user_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all recordings and return each user's field outings, the unit of recording effort."""
    dataset = Dataset(spark, data_dir)
    return run_stream_outings(
        spark, **dataset.paths("recordings"), output=dataset.scratch("outings")
    )


def _spans_to_outings(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        "user_anon",
        "timestamp_seconds(first_second) AS first_at",
        "timestamp_seconds(last_second) AS last_at",
        *OUTING_COUNT_COLUMNS,
        f"int(floor((first_second - {rules.SESSION_GAP_SECONDS}) / {_PERIOD_SECONDS})) AS first_period",
        f"int(floor((last_second + {rules.SESSION_GAP_SECONDS}) / {_PERIOD_SECONDS})) AS last_period",
    )


def _outings_to_spans(outings_df: DataFrame) -> DataFrame:
    return outings_df.selectExpr(
        "user_anon",
        "unix_seconds(first_at) AS first_second",
        "unix_seconds(last_at) AS last_second",
        *OUTING_COUNT_COLUMNS,
    )
