"""Resumable export of summer map points for each species."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from fieldobs.operators.scaling import run_concurrently
from fieldobs.operators.statistics import (
    get_map_points,
    compute_map_totals,
    filter_mappable_observations,
)
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.job import job
from fieldobs.sources import inputs
from fieldobs.sources.outputs import empty_dataframe
from fieldobs.sources.per_species import (
    read_per_species,
    list_species_outputs,
    write_per_species,
)
from fieldobs.sources.schemas import BIGINT, DOUBLE, TEXT, columns
from fieldobs.sources.scratch import materialize, store
from fieldobs.sources.versioned import VersionedTable

MAP_COLUMNS = ("user_anon", "accepted_species", "lat", "lon", "month")

_POINTS = columns(
    accepted_species=TEXT, slug=TEXT, lon=DOUBLE, lat=DOUBLE, map_total=BIGINT
)
_TOTALS = columns(accepted_species=TEXT, slug=TEXT, map_total=BIGINT, points=BIGINT)


class MapExport:
    """An export directory with one output per slug under 'points' and the expected counts under 'index'.

    The index is written first, so comparing row counts identifies the complete outputs after any interruption.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.points_folder = f"{root}/points"
        self.index = VersionedTable(spark, f"{root}/index", _TOTALS)

    def points(self) -> DataFrame:
        return read_per_species(self.spark, self.points_folder, _POINTS)

    def finished(self) -> DataFrame:
        """Return the totals of fully exported species. Truncated lines lack ``map_total`` and are not counted."""
        if not self.index.version:
            return self.index.read()
        actual_counts = self.points().groupBy("accepted_species", "map_total").count()
        index_with_counts = self.index.read().join(
            actual_counts, ["accepted_species", "map_total"], "left"
        )
        return index_with_counts.filter("coalesce(count, 0) = points").select(
            *_TOTALS.names
        )


@job
def run_map_export(
    spark: SparkSession,
    *,
    observations: str,
    output: str,
    resume: bool = False,
    stop_before: str | None = None,
    stretches: int = 4,
) -> DataFrame:
    """Write each species' summer map points to a separate output and return the action taken per species.

    Points are range-partitioned once by slug into ``stretches`` chunks of similar size, each committed
    independently. With ``resume``, complete outputs are left untouched ('skipped') and the rest are 'written'.
    """
    export = MapExport(spark, output)
    mappable = filter_mappable_observations(
        inputs.OBSERVATIONS.read(spark, observations, MAP_COLUMNS)
    )
    totals = compute_map_totals(mappable)
    if stop_before is not None:
        totals = totals.filter(col("slug") < stop_before)
    finished = export.finished() if resume else empty_dataframe(spark, _TOTALS)
    cumulative_fraction = "sum(points) OVER (ORDER BY slug) / (sum(points) OVER () + 1)"
    actions = materialize(
        totals.join(
            finished.withColumn("finished", lit(True)), _TOTALS.names, "left"
        ).selectExpr(
            *_TOTALS.names,
            "if(bool_and(finished IS TRUE) OVER (PARTITION BY slug), 'skipped', 'written') AS action",
            f"int({stretches} * {cumulative_fraction}) AS stretch",
        )
    )

    pending = actions.filter("action = 'written'")
    pending_chunks = sorted(pending.agg(collect_set("stretch")).first()[0])
    if not resume and list_species_outputs(spark, export.points_folder):
        write_per_species(empty_dataframe(spark, _POINTS), export.points_folder)
    if pending_chunks or not resume:
        export.index.replace(actions)
        points = store(get_map_points(mappable, pending), "stretch")

        def write_chunk(chunk_id: int) -> None:
            chunk_points = points.filter(col("stretch") == chunk_id).select(
                *_POINTS.names
            )
            write_per_species(
                chunk_points,
                export.points_folder,
                species_rows="map_total",
                keep_others=True,
            )

        run_concurrently(spark, write_chunk, pending_chunks)
    return actions.drop("stretch")


def species_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each species' summer map points and read them back, with the total shown in the map title."""
    dataset = Dataset(spark, data_dir)
    run_map_export(
        spark,
        observations=dataset.store_observations(MAP_COLUMNS),
        output=dataset.scratch("maps"),
    )
    return MapExport(spark, dataset.scratch("maps")).points()


def species_map_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summer map index: each species' slug, map title total and number of plotted points."""
    return compute_map_totals(
        filter_mappable_observations(Dataset(spark, data_dir).observations())
    )
