"""Jobs and queries for region statistics and hexagon density maps."""

from pyspark.sql import DataFrame, Row, SparkSession

from fieldobs import rules
from fieldobs.operators.clipping import clip_cells
from fieldobs.operators.grid import build_density_pyramid
from fieldobs.operators.hexagons import CELL_KEYS, HexGrid
from fieldobs.operators.observations import CLEANING_COLUMNS
from fieldobs.operators.regions import count_by_region, describe_regions
from fieldobs.operators.scaling import run_concurrently
from fieldobs.operators.statistics import summarize_density, rank_species_and_users
from fieldobs.plans.dataset import OBSERVATION_INPUTS, Dataset, read_clean
from fieldobs.plans.job import job, log
from fieldobs.sources import filesystem, inputs
from fieldobs.sources.outputs import write_parquet
from fieldobs.sources.scratch import materialize

# One (label, metric columns, format spec) entry per line of the text report.
_REPORT_LINES = (
    ("Observations", ["observations"], ","),
    ("Species", ["species"], ","),
    ("Users", ["users"], ","),
    ("Latitude", ["lat_min", "lat_max"], ".3f"),
    ("Longitude", ["lon_min", "lon_max"], ".3f"),
    ("Confidence, mean", ["prediction_mean"], ".3f"),
    ("Confidence, standard deviation", ["prediction_std"], ".3f"),
    ("Hexagons with observations", ["active_hexagons"], ","),
    ("Observations per hexagon, mean", ["hexagon_mean"], ".1f"),
    ("Observations per hexagon, most", ["hexagon_max"], ","),
    ("Observations in no hexagon", ["uncounted"], ","),
)


@job
def run_hex_density(
    spark: SparkSession,
    *,
    observations: str,
    boundaries: str,
    output: str,
    region: str = rules.COUNTRY,
    hexagon_size: float = rules.HEXAGON_DEGREES,
    shapes: bool = False,
) -> DataFrame:
    """Store the number of clean observations per hexagon over a region, optionally with shapes cut to its outline."""
    grid = _load_hex_grid(spark, boundaries, region, hexagon_size)
    clean_df = read_clean(spark, observations)
    return write_parquet(
        clip_cells(grid.count(clean_df), grid) if shapes else grid.density(clean_df),
        output,
    )


@job
def run_density_report(
    spark: SparkSession,
    *,
    observations: str,
    boundaries: str,
    output: str,
    region: str = rules.COUNTRY,
    hexagon_size: float = rules.HEXAGON_DEGREES,
    top: int = 5,
) -> DataFrame:
    """Write the density map's text report with summary statistics and the top species and users."""
    grid = _load_hex_grid(spark, boundaries, region, hexagon_size)
    clean_df = read_clean(spark, observations)
    report_dfs = summarize_density(
        clean_df, grid.coverage(clean_df)
    ), rank_species_and_users(clean_df, top)
    summary_df, rankings_df = run_concurrently(spark, materialize, report_dfs)
    filesystem.write_text(
        spark, output, _format_report(summary_df.first(), sorted(rankings_df.collect()))
    )
    return summary_df


def hex_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean observations per hexagon for the national heat map."""
    data = Dataset(spark, data_dir)
    observations_path = data.store_observations(CLEANING_COLUMNS)
    return run_hex_density(
        spark,
        observations=observations_path,
        **data.paths("boundaries"),
        output=data.scratch("hexagons"),
    )


def hex_clipped_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map's hexagons as WKT, clipped to the country boundary. Clipping doesn't change the counts."""
    data = Dataset(spark, data_dir)
    grid = HexGrid.over(data.table("boundaries"))
    return clip_cells(grid.count(data.clean()), grid)


def density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary statistics for the heat map report."""
    data = Dataset(spark, data_dir)
    observations_path = data.store_observations(CLEANING_COLUMNS)
    return run_density_report(
        spark,
        observations=observations_path,
        **data.paths("boundaries"),
        output=data.scratch("report.txt"),
    )


def hex_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hexagon vertices over the country's bounding box, flagging hexagons that intersect the country."""
    grid = HexGrid.over(Dataset(spark, data_dir).table("boundaries"))
    vertices_df = grid.with_vertices(grid.place(grid.cells()))
    return vertices_df.select(
        *CELL_KEYS,
        "vertex_no",
        "center_lon",
        "center_lat",
        "lon",
        "lat",
        "meets_region",
    )


def region_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's polygon and hole counts, bounding box and area."""
    return describe_regions(Dataset(spark, data_dir).table("boundaries"))


def observations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by exact region boundary, showing what the national bounding box wrongly keeps or drops."""
    return count_by_region(
        *Dataset(spark, data_dir).tables(*OBSERVATION_INPUTS, "boundaries")
    )


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-free density and species richness maps on the national grid at 1, 10, 50 and 100 km resolution."""
    return build_density_pyramid(Dataset(spark, data_dir).clean())


def _load_hex_grid(
    spark: SparkSession, boundaries: str, region: str, hexagon_size: float
) -> HexGrid:
    grid = HexGrid.over(inputs.BOUNDARIES.read(spark, boundaries), region, hexagon_size)
    if not grid.rows:
        log.warning(
            "%s has no region named %s, so there are no hexagons", boundaries, region
        )
    return grid


def _format_report(summary: Row, rankings: list[Row]) -> str:
    lines = [
        f"{label}: "
        + " to ".join(
            "none" if summary[column] is None else format(summary[column], format_spec)
            for column in columns
        )
        for label, columns, format_spec in _REPORT_LINES
    ]
    for kind, heading in (
        ("species", "Most observed species"),
        ("user", "Most active users"),
    ):
        lines += ["", f"{heading}:"]
        lines += [
            f"{row['rank']}. {row['name']}: {row['count']:,}"
            for row in rankings
            if row["kind"] == kind
        ]
    return "\n".join(lines) + "\n"
