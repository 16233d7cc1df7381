"""Export a directory of atlas reports for each bird association."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    left,
    lit,
    md5,
)

from fieldobs.functions.text import slug
from fieldobs.operators import atlas as comparison
from fieldobs.operators.atlas import SQUARE_KEYS, ExclusionRule
from fieldobs.operators.documents import get_valid_squares
from fieldobs.operators.joins import prepare_lookup
from fieldobs.operators.nearest import find_nearest_records
from fieldobs.operators.observations import (
    filter_breeding_observations,
    filter_breeding_season,
)
from fieldobs.operators.ranges import summarize_breeding_evidence
from fieldobs.operators.scaling import run_concurrently
from fieldobs.plans.atlas import load_atlas, report_skipped_squares
from fieldobs.plans.dataset import ATLAS_INPUTS, Dataset
from fieldobs.plans.job import job
from fieldobs.sources import inputs
from fieldobs.sources.delimited import read_options, write_options
from fieldobs.sources.outputs import empty_dataframe, replacing, writing_folders
from fieldobs.sources.schemas import TEXT, columns
from fieldobs.sources.scratch import materialize

_OBSERVATION_COLUMNS = (*comparison.OBSERVATION_COLUMNS, "year", "user_anon")
_AREA = "bird_association_area"
_NO_AREA = "unknown"
_FOLDERS = columns(package=TEXT, report=TEXT)


@job
def run_review_packages(
    spark: SparkSession,
    *,
    gridded_observations: str,
    atlas_squares: str,
    square_documents: str,
    prediction_documents: str,
    finnish_name_lines: str,
    output: str,
) -> DataFrame:
    """Write six atlas reports per bird association as semicolon-delimited CSV and return row and square counts.

    Rows are partitioned by the association in their square's document; unmatched rows go to the 'unknown' package.
    Listed squares without a valid document are reported in a table next to the output.
    """
    gridded = inputs.GRIDDED_OBSERVATIONS.read(
        spark, gridded_observations, _OBSERVATION_COLUMNS
    )
    atlas = load_atlas(
        spark,
        atlas_squares=atlas_squares,
        square_documents=square_documents,
        prediction_documents=prediction_documents,
        finnish_name_lines=finnish_name_lines,
    )
    documents, model_values = run_concurrently(
        spark, materialize, [atlas.square_documents, atlas.model_values]
    )
    atlas = replace(atlas, square_documents=documents, model_values=model_values)
    squares = get_valid_squares(documents)
    in_season = filter_breeding_season(gridded)
    breeding = filter_breeding_observations(gridded)
    candidates = comparison.match_target_species(
        in_season, prepare_lookup(atlas.wanted_species(ExclusionRule.RECORDED))
    )
    reports = {
        "atlas_square_funnel": comparison.compute_square_funnel(in_season, atlas),
        "atlas_unrecorded_candidates": candidates.select(
            *comparison.OBSERVATION_COLUMNS, *comparison.ATLAS_COLUMNS
        ),
        "atlas_review_shortlist": comparison.build_review_shortlist(candidates),
        "atlas_expected_missing": comparison.find_missing_expected_species(
            breeding, atlas
        ),
        "nearest_atlas_record": find_nearest_records(breeding, squares),
        "square_species_evidence": summarize_breeding_evidence(breeding),
    }
    # The hash suffix prevents collisions between names that differ only in characters invalid in a folder name.
    folder_name = concat(left(slug(_AREA), lit(60)), lit("-"), md5(_AREA))
    area_lookup = prepare_lookup(
        squares.select(
            *SQUARE_KEYS, col(_AREA).alias("area"), folder_name.alias("package")
        )
    )

    def write_report(name: str) -> None:
        with_package = (
            reports[name]
            .join(area_lookup, SQUARE_KEYS, "left")
            .fillna(_NO_AREA, ["package"])
        )
        rebalanced = with_package.selectExpr(
            *reports[name].columns, "package", f"'{name}' AS report"
        ).hint("rebalance", "package")
        writer = replacing(
            rebalanced.sortWithinPartitions(*_FOLDERS.names, *SQUARE_KEYS),
            output,
            keep_other_partitions=True,
        )
        with writing_folders(spark):
            writer.options(**write_options(";")).partitionBy(*_FOLDERS.names).csv(
                output
            )

    def count_written(name: str) -> DataFrame:
        schema = columns(reports[name].schema, package=TEXT, report=TEXT)
        reader = spark.read.options(**read_options(";")).schema(schema)
        grouped = (
            reader.csv(output, lineSep="\n")
            .filter(col("report") == name)
            .groupBy(*_FOLDERS.names)
        )
        return grouped.agg(
            count("*").alias("row_count"), count_distinct(*SQUARE_KEYS).alias("squares")
        )

    replacing(empty_dataframe(spark, _FOLDERS), output).partitionBy("package").csv(
        output
    )
    run_concurrently(spark, write_report, reports)
    report_skipped_squares(atlas, output)
    return (
        area_lookup.select(col("area").alias(_AREA), "package")
        .union(spark.sql(f"SELECT NULL, '{_NO_AREA}'"))
        .distinct()
        .withColumn("report", explode(lit(list(reports))))
        .join(
            reduce(DataFrame.union, map(count_written, reports)), _FOLDERS.names, "left"
        )
        .fillna(0, ["row_count", "squares"])
        .select(_AREA, "report", "row_count", "squares")
    )


def atlas_review_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review packages and return row and square counts per bird association and report."""
    dataset = Dataset(spark, data_dir)
    gridded_path = dataset.store_gridded(_OBSERVATION_COLUMNS)
    return run_review_packages(
        spark,
        gridded_observations=gridded_path,
        **dataset.paths(*ATLAS_INPUTS),
        output=dataset.scratch("packages"),
    )
