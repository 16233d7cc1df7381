"""Jobs and queries that parse atlas documents and compare observations against them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldobs import rules
from fieldobs.functions.numbers import round_hundredths
from fieldobs.operators import atlas as comparison
from fieldobs.operators import documents
from fieldobs.operators.atlas import Atlas, ExclusionRule
from fieldobs.operators.joins import prepare_lookup
from fieldobs.operators.nearest import find_nearest_records
from fieldobs.operators.observations import (
    filter_breeding_season,
    filter_species_breeding_season,
)
from fieldobs.operators.scaling import run_concurrently
from fieldobs.operators.territories import compute_territory_spans
from fieldobs.plans.dataset import ATLAS_INPUTS, Dataset
from fieldobs.plans.job import job, log
from fieldobs.sources import inputs
from fieldobs.sources.delimited import write_delimited
from fieldobs.sources.outputs import write_parquet
from fieldobs.sources.scratch import materialize


def load_atlas(
    spark: SparkSession,
    *,
    atlas_squares: str,
    square_documents: str,
    prediction_documents: str,
    finnish_name_lines: str,
) -> Atlas:
    """Load the atlas from its four inputs. Squares without a valid prediction document have no model values."""
    predictions_df = documents.parse_prediction_documents(
        inputs.PREDICTION_DOCUMENTS.read(spark, prediction_documents)
    )
    return Atlas(
        square_list=inputs.ATLAS_SQUARES.read(spark, atlas_squares),
        square_documents=documents.parse_square_documents(
            inputs.SQUARE_DOCUMENTS.read(spark, square_documents)
        ),
        model_values=documents.model_values(predictions_df),
        finnish_names=documents.finnish_names(
            inputs.FINNISH_NAME_LINES.read(spark, finnish_name_lines)
        ),
    )


def report_skipped_squares(atlas: Atlas, output: str) -> None:
    """Write all listed squares without a valid document to a table next to the job's output."""
    skipped_df = comparison.find_squares_to_fetch(
        atlas.square_list, atlas.square_documents
    )
    _report_invalid_files(
        skipped_df,
        "reason",
        "Skipped squares",
        f"{output.rstrip('/')}_skipped_squares.parquet",
    )


@job
def run_atlas_comparison(
    spark: SparkSession,
    *,
    gridded_observations: str,
    atlas_squares: str,
    square_documents: str,
    prediction_documents: str,
    finnish_name_lines: str,
    output: str,
    exclude: ExclusionRule = ExclusionRule.UNCLASSIFIED,
    months: Sequence[int] = rules.BREEDING_MONTHS,
    min_confidence: float = rules.ATLAS_CONFIDENCE,
    min_value: float = rules.EXPECTED_SPECIES_THRESHOLD,
    square_limit: int | None = None,
) -> DataFrame:
    """Write high-confidence breeding-season observations of species that the atlas model expects in their square.

    The output is semicolon-delimited CSV with a single header, sorted in square list order. Listed squares without
    a valid document are skipped and reported in a table next to the output; they don't count toward ``square_limit``.

    To get only species that would be new to their square, set ``exclude`` to 'recorded'. The default,
    'unclassified', keeps species that the atlas has already recorded.
    """
    atlas = load_atlas(
        spark,
        atlas_squares=atlas_squares,
        square_documents=square_documents,
        prediction_documents=prediction_documents,
        finnish_name_lines=finnish_name_lines,
    )
    gridded_df = inputs.GRIDDED_OBSERVATIONS.read(
        spark, gridded_observations, comparison.OBSERVATION_COLUMNS
    )
    in_season_df = filter_breeding_season(
        gridded_df, months=months, min_confidence=min_confidence
    )
    return _write_candidates(
        in_season_df,
        atlas,
        output,
        ExclusionRule(exclude),
        min_value=min_value,
        square_limit=square_limit,
    )


@job
def run_seasonal_comparison(
    spark: SparkSession,
    *,
    gridded_observations: str,
    species_list: str,
    atlas_squares: str,
    square_documents: str,
    prediction_documents: str,
    finnish_name_lines: str,
    output: str,
    exclude: ExclusionRule = ExclusionRule.RECORDED,
    early_months: Sequence[int] = rules.EARLY_BREEDING_MONTHS,
    late_months: Sequence[int] = rules.LATE_BREEDING_MONTHS,
    months: Sequence[int] = rules.BREEDING_MONTHS,
) -> DataFrame:
    """Run the atlas comparison with per-species seasons, based on the breeding time in the species list.

    This includes earlier observations of early breeders and excludes late migrants that are only passing through.
    """
    atlas = load_atlas(
        spark,
        atlas_squares=atlas_squares,
        square_documents=square_documents,
        prediction_documents=prediction_documents,
        finnish_name_lines=finnish_name_lines,
    )
    in_season_df = filter_species_breeding_season(
        inputs.GRIDDED_OBSERVATIONS.read(
            spark, gridded_observations, [*comparison.OBSERVATION_COLUMNS, "species"]
        ),
        inputs.SPECIES_LIST.read(spark, species_list, ["species", "breedingtime"]),
        {"early": early_months, "late": late_months},
        months,
    )
    return _write_candidates(
        in_season_df,
        atlas,
        output,
        ExclusionRule(exclude),
        further=["species", "breedingtime"],
    )


def atlas_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review candidates under the default rule, which excludes only species listed without a class."""
    return _run_dataset_comparison(Dataset(spark, data_dir), ExclusionRule.UNCLASSIFIED)


def atlas_unrecorded_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations of species that the atlas expects in their square but hasn't recorded there yet."""
    return _run_dataset_comparison(Dataset(spark, data_dir), ExclusionRule.RECORDED)


def breeding_time_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations of species that would be new to their square, using per-species breeding seasons."""
    data = Dataset(spark, data_dir)
    return run_seasonal_comparison(
        spark,
        gridded_observations=data.store_gridded(
            [*comparison.OBSERVATION_COLUMNS, "species"]
        ),
        **data.paths("species_list", *ATLAS_INPUTS),
        output=data.scratch("atlas_candidates"),
    )


def atlas_territory_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species detected at one location at least a week apart, where the atlas doesn't class them as breeding."""
    data = Dataset(spark, data_dir)
    squares_df = materialize(data.squares())
    classes_df = documents.extract_species_records(squares_df).select(
        *comparison.SQUARE_SPECIES_KEYS, "best_class"
    )
    return (
        compute_territory_spans(data.breeding())
        .join(squares_df, comparison.SQUARE_KEYS, "left_semi")
        .join(classes_df, comparison.SQUARE_SPECIES_KEYS, "left")
        .filter("best_class IS NULL OR best_class < 'C'")
        .select(
            *comparison.SQUARE_SPECIES_KEYS,
            "year",
            "best_class",
            "span_days",
            "first_date",
        )
    )


def atlas_square_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations per listed square that enter the comparison and that remain after each filter."""
    data = Dataset(spark, data_dir)
    return comparison.compute_square_funnel(
        filter_breeding_season(data.gridded()), _load_dataset_atlas(data)
    )


def atlas_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed squares whose documents still need fetching, so an interrupted download can resume."""
    square_list_df, documents_df = Dataset(spark, data_dir).tables(
        "atlas_squares", "square_documents"
    )
    return comparison.find_squares_to_fetch(
        square_list_df, documents.parse_square_documents(documents_df)
    )


def atlas_review_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three recordings to review for each species that would be new to a square."""
    return comparison.build_review_shortlist(
        _find_new_species_candidates(Dataset(spark, data_dir))
    )


def atlas_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the review workload for potential new records by bird association and activity category."""
    return comparison.rollup_workload_by_area(
        _find_new_species_candidates(Dataset(spark, data_dir))
    )


def atlas_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between the app's breeding-season range and the atlas range for each species."""
    data = Dataset(spark, data_dir)
    return comparison.compute_range_agreement(data.breeding(), data.squares())


def atlas_expected_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected species in each square that neither the atlas nor the app has recorded."""
    data = Dataset(spark, data_dir)
    return comparison.find_missing_expected_species(
        data.breeding(), _load_dataset_atlas(data)
    )


def nearest_atlas_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest atlas record for out-of-range detections. Long distances suggest a misidentification."""
    data = Dataset(spark, data_dir)
    return find_nearest_records(data.breeding(), data.squares())


def finnish_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one Finnish name per taxon identifier."""
    return documents.finnish_names(Dataset(spark, data_dir).table("finnish_name_lines"))


def read_square_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid square document. Invalid files are listed in a table whose path is logged."""
    data = Dataset(spark, data_dir)
    parsed_df = materialize(
        documents.parse_square_documents(data.table("square_documents"))
    )
    _report_invalid_files(
        parsed_df,
        "problem",
        "Unusable square documents",
        data.scratch("unusable_documents"),
    )
    return documents.get_valid_squares(parsed_df).selectExpr(
        "n",
        "e",
        "square_name",
        "activity_category",
        "bird_association_area",
        "size(data) AS entries",
    )


def square_species_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species listed in each square's document, with a flag for each exclusion rule."""
    return documents.extract_species_records(Dataset(spark, data_dir).squares())


def read_prediction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model values by square and Finnish name. Invalid files are listed in a table whose path is logged."""
    data = Dataset(spark, data_dir)
    parsed_df = materialize(
        documents.parse_prediction_documents(data.table("prediction_documents"))
    )
    _report_invalid_files(
        parsed_df,
        "problem",
        "Unusable prediction documents",
        data.scratch("unusable_documents"),
    )
    return documents.model_values(parsed_df).withColumns(
        {
            "rounded": round_hundredths("value"),
            "expected": col("value") >= rules.EXPECTED_SPECIES_THRESHOLD,
        }
    )


def unusable_atlas_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all invalid square and prediction documents with the reason each was rejected."""
    squares_df, predictions_df = Dataset(spark, data_dir).tables(
        "square_documents", "prediction_documents"
    )
    parsed_by_kind = {
        "square": documents.parse_square_documents(squares_df),
        "prediction": documents.parse_prediction_documents(predictions_df),
    }
    status_dfs = (
        df.selectExpr(f"'{kind}' AS kind", "file_name", "problem")
        for kind, df in parsed_by_kind.items()
    )
    return DataFrame.union(*status_dfs).filter("problem IS NOT NULL")


def _load_dataset_atlas(data: Dataset) -> Atlas:
    return load_atlas(data.spark, **data.paths(*ATLAS_INPUTS))


def _run_dataset_comparison(data: Dataset, exclude: ExclusionRule) -> DataFrame:
    return run_atlas_comparison(
        data.spark,
        gridded_observations=data.store_gridded(comparison.OBSERVATION_COLUMNS),
        **data.paths(*ATLAS_INPUTS),
        output=data.scratch("atlas_candidates"),
        exclude=exclude,
    )


def _find_new_species_candidates(data: Dataset) -> DataFrame:
    target_species = prepare_lookup(
        _load_dataset_atlas(data).wanted_species(ExclusionRule.RECORDED)
    )
    return comparison.match_target_species(
        filter_breeding_season(data.gridded()), target_species
    )


def _write_candidates(
    in_season_df: DataFrame,
    atlas: Atlas,
    output: str,
    exclude: ExclusionRule,
    further: Sequence[str] = (),
    **filter_options: object,
) -> DataFrame:
    atlas = replace(atlas, square_documents=materialize(atlas.square_documents))

    def write_result() -> DataFrame:
        candidates_df = comparison.match_target_species(
            in_season_df,
            prepare_lookup(atlas.wanted_species(exclude, **filter_options)),
        )
        return write_delimited(
            candidates_df.selectExpr(
                "list_line_no",
                *comparison.OBSERVATION_COLUMNS,
                *comparison.ATLAS_COLUMNS,
                *further,
            ),
            output,
            ["list_line_no", "identifier", "date", "rec_id", "result_id"],
            separator=";",
            omit=["list_line_no"],
        )

    return run_concurrently(
        in_season_df.sparkSession,
        call,
        [write_result, partial(report_skipped_squares, atlas, output)],
    )[0]


def _report_invalid_files(
    files_df: DataFrame, error_column: str, log_prefix: str, path: str
) -> None:
    """Write the name and error of each invalid file, and log the count if there are any."""
    if count := write_parquet(
        files_df.filter(f"{error_column} IS NOT NULL").select(
            "file_name", error_column
        ),
        path,
    ).count():
        log.warning("%s: %d, listed in %s", log_prefix, count, path)
