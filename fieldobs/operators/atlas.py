"""Comparison of observations with the breeding-bird atlas."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    lit,
)

from fieldobs import rules
from fieldobs.functions.numbers import double, round_hundredths
from fieldobs.functions.text import square_key
from fieldobs.operators.documents import get_valid_squares
from fieldobs.operators.ordering import top_n_per_group
from fieldobs.sources.scratch import materialize

SQUARE_KEYS = ["n", "e"]
SQUARE_SPECIES_KEYS = ["n", "e", "identifier"]

# Result file columns, in order: observation columns followed by atlas columns.
OBSERVATION_COLUMNS = "lat lon n e prediction month identifier rec_id result_id song_start isseen isheard date".split()
ATLAS_COLUMNS = "finnish_name atlas_prediction square_name activity_category bird_association_area".split()


class ExclusionRule(StrEnum):
    """Rule for excluding species listed in a square's atlas document.

    ``RECORDED`` keeps only species that would be new to the square. ``UNCLASSIFIED`` matches the
    existing result files and does nearly the opposite: it drops species listed without a
    breeding class and keeps those that have one.
    """

    RECORDED = "recorded"
    UNCLASSIFIED = "unclassified"

    def lets_through(self) -> Column:
        return expr(f"NOT array_contains({self.value}, identifier)")


@dataclass(frozen=True)
class Atlas:
    """Atlas reference data: the square list, parsed square documents, model values and Finnish species names."""

    square_list: DataFrame
    square_documents: DataFrame
    model_values: DataFrame
    finnish_names: DataFrame

    def listed_squares(self, limit: int | None = None) -> DataFrame:
        """Return square list entries with a valid document, optionally only the first ``limit`` by ``list_line_no``."""
        entries = self.square_list.selectExpr(
            "line_no AS list_line_no", "ykj_n AS n", "ykj_e AS e"
        )
        squares = entries.join(get_valid_squares(self.square_documents), SQUARE_KEYS)
        return (
            squares if limit is None else squares.orderBy("list_line_no").limit(limit)
        )

    def expected_species(
        self, min_value: float = rules.EXPECTED_SPECIES_THRESHOLD
    ) -> DataFrame:
        """Return one row per square and ``identifier`` with a model value of at least ``min_value``."""
        expected = self.model_values.filter(f"value >= {double(min_value)}")
        return expected.join(
            self.finnish_names.filter("finnish_name <> ''"), "finnish_name"
        )

    def wanted_species(
        self,
        exclude: ExclusionRule,
        *,
        min_value: float = rules.EXPECTED_SPECIES_THRESHOLD,
        square_limit: int | None = None,
    ) -> DataFrame:
        """Return the target species: one row per listed square and expected species that passes the exclusion rule.

        All atlas filters are applied to this table, whose size is independent of the observations, so the
        observations need only a single join.
        """
        return (
            self.listed_squares(square_limit)
            .join(self.expected_species(min_value), SQUARE_KEYS)
            .filter(exclude.lets_through())
            .drop("data", "recorded", "unclassified")
        )


def match_target_species(in_season: DataFrame, targets: DataFrame) -> DataFrame:
    """Join observations to target species and their atlas attributes, once per matching square list entry."""
    return in_season.join(targets, SQUARE_SPECIES_KEYS).withColumn(
        "atlas_prediction", round_hundredths("value")
    )


def compute_square_funnel(
    in_season: DataFrame,
    atlas: Atlas,
    exclude: ExclusionRule = ExclusionRule.UNCLASSIFIED,
) -> DataFrame:
    """Count observations per listed square: in total, after exclusions, and after the expected-species filter."""
    expected = atlas.expected_species().selectExpr(
        *SQUARE_SPECIES_KEYS, "true AS expected"
    )
    counts = (
        in_season.groupBy(*SQUARE_SPECIES_KEYS)
        .count()
        .join(expected, SQUARE_SPECIES_KEYS, "left")
    )
    return (
        atlas.listed_squares()
        .join(counts, SQUARE_KEYS, "left")
        .withColumn("passes", exclude.lets_through())
        .groupBy(col("list_line_no").alias("line_no"), *SQUARE_KEYS)
        .agg(
            expr("sum(coalesce(count, 0)) AS observations"),
            expr("sum(if(passes, count, 0)) AS not_excluded"),
            expr("sum(if(passes AND expected, count, 0)) AS candidates"),
        )
    )


def find_squares_to_fetch(
    square_list: DataFrame, parsed_documents: DataFrame
) -> DataFrame:
    """Return listed squares whose document is 'missing' or 'unusable', with their request key and file name."""
    squares = (
        square_list.filter("ykj_n IS NOT NULL AND ykj_e IS NOT NULL")
        .groupBy("ykj_n", "ykj_e")
        .agg(
            F.min("line_no").alias("first_line_no"),
            concat(square_key("_", "ykj_n", "ykj_e"), lit(".json")).alias("file_name"),
            square_key(":", "ykj_n", "ykj_e").alias("request_key"),
        )
    )
    return (
        squares.join(
            parsed_documents.selectExpr("file_name", "problem IS NULL AS usable"),
            "file_name",
            "left",
        )
        .filter("usable IS NOT TRUE")
        .selectExpr(
            *squares.columns, "if(usable IS NULL, 'missing', 'unusable') AS reason"
        )
    )


def build_review_shortlist(candidates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` recordings by confidence per square and species, each with its top-scoring song's offset."""
    start_nulls_last = "coalesce(song_start, double('NaN'))"
    group_keys = [*SQUARE_SPECIES_KEYS, "finnish_name", "rec_id"]
    songs = materialize(candidates.select(*group_keys, "prediction", "song_start"))
    recordings = songs.groupBy(*group_keys).agg(
        F.max("prediction").alias("prediction"),
        expr(
            f"min_by(song_start, struct(-prediction, {start_nulls_last})) AS song_start"
        ),
    )
    totals = recordings.groupBy(*SQUARE_SPECIES_KEYS).agg(
        count("*").alias("recordings")
    )
    top_recordings = top_n_per_group(
        recordings, SQUARE_SPECIES_KEYS, [desc("prediction"), "rec_id"], top_n
    )
    return top_recordings.join(totals, SQUARE_SPECIES_KEYS).selectExpr(
        *SQUARE_SPECIES_KEYS,
        "rank",
        "finnish_name",
        "rec_id",
        "prediction",
        "nanvl(song_start, NULL) AS song_start",
        "recordings",
    )


def rollup_workload_by_area(candidates: DataFrame) -> DataFrame:
    """Count candidates per bird association and activity category, with association subtotals and a grand total."""
    area_col = "bird_association_area"
    category_col = "activity_category"
    counts = candidates.groupBy(area_col, category_col, *SQUARE_SPECIES_KEYS).count()
    # A rollup of an empty DataFrame has no grand total row, so always add a zero-count dummy row.
    dummy_row = candidates.sparkSession.range(1).selectExpr("0L AS count")
    return (
        counts.unionByName(dummy_row, allowMissingColumns=True)
        .rollup(area_col, category_col)
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'area' ELSE 'total' END AS level"
            ),
            F.sum("count").alias("candidates"),
            count_distinct(*SQUARE_KEYS).alias("squares"),
            count_distinct("identifier").alias("species"),
            count("identifier").alias("new_records"),
        )
        .filter("candidates > 0 OR level = 'total'")
        .select(
            "level",
            area_col,
            category_col,
            "candidates",
            "squares",
            "species",
            "new_records",
        )
    )


def find_missing_expected_species(observations: DataFrame, atlas: Atlas) -> DataFrame:
    """Return expected species absent from both atlas and app data, ranked per listed square by highest model value."""
    targets = (
        atlas.wanted_species(ExclusionRule.RECORDED)
        .select(*SQUARE_SPECIES_KEYS, "finnish_name", "value")
        .distinct()
    )
    missing = targets.join(
        observations.select(*SQUARE_SPECIES_KEYS).distinct(),
        SQUARE_SPECIES_KEYS,
        "left_anti",
    )
    return missing.withColumn(
        "rank",
        expr("row_number() OVER (PARTITION BY n, e ORDER BY value DESC, identifier)"),
    )


def get_recorded_species(squares: DataFrame) -> DataFrame:
    """Return one row per square and species recorded in the atlas."""
    return squares.selectExpr(*SQUARE_KEYS, "explode(recorded) AS identifier")


def compute_range_agreement(observations: DataFrame, squares: DataFrame) -> DataFrame:
    """Compute the overlap and Jaccard index of each species' app and atlas ranges, over squares covered by both."""
    observed = (
        observations.select(*SQUARE_SPECIES_KEYS)
        .distinct()
        .groupBy(*SQUARE_KEYS)
        .agg(collect_list("identifier").alias("heard"))
    )
    return (
        observed.join(squares.select(*SQUARE_KEYS, "recorded"), SQUARE_KEYS)
        .selectExpr(
            "heard", "recorded", "explode(array_union(heard, recorded)) AS identifier"
        )
        .selectExpr(
            "identifier",
            "array_contains(heard, identifier) AS app",
            "array_contains(recorded, identifier) AS atlas",
        )
        .groupBy("identifier")
        .agg(
            expr("count_if(app AND atlas) AS both_squares"),
            expr("count_if(NOT atlas) AS app_only"),
            expr("count_if(NOT app) AS atlas_only"),
            expr("count_if(app AND atlas) / count(*) AS jaccard"),
        )
    )
