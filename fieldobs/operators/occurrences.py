"""Occurrence documents for export to a biodiversity database, one per recording."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from fieldobs import rules
from fieldobs.functions.predicates import confidence_above, in_box
from fieldobs.operators.joins import join_by_species
from fieldobs.operators.observations import filter_valid_dates
from fieldobs.operators.uploads import get_latest_recordings

_GATHERING_COLUMNS = ("user_anon", "date", "lat", "lon")


def build_occurrence_documents(
    recordings: DataFrame, identifications: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Return the latest version of each valid recording with per-species ``occurrences``, highest confidence first."""
    latest = (
        get_latest_recordings(recordings, _GATHERING_COLUMNS)
        .filter("user_anon IS NOT NULL")
        .filter(in_box())
    )
    sorted_entries = "sort_array(collect_list(struct(-best_prediction, identifier, results, best_prediction)))"
    to_occurrence = "(entry, i) -> struct(i + 1 AS occurrence_no, entry.identifier, entry.results, entry.best_prediction)"
    occurrences = (
        join_by_species(identifications, species_list.filter("identifier IS NOT NULL"))
        .filter(confidence_above(rules.CLEAN_CONFIDENCE))
        .groupBy("rec_id", "identifier")
        .agg(
            count_distinct("result_id").alias("results"),
            F.max("prediction").alias("best_prediction"),
        )
        .groupBy("rec_id")
        .agg(expr(f"transform({sorted_entries}, {to_occurrence}) AS occurrences"))
    )
    return filter_valid_dates(latest).join(occurrences, "rec_id")


def flatten_occurrences(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per occurrence."""
    return documents.selectExpr(
        "rec_id", *_GATHERING_COLUMNS, "inline(occurrences)"
    ).select(
        "rec_id",
        "identifier",
        "occurrence_no",
        *_GATHERING_COLUMNS,
        "results",
        "best_prediction",
    )
