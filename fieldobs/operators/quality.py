"""Data quality checks against the documented export format, and counts of the rows dropped by cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from fieldobs import rules
from fieldobs.functions.dates import second_of_day, utc_day, parse_date
from fieldobs.functions.predicates import (
    confidence_above,
    confidence_at_least,
    confidence_is_valid,
    has_position,
    in_box,
)
from fieldobs.operators.joins import (
    balanced_join,
    join_by_species,
    join_lookup,
    join_sparse,
)


def check_recordings(recordings: DataFrame) -> DataFrame:
    """Add ``rules``: the names of the validation rules that each recording violates."""
    violations = {
        "missing_rec_id": _is_false_or_null("rec_id <> ''"),
        "repeated_rec_id": expr("line_no > first_line_no"),
        "missing_user": _is_false_or_null("user_anon <> ''"),
        "bad_date": parse_date().isNull(),
        "future_date": parse_date() > utc_day("received_at"),
        "bad_time": second_of_day().isNull(),
        "bad_rec_type": _is_false_or_null(f"rec_type IN {rules.RECORDING_TYPES}"),
        "missing_position": ~has_position(),
        "outside_box": has_position() & ~in_box(),
    }
    enriched = _with_first_line_no(recordings, "rec_id")
    return enriched.select(
        *recordings.columns, _violated_rule_names(violations).alias("rules")
    )


def check_identifications(
    identifications: DataFrame, recordings: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Add ``rules``: the names of the validation rules that each identification violates.

    Duplicate keys in ``recordings`` or ``species_list`` do not cause join fan-out.
    """
    listed_species = species_list.selectExpr("species", "true AS listed").distinct()
    violations = {
        "missing_result_id": _is_false_or_null("result_id <> ''"),
        "repeated_result_id": expr("line_no > first_line_no"),
        "no_recording": expr("rec_id IS NULL OR NOT recorded"),
        "unlisted_species": _is_false_or_null("listed"),
        "bad_prediction": _is_false_or_null(confidence_is_valid()),
        "bad_song_start": expr(
            "song_start IS NULL OR isnan(song_start) OR song_start < 0 OR song_start > recording_seconds"
        ),
    }
    with_first_line = _with_first_line_no(identifications, "result_id")
    suspect_recordings = _find_missing_or_short_recordings(recordings, identifications)
    enriched = join_sparse(
        with_first_line, suspect_recordings, "rec_id", keys_from=identifications
    )
    return join_by_species(enriched, listed_species, "left").select(
        *identifications.columns, _violated_rule_names(violations).alias("rules")
    )


def compute_cleaning_funnel(
    identifications: DataFrame, recordings: DataFrame, species_list: DataFrame
) -> DataFrame:
    """Count the rows entering and dropped by each filter between the raw export and the statistics."""
    filters = {
        "below_ingest": confidence_at_least(rules.INGEST_CONFIDENCE),
        "no_recording": expr("recording_line_no IS NOT NULL"),
        "no_user": col("has_user"),
        "no_accepted_name": expr("accepted_species IS NOT NULL"),
        "no_position": col("has_position"),
        "low_confidence": confidence_above(rules.CLEAN_CONFIDENCE),
        "outside_box": col("in_box"),
        "kept": lit(False),
    }
    recording_flags = recordings.select(
        "rec_id",
        col("line_no").alias("recording_line_no"),
        expr("user_anon IS NOT NULL AS has_user"),
        has_position().alias("has_position"),
        in_box().alias("in_box"),
    )
    first_failed = coalesce(
        *(
            when(_is_false_or_null(predicate), step)
            for step, predicate in enumerate(filters.values(), 1)
        )
    )
    report_structs = ", ".join(
        f"struct({step} AS step, '{outcome}' AS outcome,"
        f" count_if(ends_at = {step}) AS row_count, count_if(ends_at >= {step}) AS entering)"
        for step, outcome in enumerate(filters, 1)
    )
    return (
        join_by_species(
            balanced_join(identifications, recording_flags, "rec_id", "left"),
            species_list,
            "left",
        )
        .select(first_failed.alias("ends_at"))
        .selectExpr(f"array({report_structs}) AS report")
        .selectExpr("inline(report)")
    )


def profile_delivery_lags(
    identifications: DataFrame,
    recordings: DataFrame,
    wait_hours: Sequence[int] = (1, 6, 24, 72, 168, 720),
) -> DataFrame:
    """Count confident identifications received within each of ``wait_hours`` of their recording's first arrival."""
    first_arrivals = recordings.groupBy("rec_id").agg(
        F.min("received_at").alias("recording_received_at")
    )
    confident = identifications.filter(confidence_at_least(rules.INGEST_CONFIDENCE))
    report_structs = ", ".join(
        f"struct({hours} AS wait_hours, count(*) AS identifications, count_if(abs(lag) <= {hours}) AS in_time,"
        f" count_if(lag < -{hours}) AS too_early, count_if(lag > {hours}) AS too_late,"
        " count_if(lag IS NULL) AS without_recording)"
        for hours in wait_hours
    )
    return (
        join_lookup(confident, first_arrivals, "rec_id", "left")
        .selectExpr(
            "(unix_micros(received_at) - unix_micros(recording_received_at)) / 3600e6 AS lag"
        )
        .selectExpr(f"array({report_structs}) AS report")
        .selectExpr("inline(report)")
    )


def _is_false_or_null(predicate: str | Column) -> Column:
    """Return a column that is true where ``predicate`` is false or null."""
    return ~(expr(predicate) if isinstance(predicate, str) else predicate).eqNullSafe(
        True
    )


def _violated_rule_names(violations: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in violations.items()))
    )


def _find_missing_or_short_recordings(
    recordings: DataFrame, identifications: DataFrame
) -> DataFrame:
    """Return each referenced ``rec_id`` that has no recording, or has a ``song_start`` past ``recording_seconds``."""
    durations = recordings.selectExpr(
        "rec_id", "true AS recorded", "nanvl(len, NULL) AS len"
    )
    song_starts = identifications.selectExpr(
        "rec_id", "false AS recorded", "song_start"
    )
    return (
        durations.unionByName(song_starts, allowMissingColumns=True)
        .filter("rec_id IS NOT NULL")
        .groupBy("rec_id")
        .agg(
            bool_or("recorded").alias("recorded"),
            F.max("len").alias("recording_seconds"),
            F.max("song_start").alias("last_start"),
        )
        .filter("NOT recorded OR last_start > recording_seconds")
        .drop("last_start")
    )


def _with_first_line_no(rows: DataFrame, key: str) -> DataFrame:
    """Add ``first_line_no`` for duplicate keys. Unlike a window, this avoids shuffling a hot key's rows to one task."""
    key_stats = (
        rows.filter(f"{key} <> ''")
        .groupBy(key)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("lines"))
    )
    return join_sparse(rows, key_stats.filter("lines > 1").drop("lines"), key)
