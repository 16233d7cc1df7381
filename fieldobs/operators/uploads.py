"""Ingest new and corrected rows: parse uploaded CSV lines and deduplicate to the latest version of each key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    transform,
)

from fieldobs.functions.text import split_csv_line, unquote_fields
from fieldobs.operators.joins import prepare_unbounded_lookup, join_lookup
from fieldobs.operators.scaling import with_columns_evaluated_once
from fieldobs.operators.screening import split_possible_duplicates

RECORDING_FIELDS = (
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

_NUMERIC_FIELDS = ("lat", "lon")
_NUMBER_PATTERN = r"^-?[0-9]++(\.[0-9]++)?\z"


def parse_uploads(
    lines: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse CSV lines into typed columns using each file's own header, keeping the raw ``line``.

    ``problem`` is null for a valid line. Otherwise it is the first of 'blank', 'quoting', 'field_count',
    'no_rec_id' and 'bad_number' that applies, and the parsed columns are null. A header with malformed quoting
    has no fields, so no line in its file has a matching field count. ``column_mapping`` maps source header
    names to canonical column names.
    """
    data_lines = join_lookup(
        lines, _parse_header_layouts(lines, column_mapping or {}), "file_name"
    ).filter("line_no > header_line_no")
    tokenized = with_columns_evaluated_once(data_lines, fields=split_csv_line("line"))
    extracted = with_columns_evaluated_once(
        tokenized,
        cells=unquote_fields(
            "transform(positions, position -> get(fields, position - 1))"
        ),
    )
    field_exprs = {
        name: f"get(cells, {index})" for index, name in enumerate(RECORDING_FIELDS)
    }
    has_invalid_number = " OR ".join(
        f"{field_exprs[name]} NOT RLIKE r'{_NUMBER_PATTERN}'"
        for name in _NUMERIC_FIELDS
    )
    problem_expr = f"""CASE WHEN line = '' THEN 'blank'
                       WHEN fields IS NULL THEN 'quoting'
                       WHEN size(fields) <> field_count THEN 'field_count'
                       WHEN {field_exprs["rec_id"]} IS NULL THEN 'no_rec_id'
                       WHEN {has_invalid_number} THEN 'bad_number' END"""
    typed_exprs = {
        name: f"try_cast({expr} AS DOUBLE)" if name in _NUMERIC_FIELDS else expr
        for name, expr in field_exprs.items()
    }
    return extracted.withColumn("problem", F.expr(problem_expr)).selectExpr(
        "line_no",
        "file_name",
        "problem",
        *(
            f"if(problem IS NULL, {expr}, NULL) AS {name}"
            for name, expr in typed_exprs.items()
        ),
        "line",
    )


def get_latest_recordings(
    recordings: DataFrame, columns: Sequence[str] = RECORDING_FIELDS[1:]
) -> DataFrame:
    """Deduplicate recordings by ``rec_id``, taking ``columns`` from the row with the highest ``line_no``."""
    latest = max_by(struct(*columns), "line_no").alias("latest")
    return (
        recordings.filter("rec_id IS NOT NULL")
        .groupBy("rec_id")
        .agg(latest)
        .select("rec_id", "latest.*")
    )


def merge_recordings(
    existing: DataFrame,
    changes: DataFrame,
    columns: Sequence[str] = RECORDING_FIELDS[1:],
) -> DataFrame:
    """Upsert ``changes`` into the existing recordings, replacing matched rows in full; ``action`` records the outcome.

    Both inputs must have one row per ``rec_id``. If the changes are small enough to broadcast, ``existing`` isn't shuffled.
    """
    changed_keys = prepare_unbounded_lookup(changes.select("rec_id"))
    unchanged = existing.join(changed_keys, "rec_id", "left_anti").selectExpr(
        "rec_id", *columns, "'kept' AS action"
    )
    matched_keys = existing.join(changed_keys, "rec_id", "left_semi").selectExpr(
        "rec_id", "'updated' AS action"
    )
    upserted = changes.join(matched_keys, "rec_id", "left").selectExpr(
        "rec_id", *columns, "coalesce(action, 'inserted') AS action"
    )
    return unchanged.unionByName(upserted)


def get_latest_results(identifications: DataFrame) -> DataFrame:
    """Return the latest record per ``result_id``, with the first record's confidence and the number of deliveries."""
    arrival_order = struct("received_at", "line_no")
    value_columns = (
        "line_no",
        "rec_id",
        "species",
        "prediction",
        "feedback",
        "model_version",
    )
    possible_duplicates, unique_rows = split_possible_duplicates(
        identifications.filter("result_id IS NOT NULL"), "result_id"
    )
    return (
        possible_duplicates.groupBy("result_id")
        .agg(
            max_by(struct(*value_columns), arrival_order).alias("current"),
            min_by("prediction", arrival_order).alias("first_prediction"),
            count("*").alias("deliveries"),
        )
        .select("result_id", "current.*", "first_prediction", "deliveries")
        .unionByName(
            unique_rows.selectExpr(
                "result_id",
                *value_columns,
                "prediction AS first_prediction",
                "1L AS deliveries",
            )
        )
    )


def _parse_header_layouts(
    lines: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return each file's header field count and the 1-based position of each recording field (0 if missing)."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line", "line_no").alias("header"),
    )
    positions = ", ".join(
        f"int(array_position(names, '{name}'))" for name in RECORDING_FIELDS
    )
    rename_map = map_from_arrays(
        *(
            lit(list(names)).cast("array<string>")
            for names in (column_mapping, column_mapping.values())
        )
    )
    names = transform(
        unquote_fields("coalesce(fields, array())"),
        lambda name: coalesce(rename_map[name], name),
    )
    return (
        headers.withColumn("fields", split_csv_line("header"))
        .withColumn("names", names)
        .selectExpr(
            "file_name",
            "header_line_no",
            "size(names) AS field_count",
            f"array({positions}) AS positions",
        )
    )
