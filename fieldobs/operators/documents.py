"""Parse the atlas JSON documents and the Finnish bird names file into DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    split,
    to_json,
    transform,
    transform_values,
    try_variant_get,
)

from fieldobs import rules
from fieldobs.functions.strict_json import STANDARD_JSON, parse_strict_json
from fieldobs.functions.text import strip_whitespace
from fieldobs.operators.scaling import with_columns_evaluated_once, over_all_cores

_FILE_NAME_PATTERN = r"^([1-9][0-9]{0,8})_([1-9][0-9]{0,8})\.json\z"

_ENTRY_SCHEMA = "struct<speciesId: string, atlasClass: string>"
_SQUARE_SCHEMA = (
    "struct<name: string, activityCategory: struct<value: string>,"
    " birdAssociationArea: struct<value: string>, data: array<{entry}>>"
)
_PREDICTIONS_SCHEMA = "map<string, struct<predictions: array<struct<value: double>>>>"

_HAS_RECORDED_CLASS = f"coalesce(entry.atlasClass IN {rules.RECORDED_CLASSES}, false)"


def parse_square_documents(documents: DataFrame) -> DataFrame:
    """Parse each saved atlas response into a row with its square, three text fields and species entries (``data``).

    ``problem`` is null for a valid document, and otherwise 'file_name', 'malformed' or 'incomplete'.
    An entry that is not a JSON object is treated as null and doesn't invalidate the document.
    """

    def parse_entries(square: Column) -> Column:
        return square.withField(
            "data",
            transform(
                square["data"], lambda text: _parse_json_permissive(text, _ENTRY_SCHEMA)
            ),
        )

    fallback = transform(
        array(parse_strict_json("body", _SQUARE_SCHEMA.format(entry="string"))),
        parse_entries,
    )[0]
    parsed = _parse_documents(
        documents,
        coalesce(
            parse_strict_json("body", _SQUARE_SCHEMA.format(entry=_ENTRY_SCHEMA)),
            fallback,
        ),
    )
    fields = {
        "square_name": "document.name",
        "activity_category": "document.activityCategory.value",
        "bird_association_area": "document.birdAssociationArea.value",
        "data": "document.data",
    }
    is_incomplete = " OR ".join(f"{field} IS NULL" for field in fields.values())
    return parsed.selectExpr(
        "file_name",
        "n",
        "e",
        *(f"{field} AS {name}" for name, field in fields.items()),
        f"coalesce(problem, if({is_incomplete}, 'incomplete', NULL)) AS problem",
    )


def get_valid_squares(parsed: DataFrame) -> DataFrame:
    """Return the valid square documents, with their entries split into two arrays of distinct species IDs.

    ``recorded`` holds the species listed with a breeding class and ``unclassified`` those listed with any
    other class or none. A species that is listed twice can be in both.
    """

    def species_ids_sql(condition: str) -> str:
        return f"array_distinct(array_compact(transform(data, entry -> if({condition}, entry.speciesId, NULL))))"

    exprs = {
        "recorded": species_ids_sql(_HAS_RECORDED_CLASS),
        "unclassified": species_ids_sql(f"NOT {_HAS_RECORDED_CLASS}"),
    }
    valid_df = parsed.filter("problem IS NULL").drop("file_name", "problem")
    return valid_df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def extract_species_records(squares: DataFrame) -> DataFrame:
    """Return one row per valid square and listed species, with the highest breeding class among its entries."""
    return (
        squares.selectExpr("n", "e", "explode(data) AS entry")
        .filter("entry.speciesId IS NOT NULL")
        .groupBy("n", "e", expr("entry.speciesId AS identifier"))
        .agg(
            expr("cast(count(*) AS INT) AS entries"),
            expr(f"bool_or({_HAS_RECORDED_CLASS}) AS recorded"),
            expr(
                f"max(if({_HAS_RECORDED_CLASS}, right(entry.atlasClass, 1), NULL)) AS best_class"
            ),
            expr(f"bool_or(NOT {_HAS_RECORDED_CLASS}) AS excluded_as_coded"),
        )
    )


def parse_prediction_documents(documents: DataFrame) -> DataFrame:
    """Parse each atlas prediction file into a row; ``document`` maps each Finnish name to its first value, or null.

    ``problem`` is null for a valid document, and otherwise 'file_name' or 'malformed'. The rare document
    with a malformed entry falls back to per-entry parsing, which preserves its valid entries.
    """
    fast_path = transform_values(
        parse_strict_json("body", _PREDICTIONS_SCHEMA),
        lambda _, entry: get(entry["predictions"], 0)["value"],
    )

    def extract_first_value(_: Column, entry: Column) -> Column:
        value = try_variant_get(entry, "$.predictions[0].value", "variant")
        # Strings stay quoted when serialised to JSON, so only numbers pass the cast.
        return to_json(value).try_cast("double")

    fallback = transform_values(
        parse_strict_json("body", "map<string, variant>"), extract_first_value
    )
    return _parse_documents(documents, coalesce(fast_path, fallback))


def model_values(parsed: DataFrame) -> DataFrame:
    """Return the model's prediction per square and ``finnish_name``, keeping the last entry for duplicate names."""
    reversed_df = parsed.filter("problem IS NULL").selectExpr(
        "n", "e", "reverse(map_entries(document)) AS entries"
    )
    latest = """if(size(array_distinct(entries.key)) = size(entries), entries,
                   filter(entries, (entry, i) -> array_position(entries.key, entry.key) = i + 1))"""
    return reversed_df.selectExpr(
        "n", "e", f"inline({latest}) AS (finnish_name, value)"
    ).filter("value IS NOT NULL")


def finnish_names(lines: DataFrame) -> DataFrame:
    """Return one ``finnish_name`` per ``identifier`` from TSV lines of scientific name, identifier and Finnish name.

    The first line is a header. Lines are stripped before being split on tabs, those with fewer than
    three fields are skipped, and the last line is kept for duplicate identifiers.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    return (
        lines.filter(col("line_no") > header_line_no)
        .select("line_no", split(strip_whitespace("line"), "\t").alias("fields"))
        .filter("size(fields) >= 3")
        .groupBy(expr("get(fields, 1) AS identifier"))
        .agg(expr("max_by(get(fields, 2), line_no) AS finnish_name"))
    )


def _parse_json_permissive(text: Column, schema: str) -> Column:
    return from_json(text, schema, STANDARD_JSON)


def _parse_documents(documents: DataFrame, document: Column) -> DataFrame:
    """Return each file's grid square (from its name), parsed ``document`` and ``problem``, if any."""
    partitioned = over_all_cores(documents, "file_name")
    n, e = (
        expr(
            f"cast(get(regexp_extract_all(file_name, r'{_FILE_NAME_PATTERN}', {group}), 0) AS INT)"
        )
        for group in (1, 2)
    )
    problem = "CASE WHEN n IS NULL THEN 'file_name' WHEN document IS NULL THEN 'malformed' END AS problem"
    return with_columns_evaluated_once(
        partitioned, n=n, e=e, document=document
    ).selectExpr("file_name", "n", "e", "document", problem)
