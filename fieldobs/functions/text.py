"""String parsing and normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit

# Matches one CSV field: fully quoted with inner quotes doubled, or containing no quotes. Possessive quantifiers
# avoid backtracking and stack overflows on long lines.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

_MAX_FOLDER_NAME_LENGTH = 200


def slug(column: str = "accepted_species") -> Column:
    """Build a filename-safe slug by replacing everything except ASCII letters and digits with '_'."""
    return expr(f"regexp_replace({column}, '[^a-zA-Z0-9]', '_')")


def slug_to_folder_name(column: str = "slug") -> Column:
    """Return the slug, falling back to its SHA-1 digest if it is empty or too long for a folder name."""
    return expr(
        f"if(length({column}) BETWEEN 1 AND {_MAX_FOLDER_NAME_LENGTH}, {column}, 'sha1-' || sha1({column}))"
    )


def strip_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    space = r"\p{IsWhite_Space}"
    return expr(rf"regexp_replace({column}, r'^{space}++|(?<!{space}){space}++\z', '')")


def split_csv_line(column: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return expr(
        rf"""CASE WHEN {column} || ',' RLIKE r'^(?:(?:{_CSV_FIELD}),)++\z'
                  THEN regexp_extract_all({column} || ',', r'({_CSV_FIELD}),', 1) END"""
    )


def unquote_fields(fields: str) -> Column:
    """Unquote an array of CSV fields, converting empty fields to null."""
    return expr(f"""transform({fields}, field ->
                CASE WHEN field IN ('', '""') THEN NULL
                     WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                     ELSE field END)""")


def feedback_label(column: str = "feedback") -> Column:
    """Map 'correct' to 1, 'wrong' to 0 and anything else to null, ignoring case and surrounding spaces."""
    return expr(
        rf"CASE WHEN {column} RLIKE r'(?i)^ *correct *\z' THEN 1 WHEN {column} RLIKE r'(?i)^ *wrong *\z' THEN 0 END"
    )


def square_key(
    separator: str, northing_col: str = "n", easting_col: str = "e"
) -> Column:
    """Build a grid square key by joining the northing and easting indices with ``separator``."""
    return concat(
        col(northing_col).cast("string"),
        lit(separator),
        col(easting_col).cast("string"),
    )
