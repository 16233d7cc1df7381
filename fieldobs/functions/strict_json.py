"""Strict JSON parsing that rejects malformed input that ``from_json`` would silently accept."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(column: str, schema: str) -> Column:
    """Parse JSON, returning null unless the input is exactly one well-formed value that fully matches ``schema``.

    On its own, ``from_json`` ignores trailing content and returns partial results for corrupt records.
    Wrapping the input in an envelope detects both cases. The envelope ends with a checksum of the input,
    so the input can't terminate it early by injecting a matching suffix.
    """
    envelope = (
        f"""'{{"items":[' || {column} || '],"seal":' || xxhash64({column}) || '}}'"""
    )
    options = {**STANDARD_JSON, "columnNameOfCorruptRecord": "fault"}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    parsed = f"from_json({envelope}, 'items array<{schema}>, seal long, fault string', map({options_sql}))"
    is_valid = f"parsed.seal = xxhash64({column}) AND parsed.fault IS NULL AND size(parsed.items) = 1"
    return expr(
        f"transform(array({parsed}), parsed -> if({is_valid}, parsed.items[0], NULL))[0]"
    )
