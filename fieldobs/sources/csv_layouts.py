"""Parse CSV records into typed values when headers may differ between files.

A file's **layout** holds whether it has a header (``headed``), its field count (``width``) and the field index of each
schema column (``places``). Layouts are inferred on the executors from each file's first line and stored with the split
metadata. Any number of layouts can therefore be read in one scan, without a job per file or per header.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from fieldobs.sources.csv_records import QUOTED_CONTENT_PATTERN, escape_separator

DELIVERY_COLUMNS = ("line_no", "received_at")

_LAYOUT = "struct<headed boolean, width int, places array<int>>"


@dataclass(frozen=True)
class CsvFormat:
    """The target schema, separator and header-to-column mapping for a set of files.

    Headerless files default to ``usual_header``, whose normalized column names are ``usual_names``. If there is no
    default header, every column of such a file is treated as missing.
    """

    schema: StructType
    separator: str
    renames: Mapping[str, str]
    usual_header: Sequence[str] = ()
    usual_names: Sequence[str] = ()

    def layout(self, first_line: Column) -> Column:
        """Infer a file's layout from its first line.

        The line is a header if it contains most of the default header's names, or most of the schema's (at least two).
        """
        raw_names = transform(
            self._fields(regexp_replace(first_line, r"\r\z", "")), _unquote
        )
        names = self._names(raw_names)
        schema_names = transform(_texts(self.schema.names), _normalize_column_name)
        default_names = array_remove(self._names(_texts(self.usual_header)), "")
        required_names = [
            name for name in self.schema.names if name not in DELIVERY_COLUMNS
        ]
        has_default_names = 2 * size(array_intersect(names, default_names)) > len(
            self.usual_header
        )
        has_schema_names = 2 * size(array_intersect(names, schema_names)) > max(
            len(required_names), 2
        )

        header_indices = transform(
            schema_names, lambda name: array_position(names, name) - 1
        )
        indices = [
            self.usual_names.index(name) if name in self.usual_names else -1
            for name in self.schema.names
        ]
        is_default_header = raw_names.eqNullSafe(_texts(self.usual_header))
        inferred = struct(lit(True), size(names), header_indices).cast(_LAYOUT)
        default = struct(
            is_default_header, lit(len(self.usual_header)), lit(indices)
        ).cast(_LAYOUT)
        return when(
            (has_default_names | has_schema_names) & ~is_default_header, inferred
        ).otherwise(default)

    def typed(self, records_df: DataFrame) -> DataFrame:
        """Drop header rows, then add a ``problem`` column and a typed ``value_N`` for the schema's N-th column.

        Only invalid records keep their raw text. ``lacks_N`` flags a delivery metadata column missing from the file.
        """
        text = col("text")
        columns = list(enumerate(self.schema))
        is_header = expr(
            r"starts_file AND shift = 0 AND layout.headed AND NOT contains(text, '\n')"
        )
        simple = col("simple")
        raw_fields = transform("layout.places", lambda index: get("fields", index))
        simple_fields = array(
            *(
                expr(f"nullif(get(fields, get(layout.places, {i})), '')")
                for i, _ in columns
            )
        )
        unquoted_fields = transform(
            raw_fields, lambda field: when(field != "", _unquote(field))
        )
        text_cols = {f"text_{i}": get("wanted", i) for i, _ in columns}
        value_cols = {
            f"value_{i}": cast_text(f"text_{i}", column.dataType)
            for i, column in columns
        }
        cast_failures = [
            f"text_{i} <> '' AND value_{i} IS NULL"
            for i, c in columns
            if c.dataType != StringType()
        ]
        missing_required = [
            f"layout.places[{i}] < 0"
            for i, c in columns
            if c.name not in DELIVERY_COLUMNS
        ]
        missing_optional = [
            f"layout.places[{i}] < 0 AS lacks_{i}"
            for i, c in columns
            if c.name in DELIVERY_COLUMNS
        ]
        has_valid_quoting = text.rlike(
            rf"\A{self._field}(?:{escape_separator(self.separator)}{self._field})*+\z"
        )
        problem = (
            when(_any_of(missing_required), "other_header")
            .when(~simple & ~has_valid_quoting, "quoting")
            .when(size("fields") != col("layout.width"), "field_count")
            .when(_any_of(cast_failures), "bad_value")
        )
        return (
            records_df.filter(~is_header.eqNullSafe(True))
            .withColumn("simple", self._is_simple(text))
            .withColumn(
                "fields",
                when(simple, self._cut(replace(text, lit('"')))).otherwise(
                    self._fields(text)
                ),
            )
            # Expanding this per column would make the generated method too large for the JVM to compile.
            .withColumn(
                "wanted", when(simple, simple_fields).otherwise(unquoted_fields)
            )
            .withColumns(text_cols)
            .withColumns(value_cols)
            .select("*", problem.alias("problem"), *map(expr, missing_optional))
            .withColumn("text", expr("if(problem IS NULL, NULL, text)"))
            .drop("simple", "fields", "wanted", *text_cols)
        )

    def row(self, **defaults: Column) -> Column:
        """Return a record's typed values as a struct, using ``defaults`` for delivery columns missing from its file."""
        values = {name: col(f"value_{i}") for i, name in enumerate(self.schema.names)}
        for i, name in enumerate(self.schema.names):
            if name in DELIVERY_COLUMNS:
                default = defaults[name].cast(self.schema[name].dataType)
                values[name] = when(col(f"lacks_{i}"), default).otherwise(values[name])
        return struct(*(value.alias(name) for name, value in values.items()))

    @property
    def _field(self) -> str:
        return rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^"\n{escape_separator(self.separator)}]*+)'

    def _fields(self, text: Column) -> Column:
        """Split a record into fields, preserving quotes. Records without quotes need only a plain split."""
        field_pattern = rf"\G({self._field}){escape_separator(self.separator)}"
        quoted_fields = regexp_extract_all(
            concat(text, lit(self.separator)), lit(field_pattern)
        )
        return when(text.contains('"'), quoted_fields).otherwise(self._cut(text))

    def _cut(self, text: Column) -> Column:
        return split(
            text, self.separator if self.separator.isalnum() else f"\\{self.separator}"
        )

    def _is_simple(self, text: Column) -> Column:
        """Return whether a record can safely be parsed by stripping its quotes and splitting on every separator."""
        escaped_sep = escape_separator(self.separator)
        field_pattern = rf'(?:"[^"\n{escaped_sep}]++"|[^"\n{escaped_sep}]*+)'
        return ~text.contains('"') | text.rlike(
            rf"\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"
        )

    def _names(self, header: Column) -> Column:
        renames = map_from_arrays(
            _texts(list(self.renames)), _texts(list(self.renames.values()))
        )
        return transform(
            header,
            lambda name: _normalize_column_name(
                coalesce(try_element_at(renames, name), name)
            ),
        )


def cast_text(col_name: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, treating timestamps without a time zone as UTC.

    Casts accept more representations than the CSV parser does, such as 'nan', 'inf' and 't'.
    """
    sql = f"try_cast({col_name} AS {data_type.simpleString()})"
    return expr(
        f"coalesce(try_cast({col_name} || 'Z' AS TIMESTAMP), {sql})"
        if data_type == TimestampType()
        else sql
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _normalize_column_name(name: Column) -> Column:
    return translate(lower(regexp_replace(name, r"\A\s+|\s+\z", "")), " ", "_")


def _texts(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def _any_of(conditions: Sequence[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")
