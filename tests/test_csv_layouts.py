"""Tests for splitting CSV records into fields. The records are synthetic, and many are deliberately malformed."""

from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, raise_error

from fieldobs.sources.csv_layouts import CsvFormat
from fieldobs.sources.schemas import TEXT, columns
from tests.comparing import sorted_rows


def typed(spark, texts: list[str], separator: str = ",") -> DataFrame:
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, text string"
    ).selectExpr(
        "*",
        "false AS starts_file",
        "0 AS shift",
        "struct(true AS headed, 2 AS width, array(1, 0) AS places) AS layout",
    )
    return (
        CsvFormat(columns(b=TEXT, a=TEXT), separator, {})
        .typed(records_df)
        .drop("layout")
    )


def test_simple_quoted_records_use_fast_path(spark, monkeypatch):
    monkeypatch.setattr(
        CsvFormat, "_fields", lambda _, text: array(raise_error(text).cast("string"))
    )
    actual = sorted_rows(
        typed(spark, ['" a\\",1', ',"b"']), "number", "value_1", "value_0", "problem"
    )
    assert actual == [(0, " a\\", "1", None), (1, None, "b", None)]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_fast_path_split_matches_full_parser(spark, monkeypatch, separator):
    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product(f'a"\n{separator}', repeat=length)
    ]
    actual = sorted_rows(typed(spark, texts, separator))
    monkeypatch.setattr(CsvFormat, "_is_simple", lambda _, text: ~text.contains('"'))
    assert actual == sorted_rows(typed(spark, texts, separator))
