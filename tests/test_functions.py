"""Tests that compare column functions with hand-computed values and Python built-ins."""

import math
from datetime import date
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Column, SparkSession

from fieldobs.functions import dates, predicates, text
from fieldobs.functions.geodesy import great_circle_km
from fieldobs.functions.numbers import round_hundredths
from fieldobs.functions.strict_json import parse_strict_json
from fieldobs.rules import NATIONAL_BOX


def evaluate(spark: SparkSession, column: Column, **values: list) -> list:
    return (
        spark.createDataFrame(pa.table(values))
        .select(column.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_maps(spark: SparkSession, column: Column, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column, x=list(expected)))) == expected


def test_round_hundredths_matches_python_round(spark):
    rng = Random(1)
    numbers = [thousandths / 1000 for thousandths in range(-20_000, 20_000)]
    numbers += [
        math.nextafter(number, direction)
        for number in numbers[5::10]
        for direction in (-99, 99)
    ]
    numbers += [
        rng.uniform(0, 10**power) for power in range(20) for _ in range(200)
    ] + [1e308, math.inf]
    assert evaluate(spark, round_hundredths("x"), x=numbers) == [
        round(number, 2) for number in numbers
    ]


def test_confidence_predicates_differ_only_at_threshold_and_reject_nan(spark):
    values = [0.89, 0.9, 0.91, math.nan, None]
    assert evaluate(spark, predicates.confidence_at_least(0.9), prediction=values) == [
        False,
        True,
        True,
        False,
        None,
    ]
    assert evaluate(spark, predicates.confidence_above(0.9), prediction=values) == [
        False,
        False,
        True,
        False,
        None,
    ]


def test_bounding_box_is_inclusive(spark):
    box = NATIONAL_BOX
    lat = [
        box.lat_min,
        box.lat_max,
        box.lat_min - 1e-6,
        box.lat_max + 1e-6,
        65.0,
        65.0,
        math.nan,
    ]
    lon = [
        box.lon_min,
        box.lon_max,
        25.0,
        25.0,
        box.lon_min - 1e-6,
        box.lon_max + 1e-6,
        25.0,
    ]
    assert (
        evaluate(spark, predicates.in_box(), lat=lat, lon=lon)
        == [True, True] + [False] * 5
    )


@pytest.mark.parametrize("index", range(3))
def test_extract_date_part_skips_calendar_validation(spark, index):
    expected = {
        "2024-05-07": (2024, 5, 7),
        "2024-13-45": (2024, 13, 45),
        "2024-6-7-8": (2024, 6, 7),
        "2024-05": (2024, 5, None),
        "2024-05-07\n": (2024, 5, None),
        "1234567890-+5- 7": (None, None, None),
        "--7": (None, None, 7),
        "17.05.2024": (None, None, None),
    }
    assert_maps(
        spark,
        dates.extract_date_part(index, "x"),
        {value: parts[index] for value, parts in expected.items()},
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-6-7",
            "2024-05",
            "2024-05-07\n",
            "2024-05-07T04:10",
            "0000-01-01",
            "",
        ]
    )
    assert_maps(
        spark, dates.parse_date("x"), {"2024-02-29": date(2024, 2, 29), **invalid}
    )


def test_start_time_is_parsed_as_utc(spark):
    days = ["1970-01-02", "1969-12-31", "2100-01-01", "1970-01-01"]
    times = [
        "00:01:01",
        "23:59:59",
        "00:00:00",
        "24:00:00",
    ]
    assert evaluate(spark, dates.start_epoch_seconds(), date=days, time=times) == [
        86_461,
        -1,
        4_102_444_800,
        None,
    ]


def test_slug_has_one_character_per_code_point(spark):
    assert_maps(
        spark,
        text.slug("x"),
        {"Pöllö sp.": "P_ll__sp_", "a\N{BIRD}1": "a_1", "../x": "___x"},
    )


def test_slugs_map_to_distinct_valid_folder_names(spark):
    folders = evaluate(
        spark, text.slug_to_folder_name("x"), x=["Avis_una", "", "a" * 300, "a" * 301]
    )
    assert folders[0] == "Avis_una"
    assert len(set(folders)) == 4 and all(0 < len(folder) < 100 for folder in folders)


def test_split_csv_line_enforces_strict_quoting(spark):
    expected = {
        'a,"b,""c""",': ["a", '"b,""c"""', ""],
        "\\, x ": ["\\", " x "],
        '"open': None,
        'a"b': None,
        '"a" ,b': None,
    }
    assert_maps(spark, text.split_csv_line("x"), expected)


def test_feedback_label_ignores_only_case_and_surrounding_spaces(spark):
    assert_maps(
        spark,
        text.feedback_label("x"),
        {" Correct ": 1, "WRONG": 0, "wrong\t": None, "incorrect": None},
    )


def test_strict_json_requires_single_complete_value(spark):
    invalid = dict.fromkeys(
        [
            '{"a": 1',
            '{"a": 1} x',
            '{"a": 1}, {"a": 2}',
            '[{"a": 1}]',
            "{'a': 1}",
            '{"a": NaN}',
            "",
        ]
    )
    assert_maps(
        spark,
        parse_strict_json("x", "struct<a: double>"),
        {' {"b": [], "a": 1}\n': {"a": 1.0}, **invalid},
    )


def test_great_circle_distances(spark):
    column = great_circle_km("0", "0", "lat", "lon")
    quarter_circle_km = math.pi * 6371 / 2
    assert evaluate(
        spark, column, lat=[0.0, 90.0, 0.0, 45.0], lon=[0.0, 0.0, 180.0, 90.0]
    ) == pytest.approx([0, quarter_circle_km, 2 * quarter_circle_km, quarter_circle_km])
    assert evaluate(spark, column, lat=[None, 1.0], lon=[0.0, None]) == [None, None]
