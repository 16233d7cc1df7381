"""Tests for the atlas queries on a small synthetic dataset, with hand-computed expected results."""

import json
import math
from datetime import date

import pytest

from fieldobs.plans import atlas, ranges
from fieldobs.plans.dataset import ATLAS_INPUTS, Dataset
from tests.building import write_tables
from tests.comparing import assert_same_rows, sorted_rows


def square(n, area, category, *entries):
    data = [
        None,
        *(
            {"speciesId": name, "atlasClass": code and f"MY.atlasClassEnum{code}"}
            for name, code in entries
        ),
    ]
    body = {
        "name": "x",
        "activityCategory": {"value": category},
        "birdAssociationArea": {"value": area},
        "data": data,
    }
    return f"{n}_338.json", json.dumps(body)


def values(n, **by_name):
    return f"{n}_338.json", json.dumps(
        {name: {"predictions": [{"value": value}]} for name, value in by_name.items()}
    )


def heard(n, identifier, rec_id="r1", **overrides):
    return {
        "n": n,
        "identifier": identifier,
        "species": identifier,
        "rec_id": rec_id,
        **overrides,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the atlas test tables. Square 2 is duplicated, 3 is unlisted, and 4, 5 and 0 have no usable document."""
    names = {
        "header": "header",
        "owl": "o",
        "tit": "t",
        "jay": "j",
        "twin": "j",
        "wren": "w",
    }
    return write_tables(
        tmp_path_factory.mktemp("atlas"),
        atlas_squares=[{"ykj_n": n, "ykj_e": 338} for n in (2, 1, 2, 4, 5, 4, None, 0)],
        square_documents=[
            square(
                1,
                "north",
                "good",
                ("owl", "A"),
                ("owl", "C"),
                ("owl", None),
                ("jay", "D"),
            ),
            square(2, "north", "poor", ("tit", "B"), ("wren", "b")),
            square(3, "south", "poor", ("owl", "A")),
            square(0, "south", "poor"),
            ("5_338.json", '{"name": "x"}'),
        ],
        prediction_documents=[
            values(1, o=2, t=1),
            values(2, o=1, t=3, j=1.5, w=0.999),
            ("3_338.json", "[]"),
        ],
        finnish_name_lines=[
            {"line": f"Avis\t{identifier}\t{name}"}
            for identifier, name in names.items()
        ],
        species_list=[
            {"species": "owl", "breedingtime": time}
            for time in ("late", "early", "early")
        ],
        gridded_observations=[
            heard(1, "owl"),
            heard(1, "tit"),
            heard(2, "owl", "b", song_start=9.0),
            heard(2, "owl", "b", song_start=4.0, isheard=True),
            heard(2, "owl", "b", song_start=1.0, prediction=0.96),
            heard(
                2,
                "owl",
                "a",
                song_start=math.nan,
                user_anon=None,
                date="2024-06-09",
                lat=60.1716,
            ),
            heard(
                2,
                "owl",
                "c",
                prediction=0.97,
                user_anon="u2",
                date="2024-06-17",
                lat=60.1733,
            ),
            heard(2, "owl", "d", prediction=0.95, date="2024-06-31"),
            heard(2, "owl", "too weak", prediction=0.949),
            heard(2, "owl", "in April", month=4),
            heard(2, "tit"),
            heard(2, "wren"),
            heard(2, None),
            heard(4, "owl"),
        ],
    )


def test_square_funnel_reports_counts_per_square_list_line(spark, folder):
    assert sorted_rows(atlas.atlas_square_funnel(spark, folder)) == [
        (1, 2, 338, 9, 7, 7),
        (2, 1, 338, 2, 1, 1),
        (3, 2, 338, 9, 7, 7),
    ]


def test_worklist_deduplicates_squares_keeping_first_line(spark, folder):
    assert sorted_rows(atlas.atlas_fetch_worklist(spark, folder)) == [
        (0, 338, 8, "0_338.json", "0:338", "unusable"),
        (4, 338, 4, "4_338.json", "4:338", "missing"),
        (5, 338, 5, "5_338.json", "5:338", "unusable"),
    ]


def test_unusable_documents_include_rejection_reason(spark, folder):
    assert sorted_rows(atlas.unusable_atlas_documents(spark, folder)) == [
        ("prediction", "3_338.json", "malformed"),
        ("square", "0_338.json", "file_name"),
        ("square", "5_338.json", "incomplete"),
    ]


def test_species_can_be_both_recorded_and_excluded(spark, folder):
    assert sorted_rows(atlas.square_species_records(spark, folder)) == [
        (1, 338, "jay", 1, True, "D", False),
        (1, 338, "owl", 3, True, "C", True),
        (2, 338, "tit", 1, True, "B", False),
        (2, 338, "wren", 1, False, None, True),
        (3, 338, "owl", 1, True, "A", False),
    ]


def test_agreement_counts_only_squares_covered_by_both_sources(spark, folder):
    assert sorted_rows(atlas.atlas_agreement(spark, folder)) == [
        ("jay", 0, 0, 1, 0),
        ("owl", 1, 1, 0, 0.5),
        ("tit", 1, 1, 0, 0.5),
        ("wren", 0, 1, 0, 0),
    ]


def test_rollup_doubles_row_count_but_not_record_count_for_duplicate_square(
    spark, folder
):
    assert sorted_rows(atlas.atlas_area_rollup(spark, folder)) == [
        ("area", "north", None, 13, 2, 2, 2),
        ("category", "north", "good", 1, 1, 1, 1),
        ("category", "north", "poor", 12, 1, 1, 1),
        ("total", None, None, 13, 2, 2, 2),
    ]


def test_shortlist_breaks_ties_by_rec_id_and_selects_best_song_per_recording(
    spark, folder
):
    assert sorted_rows(atlas.atlas_review_shortlist(spark, folder)) == [
        (1, 338, "tit", 1, "t", "r1", 0.99, 3, 1),
        (2, 338, "owl", 1, "o", "a", 0.99, None, 4),
        (2, 338, "owl", 2, "o", "b", 0.99, 4, 4),
        (2, 338, "owl", 3, "o", "c", 0.97, 3, 4),
    ]


def test_missing_species_with_same_name_get_distinct_ranks(spark, folder):
    expected = [(2, 338, "jay", "j", 1.5, 1), (2, 338, "twin", "j", 1.5, 2)]
    assert sorted_rows(atlas.atlas_expected_missing(spark, folder)) == expected


def test_nearest_record_prefers_southernmost_on_ties_and_is_null_without_match(
    spark, folder
):
    assert sorted_rows(atlas.nearest_atlas_record(spark, folder)) == [
        (1, 338, "tit", 1, 2, 338, 10),
        (2, 338, "owl", 6, 1, 338, 10),
        (2, 338, "wren", 1, None, None, None),
    ]


def test_evidence_excludes_invalid_dates_and_null_users(spark, folder):
    assert sorted_rows(
        ranges.square_species_evidence(spark, folder).filter(
            "identifier = 'owl' AND n > 1"
        )
    ) == [
        (
            2,
            338,
            "owl",
            2024,
            5,
            3,
            2,
            3,
            date(2024, 6, 1),
            date(2024, 6, 17),
            0.99,
            True,
        ),
        (
            4,
            338,
            "owl",
            2024,
            1,
            1,
            1,
            1,
            date(2024, 6, 1),
            date(2024, 6, 1),
            0.99,
            False,
        ),
    ]


def test_territory_uses_earliest_tied_span_without_transitive_chaining(spark, folder):
    expected = [(2, 338, "owl", 2024, None, 8, date(2024, 6, 1))]
    assert sorted_rows(atlas.atlas_territory_evidence(spark, folder)) == expected


def test_early_breeder_counts_in_april_without_join_fanout_from_duplicate_entry(
    spark, folder
):
    counts_df = (
        atlas.breeding_time_candidates(spark, folder)
        .groupBy("breedingtime", "month")
        .count()
    )
    assert sorted_rows(counts_df) == [(None, 6, 1), ("early", 4, 2), ("early", 6, 12)]


def test_seasonal_comparison_matches_standard_comparison_when_seasons_are_identical(
    spark, folder, tmp_path
):
    paths = Dataset(spark, folder).paths(
        "gridded_observations", "species_list", *ATLAS_INPUTS
    )
    identical_seasons = {"early_months": (5, 6, 7), "late_months": (5, 6, 7)}
    seasonal_df = atlas.run_seasonal_comparison(
        spark, **paths, output=str(tmp_path / "out"), **identical_seasons
    )
    assert_same_rows(
        seasonal_df.drop("species", "breedingtime"),
        atlas.atlas_unrecorded_candidates(spark, folder),
    )


def test_seasonal_comparison_uses_custom_months_and_csv_species_list(
    spark, folder, tmp_path
):
    (tmp_path / "list.csv").write_text(
        "breedingtime;species\nlate;owl\nEarly;owl\nlate;owl\nearly ;tit\n"
    )
    seasonal_df = atlas.run_seasonal_comparison(
        spark,
        **Dataset(spark, folder).paths("gridded_observations", *ATLAS_INPUTS),
        species_list=str(tmp_path / "list.csv"),
        output=str(tmp_path / "out"),
        early_months=[6],
        late_months=[4],
        months=[5],
    )
    assert (
        sorted_rows(seasonal_df, "rec_id", "breedingtime") == [("in April", "late")] * 2
    )


def test_skips_double_encoded_json_entries_and_documents_with_trailing_garbage(
    spark, tmp_path
):
    entry = {"predictions": [{"value": 2.675}]}
    entries = {
        "sound": entry,
        "text": json.dumps(entry),
        "inner text": {"predictions": ['{"value": 2}']},
    }
    bodies = [
        json.dumps(entries),
        json.dumps({"sound": entry}) + '],"closed":true} junk',
    ]
    folder = write_tables(
        tmp_path,
        prediction_documents=[
            (f"{n}_1.json", body) for n, body in enumerate(bodies, 1)
        ],
    )
    assert sorted_rows(atlas.read_prediction_documents(spark, folder)) == [
        (1, 1, "sound", 2.675, 2.67, True)
    ]
