"""Tests for the analysis queries on small synthetic datasets, with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from fieldobs.cli import QUERIES
from fieldobs.plans.releases import run_generalisation
from tests.building import NOON, make_ring, write_tables
from tests.comparing import sorted_rows

SPECIES = [
    {"species": name, "accepted_species": name.upper(), "identifier": name}
    for name in "abc"
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def make_identifications(**species_by_recording):
    return [
        {"rec_id": rec_id, "species": name}
        for rec_id, names in species_by_recording.items()
        for name in names
    ]


def box(name, polygon_no, ring_no, west, south, side):
    corners = [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]
    return make_ring(name, polygon_no, ring_no, corners)


def test_survey_effort_counts_recordings_without_detections_and_zero_fills_unvisited_squares(
    run,
):
    recordings = [
        {},
        {},
        {"rec_id": "r2", "user_anon": None, "date": "2023-07-31"},
        {"rec_id": None},
    ]
    assert run(
        "square_survey_effort",
        recordings=[*recordings, {"rec_id": "r3", "date": "2024-08-01"}],
        identifications=[
            *make_identifications(r1="aa", r3="b"),
            {"species": "c", "prediction": 0.949},
        ],
        species_list=SPECIES,
        atlas_squares=[{"ykj_n": n, "ykj_e": 338} for n in (667, 667, 668, None)],
    ) == [(667, 338, 2, 1, 2, 1), (668, 338, 0, 0, 0, 0)]


def test_grid_pyramid_counts_distinct_users_in_coarse_cells(run):
    recordings = [{}, {"rec_id": "r2", "lat": 60.19}]
    identifications = make_identifications(r1="aa", r2="ab")
    assert run(
        "grid_pyramid",
        recordings=recordings,
        identifications=identifications,
        species_list=SPECIES,
    ) == [
        (1, 6674, 3385, 2, 1, 1),
        (1, 6677, 3385, 2, 2, 1),
        (10, 667, 338, 4, 2, 1),
        (50, 133, 67, 4, 2, 1),
        (100, 66, 33, 4, 2, 1),
    ]


def test_hexagon_inside_hole_does_not_intersect_region(run):
    boundaries = box("Finland", 0, 0, 0, 0, 0.9) + box(
        "Finland", 0, 1, 0.28, 0.24, 0.24
    )
    vertices = run("hex_grid_cells", boundaries=boundaries)
    assert len(vertices) == 7 * 6 * 6
    vertices_by_key = {row[:3]: row[3:] for row in vertices}
    height = 0.1 * math.sqrt(3)
    assert vertices_by_key[1, 0, 1] == pytest.approx(
        (0.15, height, 0.2, 1.5 * height, True)
    )
    assert vertices_by_key[2, 2, 3] == pytest.approx(
        (0.4, 2 * height, 0.3, 2 * height, False)
    )
    assert not vertices_by_key[6, 0, 0][-1] and vertices_by_key[5, 0, 0][-1]


REGIONS = [
    *box("land", 0, 0, 20, 60, 8),
    *box("land", 0, 1, 22, 62, 4),
    *box("land", 1, 0, 23, 63, 1)[::-1],
    *box("overlap", 0, 0, 27, 67, 6),
    *make_ring("line", 0, 0, [(1, 2), (3, 4)]),
]


def test_region_area_subtracts_holes_from_outer_rings(run):
    assert run("region_bounds", boundaries=REGIONS) == [
        ("land", 2, 1, 12, 20, 60, 28, 68, 49),
        ("line", 1, 0, 2, 1, 2, 3, 4, 0),
        ("overlap", 1, 0, 4, 27, 67, 33, 73, 36),
    ]


def test_region_assignment_includes_islands_and_excludes_holes(run):
    points = {
        "island": (23.5, 63.5),
        "lake": (25, 65),
        "both": (27.5, 67.5),
        "north": (30, 72),
        "lost": (math.nan, 65),
    }
    assert run(
        "observations_by_region",
        boundaries=REGIONS,
        recordings=[
            {"rec_id": name, "lon": lon, "lat": lat}
            for name, (lon, lat) in points.items()
        ],
        identifications=make_identifications(
            island="a", lake="x", both="ab", north="a", lost="a"
        ),
        species_list=SPECIES,
    ) == [
        (None, True, 1, 0, 1),
        ("land", True, 3, 2, 1),
        ("overlap", False, 1, 1, 1),
        ("overlap", True, 2, 2, 1),
    ]


def test_threshold_sweep_uses_inclusive_thresholds(run):
    rows = [
        (0.7, " WRONG ", "r1"),
        (0.9, "correct", "r1"),
        (0.95, "unsure", None),
        (1.5, "wrong", "r2"),
    ]
    rows = [
        dict(zip(("prediction", "feedback", "rec_id"), row))
        for row in [*rows, (math.nan, "wrong", "r2")]
    ]
    assert [
        row[1:]
        for row in run("threshold_sweep", identifications=[*rows, {"species": None}])
    ] == [
        (50, 3, 1, 2, 0.5),
        (70, 3, 1, 2, 0.5),
        (80, 2, 1, 1, 1),
        (90, 2, 1, 1, 1),
        (95, 1, 0, 0, None),
        (99, 0, 0, 0, None),
    ]


def test_model_comparison_counts_ties_as_half_and_keeps_null_version(run):
    rows = [
        (0.95, 0.6, "correct"),
        (0.7, math.nan, "correct"),
        (0.7, None, "wrong"),
        (0.6, 0.7, "wrong"),
    ]
    rows = [
        dict(zip(("prediction", "orig_prediction", "feedback"), row)) for row in rows
    ]
    unversioned = {"model_version": None, "prediction": 0.9, "feedback": "correct"}
    assert run("model_version_comparison", identifications=[*rows, unversioned]) == [
        (None, 1, 0, 0, 0, 1, None),
        ("m1", 4, 0.25, 1, 1, 4, 3.5 / 4),
    ]


def test_safe_threshold_requires_enough_correct_feedback(run):
    rows = [{"species": "a", "prediction": 0.839, "feedback": "correct"}] * 25
    rows += [
        {"species": "a", "prediction": 0.5, "feedback": "wrong"},
        *[{"species": "b", "feedback": "correct"}] * 24,
    ]
    assert run("species_safe_thresholds", identifications=rows) == [
        ("a", 83, 25, 1, pytest.approx(25 / (25 + 1.645**2))),
        ("b", None, None, None, None),
    ]


def test_peak_hour_breaks_ties_by_earliest_hour(run):
    times = {
        "r1": "04:00:00",
        "r2": "04:59:59",
        "r3": "06:00:00",
        "r4": "23:00:00",
        "r5": "24:00:00",
    }
    recordings = [
        {"rec_id": rec_id, "time": time, "date": None} for rec_id, time in times.items()
    ]
    identifications = make_identifications(r1="aa", r3="a", r4="a", r5="b")
    hours = run(
        "hourly_species_profile",
        recordings=recordings * 2,
        identifications=identifications,
        species_list=SPECIES,
    )
    assert len(hours) == 24 and hours[0] == ("A", 0, 0, 0, None, False)
    assert [row[1:] for row in hours if row[2]] == [
        (4, 2, 1, 0.5, False),
        (6, 1, 1, 1, True),
        (23, 1, 1, 1, False),
    ]


def test_cooccurrence_deduplicates_species_within_recording(run):
    identifications = [
        *make_identifications(r1="aab", r2="ba", r3="ac", r4="c", r5="x"),
        {"rec_id": None, "species": "b"},
    ]
    assert run(
        "species_cooccurrence", identifications=identifications, species_list=SPECIES
    ) == [
        ("A", "B", 2, 3, 2, pytest.approx(4 / 3)),
        ("A", "C", 1, 3, 2, pytest.approx(2 / 3)),
    ]


def test_point_count_diversity_normalises_site_names(run):
    sites = {"r1": " Äijänsuo", "r2": "äijänsuo ", "r3": "Quiet", "r4": "  "}
    recordings = [
        {"rec_id": rec_id, "rec_type": "point", "point_count_loc": site}
        for rec_id, site in sites.items()
    ]
    identifications = make_identifications(r1="bb", r2="a", r4="c")
    assert run(
        "point_count_diversity",
        recordings=recordings,
        identifications=identifications,
        species_list=SPECIES,
    ) == [
        ("quiet", 2024, 1, 0, None, None),
        ("äijänsuo", 2024, 2, 2, pytest.approx(math.log(2)), "A"),
    ]


def test_latest_identifications_orders_by_received_at_then_line_and_preserves_nulls(
    run,
):
    later = NOON + timedelta(seconds=1)
    rows = [
        {"received_at": later, "feedback": "wrong"},
        {"received_at": later, "prediction": None},
        {"prediction": 0.5, "feedback": "correct"},
        {"result_id": None},
    ]
    expected = [("i1", 2, "r1", "Avis una", None, None, "m1", 0.5, 3)]
    assert run("latest_identifications", identifications=rows) == expected


def test_cleaning_funnel_drops_row_at_first_failed_check(run):
    recordings = [
        {},
        {},
        {"rec_id": "r2", "user_anon": None, "lat": None},
        {"rec_id": "r3", "lat": math.nan},
    ]
    identifications = [
        {"prediction": math.nan, "rec_id": None},
        {"rec_id": None},
        {"rec_id": "r2"},
        {"rec_id": "r3"},
    ]
    identifications += [{"species": "x", "prediction": 0.7}, {"prediction": 0.9}, {}]
    steps = run(
        "cleaning_funnel",
        recordings=recordings,
        identifications=identifications,
        species_list=[{}],
    )
    assert [row[2:] for row in steps] == [
        (1, 10),
        (1, 9),
        (1, 8),
        (2, 7),
        (1, 5),
        (2, 4),
        (0, 2),
        (2, 2),
    ]


def test_slug_collisions_consider_only_detected_species(run):
    accepted_names = {
        "a": "Pöllö sp.",
        "b": "Pöllö sp.",
        "c": "Pällä sp.",
        "d": "A b",
        "unheard": "A-b",
    }
    species_list = [
        {"species": name, "accepted_species": accepted}
        for name, accepted in accepted_names.items()
    ]
    assert run(
        "species_slug_catalog",
        identifications=make_identifications(r1="aabcd"),
        species_list=species_list * 2,
    ) == [
        ("A b", "A_b", 1, False),
        ("Pällä sp.", "P_ll__sp_", 1, True),
        ("Pöllö sp.", "P_ll__sp_", 2, True),
    ]


def test_unlisted_names_include_listed_names_without_accepted_species(run):
    assert run(
        "unlisted_species_names",
        identifications=[
            *make_identifications(r1=["a", "A", "old", "old", "", None]),
            {"species": "old", "rec_id": None},
        ],
        species_list=[*SPECIES, {"species": "old", "accepted_species": None}],
        taxonomy=[
            (1, "new", "older", "T.1"),
            (2, "other", "old", "T.2"),
            (3, "new", None, "T.3"),
        ],
    ) == [("A", 1, 1, None, None), ("old", 3, 1, "new", "T.3")]


def test_isolated_position_outlier_is_repaired_from_nearest_adjacent_fix(run):
    track = [
        ("05:00:00", 65.0, 25.0),
        ("05:10:00", 25.0, 60.0),
        ("05:20:00", 60.01, 25.0),
        ("05:30:00", 69.0, 25.0),
    ]
    track += [
        ("05:40:00", 60.02, 25.0),
        ("05:41:00", 60.03, 25.0),
        ("06:11:01", 66.0, 25.0),
        track[3],
    ]
    actual = run(
        "repaired_positions",
        recordings=[dict(zip(("time", "lat", "lon"), fix)) for fix in track],
    )
    assert [(row[0], *row[-3:]) for row in actual] == [
        (1, "wrong_fix", 60, 25),
        (2, "swapped", 60, 25),
        (4, "wrong_fix", 60.01, 25),
        (8, "wrong_fix", 60.01, 25),
    ]


def test_trend_index_uses_share_of_recordings_not_count(run):
    years = {"r0": 2022, "r1": 2023, "r2": 2024, "r3": 2024, "r4": 2024, "r5": 2024}
    recordings = [
        {"rec_id": rec_id, "date": f"{year}-05-01"} for rec_id, year in years.items()
    ]
    assert run(
        "species_trend_index",
        recordings=[*recordings, {"rec_id": "elsewhere", "lat": 65.0}],
        identifications=make_identifications(r1="a", r2="aa", r3="a"),
        species_list=SPECIES,
    ) == [
        ("a", 2022, 1, 1, 0, 0),
        ("a", 2023, 1, 1, 1, 1),
        ("a", 2024, 1, 4, 2, pytest.approx(0.5)),
    ]


def test_delivery_lag_starts_at_first_recording_arrival_and_has_inclusive_limit(run):
    lags = [timedelta(hours=1), timedelta(hours=1, microseconds=1), timedelta(hours=-7)]
    identifications = [
        *({"received_at": NOON + lag} for lag in lags),
        {"rec_id": None},
        {"prediction": 0.5},
    ]
    recordings = [{}, {"received_at": NOON + timedelta(days=9)}]
    lag_profile = run(
        "delivery_lag_profile", recordings=recordings, identifications=identifications
    )
    assert lag_profile[:3] == [
        (1, 4, 1, 1, 1, 1),
        (6, 4, 2, 1, 0, 1),
        (24, 4, 3, 0, 0, 1),
    ]


def latitude_km_north(distance_km):
    """Return the latitude `distance_km` north of the default position, which is in 1 km cell 6674:3385."""
    return 60.1699 + distance_km / 111.4


def test_frequent_pairs_require_at_least_one_thousandth_of_clean_observations(run):
    observations = (
        [{}] * 1997
        + [{"user_anon": "just enough"}] * 2
        + [{"accepted_species": "too rare"}]
    )
    excluded_rows = [
        {"user_anon": "unsure", "prediction": 0.9},
        {"user_anon": None},
    ] * 50
    assert run(
        "approx_frequent_user_species", observations=observations + excluded_rows
    ) == [
        ("just enough", "Avis una", 2, 2000),
        ("u1", "Avis una", 1997, 2000),
    ]


def test_cell_below_recording_threshold_separates_hotspots(run):
    recordings = [
        {
            "rec_id": f"{max(distance, 1)}-{i}",
            "lat": latitude_km_north(distance),
            "user_anon": [None, "a", "b"][i % 3],
        }
        for distance, count in enumerate([5, 6, 4, 5])
        for i in range(count)
    ]
    assert run("recording_hotspots", recordings=recordings * 2) == [
        (6674, 3385, 2, 6, 2),
        (6677, 3385, 1, 5, 2),
    ]


def test_range_patches_connect_diagonally_but_not_across_species(run):
    squares = [
        ("a", 1, 5),
        ("a", 2, 4),
        ("a", 2, 4),
        ("a", 3, 5),
        ("b", 4, 5),
        ("a", 5, 5),
    ]
    rows = [{"identifier": name, "n": n, "e": e} for name, n, e in squares]
    assert run(
        "species_range_patches",
        gridded_observations=[*rows, rows[4] | {"identifier": "a", "month": 8}],
    ) == [
        ("a", 1, 5, 1, 5, 3),
        ("a", 2, 4, 1, 5, 3),
        ("a", 3, 5, 1, 5, 3),
        ("a", 5, 5, 5, 5, 1),
        ("b", 4, 5, 4, 5, 1),
    ]


def test_validate_identifications_reports_each_rule_violation(run):
    overrides = [
        {"song_start": 90.0, "prediction": 1.0},
        {"result_id": ""},
        {"result_id": "0"},
        {"rec_id": "unknown", "song_start": 1e9},
        {"species": "A"},
        {"prediction": math.nan, "song_start": 90.5},
    ]
    assert run(
        "validate_identifications",
        identifications=[
            {"result_id": str(i), "species": "a"} | override
            for i, override in enumerate(overrides)
        ],
        recordings=[{}, {"len": 90.0}, {"len": math.nan}],
        species_list=SPECIES * 2,
    ) == [
        (2, "missing_result_id", ""),
        (3, "repeated_result_id", "0"),
        (4, "no_recording", "3"),
        (5, "unlisted_species", "4"),
        (6, "bad_prediction", "5"),
        (6, "bad_song_start", "5"),
    ]


def test_coarse_public_cell_counts_users_only_from_rows_not_published_in_finer_cells(
    spark, tmp_path
):
    users_by_distance = {0: "abca", 1: "aa", 2: "b", 3: "d", 10: "ab", 300: "e"}
    rows = [
        {"lat": latitude_km_north(km), "user_anon": user}
        for km, users in users_by_distance.items()
        for user in users
    ]
    write_tables(
        tmp_path, observations=[*rows, {"date": "2024-02-30"}, {"date": "2023-05-01"}]
    )
    paths = {
        "observations": f"{tmp_path}/observations.parquet",
        "output": f"{tmp_path}/public",
    }
    cells_df = run_generalisation(spark, **paths, withheld=f"{tmp_path}/withheld")
    assert sorted_rows(cells_df.drop("accepted_species")) == [
        (2023, None, None, None, 1, 1),
        (2024, None, None, None, 3, 3),
        (2024, 1, 6674, 3385, 4, 3),
        (2024, 10, 667, 338, 4, 3),
    ]
    run_generalisation(
        spark,
        **paths,
        withheld=f"{tmp_path}/withheld",
        fewest_users=4,
        cell_km=[100, 1],
    )
    assert sorted_rows(spark.read.parquet(paths["output"])) == [
        ("Avis una", 2024, 100, 66, 33, 10, 4)
    ]
    with pytest.raises(ValueError, match="kept apart"):
        run_generalisation(spark, **paths, withheld=f"{tmp_path}/public/withheld")
