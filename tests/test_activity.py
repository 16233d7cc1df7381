"""Edge-case tests for the time-based analyses, with hand-computed expected results."""

from datetime import date

import pytest

from fieldobs.operators.activity import compute_arrival_dates, compute_weekly_rates
from fieldobs.operators.movements import sessionize_detections, find_implausible_jumps
from fieldobs.operators.ranges import (
    estimate_list_completeness,
    compute_yearly_turnover,
)
from tests.building import make_dataframe
from tests.comparing import sorted_rows


def test_session_allows_gap_of_exactly_30_minutes_and_counts_distinct_recordings(spark):
    starts = [
        ("r1", "05:00:00"),
        ("r2", "05:30:00"),
        ("r1", "06:00:00"),
        ("r1", "06:00:00"),
        ("r1", "06:30:01"),
    ]
    sessions_df = sessionize_detections(
        make_dataframe(
            spark,
            "observations",
            [{"rec_id": rec_id, "time": time} for rec_id, time in starts],
        )
    )
    assert [
        row[1:]
        for row in sorted_rows(sessions_df, "first_at", "observations", "recordings")
    ] == [(4, 2), (1, 1)]


def test_jump_threshold_is_about_20_minutes_per_degree_of_latitude(spark):
    fixes = [
        (60.0, "05:00:00"),
        (61.0, "05:20:15"),
        (62.0, "05:40:29"),
        (62.05, "05:40:29"),
    ]
    jumps_df = find_implausible_jumps(
        make_dataframe(
            spark, "recordings", [{"lat": lat, "time": time} for lat, time in fixes]
        )
    )
    assert sorted_rows(
        jumps_df, "line_no", "previous_line_no", "seconds", "distance_km"
    ) == [(3, 2, 1214, pytest.approx(111.195))]


def test_arrival_date_ignores_one_early_outlier_in_21_user_days(spark):
    rows = [{"date": "2024-02-01"}] * 50 + [
        {"date": "2024-05-01", "user_anon": f"u{i}"} for i in range(20)
    ]
    actual = sorted_rows(
        compute_arrival_dates(make_dataframe(spark, "observations", rows)),
        "user_days",
        "first_date",
        "arrival_date",
    )
    assert actual == [(21, date(2024, 2, 1), date(2024, 5, 1))]


def test_smoothing_window_spans_calendar_weeks_not_adjacent_rows(spark):
    days = {
        "sunday": "2024-05-05",
        "monday": "2024-05-06",
        "silent": "2024-05-12",
        "later": "2024-05-20",
    }
    recordings_df = make_dataframe(
        spark,
        "recordings",
        [{"rec_id": rec_id, "date": day} for rec_id, day in days.items()],
    )
    species_df = spark.createDataFrame(
        [("sunday", ["Avis una"]), ("monday", ["Avis una"])],
        "rec_id string, held array<string>",
    )
    assert sorted_rows(
        compute_weekly_rates(recordings_df, species_df),
        "week_start",
        "rate",
        "smoothed_rate",
    ) == [
        (date(2024, 4, 29), 1, 2 / 3),
        (date(2024, 5, 6), 1 / 2, 2 / 3),
        (date(2024, 5, 20), 0, 0),
    ]


def test_turnover_compares_only_squares_covered_in_both_years(spark):
    rows = [
        (1, 2023, "A"),
        (1, 2024, "B"),
        (2, 2023, "A"),
        (2, 2024, "A"),
        (3, 2023, "A"),
        (3, 2025, "B"),
    ]
    df = make_dataframe(
        spark,
        "gridded_observations",
        [dict(zip(("n", "year", "identifier"), row)) for row in rows],
    )
    assert sorted_rows(compute_yearly_turnover(df)) == [
        ("A", 2024, 1, 0, 1),
        ("B", 2024, 0, 1, 0),
    ]


def test_singleton_species_increase_estimated_richness(spark):
    species_by_date = {"2024-05-01": "ABC", "2024-05-02": "AD"}
    rows = [
        {"date": day, "identifier": name}
        for day, names in species_by_date.items()
        for name in names
    ]
    assert sorted_rows(
        estimate_list_completeness(make_dataframe(spark, "gridded_observations", rows))
    ) == [(667, 338, 2, 4, 3, 1, 4.75, 4 / 4.75)]
