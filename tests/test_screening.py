"""Test that rows unaffected by a join or aggregation skip the shuffle without changing the result."""

import pytest

from fieldobs.operators import screening
from fieldobs.operators.quality import check_identifications
from tests.building import make_dataframe, settings
from tests.comparing import sorted_rows
from tests.measuring import NO_BROADCASTS, shuffled_rows


@pytest.mark.parametrize("most_words", [1, 1000], ids=["full", "roomy"])
def test_prefilter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(screening, "_MOST_WORDS", most_words)
    df = spark.range(2000).selectExpr("id", "nullif(string(id % 1900), '500') AS key")
    duplicates_df = df.filter("id % 1900 < 100")
    for candidates_df, remaining_df in (
        screening.split_by_key_membership(df, duplicates_df, "key"),
        screening.split_possible_duplicates(df, "key"),
    ):
        assert set(sorted_rows(duplicates_df)) <= set(sorted_rows(candidates_df))
        assert sorted_rows(candidates_df.union(remaining_df)) == sorted_rows(df)


def test_validation_shuffles_only_potentially_invalid_identifications(spark):
    valid_rows = [{"result_id": f"i{i}", "rec_id": f"r{i}"} for i in range(500)]
    invalid_rows = [
        {},
        {"result_id": "a", "rec_id": "lost"},
        {"result_id": "b", "song_start": 61.0},
    ]
    tables = {
        "identifications": valid_rows + invalid_rows,
        "recordings": valid_rows,
        "species_list": [{}],
    }
    with settings(spark, NO_BROADCASTS):
        checked_df = check_identifications(
            *(make_dataframe(spark, name, rows) for name, rows in tables.items())
        )
        assert 0 < shuffled_rows(checked_df) < 50
    violations = sorted_rows(checked_df.selectExpr("line_no", "explode(rules)"))
    assert violations == [
        (501, "repeated_result_id"),
        (502, "no_recording"),
        (503, "bad_song_start"),
    ]
