"""Tests for the shuffle cost of publishing a release."""

from fieldobs.operators.uploads import get_latest_results
from fieldobs.plans.releases import ReleaseStore
from fieldobs.sources import versioned
from fieldobs.sources.outputs import arranged_for, replacing
from tests.building import make_dataframe
from tests.comparing import sorted_rows
from tests.measuring import shuffled_rows


def test_results_without_duplicates_skip_shuffle(spark):
    rows = [{"result_id": f"i{i}"} for i in range(500)] + [
        {"prediction": 0.5},
        {"result_id": None},
    ]
    latest_df = get_latest_results(make_dataframe(spark, "identifications", rows))
    assert 0 < shuffled_rows(latest_df) < 50
    expected = {f"i{i}": (i + 1, 0.99, 0.99, 1) for i in range(500)} | {
        "i1": (501, 0.5, 0.99, 2)
    }
    actual = sorted_rows(
        latest_df,
        "result_id",
        "line_no",
        "prediction",
        "first_prediction",
        "deliveries",
    )
    assert actual == sorted(
        (result_id, *values) for result_id, values in expected.items()
    )


def test_first_release_is_written_without_shuffle(spark, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        versioned,
        "replacing",
        lambda df, path: written_dfs.append(df) or replacing(df, path),
    )
    results_df = make_dataframe(
        spark, "observations", [{"result_id": f"i{i}"} for i in range(50)]
    )
    store = ReleaseStore(spark, str(tmp_path))
    store.publish(1, results_df.withColumn("date", results_df["date"].cast("date")))
    assert list(map(shuffled_rows, written_dfs)) == [0]
    assert store.changes(1).count() == 50


def test_overlapping_direct_writes_restore_session_config(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    first, second = (
        arranged_for(spark.range(1), ["id"], direct=True) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) != original_value
    assert spark.conf.get(config_key) == original_value
