"""Run every query on realistic, edge-case and empty inputs, comparing with reference SQL where available."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from fieldobs.cli import QUERIES
from fieldobs.operators import joins
from tests.building import settings
from tests.comparing import assert_same_rows, run_sql

DATA_FIXTURES = ("sample_data", "awkward_data", "empty_data")

# Sampling, approximation, model and geometry queries. Other test modules check properties of their output.
QUERIES_WITHOUT_SQL = {
    "approx_confidence_quantiles",
    "approx_distinct_users",
    "atlas_presence_model",
    "confidence_calibration",
    "database_upload",
    "extract_random_sample",
    "feedback_classifier",
    "hex_clipped_shapes",
    "occupancy_estimates",
    "similar_squares",
    "species_range_size",
    "square_community_clusters",
    "stratified_review_sample",
    "unusual_observation_scores",
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield query result futures for the selected tests. These small queries mostly wait, so they run concurrently."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], str(request.getfixturevalue(case["data"]))
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def get_reference_sql(query_name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(data))
    assert expected.num_rows or data == "empty_data"
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("data", DATA_FIXTURES[1:])
def test_query_without_sql_handles_edge_case_and_empty_inputs(results, name, data):
    row_count = results[name, data].result().num_rows
    if data == "empty_data":
        assert row_count == (1 if name == "approx_distinct_users" else 0)
    else:
        assert row_count > 1


@pytest.mark.parametrize(
    "name", ["validate_identifications", "cleaning_funnel", "upsert_recordings"]
)
def test_query_matches_reference_sql_with_hot_keys_and_no_broadcast(
    spark, awkward_data, monkeypatch, name
):
    for constant, value in {
        "_HOT_KEY_ROWS": 2,
        "_SAMPLED_SHARE": 0.3,
        "_BROADCAST_FILE_BYTES": 0,
    }.items():
        monkeypatch.setattr(joins, constant, value)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            QUERIES[name](spark, awkward_data),
            run_sql(get_reference_sql(name), awkward_data),
        )


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0, 2.0, 2.0]},
        {"a": [1.0, 2.001]},
        {"a": [1.0, None]},
        {"b": [1.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [2.0, 1.0]}), pa.table(other))
