"""Tests for skew-handling operators, forcing splits on small inputs and comparing with naive implementations."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from fieldobs.operators import corroboration, joins, ordering
from fieldobs.operators.components import connected_cells, connected_components
from fieldobs.operators.corroboration import flag_corroborated_sightings
from fieldobs.operators.joins import balanced_join, join_lookup, prepare_lookup
from fieldobs.operators.ordering import (
    with_ordered_chunk_id,
    with_previous_row,
    with_running_total,
)
from fieldobs.operators.sessions import merge_spans
from tests.building import MANY_PARTITIONS, make_dataframe, settings
from tests.comparing import assert_same_rows, sorted_rows


@pytest.fixture
def hot_key_rows(spark):
    """Yield a skewed DataFrame where half the rows share one key and half of those share one `moment` value."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 17) END AS key"
    with settings(spark, MANY_PARTITIONS):
        yield spark.range(600).selectExpr(
            "id",
            key_expr,
            "if(id % 4 = 0, 5, pmod(hash(id), 40)) AS moment",
            "id % 7 AS amount",
        )


def test_hot_key_and_tied_rows_are_split_across_chunks(hot_key_rows):
    chunk_sizes_df = (
        with_ordered_chunk_id(hot_key_rows, ["key", "moment", "id"])
        .groupBy("chunk")
        .count()
    )
    assert max(sorted_rows(chunk_sizes_df, "count")) < (100,)


def test_previous_row_matches_lag_across_chunks(hot_key_rows):
    expected_df = hot_key_rows.selectExpr(
        "id", "lag(id) OVER (PARTITION BY key ORDER BY moment, id) AS before"
    )
    result_df = with_previous_row(hot_key_rows, "key", ["moment", "id"], ["amount"])
    assert_same_rows(result_df.selectExpr("id", "previous.id AS before"), expected_df)


def test_running_total_matches_window_sum_across_chunks(hot_key_rows):
    expected_df = hot_key_rows.selectExpr(
        "id", "sum(amount) OVER (PARTITION BY key ORDER BY moment) AS total"
    )
    assert_same_rows(
        with_running_total(hot_key_rows, "key", ["moment"], "amount", "total").select(
            "id", "total"
        ),
        expected_df,
    )


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (10**3, False)])
def test_lookup_is_broadcast_only_below_size_threshold(spark, max_bytes, broadcast):
    lookup_df = prepare_lookup(
        spark.range(100).selectExpr(
            "id", "repeat('x', 100) AS text", "array(id) AS nested"
        ),
        max_bytes,
    )
    plan = (
        spark.range(10**9)
        .join(lookup_df, "id", "left")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert ("strategy=broadcast" in plan) == broadcast


@pytest.mark.parametrize(
    ("join", "how"),
    [(balanced_join, "left"), (balanced_join, "inner"), (join_lookup, "left")],
)
def test_join_distributes_hot_keys_on_either_side_without_losing_rows(spark, join, how):
    left_df = spark.range(90_000).selectExpr(
        "id AS line_no",
        "CASE id % 3 WHEN 0 THEN 'hot left' WHEN 1 THEN if(id = 1, 'hot right', string(id)) END AS key",
    )
    right_df = spark.range(60_000).selectExpr(
        "id AS other_line_no",
        "CASE WHEN id < 2 THEN 'hot left' WHEN id < 30000 THEN 'hot right' ELSE string(id) END AS key",
    )
    with settings(
        spark, {**MANY_PARTITIONS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = (
            join(left_df, right_df, "key", how)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert sorted_rows(joined.drop_columns("task")) == sorted_rows(
        left_df.join(right_df, "key", how)
    )
    assert max(Counter(joined["task"].to_pylist()).values()) < 0.16 * joined.num_rows


def test_balanced_join_splits_all_of_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "_HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 0.1)
    left_df = spark.range(150 * 2000).selectExpr("id AS line_no", "id % 150 AS key")
    with settings(
        spark, {**MANY_PARTITIONS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = balanced_join(
            left_df, spark.range(150).toDF("key"), "key"
        ).withColumn("task", spark_partition_id())
        key_stats = sorted_rows(
            joined_df.groupBy("key").agg(count("*"), count_distinct("task") > 1)
        )
    assert key_stats == [(key, 2000, True) for key in range(150)]


def test_corroboration_searches_unresolved_rows_after_max_splits(spark, monkeypatch):
    monkeypatch.setattr(corroboration, "_MOST_SPLITS", 1)
    rng = Random(5)
    rows = [
        {
            "user_anon": f"u{user}",
            "accepted_species": f"s{group}",
            "lat": lat + rng.uniform(0, 0.002),
        }
        for group in range(40)
        for user, lat in enumerate([60.219, 60.2, 60.2, 60.2, 60.2])
    ]
    observations_df = make_dataframe(spark, "observations", rows)
    assert_same_rows(
        flag_corroborated_sightings(observations_df, crowd=1),
        flag_corroborated_sightings(observations_df),
    )


def test_neighbouring_rows_match_lead_and_lag_across_segments(
    hot_key_rows, monkeypatch
):
    monkeypatch.setattr(ordering, "_ROWS_PER_STRETCH", 7)
    lead_exprs = ", ".join(
        f"lead(id, {offset}) OVER (PARTITION BY key ORDER BY moment, id)"
        for offset in range(-2, 3)
    )
    result_df = ordering.with_neighbouring_rows(
        hot_key_rows, "key", ["moment", "id"], [], reach=2
    )
    expected_df = hot_key_rows.selectExpr("id", f"array({lead_exprs}) AS ids")
    assert sorted_rows(result_df.selectExpr("id", "around.id AS ids")) == sorted_rows(
        expected_df
    )


def test_left_join_with_skewed_duplicate_right_rows_adds_no_extra_unmatched_rows(spark):
    left_df = spark.range(3).toDF("key")
    right_df = spark.range(40_000).selectExpr("1L AS key", "'same' AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = sorted_rows(
            balanced_join(left_df, right_df, "key", "left")
            .groupBy("key", "value")
            .count()
        )
    assert counts == [(0, None, 1), (1, "same", 40_000), (2, None, 1)]


def test_merge_spans_gap_threshold_is_inclusive(spark):
    spans = [
        (-25, -25),
        (-15, -15),
        (-4, 100),
        (20, 21),
        (60, 60),
        (110, 110),
        (121, 121),
        (121, 121),
    ]
    spans_df = spark.createDataFrame(
        [("u", *span, 1) for span in spans],
        "key string, first_second long, last_second long, n long",
    )
    merged = sorted_rows(
        merge_spans(spans_df, ["key"], 10, ["n"]), "first_second", "last_second", "n"
    )
    assert merged == [(-25, -15, 2), (-4, 110, 4), (121, 121, 2)]


def to_group_sets(pairs) -> set[frozenset]:
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_connected_components_handles_chains_stars_cycles_and_isolated_nodes(
    spark, links_per_task
):
    nodes = [f"n{i}" for i in Random(3).sample(range(1000), 600)]
    chain = nodes[:400]
    star = nodes[400:550]
    cycle = nodes[550:590]
    isolated = nodes[590:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle * 2),
        *zip(isolated, isolated),
    ]
    actual = sorted_rows(
        connected_components(
            spark.createDataFrame(edges, "a string, b string"), links_per_task
        )
    )
    assert len(actual) == len(nodes)
    assert to_group_sets(actual) == set(
        map(frozenset, [chain, star, cycle, *([node] for node in isolated)])
    )


def test_cells_connect_diagonally_but_not_across_groups(spark):
    cells = [
        ("a", -1, 0),
        ("a", 0, -1),
        ("a", 1, 0),
        ("a", 1, 2),
        ("b", 1, 1),
        ("b", 1, 2),
    ]
    actual = sorted_rows(
        connected_cells(
            spark.createDataFrame(cells, "kind string, n int, e int"), ["kind"]
        )
    )
    assert to_group_sets((row[:3], row[3]) for row in actual) == set(
        map(frozenset, [cells[:3], cells[3:4], cells[4:]])
    )


@pytest.mark.parametrize("crowd", [1000, 12])
def test_corroboration_matches_brute_force_comparison(spark, crowd):
    rng = Random(5)

    def make_sighting(
        user: str, lat: float, lon: float, stddev_degrees: float, num_days: int
    ) -> tuple:
        day = date(2024, 5, 1) + timedelta(rng.randrange(num_days))
        return (
            user,
            day,
            lat + rng.gauss(0, stddev_degrees),
            lon + rng.gauss(0, 3 * stddev_degrees),
        )

    def corroborates(sighting: tuple, other: tuple) -> bool:
        lat1, lon1, lat2, lon2 = map(math.radians, (*sighting[2:], *other[2:]))
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon2 - lon1)
        return (
            sighting[0] != other[0]
            and abs((sighting[1] - other[1]).days) <= 3
            and 6371 * math.acos(min(1, cosine)) <= 2
        )

    two_stations = [
        make_sighting(user, lat, 27.0, 0.0006, 15)
        for user, lat in (("a", 70.0), ("b", 70.0195))
        for _ in range(150)
    ]
    colocated = [make_sighting(f"u{i}", 65.0, 25.0, 0, 1) for i in range(40)]
    scattered = [
        make_sighting(f"u{rng.randrange(4)}", 65.0, 25.0, 0.03, 20) for _ in range(150)
    ]
    sightings = two_stations + colocated + scattered
    rows = [
        {"user_anon": user, "date": str(day), "lat": lat, "lon": lon}
        for user, day, lat, lon in sightings
    ]
    other_species = {**rows[0], "user_anon": "c", "accepted_species": "Avis altera"}

    result_df = flag_corroborated_sightings(
        make_dataframe(spark, "observations", [*rows, other_species]), crowd=crowd
    )
    actual = sorted_rows(
        result_df.filter(col("user_anon") != "c"),
        "user_anon",
        "date",
        "lat",
        "lon",
        "corroborated",
    )
    assert actual == sorted(
        (*sighting, any(corroborates(sighting, other) for other in sightings))
        for sighting in sightings
    )
    assert {row[-1] for row in actual if row[0] == "a"} == {True, False}
