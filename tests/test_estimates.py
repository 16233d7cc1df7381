"""Tests that compare histograms, sketches and geometric summaries with brute-force results."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from fieldobs.operators.participation import (
    estimate_reach_from_sketches,
    reach_sketches,
)
from fieldobs.operators.similarity import (
    generate_candidate_pairs,
    find_most_similar_squares,
)
from fieldobs.operators.statistics import compute_histogram
from fieldobs.plans.confidence import approx_confidence_quantiles
from fieldobs.plans.ranges import similar_squares, species_range_size
from fieldobs.plans.shared_sql import (
    CLEAN_CTE,
    GRIDDED_CTE,
    IN_NATIONAL_BOX,
    PROJECTED_CTE,
    VALID_CONFIDENCE,
    VALID_DATE,
)
from fieldobs.plans.statistics import approx_distinct_users
from tests.building import make_dataframe
from tests.comparing import sorted_rows, run_sql


@pytest.mark.parametrize(
    "values",
    [
        [thousandths / 1000 for thousandths in range(900, 1001)],
        [0.95, 0.95],
        [0.91, 0.97, math.inf, math.nan, None],
        [],
    ],
    ids=["on every edge", "constant", "not finite", "none"],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(
        [value for value in values if value is not None and math.isfinite(value)], 100
    )
    actual = sorted_rows(
        compute_histogram(
            spark.createDataFrame([(value,) for value in values], "prediction double")
        )
    )
    assert actual == list(zip(range(100), edges[:-1], edges[1:], counts))


def test_histogram_counts_all_rows_when_bin_width_is_below_float_precision(spark):
    values = [0.95, math.nextafter(0.95, 1), math.nextafter(0.95, 1, steps=3)]
    for bin_index, lower, upper, count in sorted_rows(
        compute_histogram(
            spark.createDataFrame([(value,) for value in values], ["prediction"])
        )
    ):
        assert count == sum(
            lower <= value and (value < upper or bin_index == 99) for value in values
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact_counts = run_sql(
        f"""WITH {CLEAN_CTE} SELECT accepted_species, year, count(*), count(DISTINCT user_anon), count(DISTINCT rec_id)
            FROM clean WHERE {VALID_DATE} IS NOT NULL GROUP BY ROLLUP (accepted_species, year)""",
        data,
    )
    for actual, expected in zip(
        sorted_rows(approx_distinct_users(spark, data)),
        sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_merging_batch_sketches_does_not_double_count_users(spark):
    def build_sketches(start: int, end: int):
        columns = (
            "'Avis una' AS accepted_species",
            "2024 AS year",
            "'2024-06-01' AS date",
            "string(id) AS user_anon",
        )
        return reach_sketches(
            spark.range(start, end).selectExpr(*columns, "'r1' AS rec_id")
        )

    total = sorted_rows(
        estimate_reach_from_sketches(
            build_sketches(0, 60_000).union(build_sketches(40_000, 100_000))
        )
    )[0]
    assert total == (None, None, 120_000, pytest.approx(100_000, rel=0.03), 1)


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    groups = run_sql(
        f"""SELECT species, model_version, list(prediction ORDER BY prediction) FROM identifications
            WHERE species IS NOT NULL AND {VALID_CONFIDENCE} GROUP BY ALL""",
        data,
    )
    for actual, (*key, values) in zip(
        sorted_rows(approx_confidence_quantiles(spark, data)),
        sorted_rows(groups),
        strict=True,
    ):
        assert actual[:3] == (*key, len(values))
        for quantile, value in zip((0.1, 0.5, 0.9), actual[3:]):
            assert (
                value
                in values[
                    max(0, int((quantile - 0.002) * len(values)) - 1) : int(
                        (quantile + 0.002) * len(values)
                    )
                    + 1
                ]
            )


def hull_area(points: set[tuple[int, int]]) -> float:
    """Compute the area of the convex hull using the gift wrapping algorithm."""
    start = current = min(points)
    twice_area = 0
    while True:
        candidate = next(point for point in points if point != current)
        for point in points:
            cross = (candidate[0] - current[0]) * (point[1] - current[1]) - (
                candidate[1] - current[1]
            ) * (point[0] - current[0])
            if cross < 0 or (
                cross == 0 and math.dist(current, point) > math.dist(current, candidate)
            ):
                candidate = point
        twice_area += current[0] * candidate[1] - candidate[0] * current[1]
        current = candidate
        if current == start:
            return twice_area / 2


def test_range_sizes_match_convex_hull_of_square_corners(spark, data):
    squares_by_species = defaultdict(set)
    for identifier, n, e in sorted_rows(
        run_sql(
            f"WITH {GRIDDED_CTE} SELECT identifier, n, e FROM breeding WHERE {IN_NATIONAL_BOX}",
            data,
        )
    ):
        squares_by_species[identifier].add((n, e))
    expected = []
    for identifier, squares in sorted(squares_by_species.items()):
        corners = {
            (n + dn, e + de) for n, e in squares for dn in (0, 1) for de in (0, 1)
        }
        expected.append(
            (
                identifier,
                len(squares),
                100 * len(squares),
                100 * hull_area(corners),
                max(squares)[0],
                min(squares)[0],
            )
        )
    assert sorted_rows(species_range_size(spark, data)) == expected


def test_similar_squares_approximate_brute_force_top_k(spark, data):
    query = f"""WITH {CLEAN_CTE}, {PROJECTED_CTE} SELECT n, e, list(DISTINCT accepted_species)
                    FROM clean JOIN projected USING (lat, lon) GROUP BY ALL"""
    species_sets = {
        (n, e): set(species)
        for n, e, species in sorted_rows(run_sql(query, data))
        if len(species) >= 5
    }
    scores = defaultdict(dict)
    for a, b in combinations(species_sets, 2):
        if species_sets[a] & species_sets[b]:
            scores[a][b] = scores[b][a] = len(species_sets[a] & species_sets[b]) / len(
                species_sets[a] | species_sets[b]
            )

    actual = defaultdict(list)
    for n, e, rank, other_n, other_e, jaccard in sorted_rows(
        similar_squares(spark, data)
    ):
        assert (
            jaccard == scores[n, e][other_n, other_e] and rank == len(actual[n, e]) + 1
        )
        actual[n, e].append((-jaccard, other_n, other_e))
    for square, matches in scores.items():
        assert actual[square] == sorted(set(actual[square]))
        assert len(actual[square]) == min(5, len(matches))
    optimal_score = sum(
        sum(sorted(matches.values())[-5:]) for matches in scores.values()
    )
    assert (
        -sum(match[0] for matches in actual.values() for match in matches)
        > 0.98 * optimal_score
    )


@pytest.mark.parametrize("percent", [8, 60])
def test_candidate_pairs_scale_linearly_and_retain_90_percent_of_optimal_score(
    spark, percent
):
    presence_df = spark.range(1500 * 120).selectExpr(
        "int(id DIV 120) AS n", "0 AS e", "int(id % 120) AS accepted_species"
    )
    presence_df = presence_df.filter(
        f"pmod(xxhash64(n, accepted_species), 100) < {percent}"
    )
    species_sets_df = presence_df.groupBy("n", "e").agg(
        collect_list("accepted_species").alias("species")
    )
    half_count, full_count = (
        generate_candidate_pairs(
            species_sets_df.filter(f"n < {num_squares}"), reach=5
        ).count()
        for num_squares in (750, 1500)
    )
    assert full_count < 2.5 * half_count

    matrix = np.zeros((1500, 120))
    matrix[tuple(zip(*sorted_rows(presence_df, "n", "accepted_species")))] = 1
    intersections = matrix @ matrix.T * (1 - np.eye(1500))
    sizes = matrix.sum(axis=1)
    optimal_score = np.sort(intersections / (sizes[:, None] + sizes - intersections))[
        :, -5:
    ].sum()
    assert (
        find_most_similar_squares(presence_df, min_species=1)
        .agg(F.sum("jaccard"))
        .first()[0]
        > 0.9 * optimal_score
    )


def test_finds_matches_for_identical_and_low_overlap_squares(spark):
    species_sets = {
        **dict.fromkeys(range(40), "ABCDE"),
        50: "VWXYZ",
        51: "RSTUV",
        60: "KLMNO",
        61: "KLMN",
    }
    rows = [
        {"n": n, "accepted_species": name}
        for n, names in species_sets.items()
        for name in names
    ]
    actual = sorted_rows(
        find_most_similar_squares(make_dataframe(spark, "gridded_observations", rows)),
        "n",
        "jaccard",
    )
    assert actual == [(n, 1) for n in range(40) for _ in range(5)] + [
        (50, 1 / 9),
        (51, 1 / 9),
    ]
