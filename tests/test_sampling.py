"""Tests for exact sample sizes, uniformity and reproducibility."""

import math
from collections import Counter

import pytest

from fieldobs.operators.sampling import (
    head_sample,
    draw_stratified_sample,
    random_sample,
)
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.samples import (
    run_csv_sampling,
    run_sampling,
    stratified_review_sample,
)
from tests.comparing import assert_same_rows, sorted_rows, run_sql

POSITIONS = sorted(
    {-(2**63), 2**63 - 1, *range(-5, 9000, 3), *(7**power for power in range(22))}
)


@pytest.mark.parametrize(
    "count", [0, 1, 2, 1500, len(POSITIONS) - 1, len(POSITIONS), 10**6]
)
def test_head_sample_is_exact_with_line_number_gaps(spark, count):
    df = spark.createDataFrame(
        [(position,) for position in POSITIONS[::-1]], "line_no long"
    )
    assert sorted_rows(head_sample(df, count)) == [
        (position,) for position in POSITIONS[:count]
    ]


def test_random_sample_is_exact_uniform_and_reproducible(spark):
    df = spark.range(50_000).toDF("line_no")
    sampled = sorted_rows(random_sample(df, 5000, seed=1))
    assert len(set(sampled)) == len(sampled) == 5000
    for counts in (
        Counter(line_no // 5000 for (line_no,) in sampled),
        Counter(line_no % 10 for (line_no,) in sampled),
    ):
        assert all(
            abs(counts[bucket] - 500) < 4 * math.sqrt(500) for bucket in range(10)
        )
    assert sorted_rows(random_sample(df.repartition(7), 5000, seed=1)) == sampled
    assert len(set(sorted_rows(random_sample(df, 5000, seed=2))) & set(sampled)) < 600


def test_sample_output_is_readable_as_dataset(spark, awkward_data, tmp_path):
    dataset = Dataset(spark, awkward_data)
    run_sampling(
        spark,
        **dataset.paths("recordings", "identifications"),
        output=str(tmp_path),
        rows=500,
        seed=3,
    )
    run_sampling(
        spark,
        **dataset.paths("recordings", "identifications"),
        output=str(tmp_path),
        rows=300,
    )
    for name in ("recordings", "identifications"):
        assert_same_rows(
            Dataset(spark, tmp_path).table(name),
            dataset.table(name).orderBy("line_no").limit(300),
        )


def test_csv_sampling_writes_only_source_columns(spark, tmp_path):
    lines = ["Any.Name;size", '"two\nlines";007', *(f"x;{i}" for i in range(20))]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    job_kwargs = {
        "source": str(tmp_path / "any.csv"),
        "output": str(tmp_path / "out"),
        "separator": ";",
    }
    assert run_csv_sampling(spark, **job_kwargs, rows=5, seed=1).distinct().count() == 5
    run_csv_sampling(spark, **job_kwargs, rows=2)
    assert next(tmp_path.glob("out/*.csv")).read_text() == "\n".join([*lines[:3], ""])


def test_review_sample_draws_uniformly_from_every_stratum(spark, sample_data):
    population = run_sql(
        """
        SELECT line_no, species, CASE WHEN prediction <= 0.9 THEN 'low' WHEN prediction < 0.95 THEN 'middle'
                                      ELSE 'high' END AS band,
               count(*) OVER (PARTITION BY species, band) AS size,
               (row_number() OVER (PARTITION BY species, band ORDER BY line_no) - 0.5) / size AS place
        FROM identifications SEMI JOIN species_list USING (species)
        WHERE prediction BETWEEN 0.7 AND 1 AND NOT isnan(prediction)
        """,
        sample_data,
    )
    rows_by_line = {row[0]: row[1:] for row in sorted_rows(population)}
    sample_df = stratified_review_sample(spark, sample_data)
    sampled = sorted_rows(
        sample_df, "line_no", "species", "band", "stratum_rows", "weight"
    )

    assert all(
        rows_by_line[row[0]][:3] == row[1:4] and row[4] == row[3] / min(row[3], 20)
        for row in sampled
    )
    assert Counter(row[1:4] for row in set(sampled)) == {
        row[:3]: min(row[2], 20) for row in rows_by_line.values()
    }
    relative_ranks = [rows_by_line[row[0]][3] for row in sampled if row[3] > 20]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / math.sqrt(
        len(relative_ranks)
    )
    identifications_df, species_list_df = Dataset(spark, sample_data).tables(
        "identifications", "species_list"
    )
    assert_same_rows(
        draw_stratified_sample(identifications_df.repartition(7), species_list_df),
        sample_df,
    )
