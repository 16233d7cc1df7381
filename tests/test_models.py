"""Tests for the statistical models using single-machine reference fits, held-out data and synthetic patterns."""

import json
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, mode

from fieldobs.models import presence
from fieldobs.models.anomalies import score_anomalies
from fieldobs.models.calibration import calibrate
from fieldobs.models.clusters import _reseed_empty_cluster, cluster_squares
from fieldobs.models.feedback import FeedbackModel
from fieldobs.operators.confidence import labelled
from fieldobs.models.logistic import LogOdds, sigmoid
from fieldobs.plans import modelling
from fieldobs.plans.dataset import Dataset
from fieldobs.plans.shared_sql import (
    CLEAN_CTE,
    GRIDDED_CTE,
    IN_NATIONAL_BOX,
    FEEDBACK_LABEL,
    PROJECTED_CTE,
    SQUARE_DOCUMENTS_CTE,
    VALID_CONFIDENCE,
    VALID_DATE,
)
from tests.building import MANY_PARTITIONS, make_dataframe, settings
from tests.comparing import assert_same_rows, sorted_rows, run_sql


@pytest.mark.parametrize(
    "chunking", [{}, MANY_PARTITIONS], ids=["one chunk", "many chunks"]
)
def test_calibration_matches_isotonic_max_min_formula(spark, data, chunking):
    counts = run_sql(
        f"""SELECT model_version, prediction + 0, count(*), sum({FEEDBACK_LABEL})::BIGINT FROM identifications
            WHERE {VALID_CONFIDENCE} AND {FEEDBACK_LABEL} IS NOT NULL GROUP BY ALL""",
        data,
    )
    with settings(spark, chunking):
        actual = sorted_rows(
            calibrate(Dataset(spark, data).table("identifications"), fan_in=3)
        )
    assert [row[:4] for row in actual] == sorted_rows(counts)
    for _, rows in groupby(actual, key=lambda row: row[0]):
        totals, correct, fitted = np.array([row[2:] for row in rows]).T
        expected = np.zeros(len(fitted))
        for start in range(len(fitted)):
            means = np.cumsum(correct[start:]) / np.cumsum(totals[start:])
            expected[start:] = np.maximum(
                expected[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        assert fitted == pytest.approx(expected, abs=1e-12)


def test_occupancy_matches_site_level_em_fit(spark, data):
    detections = run_sql(
        f"""WITH {GRIDDED_CTE} SELECT DISTINCT n || ':' || e AS site, identifier, date FROM breeding
            WHERE {IN_NATIONAL_BOX} AND {VALID_DATE} IS NOT NULL""",
        data,
    ).to_pandas()
    visits = detections.groupby("site")["date"].nunique().to_numpy()
    expected = []
    for identifier, days in (
        detections.groupby(["site", "identifier"]).size().unstack(fill_value=0).items()
    ):
        occupancy = p_detection = 0.5
        for _ in range(30):
            p_missed = occupancy * (1 - p_detection) ** visits
            posterior = np.divide(
                p_missed,
                p_missed + 1 - occupancy,
                out=np.ones(len(days)),
                where=days.to_numpy() == 0,
            )
            occupancy = posterior.mean()
            p_detection = days.sum() / (posterior @ visits)
        expected.append(
            pytest.approx(
                (identifier, len(days), (days > 0).sum(), occupancy, p_detection),
                abs=1e-9,
            )
        )
    assert sorted_rows(modelling.occupancy_estimates(spark, data)) == expected


def squared_distances_to_centroids(
    vectors: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each vector to each cluster centroid."""
    centroids = np.array(
        [vectors[labels == cluster].mean(0) for cluster in np.unique(labels)]
    )
    return ((vectors[:, None] - centroids) ** 2).sum(2)


def test_clustering_is_stable_deterministic_and_close_to_best_kmeans_baseline(
    spark, data
):
    query = f"WITH {CLEAN_CTE}, {PROJECTED_CTE} SELECT n, e, accepted_species FROM clean JOIN projected USING (lat, lon)"
    counts = (
        run_sql(query, data)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    counts = counts[counts.sum(axis=1) >= 10]
    vectors = np.sqrt(counts.div(counts.sum(axis=1), axis=0).to_numpy())
    result = modelling.square_community_clusters(spark, data).toArrow()
    actual = sorted_rows(result)
    assert [row[:3] for row in actual] == [
        (*square, total) for square, total in counts.sum(axis=1).items()
    ]

    labels = np.array([row[3] for row in actual])
    distances = np.array([row[4] for row in actual])
    squared_distances = squared_distances_to_centroids(vectors, labels)
    assert set(labels) == set(range(8))
    assert distances**2 == pytest.approx(squared_distances[range(len(actual)), labels])
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95

    rng = np.random.default_rng(0)
    baseline_inertias = []
    for _ in range(10):
        baseline_labels = (
            ((vectors[:, None] - rng.choice(vectors, 8, replace=False)) ** 2)
            .sum(2)
            .argmin(1)
        )
        for _ in range(30):
            baseline_labels = squared_distances_to_centroids(
                vectors, baseline_labels
            ).argmin(1)
        baseline_inertias.append(
            squared_distances_to_centroids(vectors, baseline_labels).min(1).sum()
        )
    total_inertia = ((vectors - vectors.mean(0)) ** 2).sum()
    assert total_inertia - (distances**2).sum() >= 0.8 * (
        total_inertia - min(baseline_inertias)
    )
    with settings(spark, MANY_PARTITIONS):
        assert_same_rows(modelling.square_community_clusters(spark, data), result)


@pytest.mark.parametrize("kinds", [1, 3])
def test_fewer_profiles_than_clusters_yields_one_cluster_per_profile(spark, kinds):
    rows = [
        {"n": n, "accepted_species": f"Avis {n % kinds}"}
        for n in range(12)
        for _ in range(10 + n)
    ]
    actual = sorted_rows(
        cluster_squares(make_dataframe(spark, "gridded_observations", rows)),
        "n",
        "cluster",
        "distance",
    )
    assert {cluster for _, cluster, _ in actual} == set(range(kinds))
    assert len(actual) == 12 and max(distance for *_, distance in actual) < 1e-12


def test_empty_cluster_is_reseeded_with_farthest_profile(spark):
    rows = [(n, 0, [value], 0) for n, value in enumerate([0.0, 0.1, 0.2, 1.0, 1.0])]
    assignments_df = spark.createDataFrame(
        rows, "n int, e int, profile array<double>, cluster int"
    )
    assert sorted_rows(_reseed_empty_cluster(assignments_df, 1), "n", "cluster") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_feedback_model_beats_baselines_on_holdout_and_scores_identically_after_reload(
    spark, sample_data, tmp_path
):
    paths = {
        **Dataset(spark, sample_data).paths("identifications"),
        "model": str(tmp_path / "model"),
    }
    scored_df = modelling.run_feedback_training(
        spark, **paths, output=str(tmp_path / "tested")
    )
    query = f"""SELECT line_no, prediction, {FEEDBACK_LABEL} AS label, received_at >= '2025-01-01 00:00:00+00' AS later
                    FROM identifications WHERE {VALID_CONFIDENCE}"""
    ground_truth = run_sql(query, sample_data).to_pandas()
    holdout = ground_truth[ground_truth["later"]].merge(
        scored_df.select("line_no", "probability").toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        holdout["later"].all(skipna=False)
        and holdout["probability"].between(0, 1).all()
    )

    eval_set = holdout.dropna().assign(
        base_rate=ground_truth[~ground_truth["later"]]["label"].mean()
    )
    brier_scores = {
        name: ((eval_set[name] - eval_set["label"]) ** 2).mean()
        for name in ("probability", "prediction", "base_rate")
    }
    assert brier_scores["probability"] < 0.95 * min(
        brier_scores["prediction"], brier_scores["base_rate"]
    )
    mean_positive_ranks = (
        eval_set[["probability", "prediction"]].rank()[eval_set["label"] == 1].mean()
    )
    assert mean_positive_ranks["probability"] > mean_positive_ranks["prediction"]
    report = [
        json.loads(line)
        for line in (tmp_path / "model/quality.jsonl").read_text().splitlines()
    ]
    assert sorted(metrics["squared_error"] for metrics in report) == pytest.approx(
        sorted(brier_scores.values())
    )

    rescored_df = modelling.run_feedback_scoring(
        spark, **paths, output=str(tmp_path / "scored")
    )
    assert_same_rows(
        rescored_df.join(scored_df, "line_no", "left_semi"),
        scored_df.select(*rescored_df.columns),
    )


def test_feedback_model_learns_per_species_accuracy(spark):
    feedback = {"Easy": ["correct"] * 9 + ["wrong"], "Hard": ["correct", "wrong"] * 5}
    rows = [
        {"species": species, "feedback": label}
        for species, labels in feedback.items()
        for label in labels * 30
    ]
    model = FeedbackModel.train(
        labelled(make_dataframe(spark, "identifications", rows))
    )
    unlabelled_df = make_dataframe(
        spark,
        "identifications",
        [{"species": name} for name in ("Hard", "Unseen", "Easy")],
    )
    p_hard, p_unseen, p_easy = (
        prob
        for _, prob in sorted_rows(model.score(unlabelled_df), "line_no", "probability")
    )
    assert (p_hard, p_unseen, p_easy) == pytest.approx((0.5, 0.7, 0.9), abs=0.07)


def test_presence_model_beats_national_prevalence_baseline(spark, sample_data):
    query = f"""
        WITH {SQUARE_DOCUMENTS_CTE},
        listed AS (SELECT list_distinct(list(identifier)) FROM species_list),
        pairs AS (SELECT n, e, unnest((FROM listed)) AS identifier FROM squares)
        SELECT p.*, r.n IS NOT NULL AS recorded,
               avg((r.n IS NOT NULL)::INTEGER) FILTER ((p.n + 2 * p.e) % 5 <> 0)
                   OVER (PARTITION BY p.identifier) AS share
        FROM pairs p LEFT JOIN recorded r USING (n, e, identifier) QUALIFY (p.n + 2 * p.e) % 5 = 0"""
    ground_truth = run_sql(query, sample_data).to_pandas()
    predictions = (
        modelling.atlas_presence_model(spark, sample_data).toArrow().to_pandas()
    )
    joined = ground_truth.merge(predictions)
    assert (
        len(joined) == len(ground_truth) == len(predictions)
        and joined["probability"].between(0, 1).all()
    )
    assert ((joined["probability"] - joined["recorded"]) ** 2).mean() < 0.96 * (
        (joined["share"] - joined["recorded"]) ** 2
    ).mean()


def test_presence_model_does_not_leak_holdout_labels(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)

    def predict_probabilities(squares_df):
        return presence.predict_presence(
            squares_df,
            dataset.table("species_list"),
            dataset.gridded(),
            expr("n = 668"),
        ).drop("recorded")

    altered_df = dataset.squares().withColumn(
        "recorded", expr("if(n = 668, array('T.1', 'T.9'), recorded)")
    )
    assert_same_rows(
        predict_probabilities(altered_df), predict_probabilities(dataset.squares())
    )


def test_injected_anomalies_score_high_only_on_matching_component(spark):
    warbler = {
        "accepted_species": "Warbler",
        "lat": 60.5,
        "date": "2024-06-01",
        "time": "05:00:00",
    }
    owl = {
        "accepted_species": "Owl",
        "lat": 68.5,
        "date": "2024-01-20",
        "time": "23:00:00",
    }
    normal_rows = [
        {**bird, "user_anon": f"u{i}"} for bird in (warbler, owl) for i in range(50)
    ]
    injected_rows = [
        *[{**warbler, "lat": 68.5, "result_id": "place"}] * 200,
        {**warbler, "date": "2024-01-20", "result_id": "season"},
        {**warbler, "time": "23:00:00", "result_id": "hour"},
        {**warbler, "lat": 64.5, "result_id": "nobody else records here"},
        {
            **warbler,
            "lat": float("nan"),
            "date": None,
            "time": "",
            "result_id": "unknown",
        },
    ]
    scores = score_anomalies(
        make_dataframe(spark, "observations", normal_rows + injected_rows)
    ).toPandas()
    assert len(scores) == len(normal_rows + injected_rows)
    max_scores = (
        scores.groupby("result_id").max(numeric_only=True).filter(like="_score")
    )
    assert {
        result_id: set(row.index[row > 0.5]) for result_id, row in max_scores.iterrows()
    } == {
        "i1": set(),
        "unknown": set(),
        "place": {"place_score"},
        "nobody else records here": {"range_score"},
        "season": {"season_score"},
        "hour": {"hour_score"},
    }
    assert all(
        max_scores.loc[component, f"{component}_score"] > 3
        for component in ("place", "season", "hour")
    )


def test_spatial_outlier_and_singleton_species_rank_in_top_percentile(
    spark, sample_data
):
    observations_df = Dataset(spark, sample_data).observations()
    top_species = (
        observations_df.dropna(subset="accepted_species")
        .agg(mode("accepted_species"))
        .first()[0]
    )
    injected_rows = [
        {"accepted_species": top_species, "lat": 23.0, "lon": 10.0},
        {"accepted_species": "Avis rara"},
    ]
    scores = score_anomalies(
        observations_df.union(make_dataframe(spark, "observations", injected_rows))
    ).toPandas()
    assert list(scores["score"].rank(pct=True)[scores["result_id"] == "i1"] > 0.99) == [
        True,
        True,
    ]


def test_logistic_model_fits_small_scale_features(spark):
    df = spark.range(2000).selectExpr(
        "id % 2 AS label", "(id % 2 + id % 7 / 3) / 1e4 AS tiny"
    )
    probability = sigmoid(LogOdds.fit(df, "label", ["tiny"], most_rows=1000).column())
    assert df.agg(avg((probability - col("label")) ** 2)).first()[0] < 0.2
