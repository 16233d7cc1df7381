"""Test embedding near-duplicate detection and top-k search against brute-force pairwise comparisons."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col

from fieldobs.llm import embedding_dedup, linking
from fieldobs.llm.binary_codes import CODE_WORDS, Coder, hamming_distances
from fieldobs.llm.embedding_dedup import link_near_duplicates
from fieldobs.llm.hamming_tables import find_candidate_groups
from fieldobs.llm.queries import nearest_embeddings
from fieldobs.llm.queries_sql import NEAREST_EMBEDDINGS
from fieldobs.llm.top_k import quantize, top_k_search
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpora import reference_connected_components, executed_plan

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, anchors, cosines):
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal = l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * anchors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def clustered_vectors(rng, count, n_clusters, dim=64):
    """Generate unit vectors around random centroids, with a within-cluster cosine similarity of about 0.75."""
    centroids = l2_normalize(rng.standard_normal((n_clusters, dim)))
    return vectors_at_cosine(
        rng,
        centroids[rng.integers(n_clusters, size=count)],
        rng.uniform(0.85, 0.89, count),
    )


def measure_recall(coder, anchors, neighbors):
    a = coder.codes(anchors)
    b = coder.codes(neighbors)
    return (
        (coder.keys(a) == coder.keys(b)).any(axis=0)
        & (np.bitwise_count(a ^ b).sum(axis=1) <= coder.radius)
    ).mean()


def run_near_duplicate_linking(spark, vectors, labels, **options):
    rows = list(zip(range(len(vectors)), vectors, labels))
    df = create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS kept"
    )
    return sorted_rows(link_near_duplicates(df, within="label", **options))


@pytest.mark.parametrize("offset", [0, 1.5])
def test_high_recall_at_threshold_without_false_positives(spark, offset):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.standard_normal((600, 64)) + offset)
    vectors = np.vstack(
        [anchors, 3 * vectors_at_cosine(rng, anchors, rng.uniform(0.979, 0.982, 600))]
    )
    true_link_counts = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98).sum(
        axis=1
    ) - 1
    link_counts = np.array(
        [
            row[1]
            for row in run_near_duplicate_linking(spark, vectors.tolist(), [0] * 1200)
        ]
    )
    assert (link_counts <= true_link_counts).all()
    assert link_counts.sum() >= 0.97 * true_link_counts.sum() > 600


def test_links_are_counted_once_when_cluster_spans_many_blocks(spark):
    rng = np.random.default_rng(2)
    cluster = vectors_at_cosine(
        rng,
        np.repeat(l2_normalize(np.ones((1, 48))), 90, axis=0),
        rng.uniform(0.997, 1, 90),
    )
    vectors = np.vstack(
        [cluster, cluster[:20], l2_normalize(rng.standard_normal((100, 48)))]
    )
    labels = np.arange(210) % 3 > 0
    is_link = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(210, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(210), np.argwhere(is_link).tolist()
    )
    expected = [
        (i, is_link[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(210)
    ]
    small_limits = {"classes_per_block": 8, "codes_per_part": 16}
    assert (
        run_near_duplicate_linking(
            spark, vectors.tolist(), labels.astype(int).tolist(), **small_limits
        )
        == expected
    )


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        [1.0, 2.0],
        [1e200, 2e200],
        [1e-200, 2e-200],
        [1.0, 2.0, 0.0],
        *invalid_vectors,
        *invalid_vectors,
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (16, [1.0, 2.0], None),
        (17, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        rows[0],
    ]
    actual = sorted_rows(
        link_near_duplicates(
            create_small_dataframe(spark, rows, SCHEMA), within="label"
        )
    )
    assert actual == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        *((n, 0, n, True) for n in range(3, 18)),
    ]


def test_code_bits_are_balanced_for_anisotropic_vectors():
    vectors = pa.array(
        (
            np.random.default_rng(3).standard_normal((2000, 32))
            * np.linspace(0.2, 3, 32)
            + 1
        ).tolist()
    )
    coder = Coder.fit(vectors, 32, population=10**6, threshold=0.98, recall=0.95)
    bit_means = np.unpackbits(coder.codes(vectors).view(np.uint8), axis=1).mean(axis=0)
    assert np.abs(bit_means - 0.5).mean() < 0.06


def test_recall_for_high_dimensional_vectors_differing_along_principal_axes():
    rng = np.random.default_rng(5)
    sample, anchors = l2_normalize(rng.standard_normal((8000, 256))).reshape(
        2, 4000, 256
    )
    neighbors = vectors_at_cosine(rng, anchors, np.full(4000, 0.98))
    sample, *pairs = (
        pa.array(list(np.pad(rows, ((0, 0), (0, 768)))))
        for rows in (sample, anchors, neighbors)
    )
    coder = Coder.fit(sample, 1024, population=10**6, threshold=0.98, recall=0.99)
    assert measure_recall(coder, *pairs) >= 0.98


@pytest.mark.parametrize("topics", [1, 10, 100])
def test_buckets_stay_small_as_clustered_dataset_grows(topics):
    rng = np.random.default_rng(6)
    vectors = clustered_vectors(rng, 80_000, topics)
    anchors = vectors[-3000:]
    pairs = [
        pa.array(list(rows))
        for rows in (anchors, vectors_at_cosine(rng, anchors, np.full(3000, 0.98)))
    ]
    for count in (20_000, 80_000):
        coder = Coder.fit(
            pa.array(list(vectors[:4096])), 64, count, threshold=0.98, recall=0.99
        )
        bucket_sizes = np.unique(
            coder.keys(coder.codes(pa.array(list(vectors[:count])))), return_counts=True
        )[1]
        assert (bucket_sizes * bucket_sizes).sum() / bucket_sizes.sum() < 100
        assert measure_recall(coder, *pairs) >= 0.97


def test_fetches_only_candidates_within_hamming_radius(spark, monkeypatch):
    fetched_dfs, original_fn = [], linking.all_links
    monkeypatch.setattr(
        linking,
        "all_links",
        lambda *args: fetched_dfs.append(args[0]) or original_fn(*args),
    )
    rng = np.random.default_rng(7)
    vectors = clustered_vectors(rng, 20_000, 10)
    vectors = np.vstack(
        [vectors, vectors_at_cosine(rng, vectors[:300], np.full(300, 0.9801))]
    )
    assert (
        0.97 * 600
        <= sum(
            row[1]
            for row in run_near_duplicate_linking(
                spark, vectors.tolist(), [0] * len(vectors)
            )
        )
        <= 600
    )
    assert fetched_dfs[0].select("id").distinct().count() < 700


def test_recall_with_mixed_dimensions_and_small_hash_table_batches(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TABLES_AT_ONCE", 3)
    rng, dims, vectors = np.random.default_rng(8), [24, 48, 64, 96, 200, 300], []
    for dim in dims:
        anchors = clustered_vectors(rng, 700 - dim, 10, dim)
        vectors += [
            *anchors.tolist(),
            *vectors_at_cosine(rng, anchors, np.full(len(anchors), 0.9801)).tolist(),
        ]
    has_link = np.array(
        [
            row[1] > 0
            for row in run_near_duplicate_linking(spark, vectors, [0] * len(vectors))
        ]
    )
    assert all(
        has_link[np.array(list(map(len, vectors))) == dim].mean() >= 0.97
        for dim in dims
    )


def test_codes_within_radius_share_a_key_after_bucket_split(spark):
    rng = np.random.default_rng(9)
    base_codes = rng.integers(2**62, size=(60, CODE_WORDS))
    codes = base_codes[np.append(np.zeros(150, int), rng.integers(60, size=100))]
    codes[:, 0] ^= rng.integers(2**10, size=len(codes))
    rows = [(7, vec_id, code, 4) for vec_id, code in enumerate(codes.tolist())]
    df = create_small_dataframe(
        spark, rows, "bucket long, id long, code array<long>, radius int"
    )
    keys_by_id = defaultdict(set)
    for vec_id, key in sorted_rows(
        find_candidate_groups(df, df.filter("id % 32 = 0"), codes_per_part=40)
    ):
        keys_by_id[vec_id].add(key)
    within_radius = (hamming_distances(*[codes.view(np.uint64)] * 2) <= 4) & ~np.eye(
        len(codes), dtype=bool
    )
    assert set(keys_by_id) == set(np.flatnonzero(within_radius.any(axis=1)))
    assert all(keys_by_id[a] & keys_by_id[b] for a, b in np.argwhere(within_radius))


def test_top_k_across_blocks_and_shards_with_ties_and_ragged_vectors(
    spark, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rng = np.random.default_rng(4)
    vectors = {
        i - 5: rng.integers(-2, 3, rng.integers(0, 7)).tolist() for i in range(150)
    }
    rows = [
        *vectors.items(),
        (3, vectors[3]),
        (None, [9]),
        (200, None),
        (201, [9, None]),
    ]
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<long>"
    ).selectExpr("*", "0 AS score", "0 AS shard")
    expected = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(math.prod, zip(query, vectors[vec_id]))), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:4], 1)
        ]
    assert (
        sorted_rows(
            top_k_search(df, df, 4, components_per_block=800, components_per_shard=60)
        )
        == expected
    )
    scans = [plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan]
    assert len(scans) == 3 and not any("Exchange" in scan for scan in scans)


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    def get_top_score(a, b):
        df = create_small_dataframe(
            spark, [(0, a), (1, b)], "vec_id long, embedding array<long>"
        )
        return sorted_rows(top_k_search(df.filter("vec_id = 0"), df, 1), "score")

    assert get_top_score([2**16, 1], [2**16, 1]) == [(2**32 + 1,)]
    assert get_top_score([2**40, 2**40, 2**63 - 1], [2**40, -(2**40), 1]) == [
        (2**63 - 1,)
    ]
    with pytest.raises(Exception, match="query 0 overflows"):
        get_top_score([5_120_000_000], [5_120_000_000])
    with pytest.raises(Exception, match="component overflows"):
        spark.range(1).select(quantize(array(col("id") + 1e30), 256)).collect()


def test_top_k_with_fewer_than_k_candidates_and_non_finite_vectors(spark):
    rows = [
        (0, [0.5, -0.001], 0),
        (1, [1.0, 1.0], 0),
        (2, [math.nan, 1.0], 0),
        (3, [-math.inf, 1.0], 0),
    ]
    df = create_small_dataframe(spark, rows, SCHEMA).withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    assert sorted_rows(top_k_search(df, df, 5)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert (
        sorted_rows(link_near_duplicates(empty_df))
        == sorted_rows(top_k_search(empty_df, empty_df, 5))
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        nearest_embeddings(spark, str(sample_data)),
        run_sql(NEAREST_EMBEDDINGS, sample_data),
    )
