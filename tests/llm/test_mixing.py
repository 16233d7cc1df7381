"""Test source mixing: target sizes, sampling and shard assignment."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from fieldobs.llm import mixing
from fieldobs.llm.mixing import (
    TOLERANCE,
    mix_sources,
    permuted_quota,
    shard_ranges,
    source_targets,
)
from fieldobs.llm.queries import source_mix
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import sorted_rows


def test_excess_target_of_capped_source_is_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, None: 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert source_targets(sizes, weights) == {
        "a": 30,
        "b": 300,
        "c": 675,
        "d": 0,
        None: 0,
    }
    assert source_targets({"a": 1, "b": 1}, {"a": 2, "b": 1}) == {
        "a": Fraction(4, 3),
        "b": Fraction(2, 3),
    }


@pytest.mark.parametrize("shards", [1, 2, 13])
def test_shard_ranges_split_quotas_exactly_evenly_and_proportionally(shards):
    quotas = np.array([9000, 0, 3000, 1, 500])
    starts, counts = map(
        np.array,
        zip(*(shard_ranges(shard, shards, quotas, 7) for shard in range(shards))),
    )
    assert (starts == np.cumsum(counts, axis=0) - counts).all()
    assert (counts.sum(axis=0) == quotas).all()
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert (
        np.abs(counts / counts.sum(axis=1, keepdims=True) - quotas / quotas.sum()).max()
        < 0.06
    )


def test_mix_meets_targets_regardless_of_partitioning(spark):
    source_expr = (
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 30 = 0 THEN 'rare' END AS source"
    )
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        source_expr,
        "id % 41 AS words",
        "-1 AS shard",
        "'own' AS number",
    )
    weights = {"hot": 1, "rare": 5, None: 2}
    options = {"size": col("words"), "shards": 6}
    mixed = mix_sources(docs, weights, **options).toArrow()
    assert sorted_rows(
        mix_sources(docs.repartition(7), weights, **options)
    ) == sorted_rows(mixed)

    targets = source_targets(
        dict(sorted_rows(docs.groupBy("source").sum("words"))), weights
    )
    words_per_source = Counter()
    words_per_shard = Counter()
    for source, words, shard in sorted_rows(mixed, "source", "words", "shard"):
        words_per_source[source] += words
        words_per_shard[shard] += words
    assert all(
        abs(words_per_source[source] - target) <= 3
        for source, target in targets.items()
    )
    assert len(set(sorted_rows(mixed, "doc_id", "epoch"))) == mixed.num_rows
    assert set(sorted_rows(mixed, "epoch", "number")) == {
        (0, "own"),
        (1, "own"),
        (2, "own"),
    }
    assert len(words_per_shard) == 6 and min(words_per_shard.values()) > 0.75 * max(
        words_per_shard.values()
    )
    assert len(set(sorted_rows(mixed, "shard", "source"))) == 18
    keys = mixed.filter(mixed["shard"].to_numpy() == 0)["shuffle_key"].to_pylist()
    assert keys == sorted(keys)


@pytest.mark.parametrize("target", [Fraction(1, 3), 500, Fraction(20_001, 2), 10**6])
def test_quota_error_is_within_tolerance_or_minimal_across_rotations(target):
    sizes = np.array([0, 3, 9000, 40, 0, 700, 41, 5, 260])
    order, quota = permuted_quota(sizes, Fraction(target), np.random.default_rng(0))
    prefix_sums = [
        np.cumsum([0, *np.resize(np.roll(sizes[order], shift), 1000)])
        for shift in range(len(sizes))
    ]
    assert sorted(order) == list(range(len(sizes)))
    assert abs(prefix_sums[0][quota] - target) <= max(
        np.abs(np.array(prefix_sums) - target).min(), TOLERANCE * target
    )


def reference_split(blocks_by_source, low, high, total_blocks, shards):
    """Assign each source's blocks to shards by recursively bisecting the shard range."""
    if high - low == 1:
        return [
            (low, source_index, block)
            for source_index, blocks in enumerate(blocks_by_source)
            for block in blocks
        ]
    middle = (low + high) // 2
    lower_count = total_blocks * middle // shards - total_blocks * low // shards
    splits = np.random.default_rng([0, low, high]).multivariate_hypergeometric(
        list(map(len, blocks_by_source)), lower_count
    )
    lower, upper = zip(
        *(
            (blocks[:split], blocks[split:])
            for blocks, split in zip(blocks_by_source, splits)
        )
    )
    return reference_split(lower, low, middle, total_blocks, shards) + reference_split(
        upper, middle, high, total_blocks, shards
    )


def test_mix_matches_reference_block_sampling(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MOST_BLOCKS", 32)
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "string(least(id % 7, 2)) AS source", "id * id % 53 AS words"
    )
    weights = {"0": 2, "1": 0.5, "2": 3}
    blocks = [{}, {}, {}]
    for doc_id, source, words, block in sorted_rows(
        docs.selectExpr("*", "pmod(xxhash64(0, doc_id), 32)")
    ):
        blocks[int(source)].setdefault(block, {})[doc_id] = words
    targets = source_targets(
        dict(sorted_rows(docs.groupBy("source").sum("words"))), weights
    )
    sampled_blocks = []
    for source_index, source_blocks in enumerate(blocks):
        source_blocks = [source_blocks[block] for block in sorted(source_blocks)]
        sizes = np.array([sum(block.values()) for block in source_blocks])
        order, quota = permuted_quota(
            sizes, targets[str(source_index)], np.random.default_rng([0, source_index])
        )
        epochs, positions = mixing.locate_in_passes(
            np.full(quota, source_index), np.arange(quota), quota, len(source_blocks), 0
        )
        sampled_blocks.append(
            [
                (epoch, source_blocks[order[position]])
                for epoch, position in zip(epochs, positions)
            ]
        )
    assignments = reference_split(
        sampled_blocks, 0, 5, sum(map(len, sampled_blocks)), 5
    )
    expected = sorted(
        (doc_id, epoch, shard)
        for shard, _, (epoch, block) in assignments
        for doc_id in block
    )
    assert (
        sorted_rows(
            mix_sources(docs, weights, size=col("words"), shards=5),
            "doc_id",
            "epoch",
            "shard",
        )
        == expected
    )


def test_many_shards_use_bounded_partitions_and_stay_contiguous_and_sorted(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'s' AS source")
    mixed = mix_sources(docs, {"s": 1}, size=lit(100), shards=300)
    layout = mixed.select(
        spark_partition_id().alias("task"), "shard", "shuffle_key"
    ).toPandas()
    assert (len(layout), layout["shard"].nunique()) == (6000, 300)
    assert layout["task"].nunique() <= 4 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert (layout.groupby("shard")["task"].nunique() == 1).all()
    assert layout.equals(layout.sort_values(list(layout.columns)))


def test_mix_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c\td\n", "s"),
        (2, None, "s"),
        (3, "", "t"),
        (4, "x", "u"),
    ]
    docs = create_small_dataframe(
        spark,
        [*rows, (5, "y " * 100_000, "s")],
        "doc_id long, text string, source string",
    )
    mixed = mix_sources(docs, {"s": 1, "t": 1}, budget=5, most_passes=2)
    assert Counter(sorted_rows(mixed, "doc_id")) == {
        (1,): 4,
        (None,): 2,
        (2,): 2,
        (5,): 2,
    }
    assert sorted_rows(mix_sources(docs.limit(0), {"s": 1})) == []


def test_rows_with_null_ids_are_sampled_individually(spark):
    docs = spark.range(100).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text", "'s' AS source"
    )
    assert mix_sources(docs, {"s": 1}, budget=0.25).count() == 25


def test_source_mix_query_reports_every_document(spark, sample_data):
    report = source_mix(spark, str(sample_data)).toPandas()
    sources = report.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert report["doc_id"].is_unique and len(report) == 1000
    assert (sources["size"] == sources["source_size"]).all()
    assert sources["target"].sum() == pytest.approx(report["size"].sum())
    assert list(sources["taken"]) == pytest.approx(list(sources["target"]), rel=0.02)
    assert (report["taken"] <= 3 * report["size"]).all()
    assert ((report["shards"] != "") == (report["taken"] > 0)).all()
    assert set(",".join(report["shards"]).split(",")) == {
        "",
        *map(str, range(mixing.FEWEST_SHARDS)),
    }
