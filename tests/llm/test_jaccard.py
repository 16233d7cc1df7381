"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from fieldobs.llm import jaccard, linking, packets, shingles
from fieldobs.llm.jaccard import drop_near_duplicates, jaccard_join
from fieldobs.llm.queries import near_duplicate_groups
from fieldobs.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_words,
)


def brute_force_jaccard(rows, width, threshold):
    shingle_sets = defaultdict(set)
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] |= {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    shingle_sets.pop(None, None)
    min_similarity = Fraction(str(threshold))
    links = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0
        < len(shingle_sets[a] & shingle_sets[b])
        >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(shingle_sets, links)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            sum(doc_id in link for link in links),
        )
        for doc_id in shingle_sets
    )


def make_near_duplicate_corpus():
    rng = Random(1)
    texts = list(EDGE_CASE_TEXTS) + [
        "Two WORDS",
        "two\twords\n",
        "two words more",
        "É",
        "é",
    ]
    base_words = random_words(rng, 120)
    shared_prefix = random_words(rng, 60)
    for _ in range(70):
        variant = list(base_words)
        for _ in range(rng.randint(0, 3)):
            variant[rng.randrange(120)] = rng.choice(
                ["one", "other", f"own{rng.random()}"]
            )
        texts.append(" ".join(variant))
    chain_words = random_words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join([*shared_prefix, *random_words(rng, rng.randint(0, 12))])
        for _ in range(40)
    ]
    texts += [
        " ".join(f"w{i}" for i in range(count))
        for count in (11, 12, 14, 19, 20, 22, 24)
    ]
    long_doc_words = random_words(rng, 60_000)
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[500:]),
        "a" * 300_000,
        "a " * 100_000,
    ]
    ids = rng.sample(range(-100, 10**6), len(texts) - 1) + [2**63 - 1]
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[20],
        rows[-3],
        (ids[6], "a second text under one id"),
        (None, texts[20]),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(3, 0.9, True), (3, 0.9, False), (5, 0.8, False)],
)
def test_matches_brute_force_with_small_ranges_small_blocks_and_hot_shingles(
    spark, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(shingles, "_SAMPLED_ONE_IN", 2)
    rows = make_near_duplicate_corpus()
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 AS id", "2 AS component_id"
    )
    small_limits = {
        "fragments": 3,
        "classes_per_block": 3,
        "text_bytes_per_range": 200_000,
    }
    result_df = jaccard_join(
        docs, width, threshold, count_links=count_links, **small_limits
    )
    assert sorted_rows(result_df) == [
        row[: 3 + count_links] for row in brute_force_jaccard(rows, width, threshold)
    ]


def test_matches_brute_force_when_ranges_exceed_fan_out_limit(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_SAMPLED_ONE_IN", 2)
    monkeypatch.setattr(packets, "_MOST_ADDRESSES", 8)
    rows = make_near_duplicate_corpus()
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        5
    )
    assert sorted_rows(
        jaccard_join(docs, 3, 0.9, count_links=True, text_bytes_per_range=30_000)
    ) == brute_force_jaccard(rows, 3, 0.9)


def test_large_near_duplicate_cluster_is_connected_with_few_tiles_per_block(
    spark, monkeypatch
):
    base_words = random_words(Random(2), 200)
    tile_counts = []
    original_fn = linking.with_both_blocks
    edits = Random(3).sample(list(combinations(range(200), 2)), 2000)
    texts = [
        [
            f"{pair}{i}".replace(" ", "") if i in pair else word
            for i, word in enumerate(base_words)
        ]
        for pair in edits
    ]

    def record_tile_count(tiles, *args, **kwargs):
        tile_counts.append(tiles.count())
        return original_fn(tiles, *args, **kwargs)

    monkeypatch.setattr(linking, "with_both_blocks", record_tile_count)
    result_df = jaccard_join(
        documents(spark, map(" ".join, [*texts, base_words])),
        3,
        0.9,
        classes_per_block=10,
    )
    assert sorted_rows(result_df.groupBy("component_id").count()) == [(0, 2001)]
    assert sum(tile_counts) < 10 * 200


def test_near_duplicate_groups_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        near_duplicate_groups(spark, str(sample_data)),
        run_sql(NEAR_DUPLICATE_GROUPS, sample_data),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = "the very same eight words in both rows"
    rows = [
        (7, text, "a"),
        (3, text, "b"),
        (3, text, "b"),
        (9, "another", "c"),
        (None, text, "d"),
        (4, None, "e"),
    ]
    deduped_df = drop_near_duplicates(
        create_small_dataframe(
            spark, [*rows, (5, None, "f")], "doc_id long, text string, kept string"
        )
    )
    assert sorted_rows(deduped_df, "doc_id", "kept") == [
        (None, "d"),
        (3, "b"),
        (4, "e"),
        (5, "f"),
        (9, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sorted_rows(jaccard_join(documents(spark, []))) == []


def test_fragment_sizes_are_balanced_for_small_corpus(spark, monkeypatch):
    input_dfs = []
    original_fn = jaccard._compared_by_fragment
    monkeypatch.setattr(
        jaccard,
        "_compared_by_fragment",
        lambda *args: input_dfs.append(args[0]) or original_fn(*args),
    )
    jaccard_join(documents(spark, [" ".join(random_words(Random(5), 2000))] * 2))
    sizes = list(map(len, input_dfs[0].first().segments))
    assert len(sizes) == 4 and min(sizes) > 0.8 * max(sizes)
