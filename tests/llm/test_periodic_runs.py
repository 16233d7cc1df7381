"""Test periodic run detection against a brute-force scan of every period. All texts are synthetic."""

import re
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from fieldobs.llm.periodic_runs import cut_periodic_runs, find_periodic_runs
from fieldobs.llm.queries import periodic_run_report
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    executed_plan,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_periods=4, min_words=6):
    runs = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, pairs in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(pairs))
            if is_match and count + period >= max(min_words, min_periods * period):
                segment = words[start : start + count + period]
                if not any(
                    segment[shift:] == segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, len(segment), period))
            start += count
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def reference_report(words):
    runs = reference_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = [
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        reference_collapse(words, runs),
    ]
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def random_nested_repeats(rng, depth):
    """Generate nested word repetitions with random truncation and occasional substitutions."""
    if depth == 0:
        return rng.choices("aabAé", k=rng.randint(1, 5))
    unit = random_nested_repeats(rng, depth - 1) + random_nested_repeats(
        rng, rng.randrange(depth)
    )
    words = (unit * 6)[: rng.randint(3 * len(unit), 5 * len(unit))]
    if rng.random() < 0.3:
        words[rng.randrange(len(words))] = "z"
    return words


def collect_runs(df):
    return [
        [tuple(run.values()) for run in runs] for runs in collect_by_doc_id(df, "runs")
    ]


@pytest.mark.parametrize(("fewest_periods", "fewest_words"), [(4, 6), (5, 30)])
def test_nested_and_overlapping_runs_match_reference(
    spark, fewest_periods, fewest_words
):
    rng = Random(0)
    texts = [
        " ".join(random_nested_repeats(rng, depth))
        for depth in [1] * 100 + [2] * 100 + [3] * 25
    ] + EDGE_CASE_TEXTS
    result = find_periodic_runs(
        documents(spark, texts),
        fewest_periods=fewest_periods,
        fewest_words=fewest_words,
    )
    expected = [
        reference_runs(split_words(text), fewest_periods, fewest_words)
        for text in texts
    ]
    assert collect_runs(result) == expected
    assert collect_by_doc_id(result, "collapsed") == [
        reference_collapse(split_words(text), runs)
        for text, runs in zip(texts, expected)
    ]


def test_detection_requires_four_full_repeats_for_every_period(spark):
    rng, texts, expected = Random(1), [], []
    for period in [*range(2, 140), 255, 256, 257, 1025]:
        unit = [f"w{index}" for index in range(period)]
        for missing in (0, 1):
            prefix = ["lead"] * rng.randint(0, 1)
            texts.append(
                "\t".join(prefix + (unit * 4)[missing:] + ["end"] * rng.randint(0, 1))
            )
            expected.append([] if missing else [(len(prefix), 4 * period, period)])
    assert collect_runs(find_periodic_runs(documents(spark, texts))) == expected


def test_runs_do_not_cross_document_boundaries(spark):
    texts = ["a a a", "a a a", *[" ".join(map(str, range(20)))] * 8]
    assert collect_runs(find_periodic_runs(documents(spark, texts).coalesce(1))) == [
        []
    ] * len(texts)


def test_finds_runs_in_very_long_texts(spark):
    texts = [
        "la " * 1_000_000,
        "".join(f"{number} " for number in range(70_001)) * 4 + "end",
    ]
    result = find_periodic_runs(documents(spark, texts))
    assert collect_runs(result) == [[(0, 1_000_000, 1)], [(0, 280_004, 70_001)]]
    assert collect_by_doc_id(result, "n_dropped") == [999_999, 210_003]


def test_report_selects_earliest_longest_run(spark):
    texts = ["x " + "a b " * 4 + "c " * 8, "a " * 6 + "b " * 7, *EDGE_CASE_TEXTS]
    report = periodic_run_report(documents(spark, texts)).drop("n_dropped")
    assert sorted_rows(report) == [
        (doc_id, *reference_report(split_words(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["a\na a a a  a b"]).selectExpr(
        "*", "'own' AS runs", "'own' AS other"
    )
    result = find_periodic_runs(docs.union(docs))
    assert (
        sorted_rows(result.selectExpr("size(runs)", "collapsed", "other"))
        == [(1, "a b", "own")] * 2
    )
    assert "Exchange" not in executed_plan(result)
    assert find_periodic_runs(docs.limit(0)).isEmpty()


def test_cut_preserves_whitespace_and_texts_without_runs(spark):
    expected = {
        None: None,
        "": "",
        " \n": " \n",
        "Title\n\n  no  loop\there \n": "Title\n\n  no  loop\there \n",
        " Títle\n\n" + "next  page\n" * 5 + "\tend\n": " Títle\n\nnext  page\n\tend\n",
        "é " * 300_000: "é ",
    }
    docs = documents(spark, expected).selectExpr("*", "'own' AS runs")
    result = cut_periodic_runs(docs.union(docs))
    assert result.dtypes == docs.dtypes and collect_by_doc_id(result, "text")[
        ::2
    ] == list(expected.values())
    assert sorted_rows(cut_periodic_runs(docs.limit(0))) == []


def test_cut_and_collapse_retain_same_words(spark):
    rng = Random(5)
    parts = ["a ", "b\n", "é\t ", "a b " * 4, " ".join("cdefghijklm") * 5]
    docs = documents(
        spark, ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)]
    )
    normalized = [
        " ".join(text.split())
        for text in collect_by_doc_id(cut_periodic_runs(docs), "text")
    ]
    assert normalized == collect_by_doc_id(find_periodic_runs(docs), "collapsed")
