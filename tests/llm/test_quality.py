"""Test quality rules against a reference implementation, and on real prose and synthetic low-quality text."""

import base64
import re
from collections import Counter
from itertools import batched
from pydoc_data.topics import topics
from random import Random

import numpy as np
import pytest
import zstandard

from fieldobs.llm.license_templates import DEFAULT_TEMPLATES
from fieldobs.llm.quality import (
    CompressionBand,
    QualityRules,
    fit_bands,
    evaluate_quality,
)
from fieldobs.llm.queries import document_quality, read_table
from fieldobs.llm.queries_sql import BASE_QUALITY_COUNTS
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    executed_plan,
    random_texts,
    random_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text, window):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]
    ngram_counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(window)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def reference_compression(text, rules):
    def compute_ratio(payload):
        return (
            (len(zstandard.compress(payload, rules.level)) - 9) / len(payload)
            if payload
            else 1
        )

    data = text.encode()
    repetitive_bytes = 0
    incompressible_bytes = 0
    for start in range(0, len(data), rules.chunk_bytes):
        chunk = data[: start + rules.chunk_bytes][-rules.chunk_bytes :]
        min_ratio, max_ratio = rules.limits(np.array(len(chunk)))
        repetitive_bytes += len(data[start : start + rules.chunk_bytes]) * (
            compute_ratio(chunk) < min_ratio
        )
        incompressible_bytes += len(data[start : start + rules.chunk_bytes]) * (
            compute_ratio(chunk) > max_ratio
        )
    return (
        compute_ratio(data),
        repetitive_bytes / max(len(data), 1),
        incompressible_bytes / max(len(data), 1),
    )


def random_base64(rng, size):
    return base64.encodebytes(rng.randbytes(size * 3 // 4)).decode()


def padded_lines(count):
    """Return highly compressible lines that contain no repeated word 8-grams."""
    return "".join(f"{'=' * 60} entry {index}\n" for index in range(count))


@pytest.mark.parametrize("window", [1, 3, 8])
def test_counts_match_reference(spark, window):
    parts = [
        "a ",
        "a ",
        "b ",
        "é#",
        "\n",
        "\r\n",
        " \n",
        "<|>",
        "a b a b a b a b\n",
        "\x0b",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(window, parts, 400),
        "a b c d",
        "e f g h",
        "a b c d",
        "e f g h",
    ]
    result = evaluate_quality(
        documents(spark, texts), QualityRules(repeat_window=window)
    )
    expected = [
        (doc_id, *reference_counts(text or "", window))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted_rows(result, "doc_id", *COUNT_COLUMNS) == expected


def test_compression_metrics_match_reference(spark):
    rng, rules = Random(0), QualityRules()
    parts = [
        " ".join(random_words(rng, 300)),
        random_base64(rng, 2500),
        padded_lines(40),
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2048,
        "x" * 2049,
        *random_texts(0, parts, 60, longest=5),
    ]
    result = evaluate_quality(documents(spark, texts))
    actual = sorted_rows(
        result,
        "doc_id",
        "compression_ratio",
        "repetitive_share",
        "incompressible_share",
    )
    assert actual == [
        pytest.approx((n, *reference_compression(text or "", rules)))
        for n, text in enumerate(texts)
    ]


def test_each_rule_reports_its_rejection_reason(spark):
    rng = Random(1)
    prose = " ".join(topics["execmodel"].split())[:8000]
    expected = {
        prose: None,
        " ".join(prose.split()[:20]): None,
        " ".join(prose.split()[:19]): "too_short",
        prose[:900] * 2: "repeated_words",
        padded_lines(10): "repetitive",
        padded_lines(30_000): "repetitive",
        random_base64(rng, 2500): "incompressible",
        random_base64(rng, 2_000_000): "incompressible",
    }
    result = evaluate_quality(documents(spark, expected))
    assert collect_by_doc_id(result, "rejection") == list(expected.values())
    assert collect_by_doc_id(result, "kept") == [
        reason is None for reason in expected.values()
    ]
    assert collect_by_doc_id(result, "base_failed") == [
        reason in ("too_short", "repeated_words") for reason in expected.values()
    ]


def test_chunk_ratios_detect_low_quality_text_missed_by_document_ratio(spark):
    rng = Random(2)
    prose = " ".join(topics["execmodel"].split())[:8000]
    texts = [
        prose + random_base64(rng, 5000),
        prose + padded_lines(70),
        prose + random_base64(rng, 500),
    ]
    result = evaluate_quality(documents(spark, texts))
    assert result.filter(
        "compression_ratio NOT BETWEEN least_ratio AND greatest_ratio"
    ).isEmpty()
    assert collect_by_doc_id(result, "rejection") == [
        "incompressible",
        "repetitive",
        None,
    ]


def test_real_prose_of_any_length_stays_within_compression_bands(spark):
    prose = [template.text for template in DEFAULT_TEMPLATES] + [
        topics["execmodel"],
        topics["types"],
    ]
    texts = [
        text[:size]
        for text in prose
        for size in (100, 300, 1000, 3000, 10_000, 30_000)
        if len(text) >= size
    ]
    result = evaluate_quality(
        documents(spark, texts), QualityRules(fewest_words=0, most_repeated_percent=100)
    )
    assert len(texts) > 60 and sorted_rows(result.filter("NOT kept"), "text") == []


def high_entropy_prose(rng, n_words):
    """Generate synthetic CJK text, which has higher entropy per character than Latin text."""
    chars = [chr(0x4E00 + 2 * index) for index in range(9000)]
    return " ".join(
        "".join(rng.choices(chars, k=rng.randint(3, 12))) for _ in range(n_words)
    )


def test_fitted_bands_match_reference_quantiles_and_accept_text_rejected_by_defaults(
    spark,
):
    rng = Random(4)
    train_texts = [high_entropy_prose(rng, rng.randint(30, 900)) for _ in range(60)]
    rules = fit_bands(
        documents(spark, [*train_texts, train_texts[0], None, ""]).selectExpr(
            "*", "1 AS band_0"
        ),
        tail=0.1,
    )
    for band in rules.bands[:5]:
        chunks = [
            bytes(chunk)
            for text in [*train_texts, train_texts[0]]
            for chunk in batched(text.encode(), band.size)
        ]
        ratios = [
            (len(zstandard.compress(chunk, 3)) - 9) / band.size
            for chunk in chunks
            if len(chunk) == band.size
        ]
        assert band[1:] == pytest.approx(
            np.quantile(ratios, [0.1, 0.9], method="inverted_cdf") * [0.9, 1.1],
            abs=1e-3,
        )
    assert rules.bands[-1].greatest / rules.bands[4].greatest == pytest.approx(
        0.58 / 0.68
    )

    held_out = documents(
        spark,
        [
            *(high_entropy_prose(rng, n_words) for n_words in (40, 200, 600)),
            padded_lines(40),
        ],
    )
    assert collect_by_doc_id(evaluate_quality(held_out, rules), "rejection") == [
        None,
        None,
        None,
        "repetitive",
    ]
    assert "incompressible" in collect_by_doc_id(
        evaluate_quality(held_out), "rejection"
    )
    assert fit_bands(held_out.limit(0)) == QualityRules()


def test_compression_ratio_bounds_are_inclusive(spark):
    text = " ".join(random_words(Random(3), 100))
    ratio = reference_compression(text, QualityRules())[0]
    exact_ratio_rules = QualityRules(bands=(CompressionBand(1, ratio, ratio),))
    assert collect_by_doc_id(
        evaluate_quality(documents(spark, [text]), exact_ratio_rules), "kept"
    ) == [True]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, [None, ""]).selectExpr(
        "*", "'own' AS kept", "'own' AS n_words", "'own' AS other"
    )
    result = evaluate_quality(docs.union(docs))
    assert (
        sorted_rows(result, "kept", "n_words", "compression_ratio", "other")
        == [(False, 0, 1, "own")] * 4
    )
    assert "Exchange" not in executed_plan(result)
    assert sorted_rows(evaluate_quality(docs.limit(0))) == []


def test_document_quality_query_matches_sql_and_keeps_high_quality_documents(
    spark, sample_data
):
    result = document_quality(spark, str(sample_data))
    expected = run_sql(BASE_QUALITY_COUNTS, sample_data)
    assert_same_rows(result.select(*expected.column_names), expected)
    high_quality = result.join(
        read_table(spark, str(sample_data), "labels").filter("quality = 1"), "doc_id"
    )
    assert sorted_rows(
        high_quality.filter("NOT base_failed").select("kept").distinct()
    ) == [(True,)]
