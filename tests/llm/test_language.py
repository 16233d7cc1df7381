"""Test language identification: the forward algorithm against brute-force enumeration, and held-out accuracy."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fieldobs.llm.language import fit_languages, identify_language
from fieldobs.llm.queries import document_languages, read_table
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
)

SYLLABLES = {"aa": "the ing and er", "bb": "sch ung keit ä", "cc": "ко ли на ст"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (" ".join(random_words(rng, 40, parts)), lang)
        for lang, parts in SYLLABLES.items()
        for _ in range(9)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        ("unlabelled words", None),
        rows[0],
        ("thei" * 500, "aa"),
    ]
    return fit_languages(
        create_small_dataframe(spark, rows + edge_case_rows, "text string, lang string")
    )


def piece_ids(model):
    return {
        model.vocabulary.spellings[piece_id].decode(): piece_id
        for piece_id in model.vocabulary.usable
    }


def segmentations(text, ids):
    prefix_lengths = [n for n in range(1, len(text) + 1) if text[:n] in ids]
    return (
        [
            [ids[text[:n]], *rest]
            for n in prefix_lengths
            for rest in segmentations(text[n:], ids)
        ]
        if text
        else [[]]
    )


@pytest.mark.parametrize(
    "word",
    ["a", "theing", "schäkeit", "колина", "internationalization" * 30, "ä" * 200],
)
def test_likelihood_sums_over_all_segmentations(model, word):
    ids = piece_ids(model)
    log_probs = np.log(model.probabilities.astype(float))
    text = f" {word}"
    suffix_scores = {len(text): np.zeros(3)}
    for start in reversed(range(len(text))):
        ends = [
            end
            for end in range(start + 1, min(start + 20, len(text) + 1))
            if text[start:end] in ids
        ]
        suffix_scores[start] = np.logaddexp.reduce(
            [log_probs[ids[text[start:end]]] + suffix_scores[end] for end in ends]
        )
    assert model.log_likelihoods(pa.array(["x" * 99, f"{word}, {word.upper()}"]))[0][
        1
    ] == pytest.approx(2 * suffix_scores[0])


def test_fit_and_prediction_match_brute_force_enumeration(spark):
    rows = [("the other thing", "aa"), ("then there", "aa"), ("die andere sache", "bb")]
    fitted = fit_languages(
        create_small_dataframe(spark, rows, "text string, lang string"), iterations=2
    )
    ids, expected = piece_ids(fitted), np.full(
        fitted.probabilities.shape, 1 / len(fitted.probabilities)
    )
    for _ in range(2):
        counts = np.zeros(expected.shape)
        for word, lang_index in [
            (word, int(lang == "bb")) for text, lang in rows for word in text.split()
        ]:
            paths = segmentations(f" {word}", ids)
            path_probs = np.array([expected[path, lang_index].prod() for path in paths])
            for path, posterior in zip(paths, path_probs / path_probs.sum()):
                np.add.at(counts[:, lang_index], path, posterior)
        pooled_counts = counts.sum(axis=1, keepdims=True) + 1
        expected = (counts + 300 * pooled_counts / pooled_counts.sum()) / (
            counts.sum(axis=0) + 300
        )
    np.testing.assert_allclose(fitted.probabilities, expected, rtol=1e-4)

    word_probs = [
        sum(expected[path].prod(axis=0) for path in segmentations(f" {word}", ids))
        for word in ("the", "die")
    ]
    joint = np.prod(word_probs, axis=0) * [2, 1]
    actual = sorted_rows(
        identify_language(documents(spark, ["The die"]), fitted),
        "lang_pred",
        "lang_score",
    )
    assert actual == [
        (
            fitted.languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum(), rel=1e-4),
        )
    ]


def test_duplicate_rows_do_not_affect_sample_or_priors(spark):
    rng = Random(1)
    rows = [
        (" ".join(random_words(rng, 9, parts)), lang)
        for lang, parts in SYLLABLES.items()
        for _ in range(200)
    ]
    examples_df = create_small_dataframe(spark, rows, "text string, lang string")
    duplicates_df = spark.range(1_000_000).selectExpr(
        f"'{rows[0][0]}' AS text", "'aa' AS lang"
    )
    ranked_df = examples_df.selectExpr(
        "*", "rank() OVER (PARTITION BY lang ORDER BY xxhash64(text)) AS place"
    )
    model_with_duplicates = fit_languages(
        examples_df.union(duplicates_df), examples_per_language=20, iterations=1
    )
    baseline_model = fit_languages(ranked_df.filter("place <= 20"), iterations=1)
    np.testing.assert_allclose(
        model_with_duplicates.probabilities, baseline_model.probabilities, rtol=1e-5
    )
    assert list(model_with_duplicates.priors) == [1 / 3] * 3


def test_ties_resolve_to_first_language(spark, model):
    tied_model = replace(
        model, priors=np.full(3, 1 / 3), probabilities=model.probabilities[:, [0, 1, 1]]
    )
    result_df = identify_language(
        documents(spark, ["schung keitä " * 9] * 2), tied_model
    )
    assert (
        sorted_rows(result_df, "lang_pred", "lang_score")
        == [("bb", pytest.approx(0.5))] * 2
    )


def test_handles_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "and the " * 20 + "schung keitä " * 200_000,
        "коли" * 5000,
        "\U00020000" * 300,
    ]
    result_df = identify_language(
        documents(spark, texts).selectExpr("*", "0 AS lang_pred"), model
    )
    languages = collect_by_doc_id(result_df, "lang_pred")
    scores = collect_by_doc_id(result_df, "lang_score")
    assert [lang == "und" for lang in languages] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert languages[-3:-1] == ["bb", "cc"]
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for lang, score in zip(languages, scores)
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, []).selectExpr("*", "'aa' AS lang")
    model = fit_languages(empty_df, iterations=1)
    assert sorted_rows(identify_language(empty_df, model)) == []
    assert sorted_rows(
        identify_language(documents(spark, ["words"]), model), "lang_pred", "lang_score"
    ) == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, sample_data):
    labels_df = read_table(spark, str(sample_data), "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, str(sample_data))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
