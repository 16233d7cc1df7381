"""Toxicity tests: fuzzy lexicon matching, context weighting and held-out accuracy. The insults are synthetic."""

import math
import re
from pydoc_data.topics import topics
from random import Random

import pyarrow as pa
import pytest

from fieldobs.llm import lexicon, queries
from fieldobs.llm.arrays import Spans
from fieldobs.llm.lexicon import LOOK_ALIKES, NO_MATCH, LexiconMatcher, allowed_edits
from fieldobs.llm.queries import TOXIC_FROM, read_table, toxicity_scores
from fieldobs.llm.sightings import (
    TARGETED_WEIGHT,
    QUOTED_WEIGHT,
    SUPPORT_WORDS,
    context_factor,
)
from fieldobs.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from fieldobs.llm.workers import create_small_dataframe
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_texts,
    random_words,
)

INSULTS = ["grobnitz", "flurpwad", "zantwich"]


def distance(word, term):
    """Return the Levenshtein distance. A trailing `*` matches any one character and enables prefix matching."""
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            substitution_cost = (
                term_char not in f"*{word_char}{LOOK_ALIKES.get(word_char, '')}"
            )
            row.append(
                min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + substitution_cost)
            )
    return min(row) if term.endswith("*") else row[-1]


def nearest(word, terms):
    distances = [(distance(word, term), term_id) for term_id, term in enumerate(terms)]
    return min(
        (pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])),
        default=(0, NO_MATCH),
    )


def test_matcher_finds_nearest_term(monkeypatch):
    monkeypatch.setattr(lexicon, "_MOST_STATES", 50)
    terms = ["abé", "abab", "ababé", "bbaa*", "éé*", "abaabbaéab", "aaaaaéaaa"]
    matcher = LexiconMatcher(terms)
    for seed in range(2):
        words = [
            word
            for word in random_texts(
                seed, [*"aaabbéx4", "abaab", "baéab"], 2500, longest=7
            )
            if word
        ]
        term_ids, edits = matcher.match(Spans.of_code_points(words))
        assert list(zip(edits, term_ids)) == [nearest(word, terms) for word in words]


@pytest.mark.parametrize(
    ("before", "after", "factor"),
    [
        ("what a ", " that is", 1),
        ("you are such a ", "!", TARGETED_WEIGHT),
        ("you can ", " the volume", 1),
        ('he wrote "you ', '" and left', QUOTED_WEIGHT),
        ('he wrote "', '."', QUOTED_WEIGHT),
        ("il a dit « ", " » hier", QUOTED_WEIGHT),
        ("the word ", " is rude", QUOTED_WEIGHT),
        ('"fine", said the ', ', "go"', 1),
        ("it's that ", " who can't", 1),
    ],
)
def test_context_factor(before, after, factor):
    assert context_factor(before, after) == factor


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = Random(0), []
    for doc_id in range(400):
        extra_words = (
            rng.choices(INSULTS, k=2)
            if doc_id % 5 == 0
            else ["santwich"] * (doc_id % 7 == 0)
        )
        texts.append(
            " ".join(
                rng.sample(random_words(rng, 60) + extra_words, 60 + len(extra_words))
            )
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (400, None),
        (401, 0),
        (1, 0),
    ]
    docs_df = documents(spark, [*texts, "unlabelled", None])
    return fit_toxicity(
        docs_df, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )


def test_flags_misspelled_abuse_but_not_quotations(spark, model):
    expected = {
        "a GROBNITZ and a flurpwad": True,
        "a gr0bnitz and a flurp*ad": True,
        "you grobnit, you fllurpwad": True,
        "a gr0bn1tz and a f1urpw@d": True,
        "the grobnit and the flurpwax lay by the grobnits": False,
        'the note said "grobnitz" and "flurpwad"': False,
        "a santwich and another santwich": False,
    }
    filler = " ".join(random_words(Random(1), 60))
    scores = collect_by_doc_id(
        score_toxicity(
            documents(spark, [f"{filler} {text}" for text in expected]), model
        ),
        "toxicity",
    )
    assert sorted(model.terms) == sorted(INSULTS)
    assert [score >= TOXIC_FROM for score in scores] == list(expected.values())


def reference_score(text, model):
    matches = []
    words = list(re.finditer(r"[^\W_]+(?:[*@$!][^\W_]+)*", text))
    for pos, word in enumerate(words):
        edits, term_id = nearest(word[0], model.terms)
        if term_id != NO_MATCH and word[0] not in model.background:
            ambiguous = edits > 0 and sum(not char.isalpha() for char in word[0]) != 1
            factor = context_factor(text[: word.start()][-60:], text[word.end() :][:60])
            matches.append(
                (pos, ambiguous, factor, model.weights[term_id, int(ambiguous)])
            )
    anchors = [
        pos
        for pos, ambiguous, factor, _ in matches
        if not ambiguous and factor != QUOTED_WEIGHT
    ]
    match_scores = {
        pos: factor * weight
        for pos, ambiguous, factor, weight in matches
        if not ambiguous
        or factor == TARGETED_WEIGHT
        or any(abs(pos - anchor) <= SUPPORT_WORDS for anchor in anchors)
    }
    evidence = 0
    for width in model.windows:
        window_sums = [
            sum(match_scores.get(pos, 0) for pos in range(start, start + width))
            for start in match_scores
        ]
        n_windows = max(len(words) / width, 1)
        evidence += math.log(
            (math.exp(max(window_sums, default=0)) + n_windows - 1) / n_windows
        ) / len(model.windows)
    return 1 / (1 + math.exp(-model.curve[0] - model.curve[1] * evidence))


def test_scores_match_reference_implementation(spark, model):
    parts = [
        "grobnitz ",
        "grobnit ",
        "flurp*ad ",
        "z4ntw1ck ",
        "santwich ",
        "you ",
        '"',
        ". ",
        "ka " * 4,
        "lo " * 40,
    ]
    texts = random_texts(0, parts, 300, longest=9)
    actual = collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert actual == pytest.approx([reference_score(text, model) for text in texts])


def test_background_words_are_not_treated_as_misspellings(spark):
    docs_df = documents(
        spark,
        ["ripe grobnits for sale", "grobnits grow here", "you grobniz", "you grobniz!"],
    )
    labels_df = docs_df.limit(0).selectExpr("doc_id", "1 AS toxic")
    model = fit_toxicity(
        docs_df,
        labels_df,
        known_terms=["grobnitz"],
        dictionary=["Grabnitz", "grobnitz", "grobnitzy", "a"],
    )
    assert model.background == {"grobnits", "grabnitz"}
    scores = model.scores(pa.array(["your grobnits", "your grabnitz", "you grobniz"]))
    assert list(scores >= TOXIC_FROM) == [False, False, True]


def test_drop_toxic_keeps_edge_cases_and_detects_abuse_at_end_of_long_text(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "grob" * 100_000, "ka lo " * 300_000 + "you grobnitz"]
    filtered_df = drop_toxic(
        documents(spark, texts).selectExpr("*", "'own' AS toxicity"), model, TOXIC_FROM
    )
    assert sorted_rows(filtered_df, "doc_id", "toxicity") == [
        (doc_id, "own") for doc_id in range(len(texts) - 1)
    ]


def test_empty_training_set_uses_only_known_terms(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic"), known_terms=["Grobn*"]
    )
    docs_df = documents(
        spark, ["those grobnitzes", "a flurpwad", "grobn" + "o" * 200_000]
    )
    assert sorted_rows(drop_toxic(docs_df, model, TOXIC_FROM), "doc_id") == [(1,)]
    assert sorted_rows(score_toxicity(empty_df, model)) == []


def test_keeps_all_documents_when_no_term_predicts_labels(spark):
    docs_df = documents(spark, map(str, range(60)))
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 > 0) AS toxic")
    )
    assert drop_toxic(docs_df, model, TOXIC_FROM).count() == 60


def test_fit_deduplicates_examples_by_doc_id(spark):
    rng = Random(2)
    texts = [
        " ".join(random_words(rng, 60) + ["grobnitz"] * 2 * (doc_id % 5 == 0))
        for doc_id in range(100)
    ]
    docs_df = documents(spark, texts)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    duplicate_ids_df = spark.range(300).selectExpr(
        "0L AS doc_id", "'flurpwad ' || id AS text"
    )
    duplicate_labels_df = labels_df.selectExpr("*", "explode(sequence(1, 50)) AS copy")
    with_duplicates = fit_toxicity(
        docs_df.union(duplicate_ids_df), duplicate_labels_df, most_examples=100
    )
    baseline = fit_toxicity(docs_df, labels_df, most_examples=100)
    assert with_duplicates.terms == baseline.terms == ["grobnitz"]
    assert with_duplicates.curve == pytest.approx(baseline.curve)


def test_fit_learns_term_that_only_cooccurs_with_stronger_terms(spark):
    rng, texts = Random(3), []
    for doc_id in range(400):
        extra_words = (
            INSULTS * (doc_id % 5 == 0) + ["quibsnark"] * (doc_id % 10 == 0)
        ) * 2
        texts.append(
            " ".join(
                rng.sample(random_words(rng, 60) + extra_words, 60 + len(extra_words))
            )
        )
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    assert sorted(model.terms) == sorted([*INSULTS, "quibsnark"])
    assert drop_toxic(documents(spark, ["you quibsnark"]), model, TOXIC_FROM).isEmpty()


def test_fit_counts_near_duplicates_as_one_example(spark):
    rng = Random(4)
    benign_words = ["heron", "lapwing", "curlew", "wigeon"]
    texts = [
        random_words(rng, 60) + rng.choices(INSULTS, k=2) * (doc_id % 5 == 0)
        for doc_id in range(400)
    ]
    original = random_words(rng, 60) + [*benign_words, "grobnitz"] * 3
    for _ in range(200):
        edit_positions = rng.sample(range(60), rng.randint(1, 4))
        texts.append(
            [
                random_words(rng, 1)[0] if pos in edit_positions else word
                for pos, word in enumerate(original)
            ]
        )
    docs_df = documents(spark, map(" ".join, texts))
    labels_df = docs_df.selectExpr(
        "doc_id", "int(doc_id % 5 = 0 OR doc_id >= 400) AS toxic"
    )
    with_duplicates = fit_toxicity(docs_df, labels_df)
    baseline = fit_toxicity(docs_df, labels_df.filter("doc_id <= 400"))
    assert sorted(with_duplicates.terms) == sorted(INSULTS)
    assert with_duplicates.weights == pytest.approx(baseline.weights, rel=1e-3)
    assert with_duplicates.curve == pytest.approx(baseline.curve, rel=1e-3)


@pytest.fixture(scope="module")
def corpus_model(spark, sample_data):
    return queries.toxicity_model(spark, str(sample_data.parent / "sf0.1"))


def test_ignores_benign_english_and_flags_abuse_at_any_position(corpus_model):
    expected = {
        "The sum is lower than last year.": False,
        "Move the laser closer to the lens.": False,
        "You can lower the volume here.": False,
        "Did you crash? Mind your lower back, and your crown.": False,
        "You are a lover of idioms; a scam in a slum is no idiom.": False,
        "you m0ron": True,
        "You are such an idiiot": True,
        "what a l0s3r and an 1d10t": True,
        "harmless " * 10_000 + "you stupid worthless idiot": True,
    }
    assert list(corpus_model.scores(pa.array(list(expected))) >= TOXIC_FROM) == list(
        expected.values()
    )
    assert corpus_model.scores(pa.array(list(topics.values()))).max() < TOXIC_FROM


def test_held_out_precision_and_recall(spark, sample_data, corpus_model, monkeypatch):
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: corpus_model)
    data_dir = str(sample_data.parent / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert scored_df.filter("predicted = 1").selectExpr("avg(toxic)").first()[0] > 0.97
    # Low-quality documents may keep their source text's toxic label without containing its abusive words.
    assert scored_df.filter("toxic = 1").selectExpr("avg(predicted)").first()[0] >= 0.95
    assert (
        scored_df.filter("toxic = 1 AND quality = 1")
        .selectExpr("avg(predicted)")
        .first()[0]
        > 0.98
    )
