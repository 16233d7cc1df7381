"""Lexicon-based toxicity scoring with fuzzy matching and context-dependent weights.

The lexicon, its term weights and the calibration curve from evidence to probability are learned from labelled texts.
A fuzzy match counts only if its context supports it, and never if the word is in the **background vocabulary**:
dictionary words, plus words that the corpus commonly uses in benign contexts. A text is scored by its most toxic
window, so surrounding benign text neither masks abuse nor accumulates into a false positive.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    xxhash64,
)

from fieldobs.llm.arrays import Spans
from fieldobs.llm.lexicon import NO_MATCH, STEM_MARK, LexiconMatcher
from fieldobs.llm.shingles import shingle_sets
from fieldobs.llm.sightings import TokenizedTexts, Sightings
from fieldobs.llm.workers import (
    configure_text_session,
    read_tokenizer_file,
    text_slices,
    temp_column_name,
    sanitize_text,
    with_text_columns,
)
from fieldobs.sources.scratch import materialize

_STEM_LENGTHS = range(3, 9)

# Toxicity odds ratio that a term, or its uncertain matches, must exceed to get a nonzero weight.
_MIN_ODDS_RATIO = 4

# Signature size (the smallest shingle hashes are kept), words per shingle, and the quantile of shingle document
# frequency that estimates a near-duplicate cluster's size. Texts sharing about 3/8 of their shingles are near duplicates.
_SIGNATURE_SHINGLES = 32
_SIGNATURE_WORDS = 5
_CROWD_QUANTILE = 0.65

# Fixed-point scales for sample weights and term counts, so that sums don't depend on aggregation order.
_SHARE_STEPS, _USE_STEPS = 2**24, 2**8

# Minimum benign occurrences for a word to be common, as a count and as a fraction of all matches of its term.
# The fraction also bounds the number of common words per term.
_FEWEST_INNOCENT_USES = 2
_LEAST_INNOCENT_SHARE = 0.001

# Toxic and benign pseudocounts for each term and match type.
_PRIOR_TOXIC, _PRIOR_CLEAN = 1.8, 0.2

# Prior intercept and slope of the calibration curve.
_PRIOR_CURVE = np.array([-4.0, 1.0])


@dataclass
class ToxicityModel:
    """A fitted toxicity model. ``weights`` has one row per term: the weights of a confident and an uncertain match."""

    terms: list[str]
    background: frozenset[str]
    weights: np.ndarray
    curve: np.ndarray
    windows: Sequence[int]

    @cached_property
    def matcher(self) -> LexiconMatcher:
        return LexiconMatcher(self.terms)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.curve[0] + self.curve[1] * self.evidence(texts))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum total match weight in any window, averaged over the window sizes.

        Weights are log-odds. A text with n windows has n chances of a false positive, so the top window's odds are
        averaged with even odds for the others, which subtracts about log n.
        """
        tokenized = TokenizedTexts(texts)
        matches = self.suspects(tokenized)
        prefix_sums = np.cumulative_sum(
            self._weights_of(matches) * tokenized.factors(matches), include_initial=True
        )
        positions = tokenized.spaced(matches.places)
        max_sums = np.zeros((len(texts), len(self.windows)))
        window_sums = (
            prefix_sums[np.searchsorted(positions, positions[:, None] + self.windows)]
            - prefix_sums[:-1, None]
        )
        np.maximum.at(max_sums, tokenized.owners[matches.places], window_sums)
        num_windows = np.maximum(tokenized.words_per_text[:, None] / self.windows, 1)
        return (
            max_sums + np.log((1 + (num_windows - 1) * np.exp(-max_sums)) / num_windows)
        ).mean(axis=1)

    def suspects(self, tokenized: TokenizedTexts) -> Sightings:
        """Return the matches with a positive weight, excluding words in the background vocabulary."""
        matches = tokenized.sightings(self.matcher)
        matches = matches.take(self._weights_of(matches) > 0)
        return matches.take(
            np.array(
                [
                    word not in self.background
                    for word in tokenized.spellings(matches.places)
                ],
                bool,
            )
        )

    def _weights_of(self, matches: Sightings) -> np.ndarray:
        return self.weights[matches.terms, matches.doubtful.astype(int)]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    known_terms: Sequence[str] = (),
    dictionary: Collection[str] = (),
    most_examples: int = 10_000,
    windows: Sequence[int] = (32, 64, 128, 256),
    benign_per_toxic: float = 4,
) -> ToxicityModel:
    """Fit a model on up to ``most_examples`` documents, sampled by hash from those labelled 0 or 1 in ``labels``.

    Null ids and other labels are ignored. Rows are deduplicated by id, keeping the longest text. Identical texts count
    once and are toxic if any of their labels is. Near duplicates with the same label share the weight of one example.
    The ``known_terms`` (words, or stems ending in ``*``) are added to the learned terms unless the examples contradict
    them. Without toxic examples they form the entire lexicon.

    The background vocabulary is built from ``dictionary`` and from all documents, regardless of their labels.
    Labelled data tends to oversample abuse, so calibration adds ``benign_per_toxic`` benign texts with zero evidence
    per toxic example. ``windows`` are window sizes in words; with several sizes, matches close together score higher.
    """
    configure_text_session(docs.sparkSession)
    examples = _sample_examples(
        docs.select(id_column, text), labels.select(id_column, label), most_examples
    )
    terms = list(
        dict.fromkeys(
            [*(term.lower() for term in known_terms), *_learn_terms(examples)]
        )
    )
    benign_words = _find_common_benign_words(
        docs.select(sanitize_text(text).alias("text")), terms
    )
    background = _find_near_matches(
        terms, [*benign_words, *(word.lower() for word in dictionary if word)]
    )
    model = ToxicityModel(
        terms, background, np.ones((len(terms), 2)), _PRIOR_CURVE, windows
    )
    model = replace(model, weights=_fit_term_weights(examples, model))
    return replace(
        model, curve=_fit_calibration_curve(examples, model, benign_per_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", name: str = "toxicity"
) -> DataFrame:
    """Add the column ``name`` with the probability that the text is toxic, based on its most toxic window.

    Null and empty texts score as benign. No shuffle is needed, duplicate rows are preserved, and empty input gives
    empty output. An existing column called ``name`` is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        text,
        f"{name} double",
        lambda texts: [broadcast_model.value.scores(texts)],
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, *, text: str = "text"
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns unchanged."""
    score_column = temp_column_name()
    return (
        score_toxicity(docs, model, text=text, name=score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


def read_dictionary(path: str | None = None) -> list[str]:
    """Read the whole words from a tokenizer file with an end-of-word suffix, by default ``word_bpe_49k.json``."""
    model = json.loads(read_tokenizer_file(path, "word_bpe_49k.json"))["model"]
    if not (suffix := model.get("end_of_word_suffix")):
        raise ValueError(
            "This tokenizer doesn't mark word ends, so its pieces can't serve as a dictionary"
        )
    return [
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    ]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct texts, each with an ``id``, a ``toxic`` label and a sample weight in ``share``."""
    sampled_labels = (
        labels.toDF("id", "toxic")
        .withColumn("toxic", col("toxic").try_cast("int"))
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    texts = materialize(
        docs.toDF("id", "text")
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(expr("max(struct(octet_length(text), text)).text AS text"))
        .groupBy(sanitize_text("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("id", xxhash64("text"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    cluster_sizes = materialize(
        with_text_columns(texts, "text", "signature array<long>", _compute_signatures)
        .selectExpr("id", "toxic", "explode(signature) AS shingle")
        .selectExpr("id", "count(*) OVER (PARTITION BY toxic, shingle) AS holders")
        .groupBy("id")
        .agg(
            expr(
                f"percentile_disc({_CROWD_QUANTILE}) WITHIN GROUP (ORDER BY holders) AS crowd"
            )
        )
    )
    sample_weight = ceil(_SHARE_STEPS / coalesce("crowd", lit(1))) / _SHARE_STEPS
    return texts.join(broadcast(cluster_sizes), "id", "left").select(
        "id", "text", "toxic", sample_weight.alias("share")
    )


def _compute_signatures(texts: pa.Array) -> list[list[np.ndarray]]:
    return [
        [
            shingles[:_SIGNATURE_SHINGLES].view(np.int64)
            for shingles in shingle_sets(texts, _SIGNATURE_WORDS)
        ]
    ]


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Apply term frequency saturation. Abuse is repetitive, so repeats in an example count with diminishing weight."""
    return np.round(_USE_STEPS * 3 * counts / (counts + 2)) / _USE_STEPS


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"term": pa.string(), "uses": pa.float64(), "toxic": pa.float64()}
    )
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            examples, total_counts, toxic_counts = (
                batch[chunk],
                defaultdict(float),
                defaultdict(float),
            )
            weighted_labels = zip(
                examples["share"].to_pylist(), examples["toxic"].to_pylist()
            )
            for (sample_weight, is_toxic), terms in zip(
                weighted_labels,
                TokenizedTexts(examples["text"]).possible_terms(_STEM_LENGTHS),
            ):
                for term, count in zip(
                    terms,
                    (
                        sample_weight
                        * _saturate_counts(np.fromiter(terms.values(), float))
                    ).tolist(),
                ):
                    total_counts[term] += count
                    if is_toxic:
                        toxic_counts[term] += count
            columns = [
                list(total_counts),
                list(total_counts.values()),
                [toxic_counts.get(term, 0.0) for term in total_counts],
            ]
            yield pa.record_batch(columns, schema=schema)


def _learn_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems significantly associated with toxic examples, most significant first."""
    term_counts = materialize(
        examples.mapInArrow(_count_terms, "term string, uses double, toxic double")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .selectExpr("*", "uses - toxic AS clean")
    )
    base_rate, num_terms = term_counts.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(uses) + 2), 0.5)", "count(*)"
    ).first()
    toxic_llr = f"toxic * ln(toxic / uses / {base_rate})"
    clean_llr = f"clean * ln(clean / uses / {1 - base_rate})"
    significant_terms = (
        term_counts.filter(
            f"toxic > clean * {_MIN_ODDS_RATIO * base_rate / (1 - base_rate)}"
        )
        .selectExpr(
            "term", f"{toxic_llr} + if(clean > 0, {clean_llr}, 0) AS significance"
        )
        .filter(f"significance >= ln({num_terms})")
        .collect()
    )
    significant_terms.sort(
        key=lambda row: (
            -row.significance,
            row.term.endswith(STEM_MARK),
            -len(row.term),
            row.term,
        )
    )
    return _drop_overlapping_terms(row.term for row in significant_terms)


def _drop_overlapping_terms(terms: Iterable[str]) -> list[str]:
    """When a term and one of its stems both appear, keep only the first, since they match the same words."""
    selected_terms: dict[str, None] = {}
    covered_stems: set[str] = set()
    for term in terms:
        stems = [
            term[:length] + STEM_MARK for length in _STEM_LENGTHS if len(term) > length
        ]
        if term not in covered_stems and selected_terms.keys().isdisjoint(stems):
            selected_terms[term] = None
            covered_stems.update(stems)
    return list(selected_terms)


def _find_common_benign_words(texts: DataFrame, terms: list[str]) -> list[str]:
    """Return the words with uncertain matches that are common in the corpus and mostly occur in benign contexts."""
    schema = pa.schema(
        {"term": pa.int64(), "word": pa.string(), "innocent": pa.bool_()}
    )

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                tokenized = TokenizedTexts(batch["text"][chunk])
                matches = tokenized.sightings(matcher)
                yield pa.record_batch(
                    [
                        matches.terms,
                        tokenized.spellings(matches.places),
                        tokenized.factors(matches) == 0,
                    ],
                    schema,
                )

    word_counts = materialize(
        texts.mapInArrow(extract_matches, "term long, word string, innocent boolean")
        .groupBy("term", "word")
        .agg(F.count("*").alias("uses"), count_if("innocent").alias("innocent"))
    )
    term_totals = word_counts.groupBy("term").agg(F.sum("uses").alias("total"))
    min_count_expr = (
        f"greatest({_FEWEST_INNOCENT_USES}, {_LEAST_INNOCENT_SHARE} * total)"
    )
    benign_words = word_counts.join(broadcast(term_totals), "term").filter(
        f"2 * innocent > uses AND innocent >= {min_count_expr}"
    )
    return [row.word for row in benign_words.select("word").collect()]


def _find_near_matches(terms: list[str], words: list[str]) -> frozenset[str]:
    """Return the alphabetic words that fuzzy-match a term, excluding the term itself and its suffixed forms."""
    words = list(filter(str.isalpha, words))
    matches = zip(words, *LexiconMatcher(terms).match(Spans.of_code_points(words)))
    return frozenset(
        word
        for word, index, edits in matches
        if index != NO_MATCH and edits and not word.startswith(terms[index])
    )


def _fit_term_weights(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Estimate the log odds ratio of toxicity for each term and match type.

    Ratios up to ``_MIN_ODDS_RATIO`` get zero weight. An uncertain match never outweighs a confident match of its term.
    """

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                tokenized = TokenizedTexts(batch["text"][chunk])
                matches = model.suspects(tokenized)
                matches = matches.take(tokenized.factors(matches) >= 1)
                feature_ids = 2 * matches.terms + matches.doubtful
                packed_keys, counts = np.unique(
                    tokenized.owners[matches.places] << 32 | feature_ids,
                    return_counts=True,
                )
                labels, sample_weights = (
                    batch[name][chunk].take(packed_keys >> 32)
                    for name in ("toxic", "share")
                )
                counts = sample_weights.to_numpy() * _saturate_counts(counts)
                yield pa.record_batch(
                    {"cell": packed_keys % 2**32, "toxic": labels, "uses": counts}
                )

    counts = np.tile([_PRIOR_CLEAN, _PRIOR_TOXIC], (2 * len(model.terms), 1))
    match_counts = examples.mapInArrow(
        count_matches, "cell long, toxic int, uses double"
    )
    for feature_id, label, count in (
        match_counts.groupBy("cell", "toxic").sum("uses").collect()
    ):
        counts[feature_id, label] += count
    class_totals = dict(examples.groupBy("toxic").sum("share").collect())
    prior_odds = (class_totals.get(1, 0) + 1) / (class_totals.get(0, 0) + 9)
    odds_ratios = (counts[:, 1] / counts[:, 0] / prior_odds).reshape(-1, 2)
    return np.minimum.accumulate(
        np.where(odds_ratios > _MIN_ODDS_RATIO, np.log(odds_ratios), 0), axis=1
    )


def _fit_calibration_curve(
    examples: DataFrame, model: ToxicityModel, benign_per_toxic: float
) -> np.ndarray:
    """Fit a logistic regression on the examples' evidence with Newton's method, regularised towards the prior curve."""
    evidence_df = with_text_columns(
        examples, "text", "evidence double", lambda texts: [model.evidence(texts)]
    )
    table = evidence_df.drop("text").toArrow().sort_by("id")
    evidence, labels, sample_weights = (
        np.append(table[name].to_numpy(), 0.0)
        for name in ("evidence", "toxic", "share")
    )
    sample_weights[-1] = benign_per_toxic * labels @ sample_weights
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weighted_features = features.T * sample_weights
    coefficients = _PRIOR_CURVE
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        gradient = weighted_features @ (labels - predicted) - (
            coefficients - _PRIOR_CURVE
        )
        step = np.linalg.solve(
            (weighted_features * predicted * (1 - predicted)) @ features + np.eye(2),
            gradient,
        )
        # Clip the step: evidence values reach the tens, so a large update to the slope would overshoot.
        coefficients = coefficients + step / max(1, np.abs(step * [1, 10]).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
