"""Language identification with one unigram model per language over a fixed SentencePiece vocabulary.

A text's likelihood in a language is the sum over all its segmentations into pieces, computed with the forward
algorithm. Piece probabilities are fitted by expectation maximisation (EM); the vocabulary is never changed.
Words are lowercased runs of letters. Pieces never cross word boundaries, so the likelihood is a product over words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fieldobs.llm.arrays import (
    Spans,
    iter_groups,
    letters,
    extract_lowercase_words,
    iter_bounded_slices,
    sum_by_group,
)
from fieldobs.llm.lattice import Lattice, Vocabulary, load_processor
from fieldobs.llm.workers import (
    configure_text_session,
    create_small_dataframe,
    text_slices,
    sanitize_text,
    with_text_columns,
)
from fieldobs.operators.ordering import top_n_per_group
from fieldobs.sources.scratch import materialize

UNDETERMINED = "und"

# The model has one column per language and is broadcast, so label columns with higher cardinality are rejected.
MAX_LANGUAGES = 1000

# Total pseudocount added to each language, distributed according to the pooled piece frequencies of all languages.
_SMOOTHING_PIECES = 300

_LATTICE_BYTES = 2**17
_LANGUAGE_BATCH_SIZE = 8

# Number of steps after which forward sums are rescaled to 1, well before they could underflow.
_RESCALE_INTERVAL = 16


@dataclass
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood matrix of shape (texts, languages) and the word count of each text."""
        words, words_per_text = extract_lowercase_words(texts, letters())
        words = words.dictionary_encode()
        chunks = iter_bounded_slices(
            Spans.of_bytes(words.dictionary).lengths, _LATTICE_BYTES
        )
        lattices = [
            self.vocabulary.lattice(words.dictionary[chunk], prefix=b" ")
            for chunk in chunks
        ]
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(
            0, len(self.languages) if lattices else 0, _LANGUAGE_BATCH_SIZE
        ):
            language_slice = slice(start, start + _LANGUAGE_BATCH_SIZE)
            probabilities = self.probabilities[:, language_slice].astype(np.float64)
            word_log_probs = np.concatenate(
                [
                    _forward_log_probabilities(lattice, probabilities, lattice.lasts)
                    for lattice in lattices
                ]
            )
            totals[:, language_slice] = sum_by_group(
                word_log_probs.take(words.indices.to_numpy(), axis=0), words_per_text
            )
        return totals, words_per_text

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_likelihoods, words_per_text = self.log_likelihoods(texts)
        log_joint = log_likelihoods + np.log(self.priors)
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = [
            self.languages[best] if count else UNDETERMINED
            for best, count in zip(log_joint.argmax(axis=1), words_per_text)
        ]
        return labels, posteriors * (words_per_text > 0)


def fit_languages(
    examples: DataFrame,
    vocabulary_path: str | None = None,
    *,
    text: str = "text",
    label: str = "lang",
    examples_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on up to ``examples_per_language`` distinct texts per label, sampled by lowest hash.

    Priors are computed from all distinct labelled texts, so duplicate rows have no effect. If there are no labelled
    rows, the model has no languages.
    """
    spark = examples.sparkSession
    configure_text_session(spark)
    vocabulary = Vocabulary.of(load_processor(vocabulary_path))
    labelled = examples.select(col(label).cast("string"), text, xxhash64(text)).toDF(
        "label", "text", "hash"
    )
    distinct_hashes = materialize(
        labelled.filter("label IS NOT NULL").select("label", "hash").distinct()
    )
    label_counts = (
        distinct_hashes.groupBy("label")
        .count()
        .orderBy("label")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values, so it can hardly name languages"
        )

    hash_cutoffs = _find_sample_hash_cutoffs(
        distinct_hashes, dict(label_counts), examples_per_language
    )
    languages = [
        (name, index, hash_cutoffs.get(name))
        for index, (name, _) in enumerate(label_counts)
    ]
    sample = (
        labelled.join(
            broadcast(
                create_small_dataframe(
                    spark, languages, "label string, language long, cut long"
                )
            ),
            "label",
        )
        .filter("hash <= cut")
        .select("language", sanitize_text("text").alias("text"))
        .distinct()
    )
    word_counts = materialize(
        sample.repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(_count_words, "language long, word binary, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
        .repartition(spark.sparkContext.defaultParallelism)
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    probabilities = _smooth_and_normalize(
        np.zeros((len(vocabulary.spellings), len(label_counts)))
    )
    for _ in range(iterations):
        probabilities = _smooth_and_normalize(
            _expected_counts(word_counts, broadcast_vocabulary, probabilities)
        )
    text_counts = np.array([count for _, count in label_counts])
    return LanguageModel(
        vocabulary,
        [name for name, _ in label_counts],
        text_counts / max(text_counts.sum(), 1),
        probabilities,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``lang_score``, its posterior probability.

    Ties go to the first language in code point order. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. There is no shuffle: duplicate rows are preserved and empty input
    returns no rows. Existing columns with either output name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, lang_score double"
    return with_text_columns(
        docs, text, output_schema, lambda texts: broadcast_model.value.predict(texts)
    )


def _find_sample_hash_cutoffs(
    distinct_hashes: DataFrame, label_counts: dict[str, int], sample_size: int
) -> dict[str, int]:
    """Return the maximum of each label's ``sample_size`` lowest hashes.

    Hashes are uniformly distributed, so only the low end of the range needs to be ranked.
    """
    fractions = [
        (name, (2 * sample_size + 64) / count) for name, count in label_counts.items()
    ]
    fractions_df = broadcast(
        create_small_dataframe(
            distinct_hashes.sparkSession, fractions, "label string, share double"
        )
    )
    low_hashes = distinct_hashes.join(fractions_df, "label").filter(
        col("hash") / 2.0**64 + 0.5 <= col("share")
    )
    return dict(
        top_n_per_group(low_hashes, ["label"], ["hash"], sample_size)
        .groupBy("label")
        .max("hash")
        .collect()
    )


def _forward_log_probabilities(
    lattice: Lattice, probabilities: np.ndarray, nodes: np.ndarray | slice
) -> np.ndarray:
    """Return the log of the total probability of all paths to each of ``nodes``, per language."""
    sums, log_scales = (
        np.zeros((lattice.nodes, probabilities.shape[1])) for _ in range(2)
    )
    sums[lattice.firsts] = 1
    # The rescaling window covers every node that is already reached or is an edge source before the next rescale.
    window_offsets = np.arange(
        max((lattice.targets - lattice.sources).max(initial=0), 4 * _RESCALE_INTERVAL)
        + 1
    )
    for step, (sources, targets, pieces) in enumerate(lattice.steps()):
        if step and step % _RESCALE_INTERVAL == 0:
            depth = (
                sources[0] - lattice.firsts[np.searchsorted(lattice.lasts, sources[0])]
            )
            is_active = lattice.lasts - lattice.firsts > depth
            window = np.minimum(
                (lattice.firsts[is_active] + depth)[:, None] + window_offsets,
                lattice.lasts[is_active, None],
            )
            scales = sums[window].max(axis=1, keepdims=True)
            sums[window], log_scales[window] = sums[window] / scales, log_scales[
                window[:, :1]
            ] + np.log(scales)
        sums[targets] = sums.take(targets, axis=0) + sums.take(
            sources, axis=0
        ) * probabilities.take(pieces, axis=0)
    with np.errstate(divide="ignore"):
        return np.log(sums[nodes]) + log_scales[nodes]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, indices in iter_groups(batch["language"].to_numpy()):
            texts = batch["text"].take(indices)
            for chunk in text_slices(texts):
                words, counts = (
                    extract_lowercase_words(texts[chunk], letters())[0]
                    .value_counts()
                    .flatten()
                )
                columns = [
                    np.full(len(words), language),
                    words.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "word", "count"])


def _expected_counts(
    word_counts: DataFrame, vocabulary: Broadcast, probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""
    broadcast_probs = word_counts.sparkSession.sparkContext.broadcast(probabilities)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(broadcast_probs.value.shape)
        for batch in batches:
            for language, indices in iter_groups(batch["language"].to_numpy()):
                words = batch["word"].take(indices)
                counts = batch["count"].to_numpy()[indices]
                for chunk in text_slices(words, _LATTICE_BYTES):
                    lattice = vocabulary.value.lattice(words[chunk], prefix=b" ")
                    piece_counts[:, language] += _backward_expected_counts(
                        lattice, counts[chunk], broadcast_probs.value[:, language]
                    )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(probabilities.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _backward_expected_counts(
    lattice: Lattice, word_counts: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts with a backward pass.

    Each word's count is propagated back from its last node and split across incoming edges by path probability.
    """
    probabilities = probabilities.astype(np.float64)
    log_sums = _forward_log_probabilities(lattice, probabilities[:, None], slice(None))[
        :, 0
    ]
    node_counts = np.zeros(lattice.nodes)
    piece_counts = np.zeros(len(probabilities))
    node_counts[lattice.lasts] = word_counts
    for sources, targets, pieces in lattice.steps(backwards=True):
        edge_counts = (
            node_counts[targets]
            * probabilities[pieces]
            * np.exp(log_sums[sources] - log_sums[targets])
        )
        np.add.at(node_counts, sources, edge_counts)
        np.add.at(piece_counts, pieces, edge_counts)
    return piece_counts


def _smooth_and_normalize(counts: np.ndarray) -> np.ndarray:
    pooled = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + _SMOOTHING_PIECES * pooled / pooled.sum()
    return (smoothed / smoothed.sum(axis=0)).astype(np.float32)
