"""Text quality filters based on simple counts and compression ratio bands.

Prose of a given length has a fairly stable Zstandard compression ratio. Text that compresses far better is repetitive,
and text that barely compresses is encoded data or noise. Short texts compress worse than long ones, so the limits
depend on length. They apply to the whole text and to fixed-size chunks, which expose low-quality sections that the
whole-text ratio would average out.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, when

from fieldobs.llm.arrays import (
    Spans,
    to_list_array,
    group_indices,
    positions_in_group,
    sum_by_group,
)
from fieldobs.llm.words import Words, factorize_pairs, factorize_per_text
from fieldobs.llm.workers import with_text_columns

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, least_ratio double, greatest_ratio double,
    repetitive_share double, incompressible_share double"""


class CompressionBand(NamedTuple):
    """Expected range of the compression ratio (compressed / original) for prose of ``size`` bytes."""

    size: int
    least: float
    greatest: float


# At level 3, Latin-script prose has a ratio of about 0.6 at 512 bytes, 0.45 at 4 KiB and 0.3 to 0.4 beyond 64 KiB. The
# bands leave a margin on both sides for other scripts, or ``fit_bands`` can refit them. Base64 noise stays above 0.75.
PROSE_BANDS = (
    CompressionBand(32, 0.60, 1.50),
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(512, 0.25, 0.90),
    CompressionBand(2048, 0.18, 0.74),
    CompressionBand(8192, 0.14, 0.68),
    CompressionBand(65_536, 0.10, 0.62),
    CompressionBand(2**20, 0.08, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated on log size between ``bands`` and clamped outside them.

    A text fails the base rules if it has fewer than ``fewest_words`` words, or if more than ``most_repeated_percent``
    of its words fall in a repeated n-gram of ``repeat_window`` words. At most a fraction ``most_outside`` of its bytes
    may be in chunks below their band, and likewise above.
    """

    fewest_words: int = 20
    repeat_window: int = 8
    most_repeated_percent: int = 30
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    most_outside: float = 0.2

    def __post_init__(self) -> None:
        sizes = [band.size for band in self.bands]
        if (
            not sizes
            or sizes != sorted(set(sizes))
            or min(self.repeat_window, self.chunk_bytes, sizes[0]) < 1
        ):
            raise ValueError(
                "Bands must ascend in size, and all sizes and the repeat window must be positive"
            )

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratio for each size."""
        band_sizes, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(band_sizes), min_ratios), np.interp(
            log_sizes, np.log(band_sizes), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules | None = None, *, text: str = "text"
) -> DataFrame:
    """Add whole-text quality metrics, ``base_failed``, a nullable ``rejection`` reason and a ``kept`` flag.

    Words are split on ASCII whitespace and compared exactly. The counts are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words``. ``compression_ratio`` must lie between ``least_ratio`` and ``greatest_ratio``, inclusive;
    ``repetitive_share`` and ``incompressible_share`` are the fractions of bytes in chunks below and above their band.
    The rejection reason is the first that applies of 'too_short', 'repeated_words', 'repetitive' and 'incompressible'.

    Null or empty text has counts of 0 and a ratio of 1. Rows are evaluated independently without a shuffle, so
    duplicate rows are preserved and empty input gives empty output. Existing columns with these names are overwritten.
    """
    rules = rules or QualityRules()
    metrics_df = with_text_columns(
        docs, text, _METRICS_SCHEMA, partial(_compute_metrics, rules)
    )
    too_short = col("n_words") < rules.fewest_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.most_repeated_percent * col(
        "n_words"
    )
    below_band = expr("compression_ratio < least_ratio") | (
        col("repetitive_share") > rules.most_outside
    )
    above_band = expr("compression_ratio > greatest_ratio") | (
        col("incompressible_share") > rules.most_outside
    )
    rejection = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(below_band, "repetitive")
        .when(above_band, "incompressible")
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "rejection": rejection,
        "kept": rejection.isNull(),
    }
    return metrics_df.withColumns(result_columns)


def fit_bands(
    reference_docs: DataFrame,
    rules: QualityRules | None = None,
    *,
    text: str = "text",
    tail: float = 0.005,
    margin: float = 0.1,
    min_chunks: int = 20,
) -> QualityRules:
    """Return the rules with bands fitted to trusted reference texts, e.g. for another script or for source code.

    Every text is split into chunks of each band's size. A band spans the ``tail`` to ``1 - tail`` quantiles of the
    chunk ratios, widened by the relative ``margin``. A band with fewer than ``min_chunks`` chunks is scaled by the
    same factors as the previous band. Only histogram counts, in ratio bins of 0.001, are shuffled.

    Null and empty texts yield no chunks. Duplicate rows are each counted, so deduplicate first. Other columns are
    ignored. Empty input leaves the rules unchanged.
    """
    rules = rules or QualityRules()
    band_columns = [f"band_{band_idx}" for band_idx in range(len(rules.bands))]
    schema = ", ".join(f"{name} array<long>" for name in band_columns)
    ratios_df = with_text_columns(
        reference_docs.select(text),
        text,
        schema,
        partial(_chunk_compression_permilles, rules),
    )
    chunks_df = ratios_df.select(posexplode(array(*band_columns))).selectExpr(
        "pos AS band", "explode(col) AS permille"
    )
    histogram = chunks_df.groupBy("band", "permille").count().toPandas()

    bands, scale = [], np.ones(2)
    for band_idx, (size, *limits) in enumerate(rules.bands):
        bins = histogram[histogram["band"] == band_idx]
        if bins["count"].sum() >= max(min_chunks, 1):
            quantiles = np.quantile(
                bins["permille"] / 1000,
                [tail, 1 - tail],
                weights=bins["count"],
                method="inverted_cdf",
            )
            scale = quantiles * [1 - margin, 1 + margin] / np.maximum(limits, 0.001)
        bands.append(CompressionBand(size, *(scale * limits).tolist()))
    return replace(rules, bands=tuple(bands))


def _chunk_compression_permilles(
    rules: QualityRules, batch: pa.Array
) -> list[pa.Array]:
    texts = Spans.of_bytes(batch)
    compressor = zstandard.ZstdCompressor(level=rules.level)
    permilles = []
    for band in rules.bands:
        counts = texts.lengths // band.size
        starts = (
            np.repeat(texts.starts, counts) + positions_in_group(counts) * band.size
        )
        ratios = _compute_compression_ratios(
            Spans(texts.data, starts, starts + band.size), compressor
        )
        permilles.append(
            to_list_array(pa.array(np.rint(1000 * ratios).astype(np.int64)), counts)
        )
    return permilles


def _compute_metrics(rules: QualityRules, batch: pa.Array) -> list[np.ndarray]:
    texts = Spans.of_bytes(batch)
    words = Words.of(texts)
    continuation_bytes = _count_per_text(texts.data & 0xC0 == 0x80, texts)
    return [
        words.per_text,
        sum_by_group(words.spans.lengths, words.per_text) - continuation_bytes,
        _count_per_text(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS]), texts
        ),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(words, rules.repeat_window),
        *_compute_compression_metrics(texts, rules),
    ]


def _count_per_text(mask: np.ndarray, texts: Spans) -> np.ndarray:
    return _count_within(np.flatnonzero(mask), texts)


def _count_within(positions: np.ndarray, spans: Spans) -> np.ndarray:
    return np.searchsorted(positions, spans.ends) - np.searchsorted(
        positions, spans.starts
    )


def _count_duplicate_lines(texts: Spans, words: Words) -> np.ndarray:
    lines, lines_per_text = texts.runs(texts.data != ord("\n"))
    line_ids = factorize_per_text(lines, lines_per_text)
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
    return sum_by_group(
        (is_duplicate & (_count_within(words.spans.starts, lines) > 0)).astype(
            np.int64
        ),
        lines_per_text,
    )


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    An n-gram's ID is derived from two shorter n-grams that cover it. N-grams that cross a text boundary never match.
    """
    ngram_ids, width = words.names, 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        ngram_ids = factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    coverage_deltas = np.zeros(len(words.names) + 1, np.int64)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + ngram_size] -= 1
    return sum_by_group(np.sign(np.cumsum(coverage_deltas[:-1])), words.per_text)


def _compute_compression_metrics(texts: Spans, rules: QualityRules) -> list[np.ndarray]:
    """Return each text's compression ratio, its limits, and the fractions of bytes in chunks below and above their band.

    The last chunk is aligned to the end of the text and overlaps the previous one, so a short remainder does not get
    looser limits.
    """
    compressor = zstandard.ZstdCompressor(level=rules.level)
    counts = -(-texts.lengths // rules.chunk_bytes)
    parent_texts = texts.take(group_indices(counts))
    nominal_starts = (
        parent_texts.starts + positions_in_group(counts) * rules.chunk_bytes
    )
    ends = np.minimum(nominal_starts + rules.chunk_bytes, parent_texts.ends)
    chunks = Spans(
        texts.data, np.maximum(ends - rules.chunk_bytes, parent_texts.starts), ends
    )

    ratios = _compute_compression_ratios(texts, compressor)
    chunk_ratios = np.repeat(ratios, counts)
    is_partial_text = chunks.lengths < parent_texts.lengths
    chunk_ratios[is_partial_text] = _compute_compression_ratios(
        chunks.take(is_partial_text), compressor
    )
    min_ratios, max_ratios = rules.limits(chunks.lengths)
    outlier_bytes = (
        sum_by_group((ends - nominal_starts) * mask, counts)
        for mask in (chunk_ratios < min_ratios, chunk_ratios > max_ratios)
    )
    return [
        ratios,
        *rules.limits(texts.lengths),
        *(size / np.maximum(texts.lengths, 1) for size in outlier_bytes),
    ]


def _compute_compression_ratios(
    spans: Spans, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    """Return compressed size / original size for each span, excluding the overhead of an empty frame."""
    data = memoryview(spans.data)
    frame_overhead = len(compressor.compress(b""))
    sizes = [
        len(compressor.compress(data[start:end]))
        for start, end in zip(spans.starts.tolist(), spans.ends.tolist())
    ]
    return np.where(
        spans.lengths > 0,
        (np.array(sizes) - frame_overhead) / np.maximum(spans.lengths, 1),
        1.0,
    )
