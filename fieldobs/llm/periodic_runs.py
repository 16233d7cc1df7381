"""Detect and collapse periodic runs of repeated words, as found in looping generations and crawler traps.

Short periods are found by comparing the word sequence with itself at each lag. Longer periods are searched in scales,
each covering (w, 2w]. A minimizer is the minimum of w consecutive hashes of 2w-word n-grams. Within a run, the window
minima recur exactly one period later, and never sooner because each n-gram covers a full period. Two successive equal
minimizers whose distance falls within the scale therefore form a seed, which is extended in both directions by exact
word comparison. A text with no equal minimizers at one scale has no run at a larger one, so ordinary prose is pruned
at the first scale.

Hash collisions cannot cause false positives. A run can only be missed if two different n-grams within it have the same
64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fieldobs.llm.arrays import (
    Spans,
    group_offsets,
    iter_groups,
    is_first,
    to_list_array,
    mix64,
    group_indices,
    sum_by_group,
)
from fieldobs.llm.words import Words
from fieldobs.llm.workers import temp_column_name, with_text_columns

# Periods up to this value are scanned one lag at a time. Must be a power of two.
_MAX_LAG = 8

_OUTPUT_SCHEMA = "runs array<struct<start long, length long, period long>>, collapsed string, n_dropped long"


def find_periodic_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    fewest_periods: int = 4,
    fewest_words: int = 6,
) -> DataFrame:
    """Add each text's periodic ``runs``, its ``collapsed`` text, and the number of words dropped, ``n_dropped``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length`` and
    its smallest ``period``, and cannot be extended in either direction. It spans at least ``fewest_periods`` periods
    and ``fewest_words`` words. Runs may overlap or nest, and are sorted by start, then period. Collapsing drops every
    word in a run after that run's first period, and joins the remaining words with spaces.

    Texts and periods may be of any length. A null or blank text has no runs and collapses to an empty string. There is
    no shuffle: duplicate rows are preserved and empty input gives empty output. Input columns with the same name as an
    added column are overwritten.
    """
    _validate_min_periods(fewest_periods)
    return with_text_columns(
        docs,
        text,
        _OUTPUT_SCHEMA,
        partial(_compute_run_columns, fewest_periods, fewest_words),
    )


def cut_periodic_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    fewest_periods: int = 4,
    fewest_words: int = 6,
) -> DataFrame:
    """Collapse runs in the text column itself, removing each dropped word along with its leading whitespace.

    All other whitespace is preserved, including line and paragraph breaks. Null texts and texts without runs are
    unchanged. All rows are preserved, including duplicates, as are all other columns regardless of their names.
    """
    _validate_min_periods(fewest_periods)
    temp_col = temp_column_name()
    collapsed_df = with_text_columns(
        docs,
        text,
        f"{temp_col} string",
        partial(_collapse_texts, fewest_periods, fewest_words),
    )
    return collapsed_df.withColumn(text, coalesce(temp_col, text)).drop(temp_col)


def _validate_min_periods(fewest_periods: int) -> None:
    if fewest_periods < 4:
        raise ValueError(
            "Minimizers are only sure to repeat in a run of at least 4 periods"
        )


def _collapse_texts(
    fewest_periods: int, fewest_words: int, texts: pa.Array
) -> list[pa.Array]:
    """Collapse the runs in each text, returning null for unchanged texts to avoid sending them back to the JVM."""
    text_spans = Spans.of_bytes(texts)
    words = Words.of(text_spans)
    text_ids = group_indices(words.per_text)
    dropped = np.flatnonzero(
        ~_build_keep_mask(
            *_detect_runs(words.names, text_ids, fewest_periods, fewest_words),
            len(text_ids),
        )
    )
    starts = np.sort(np.concatenate([text_spans.starts, words.spans.ends[dropped]]))
    ends = np.sort(np.concatenate([words.spans.ends[dropped - 1], text_spans.ends]))
    dropped_per_text = np.bincount(text_ids[dropped], minlength=len(texts))
    segments = to_list_array(
        Spans(text_spans.data, starts, ends).to_arrow().cast(pa.string()),
        dropped_per_text + 1,
    )
    return [pc.if_else(dropped_per_text > 0, pc.binary_join(segments, ""), None)]


def _build_keep_mask(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray, num_words: int
) -> np.ndarray:
    """Return a per-word mask that is False for words in any run after that run's first period."""
    deltas = np.bincount(starts + periods, minlength=num_words + 1) - np.bincount(
        ends, minlength=num_words + 1
    )
    return np.cumsum(deltas)[:-1] == 0


def _compute_run_columns(
    fewest_periods: int, fewest_words: int, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    words = Words.of(Spans.of_bytes(texts))
    text_ids = group_indices(words.per_text)
    starts, ends, periods = _detect_runs(
        words.names, text_ids, fewest_periods, fewest_words
    )
    fields = [
        starts - group_offsets(words.per_text)[text_ids[starts]],
        ends - starts,
        periods,
    ]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    keep_mask = _build_keep_mask(starts, ends, periods, len(text_ids))
    kept_per_text = sum_by_group(keep_mask.astype(np.int64), words.per_text)
    kept_words = to_list_array(
        words.spans.take(keep_mask).to_arrow().cast(pa.string()), kept_per_text
    )
    runs_per_text = np.bincount(text_ids[starts], minlength=len(texts))
    return [
        to_list_array(runs, runs_per_text),
        pc.binary_join(kept_words, " "),
        words.per_text - kept_per_text,
    ]


def _detect_runs(
    word_ids: np.ndarray, text_ids: np.ndarray, fewest_periods: int, fewest_words: int
) -> np.ndarray:
    """Return run starts, ends and periods as three rows. Texts share no word ids, so are searched as one sequence."""
    runs = np.hstack([*_scan_by_lag(word_ids), *_scan_by_minimizer(word_ids, text_ids)])
    runs = runs[
        :, runs[1] - runs[0] >= np.maximum(fewest_words, fewest_periods * runs[2])
    ]
    # Multiples of a run's period give the same span (Fine and Wilf 1965), so deduplicate, keeping the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, is_first(runs[0]) | is_first(runs[1])]
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _scan_by_lag(word_ids: np.ndarray) -> Iterator[np.ndarray]:
    for lag in range(1, _MAX_LAG + 1):
        edges = np.flatnonzero(
            np.diff(word_ids[:-lag] == word_ids[lag:], prepend=False, append=False)
        )
        yield np.stack([edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)])


def _scan_by_minimizer(
    word_ids: np.ndarray, text_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield long-period candidate runs. ``hashes`` cover ``width`` words from each of the unpruned ``positions``."""
    positions, hashes, width = (
        np.arange(len(word_ids)),
        word_ids.astype(np.uint64) + 1,
        1,
    )
    while len(hashes) > width:
        positions, hashes, width = (
            positions[:-width],
            mix64(mix64(hashes[:-width]) + hashes[width:]),
            2 * width,
        )
        window = width // 2
        if window < _MAX_LAG:
            continue
        left, right = (
            positions[indices] for indices in _find_minimizer_pairs(hashes, window)
        )
        is_seed = (right - left > window) & (right - left <= width)
        seeds = left[is_seed]
        for period, seed_indices in iter_groups(right[is_seed] - seeds):
            yield _extend_seeds(word_ids, np.sort(seeds[seed_indices]), period)
        is_candidate = (
            np.bincount(text_ids[left], minlength=text_ids[-1] + 1)[text_ids[positions]]
            > 0
        )
        positions, hashes = positions[is_candidate], hashes[is_candidate]


def _find_minimizer_pairs(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of successive minimizers with the same hash. ``window`` must be a power of two."""
    steps = [2**power for power in range(window.bit_length() - 1)]
    minima = np.pad(hashes, window - 1)
    for step in steps:
        minima = np.minimum(minima[:-step], minima[step:])
    for step in steps:
        minima = np.maximum(minima[:-step], minima[step:])
    minimizer_indices = np.flatnonzero(hashes == minima)
    minimizer_indices = minimizer_indices[
        np.argsort(hashes[minimizer_indices], kind="stable")
    ]
    repeats = np.flatnonzero(~is_first(hashes[minimizer_indices]))
    return minimizer_indices[repeats - 1], minimizer_indices[repeats]


def _extend_seeds(word_ids: np.ndarray, seeds: np.ndarray, period: int) -> np.ndarray:
    """Extend ascending seeds to maximal spans with the given period, skipping seeds inside the previous span."""
    spans, i = [], 0
    while i < len(seeds):
        seed = int(seeds[i])
        start = seed - _common_prefix_length(
            word_ids[:seed][::-1], word_ids[: seed + period][::-1]
        )
        end = (
            seed
            + period
            + _common_prefix_length(word_ids[seed:], word_ids[seed + period :])
        )
        spans.append((start, end, period))
        i = max(i + 1, int(np.searchsorted(seeds, end - period)))
    return np.array(spans).T


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    start, limit = 0, min(len(a), len(b))
    while start < limit:
        stop = min(2 * start + 64, limit)
        mismatches = np.flatnonzero(a[start:stop] != b[start:stop])
        if len(mismatches):
            return start + int(mismatches[0])
        start = stop
    return limit
