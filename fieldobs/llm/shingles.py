"""Word n-gram (shingle) sets and their corpus-wide document frequencies.

Each shingle is represented by a 64-bit hash, which defines the global order. The hash space is partitioned into
**ranges** small enough for one task. Each document's postings are shuffled to their ranges, which compute exact counts
and emit a compact key and a rarity per shingle. Both shuffles carry compressed arrays instead of one row per shingle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length

from fieldobs.llm.arrays import (
    Spans,
    group_offsets,
    iter_groups,
    is_first,
    mix64,
    group_indices,
    lookup_sorted,
    sorted_unique,
)
from fieldobs.llm.packets import Columns, Route, band_width, unpack
from fieldobs.llm.words import IS_WORD_BYTE
from fieldobs.llm.workers import SLICE_BYTES, text_slices

# Approximate amount of input text per hash range and per document shard.
TEXT_BYTES_PER_RANGE = 4 * 2**20

# Rarity of a shingle that occurs in only one document. Rarity is floor(log2(document frequency)).
PRIVATE = 0

# A shingle is hot if it occurs in at least _HOT_IN_SAMPLE sampled documents. Only the top _MOST_HOT are broadcast; any
# shingle beyond that cap accounts for less than a millionth of all occurrences.
_SAMPLED_ONE_IN = 64
_HOT_IN_SAMPLE = 16
_MOST_HOT = 2**20

_POSTINGS = {"ids": np.int64, "shingles": np.uint64}
_RATINGS = {"ids": np.int64, "keys": np.int64, "rarities": np.uint8}

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KEY_FACTOR, _WITHIN_RANGE = 0x9E3779B1, 2**32 - 1


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted hashes.

    A text with fewer than ``ngram_size`` words yields one shingle, or none if it has no words.
    """
    lowered = Spans.of_bytes(pc.ascii_lower(texts))
    words, counts = lowered.runs(IS_WORD_BYTE[lowered.data])
    offsets = group_offsets(counts + ngram_size)
    # Zero padding between texts completes the shingle of a short text.
    padded_hashes = np.zeros(offsets[-1] + ngram_size, np.uint64)
    padded_hashes[np.arange(len(words)) + ngram_size * group_indices(counts)] = (
        words.hashes()
    )
    shingles = np.zeros(offsets[-1], np.uint64)
    for i in range(ngram_size):
        shingles = shingles * _WORD_FACTOR + padded_hashes[i : i + len(shingles)]
    lengths = np.maximum(counts - ngram_size + 1, counts > 0)
    return [
        sorted_unique(shingles[start : start + length])
        for start, length in zip(offsets, lengths)
    ]


def compute_shingle_rarities(
    texts: DataFrame, ngram_size: int, text_bytes_per_range: int
) -> tuple[GroupedData, int]:
    """Compute shingle keys and rarities for a DataFrame with ``id`` and ``text`` columns.

    Return them grouped into shards of whole documents, which ``read_ratings`` unpacks, along with an
    exclusive upper bound below which the keys are uniformly distributed.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    order = _GlobalOrder(
        math.ceil(total_bytes / text_bytes_per_range),
        *_find_hot_shingles(texts, ngram_size),
    )
    order_bc = texts.sparkSession.sparkContext.broadcast(order)
    band = band_width(order.ranges)
    to_ranges = Route(
        _POSTINGS,
        lambda postings: order_bc.value.counting_range(postings),
        order.ranges,
        band,
    )
    to_shards = Route(
        _RATINGS,
        lambda rarity_columns: order_bc.value.shard_of(rarity_columns),
        order.ranges,
        band,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], 2 * SLICE_BYTES):
                yield to_ranges.pack(_build_postings(batch[row_slice], ngram_size))

    def compute_range_rarities(postings: pa.Table) -> pa.Table:
        return pa.table(
            to_shards.pack(order_bc.value.ratings(unpack(postings, _POSTINGS)))
        )

    rarities_df = to_ranges.grouped(
        texts.mapInArrow(emit_postings, to_ranges.schema)
    ).applyInArrow(compute_range_rarities, to_shards.schema)
    return to_shards.grouped(rarities_df), order.ranges << 32


def read_ratings(shard: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each document's ID, shingle count, and the sorted keys and rarities of its non-``PRIVATE`` shingles."""
    ids, keys, rarities = unpack(shard, _RATINGS).values()
    # Keys are shuffled as small integers, which compress well. An odd multiplier spreads them bijectively over their range.
    keys = (keys & ~_WITHIN_RANGE) | (keys * _KEY_FACTOR & _WITHIN_RANGE)
    for doc_id, doc_rows in iter_groups(ids):
        shared_rows = doc_rows[rarities[doc_rows] != PRIVATE]
        unique_keys, first_indices = np.unique(keys[shared_rows], return_index=True)
        yield doc_id, len(doc_rows) - len(shared_rows) + len(
            unique_keys
        ), unique_keys, rarities[shared_rows[first_indices]]


@dataclass(frozen=True)
class _GlobalOrder:
    """Partitioning metadata: the number of ranges, and the sorted hot shingles with estimated document frequencies."""

    ranges: int
    hot: np.ndarray
    hot_counts: np.ndarray

    def counting_range(self, postings: Columns) -> np.ndarray:
        """Return each posting's target range. Hot shingles need no counting, so they are salted across all ranges."""
        ids = postings["ids"]
        shingles = postings["shingles"]
        ranges = self._range_of(shingles)
        is_hot = lookup_sorted(self.hot, shingles) >= 0
        ranges[is_hot] = self._range_of(
            mix64(shingles[is_hot] + ids[is_hot].view(np.uint64))
        )
        return ranges

    def ratings(self, postings: Columns) -> Columns:
        """Compute keys and rarities for one range. A key packs a shingle's range with an ID unique within that range."""
        keys, rarities = self._rate(postings["shingles"])
        return {"ids": postings["ids"], "keys": keys, "rarities": rarities}

    def shard_of(self, rarity_columns: Columns) -> np.ndarray:
        return self._range_of(mix64(rarity_columns["ids"].view(np.uint64)))

    def _rate(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(shingles)
        group_starts = np.flatnonzero(is_first(shingles[order]))
        unique_shingles = shingles[order[group_starts]]
        counts = np.diff(group_starts, append=len(order))
        hot_indices = lookup_sorted(self.hot, unique_shingles)
        is_hot = hot_indices >= 0
        doc_freqs = counts.copy()
        doc_freqs[is_hot] = self.hot_counts[hot_indices[is_hot]]
        local_ids = np.where(is_hot, hot_indices, len(self.hot) + np.cumsum(counts > 1))

        keys = np.empty(len(order), np.int64)
        rarities = np.empty(len(order), np.uint8)
        keys[order] = np.repeat(
            self._range_of(unique_shingles) << 32 | local_ids * (doc_freqs > 1), counts
        )
        rarities[order] = np.repeat(np.log2(doc_freqs).astype(np.uint8), counts)
        return keys, rarities

    def _range_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.ranges) >> 32).view(np.int64)


def _build_postings(texts: pa.RecordBatch, ngram_size: int) -> Columns:
    sets = shingle_sets(texts["text"], ngram_size)
    return {
        "ids": np.repeat(texts["id"].to_numpy(), list(map(len, sets))),
        "shingles": np.concatenate(sets),
    }


def _find_hot_shingles(
    texts: DataFrame, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find shingles that would cause partition skew. A sample suffices, as they affect load balance but not results."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][row_slice], ngram_size)
                shingles, counts = np.unique(
                    np.concatenate(sets).view(np.int64), return_counts=True
                )
                yield pa.record_batch({"shingle": shingles, "count": counts})

    hot = (
        texts.filter(f"pmod(xxhash64(id), {_SAMPLED_ONE_IN}) = 0")
        .mapInArrow(count_shingles, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .filter(f"count >= {_HOT_IN_SAMPLE}")
        .orderBy(desc("count"), "shingle")
        .limit(_MOST_HOT)
        .toArrow()
    )
    shingles = hot["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], hot["count"].to_numpy()[order] * _SAMPLED_ONE_IN
