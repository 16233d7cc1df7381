"""Exact token counts for a byte-level BPE tokenizer, computed in a single pass without a shuffle.

The tokenizer splits a text into pre-tokens and encodes each independently, so a text's count is the sum of theirs.
Tasks look up each pre-token in a broadcast table of frequent pre-tokens, then in a per-worker cache, and call the
tokenizer only when both lookups miss.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldobs.llm.arrays import Spans, iter_bounded_slices, sum_by_group
from fieldobs.llm.workers import (
    read_tokenizer_file,
    text_slices,
    sanitize_text,
    with_text_columns,
)
from fieldobs.sources.shipping import ship_package

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_ENTRIES = 2**21
_SAMPLING_TASKS = 8

# Keep batches small because the tokenizer uses far more memory than the size of its input.
_ENCODE_BATCH_BYTES = 2**18

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_NOWHERE, _BEFORE, _BETWEEN = range(3)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text: str = "text",
    table_entries: int = 2**18,
    sampled_documents: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, without truncating or adding special tokens.

    Null and empty texts have zero tokens. The broadcast table holds up to ``table_entries`` of the most frequent
    pre-tokens in a sample of about ``sampled_documents`` texts; neither setting affects the counts. Duplicate rows
    are preserved, empty input gives empty output, and an existing ``n_tokens`` column is replaced.
    """
    ship_package(docs.sparkSession)
    counter = _Counter.of(
        read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER).decode()
    )
    fraction = min(1.0, sampled_documents / max(docs.count(), 1))
    sample_df = (
        docs.select(text)
        .sample(fraction, seed=0)
        .select(sanitize_text(text).alias("text"))
    )
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        replace(
            counter, frequent=_build_length_table(sample_df, counter, table_entries)
        )
    )
    return with_text_columns(
        docs,
        text,
        "n_tokens long",
        lambda texts: [broadcast_counter.value.count(texts)],
    )


class LengthTable:
    """A fixed-size hash table mapping 64-bit hashes to positive lengths. Each key has two candidate slots."""

    def __init__(self, capacity: int) -> None:
        self.keys = np.zeros(2 ** capacity.bit_length(), np.uint64)
        self.lengths = np.zeros(len(self.keys), np.uint8)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the length stored for each key, or 0 for a missing key."""
        primary, secondary = (
            self.lengths[slots] * (self.keys[slots] == keys)
            for slots in self._slots(keys)
        )
        return np.maximum(primary, secondary).astype(np.int64)

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        """Store the lengths that fit in a byte. If both of a key's slots are occupied, an existing entry is evicted."""
        keys = keys[lengths < 256]
        lengths = lengths[lengths < 256]
        primary, secondary = self._slots(keys)
        is_free = self.lengths[primary] == 0
        self._store(primary[is_free], keys[is_free], lengths[is_free])
        collided = self.keys[primary] != keys
        self._store(secondary[collided], keys[collided], lengths[collided])

    def _store(self, slots: np.ndarray, keys: np.ndarray, lengths: np.ndarray) -> None:
        self.keys[slots] = keys
        is_stored = self.keys[slots] == keys
        self.lengths[slots[is_stored]] = lengths[is_stored]

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        signed_keys = keys.view(np.int64)
        return signed_keys & (len(self.keys) - 1), (signed_keys >> 32) & (
            len(self.keys) - 1
        )


@dataclass(frozen=True)
class _Counter:
    """The token counter that is broadcast to workers."""

    definition: str
    breaks: np.ndarray
    frequent: LengthTable

    @classmethod
    def of(cls, definition: str) -> "_Counter":
        return cls(
            definition, _build_safe_split_table(json.loads(definition)), LengthTable(1)
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        spans = Spans.of_bytes(texts)
        breaks = self.breaks[spans.data[:-1].astype(np.uint16) << 8 | spans.data[1:]]
        # Ignore byte pairs that cross the boundary between two texts.
        breaks[spans.ends[(spans.ends > 0) & (spans.ends < len(spans.data))] - 1] = (
            _NOWHERE
        )
        split_after = breaks == _BETWEEN
        split_after[:-1] |= breaks[1:] == _BEFORE
        return spans.cut(split_after)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, counts_per_text = self.pre_tokens(texts)
        keys = pre_tokens.hashes()
        cache = _get_worker_state(self.definition)[1]
        lengths = self.frequent.get(keys)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = cache.get(keys[misses])
        misses = misses[lengths[misses] == 0]

        uncached = pre_tokens.take(misses).to_arrow().dictionary_encode()
        lengths[misses] = self.encoded_lengths(uncached.dictionary)[
            uncached.indices.to_numpy()
        ]
        cache.put(keys[misses], lengths[misses])
        return sum_by_group(lengths, counts_per_text)

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = np.empty(len(pre_tokens), np.int64)
        tokenizer = _get_worker_state(self.definition)[0]
        for chunk in iter_bounded_slices(
            Spans.of_bytes(pre_tokens).lengths, _ENCODE_BATCH_BYTES
        ):
            texts = (
                pre_tokens[chunk]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            lengths[chunk] = list(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )
        return lengths


@lru_cache(maxsize=1)
def _get_worker_state(definition: str) -> tuple[Tokenizer, LengthTable]:
    """Return the tokenizer and the length cache shared by all tasks on a worker."""
    # Each task has one core, and every extra tokenizer thread would keep its own word cache.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, LengthTable(_CACHE_ENTRIES)


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Map each pair of adjacent bytes to the position, if any, where a split leaves the tokenization unchanged.

    It is safe to split before the last whitespace character preceding non-whitespace, and between an ASCII letter or
    digit and punctuation. Other boundaries depend on Unicode tables or on more context and are left to the tokenizer:
    a span containing several pre-tokens is looked up as a single key.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    added_tokens = definition["added_tokens"]
    needs_context = any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        definition["normalizer"]
        or not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or needs_context
    ):
        raise ValueError(
            "The tokenizer must be byte-level BPE that neither normalises text nor adds or strips spaces"
        )

    whitespace = list(string.whitespace.encode())
    punctuation = list(string.punctuation.encode())
    alphanumerics = list((string.ascii_letters + string.digits).encode())
    non_space_lead_bytes = [
        byte for byte in range(0xC2, 0xF5) if byte not in _UNICODE_SPACE_LEAD_BYTES
    ]
    breaks = np.full((256, 256), _NOWHERE, np.uint8)
    breaks[np.ix_(whitespace, alphanumerics + punctuation + non_space_lead_bytes)] = (
        _BEFORE
    )
    breaks[np.ix_(alphanumerics, punctuation)] = _BETWEEN
    for token in added_tokens:
        content = list(token["content"].encode())
        breaks[content[:-1], content[1:]] = breaks[whitespace, content[0]] = breaks[
            content[-1]
        ] = _NOWHERE
    return breaks.ravel()


def _build_length_table(
    sample_df: DataFrame, counter: _Counter, max_entries: int
) -> LengthTable:
    """Build a table of encoded lengths by merging the most frequent pre-tokens from each partition of the sample."""

    def top_counts(counts: pa.Table, *keys: str) -> pa.Table:
        totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"}).sort_by(
            [("count", "descending")]
        )[:max_entries]

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.schema(
            {"pre_token": pa.large_binary(), "count": pa.int64()}
        ).empty_table()
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                chunk_counts = (
                    counter.pre_tokens(batch["text"][chunk])[0]
                    .to_arrow()
                    .value_counts()
                )
                counts = top_counts(
                    pa.concat_tables(
                        [counts, pa.table(chunk_counts.flatten(), counts.schema)]
                    ),
                    "pre_token",
                )
        pre_tokens = counts["pre_token"].combine_chunks()
        keys = Spans.of_bytes(pre_tokens).hashes().view(np.int64)
        lengths = counter.encoded_lengths(pre_tokens)
        yield pa.record_batch(
            {"key": keys, "length": lengths, "count": counts["count"].combine_chunks()}
        )

    partial_counts = (
        sample_df.repartition(_SAMPLING_TASKS)
        .mapInArrow(count_pre_tokens, "key long, length long, count long")
        .toArrow()
    )
    rarest_first = top_counts(partial_counts, "key", "length").sort_by("count")
    table = LengthTable(max_entries)
    table.put(
        rarest_first["key"].to_numpy().view(np.uint64),
        rarest_first["length"].to_numpy(),
    )
    return table
