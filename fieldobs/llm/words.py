"""Split texts on ASCII whitespace and encode the words as integer ids for vectorised comparison of a whole batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fieldobs.llm.arrays import Spans, group_indices

IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``names`` holds one integer id per word, unique to each (text, word)."""

    spans: Spans
    per_text: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, texts: Spans) -> "Words":
        spans, counts_per_text = texts.runs(IS_WORD_BYTE[texts.data])
        return cls(spans, counts_per_text, factorize_per_text(spans, counts_per_text))


def factorize_per_text(spans: Spans, counts_per_text: np.ndarray) -> np.ndarray:
    """Assign 0-based ids in order of first occurrence. Only equal spans within the same text share an id."""
    return factorize_pairs(group_indices(counts_per_text), _names(spans.to_arrow()))


def factorize_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Assign a 0-based id to each distinct pair of ids, in order of first occurrence."""
    return _names(pa.array(left_ids.astype(np.int64) << 32 | right_ids))


def _names(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
