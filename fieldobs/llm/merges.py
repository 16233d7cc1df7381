"""Express byte-pair encoding (BPE) as a constraint on adjacent pieces, which reduces encoding to a path search.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of
its own text (Berglund and van der Merwe 2023). A pair is valid if no merge across the boundary takes priority
while the two pieces are being merged from their characters.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from fieldobs.llm.arrays import lookup_sorted

_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class MergeHistories:
    """Merge history of each piece: its first and last symbol before each merge step, and the cost of that merge."""

    reachable: list[int]
    costs: np.ndarray
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    mergeable_pairs: np.ndarray
    pair_costs: np.ndarray

    @classmethod
    def of(cls, ids: Mapping[str, int], scores: np.ndarray) -> "MergeHistories":
        """Build histories from piece texts and scores, applying the highest-scoring merge first (leftmost on ties)."""
        cost_by_text = {text: -float(scores[piece]) for text, piece in ids.items()}
        shape = (len(scores), max(map(len, ids)))
        costs = np.full(shape, np.inf, np.float32)
        firsts = np.zeros(shape, np.int32)
        lasts = np.zeros(shape, np.int32)
        firsts[:, 0] = lasts[:, 0] = np.arange(len(scores))
        reachable, merges = [], {}
        for text, piece in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                candidate_costs = [
                    cost_by_text.get(left + right, math.inf)
                    for left, right in pairwise(symbols)
                ]
                best = min(candidate_costs, default=math.inf)
                costs[piece, step], firsts[piece, step], lasts[piece, step] = (
                    best,
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                if best == math.inf:
                    break
                i = candidate_costs.index(best)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if len(symbols) == 1:
                reachable.append(piece)
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    merges[ids[text[:split]] * len(scores) + ids[text[split:]]] = (
                        cost_by_text[text]
                    )
        pairs = sorted(merges)
        return cls(
            reachable,
            costs,
            firsts,
            lasts,
            np.array(pairs),
            np.float32([*map(merges.get, pairs), np.inf]),
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece can follow its left piece. Results are cached in a fixed-size hash table."""
        pairs = left * len(self.costs) + right
        slots = (pairs.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._answers[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            entries[cache_misses] = (
                new_pairs << 1
                | self._seam_holds(*np.divmod(new_pairs, len(self.costs)))
            )[inverse]
            self._answers[slots[cache_misses]] = entries[cache_misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(2**_CACHE_BITS, -1, np.int64)

    def _seam_holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary by replaying both pieces' merges in encoder order."""
        costs = self.costs.ravel()
        firsts = self.first_symbols.ravel()
        lasts = self.last_symbols.ravel()
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self.costs.shape[1]
        right = right * self.costs.shape[1]
        while len(pending):
            boundary_pairs = (
                lasts[left].astype(np.int64) * len(self.costs) + firsts[right]
            )
            boundary_cost = self.pair_costs[
                lookup_sorted(self.mergeable_pairs, boundary_pairs)
            ]
            left_cost, right_cost = costs[left], costs[right]
            invalid = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            is_valid[pending[invalid]] = False
            active = ~invalid & np.isfinite(np.minimum(left_cost, right_cost))
            left_first = left_cost <= right_cost
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_valid
