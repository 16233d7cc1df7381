"""SentencePiece segmentation as the best (Viterbi) path through a lattice, in max-plus arithmetic.

In a unigram model, an edge's weight is its piece's score. In a BPE model, it is 0 if the piece may follow the previous
one and negative infinity otherwise, so the encoding is the only valid path. Every path splits between two bytes that
are never adjacent in any piece. The **words** between these splits are deduplicated per batch and segmented separately.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fieldobs.llm.arrays import (
    Spans,
    group_offsets,
    byte_pairs,
    to_list_array,
    iter_bounded_slices,
    sum_by_group,
)
from fieldobs.llm.lattice import SPACE_MARK, Lattice, Step, Vocabulary, load_processor
from fieldobs.llm.merges import MergeHistories

_LATTICE_BYTES = 2**18

# A byte that never occurs in valid UTF-8.
_SENTINEL_BYTE = b"\xfe"


@dataclass
class PieceModel:
    processor: SentencePieceProcessor
    vocabulary: Vocabulary
    scores: np.ndarray
    merges: MergeHistories | None

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceModel":
        """Load a unigram or BPE model, which must have byte fallback and no user-defined symbols."""
        processor = load_processor(model_path)
        vocabulary = Vocabulary.of(processor)
        piece_to_id = {
            vocabulary.spellings[piece_id].decode(): piece_id
            for piece_id in vocabulary.usable
        }
        if not set("".join(piece_to_id)) <= piece_to_id.keys():
            raise ValueError(
                "The SentencePiece model has pieces that its characters can't spell"
            )
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        if _is_unigram(processor):
            return cls(processor, vocabulary, scores, None)
        merges = MergeHistories.of(piece_to_id, scores)
        return cls(
            processor, replace(vocabulary, usable=merges.reachable), scores, merges
        )

    @cached_property
    def margin(self) -> int:
        """Bytes of context needed on each side of a position to determine which pieces can cover it."""
        return int(self.vocabulary.lengths.max()) + 4

    def normalize(self, text: str) -> bytes:
        return self.processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def segment(self, normalized: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids on the best path through each normalized text."""
        texts = Spans.of_bytes(pa.array(normalized, pa.large_binary()))
        words, words_per_text = texts.cut(self._ends_word(texts.data))
        words = words.to_arrow().dictionary_encode()
        parts = iter_bounded_slices(
            Spans.of_bytes(words.dictionary).lengths, _LATTICE_BYTES
        )
        paths = pa.chunked_array(
            [self._best_paths(words.dictionary[part]) for part in parts],
            pa.list_(pa.int32()),
        )
        token_ids = paths.combine_chunks().take(words.indices)
        return to_list_array(
            token_ids.flatten(),
            sum_by_group(token_ids.value_lengths().to_numpy(), words_per_text),
        )

    def transfer(
        self, text: bytes, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transfer matrix of the chunk ``text[start:stop]`` and the overhangs of its exit states.

        ``text`` includes ``margin`` bytes of context on each side, where available. The state at a boundary is the
        piece that covers the preceding byte, and its overhang is how far past the boundary that piece ends. Entry
        (i, j) is the maximum weight of a path from entry state i to exit state j. Complete words inside the chunk add
        the same constant to every entry, so they are replaced with a single sentinel byte.
        """
        word_starts = np.flatnonzero(self._ends_word(np.frombuffer(text, np.uint8))) + 1
        if len(inner := word_starts[(word_starts > start) & (word_starts < stop)]):
            text, stop = text[: inner[0]] + _SENTINEL_BYTE + text[
                inner[-1] :
            ], stop + 1 - (inner[-1] - inner[0])
        lattice = self.vocabulary.lattice(pa.array([text], pa.large_binary()))
        entry_nodes, entry_ids = self._states(lattice, start)
        lanes = np.arange(len(entry_nodes))
        weights, last_ids = self._unreached((lattice.nodes, len(lanes)))
        weights[entry_nodes, lanes], last_ids[entry_nodes, lanes] = 0, entry_ids

        def to_flat(nodes: np.ndarray) -> np.ndarray:
            return (nodes[:, None] * len(lanes) + lanes).ravel()

        steps = (step for step in lattice.steps() if start <= step[0][0] < stop)
        self._relax(
            (
                (to_flat(a), to_flat(b), np.repeat(ids, len(lanes)))
                for a, b, ids in steps
            ),
            weights,
            last_ids,
        )
        if stop == len(text):
            return weights[[stop]].T, np.zeros(1, np.int64)
        exit_nodes, exit_ids = self._states(lattice, stop)
        return (
            np.where(
                last_ids[exit_nodes] == exit_ids[:, None], weights[exit_nodes], -np.inf
            ).T,
            exit_nodes - stop,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids, skipping ids with no text and replacing invalid UTF-8 bytes with U+FFFD."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self.scores)), flat, self.processor.unk_id()
        )
        data = Spans.of_bytes(self._spellings.take(flat)).data.tobytes()
        bounds = group_offsets(
            sum_by_group(
                self.vocabulary.lengths[flat],
                ids.value_lengths().fill_null(0).to_numpy(),
            )
        )
        prefix = self.normalize("a").removesuffix(b"a")
        return [
            data[start:stop].removeprefix(prefix).decode(errors="replace")
            for start, stop in pairwise(bounds)
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.vocabulary.spellings, pa.large_binary())

    @cached_property
    def _never_joined(self) -> np.ndarray:
        is_boundary = np.ones(2**16, bool)
        is_boundary[
            [
                a << 8 | b
                for piece in self.vocabulary.spellings
                for a, b in pairwise(piece)
            ]
        ] = False
        return is_boundary

    def _ends_word(self, data: np.ndarray) -> np.ndarray:
        return self._never_joined[byte_pairs(data)]

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        lattice = self.vocabulary.lattice(words)
        weights, last_ids = self._unreached(lattice.nodes)
        weights[lattice.firsts] = 0
        self._relax(lattice.steps(), weights, last_ids)

        on_path = np.zeros(lattice.nodes, bool)
        nodes = lattice.lasts
        while len(nodes):
            piece_lengths = self.vocabulary.lengths[last_ids[nodes]]
            on_path[nodes[piece_lengths > 0]] = True
            nodes = (nodes - piece_lengths)[piece_lengths > 0]
        return to_list_array(
            last_ids[on_path].astype(np.int32),
            sum_by_group(on_path, lattice.lasts - lattice.firsts + 1),
        )

    def _unreached(self, shape: int | tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Initialize the best path weight and last piece id of each node, marking all nodes as unreached."""
        return np.full(shape, -np.inf), np.full(
            shape, self.processor.unk_id(), np.int64
        )

    def _relax(
        self, steps: Iterable[Step], weights: np.ndarray, last_ids: np.ndarray
    ) -> None:
        weights = weights.reshape(-1)
        last_ids = last_ids.reshape(-1)
        for sources, targets, pieces in steps:
            if self.merges:
                allowed = np.flatnonzero(
                    self.merges.may_follow(last_ids[sources], pieces)
                )
                targets = targets[allowed]
                pieces = pieces[allowed]
                candidate_weights = weights[sources[allowed]]
            else:
                candidate_weights = weights[sources] + self.scores[pieces]
            improved = np.flatnonzero(candidate_weights > weights[targets])
            targets = targets[improved]
            weights[targets], last_ids[targets] = (
                candidate_weights[improved],
                pieces[improved],
            )

    def _states(self, lattice: Lattice, boundary: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end nodes and ids of pieces covering the byte before a boundary, sorted by start and length."""
        if boundary == 0:
            return np.zeros(1, np.int64), np.array([self.processor.unk_id()])
        covering = (lattice.sources < boundary) & (lattice.targets >= boundary)
        return lattice.targets[covering].astype(np.int64), lattice.pieces[covering]


def boundary_states(transfers: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary of consecutive chunks, including the start of the first.

    Max-plus products are associative, so adjacent matrices are combined in a pairwise tree reduction. On the
    down-sweep, the states at both ends of a product determine the state between its two factors.
    """
    if len(transfers) == 1:
        return [0, 0]
    pairs = list(zip(transfers[::2], transfers[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    parent_states = boundary_states([*products, *transfers[2 * len(pairs) :]])
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(parent_states)):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + parent_states[len(pairs) :]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support, as the library doesn't expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
