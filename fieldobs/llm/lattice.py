"""Lattices of all possible segmentations of a batch of words under a SentencePiece vocabulary."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fieldobs.llm.arrays import Spans, group_offsets, positions_in_group
from fieldobs.llm.workers import read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Sentinel byte that never occurs in UTF-8. Appended to each word so that no piece crosses a word boundary.
_END_OF_WORD = b"\xff"

Step = tuple[np.ndarray, np.ndarray, np.ndarray]


def load_processor(model_path: str | None) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=read_tokenizer_file(model_path, DEFAULT_MODEL)
    )


@dataclass(frozen=True)
class Lattice:
    """Segmentation graph. Nodes are byte boundaries, ``firsts[w]`` to ``lasts[w]`` for word w, and edges are pieces."""

    nodes: int
    firsts: np.ndarray
    lasts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    step_bounds: np.ndarray

    def steps(self, backwards: bool = False) -> Iterator[Step]:
        """Yield the sources, targets and pieces of the outgoing edges of the 1st, 2nd, ... node of every word.

        Targets are unique within a step, so each step can be vectorised across all words.
        """
        bounds = list(pairwise(self.step_bounds.tolist()))
        for start, stop in reversed(bounds) if backwards else bounds:
            if start < stop:
                yield tuple(
                    edges[start:stop].astype(np.intp)
                    for edges in (self.sources, self.targets, self.pieces)
                )


@dataclass
class Vocabulary:
    """A SentencePiece vocabulary: the bytes of each piece, the non-special piece ids, and the byte fallback ids."""

    spellings: list[bytes]
    usable: list[int]
    byte_ids: np.ndarray

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "Vocabulary":
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                "The SentencePiece model must have byte fallback, so that it can spell any text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        ]
        piece_bytes = [b""] * len(processor)
        for piece in regular_ids:
            piece_bytes[piece] = (
                processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            )
        for byte, piece in enumerate(byte_ids):
            piece_bytes[piece] = bytes([byte])
        return cls(piece_bytes, regular_ids, np.array(byte_ids, np.int32))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.spellings)), np.int32)

    def lattice(self, words: pa.Array, prefix: bytes = b"") -> Lattice:
        """Build the lattice for a binary array of words. Out-of-vocabulary characters use byte fallback."""
        prefix, suffix, separator = (
            pa.scalar(part, words.type) for part in (prefix, _END_OF_WORD, b"")
        )
        text = Spans.of_bytes(
            pc.binary_join_element_wise(prefix, words, suffix, separator)
        )
        sources, pieces = map(np.concatenate, zip(*self._occurrences(text.data)))
        depths = positions_in_group(text.lengths).astype(
            np.min_scalar_type(text.lengths.max(initial=0))
        )[sources]
        order = np.argsort(depths, kind="stable")
        sources, pieces = sources[order], pieces[order]
        targets = sources + self.lengths[pieces]
        step_bounds = group_offsets(np.bincount(depths))
        return Lattice(
            len(text.data),
            text.starts,
            text.ends - 1,
            sources,
            targets,
            pieces,
            step_bounds,
        )

    def _occurrences(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and ids of matching pieces, traversing the trie level by level from every byte at once."""
        children, piece_by_node, is_character = self._trie
        needs_fallback = data != _END_OF_WORD[0]
        starts = np.flatnonzero(needs_fallback)
        nodes, depth = np.zeros(len(starts), np.intp), 0
        while len(starts):
            nodes = children[nodes << 8 | data[depth:][starts]]
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active].astype(np.intp)
            depth = depth + 1
            pieces = piece_by_node[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield starts[matched].astype(np.int32), pieces[matched]
            if depth <= 4:
                character_starts = starts[is_character[nodes]]
                for offset in range(depth):
                    needs_fallback[offset:][character_starts] = False
        yield np.flatnonzero(needs_fallback).astype(np.int32), self.byte_ids[
            data[needs_fallback]
        ]

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-node trie arrays: child per byte (0 if none), terminal piece (-1 if none) and single-character flag."""
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.usable:
            node = 0
            for byte in self.spellings[piece]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        num_nodes = len(edges) + 1
        children = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        children[list(edges)] = list(edges.values())
        piece_by_node = np.full(num_nodes, -1, np.int32)
        is_character = np.zeros(num_nodes, bool)
        piece_by_node[terminal_nodes] = self.usable
        is_character[terminal_nodes] = [
            len(self.spellings[piece].decode()) == 1 for piece in self.usable
        ]
        return children, piece_by_node, is_character
