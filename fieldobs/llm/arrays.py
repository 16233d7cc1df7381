"""Vectorised operations on batches of texts and vectors, so that tasks avoid per-word Python loops."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Slices ``data[start:end]`` of a shared array of bytes or code points, in ascending order."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_bytes(cls, values: pa.Array) -> "Spans":
        """Create zero-copy byte spans from an Arrow string or binary array."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        value_bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(value_bytes, bounds[:-1] - bounds[0], bounds[1:] - bounds[0])

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> "Spans":
        offsets = group_offsets(np.fromiter(map(len, texts), np.int64))
        return cls(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
            offsets[:-1],
            offsets[1:],
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def runs(self, mask: np.ndarray) -> tuple["Spans", np.ndarray]:
        """Return the maximal runs where ``mask`` is true within contiguous spans, and the run count per span."""
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = mask[:-1] & mask[1:]
        continues[self.starts] = False
        return self._parts(
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def cut(self, split_after: np.ndarray) -> tuple["Spans", np.ndarray]:
        """Split contiguous spans after each position set in ``split_after``; return the parts and count per span."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.starts] = True
        bounds = np.flatnonzero(is_boundary)
        return self._parts(bounds[:-1], bounds[1:])

    def take(self, selection: np.ndarray) -> "Spans":
        return Spans(self.data, self.starts[selection], self.ends[selection])

    def to_arrow(self) -> pa.Array:
        """Convert byte spans to an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(self), buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte span, deterministic across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.lengths
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_span_ids = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, n_extra_blocks)
        offsets = 8 * (positions_in_group(n_extra_blocks) + 1)
        blocks = (
            windows[self.starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_span_ids] += sum_by_group(
            mix64(blocks + mix64(offsets.astype(np.uint64))), n_extra_blocks
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def _parts(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple["Spans", np.ndarray]:
        return Spans(self.data, starts, ends), np.searchsorted(
            starts, self.ends
        ) - np.searchsorted(starts, self.starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each overlapping pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of values along the first axis. An empty group sums to zero."""
    is_nonempty = sizes > 0
    nonempty_sums = np.add.reduceat(values, group_offsets(sizes)[:-1][is_nonempty])
    sums = np.zeros((len(sizes), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def is_first(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_first(sorted_values)]


def lookup_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def iter_groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct integer keys and the indices where each occurs, both in ascending order."""
    if len(keys) and keys.min() >= 0:
        # Downcast the keys, since NumPy uses a linear-time radix sort for narrow integer types.
        keys = keys.astype(np.min_scalar_type(keys.max()))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(is_first(keys[order]))
    return zip(keys[order[group_starts]].tolist(), np.split(order, group_starts[1:]))


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with total size at most ``limit``; an oversized item gets its own slice."""
    offsets, start = group_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


@cache
def letters() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(_all_characters())


@cache
def letters_and_digits() -> np.ndarray:
    return np.strings.isalnum(_all_characters())


def extract_lowercase_words(
    texts: pa.Array, char_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words (runs of characters set in ``char_table``) as Arrow binaries, and the count per text."""
    lowercased = Spans.of_bytes(pc.utf8_lower(texts))
    words, word_counts = lowercased.runs(
        _character_byte_mask(char_table, lowercased.data)
    )
    return words.to_arrow(), word_counts


def _character_byte_mask(char_table: np.ndarray, utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes whose code point is set in ``char_table``. The input must be valid UTF-8."""
    mask = char_table[utf8]
    non_ascii = np.flatnonzero(utf8 >= 0x80)
    code_points = Spans.of_code_points([utf8[non_ascii].tobytes().decode()]).data
    mask[non_ascii] = np.repeat(
        char_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return mask


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
