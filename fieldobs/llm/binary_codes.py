"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik 2011), for multi-index hashing.

Each bit is the sign of a PCA projection after a learned rotation that moves the vectors close to the vertices of a
hypercube. This makes the bits balanced and stable. High-variance components are scaled down first: they separate
topics, and would otherwise give all vectors in a topic nearly the same code.

Each code is split into substrings, and each substring is the key of one hash table (Norouzi, Punjani and Fleet 2012).
Substring length and table count are tuned on a sample, so that few dissimilar vectors collide, regardless of
clustering, while similar vectors collide in at least one table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from fieldobs.llm.arrays import mix64, group_indices, positions_in_group

CODE_BITS = 512
CODE_WORDS = CODE_BITS // 64

_MAX_AXES = 256
_ITERATIONS = 12

# Substring length is chosen so that a vector shares its bucket with about this many dissimilar vectors.
_TARGET_BUCKET_SIZE = 64

# If more tables would be needed, substrings are shortened instead, which is slower but preserves recall.
_MAX_TABLES = 256

_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class Coder:
    """Binary encoder. Nearly all similar pairs are within Hamming distance ``radius`` and match on one of ``masks``."""

    mean: np.ndarray
    projection: np.ndarray
    masks: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls,
        sample: pa.ListArray,
        dim: int,
        population: int,
        threshold: float,
        recall: float,
    ) -> "Coder":
        """Fit on a sample to reach ``recall`` for pairs at cosine ``threshold`` among ``population`` vectors.

        Half of the sample is used for training. Recall is estimated by rotating the held-out half to exactly that
        similarity. The target must be met both for random directions and along differences between sampled vectors.
        """
        rng = np.random.default_rng(0)
        sampled = to_unit_vectors(sample, max(dim, 2))
        # Add a few random unit vectors so that mean-centring doesn't collapse a tiny or skewed sample to zero.
        synthetic = _l2_normalize(rng.standard_normal((2, 8, sampled.shape[1])))
        train, held_out = (
            np.vstack(parts) for parts in zip((sampled[::2], sampled[1::2]), synthetic)
        )
        mean = train.mean(axis=0)
        projection = _fit_projection(train - mean, threshold, rng)

        anchors = held_out[rng.integers(len(held_out), size=_TRIAL_PAIRS)]
        noise = rng.standard_normal(anchors.shape)
        # Add jitter so that the difference between two identical vectors still has a direction.
        differences = (
            np.subtract(*held_out[rng.integers(len(held_out), size=(2, _TRIAL_PAIRS))])
            + 1e-9 * noise
        )
        trial = np.stack(
            [
                anchors,
                *(
                    _rotate_to_cosine(anchors, delta, threshold)
                    for delta in (noise, differences)
                ),
            ]
        )
        codes = _pack_bits((trial - mean) @ projection > 0)
        bit_diffs = codes[1:] ^ codes[0]
        distances = np.bitwise_count(bit_diffs).sum(axis=2)
        # Allocate 10% of the false-negative budget to the Hamming radius and the rest to the hash tables.
        radius = math.ceil(np.quantile(distances, 1 - (1 - recall) / 10, axis=1).max())

        n_bits = _choose_substring_bits(
            _pack_bits((held_out - mean) @ projection > 0), radius, population
        )
        return cls(
            mean,
            projection,
            _select_masks(bit_diffs, n_bits, recall + (1 - recall) / 10, rng),
            radius,
        )

    def codes(self, vectors: pa.ListArray) -> np.ndarray:
        """Encode each vector as a row of ``CODE_WORDS`` 64-bit words."""
        return _pack_bits(
            (to_unit_vectors(vectors, len(self.mean)) - self.mean) @ self.projection > 0
        )

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per table, hashing each code's substring together with the table's mask."""
        keys = [
            mix64((codes & mask) + mix64(mask + np.uint64(1))).sum(axis=1)
            for mask in self.masks
        ]
        return np.array(keys, np.uint64).reshape(-1, len(codes))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(left), len(right)), np.int16)
    for a, b in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(a[:, None] ^ b)
    return distances


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return unit vectors of dimension ``dim``. Shorter inputs are zero-padded; longer ones wrap and are summed."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    flat_indices = group_indices(lengths) * dim + positions_in_group(lengths) % dim
    return _l2_normalize(
        rescale_rows(
            np.bincount(flat_indices, values, len(vectors) * dim).reshape(-1, dim)
        )
    )


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 by a power of two, which is exact and keeps its squares in float range."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _fit_projection(
    centred: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Fit a projection matrix with one column per bit, scaling principal components down to a variance cap.

    The cap is set so that the components below it explain a tenth of the total variance. It is never lower than the
    per-component variance added by a rotation to cosine ``threshold``, as that would only amplify such perturbations.
    """
    variances, axes = (
        part[..., -_MAX_AXES:]
        for part in np.linalg.eigh(centred.T @ centred / len(centred))
    )
    variance_cap = variances[
        np.searchsorted(np.cumsum(variances), 0.1 * variances.sum())
    ]
    axes = axes / np.sqrt(
        np.maximum(variances, max(variance_cap, (1 - threshold**2) / len(axes)))
    )
    rotations = [
        _fit_rotation(centred @ axes, rng)
        for _ in range(math.ceil(CODE_BITS / len(variances)))
    ]
    return axes @ np.hstack(rotations)[:, :CODE_BITS]


def _fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        # Regularise towards the previous rotation so that it stays random in directions the points don't span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _rotate_to_cosine(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    directions = directions - unit_vectors * (directions * unit_vectors).sum(
        axis=1, keepdims=True
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * _l2_normalize(directions)


def _choose_substring_bits(codes: np.ndarray, radius: int, population: int) -> int:
    """Estimate the shortest substring length that meets the target bucket size from sampled pairs beyond ``radius``."""
    distance_pmf = (
        np.bincount(hamming_distances(codes, codes).ravel(), minlength=CODE_BITS + 1)
        / len(codes) ** 2
    )
    match_prob = 1 - np.arange(CODE_BITS + 1) / CODE_BITS
    sizes = (
        population * (distance_pmf * match_prob**n_bits)[radius + 1 :].sum()
        for n_bits in range(1, CODE_BITS)
    )
    return next(
        (n_bits for n_bits, size in enumerate(sizes, 1) if size <= _TARGET_BUCKET_SIZE),
        CODE_BITS,
    )


def _select_masks(
    bit_diffs: np.ndarray, max_bits: int, recall: float, rng: np.random.Generator
) -> np.ndarray:
    """Select just enough masks to reach ``recall`` on the trial pairs. Fall back to one table with a single bucket."""
    for n_bits in range(max_bits, 0, -1):
        masks = []
        matched = np.zeros(bit_diffs.shape[:2], bool)
        for mask in islice(_iter_substring_masks(n_bits, rng), _MAX_TABLES):
            masks.append(mask)
            matched |= ~(bit_diffs & mask).any(axis=2)
            if matched.mean(axis=1).min() >= recall:
                return np.array(masks)
    return np.zeros((1, CODE_WORDS), np.uint64)


def _iter_substring_masks(
    n_bits: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield masks that split the code into disjoint substrings, repeating indefinitely with new bit permutations."""
    while True:
        substring_ids = rng.permutation(CODE_BITS) // n_bits
        yield from _pack_bits(substring_ids == np.arange(CODE_BITS // n_bits)[:, None])
