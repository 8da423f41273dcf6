"""Weighted word shingles, with ProbMinHash signatures and the exact probability Jaccard index.

For weights x and y, the index is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i). It
equals the standard Jaccard index when no shingle repeats (Moulton and Jiang, 2018). Signatures follow Ertl (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import cumulative_offsets
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Bits of each 64-bit draw that select the register. The remaining bits determine the inter-arrival time.
_REGISTER_BITS = 24
# Prevents floating-point error from dropping a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


class ShingleBag(NamedTuple):
    """The sorted hashes of a text's distinct shingles, and the relative frequency of each."""

    shingles: np.ndarray
    weights: np.ndarray

    def digest(self) -> bytes:
        """Return a 128-bit hash of the shingles and weights."""
        return xxhash.xxh3_128_digest(self.shingles.tobytes() + self.weights.tobytes())


def build_shingle_bags(texts: pa.Array, width: int) -> list[ShingleBag]:
    """Build a bag per text, normalizing case and whitespace. A text of at most ``width`` words is a single shingle."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]

    # Zero-pad each text so that a short text still produces one full-width shingle.
    word_counts = words.value_lengths().to_numpy()
    padded = np.insert(hashes, np.repeat(np.cumsum(word_counts), width - 1), 0)
    shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingle_hashes = (
            _mix_hash(shingle_hashes) + padded[offset : offset + len(shingle_hashes)]
        )

    starts = cumulative_offsets(word_counts + width - 1)[:-1]
    sizes = np.maximum(1, word_counts - width + 1)
    histograms = (
        np.unique(shingle_hashes[i : i + n], return_counts=True)
        for i, n in zip(starts, sizes, strict=True)
    )
    return [
        ShingleBag(shingles, counts / counts.sum()) for shingles, counts in histograms
    ]


def minhash_signatures(bags: Sequence[ShingleBag], size: int) -> np.ndarray:
    """Return a signature of ``size`` shingles per bag. Two bags match in a register with probability equal to their index.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival goes to a random
    register, which keeps the earliest shingle. A shingle is dropped once its arrival time exceeds that of every register
    in its bag, so a bag of n shingles needs about n + ``size`` * log(``size``) draws instead of n * ``size``.
    """
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    shingles = np.concatenate([bag.shingles for bag in bags])
    inverse_weights = 1 / np.concatenate([bag.weights for bag in bags])
    last_arrivals = np.zeros(len(shingles))
    num_draws = 0
    min_arrivals = np.full(len(bags) * size, np.inf)
    signatures = np.zeros(len(bags) * size, np.uint64)
    while len(shingles):
        # Short texts have few shingles and need the most draws, so draw more arrivals per iteration over time.
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        draws = _mix_hash(shingles + _STEP * draw_indices[:, None])
        uniform = ((draws >> _REGISTER_BITS).view(np.int64) + 0.5) / 2.0 ** (
            64 - _REGISTER_BITS
        )
        arrivals = last_arrivals - _cumsum_in_place(np.log(uniform)) * inverse_weights
        registers = bag_ids * size + (
            (draws.view(np.int64) & (1 << _REGISTER_BITS) - 1) * size >> _REGISTER_BITS
        )

        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
        signatures[registers.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]
        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, size).max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        shingles = shingles[active]
        inverse_weights = inverse_weights[active]
        last_arrivals = arrivals[-1, active]
        num_draws = num_draws + len(draw_indices)
    return signatures.reshape(-1, size)


def lsh_band_buckets(
    bags: Sequence[ShingleBag], num_bands: int, band_size: int
) -> np.ndarray:
    """Hash each band of each bag's signature to an LSH bucket. Seeding by band index keeps the bands distinct."""
    registers = minhash_signatures(bags, num_bands * band_size).reshape(
        -1, num_bands, band_size
    )
    buckets = np.arange(num_bands, dtype=np.uint64)
    for offset in range(band_size):
        buckets = _mix_hash(buckets + registers[:, :, offset])
    return buckets.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact index. Sorted by x / y, the maximum is the y term up to each shingle and the x term after it."""
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def reaches(similarity: float | np.ndarray, threshold: float) -> bool | np.ndarray:
    """Return whether ``similarity`` is at least ``threshold``, within floating-point tolerance."""
    return similarity >= threshold - _ROUNDING_TOLERANCE


def find_spanning_edges(
    bags: Sequence[ShingleBag], labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between component ``labels`` that connects all components with similar bags.

    Bags in the largest component are only candidates and are never compared with each other. If shared shingles make up
    fractions a and b of two bags' weights, their index is at most 1 / (1/a + 1/b - 1). This upper bound prunes nearly
    every pair in one vectorized operation.
    """
    offsets = cumulative_offsets([len(bag.shingles) for bag in bags])
    vocabulary, codes = np.unique(
        np.concatenate([bag.shingles for bag in bags]), return_inverse=True
    )
    weights = np.concatenate([bag.weights for bag in bags])
    labels = labels.copy()
    _, first_indices, component_sizes = np.unique(
        labels, return_index=True, return_counts=True
    )
    anchor = first_indices[component_sizes.argmax()]
    for probe, bag in enumerate(bags):
        if labels[probe] == labels[anchor]:
            continue
        probe_weights = np.zeros(len(vocabulary))
        probe_weights[codes[offsets[probe] : offsets[probe + 1]]] = bag.weights
        matched = probe_weights[codes]
        a, b = (
            np.add.reduceat(shared, offsets[:-1])
            for shared in (matched, weights * (matched > 0))
        )
        upper_bounds = a * b / np.maximum(a + b - a * b, _ROUNDING_TOLERANCE)
        for candidate in np.flatnonzero(
            reaches(upper_bounds, threshold) & (labels != labels[probe])
        ):
            if labels[candidate] != labels[probe] and reaches(
                probability_jaccard(bag, bags[candidate]), threshold
            ):
                yield int(labels[probe]), int(labels[candidate])
                labels[labels == labels[candidate]] = labels[probe]


def _cumsum_in_place(rows: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along axis 0 in place. Much faster than ``cumsum`` for a few long rows."""
    for row in range(1, len(rows)):
        rows[row] += rows[row - 1]
    return rows


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
