"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of multisets.

Weights are discretised to integers. Each unit of an element's weight is a Poisson process whose
points are assigned to random signature components, and each component keeps its earliest point.
The probability that two multisets share that point is exactly their weighted Jaccard similarity:
the sum of the element-wise minimum weights divided by the sum of the maximum weights.

Units are not simulated individually. They form the leaves of a binary tree, and one higher-rate
process represents a whole subtree: unit 0, unit 1, units 2-3, 4-7 and so on. Each of its points is
assigned to a uniformly random leaf and accepted if that leaf is within the element's weight. A
process stops once it passes the signature's maximum, so the cost barely grows with the weights.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import expand_segments
from tidemark.llm.words import (
    WHITESPACE_WORD_PATTERN,
    Words,
    random_uint64,
    mix64,
    build_translation_table,
)

_WORD_BYTES = build_translation_table(WHITESPACE_WORD_PATTERN)
# The document index and shingle hash are packed into one integer, so a single sort counts all bags.
_SHINGLE_BITS = 48
# Times are integer ticks, so their sums do not depend on how many are sampled at once.
_TICKS = 2.0**44
_MAX_INT64 = np.iinfo(np.int64).max


class Bags(NamedTuple):
    """Multisets for ``count`` documents: the document index, hash and weight of each distinct element."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Bags":
        """Count the shingles of ``width`` words in up to 65,536 documents, ignoring ASCII case."""
        words = Words(texts, _WORD_BYTES)
        packed = _pack(words.owners, words.shingles(width) >> (64 - _SHINGLE_BITS))
        packed, weights = np.unique(
            packed[words.starts_shingle(width)], return_counts=True
        )
        doc_indices = (packed >> _SHINGLE_BITS).astype(np.int64)
        return cls(
            len(texts), doc_indices, packed & ((1 << _SHINGLE_BITS) - 1), weights
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each multiset."""
        return np.bincount(self.owners, self.weights, self.count)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and hash of every unit of weight.

        These form unweighted sets with the same Jaccard similarity as the bags.
        """
        element_indices, unit_indices = expand_segments(self.weights)
        return self.owners[element_indices], random_uint64(
            self.elements[element_indices], unit_indices
        )

    def similarity(self, other: "Bags") -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of each pair of corresponding multisets."""
        _, self_indices, other_indices = np.intersect1d(
            _pack(self.owners, self.elements),
            _pack(other.owners, other.elements),
            assume_unique=True,
            return_indices=True,
        )
        min_weights = np.minimum(
            self.weights[self_indices], other.weights[other_indices]
        )
        intersection = np.bincount(self.owners[self_indices], min_weights, self.count)
        return intersection / np.maximum(self.sizes() + other.sizes() - intersection, 1)


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute a signature of ``num_hashes`` values per multiset, independently of the other multisets."""
    signatures = np.full((bags.count, num_hashes), _MAX_INT64)
    element_indices, subtree = expand_segments(1 + np.frexp(bags.weights - 1)[1])
    first_unit = (1 << subtree) >> 1
    doc_indices, seeds = bags.owners[element_indices], random_uint64(
        bags.elements[element_indices], subtree
    )
    rates, leaf_limits = (
        np.maximum(first_unit, 1),
        bags.weights[element_indices] - first_unit,
    )
    last_times = np.zeros(len(seeds), np.int64)
    num_samples = 0
    while len(seeds):
        sample_indices = np.arange(num_samples, num_samples + 1 + num_samples // 2)
        gap_bits = random_uint64(seeds, 1 + sample_indices[:, None])
        gaps = np.log(((gap_bits >> 11) + 1) * 2.0**-53) * (-_TICKS / rates)
        arrival_times = last_times + np.cumsum(gaps.astype(np.int64), axis=0)
        random_bits = mix64(gap_bits)
        accepted = random_bits.view(np.int64) & (rates - 1) < leaf_limits
        flat_indices = doc_indices * num_hashes + (
            ((random_bits >> 32) * num_hashes) >> 32
        ).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1), flat_indices[accepted], arrival_times[accepted]
        )
        active = np.flatnonzero(arrival_times[-1] < signatures.max(axis=1)[doc_indices])
        doc_indices, seeds, rates, leaf_limits, last_times = (
            values[active]
            for values in (doc_indices, seeds, rates, leaf_limits, arrival_times[-1])
        )
        num_samples += len(sample_indices)
    return signatures


def compute_band_hashes(bags: Bags, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one hash per LSH band for each multiset. Hashes of different bands do not match."""
    signatures = compute_signatures(bags, num_bands * rows_per_band).view(np.uint64)
    hashes = random_uint64(signatures, np.arange(num_bands * rows_per_band))
    return (
        hashes.reshape(bags.count, num_bands, rows_per_band).sum(axis=2).view(np.int64)
    )


def _pack(doc_indices: np.ndarray, elements: np.ndarray) -> np.ndarray:
    return (doc_indices.astype(np.uint64) << _SHINGLE_BITS) | elements
