"""MinHash signatures, LSH banding, odd sketches and an exact Jaccard similarity check."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadgrid.llm.arrays import chunks, mix64

_VALUES_IN_CACHE = 2**16
_SKETCH_DEVIATIONS = 5


def minhash_signatures(
    values: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one row per hash set: its minimum under each permutation, tagged with the permutation id."""
    perm_ids = np.arange(1, num_perm + 1, dtype=np.uint64)
    multipliers = mix64(perm_ids).astype(np.uint32) | 1
    odd_values = values.astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    ends = offsets[non_empty + 1]
    minima = np.empty((num_perm, len(non_empty)), np.uint32)
    for chunk in chunks(ends - starts, _VALUES_IN_CACHE):
        chunk_values = odd_values[starts[chunk][0] : ends[chunk][-1]]
        chunk_offsets = starts[chunk] - starts[chunk][0]
        for multiplier, perm_minima in zip(multipliers, minima, strict=True):
            np.minimum.reduceat(
                chunk_values * multiplier, chunk_offsets, out=perm_minima[chunk]
            )
    signatures = np.tile(perm_ids << 32, (len(offsets) - 1, 1))
    signatures[non_empty] |= minima.T
    return signatures


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` samples match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_samples: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for sets with similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_samples, 0, -1):
            for bands in range(1, max_samples // rows + 1):
                if (banding := cls(bands, rows)).recall(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_samples} samples cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set, with one bucket hash per band."""
        samples = mix64(minhash_signatures(values, offsets, self.bands * self.rows))
        return samples.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


@dataclass(frozen=True)
class OddSketch:
    """A bitmap in which each of a set's MinHash samples flips one bit (Mitzenmacher, Pagh and Pham, 2014).

    Samples shared by two sets cancel in the XOR of their bitmaps, so its popcount estimates the number of differing
    samples. The estimate is more precise when fewer samples differ.
    """

    samples: int = 512
    words: int = 16

    @property
    def bits(self) -> int:
        """The length of the bitmap."""
        return 64 * self.words

    def of(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's sketch as a row of 64-bit words."""
        num_sets = len(offsets) - 1
        bit_indices = (
            mix64(minhash_signatures(values, offsets, self.samples)) % self.bits
        ).astype(np.int64)
        flip_counts = np.bincount(
            (bit_indices + self.bits * np.arange(num_sets)[:, None]).ravel(),
            minlength=num_sets * self.bits,
        )
        return np.packbits(flip_counts & 1).view(np.int64).reshape(num_sets, self.words)

    def similarity(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two sketches, returning 0 if at least half of their bits differ."""
        hamming_distance = sum(
            F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(self.words)
        )
        return F.greatest(
            1
            + self.bits
            / (4 * self.samples)
            * F.log(1 - 2 * hamming_distance / self.bits),
            F.lit(0.0),
        )

    def lowest_estimate(self, similarity: float) -> float:
        """Return a lower bound on the estimate, five standard deviations below the true ``similarity``.

        About one pair in a million falls below this bound.
        """
        expected_flips = 2 * self.samples * (1 - similarity)
        parity_bias = math.exp(-2 * expected_flips / self.bits)
        sampling_variance = 2 * expected_flips * similarity * parity_bias**2
        collision_variance = (
            self.bits / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        min_bias = (
            parity_bias
            - 2
            * _SKETCH_DEVIATIONS
            * math.sqrt(sampling_variance + collision_variance)
            / self.bits
        )
        return (
            max(0.0, 1 + self.bits / (4 * self.samples) * math.log(min_bias))
            if min_bias > 0
            else 0.0
        )


def jaccard_at_least(a: Column, b: Column, threshold: float) -> Column:
    """Check whether two arrays of distinct values meet the Jaccard ``threshold``, using integer arithmetic."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    return (numerator + denominator) * F.size(F.array_intersect(a, b)).cast(
        "long"
    ) >= numerator * (F.size(a) + F.size(b)).cast("long")
