"""Dense clusters of near-duplicate unit vectors.

By the triangle inequality, two vectors within half the threshold angle of the same centre are linked, so they need
not be compared. Centres are fitted on a sample, which captures every cluster that holds a significant share of the
vectors. They are only an optimisation: any choice of centres gives correct links.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CLUSTER = -1

_SAMPLED_VECTORS = 4096
_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Assigns a vector to the nearest of the ``centres`` if their cosine similarity exceeds ``min_cosine``."""

    centres: np.ndarray
    min_cosine: float

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cluster index, or ``NO_CLUSTER``."""
        similarities = np.column_stack(
            [np.full(len(unit_vectors), self.min_cosine), unit_vectors @ self.centres.T]
        )
        return (similarities.argmax(axis=1) + NO_CLUSTER).astype(np.int32)


def find_dense_clusters(sample: np.ndarray, threshold: float) -> DenseClusters:
    """Cluster greedily: repeatedly pick the vector with the most unassigned neighbours and make their mean a centre."""
    sample = sample[:_SAMPLED_VECTORS]
    adjacency = np.vstack(
        [block @ sample.T >= threshold for block in np.array_split(sample, 16)]
    )
    degrees, centres = adjacency.sum(axis=1), []
    while degrees.max() >= _MIN_SAMPLED_MEMBERS:
        members = np.flatnonzero(adjacency[degrees.argmax()])
        vector_sum = sample[members].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        degrees -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return DenseClusters(
        np.reshape(centres, (-1, sample.shape[1])),
        math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN,
    )
