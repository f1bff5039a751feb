"""Binary codes for unit vectors via iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys.

Vectors are centred, projected onto their principal components and rotated to minimise the quantisation error of
taking their signs; each bit is then set in about half of all vectors. A rotation yields one bit per component, so
longer codes concatenate several rotations, learned from different random initialisations.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAX_COMPONENTS = 128
_ITERATIONS = 20
_MAX_TABLES = 256
_MAX_KEY_BITS = 31
_SPARE_KEY_BITS = 5
_NUM_PROBES = 4096
_RADIUS_MARGIN = 1.1


@dataclass(frozen=True)
class BinaryCoder:
    """Encoder that maps similar vectors to binary codes within Hamming distance ``radius`` of each other.

    ``planes`` has shape (dimensions, tables, bits per key).
    """

    mean: np.ndarray
    planes: np.ndarray
    radius: int = 0

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes as an array of shape (vectors, tables, bits per key)."""
        return np.tensordot(unit_vectors - self.mean, self.planes, 1) > 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's code packed into one integer key per hash table."""
        return self.bits(unit_vectors) @ (
            1 << np.arange(self.planes.shape[2], dtype=np.int32)
        )


def to_unit_vectors(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Return the vectors L2-normalised in double precision and zero-padded to ``num_dims`` dimensions."""
    matrix = np.zeros((len(vectors), num_dims))
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return _normalize_rows(np.ldexp(matrix, -exponents))


def fit_coder(
    sample: np.ndarray, threshold: float, recall: float, group_size: int
) -> BinaryCoder:
    """Fit a coder so that vectors with cosine similarity equal to ``threshold`` share a key with probability ``recall``.

    Keys are sized to keep random collisions rare among ``group_size`` vectors, and the number of tables is derived
    from the theoretical recall. Half of the sample trains the rotations. The held-out half is perturbed by exactly
    the threshold angle, and the keys are shortened until enough of the resulting pairs share a key.
    """
    rng = np.random.default_rng(0)
    bit_match_prob = min(1 - math.acos(threshold) / math.pi, 0.999)
    key_bits = min(group_size.bit_length() + _SPARE_KEY_BITS, _MAX_KEY_BITS)
    while (
        num_tables := math.ceil(
            math.log1p(-recall) / math.log1p(-(bit_match_prob**key_bits))
        )
    ) > _MAX_TABLES:
        key_bits -= 1

    training = sample[::2]
    held_out = sample[1::2] if len(sample) > 1 else sample
    mean = training.mean(axis=0)
    centred = training - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    num_rotations = math.ceil(num_tables * key_bits / components.shape[1])
    planes = np.hstack(
        [
            components @ learn_rotation(centred @ components, rng)
            for _ in range(num_rotations)
        ]
    )
    coder = BinaryCoder(
        mean,
        planes[:, : num_tables * key_bits].reshape(len(mean), num_tables, key_bits),
    )

    probes = rng.choice(held_out, _NUM_PROBES)
    bit_mismatches = coder.bits(probes) != coder.bits(
        _perturb_vectors(probes, threshold, rng)
    )
    while bit_mismatches[:, :, :key_bits].any(axis=2).all(axis=1).mean() > 1 - recall:
        key_bits -= 1
    radius = math.ceil(
        _RADIUS_MARGIN * bit_mismatches[:, :, :key_bits].sum(axis=(1, 2)).max()
    )
    return BinaryCoder(mean, coder.planes[:, :, :key_bits].copy(), radius)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation by alternately binarising the rotated points and solving the orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def _perturb_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by ``acos(cosine)``, in a direction sampled from the differences between the vectors."""
    directions = (
        rng.permutation(unit_vectors)
        - rng.permutation(unit_vectors)
        + 1e-6 * rng.standard_normal(unit_vectors.shape)
    )
    orthogonal = _normalize_rows(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
