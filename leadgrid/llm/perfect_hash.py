"""A hash-and-displace minimal perfect hash function that maps n keys to distinct slots from 0 to n - 1.

Each key is represented by two independent 64-bit hashes, ``bucket_hash`` and ``fingerprint``. The first assigns it to
a bucket of about two keys. Each bucket stores a pilot: a seed that maps its keys to free slots or, for a singleton
bucket, the bitwise complement of the slot itself. A lookup therefore reads only one pilot.
"""

import numpy as np

from leadgrid.llm.arrays import mix64

PILOT = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def bucket_index(bucket_hash, num_keys: int):
    """Return the bucket index for a hash or an array of hashes."""
    return mix64(bucket_hash) % bucket_count(num_keys)


def slot_index(bucket_hash, fingerprint, pilot: int, num_keys: int):
    """Return the slot index for a key or an array of keys, using the given pilot."""
    return (
        ~pilot
        if pilot < 0
        else mix64(fingerprint ^ mix64(bucket_hash ^ pilot)) % num_keys
    )


def find_pilots(
    bucket_hashes: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pilot for each bucket and the slot for each key. Keys must be distinct.

    The largest buckets are placed first, while most slots are free. Each pilot is tried on all pending buckets of the
    same size at once.
    """
    num_keys = len(bucket_hashes)
    buckets = bucket_index(bucket_hashes, num_keys).astype(np.int64)
    key_bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(num_keys), PILOT)
    slots = np.zeros(num_keys, np.int64)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(key_bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(key_bucket_sizes == bucket_size)
        pilot = 0
        while len(pending):
            candidate_slots = slot_index(
                bucket_hashes[pending], fingerprints[pending], pilot, num_keys
            ).astype(np.int64)
            _, inverse, counts = np.unique(
                candidate_slots, return_inverse=True, return_counts=True
            )
            collision_free = ~np.isin(
                buckets[pending],
                buckets[pending[occupied[candidate_slots] | (counts[inverse] > 1)]],
            )
            (
                pilots[buckets[pending[collision_free]]],
                slots[pending[collision_free]],
                occupied[candidate_slots[collision_free]],
            ) = (pilot, candidate_slots[collision_free], True)
            pending = pending[~collision_free]
            pilot = pilot + 1
    is_singleton = key_bucket_sizes == 1
    slots[is_singleton] = np.flatnonzero(~occupied)
    pilots[buckets[is_singleton]] = ~slots[is_singleton]
    return pilots, slots
