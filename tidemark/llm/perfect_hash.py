"""A minimal perfect hash function using hash-and-displace (Belazzougui et al., 2009).

Each key is given as two independent 64-bit hashes. The first selects a bucket of about two keys.
The bucket's *pilot* is a seed with which the second hash maps all its keys to free slots or, for a
single-key bucket, the bitwise complement of the slot itself. This maps n keys one-to-one onto
0 to n - 1, with constant-time lookups and two bytes per key.
"""

import numpy as np

from tidemark.llm.batches import sizes_to_offsets
from tidemark.llm.words import random_uint64

PILOT_DTYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def bucket_count(keys: int) -> int:
    """Return the number of buckets, and so of pilots, for the given number of keys."""
    return keys // _KEYS_PER_BUCKET + 1


def buckets(bucket_hashes: np.ndarray, keys: int) -> np.ndarray:
    """Return each key's bucket index, using only the upper 32 bits of ``bucket_hashes``."""
    return ((bucket_hashes >> 32) % bucket_count(keys)).astype(np.int64)


def compute_slots(slot_hashes: np.ndarray, pilots: np.ndarray, keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. Unknown keys map to an arbitrary slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        (random_uint64(slot_hashes, pilots) % keys).astype(np.int64),
    )


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys. Buckets are placed largest first, batched by size."""
    num_keys = len(bucket_hashes)
    bucket_ids = buckets(bucket_hashes, num_keys)
    sizes = np.bincount(bucket_ids, minlength=bucket_count(num_keys))
    offsets = sizes_to_offsets(sizes)
    sorted_hashes = slot_hashes[np.lexsort((slot_hashes, bucket_ids))]
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        pending_hashes = sorted_hashes[offsets[pending, None] + np.arange(size)]
        if (pending_hashes[:, 1:] == pending_hashes[:, :-1]).any():
            raise ValueError("Two keys have the same hashes.")
        while len(pending):
            pilots[pending] += 1
            candidate_slots = compute_slots(
                pending_hashes, pilots[pending, None], num_keys
            )
            _, first_indices = np.unique(candidate_slots, return_index=True)
            is_first = np.zeros(candidate_slots.shape, bool)
            is_first.flat[first_indices] = True
            placed = (is_first & ~occupied[candidate_slots]).all(axis=1)
            occupied[candidate_slots[placed]] = True
            pending = pending[~placed]
            pending_hashes = pending_hashes[~placed]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
