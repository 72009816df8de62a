"""One-permutation MinHash signatures and their LSH band keys.

Signatures follow Li, Owen and Zhang, "One Permutation Hashing" (2012), with empty bins filled as in
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from footlights.llm.arrays import parent_indices, splitmix64

_PROBE_BATCH_SIZE = 1 << 16


def compute_signatures(hash_sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Return a signature of `num_bins` values for each non-empty set of 64-bit hashes.

    Two signatures match in a bin with probability equal to the sets' Jaccard similarity.
    """
    hashes = np.concatenate(hash_sets)
    bin_ids = ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).astype(
        np.int64
    )
    slots = (
        parent_indices([len(hash_set) for hash_set in hash_sets]) * num_bins + bin_ids
    )
    min_hashes = np.full(len(hash_sets) * num_bins, np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, slots, hashes)
    is_filled = np.zeros(len(min_hashes), bool)
    is_filled[slots] = True

    # Densify: an empty bin copies the first filled bin in its random probe sequence, shared by all sets.
    empty_slots = np.flatnonzero(~is_filled)
    num_attempts = 0
    while len(empty_slots):
        attempts = num_attempts + np.arange(
            np.clip(_PROBE_BATCH_SIZE // len(empty_slots), 1, 64)
        )
        probe_sequences = splitmix64(
            np.arange(num_bins)[:, None] + attempts * num_bins
        ) % np.uint64(num_bins)
        empty_bins = empty_slots % num_bins
        probed_slots = (empty_slots - empty_bins)[:, None] + probe_sequences.astype(
            np.int64
        )[empty_bins]
        source_slots = probed_slots[
            np.arange(len(empty_slots)), is_filled[probed_slots].argmax(axis=1)
        ]
        found = is_filled[source_slots]
        min_hashes[empty_slots[found]] = min_hashes[source_slots[found]]
        empty_slots = empty_slots[~found]
        num_attempts = num_attempts + len(attempts)
    return min_hashes.reshape(len(hash_sets), num_bins)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature, salted to distinguish the bands."""
    num_signatures, num_bins = signatures.shape
    salted = splitmix64(signatures ^ splitmix64(np.arange(num_bins)))
    return (
        salted.reshape(num_signatures, num_bands, num_bins // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )
