"""Per-shard suffix array construction using the difference cover {1, 2} modulo 3.

Implements DC3 from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), with every step vectorized.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_BYTES = 1 << 19


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix offsets of a sequence of positive integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 4, np.int64)
    text[:size] = symbols
    base = max(int(text.max()), size) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the sampled triples. The mod-1 class always ends with a padded triple, so
    # comparisons in the recursive call never cross into the mod-2 class.
    mod1 = np.arange(1, size + 1, 3)
    mod2 = np.arange(2, size, 3)
    sample = np.concatenate([mod1, mod2])
    triples = pairs[sample] * base + text[2:][sample]
    order = np.argsort(triples)
    triples = triples[order]
    is_new = np.concatenate([[True], triples[1:] != triples[:-1]])
    if not is_new.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = build_suffix_array(triple_ranks)
    if mod1[-1] == size:
        order = order[1:]
    sample, is_mod1 = sample[order], order < len(mod1)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Shifting a mod-0 suffix and a sampled suffix by one or two symbols puts both in the sample.
    def shift1_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + rank[1:][starts]

    def shift2_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[2:][starts]

    mod0 = 3 * np.argsort(shift1_key(np.arange(0, size, 3)))
    positions = np.arange(len(mod0))
    positions += np.searchsorted(shift1_key(sample.compress(is_mod1)), shift1_key(mod0))
    positions += np.searchsorted(
        shift2_key(sample.compress(~is_mod1)), shift2_key(mod0)
    )
    merged = np.full(size, -1)
    merged[positions] = mod0
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def find_repeated_prefixes(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the `starts` that share a `length`-byte prefix with another, in ascending order."""
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes.compress(is_start[suffixes])
    prefixes = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    batch_size = 1 + _COMPARE_BATCH_BYTES // length
    for batch_start in range(0, len(suffixes), batch_size):
        batch = suffixes[batch_start : batch_start + batch_size + 1]
        batch_prefixes = prefixes[batch]
        matches = np.flatnonzero(
            (batch_prefixes[1:] == batch_prefixes[:-1]).all(axis=1)
        )
        is_repeated[batch[matches]] = is_repeated[batch[matches + 1]] = True
    return np.flatnonzero(is_repeated)
