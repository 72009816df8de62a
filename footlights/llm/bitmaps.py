"""Compact bitmap filter that prunes dissimilar set pairs without ever dropping a similar pair.

Each set element toggles one bit. Shared elements toggle the same bit in both bitmaps, so every
differing bit implies at least one element of the symmetric difference. See Sandes, Teodoro and
Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets

_MEMBERS_PER_WORD = 32


def build_parity_bitmaps(hash_sets: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a bitmap of 2^k 64-bit words per set of 64-bit hashes, at two to four bits per hash."""
    sizes = [len(hash_set) for hash_set in hash_sets]
    hashes = np.concatenate(hash_sets).view(np.int64)
    widths = np.array([1 << (size // _MEMBERS_PER_WORD).bit_length() for size in sizes])
    offsets = lengths_to_offsets(widths)
    word_indices = np.repeat(offsets[:-1], sizes) + (
        hashes >> 6 & np.repeat(widths - 1, sizes)
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, word_indices, 1 << (hashes & 63))
    return pa.ListArray.from_arrays(offsets, words)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps.

    If one bitmap is twice as wide as the other, its halves are XORed. If wider, the bound is 0.
    """
    width = F.least(F.size(left), F.size(right))

    def get_folded_word(bitmap: Column, i: Column) -> Column:
        return F.get(bitmap, i).bitwiseXOR(
            F.coalesce(F.get(bitmap, i + width), F.lit(0))
        )

    def add_differing_bits(acc: Column, i: Column) -> Column:
        return acc + F.bit_count(
            get_folded_word(left, i).bitwiseXOR(get_folded_word(right, i))
        )

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), width - 1), F.lit(0).cast("long"), add_differing_bits
    )
    return F.when(
        F.greatest(F.size(left), F.size(right)) <= 2 * width, hamming_distance
    ).otherwise(0)
