"""Size-bounded batching and word tokenization of full texts inside Spark tasks.

A word is a maximal run of characters other than ASCII whitespace. Words are dictionary-encoded per
batch, so expensive operations run once per distinct word and the results are looked up by index.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets, parent_indices, runs, splitmix64

BATCH_BYTES = 2 << 20

_CACHE_BITS = 22

# Leading and trailing punctuation that is not considered part of a word.
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only doc_id and the full text to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_hash() -> Column:
    """Hash doc_id and text, so rows partition evenly even with duplicate or null IDs."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("identity")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    batch_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most `batch_bytes` of text plus one row. Texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, length in zip(*runs(byte_offsets // batch_bytes), strict=True):
            yield batch.slice(start, length)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text i consists of vocabulary[codes[offsets[i]:offsets[i + 1]]]."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_code = pc.index(encoded.dictionary, "").as_py()
        if empty_code >= 0:
            blanks = np.flatnonzero(codes == empty_code)
            codes = np.delete(codes, blanks)
            offsets = offsets - np.searchsorted(blanks, offsets)
        return cls(sanitize_utf8(encoded.dictionary), codes, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    def folded(self) -> TokenizedTexts:
        """Return the words lowercased and stripped of leading and trailing punctuation."""
        terms = pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), PUNCTUATION
        ).dictionary_encode()
        return TokenizedTexts(
            terms.dictionary, terms.indices.to_numpy()[self.codes], self.offsets
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return code, text index and frequency per distinct (word, text) pair, sorted by code."""
        pairs = (self.codes.astype(np.int64) << 32) | self.text_numbers
        pairs.sort()
        starts, frequencies = runs(pairs)
        pairs = pairs[starts]
        return pairs >> 32, pairs & 0xFFFFFFFF, frequencies

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per word occurrence, by text."""
        return np.bincount(self.text_numbers, values, len(self.offsets) - 1).astype(
            float
        )


def sanitize_utf8(strings: pa.StringArray) -> pa.StringArray:
    """Replace invalid UTF-8 sequences, which Spark does not reject, with U+FFFD."""
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array([data.decode(errors="replace") for data in as_bytes(strings)])
    return strings


def as_bytes(strings: pa.StringArray) -> np.ndarray:
    """Convert each string to a bytes object."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def to_code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings as one flat array, and the length of each string."""
    joined = "".join(strings.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return np.frombuffer(joined, "<i4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def compute_shingle_sets(texts: pa.StringArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, with A-Z lowercased.

    A text shorter than `shingle_size` words forms a single shingle. A text without words has none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]

    def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
        acc = np.zeros(max(0, len(hashes) - window_size + 1), np.uint64)
        for shift in range(window_size):
            acc *= np.uint64(0x9E3779B97F4A7C15)
            acc += hashes[shift : shift + len(acc)]
        return splitmix64(acc)

    shingles = hash_windows(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in zip(
        words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
    ):
        if end - start < shingle_size:
            shingle_sets.append(
                hash_windows(word_hashes[start:end], max(1, end - start))
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(sorted_shingles[runs(sorted_shingles)[0]])
    return shingle_sets


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    n_words = F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.zeroifnull(n_words).cast("long")


class WordCache:
    """Caches the results of a per-word function across batches.

    A word is evicted when another hashes to its slot, and the cache is cleared once it exceeds
    `capacity` bytes. Eviction never affects the results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 48 << 20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._places = self._words = self._results = None

    def __call__(self, words: pa.StringArray) -> pa.Array:
        slots = (hash_strings(words) >> np.uint64(64 - _CACHE_BITS)).view(np.int64)
        if (
            not self._words
            or self._words.nbytes + self._results.nbytes > self._capacity
        ):
            self._words, self._results = words, self._compute(words)
            self._places, indices = np.zeros(1 << _CACHE_BITS, np.int32), np.arange(
                len(words)
            )
        else:
            indices = self._places[slots]
            misses = pc.indices_nonzero(
                pc.not_equal(self._words.take(indices), words)
            ).to_numpy()
            indices[misses] = len(self._words) + np.arange(len(misses))
            results = pa.concat_arrays(
                [self._results, self._compute(words.take(misses))]
            )
            self._words, self._results = (
                pa.concat_arrays([self._words, words.take(misses)]),
                results,
            )
        self._places[slots] = indices
        return self._results.take(indices)
