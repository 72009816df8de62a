"""Group rare spelling variants under frequent words at edit distance 1.

Letters are hashed to a reduced alphabet, so a word's full neighbourhood of insertions, deletions
and substitutions stays small for any input alphabet. The neighbourhoods are joined with the reduced
vocabulary, and each candidate pair is verified on the original strings.

Many words may reduce to the same string. A single edit leaves one half of a word unchanged, so the
join key also includes that half's original spelling. This reduces key skew without losing any pair.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets, parent_indices, runs, splitmix64
from footlights.llm.scratch import ScratchDirectory, stored
from footlights.llm.texts import rebatch_by_bytes, to_code_points, text_or_empty

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
REDUCED_ALPHABET_SIZE = 4

_BATCH_BYTES = 1 << 15
# A word's join key count grows with its length, so longer words are shuffled as digests.
_MAX_UNHASHED_LENGTH = 63
_HASH_BASE = 0x9E3779B97F4A7C15
_KEYS_SCHEMA = "word string, n long, keys array<long>"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return doc_id and `word` for each maximal run of letters, with A-Z lowercased.

    Null text produces no rows.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowered
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its row count `n`."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))


def group_spellings(
    vocabulary: DataFrame, min_ratio: int = 10, symbols: int = REDUCED_ALPHABET_SIZE
) -> DataFrame:
    """Return each `word` and its count `n`, with its `form`, `root`, `n_near` and `form_n`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    canonical `form` is its most frequent neighbour, if that is at least `min_ratio` times as
    frequent, and otherwise null. Ties go to the first in code-point order. Its `root` is the last
    word in the chain of forms. The result is exact for any number of `symbols`: a smaller alphabet
    produces fewer join keys, but more candidate pairs to verify.

    Null and empty words are dropped, as are rows without a positive count. Counts of duplicate
    words are summed. Words may have any length, other columns are ignored, and empty input
    produces no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so ratio must exceed 1"
        )
    valid_words = vocabulary.filter("word <> '' AND n > 0")
    with ScratchDirectory(vocabulary.sparkSession, "spellings") as scratch:
        words = scratch.keep(
            valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        )
        best = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias(
            "best"
        )
        neighbours = _find_one_edit_pairs(words, symbols, scratch).groupBy("word")
        meets_ratio = (
            -F.col("best.rarity") >= F.col("n").cast("decimal(20,0)") * min_ratio
        )
        forms = words.join(
            neighbours.agg(F.count("*").alias("n_near"), best), "word", "left"
        ).select(
            "word",
            F.when(meets_ratio, F.col("best.other")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(meets_ratio, -F.col("best.rarity")).alias("form_n"),
        )
        resolved = _resolve_roots(scratch.keep(forms), min_ratio, scratch)
        return stored(
            resolved.select("word", "form", "root", "n", "n_near", "form_n"),
            "spellings",
        )


def _find_one_edit_pairs(
    words: DataFrame, symbols: int, scratch: ScratchDirectory
) -> DataFrame:
    """Pair each word with every `other` word at edit distance 1 and that word's count `other_n`."""
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = words.repartition(num_partitions, "word")

    def explode_keys(neighbourhoods: bool) -> DataFrame:
        keys = partitioned.mapInArrow(
            partial(_add_join_keys, symbols, neighbourhoods), _KEYS_SCHEMA
        )
        return keys.withColumn("word", _word_key()).selectExpr(
            "word", "n", "explode(keys) AS key"
        )

    lookup = explode_keys(neighbourhoods=False).withColumnsRenamed(
        {"word": "other", "n": "other_n"}
    )
    has_digest = F.greatest(F.length("word"), F.length("other")) > _MAX_UNHASHED_LENGTH
    is_neighbour = F.levenshtein("word", "other", 1) == 1
    sides = F.struct("word", "n"), F.expr("struct(other AS word, other_n AS n)")
    pairs = scratch.keep(
        explode_keys(neighbourhoods=True)
        .join(lookup.hint("shuffle_hash"), "key")
        .filter((F.col("word") != F.col("other")) & (has_digest | is_neighbour))
        .select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b"))
        .selectExpr("a.word", "a.n", "b.word AS other", "b.n AS other_n")
        .distinct()
    )
    long_words = words.filter(F.length("word") > _MAX_UNHASHED_LENGTH)
    unverified = pairs.filter(has_digest)
    for column in ("word", "other"):
        digest_lookup = long_words.select(
            _word_key().alias(column), F.col("word").alias("whole")
        )
        unverified = unverified.join(digest_lookup.hint("merge"), column, "left")
        unverified = unverified.withColumn(column, F.coalesce("whole", column)).drop(
            "whole"
        )
    verified = pairs.filter(~has_digest).unionByName(
        unverified.filter(_is_one_edit_apart())
    )
    return verified.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )


def _is_one_edit_apart() -> Column:
    """Check whether `word` and `other` are equal after their first mismatch.

    Unlike `levenshtein`, this runs in linear time.
    """
    matches = F.zip_with(
        F.split("word", ""), F.split("other", ""), lambda a, b: a.eqNullSafe(b)
    )
    edit_pos = F.array_position(matches, False)
    length_diff = F.length("word") - F.length("other")
    word_suffix = F.substr("word", edit_pos + (length_diff >= 0).cast("int"))
    return word_suffix == F.substr("other", edit_pos + (length_diff <= 0).cast("int"))


def _word_key() -> Column:
    return F.when(
        F.length("word") > _MAX_UNHASHED_LENGTH, F.sha2("word", 256)
    ).otherwise(F.col("word"))


def _resolve_roots(
    forms: DataFrame, min_ratio: int, scratch: ScratchDirectory
) -> DataFrame:
    """Resolve each word's root by pointer jumping along its chain of forms.

    Counts grow by a factor of at least `min_ratio` per hop, so chains are short.
    """
    edges = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    max_ratio = forms.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    for _ in range(max(0, round(math.log(max_ratio, min_ratio)) - 1).bit_length()):
        next_hops = edges.selectExpr("word AS root", "root AS onward").hint("merge")
        joined = edges.join(next_hops, "root", "left")
        edges = scratch.keep(
            joined.selectExpr("word", "coalesce(onward, root) AS root")
        )
    resolved = forms.join(edges.hint("merge"), "word", "left")
    return resolved.withColumn("root", F.coalesce("root", "word"))


class _SubstringHasher:
    """Computes the polynomial hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self.powers = self._powers(_HASH_BASE, len(values) + 2)
        self._inverses = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(values) + 2)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(splitmix64(values) * self.powers[: len(values)], out=self._sums[1:])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


class _ReducedWords:
    """Builds join keys that combine a reduced-alphabet string with half of the original word."""

    def __init__(self, words: pa.StringArray, symbols: int) -> None:
        letters, self._lengths = to_code_points(words)
        offsets = lengths_to_offsets(self._lengths)
        self._symbols = splitmix64(np.arange(symbols))
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._original = _SubstringHasher(letters)
        self._reduced = _SubstringHasher(splitmix64(letters) % np.uint64(symbols))
        self._whole = self._reduced(self._starts, self._ends)

    def own_keys(self) -> pa.ListArray:
        """Return each word's two lookup keys, one per half."""
        rows = np.repeat(np.arange(len(self._lengths)), 2)
        by_prefix = np.arange(len(rows)) % 2 == 0
        return self._lists(
            rows, self._keys(rows, self._whole[rows], self._lengths[rows], by_prefix)
        )

    def neighbourhood_keys(self) -> pa.ListArray:
        """Return the join keys for the single-edit variants of each reduced word.

        The neighbour relation is symmetric, so only the word with the greater hash emits the key.
        """
        rows = parent_indices(self._lengths + 1)
        splits = np.arange(len(rows)) - rows
        edit_pos = splits - self._starts[rows]
        ends = self._ends[rows]
        prefix_hash = self._reduced(self._starts[rows], splits)
        powers = self._reduced.powers
        edits = [(1, 0, np.uint64(0))] + [
            (r, 1, s) for r in (0, 1) for s in self._symbols
        ]
        key_rows, keys = [], []
        for removed, added, symbol in edits:
            suffix_hash = self._reduced(np.minimum(splits + removed, ends), ends)
            edited = (
                prefix_hash
                + symbol * powers[edit_pos]
                + suffix_hash * powers[edit_pos + added]
            )
            probes = np.flatnonzero(
                (splits + removed <= ends) & (edited <= self._whole[rows])
            )
            lengths = self._lengths[rows[probes]] - removed + added
            key_rows.append(rows[probes])
            keys.append(
                self._keys(
                    rows[probes],
                    edited[probes],
                    lengths,
                    edit_pos[probes] >= lengths // 2,
                )
            )
        return self._lists(np.concatenate(key_rows), np.concatenate(keys))

    def _keys(
        self,
        rows: np.ndarray,
        hashes: np.ndarray,
        lengths: np.ndarray,
        by_prefix: np.ndarray,
    ) -> np.ndarray:
        """Combine each reduced string's hash with the prefix or suffix it shares with a word."""
        half_lengths = np.where(by_prefix, lengths // 2, lengths - lengths // 2)
        starts = np.where(
            by_prefix, self._starts[rows], self._ends[rows] - half_lengths
        )
        return (
            splitmix64(self._original(starts, starts + half_lengths) + by_prefix)
            + hashes
        )

    def _lists(self, rows: np.ndarray, keys: np.ndarray) -> pa.ListArray:
        """Return each word's distinct keys, truncated to 48 bits.

        A hash collision only costs an extra verification.
        """
        packed = np.sort(
            rows.astype(np.uint64) << np.uint64(48) | keys >> np.uint64(16)
        )
        packed = packed[runs(packed)[0]]
        offsets = np.searchsorted(
            packed >> np.uint64(48), np.arange(len(self._lengths) + 1)
        )
        return pa.ListArray.from_arrays(offsets, packed.view(np.int64) & (1 << 48) - 1)


def _add_join_keys(
    symbols: int, neighbourhoods: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "word"):
        words = _ReducedWords(batch["word"], symbols)
        keys = words.neighbourhood_keys() if neighbourhoods else words.own_keys()
        yield batch.append_column("keys", keys)
