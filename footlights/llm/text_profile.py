"""Text statistics and hashed features for any whitespace-delimited language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footlights.llm.arrays import lengths_to_offsets, parent_indices, runs, splitmix64
from footlights.llm.texts import TokenizedTexts, to_code_points, hash_strings

_SENTENCE_ENDS = [ord(char) for char in ".!?…"]
_SHORT_WORD_LENGTH = 3


class TextProfile:
    """Statistics for a batch of texts. `measures` maps each name to an array of per-text values.

    All but `words` and `word_length` are fractions between 0 and 1, and 0 for a text without words.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        self._words = words = TokenizedTexts.of(texts)
        chars, lengths = to_code_points(words.vocabulary)
        letters, capitals, digits = (
            np.bincount(
                parent_indices(lengths), predicate(chars.view("<U1")), len(lengths)
            ).astype(np.int64)
            for predicate in (
                np.strings.isalpha,
                np.strings.isupper,
                np.strings.isdigit,
            )
        )
        symbols = lengths - letters - digits
        last_chars = np.append(chars, 0)[lengths_to_offsets(lengths)[1:] - 1]

        self._texts = words.text_numbers
        self._follows = np.zeros(len(words.codes), bool)
        self._follows[1:] = self._texts[1:] == self._texts[:-1]
        self._echoes = self._follows & (words.codes == np.roll(words.codes, 1))
        buckets = np.minimum(letters, 12) // 2, np.minimum(capitals, 2), digits > 0
        self._shapes = _hash_columns(
            *buckets, np.minimum(symbols, 3), last_chars * (symbols > 0)
        )

        codes, text_indices, frequencies = words.postings()

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices, word_values[codes] * frequencies, len(texts)
            )

        n_words = np.maximum(words.counts, 1)
        n_chars = np.maximum(sum_by_text(lengths), 1)
        max_frequency = np.zeros(len(texts), np.int64)
        np.maximum.at(max_frequency, text_indices, frequencies)
        self.measures = {
            "words": words.counts,
            "word_length": sum_by_text(lengths) / n_words,
            "letters": sum_by_text(letters) / n_chars,
            "capitals": sum_by_text(capitals) / n_chars,
            "digits": sum_by_text(digits) / n_chars,
            "symbols": sum_by_text(symbols) / n_chars,
            "plain_words": sum_by_text((letters > 0) & (lengths - letters <= 1))
            / n_words,
            "short_words": sum_by_text(
                (letters == lengths) & (lengths <= _SHORT_WORD_LENGTH)
            )
            / n_words,
            "sentence_ends": sum_by_text(np.isin(last_chars, _SENTENCE_ENDS)) / n_words,
            "commonest_word": np.maximum(max_frequency - 1, 0) / n_words,
            "echoed_words": words.totals(self._echoes) / n_words,
            "repeated_pairs": self._repeated_pairs() / n_words,
        }

    def features(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and value of non-zero features, sorted by text.

        The hashed features are the square roots of the relative frequencies of word-shape unigrams
        and bigrams, plus an indicator for each measure's log-scale bucket.
        """
        shapes = self._shapes[self._words.codes] + self._echoes
        bigrams = _hash_columns(shapes, np.roll(shapes, 1) * self._follows)
        flat_idx = [
            self._texts * dimension + _to_feature_indices(hashes, dimension)
            for hashes in (shapes, bigrams)
        ]
        flat_idx = np.sort(np.concatenate(flat_idx))
        starts, counts = runs(flat_idx)
        text_idx, feature_idx = np.divmod(flat_idx[starts], dimension)
        parts = [
            (text_idx, feature_idx, np.sqrt(counts / self._words.counts[text_idx]))
        ]
        name_hashes = hash_strings(pa.array(list(self.measures)))
        for name_hash, values in zip(name_hashes, self.measures.values(), strict=True):
            buckets = np.floor(2 * np.log2(1 + 50 * values)).astype(np.uint64)
            feature_idx = _to_feature_indices(
                splitmix64(buckets ^ name_hash), dimension
            )
            parts.append(
                (np.arange(len(values)), feature_idx, np.full(len(values), 0.5))
            )
        text_idx, feature_idx, values = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(text_idx, kind="stable")
        return text_idx[order], feature_idx[order], values[order]

    def _repeated_pairs(self) -> np.ndarray:
        """Count the word bigrams in each text that duplicate an earlier bigram."""
        codes = self._words.codes.astype(np.int64)
        base = max(1, len(self._words.vocabulary))
        bigrams = np.sort(
            ((self._texts * base + codes) * base + np.roll(codes, 1))[self._follows]
        )
        duplicates = bigrams[1:][bigrams[1:] == bigrams[:-1]]
        return np.bincount(duplicates // base**2, minlength=len(self._words.counts))


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
    return splitmix64(combined)


def _to_feature_indices(hashes: np.ndarray, dimension: int) -> np.ndarray:
    return (hashes % np.uint64(dimension)).astype(np.int64)
