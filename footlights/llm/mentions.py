"""Detect from its context whether a term is merely quoted or is directed at the reader."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footlights.llm.arrays import parent_indices, concat_ranges
from footlights.llm.texts import PUNCTUATION, TokenizedTexts

QUOTE_WINDOW = 12
CUE_WINDOW = 3

OPENING_QUOTES = tuple("\"'“‘„‚«")
CLOSING_QUOTES = tuple("\"'”’“‘»")
# Cues that a word is mentioned rather than used, in English, German, French and Spanish.
NAMING_WORDS = (
    *("called", "quoted", "word", "words", "term", "insult", "slur"),
    *("nannte", "wort", "begriff"),
    *("traité", "mot", "terme"),
    *("llamó", "palabra", "término"),
)
# Reporting verbs, and the first-person subjects that mark reported speech as the author's own.
SAYING_WORDS = (
    "said",
    "says",
    "wrote",
    "sagte",
    "schrieb",
    "dit",
    "écrit",
    "dijo",
    "escribió",
)
FIRST_PERSON_WORDS = ("i", "we", "ich", "wir", "j'ai", "j’ai")
# Forms of "you" in the same languages.
SECOND_PERSON_WORDS = (
    *("you", "your", "you're", "you’re"),
    *("du", "dich", "dein", "deine"),
    *("tu", "toi", "vous"),
    *("tú", "eres", "usted"),
)
# Punctuation that may join two words without a space, but may also substitute for a letter.
_WORD_SEPARATORS = r",.;:!?/\\|()\[\]{}<>=+_…–—-"


class TermContexts:
    """The terms of a batch of texts, with context lookups by position in `terms.codes`.

    A word with internal punctuation expands to its parts followed by the word itself. Context
    windows never cross text boundaries.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        tokenized = TokenizedTexts.of(texts)
        words = _expand_compound_words(tokenized)
        self.word_counts = tokenized.counts
        self.terms = terms = words.folded()
        trimmed = pc.utf8_trim(words.vocabulary, "()[].,;:!?…")
        first_chars = pc.utf8_slice_codeunits(trimmed, 0, 1)
        last_chars = pc.utf8_slice_codeunits(trimmed, -1)
        self._openers = _places(first_chars, OPENING_QUOTES, words)
        self._closers = _places(last_chars, CLOSING_QUOTES, words)
        self._naming = _places(terms.vocabulary, NAMING_WORDS, terms)
        self._addressing = _places(terms.vocabulary, SECOND_PERSON_WORDS, terms)
        reporting, first_person = (
            _places(terms.vocabulary, cues, terms)
            for cues in (SAYING_WORDS, FIRST_PERSON_WORDS)
        )
        self._saying = reporting[
            ~np.isin(reporting - 1, first_person) | np.isin(reporting, terms.offsets)
        ]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.terms.offsets, positions, side="right") - 1

    def quotation(self, positions: np.ndarray) -> np.ndarray:
        """Return the confidence, from 0 to 1, that each term is merely quoted.

        Quotation marks and naming words score 1. The score for reported speech decays with each
        intervening word. Near a second-person word only quotation marks count, and their score
        decreases once they enclose more than half of the text.
        """
        starts = self._window(positions, CUE_WINDOW)[0]
        is_addressed = self.is_addressed(positions)
        last_verb = _last_at_or_before(self._saying, positions - 1)
        speech_scores = np.where(
            last_verb >= starts, 1 - (positions - last_verb - 1) / CUE_WINDOW, 0
        )
        cue_scores = (
            np.maximum(
                speech_scores, _last_at_or_before(self._naming, positions - 1) >= starts
            )
            * ~is_addressed
        )
        quote_scores = self._is_in_marks(positions).astype(float)
        addressed_quotes = np.flatnonzero(quote_scores * is_addressed)
        quote_scores[addressed_quotes] = np.minimum(
            1, 2 * (1 - self._quoted_shares(self.text_of(positions[addressed_quotes])))
        )
        return np.maximum(quote_scores, cue_scores)

    def is_addressed(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position is within CUE_WINDOW words of a second-person word."""
        starts, ends = self._window(positions, CUE_WINDOW)
        return _last_at_or_before(self._addressing, ends - 1) >= starts

    def _is_in_marks(self, positions: np.ndarray) -> np.ndarray:
        starts, ends = self._window(positions, QUOTE_WINDOW)
        last_open = _last_at_or_before(self._openers, positions)
        last_close = _last_at_or_before(self._closers, positions - 1)
        return (
            (last_open >= starts)
            & (last_open > last_close)
            & (_last_at_or_before(self._closers, ends - 1) >= positions)
        )

    def _quoted_shares(self, text_ids: np.ndarray) -> np.ndarray:
        unique_ids, inverse = np.unique(text_ids, return_inverse=True)
        counts = self.terms.counts[unique_ids]
        is_quoted = self._is_in_marks(
            concat_ranges(self.terms.offsets[unique_ids], counts)
        )
        return (np.bincount(parent_indices(counts), is_quoted) / counts)[inverse]

    def _window(
        self, positions: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        text_ids = self.text_of(positions)
        offsets = self.terms.offsets
        starts = np.maximum(positions - radius, offsets[text_ids])
        return starts, np.minimum(positions + radius + 1, offsets[text_ids + 1])


def _expand_compound_words(words: TokenizedTexts) -> TokenizedTexts:
    is_compound = pc.match_substring_regex(
        words.vocabulary, f"[{_WORD_SEPARATORS}][^{_WORD_SEPARATORS}]"
    )
    is_compound = is_compound.to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(
        words.vocabulary.filter(is_compound), f"[{_WORD_SEPARATORS}]+"
    )
    parts = TokenizedTexts.of(pc.binary_join(parts, " "))
    has_term = (
        pc.utf8_length(pc.utf8_trim(parts.vocabulary, PUNCTUATION)).to_numpy() > 0
    )
    positions = np.flatnonzero(is_compound[words.codes])
    compound_ids = (np.cumsum(is_compound) - 1)[words.codes[positions]]
    counts = (parts.counts * (parts.totals(has_term[parts.codes]) > 1))[compound_ids]
    part_codes = parts.codes[concat_ranges(parts.offsets[compound_ids], counts)] + len(
        words.vocabulary
    )
    insert_positions = np.repeat(positions, counts)
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, parts.vocabulary]),
        np.insert(words.codes, insert_positions, part_codes),
        words.offsets + np.searchsorted(insert_positions, words.offsets),
    )


def _places(
    values: pa.StringArray, targets: tuple[str, ...], words: TokenizedTexts
) -> np.ndarray:
    """Return a -1 sentinel, then the positions of words whose entry in `values` is in `targets`."""
    is_target = pc.is_in(values, pa.array(targets)).to_numpy(zero_copy_only=False)
    return np.concatenate([[-1], np.flatnonzero(is_target[words.codes])])


def _last_at_or_before(markers: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the last entry of `markers` at or before each position."""
    return markers[np.searchsorted(markers, positions, side="right") - 1]
