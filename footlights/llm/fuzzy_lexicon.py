"""Fuzzy word lookup using Levenshtein automata intersected with a trie of terms.

Each word's automaton is simulated with bit-parallel operations (Wu and Manber, 1992). For each edit
distance it holds one bit per word prefix, set while the current trie path is within that distance
of the prefix. All words traverse the trie together, breadth-first, and a branch is pruned once no
bits remain set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footlights.llm.arrays import parent_indices, concat_ranges
from footlights.llm.texts import to_code_points
from footlights.llm.trie import ROOT, Trie

MAX_EDITS = 2
MAX_SUFFIX_LENGTH = 4
# Each automaton bit vector must fit in one machine word.
MAX_FUZZY_LENGTH = 58
STEM_WILDCARD = "*"

_MAX_ACTIVE_STATES = 1 << 17


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term: 1 from 4 characters, 2 from 6.

    Shorter terms must match exactly because they are too similar to other words.
    """
    return (len(term) >= 4) + (len(term) >= 6)


class FuzzyLexicon:
    """A lexicon of distinct terms, each matching the words within its `allowed_edits`.

    A term ending in "*" is a stem. It allows no edits, and matches at distance 0 any word made of
    the stem plus a suffix of up to MAX_SUFFIX_LENGTH characters. Terms longer than MAX_FUZZY_LENGTH
    characters also allow no edits.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        trie_keys = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(trie_keys):
            raise ValueError("a term cannot be empty")
        self._long = {
            term: term_id
            for term_id, term in enumerate(terms)
            if len(term) > MAX_FUZZY_LENGTH
        }
        trie_terms = [
            (term_id, term)
            for term_id, term in enumerate(terms)
            if term not in self._long
        ]
        trie = Trie(
            pa.array([trie_keys[term_id] for term_id, _ in trie_terms], pa.string())
        )
        self._children = trie.child_offsets()
        self._alphabet, self._letters = np.unique(trie.chars, return_inverse=True)
        self._terms, self._stems = np.full((2, len(trie)), -1)
        self._edits = np.array([allowed_edits(term) for term in terms], np.int64)
        # Per-node bitmask of the word lengths that terms in its subtree can match.
        self._lengths = np.zeros(len(trie), np.int64)
        for node, (term_id, term) in zip(trie.terminals, trie_terms, strict=True):
            if term.endswith(STEM_WILDCARD):
                self._stems[node] = term_id
                min_length = len(term) - 1
                max_length = len(term) - 1 + MAX_SUFFIX_LENGTH
            else:
                self._terms[node] = term_id
                min_length = len(term) - allowed_edits(term)
                max_length = len(term) + allowed_edits(term)
            self._lengths[node] |= (2 << max_length) - (1 << min_length)
        levels = list(trie.levels())
        for nodes in reversed(levels):
            np.bitwise_or.at(self._lengths, trie.parents[nodes], self._lengths[nodes])
        max_width = max(map(len, [self._alphabet, *levels[: MAX_EDITS + 1]]))
        self._words_at_once = 1 + _MAX_ACTIVE_STATES // max_width

    def matches(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every match."""
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 63)
        candidates = np.flatnonzero(self._lengths[ROOT] >> lengths & 1)
        results = [
            self._long_matches(words, np.flatnonzero(lengths >= MAX_FUZZY_LENGTH))
        ]
        for start in range(0, len(candidates), self._words_at_once):
            batch = candidates[start : start + self._words_at_once]
            for word_ids, term_ids, distances in self._walk(words.take(batch)):
                results.append(np.stack([batch[word_ids], term_ids, distances]))
        return tuple(np.concatenate(results, axis=1))

    def _long_matches(self, words: pa.StringArray, word_ids: np.ndarray) -> np.ndarray:
        results = []
        for word_id in word_ids if self._long else ():
            word = words[word_id].as_py()
            stems = (
                word[: len(word) - suffix_length] + STEM_WILDCARD
                for suffix_length in range(MAX_SUFFIX_LENGTH + 1)
            )
            results += [
                (word_id, self._long[term], 0)
                for term in self._long.keys() & {word, *stems}
            ]
        return np.array(results, np.int64).reshape(-1, 3).T

    def _walk(
        self, words: pa.StringArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        chars, lengths = to_code_points(words)
        char_ids = np.searchsorted(self._alphabet, chars)
        bits = (self._alphabet[char_ids] == chars) << concat_ranges(
            np.ones_like(lengths), lengths
        )
        masks = np.zeros((len(words), len(self._alphabet)), np.int64)
        np.add.at(
            masks.ravel(),
            parent_indices(lengths) * len(self._alphabet) + char_ids,
            bits,
        )

        word_ids = np.arange(len(words))
        nodes = np.full(len(words), ROOT)
        states = [
            np.full(len(words), (2 << edits) - 1) for edits in range(MAX_EDITS + 1)
        ]
        while len(word_ids):
            fan_out = self._children[nodes + 1] - self._children[nodes]
            parents, nodes = parent_indices(fan_out), concat_ranges(
                self._children[nodes], fan_out
            )
            feasible = np.flatnonzero(
                self._lengths[nodes] >> lengths[word_ids[parents]] & 1
            )
            parents, nodes = parents[feasible], nodes[feasible]
            word_ids = word_ids[parents]
            states = _advance_states(
                [state[parents] for state in states],
                masks[word_ids, self._letters[nodes]],
            )
            active = np.flatnonzero(states[-1] & (2 << lengths[word_ids]) - 1)
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )

            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            term_ids, word_lengths = (
                self._terms[nodes[terminals]],
                lengths[word_ids[terminals]],
            )
            distances = sum(
                1 - (state[terminals] >> word_lengths & 1) for state in states
            )
            is_match = distances <= self._edits[term_ids]
            yield word_ids[terminals][is_match], term_ids[is_match], distances[is_match]

            terminals = np.flatnonzero(self._stems[nodes] >= 0)
            terminals = terminals[
                states[0][terminals]
                << MAX_SUFFIX_LENGTH
                >> lengths[word_ids[terminals]]
                > 0
            ]
            yield word_ids[terminals], self._stems[nodes[terminals]], np.zeros_like(
                terminals
            )


def _advance_states(states: list[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one character: match, insertion, substitution or deletion.

    `mask` marks the positions where that character occurs in the word.
    """
    next_states = [states[0] << 1 & mask]
    for lower_state, state in zip(states, states[1:], strict=False):
        next_states.append(
            state << 1 & mask | lower_state | (lower_state | next_states[-1]) << 1
        )
    return next_states
