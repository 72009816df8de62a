"""Span tagging with a conditional random field (CRF) over word-shape features.

A word's shape maps uppercase letters to A, other letters to a and digits to 0, and preserves ASCII
punctuation. A batch has few distinct shapes, so features are computed once per shape. Each line is
one sequence, and a word is scored on its own features and those of its neighbours in that line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets, parent_indices, runs
from footlights.llm.crf import PackedSequences, log_likelihood, maximise_lbfgs, viterbi
from footlights.llm.texts import TokenizedTexts, text_or_empty

# Offsets are in code points and end-exclusive.
SPAN_FIELDS = "kind: string, start: long, end: long"
MAX_EXAMPLES = 5_000

_CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
_STEPS, _PENALTY = 80, 0.1
# Surrounding sentence punctuation, which is stripped from spans.
_OPENING, _CLOSING = "\"'<[{", "\"'>]}).,;:!?"


def extract_shape_features(shape: str) -> list[str]:
    """Return the feature names for a word shape. The empty shape is padding at line boundaries."""
    if not shape:
        return ["edge"]
    core = shape.lstrip(_OPENING).rstrip(_CLOSING)
    digit_shape = re.sub("[Aa]+", "a", core)
    short_shape = re.sub("0+", "0", re.sub("A+", "A", re.sub("a+", "a", core)))
    return [
        "word",
        f"shape {core}",
        f"numbers {digit_shape}",
        f"outline {short_shape}",
        f"groups {re.sub('[Aa0]', 'x', core)}",
        f"marks {re.sub('[Aa0]+', 'x', core)}",
        f"digits {min(core.count('0'), 20)}",
        f"classes {''.join(sorted(set(core)))}",
        f"first {shape[0]}",
        f"last {shape[-1]}",
        *(f"has {char}" for char in sorted(set(core))),
    ]


def _char_shape(character: str) -> str:
    if character.isspace():
        return "\n" if character in "\n\r" else " "
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return (
        "0" if character.isdecimal() else character if " " < character <= "~" else "~"
    )


class ShapedTexts:
    """Word offsets and distinct word shapes for a batch of texts joined by newlines."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<i4"
        )
        shape_lookup = np.zeros(max(128, code_points.max() + 1), np.uint8)
        alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
        shape_lookup[alphabet] = [
            ord(_char_shape(chr(code_point))) for code_point in alphabet
        ]
        char_shapes = shape_lookup.take(code_points)
        in_word = char_shapes > ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        line_lengths = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(char_shapes == ord("\n")))
        )
        self.chains = PackedSequences(line_lengths)
        self.lines = parent_indices(line_lengths)
        words = TokenizedTexts.of(pa.array([char_shapes.tobytes()], pa.string()))
        self.features = [
            extract_shape_features(shape)
            for shape in [*words.vocabulary.to_pylist(), ""]
        ]
        self._places = np.arange(len(self.starts)) + _CONTEXT_RADIUS * (self.lines + 1)
        self._codes = np.full(
            len(self.starts) + _CONTEXT_RADIUS * (len(line_lengths) + 1),
            len(words.vocabulary),
        )
        self._codes[self._places] = words.codes

    def shapes_at(self, offset: int) -> np.ndarray:
        """Return the shape id at the given offset from each word, within the same line."""
        return self._codes.take(self._places + offset)

    def numbered_features(
        self, feature_index: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature ids and the count per shape, skipping unknown features."""
        ids_by_shape = [
            [feature_index[name] for name in names if name in feature_index]
            for names in self.features
        ]
        return np.concatenate(ids_by_shape), np.array(list(map(len, ids_by_shape)))

    def emissions(
        self, weights: np.ndarray, feature_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute emission scores per word and state from weights indexed by (offset, feature, state)."""
        shape_scores = np.add.reduceat(
            weights[:, feature_ids], lengths_to_offsets(counts)[:-1], axis=1
        )
        total = np.zeros((len(self.starts), weights.shape[2]), weights.dtype)
        for scores, offset in zip(shape_scores, _CONTEXT_OFFSETS, strict=True):
            total += scores.take(self.shapes_at(offset), axis=0)
        return total


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF with BIO states: 0 is outside, 2k + 1 begins kind k and 2k + 2 continues it."""

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, kind, start, end) for each predicted span."""
        words = ShapedTexts(texts)
        emissions = words.emissions(
            self.weights, *words.numbered_features(self.features)
        )
        states = viterbi(emissions, self.transitions, words.chains)
        tagged = np.flatnonzero(states)
        kind_ids = (states[tagged] - 1) // 2
        is_span_start = states[tagged] % 2 == 1
        is_span_start[1:] |= (np.diff(tagged) > 1) | (np.diff(kind_ids) != 0)
        is_span_start[1:] |= np.diff(words.lines[tagged]) > 0
        for first, count in zip(*runs(np.cumsum(is_span_start)), strict=True):
            start, end = (
                words.starts[tagged[first]],
                words.ends[tagged[first + count - 1]],
            )
            text_index = (
                int(np.searchsorted(words.text_starts, start, side="right")) - 1
            )
            start, end = (
                int(position - words.text_starts[text_index])
                for position in (start, end)
            )
            right_trimmed = texts[text_index][start:end].rstrip(_CLOSING)
            span_text = right_trimmed.lstrip(_OPENING)
            if span_text.count("(") > span_text.count(")"):
                span_text = span_text.removeprefix("(")
            if span_text:
                end = start + len(right_trimmed)
                yield text_index, self.kinds[kind_ids[first]], end - len(span_text), end


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> ShapeTagger:
    """Train a tagger on a small table of `text` and `spans` by L2-regularised maximum likelihood.

    Training runs on the driver using at most `max_examples` rows, sampled by content hash. A word
    belongs to a span if the two overlap. Null texts are treated as empty; null spans and spans with
    a null field are skipped. Duplicate rows each count, other columns are ignored, and input with
    no spans produces a tagger that predicts none.
    """
    df = examples.select(text_or_empty().alias("text"), "spans")
    sample = df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    annotations = [
        (
            text_index,
            span["kind"],
            max(0, span["start"]),
            min(len(row.text), span["end"]),
        )
        for text_index, row in enumerate(sample)
        for span in row.spans or ()
        if span and None not in tuple(span)
    ]
    kinds = sorted({kind for _, kind, _, _ in annotations})
    words = ShapedTexts([r.text for r in sample])
    states = np.zeros(len(words.starts), np.int64)
    for text_index, kind, start, end in annotations:
        start_word = np.searchsorted(
            words.ends, words.text_starts[text_index] + start, side="right"
        )
        end_word = np.searchsorted(words.starts, words.text_starts[text_index] + end)
        if start < end and start_word < end_word:
            states[start_word:end_word] = 2 * kinds.index(kind) + 2
            states[start_word] -= 1
    frequencies = Counter(
        name for shape_id in words.shapes_at(0) for name in words.features[shape_id]
    )
    feature_names = sorted(
        {"edge", "word", *(name for name in frequencies if frequencies[name] > 1)}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    fitted_params = _fit_crf(words, feature_index, states, 2 * len(kinds) + 1)
    return ShapeTagger(
        kinds, feature_index, *(param.astype(np.float32) for param in fitted_params)
    )


def _fit_crf(
    words: ShapedTexts,
    feature_index: dict[str, int],
    states: np.ndarray,
    num_states: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and transitions that maximise the L2-regularised log-likelihood."""
    feature_ids, counts = words.numbered_features(feature_index)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matrix = params.reshape(-1, num_states)
        return (
            matrix[num_states:].reshape(len(_CONTEXT_OFFSETS), -1, num_states),
            matrix[:num_states],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        emissions = words.emissions(weights, feature_ids, counts)
        log_lik, emission_grad, transition_grad = log_likelihood(
            emissions, transitions, words.chains, states
        )
        shape_grads = (
            _sum_by_group(words.shapes_at(offset), emission_grad, len(counts))
            for offset in _CONTEXT_OFFSETS
        )
        weight_grads = (
            _sum_by_group(feature_ids, grad[parent_indices(counts)], len(feature_index))
            for grad in shape_grads
        )
        gradient = np.concatenate([transition_grad, *weight_grads]).ravel()
        return log_lik - _PENALTY * params @ params / 2, gradient - _PENALTY * params

    initial_params = np.zeros(
        (num_states + len(_CONTEXT_OFFSETS) * len(feature_index)) * num_states
    )
    return unpack_params(maximise_lbfgs(objective, initial_params, _STEPS))


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    ).astype(float)
