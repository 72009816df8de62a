"""Count tokens under a unigram model, using a trie to share Viterbi scores across prefixes.

The best segmentation of a pre-token's first n characters does not depend on the rest. Each task
therefore inserts its distinct pre-tokens into a trie and computes each node's forward (Viterbi)
score once for all pre-tokens with that prefix. Each terminal node stores the token count of its
pre-token, and a document's count is the sum over its pre-tokens. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from footlights.llm.arrays import lengths_to_offsets, concat_ranges
from footlights.llm.texts import (
    WordCache,
    TokenizedTexts,
    rebatch_by_bytes,
    to_code_points,
    select_id_and_text,
)
from footlights.llm.trie import ROOT, Trie

WORD_START = "▁"

# Longer pre-tokens are processed in chunks of this length, which bounds the depth of the trie.
_CHUNK_LENGTH = 4096
# Log-probability penalty, in nats, for a fallback byte relative to the rarest piece.
_BYTE_FALLBACK_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class UnigramModel:
    """Pieces and their log-probabilities. Unknown characters fall back to one token per byte."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.pieces = Trie(pa.array(list(log_probabilities), pa.string()))
        self.scores = np.full(len(self.pieces), -np.inf)
        self.scores[self.pieces.terminals] = list(log_probabilities.values())
        self.byte_score = (
            min(log_probabilities.values(), default=0.0) - _BYTE_FALLBACK_PENALTY
        )


def read_pieces(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    Unigram scores are already log-probabilities. BPE scores are integer merge ranks, which are
    converted using Zipf's law, so token counts for a BPE model are approximate.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    exclusions = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in exclusions)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    return {piece: -math.log(rank * harmonic_sum) for rank, piece in ranked}


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return doc_id, n_pretokens, and the best segmentation's n_tokens and log_probability per row.

    A pre-token is a word prefixed with the word-start marker. Ties between segmentations go to the
    one with fewer tokens. Null or empty text has no tokens, and long texts and words are never
    truncated. Rows are counted independently, so IDs may be duplicated or null. Other columns are
    ignored, and empty input produces no rows.
    """
    schema = "doc_id long, n_pretokens long, n_tokens long, log_probability double"
    return select_id_and_text(docs).mapInArrow(
        partial(_count_batch_tokens, model), schema
    )


def compute_forward_scores(
    trie: Trie, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of the best segmentation of each trie node's prefix."""
    scores = np.zeros(len(trie))
    n_tokens = np.zeros(len(trie), np.int64)
    # Partial piece matches at each node of the previous level: the node where each match started
    # and its current state in the piece trie.
    origins = states = np.zeros(0, np.int64)
    active_counts = np.zeros(1, np.int64)
    level_start = ROOT
    for nodes in trie.levels():
        parents = trie.parents[nodes]
        counts = active_counts[parents - level_start]
        inherited = concat_ranges(
            lengths_to_offsets(active_counts)[parents - level_start], counts
        )
        ends = np.concatenate([np.repeat(nodes, counts), nodes])
        origins = np.concatenate([origins[inherited], parents])
        states = np.concatenate([states[inherited], np.full(len(nodes), ROOT)])
        states = model.pieces.step(states, trie.chars[ends])
        active = np.flatnonzero(states >= 0)
        active = active[np.argsort(ends[active], kind="stable")]
        ends = ends[active]
        origins = origins[active]
        states = states[active]

        n_bytes = 1 + np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, trie.chars[nodes], side="right"
        )
        path_ends = np.concatenate([ends, nodes])
        path_n_tokens = np.concatenate(
            [n_tokens[origins] + 1, n_tokens[parents] + n_bytes]
        )
        path_scores = np.concatenate(
            [
                scores[origins] + model.scores[states],
                scores[parents] + n_bytes * model.byte_score,
            ]
        )
        scores[nodes], n_tokens[nodes] = -np.inf, np.iinfo(np.int64).max
        np.maximum.at(scores, path_ends, path_scores)
        is_best = path_scores == scores[path_ends]
        np.minimum.at(n_tokens, path_ends[is_best], path_n_tokens[is_best])
        active_counts = np.bincount(ends - nodes[0], minlength=len(nodes))
        level_start = nodes[0]
    return scores, n_tokens


def _iter_lattice_edges(
    chars: np.ndarray, limit: int, model: UnigramModel
) -> Iterator[tuple]:
    """Return (origin, end, score, token count) per piece or fallback starting before `limit`."""
    origins = ends = np.arange(limit)
    n_bytes = 1 + np.searchsorted(_UTF8_LENGTH_THRESHOLDS, chars[:limit], side="right")
    edges = [(origins, ends + 1, n_bytes * model.byte_score, n_bytes)]
    states = np.full(limit, ROOT)
    while len(origins):
        states = model.pieces.step(states, chars[ends])
        ends = ends + 1
        scores = model.scores[states]
        matches = np.flatnonzero((states >= 0) & np.isfinite(scores))
        edges.append(
            (origins[matches], ends[matches], scores[matches], np.ones_like(matches))
        )
        is_active = (states >= 0) & (ends < len(chars))
        origins = origins[is_active]
        ends = ends[is_active]
        states = states[is_active]
    columns = [np.concatenate(column) for column in zip(*edges, strict=True)]
    by_origin = np.argsort(columns[0], kind="stable")
    return zip(*(column[by_origin].tolist() for column in columns), strict=True)


def _score_long_pretoken(chars: np.ndarray, model: UnigramModel) -> tuple[float, int]:
    """Return the score and token count of the best segmentation of a pre-token of any length.

    Pieces may cross a chunk boundary, so scores past the boundary carry over to the next chunk.
    """
    max_piece_length = sum(1 for _ in model.pieces.levels())
    scores, n_tokens = [0.0], [0]
    for chunk_start in range(0, len(chars), _CHUNK_LENGTH):
        chunk = chars[chunk_start : chunk_start + _CHUNK_LENGTH + max_piece_length]
        limit = min(len(chunk), _CHUNK_LENGTH)
        padding = len(chunk) + 1 - len(scores)
        scores = scores + [-math.inf] * padding
        n_tokens = n_tokens + [0] * padding
        for origin, end, score, count in _iter_lattice_edges(chunk, limit, model):
            score = scores[origin] + score
            count = n_tokens[origin] + count
            if score > scores[end] or (score == scores[end] and count < n_tokens[end]):
                scores[end], n_tokens[end] = score, count
        scores = scores[limit:]
        n_tokens = n_tokens[limit:]
    return scores[0], n_tokens[0]


def _segment_words(model: UnigramModel, words: pa.StringArray) -> pa.StructArray:
    """Return the best segmentation's score and token count for each word's pre-token."""
    pretokens = pc.binary_join_element_wise(WORD_START, words, "")
    is_long = pc.greater(pc.utf8_length(pretokens), _CHUNK_LENGTH)
    trie = Trie(pc.if_else(is_long, "", pretokens))
    scores, n_tokens = (
        values[trie.terminals] for values in compute_forward_scores(trie, model)
    )
    for word_idx in pc.indices_nonzero(is_long).to_pylist():
        chars, _ = to_code_points(pretokens.slice(word_idx, 1))
        scores[word_idx], n_tokens[word_idx] = _score_long_pretoken(chars, model)
    return pa.StructArray.from_arrays([scores, n_tokens], ["score", "tokens"])


def _count_batch_tokens(
    model: UnigramModel, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    segment_cached = WordCache(partial(_segment_words, model))
    for batch in rebatch_by_bytes(batches):
        words = TokenizedTexts.of(batch["text"])
        scores, n_tokens = (
            words.totals(values.to_numpy()[words.codes])
            for values in segment_cached(words.vocabulary).flatten()
        )
        yield pa.record_batch(
            [batch["doc_id"], words.counts, n_tokens.astype(np.int64), scores],
            ["doc_id", "n_pretokens", "n_tokens", "log_probability"],
        )
