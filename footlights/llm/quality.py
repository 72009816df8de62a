"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation over the counts of
all vote patterns (Dawid and Skene, 1979) estimates how each function votes on good and bad
documents. The resulting posterior labels train a logistic regression scorer over hashed features,
which also ranks the documents on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets, parent_indices, sigmoid
from footlights.llm.text_profile import TextProfile
from footlights.llm.texts import rebatch_by_bytes, select_id_and_text

BAD, ABSTAIN, GOOD = range(3)

MAX_LABELLERS = 13
MAX_EXAMPLES = 10_000
DIMENSION = 4096

_EM_STEPS, _GRADIENT_STEPS = 200, 120
_LEARNING_RATE, _RIDGE = 0.5, 0.3


@dataclass(frozen=True)
class LabellingFunction:
    """Votes BAD or GOOD when a measure reaches the `bad` or `good` threshold; abstains in between."""

    measure: str
    bad: float
    good: float

    def votes(self, profile: TextProfile) -> np.ndarray:
        scaled = (profile.measures[self.measure] - self.bad) / (self.good - self.bad)
        return np.where(scaled <= 0, BAD, np.where(scaled >= 1, GOOD, ABSTAIN))


LABELLING_FUNCTIONS = (
    LabellingFunction("words", bad=20, good=50),
    LabellingFunction("word_length", bad=12, good=9),
    LabellingFunction("letters", bad=0.85, good=0.93),
    LabellingFunction("capitals", bad=0.3, good=0.1),
    LabellingFunction("digits", bad=0.2, good=0.05),
    LabellingFunction("symbols", bad=0.1, good=0.06),
    LabellingFunction("plain_words", bad=0.8, good=0.92),
    LabellingFunction("short_words", bad=0.1, good=0.2),
    LabellingFunction("sentence_ends", bad=0.01, good=0.04),
    LabellingFunction("commonest_word", bad=0.2, good=0.1),
    LabellingFunction("echoed_words", bad=0.15, good=0.05),
    LabellingFunction("repeated_pairs", bad=0.6, good=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and P(vote | class) for each labelling function."""

    prior: float
    confusion: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to distinct vote patterns and their counts."""
        one_hot_votes = votes[:, :, None] == np.arange(3)
        # Pseudocounts keep every estimate above zero and identify which class is the good one.
        smoothing = np.array([[1.0, 0.5, 0.5], [0.05, 0.5, 1.0]])[:, None, :]
        p_good = 0.25 ** (votes == BAD).sum(axis=1)
        for _ in range(_EM_STEPS):
            weights = np.stack([1 - p_good, p_good]) * counts
            expected_counts = np.tensordot(weights, one_hot_votes, axes=1) + smoothing
            prior = (weights[1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                float(prior),
                expected_counts / expected_counts.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        log_ratios = np.log(self.confusion[1] / self.confusion[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(log_ratios.sum(axis=1) + np.log(self.prior / (1 - self.prior)))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint_bad = self.confusion[0] * (1 - self.prior)
        joint_good = self.confusion[1] * self.prior
        return (joint_bad[:, BAD] + joint_good[:, GOOD]) / (
            1 - joint_bad[:, ABSTAIN] - joint_good[:, ABSTAIN]
        )


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, the fitted label model and the weights of the hashed features."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most `max_examples` of them.

    The examples are sampled by hash. With at most 13 labelling functions, the vote patterns always
    fit in driver memory.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    texts = select_id_and_text(docs)
    encoded_votes = texts.mapInArrow(
        partial(_encode_vote_patterns, labellers), "pattern long"
    )
    patterns = encoded_votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    counts = patterns["count"].to_numpy()
    votes = (
        patterns["pattern"].to_numpy()[:, None] // _ternary_place_values(labellers) % 3
    )
    label_model = LabelModel.fit(votes, counts)

    hashed_texts = texts.select(F.xxhash64("doc_id", "text").alias("lot"), "text")
    sample = hashed_texts.filter(
        F.pmod("lot", F.lit(max(1, int(counts.sum())))) < max_examples
    )
    schema = "lot long, label double, slots array<int>, values array<float>"
    examples = sample.mapInArrow(
        partial(_build_training_examples, labellers, label_model), schema
    )
    weights = _fit_scorer(examples.orderBy("lot").limit(max_examples).toArrow())
    return QualityModel(tuple(labellers), label_model, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, the scorer's `score` and the label model's `posterior` for each row.

    Both range from 0 to 1, and higher is better. Null texts and texts without words score 0. Long
    texts are not truncated, and rows are scored independently, so ids may be duplicated or null.
    Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, score double, posterior double"
    return select_id_and_text(docs).mapInArrow(partial(_score_batches, model), schema)


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels using full-batch AdaGrad."""
    labels = examples["label"].to_numpy()
    indices = examples["slots"].combine_chunks()
    row_ids = parent_indices(indices.value_lengths().to_numpy())
    indices = indices.flatten().to_numpy().astype(int)
    values = examples["values"].combine_chunks().flatten().to_numpy()
    weights = np.zeros(DIMENSION)
    squared_gradient_sum = np.ones(DIMENSION)
    for _ in range(_GRADIENT_STEPS):
        errors = (
            sigmoid(np.bincount(row_ids, weights[indices] * values, len(labels)))
            - labels
        )
        gradient = (
            np.bincount(indices, errors[row_ids] * values, DIMENSION) + _RIDGE * weights
        )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _ternary_place_values(labellers: Sequence[LabellingFunction]) -> np.ndarray:
    return 3 ** np.arange(len(labellers))


def _build_vote_matrix(
    labellers: Sequence[LabellingFunction], profile: TextProfile
) -> np.ndarray:
    return np.stack([labeller.votes(profile) for labeller in labellers], axis=1)


def _encode_vote_patterns(
    labellers: Sequence[LabellingFunction], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in rebatch_by_bytes(batches):
        votes = _build_vote_matrix(labellers, TextProfile(batch["text"]))
        yield pa.record_batch([votes @ _ternary_place_values(labellers)], ["pattern"])


def _build_training_examples(
    labellers: Sequence[LabellingFunction],
    label_model: LabelModel,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        profile = TextProfile(batch["text"])
        row_ids, indices, values = profile.features(DIMENSION)
        offsets = lengths_to_offsets(np.bincount(row_ids))
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "label": label_model.posterior(_build_vote_matrix(labellers, profile)),
                "slots": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
            }
        )


def _score_batches(
    model: QualityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        profile = TextProfile(batch["text"])
        row_ids, indices, values = profile.features(len(model.weights))
        scores = sigmoid(np.bincount(row_ids, model.weights[indices] * values))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores * (profile.measures["words"] > 0),
                "posterior": model.label_model.posterior(
                    _build_vote_matrix(model.labellers, profile)
                ),
            }
        )
