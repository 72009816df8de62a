"""Test votes, the label model and the scorer against reference versions and held-out labels."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from footlights.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    train_quality_model,
    score_quality,
)
from footlights.llm.queries import quality_scores, table
from footlights.llm.text_profile import TextProfile
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)


def plain_measures(text):
    words = split_words(text)
    chars = "".join(words)
    bigrams = list(pairwise(words))
    char_counts = {
        "letters": sum(map(str.isalpha, chars)),
        "capitals": sum(map(str.isupper, chars)),
        "digits": sum(map(str.isdigit, chars)),
        "symbols": sum(not (c.isalpha() or c.isdigit()) for c in chars),
    }
    word_stats = {
        "word_length": len(chars),
        "plain_words": sum(
            sum(map(str.isalpha, w)) >= max(1, len(w) - 1) for w in words
        ),
        "short_words": sum(word.isalpha() and len(word) <= 3 for word in words),
        "sentence_ends": sum(word[-1] in ".!?…" for word in words),
        "commonest_word": max(Counter(words).values(), default=1) - 1,
        "echoed_words": sum(a == b for a, b in bigrams),
        "repeated_pairs": len(bigrams) - len(set(bigrams)),
    }
    return (
        {"words": len(words)}
        | {name: count / max(1, len(chars)) for name, count in char_counts.items()}
        | {name: count / max(1, len(words)) for name, count in word_stats.items()}
    )


def reference_vote(labeller, value):
    sign = 1 if labeller.good > labeller.bad else -1
    if sign * value <= sign * labeller.bad:
        return BAD
    return GOOD if sign * value >= sign * labeller.good else ABSTAIN


def reference_posteriors(vote_matrix):
    """Run expectation-maximisation over individual documents, without grouping identical votes."""

    def compute_joint_probs(weights, smoothing):
        vote_counts = [list(smoothing) for _ in vote_matrix[0]]
        for votes, weight in zip(vote_matrix, weights, strict=True):
            for counts, vote in zip(vote_counts, votes, strict=True):
                counts[vote] += weight
        prior = (sum(weights) + 1) / (len(weights) + 2)
        vote_probs = (
            (c[v] / sum(c) for c, v in zip(vote_counts, row, strict=True))
            for row in vote_matrix
        )
        return [prior * math.prod(probs) for probs in vote_probs]

    posteriors = [0.25 ** votes.count(BAD) for votes in vote_matrix]
    for _ in range(200):
        joint_bad = compute_joint_probs(
            [1 - posterior for posterior in posteriors], (1, 0.5, 0.5)
        )
        posteriors = [
            g / (g + b)
            for g, b in zip(
                compute_joint_probs(posteriors, (0.05, 0.5, 1)), joint_bad, strict=True
            )
        ]
    return posteriors


def newton_scores(texts, labels, dimension):
    """Return optimal ridge logistic regression scores, using Newton's method in kernel form."""
    rows, columns, values = TextProfile(pa.array(texts)).features(dimension)
    features = np.zeros((len(texts), dimension))
    np.add.at(features, (rows, columns), values)
    kernel = features @ features.T
    dual_coef = np.zeros(len(texts))
    for _ in range(30):
        scores = 1 / (1 + np.exp(-kernel @ dual_coef))
        jacobian = (scores * (1 - scores))[:, None] * kernel + 0.3 * np.eye(len(texts))
        dual_coef -= np.linalg.solve(jacobian, scores - labels + 0.3 * dual_coef)
    return scores.tolist()


def test_posteriors_and_scores_match_reference(spark, sample_dir, monkeypatch):
    docs = table(spark, sample_dir, "documents")
    texts = [row.text or "" for row in docs.orderBy("doc_id").collect()]
    model = train_quality_model(docs)
    vote_matrix = [
        [
            reference_vote(labeller, measures[labeller.measure])
            for labeller in model.labellers
        ]
        for measures in map(plain_measures, texts)
    ]
    posteriors = reference_posteriors(vote_matrix)
    scores = newton_scores(texts, posteriors, len(model.weights))
    actual = sorted(score_quality(docs, model).collect())
    assert [row.posterior for row in actual] == pytest.approx(posteriors, abs=1e-6)
    # Training stops just short of the optimum by default; it converges with more gradient steps.
    assert [row.score for row in actual] == pytest.approx(scores, abs=0.02)
    monkeypatch.setattr("footlights.llm.quality._GRADIENT_STEPS", 1000)
    actual = sorted(score_quality(docs, train_quality_model(docs)).collect())
    assert [row.score for row in actual] == pytest.approx(scores, abs=0.001)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.prior == pytest.approx(0.7, abs=0.015)


def test_measures_do_not_cross_document_boundaries():
    measures = TextProfile(pa.array(["Go go go go 42 |", "| end.", " "])).measures
    assert measures["words"].tolist() == [6, 2, 0]
    assert measures["echoed_words"].tolist() == [2 / 6, 0, 0]
    assert measures["repeated_pairs"].tolist() == [1 / 6, 0, 0]
    assert measures["symbols"].tolist() == [1 / 11, 2 / 5, 0]
    assert measures["sentence_ends"].tolist() == [0, 1 / 2, 0]


def test_model_trained_on_bounded_sample_classifies_unseen_documents(spark):
    rng = random.Random(8)

    def generate_corpus(count):
        # Every fifth text is corrupted on purpose.
        texts = [generate_prose(rng, rng.randrange(60, 200)) for _ in range(count)]
        corrupted = [text.replace(" ", rng.choice([" | ", "### "])) for text in texts]
        return create_documents_df(
            spark, [(n, (texts if n % 5 else corrupted)[n]) for n in range(count)]
        )

    model = train_quality_model(generate_corpus(600), max_examples=200)
    actual = score_quality(generate_corpus(100), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 > 0) for row in actual)


def test_handles_edge_case_rows_and_empty_tables(spark, edge_rows):
    docs = create_documents_df(spark, edge_rows)
    actual = score_quality(docs, train_quality_model(docs)).collect()
    assert all(0 <= row.score <= 1 and 0 <= row.posterior <= 1 for row in actual)
    expected = [(doc_id, bool(split_words(text))) for doc_id, text, _ in edge_rows]
    assert sort_rows((row.doc_id, row.score > 0) for row in actual) == sort_rows(
        expected
    )


def test_query_agrees_with_manual_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = quality_scores(spark, data_dir).join(
        table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1
