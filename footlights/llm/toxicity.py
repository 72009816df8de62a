"""Lexicon-based toxicity scoring with fuzzy matching and down-weighting of quoted text.

Training selects the words whose unquoted use is significantly associated with toxic labels and
weights each by its log odds ratio. The labelled vocabulary is then matched against that lexicon
with Levenshtein automata to estimate the reliability of each term's spelling variants and to
identify the variants that are ordinary words.

Scoring matches every word in the same way. Each distinct hit adds its weight to the document's
evidence, doubled if it addresses the reader. Only the strongest quoted hit counts, at a reduced
weight. A logistic regression fitted to the labels calibrates the evidence against the baseline
expected for a clean text of the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets, splitmix64, sigmoid
from footlights.llm.fuzzy_lexicon import MAX_EDITS, FuzzyLexicon
from footlights.llm.mentions import TermContexts
from footlights.llm.scratch import ScratchDirectory
from footlights.llm.texts import (
    WordCache,
    TokenizedTexts,
    rebatch_by_bytes,
    select_id_and_text,
    compute_shingle_sets,
    text_or_empty,
)
from footlights.operators.joins import lookup

MAX_LABELS = 100_000

# Prior reliability of a spelling variant at edit distance 1 and 2 from a term.
_SPELLING_PRIORS = np.array([0.5, 0.2])
_PRIOR_SPELLINGS = 2
_KNOWN_TERM_WEIGHT = 6.0
_MIN_TERM_WEIGHT = math.log(6)
_MIN_DOCUMENTS = 3
_FALSE_TERM_SHARE = 0.2
# Upper bounds on the coefficients. Regardless of the labels, a text without evidence scores low
# and a higher baseline never raises a score.
_CALIBRATION_BOUNDS = (-2.0, math.inf, 0.0, math.inf)
_FINGERPRINTS, _SHARED_BY_COPIES = 16, 4


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic calibration that maps its evidence to a probability.

    Attributes:
        weights: Per-term evidence for a hit at edit distance 0, 1 and 2.
        ordinary_words: Fuzzy matches that are ignored because they occur in clean documents.
        quotation_weight: Multiplier applied to the evidence of a quoted hit.
        chance: Baseline evidence per word in clean documents.
        curve: The intercept, followed by the coefficients for log evidence, log baseline
            evidence and log evidence per hundred words.
    """

    weights: Mapping[str, Sequence[float]]
    ordinary_words: frozenset[str] = frozenset()
    quotation_weight: float = 0.1
    chance: float = 0.0
    curve: Sequence[float] = (-5.0, 3.2, -3.2, 0.0)

    def features(self, evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Build the calibration feature matrix, with one row per document."""
        log_features = np.log1p(
            [evidence, self.chance * word_counts, evidence / (1 + word_counts / 100)]
        )
        return np.stack([np.ones(len(word_counts)), *log_features], axis=1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Samples at most `max_labels` labelled documents by hash and learns every term they support.
    `known_terms` (words, or stems ending in "*") are always included in the lexicon. Null labels
    and ids are skipped, and a document with conflicting labels is treated as toxic. Without labels,
    no terms are learned.
    """
    with ScratchDirectory(docs.sparkSession, "toxicity") as scratch:
        sample = _sample_labels(labels, max_labels)
        labelled = scratch.keep(
            select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
        )
        labelled = _drop_toxic_near_duplicates(labelled, scratch)
        counts = labelled.mapInArrow(
            _word_counts, "word string, toxic long, clean long"
        )
        sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        counts = scratch.keep(
            counts.groupBy("word").agg(*sums).filter("toxic + clean > 0")
        )
        return _calibrate_model(_lexicon(counts, known_terms), labelled)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1), evidence, n_words, n_hits and n_quoted (quoted hits) per row.

    A null or empty text has no evidence and gets the corresponding low score. Long texts are not
    truncated. Rows are scored independently, so ids may be duplicated or null. Other columns are
    ignored, and empty input returns no rows.
    """
    return _score_texts(select_id_and_text(docs), model)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns and avoiding a shuffle.

    Null and empty texts are kept, long texts are not truncated, and rows scoring exactly
    `threshold` are dropped. Rows are scored independently, so duplicates get the same result. Empty
    input returns no rows.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _BatchScorer(model)
        for texts in batches:
            chunks = rebatch_by_bytes([pa.record_batch([texts], ["text"])])
            yield pa.array(
                np.concatenate([scorer(chunk["text"])["score"] for chunk in chunks])
            )

    return docs.filter(score(text_or_empty()) < threshold)


class _BatchScorer:
    """Scores batches of text, reusing the compiled lexicon and word cache within a task."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._lexicon = FuzzyLexicon(list(model.weights))
        self._weights = np.array(list(model.weights.values())).reshape(
            -1, MAX_EDITS + 1
        )
        self._ordinary = pa.array(sorted(model.ordinary_words), pa.string())
        self._weight_of = WordCache(self._look_up)

    def _look_up(self, words: pa.StringArray) -> pa.Array:
        word_idx, term_idx, distances = self._lexicon.matches(words)
        weights = np.zeros(len(words))
        np.maximum.at(weights, word_idx, self._weights[term_idx, distances])
        return pc.if_else(pc.is_in(words, self._ordinary), 0.0, pa.array(weights))

    def __call__(self, texts: pa.StringArray) -> dict[str, np.ndarray]:
        contexts, model = TermContexts(texts), self._model
        codes = contexts.terms.codes
        word_counts = contexts.word_counts
        weights = self._weight_of(contexts.terms.vocabulary).to_numpy()
        hits = np.flatnonzero((weights > 0)[codes])
        text_idx = contexts.text_of(hits)
        quotation = contexts.quotation(hits)
        is_quoted = quotation == 1
        address_boost = 1 + contexts.is_addressed(hits)
        multipliers = (
            quotation * model.quotation_weight + (1 - quotation) * address_boost
        )
        # Take the maximum evidence per (text, word). A text's quoted hits form a single group.
        group_keys, group_idx = np.unique(
            text_idx << 32 | (codes[hits] + 1) * ~is_quoted, return_inverse=True
        )
        group_max = np.zeros(len(group_keys))
        np.maximum.at(group_max, group_idx, weights[codes[hits]] * multipliers)
        # Sum in sorted order so that floating-point results do not depend on batching.
        order = np.argsort(group_max)
        evidence = np.bincount(
            group_keys[order] >> 32, group_max[order], len(texts)
        ).astype(float)
        return {
            "score": sigmoid(
                (model.features(evidence, word_counts) * model.curve).sum(axis=1)
            ),
            "evidence": evidence,
            "n_words": word_counts,
            "n_hits": np.bincount(text_idx, minlength=len(texts)),
            "n_quoted": np.bincount(text_idx[is_quoted], minlength=len(texts)),
        }


def _score_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with the scorer's output columns."""
    passthrough_schema = texts.drop("text").schema

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _BatchScorer(model)
        for batch in rebatch_by_bytes(batches):
            passthrough = {name: batch[name] for name in passthrough_schema.names}
            yield pa.record_batch(passthrough | scorer(batch["text"]))

    score_schema = (
        "score double, evidence double, n_words long, n_hits long, n_quoted long"
    )
    return texts.mapInArrow(
        score_batches, f"{passthrough_schema.toDDL()}, {score_schema}"
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return doc_id and is_toxic for at most `max_labels` documents, hash-sampled pre-shuffle."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    id_hash = F.xxhash64("doc_id")
    sampled = valid_labels.filter(
        F.pmod(id_hash, F.lit(max(1, valid_labels.count()))) < max_labels
    )
    by_document = sampled.groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic"))
    return by_document.orderBy(id_hash).limit(max_labels)


def _drop_toxic_near_duplicates(
    labelled: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Drop near-duplicate toxic documents using MinHash, keeping the lowest doc_id.

    Otherwise every rare word in a heavily duplicated toxic page would be learned as a toxic term.
    """

    def compute_minhashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salts = splitmix64(np.arange(_FINGERPRINTS))
        for batch in rebatch_by_bytes(batches):
            signatures = [
                [
                    int((shingles ^ salt).view(np.int64).min())
                    for salt in salts
                    if len(shingles)
                ]
                for shingles in compute_shingle_sets(batch["text"], 5)
            ]
            columns = [batch["doc_id"], pa.array(signatures, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "marks"])

    signatures_df = labelled.filter("is_toxic").mapInArrow(
        compute_minhashes, "doc_id long, marks array<long>"
    )
    minhashes = signatures_df.select("doc_id", F.explode("marks").alias("mark"))
    min_doc_ids = minhashes.groupBy("mark").agg(F.min("doc_id").alias("first"))
    match_counts = (
        lookup(minhashes, min_doc_ids, "mark")
        .filter("doc_id > first")
        .groupBy("doc_id")
        .count()
    )
    duplicates = match_counts.filter(F.col("count") >= _SHARED_BY_COPIES).select(
        "doc_id"
    )
    # Safe to broadcast: the number of duplicates is bounded by the label sample size.
    return labelled.join(F.broadcast(scratch.keep(duplicates)), "doc_id", "left_anti")


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per batch, the toxic and clean documents in which each word appears unquoted."""
    for batch in rebatch_by_bytes(batches):
        contexts = TermContexts(batch["text"])
        terms = contexts.terms
        is_unquoted = contexts.quotation(np.arange(len(terms.codes))) < 1
        unquoted = TokenizedTexts(
            terms.vocabulary,
            terms.codes[is_unquoted],
            lengths_to_offsets(is_unquoted)[terms.offsets],
        )
        codes, text_idx, _ = unquoted.postings()
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[text_idx]
        counts = [
            np.bincount(codes[mask], minlength=len(terms.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([terms.vocabulary, *counts], ["word", "toxic", "clean"])


def _lexicon(counts: DataFrame, known_terms: Iterable[str]) -> ToxicityModel:
    """Select lexicon terms from document frequencies and weight their spelling variants."""
    totals = (F.zeroifnull(F.sum(label)) + 1 for label in ("toxic", "clean"))
    toxic, clean = F.col("toxic"), F.col("clean")
    is_tested = (toxic + clean >= _MIN_DOCUMENTS) & (F.col("word") != "")
    num_tests, total_toxic, total_clean = counts.agg(
        F.count_if(is_tested), *totals
    ).first()
    base_rate = total_toxic / (total_toxic + total_clean)
    odds = (toxic + base_rate) / (clean + 1 - base_rate)
    counts = counts.withColumn("weight", F.log(odds * total_clean / total_toxic))

    def llr_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (rate * (toxic + clean)))
        ).otherwise(0)

    llr = (llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate)).alias("ratio")
    candidates = counts.filter(
        is_tested & (F.col("weight") >= _MIN_TERM_WEIGHT)
    ).select("*", llr)
    ranked = candidates.orderBy(F.desc("ratio"), "word").collect()
    # Benjamini-Hochberg procedure. The log-likelihood ratio (LLR) gives a bound on the p-value.
    false_positives = enumerate((num_tests * math.exp(-row.ratio) for row in ranked), 1)
    num_accepted = max(
        (n for n, expected in false_positives if expected <= _FALSE_TERM_SHARE * n),
        default=0,
    )
    exact_weights = {row.word: row.weight for row in ranked[:num_accepted]}
    for term in map(str.lower, known_terms):
        exact_weights[term] = max(exact_weights.get(term, 0), _KNOWN_TERM_WEIGHT)

    # Count the mostly toxic variants and the ordinary ones per term and edit distance.
    variants = _find_fuzzy_matches(counts, list(exact_weights))
    variant_counts = np.zeros((2, len(exact_weights), MAX_EDITS))
    for group in variants.groupBy("is_ordinary", "term", "distance").count().collect():
        variant_counts[int(group.is_ordinary), group.term, group.distance - 1] = group[
            "count"
        ]
    excess_toxic = (
        np.maximum(0, variant_counts[0] - variant_counts[1])
        + _PRIOR_SPELLINGS * _SPELLING_PRIORS
    )
    reliability = excess_toxic / (variant_counts.sum(axis=0) + _PRIOR_SPELLINGS)
    weights = {
        term: (weight, *(weight * multipliers).tolist())
        for (term, weight), multipliers in zip(
            exact_weights.items(), reliability, strict=True
        )
    }
    ordinary_rows = variants.filter("is_ordinary").select("word").distinct().collect()
    return ToxicityModel(
        weights, frozenset(row.word for row in ordinary_rows).difference(weights)
    )


def _find_fuzzy_matches(counts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the words that match a term inexactly, with the term index and edit distance."""

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            word_idx, term_idx, distances = map(
                pa.array, lexicon.matches(batch["word"])
            )
            yield batch.take(word_idx).append_column("term", term_idx).append_column(
                "distance", distances
            )

    words = counts.select(
        "word", (F.col("weight") < _MIN_TERM_WEIGHT).alias("is_ordinary")
    )
    schema = "word string, is_ordinary boolean, term long, distance long"
    return words.mapInArrow(match_batches, schema).filter("distance > 0")


def _calibrate_model(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the calibration by Newton's method, with a Gaussian prior centred on `model.curve`."""
    columns = "is_toxic", "evidence", "n_words"
    max_exprs = (F.max(column).alias(column) for column in columns)
    by_document = _score_texts(labelled, model).groupBy("doc_id").agg(*max_exprs)
    # Exclude toxic documents with no lexicon evidence, which would only flatten the curve.
    examples = (
        by_document.filter("evidence > 0 OR NOT is_toxic").toArrow().sort_by("doc_id")
    )
    is_toxic, evidence, word_counts = (
        examples[column].to_numpy() for column in columns
    )
    model = replace(
        model,
        chance=float(evidence[~is_toxic].sum() / (1 + word_counts[~is_toxic].sum())),
    )
    features = model.features(evidence, word_counts)
    coefs = np.array(model.curve)
    for _ in range(100):
        predicted = sigmoid(features @ coefs)
        gradient = features.T @ (predicted - is_toxic) + coefs - model.curve
        hessian = features.T * (predicted * (1 - predicted)) @ features + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, 2 * np.abs(step).max())
    return replace(model, curve=tuple(np.minimum(coefs, _CALIBRATION_BOUNDS).tolist()))
