"""Tests for fuzzy matching against reference edit distances, context rules and held-out accuracy.

All insults and surrounding sentences are synthetic test data.
"""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footlights.llm.fuzzy_lexicon import MAX_SUFFIX_LENGTH, FuzzyLexicon, allowed_edits
from footlights.llm.queries import (
    is_held_out,
    table,
    fit_toxicity_on_train_split,
    toxicity_scores,
)
from footlights.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import create_documents_df, sort_rows, generate_prose

MODEL = ToxicityModel({"grobnik": (8, 4, 1)}, frozenset({"grobnic"}))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def collect_toxicity_scores(spark, texts, model):
    docs = create_documents_df(spark, enumerate(texts), 1).sortWithinPartitions(
        "doc_id"
    )
    return score_toxicity(docs, model).collect()


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=8), max_size=12, unique=True),
    st.lists(st.text("abé😀", max_size=10), max_size=25),
    st.sampled_from(["", "x" * 50]),
)
def test_lookup_matches_exactly_the_terms_within_allowed_edits(terms, words, stem):
    terms, words = [stem + term for term in terms], [stem + word for word in words] + [
        "a" * 200
    ]
    actual = zip(*FuzzyLexicon(terms).matches(pa.array(words)))
    assert sorted(actual) == [
        (w, t, edit_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
        if edit_distance(word.removeprefix(stem), term.removeprefix(stem))
        <= allowed_edits(term)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=5), max_size=8, unique=True),
    st.lists(st.text("abé😀", max_size=10), max_size=25),
    st.sampled_from(["", "x" * 52]),
)
def test_stem_matches_exactly_the_words_within_max_suffix_length(stems, words, prefix):
    stems, words = [prefix + stem for stem in stems], [
        prefix + word for word in words
    ] + ["a" * 200]
    lexicon = FuzzyLexicon([*(f"{stem}*" for stem in stems), *stems])
    actual = [
        match
        for match in zip(*lexicon.matches(pa.array(words)))
        if match[1] < len(stems)
    ]
    assert sorted(actual) == [
        (w, s, 0)
        for w, word in enumerate(words)
        for s, stem in enumerate(stems)
        if word.startswith(stem) and len(word) - len(stem) <= MAX_SUFFIX_LENGTH
    ]


def test_distinguishes_quotation_from_abuse(spark):
    expected = {
        "What a Grobnik!": 8,
        "you grobnik": 16,
        "such a gr0bnik, gr0bnik, gr0bnik": 4,
        "a gr0bnik and a grbnk": 5,
        "the grobnic valley": 0,
        'The post read "go away, you grobnik", and was removed.': 0.8,
        "«grobnik» or “gr0bnik”": 0.8,
        "someone called the clerk grobnik": 0.8,
        'it says "hello" to all of us grobnik and "bye"': 8,
        'an "unclosed mark and a grobnik': 8,
        'or" he said': 0,
        "grobnik": 8,
        "shut up,grobnik": 8,
        "you—grobnik": 16,
        "a gro!nik": 4,
        'the note:"shut up,grobnik" was removed': 0.8,
        "I said shut up grobnik": 8,
        "they said grobnik": 0.8,
        "they said shut up grobnik": 5.6,
        '"you grobnik" ' * 150: 16,
    }
    scores = collect_toxicity_scores(spark, expected, MODEL)
    assert [row.evidence for row in scores] == pytest.approx(list(expected.values()))
    assert all((row.score >= 0.3) == (row.evidence >= 4) for row in scores)


def test_fit_learns_insults_and_ignores_near_duplicate_page_terms(spark):
    rng = random.Random(7)
    page = f"{generate_prose(rng, 80)} weatherproof snerdle"
    toxic = [
        f"{generate_prose(rng, 30)} {rng.choice(['snerdle', 'grobnik'])}"
        for _ in range(40)
    ]
    clean = [generate_prose(rng, 30) for _ in range(300)] + [
        'the slur "snerdle"',
        "a snerdly day",
    ] * 5
    texts = [*toxic, *(f"{page} {n}" for n in range(40)), *clean]
    label_rows = [(n, int(n < 80)) for n in range(len(texts))] + [
        (None, 1),
        (100, None),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity_model(
        create_documents_df(spark, enumerate(texts)), labels, known_terms=["Blarfwit"]
    )
    assert set(model.weights) == {"snerdle", "grobnik", "blarfwit"}
    scores = collect_toxicity_scores(
        spark, ["snerdle", "you gr0bnik", "blarfwit", "snerdly", "weatherproof"], model
    )
    assert [row.score >= 0.3 for row in scores] == [True, True, True, False, False]


def test_fit_learns_all_terms_supported_by_labels(spark):
    rng = random.Random(15)
    terms = sorted(
        {"".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(2_500)}
    )
    toxic = [
        " ".join(rng.sample(terms[n::100], 25)) for n in range(100) for _ in range(6)
    ]
    texts = [*toxic, *["a fine day"] * 8_000]
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    )
    assert sorted(model.weights) == terms
    assert [
        row.n_hits
        for row in collect_toxicity_scores(spark, [terms[0], terms[-1]], model)
    ] == [1, 1]


def test_very_long_terms_are_learned_and_matched_exactly(spark):
    term, stem = "grobnik" * 14 + "ly", "zlubb" * 20
    texts = [f"{n} {term}" for n in range(10)] + ["a fine day"] * 200
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 10) toxic"), [f"{stem}*"]
    )
    scores = collect_toxicity_scores(
        spark, [term, term[:-1], f"{stem}ed", f"{stem}ington"], model
    )
    assert [row.n_hits for row in scores] == [1, 0, 1, 0]


def test_scores_match_brute_force_reference(spark):
    rng = random.Random(8)
    vocabulary = [
        "grobnik",
        "Grobnik!",
        "gr0bnik",
        "grbnk",
        "grobnic",
        "you",
        *"abcdefghijklmnop",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(15))) for _ in range(300)]
    for text, row in zip(
        texts, collect_toxicity_scores(spark, texts, MODEL), strict=True
    ):
        words = text.lower().replace("!", "").split()
        max_weights = {}
        for position, word in enumerate(words):
            if word != "grobnic" and (edits := edit_distance(word, "grobnik")) <= 2:
                targeted = "you" in words[max(0, position - 3) : position + 4]
                max_weights[word] = max(
                    max_weights.get(word, 0), (8, 4, 1)[edits] * (1 + targeted)
                )
        odds = math.exp(-5) * (1 + sum(max_weights.values())) ** 3.2
        assert row.score == pytest.approx(odds / (1 + odds))


def test_known_stem_matches_inflections_without_toxic_labels(spark):
    docs = create_documents_df(spark, enumerate(["a fine day", "another fine day"]))
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "0 AS toxic"), known_terms=["Zlubb*"]
    )
    scores = collect_toxicity_scores(
        spark, ["Zlubbiest!", "zlubb", 'the word "zlubbs"', "zlubbington"], model
    )
    assert [row.score >= 0.3 for row in scores] == [True, True, False, False]


def test_handles_edge_case_rows_and_empty_model(spark, edge_rows):
    rows = [(n, f"{text} grobnik" if n in (6, 7) else text) for n, text, _ in edge_rows]
    docs = create_documents_df(spark, rows)
    actual = score_toxicity(docs, MODEL).select("doc_id", "n_hits").collect()
    assert sort_rows(actual) == sort_rows((n, int(n in (6, 7))) for n, _ in rows)
    clean_df = docs.filter("coalesce(doc_id, 0) NOT IN (6, 7)")
    assert sort_rows(drop_toxic(docs, MODEL, 0.3).collect()) == sort_rows(
        clean_df.collect()
    )
    model = fit_toxicity_model(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert not model.weights and drop_toxic(docs, model, 0.3).count() == len(rows)


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, input_dir).join(
        table(spark, input_dir, "labels"), "doc_id"
    )
    rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert rates[1] >= 0.95 and rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    labels = table(spark, corpus_dir, "labels").withColumn("held_out", is_held_out())
    flipped_df = labels.selectExpr("doc_id", "if(held_out, 1 - toxic, toxic) AS toxic")
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = table(spark, corpus_dir, "documents")
    assert fit_toxicity_on_train_split(
        spark, docs, str(tmp_path)
    ) == fit_toxicity_on_train_split(spark, docs, corpus_dir)
