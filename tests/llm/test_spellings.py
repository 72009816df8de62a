"""Test spelling groups against a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import pytest

from footlights.llm.spellings import count_words, group_spellings, extract_words
from tests.llm.corpora import create_documents_df, sort_rows


def is_within_one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = len(commonprefix([a, b]))
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def brute_force_spelling_groups(counts):
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    most_frequent = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    corrections = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def collect_spelling_groups(spark, rows, **options):
    words = spark.createDataFrame(list(rows), "word string, n long")
    conflicting_columns_df = words.selectExpr(
        "*", "1 AS key", "2 AS form", "3 AS other"
    )
    return sort_rows(group_spellings(conflicting_columns_df, **options).collect())


@pytest.mark.parametrize("symbols", [1, 4])
def test_dense_vocabulary_matches_brute_force(spark, symbols):
    rng = random.Random(symbols)
    words = [
        "".join(w) for length in range(1, 7) for w in product("abé😀", repeat=length)
    ]
    counts = {
        w: rng.choice([1, 2, 20, 200, 2000])
        for w in words[:90] + rng.sample(words, 900)
    }
    assert collect_spelling_groups(
        spark, counts.items(), symbols=symbols
    ) == brute_force_spelling_groups(counts)


def test_handles_long_chains_ties_and_frequency_ratio_boundary(spark):
    counts = {"x" * length: 10**length for length in range(1, 19)}
    counts |= {"cart": 3, "card": 30, "care": 30, "wolf": 3, "golf": 29}
    actual = collect_spelling_groups(spark, counts.items())
    assert actual == brute_force_spelling_groups(counts)
    roots = {word: root for word, _, root, *_ in actual}
    assert (roots["x"], roots["cart"], roots["wolf"]) == ("x" * 18, "card", "wolf")


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(3).choices("abcdefgh", k=200_000))
    counts = {
        word: 50,
        word[:777] + word[778:]: 2,
        word[:-1] + "z": 2,
        "zz" + word[2:]: 2,
    }
    counts |= {word[:length]: 10 ** (length - 61) for length in range(62, 66)}
    assert collect_spelling_groups(
        spark, counts.items()
    ) == brute_force_spelling_groups(counts)


def test_handles_null_empty_and_duplicate_words(spark):
    rows = [(None, 5), ("", 90), ("a", 1), ("ab", 6), ("ab", 4), ("b", None), ("c", 0)]
    assert collect_spelling_groups(spark, rows) == brute_force_spelling_groups(
        {"a": 1, "ab": 10}
    )


def test_handles_edge_case_rows_and_empty_tables(spark, edge_rows):
    tokens = (
        token for row in edge_rows for token in re.findall("[A-Za-zÀ-ÿ]+", row[1] or "")
    )
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 7 and n >= 3
    }
    words = count_words(
        extract_words(create_documents_df(spark, edge_rows)), min_count=3
    )
    assert sort_rows(group_spellings(words).collect()) == brute_force_spelling_groups(
        counts
    )


def test_lowercases_only_ascii_letters(spark):
    words = extract_words(create_documents_df(spark, [(1, "ÉCOLE d'Été×2 Ёж")]))
    assert sorted(row.word for row in words.collect()) == ["d", "École", "Été×"]
