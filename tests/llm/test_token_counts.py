"""Test token counts against exhaustive segmentation and the Hugging Face unigram tokenizer."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from footlights.llm.queries import (
    COUNTING_TOKENIZER,
    table,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from footlights.llm.texts import WordCache
from footlights.llm.token_counts import (
    UnigramModel,
    count_tokens,
    compute_forward_scores,
    read_pieces,
)
from footlights.llm.trie import Trie
from tests.llm.corpora import create_documents_df, sort_rows, split_words


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(resolve_tokenizer_path(COUNTING_TOKENIZER))


def reference_token_counts(pieces, rows):
    fallback = [(f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *pieces.items(), *fallback], unk_id=0, byte_fallback=True
    )
    for doc_id, text, *_ in rows:
        words = split_words(text)
        yield doc_id, len(words), sum(len(model.tokenize(f"▁{word}")) for word in words)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-9, -1), max_size=15
    ),
    st.lists(st.text("abé😀", max_size=7), max_size=12),
)
def test_trie_terminal_scores_match_best_segmentation(scores, words):
    model = UnigramModel(scores)

    def score_segmentations(word):
        if not word:
            return [(0, 0)]
        num_bytes = len(word[0].encode())
        prefixes = [
            (len(piece), scores[piece], 1) for piece in scores if word.startswith(piece)
        ]
        return [
            (score + suffix_score, neg_suffix_tokens - num_tokens)
            for length, score, num_tokens in [
                *prefixes,
                (1, num_bytes * model.byte_score, num_bytes),
            ]
            for suffix_score, neg_suffix_tokens in score_segmentations(word[length:])
        ]

    trie = Trie(pa.array(words, pa.string()))
    best_scores, token_counts = compute_forward_scores(trie, model)
    assert len(trie) == len(
        {word[:end] for word in ["", *words] for end in range(len(word) + 1)}
    )
    assert [(best_scores[n], -token_counts[n]) for n in trie.terminals] == [
        max(score_segmentations(w)) for w in words
    ]


@pytest.mark.parametrize(("capacity", "computed"), [(1000, "abcd"), (0, "abbcada")])
def test_cached_words_are_not_recomputed(capacity, computed):
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()])

    cache = WordCache(to_upper, capacity)
    batches = ["ab", "bca", "da"]
    assert ["".join(cache(pa.array(list(b))).to_pylist()) for b in batches] == [
        "AB",
        "BCA",
        "DA",
    ]
    assert "".join(cache_misses) == computed


def test_handles_edge_case_rows_and_empty_tables(spark, pieces, edge_rows):
    actual = count_tokens(
        create_documents_df(spark, edge_rows, 12), UnigramModel(pieces)
    ).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        reference_token_counts(pieces, edge_rows)
    )


def test_million_character_word_is_counted_without_truncation(spark):
    docs = create_documents_df(
        spark, [(1, "ab" * 500_000 + " b"), (2, "b")] * 2, partitions=1
    )
    actual = count_tokens(docs, UnigramModel(dict.fromkeys("▁ab", -1.0))).collect()
    assert (
        sort_rows(actual)
        == [(1, 2, 1_000_003, -1_000_003.0)] * 2 + [(2, 1, 2, -2.0)] * 2
    )


def test_pieces_span_chunk_boundaries_in_very_long_words(spark, pieces):
    stems = [piece for piece in pieces if len(piece) > 3 and piece.isalpha()]
    word = "".join(random.Random(14).choices(stems, k=15_000))
    rows = list(
        enumerate([word, *(word[:length] for length in (4095, 4096, 4097, 8191, 8192))])
    )
    rows.append((len(rows), f"a {word[:4094]}😀{word[:5000]} b"))
    actual = sorted(
        count_tokens(create_documents_df(spark, rows), UnigramModel(pieces)).collect()
    )
    assert [row[:3] for row in actual] == list(reference_token_counts(pieces, rows))
    expected_tokens = Unigram(list(pieces.items())).tokenize(f"▁{word}")
    assert actual[0].log_probability == pytest.approx(
        sum(pieces[t.value] for t in expected_tokens), rel=1e-9
    )


def test_query_matches_reference_unigram_tokenizer(spark, pieces, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    actual = unigram_token_counts(spark, sample_dir).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        reference_token_counts(pieces, rows)
    )
