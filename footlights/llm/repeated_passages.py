"""Exact substring deduplication using a suffix array sharded by content.

Two suffixes match only if they share their first `length` bytes, called the *window*. Each suffix
therefore gets a key that depends only on its window: the minimizer, or minimum hash over the
window's long substrings. Spark shuffles suffixes by key, so matches never span two shards. Each
task sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes.

Consecutive suffixes usually share a key and are shuffled together as one *piece*. Pieces are
counted before their bytes are shuffled. If a key's substring occurs only once, none of its suffixes
can match each other. Identical pieces are duplicates in full and are sorted only once. A hot key
that still has many pieces, e.g. at the boundaries of a very common passage, is split by rekeying
its suffixes with longer substrings, up to the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footlights.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from footlights.llm.scratch import ScratchDirectory, stored
from footlights.llm.suffix_array import find_repeated_prefixes
from footlights.llm.texts import rebatch_by_bytes
from footlights.operators.joins import lookup

MAX_PIECES_PER_KEY = 256

_SPLIT_FACTOR = 16
_SORT_BATCH_BYTES = 1 << 16
_HASH_BATCH_WINDOWS = 1 << 16
_PIECE_WINDOWS = 1024
_HASH_BASE = 0x9E3779B97F4A7C15

# A text is a whole document or an excerpt starting at byte offset `origin`. `version` distinguishes
# rows that share a doc_id. All start offsets are relative to the beginning of the document.
_TEXT_ID_COLUMNS = ("doc_id", "version", "origin")
_PIECES_SCHEMA = """doc_id long, version long, origin long, start long, windows long, key long,
    recurs boolean, digest binary"""
_EXCERPTS_SCHEMA = (
    "doc_id long, version long, origin long, key long, rivals long, bytes binary"
)
_REPEATS_SCHEMA = "doc_id long, version long, start long, windows long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, pieces_per_key: int = MAX_PIECES_PER_KEY
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    Returns one row per input row with doc_id, n_bytes, `spans` (the maximal removed UTF-8 byte
    ranges, end-exclusive) and `kept` (the remaining bytes, which may be cut mid-character). All
    occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries.

    Null texts are treated as empty, texts shorter than `length` are unchanged, and long texts are
    not truncated. Each row is a separate document, so duplicate rows count as repeated text; ids
    may be null. Other columns are ignored, and empty input returns no rows. `pieces_per_key` limits
    how much a task sorts at once and does not affect the result.
    """
    if length < 1 or pieces_per_key < 1:
        raise ValueError("length and pieces_per_key must be positive")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_bytes).alias("version"),
        F.lit(0).cast("long").alias("origin"),
        text_bytes.alias("bytes"),
    )
    with ScratchDirectory(docs.sparkSession, "suffix-shards") as scratch:
        repeats = _find_repeats(texts, length, 1 + length // 2, pieces_per_key, scratch)
        sorted_repeats = F.sort_array(
            F.collect_set(F.struct("start", "windows"))
        ).alias("found")
        repeats_by_text = stored(
            repeats.groupBy("doc_id", "version").agg(sorted_repeats), "repeats"
        )
    joined = lookup(
        _with_text_id(texts, "doc_id", "version"),
        _to_key_value(repeats_by_text, "found"),
        "text_id",
    )
    return joined.select("doc_id", "bytes", "found").mapInArrow(
        partial(_remove_repeated_spans, length), _RESULT_SCHEMA
    )


def _find_repeats(
    texts: DataFrame,
    length: int,
    choices: int,
    pieces_per_key: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find runs of repeated windows, keying each window by the minimum of `choices` substring hashes."""
    pieces = scratch.keep(
        texts.mapInArrow(partial(_split_into_pieces, length, choices), _PIECES_SCHEMA)
    )
    pieces = scratch.keep(_filter_candidate_pieces(pieces).drop("rivals"))
    first_occurrence = F.min(
        F.struct(*_TEXT_ID_COLUMNS, "start", "windows", "recurs")
    ).alias("at")
    distinct_pieces = scratch.keep(
        pieces.groupBy("key", "digest").agg(
            F.count("*").alias("copies"), first_occurrence
        )
    )
    duplicate_digests = distinct_pieces.filter("copies > 1").select("digest", "copies")
    duplicate_pieces = lookup(pieces, duplicate_digests, "digest").filter(
        "copies IS NOT NULL"
    )

    candidates = _filter_candidate_pieces(distinct_pieces.select("key", "at.*"))
    ranges = F.collect_list(F.struct("start", "windows", "key", "rivals")).alias(
        "wanted"
    )
    ranges_by_text = _to_key_value(
        candidates.groupBy(*_TEXT_ID_COLUMNS).agg(ranges), "wanted"
    )
    joined = (
        _with_text_id(texts, *_TEXT_ID_COLUMNS)
        .join(ranges_by_text, "text_id")
        .select(*_TEXT_ID_COLUMNS, "bytes", "wanted")
    )
    excerpts = scratch.keep(
        joined.mapInArrow(partial(_extract_excerpts, length), _EXCERPTS_SCHEMA)
    )

    is_hot_key = (F.col("rivals") > pieces_per_key) & F.lit(choices > 1)
    shards = excerpts.filter(~is_hot_key).repartition("key").sortWithinPartitions("key")
    repeats = shards.mapInArrow(
        partial(_find_repeats_by_shard, length), _REPEATS_SCHEMA
    )
    repeats = repeats.unionByName(
        scratch.keep(duplicate_pieces.select(repeats.columns))
    )
    hot_key_excerpts = excerpts.filter(is_hot_key).select(*_TEXT_ID_COLUMNS, "bytes")
    if hot_key_excerpts.isEmpty():
        return repeats
    next_choices = max(1, choices // _SPLIT_FACTOR)
    return repeats.unionByName(
        _find_repeats(hot_key_excerpts, length, next_choices, pieces_per_key, scratch)
    )


def _filter_candidate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep pieces whose key is shared or recurs in their text; add the key's piece count as `rivals`."""
    key_stats = pieces.groupBy("key").agg(
        F.count("*").alias("rivals"), F.max("recurs").alias("recurs")
    )
    candidate_keys = key_stats.filter("rivals > 1 OR recurs").drop("recurs")
    return lookup(pieces, candidate_keys, "key").filter("rivals IS NOT NULL")


def _text_id(columns: Iterable[str]) -> Column:
    return F.struct(*columns).alias("text_id")


def _with_text_id(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select("*", _text_id(columns))


def _to_key_value(df: DataFrame, value_column: str) -> DataFrame:
    return df.select(
        _text_id(name for name in df.columns if name != value_column), value_column
    )


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[column].to_pylist() for column in columns), strict=True)


class _WindowMinimizer:
    """Keys each window by the minimum polynomial hash of its `choices` equal-length substrings."""

    def __init__(self, length: int, choices: int) -> None:
        self._width = length - choices + 1
        self._choices = choices
        size = _HASH_BATCH_WINDOWS + length
        self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            size, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._inverses *= np.uint64(_HASH_BASE)

    def runs(self, data: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
        """Return (start, window count, key, whether the key recurs) for each run of same-key windows."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._width :] - prefix_sums[: -self._width]
        hashes = (hashes * self._inverses[: len(hashes)]).view(np.int64)
        keys, covered = hashes, 1
        while covered < self._choices:
            step = min(covered, self._choices - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        starts, sizes = runs(keys)
        keys, hashes = keys[starts], np.sort(hashes)
        recurs = hashes.searchsorted(keys, "right") - hashes.searchsorted(keys) > 1
        return zip(
            starts.tolist(), sizes.tolist(), keys.tolist(), recurs.tolist(), strict=True
        )


def _split_into_pieces(
    length: int, choices: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Split each text's windows into same-key pieces and compute each piece's content digest."""
    minimizer = _WindowMinimizer(length, choices)

    def iter_pieces(text: bytes, origin: int) -> Iterator[tuple]:
        for offset in range(0, len(text) - length + 1, _HASH_BATCH_WINDOWS):
            chunk = text[offset : offset + _HASH_BATCH_WINDOWS + length - 1]
            for run_start, run_length, key, recurs in minimizer.runs(
                np.frombuffer(chunk, np.uint8)
            ):
                for start in range(run_start, run_start + run_length, _PIECE_WINDOWS):
                    num_windows = min(_PIECE_WINDOWS, run_start + run_length - start)
                    digest = xxhash.xxh3_128_digest(
                        chunk[start : start + num_windows + length - 1]
                    )
                    yield origin + offset + start, num_windows, key, recurs, digest

    column_names = [*_TEXT_ID_COLUMNS, "start", "windows", "key", "recurs", "digest"]
    for batch in rebatch_by_bytes(batches, column="bytes"):
        texts = enumerate(_iter_rows(batch, "bytes", "origin"))
        if pieces := [
            (row_index, *piece)
            for row_index, text in texts
            for piece in iter_pieces(*text)
        ]:
            row_indices, *columns = map(pa.array, zip(*pieces, strict=True))
            yield pa.record_batch(
                batch.select(_TEXT_ID_COLUMNS).take(row_indices).columns + columns,
                column_names,
            )


def _extract_excerpts(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the pieces listed in each text's `wanted` column."""
    for batch in rebatch_by_bytes(batches, column="bytes"):
        texts, row_indices = batch["bytes"].to_pylist(), parent_indices(
            batch["wanted"].value_lengths().to_numpy()
        )
        doc_offsets, window_counts, keys, piece_counts = (
            batch["wanted"].flatten().flatten()
        )
        starts = doc_offsets.to_numpy() - batch["origin"].to_numpy()[row_indices]
        ends = starts + window_counts.to_numpy() + length - 1
        excerpts = [
            texts[i][start:end]
            for i, start, end in zip(row_indices, starts, ends, strict=True)
        ]
        id_columns = batch.select(["doc_id", "version"]).take(row_indices).columns
        columns = [
            *id_columns,
            doc_offsets,
            keys,
            piece_counts,
            pa.array(excerpts, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_TEXT_ID_COLUMNS, "key", "rivals", "bytes"])


def _find_repeats_by_shard(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in excerpts already sorted by key, processing a few keys at a time."""
    columns = ("key", "doc_id", "version", "origin", "bytes")
    excerpts = (row for batch in batches for row in _iter_rows(batch, *columns))
    shard, shard_bytes = [], 0
    for _, key_group in groupby(excerpts, itemgetter(0)):
        for excerpt in key_group:
            shard.append(excerpt)
            shard_bytes += len(excerpt[-1])
        if shard_bytes >= _SORT_BATCH_BYTES:
            yield _find_repeated_windows(shard, length)
            shard, shard_bytes = [], 0
    if shard:
        yield _find_repeated_windows(shard, length)


def _find_repeated_windows(excerpts: list[tuple], length: int) -> pa.RecordBatch:
    _, doc_ids, versions, origins, texts = zip(*excerpts, strict=True)
    sizes = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(sizes)[:-1]
    data = np.frombuffer(b"".join(texts), np.uint8)
    repeat_positions = find_repeated_prefixes(
        data, concat_ranges(offsets, sizes - length + 1), length
    )
    row_indices = np.searchsorted(offsets, repeat_positions, side="right") - 1
    # Gaps and islands: this sum is constant exactly across consecutive windows of one excerpt.
    run_starts, window_counts = runs(
        repeat_positions - np.arange(len(repeat_positions)) + row_indices
    )
    row_indices = row_indices[run_starts]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(row_indices),
            "version": np.array(versions)[row_indices],
            "start": np.array(origins)[row_indices]
            + repeat_positions[run_starts]
            - offsets[row_indices],
            "windows": window_counts,
        }
    )


def _remove_repeated_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated windows into spans and concatenate the remaining bytes."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in rebatch_by_bytes(batches, column="bytes"):
        sizes, removed_spans, deduped_texts = [], [], []
        for text, repeats in _iter_rows(batch, "bytes", "found"):
            bounds = [0]
            for repeat in repeats or ():
                start = repeat["start"]
                end = repeat["start"] + repeat["windows"] + length - 1
                if len(bounds) > 1 and start <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += start, end
            bounds.append(len(text))
            sizes.append(len(text))
            removed_spans.append(list(zip(bounds[1:-1:2], bounds[2::2], strict=True)))
            deduped_texts.append(
                b"".join(
                    text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "spans": pa.array(removed_spans, span_type),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
