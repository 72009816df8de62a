"""Mix sources to target weights and assign them to shuffled shards by recursive splitting.

Each document is hashed to a random *position* within its source, and equal-width position ranges
form the source's blocks. A source's target determines its exact quota of blocks: full epochs, plus
the positions below a cutoff. A binary tree over the output shards splits all quotas between each
node's children with one multivariate hypergeometric draw, which matches the distribution of a
global block shuffle. Each shard thus owns a disjoint range of every source's permuted blocks, and
only has to shuffle its own rows. No global or per-source sort or row numbering is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footlights.llm.arrays import parent_indices, concat_ranges, splitmix64
from footlights.llm.scratch import stored
from footlights.llm.shards import repartition_by_shard
from footlights.llm.texts import row_hash, word_count
from footlights.operators.frames import constant_rows

Source = str | None

MAX_SOURCES = 100_000
BLOCK_WORDS = 1 << 16
SHARD_BLOCKS = 64

_POSITION_BITS, _DIGIT_BITS = 60, 12
_QUOTAS_SCHEMA = (
    "source_no long, source string, epochs long, cutoff long, block_width long"
)


@dataclass(frozen=True)
class Quota:
    """A source's sampling quota: `epochs` full passes, plus the positions below `cutoff`."""

    source: Source
    epochs: int
    cutoff: int
    block_width: int

    @property
    def epoch_blocks(self) -> int:
        return -(-(1 << _POSITION_BITS) // self.block_width)

    @property
    def blocks(self) -> int:
        return self.epochs * self.epoch_blocks - (-self.cutoff // self.block_width)


def measure(docs: DataFrame) -> DataFrame:
    """Materialize each row's doc_id, source, size (word count; 0 for null text) and identity."""
    size = word_count(F.col("text")).alias("size")
    return stored(
        docs.select(_doc_id_column(), _source_column(), size, row_hash()), "sizes"
    )


def count_words_by_source(
    doc_sizes: DataFrame, max_sources: int = MAX_SOURCES
) -> dict[Source, int]:
    """Return word counts by source, in code point order. Null is a valid source and sorts last.

    The mix plan has one row per source and is collected and broadcast. Exceeding `max_sources`
    raises an error rather than dropping sources; increase it as far as application memory allows.
    """
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    source_sizes = dict(totals.limit(max_sources + 1).collect())
    if len(source_sizes) > max_sources:
        raise ValueError(
            f"there are over {max_sources} sources; group them or raise max_sources"
        )
    return source_sizes


def compute_capped_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total_words` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed among the other sources. A source without a weight gets zero words.
    """
    caps = {
        source: Fraction(max_epochs) * size for source, size in source_sizes.items()
    }
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(source_sizes, 0.0)
    remaining_words = Fraction(total_words)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(
            caps[source], remaining_words * active_weights[source] / remaining_weight
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - active_weights[source],
        )
    return targets


def plan_quotas(
    doc_sizes: DataFrame,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
) -> list[Quota]:
    """Compute quotas that meet each target to within half a document. Documents are never split."""
    epoch_splits = {
        source: divmod(targets.get(source, 0), size)
        for source, size in source_sizes.items()
        if size
    }
    cutoffs = _find_cutoffs(
        doc_sizes,
        {
            source: remainder
            for source, (_, remainder) in epoch_splits.items()
            if remainder
        },
        seed,
    )

    def compute_block_width(source: Source) -> int:
        return -(
            -(1 << _POSITION_BITS) // math.ceil(source_sizes[source] / block_words)
        )

    return [
        Quota(source, int(epochs), cutoffs.get(source, 0), compute_block_width(source))
        for source, (epochs, _) in epoch_splits.items()
    ]


def sample_mix(
    docs: DataFrame,
    quotas: Sequence[Quota],
    seed: int = 0,
    shard_blocks: int = SHARD_BLOCKS,
    measured: bool = False,
) -> DataFrame:
    """Return shard, order, epoch and `row` (all columns of `docs`) for each sampled occurrence.

    `seed` must match the seed used to plan the quotas. Each shard lies in one partition, shuffled
    by `order`, and shard sizes differ by at most one block. The result is deterministic for a given
    seed, regardless of input partitioning. If `measured` is set, `docs` must be the output of
    `measure`, and the same mix is sampled without the texts.

    Null and empty texts count as zero words but are sampled normally, unless their entire source
    has no words. Long texts are never truncated. Ids may be duplicated or null; only rows with the
    same id and text are sampled together. Column names cannot collide, and empty input returns no
    rows.
    """
    spark = docs.sparkSession
    shards = math.ceil(sum(quota.blocks for quota in quotas) / shard_blocks)
    block_assignments = spark.range(shards).mapInArrow(
        partial(_assign_shard_blocks, quotas, shards, seed),
        "source_no long, block long, epoch long, shard long",
    )
    quota_rows = [
        (source_id, *astuple(quota)) for source_id, quota in enumerate(quotas)
    ]
    identity = F.col("identity") if measured else row_hash()
    positioned = docs.select(
        F.struct("*").alias("row"), _source_column(), _hash_position(identity, seed)
    )
    with_quotas = join_source_lookup(positioned, _QUOTAS_SCHEMA, quota_rows)
    sampled = (
        with_quotas.withColumn("block", F.expr("position DIV block_width"))
        .join(block_assignments.hint("merge"), ["source_no", "block"])
        .filter("epoch < epochs OR position < cutoff")
        .select("shard", F.xxhash64("position", "epoch").alias("order"), "epoch", "row")
    )
    return repartition_by_shard(sampled, shards, "order")


def split_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, per-source start slots and slot counts of each shard in `shard_range`.

    Each tree node seeds its own draw, so tasks can compute their shards independently.
    """
    total_blocks = int(quotas.sum())

    def split_range(
        low: int, high: int, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator:
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, starts, counts
            return
        middle = (low + high) // 2
        left_capacity = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        yield from split_range(low, middle, starts, left_counts)
        yield from split_range(middle, high, starts + left_counts, counts - left_counts)

    return split_range(0, shards, np.zeros_like(quotas), quotas)


def permute_slots(slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each slot through the pseudorandom permutation of range(size) selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    permuted = slots.astype(np.uint64)
    pending = np.ones(len(slots), bool)
    while pending.any():
        left = permuted >> half_bits
        right = permuted & mask
        for round_index in range(6):
            left, right = right, left ^ (
                splitmix64(right ^ splitmix64(keys + np.uint64(round_index))) & mask
            )
        permuted = np.where(pending, (left << half_bits) | right, permuted)
        pending = permuted >= sizes.astype(np.uint64)
    return permuted.astype(np.int64)


def _assign_shard_blocks(
    quotas: Sequence[Quota], shards: int, seed: int, batches: Iterable
) -> Iterator:
    """Yield the block assignments of each shard, given batches of consecutive shard ids."""
    block_counts = np.array([quota.blocks for quota in quotas])
    blocks_per_epoch = np.array([quota.epoch_blocks for quota in quotas])
    keys = splitmix64(splitmix64(np.arange(len(quotas))) + np.uint64(seed))
    for batch in batches:
        shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
        for shard, starts, counts in split_quotas(
            block_counts, shards, shard_range, seed
        ):
            source_ids = parent_indices(counts)
            permuted = permute_slots(
                concat_ranges(starts, counts),
                block_counts[source_ids],
                keys[source_ids],
            )
            epochs, blocks = np.divmod(permuted, blocks_per_epoch[source_ids])
            columns = [source_ids, blocks, epochs, np.full(len(permuted), shard)]
            yield pa.record_batch(columns, ["source_no", "block", "epoch", "shard"])


def _find_cutoffs(
    doc_sizes: DataFrame, targets: Mapping[Source, float], seed: int
) -> dict[Source, int]:
    """Find the position in each source below which the word count is closest to its target.

    Each pass sums words by one more radix digit of the position and narrows to the bucket containing
    the cutoff, so even the largest source has at most 4,096 rows after partial aggregation.
    """
    positioned = doc_sizes.filter("size > 0").select(
        "source", "size", _hash_position(F.col("identity"), seed)
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("cell")
    ) - F.col("words")
    searches = [(source, 0, target) for source, target in targets.items()]
    cutoffs = {}
    shift = _POSITION_BITS
    while searches:
        shift -= _DIGIT_BITS
        buckets = (
            join_source_lookup(
                positioned, "source string, prefix long, need double", searches
            )
            .filter(F.shiftright("position", shift + _DIGIT_BITS) == F.col("prefix"))
            .groupBy("source", "need", F.shiftright("position", shift).alias("cell"))
            .agg(
                *map(
                    F.expr,
                    ("sum(size) words", "min(position) low", "max(position) high"),
                )
            )
            .withColumn("rest", F.col("need") - preceding_words)
        )
        searches = []
        for bucket in buckets.filter("rest >= 0 AND rest < words").collect():
            if bucket.low == bucket.high:
                cutoffs[bucket.source] = bucket.low + (2 * bucket.rest >= bucket.words)
            else:
                searches.append((bucket.source, bucket.cell, bucket.rest))
    return cutoffs


def join_source_lookup(
    df: DataFrame, schema: str, lookup_rows: Sequence[tuple]
) -> DataFrame:
    """Broadcast-join a lookup with one row per source; `count_words_by_source` bounds its size."""
    lookup = constant_rows(df.sparkSession, schema, lookup_rows).withColumnRenamed(
        "source", "of"
    )
    return df.join(F.broadcast(lookup), F.col("source").eqNullSafe(F.col("of")))


def _doc_id_column() -> Column:
    return F.col("doc_id").cast("long")


def _source_column() -> Column:
    return F.col("source").cast("string")


def _hash_position(identity: Column, seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed).cast("long"), identity)
    return F.shiftrightunsigned(hashed, 64 - _POSITION_BITS).alias("position")
