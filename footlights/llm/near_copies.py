"""Near-duplicate removal using MinHash LSH banding and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated to a single representative node.
2. Each LSH bucket yields a star graph: its members are compared only with its centre, so a bucket
   of n documents costs n - 1 comparisons. The centre is the member with the largest total bucket
   size, which among near-duplicates is the one most similar to the rest. Candidate edges are
   verified against the full shingle sets.
3. A bucket is resolved if its members end up connected. Otherwise two members might be similar to
   each other but not to the centre. Those members are regrouped by their rarest shared shingles
   (prefix filtering), which loses no matches, and more stars are built until every bucket is
   resolved. The full sets of a pair are compared at most once, and only if their compact parity
   bitmaps do not rule out a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footlights.llm.arrays import lengths_to_offsets
from footlights.llm.bitmaps import (
    symmetric_difference_lower_bound,
    build_parity_bitmaps,
)
from footlights.llm.minhash import compute_band_keys, compute_signatures
from footlights.llm.scratch import ScratchDirectory, stored
from footlights.llm.texts import (
    rebatch_by_bytes,
    select_id_and_text,
    compute_shingle_sets,
)
from footlights.operators.components import connected_components
from footlights.operators.joins import lookup

_CENTRE_GROWTH = 32
_SKETCHES_SCHEMA = "doc_id long, size long, digest binary, buckets array<long>"
_SHINGLE_SETS_SCHEMA = "node long, shingles array<long>, bitmap array<long>"
_MEMBER_COLUMNS = ("bucket", "node", "size", "pull", "label", "reach")


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `width`-word shingles reaches `percent`.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With
    the defaults, this false negative rate is 3 in a million at the threshold and far lower above it.
    """

    width: int = 5
    percent: int = 80
    bands: int = 42
    band_size: int = 6


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each row.

    Null texts and texts without words have no shingles and no matches. Rows with a null id have no
    matches and are kept. Rows that share an id count as one document and get the same component.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    with ScratchDirectory(docs.sparkSession, "near-copies") as scratch:
        sketches = scratch.keep(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCHES_SCHEMA)
        )
        representatives = (
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"))
        )
        doc_nodes = scratch.keep(lookup(sketches, representatives, "digest"))
        nodes = doc_nodes.filter("doc_id = node").select("node", "size", "buckets")
        lsh_buckets = scratch.keep(_build_lsh_buckets(nodes, scratch))
        candidate_texts = texts.join(
            lsh_buckets.selectExpr("node AS doc_id").distinct(), "doc_id"
        )
        sets = candidate_texts.mapInArrow(
            partial(_compute_shingle_batches, similarity.width), _SHINGLE_SETS_SCHEMA
        )
        roots = _find_connected_components(
            lsh_buckets, scratch.keep(sets), similarity.percent, scratch
        )

        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id")
        )
        marked = lookup(doc_nodes, roots, "node").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        )
        return stored(marked, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per component of `mark_near_duplicates`, with all its columns unchanged."""
    kept_ids = mark_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = (
        rows.join(kept_ids, "doc_id", "left_semi")
        .withColumn("nth", row_number)
        .filter("nth = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _build_lsh_buckets(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the members (node, size, pull) of each non-singleton bucket, with its centre."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    members = lookup(members, bucket_sizes, "bucket").filter("crowd IS NOT NULL")
    members = scratch.keep(
        members.withColumn("pull", F.expr("sum(crowd) OVER (PARTITION BY node)"))
    )
    centre = F.min(F.struct(-F.col("pull"), "node", "size")).alias("centre")
    return lookup(members, members.groupBy("bucket").agg(centre), "bucket")


def _find_connected_components(
    lsh_buckets: DataFrame, sets: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return (node, root) for every node that is transitively connected to a smaller node id."""
    sizes = F.col("size"), F.col("centre.size")
    leaves = lsh_buckets.filter("node <> centre.node")
    edges = leaves.filter(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
    edges = scratch.keep(edges.selectExpr("node", "centre.node AS other").distinct())
    compared_pairs = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    roots = _find_roots(scratch.keep(_confirmed(edges, sets, percent)))

    leaves = _replace_with_roots(
        leaves.withColumn("label", F.col("node")), "label", roots
    )
    is_mixed = (F.min("label") != F.max("label")).alias("is_mixed")
    unresolved = lookup(
        leaves, leaves.groupBy("bucket").agg(is_mixed), "bucket"
    ).filter("is_mixed")
    nodes = unresolved.groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("pull", "label"))
    )
    sets = scratch.keep(
        sets.join(nodes, "node").withColumn("size", _array_size("shingles"))
    )
    # The LSH stars above already served as the single-centre pass.
    members = _build_prefix_filter_buckets(sets, percent, scratch)
    num_centres = _CENTRE_GROWTH
    has_members = not members.isEmpty()
    while has_members:
        members = _filter_unresolved_members(members, scratch)
        # The smallest member is always a centre, and each pass samples more. Once at most
        # num_centres members are outside the main component, all become centres, resolving the bucket.
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(num_centres)), F.col("crowd"))
            < num_centres - 1
        )
        is_resolved = F.col("outsiders") <= num_centres
        is_centre = (
            F.col("is_smallest") | is_sampled | (F.col("is_apart") & is_resolved)
        )
        edges = _prune_edges_by_bitmap(
            _build_star_edges(members, members.filter(is_centre)), sets, percent
        )
        edges = scratch.keep(edges.join(compared_pairs, ["node", "other"], "left_anti"))
        compared_pairs = compared_pairs.unionByName(edges.select("node", "other"))
        verified_edges = scratch.keep(_confirmed(edges, sets, percent))
        members = members.filter(~is_centre & ~is_resolved).select(*_MEMBER_COLUMNS)
        has_members = not members.isEmpty()
        num_centres = num_centres * _CENTRE_GROWTH
        if not verified_edges.isEmpty():
            # Only the few components joined by the new edges need to be recomputed.
            merged_roots = _find_roots(
                verified_edges.selectExpr("labels[0] AS node", "labels[1] AS other")
            )
            roots = _replace_with_roots(roots, "root", merged_roots).unionByName(
                merged_roots
            )
            members = _replace_with_roots(members, "label", merged_roots)
    return roots


def _build_prefix_filter_buckets(
    sets: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Bucket each node by every shingle that could be the rarest one it shares with a match.

    The overlap is then limited to that shingle and the more frequent ones. This gives an upper
    bound on the size of the matching set, which is returned as `reach`.
    """
    nodes = sets.drop("shingles")
    postings = sets.select("node", F.explode("shingles").alias("bucket"))
    doc_frequencies = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_shingles = lookup(postings, doc_frequencies, "bucket").filter(
        "holders IS NOT NULL"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    max_overlap = F.dense_rank().over(frequency_window).cast("long")
    members = shared_shingles.withColumn("overlap", max_overlap).join(nodes, "node")
    max_match_size = F.expr(f"overlap * {100 + percent} DIV {percent} - size").alias(
        "reach"
    )
    can_meet_threshold = 100 * F.col("overlap") >= percent * F.col("size")
    return scratch.keep(
        members.filter(can_meet_threshold).select(
            "bucket", *nodes.columns, max_match_size
        )
    )


def _filter_unresolved_members(
    members: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return the members that could still match another component in their bucket."""
    smallest_member = F.min(F.struct("size", -F.col("pull"), "node")).alias("first")
    main_component = F.max(F.struct("pull", "label")).alias("main")
    candidates = lookup(
        members,
        members.groupBy("bucket").agg(smallest_member, main_component),
        "bucket",
    )
    flag_exprs = "node = first.node AS is_smallest", "label <> main.label AS is_apart"
    # Spark splits a skewed join partition only if no later join relies on the same partitioning.
    candidates = scratch.keep(
        candidates.filter("reach >= first.size").selectExpr(
            *_MEMBER_COLUMNS, *flag_exprs
        )
    )
    bucket_stats = candidates.groupBy("bucket").agg(
        F.expr("max(reach) FILTER (WHERE is_apart) AS farthest"),
        F.count_if("is_apart").alias("outsiders"),
        F.count("*").alias("crowd"),
    )
    unresolved = lookup(
        candidates, bucket_stats.filter("outsiders > 0 AND crowd > 1"), "bucket"
    )
    return scratch.keep(
        unresolved.filter("crowd IS NOT NULL AND (is_apart OR size <= farthest)")
    )


def _build_star_edges(members: DataFrame, centres: DataFrame) -> DataFrame:
    hubs = centres.select(
        "bucket", F.struct("node", "size", "reach", "label").alias("hub")
    )
    return (
        members.join(hubs, "bucket")
        .filter("label <> hub.label AND size <= hub.reach AND hub.size <= reach")
        .selectExpr(
            "greatest(node, hub.node) AS node",
            "least(node, hub.node) AS other",
            "sort_array(array(label, hub.label)) AS labels",
        )
    )


def _prune_edges_by_bitmap(
    edges: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Deduplicate edges and drop those whose bitmaps prove they are below the threshold."""
    node_bitmaps = sets.select("node", "size", "bitmap")
    other_bitmaps = node_bitmaps.toDF("other", "other_size", "other_bitmap")
    pairs = lookup(
        lookup(edges.distinct(), node_bitmaps, "node"), other_bitmaps, "other"
    )
    max_scaled_difference = (F.col("size") + F.col("other_size")) * (100 - percent)
    min_difference = symmetric_difference_lower_bound(
        F.col("bitmap"), F.col("other_bitmap")
    )
    return pairs.filter(
        min_difference * (100 + percent) <= max_scaled_difference
    ).select(edges.columns)


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the edges (node, other) whose exact Jaccard similarity meets the threshold."""
    sets = sets.select("node", "shingles")
    pairs = lookup(lookup(edges, sets, "node"), sets.toDF("other", "others"), "other")
    overlap = _array_size(F.array_intersect("shingles", "others"))
    is_similar = (
        overlap * (100 + percent)
        >= (_array_size("shingles") + _array_size("others")) * percent
    )
    return pairs.filter(is_similar).select(edges.columns)


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _find_roots(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("node", "other")).alias("node"), "other")
    return connected_components(endpoints, "node", "other")


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    joined = lookup(rows, roots.toDF(column, "new_name"), column)
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in rebatch_by_bytes(batches):
        sets = compute_shingle_sets(batch["text"], similarity.width)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        band_keys = np.zeros(0, np.int64)
        if non_empty_sets := [shingle_set for shingle_set in sets if len(shingle_set)]:
            num_bins = similarity.bands * similarity.band_size
            band_keys = compute_band_keys(
                compute_signatures(non_empty_sets, num_bins), similarity.bands
            ).ravel()
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * similarity.bands), band_keys
        )
        columns = [batch["doc_id"], sizes, digests, buckets]
        yield pa.record_batch(columns, ["doc_id", "size", "digest", "buckets"])


def _compute_shingle_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        sets = compute_shingle_sets(batch["text"], width)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(sets).view(np.int64)
        )
        columns = [batch["doc_id"], shingles, build_parity_bitmaps(sets)]
        yield pa.record_batch(columns, ["node", "shingles", "bitmap"])
