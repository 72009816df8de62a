"""Queries that run each operator with production parameters on the tables in an input directory."""

from __future__ import annotations

import os
from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.llm import mixing
from footlights.llm.exact_copies import mark_exact_duplicates
from footlights.llm.near_copies import SimilarityConfig, mark_near_duplicates
from footlights.llm.neighbours import build_index, search_index
from footlights.llm.personal_data import PATTERNS, find_personal_data
from footlights.llm.personal_formats import generate_synthetic_examples
from footlights.llm.quality import train_quality_model, score_quality
from footlights.llm.repeated_passages import remove_repeated_passages
from footlights.llm.scratch import stored
from footlights.llm.secret_scan import BASE_RULES, find_secrets
from footlights.llm.shape_tagger import train_tagger
from footlights.llm.spellings import count_words, group_spellings, extract_words
from footlights.llm.token_counts import UnigramModel, count_tokens, read_pieces
from footlights.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from footlights.llm.whitening import fit_whitening, whiten

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
MIN_WORD_LENGTH = 7
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels or embeddings."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def compute_mix_targets(
    sizes: Mapping[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Allocate 150% of the total word count by weights 5, 2, 1, 5, ..., up to two epochs per source."""
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.compute_capped_targets(
        sizes, weights, MIX_SCALE * sum(sizes.values()), MAX_EPOCHS
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_on_train_split(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> ToxicityModel:
    """Fit the toxicity lexicon on the labels in `input_dir`, excluding the held-out split."""
    return fit_toxicity_model(
        docs, table(spark, input_dir, "labels").filter(~is_held_out())
    )


def compute_piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each packed piece's position and a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_columns = "doc_tokens", "sequence_id", "offset", "identity", "copy"
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_columns, *extra_columns
    )


def format_findings(findings: Column) -> Column:
    """Format an array of findings as a comma-separated string of kind:start:end entries."""
    spans = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(spans, ",")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    sized_docs = mixing.measure(table(spark, input_dir, "documents"))
    sizes = mixing.count_words_by_source(sized_docs)
    targets = compute_mix_targets(sizes)
    mix = mixing.sample_mix(
        sized_docs, mixing.plan_quotas(sized_docs, sizes, targets), measured=True
    )
    # Duplicate rows are sampled together, so each one counts once per distinct epoch.
    documents = (
        sized_docs.unionByName(mix.select("row.*", "epoch"), allowMissingColumns=True)
        .groupBy(*sized_docs.columns)
        .agg(
            F.count("epoch").alias("draws"), F.expr("count_if(epoch IS NULL) AS twins")
        )
        .withColumn("twin", F.explode(F.sequence(F.lit(1), "twins")))
    )
    source_totals = [(source, sizes[source], targets[source]) for source in sizes]
    schema = "source string, source_size long, target double"
    return mixing.join_source_lookup(documents, schema, source_totals).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * (draws DIV twins) AS taken",
        "source",
    )


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and summarise the result per document."""
    return remove_repeated_passages(
        table(spark, input_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return mark_exact_duplicates(table(spark, input_dir, "documents"))


def minhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a word-bigram similarity threshold of 0.8."""
    return mark_near_duplicates(
        table(spark, input_dir, "documents"), SimilarityConfig(width=2, percent=80)
    )


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = table(spark, input_dir, "embeddings")
    index = stored(build_index(vectors), "vector-index")
    return search_index(index, vectors.filter("vec_id % 50 = 0"), k=5)


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return find_secrets(table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = table(spark, input_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(
        docs, fit_toxicity_on_train_split(spark, docs, input_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_quoted",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score document quality with an unsupervised model and flag those that meet the threshold."""
    docs = table(spark, input_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).withColumn(
        "kept", F.col("score") >= QUALITY_THRESHOLD
    )


def unigram_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a 32,000-piece vocabulary."""
    model = UnigramModel(
        read_pieces(resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    )
    return count_tokens(table(spark, input_dir, "documents"), model)


def spelling_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each repeated word of at least seven letters to its likely correct spelling."""
    words = extract_words(table(spark, input_dir, "documents"), MIN_WORD_LENGTH)
    return group_spellings(count_words(words, MIN_WORD_LENGTH))


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whiten the embeddings so that their dimensions are uncorrelated and have unit variance."""
    vectors = table(spark, input_dir, "embeddings")
    return whiten(vectors, fit_whitening(vectors)).drop("embedding")


def personal_data_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for pattern matches, and spans for all findings."""

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("base", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    docs = table(spark, input_dir, "documents")
    tagger = train_tagger(generate_synthetic_examples(spark))
    pattern_findings = F.filter("findings", lambda finding: finding["by_pattern"])
    scanned_docs = find_personal_data(docs, tagger).withColumn("base", pattern_findings)
    return scanned_docs.select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_findings(F.col("base")), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )
