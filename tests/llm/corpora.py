"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use, included to test for name collisions.
CLASHING_COLUMNS = (
    *(
        "size",
        "key",
        "digest",
        "row",
        "node",
        "score",
        "kept",
        "keep_id",
        "shard",
        "position",
    ),
    *(
        "blob",
        "version",
        "start",
        "epoch",
        "nth",
        "text_sha256",
        "is_toxic",
        "toxic",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "pu",
        "ra",
        "si",
        "tö",
        "vu",
        "we",
        "zy",
        "ban",
        "dor",
    ]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows that cover edge cases.

    These include nulls, blank text, ties, duplicates, extreme IDs and a very large document.
    """
    rng = random.Random(5)
    duplicate_text = generate_prose(rng, 90)
    tied_text = generate_prose(rng, 120)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "one", "b"),
        (5, "Ёж 😀 naïve 漢字 \x00 x\x1cy", ""),
        (6, duplicate_text, "b"),
        (6, duplicate_text, "b"),
        (-(2**63), tied_text, "a"),
        (2**63 - 1, tied_text, None),
        (None, generate_prose(rng, 70), "a"),
        (None, None, None),
        (7, generate_prose(rng, 60_000) + " " + "long" * 300, "c"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples and add `CLASHING_COLUMNS`."""
    fields = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    clashing_cols = (F.lit("clash").alias(name) for name in CLASHING_COLUMNS)
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *clashing_cols)
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
