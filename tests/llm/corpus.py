"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "document",
    "tie",
    "place",
    "size",
    "kept",
    "copies",
    "fingerprint",
    "part",
    "start",
    "a.b`c",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Twice the SAME row"),
    (9004, "Twice the SAME row"),
    (9005, "one id, first text"),
    (9005, "one id, second text"),
    (None, "a row without an id"),
    (-(2**63), "ÀÉ İß Σ 😀 no break é ́ \x00 \x01 \x1c <|endoftext|> it's 2024"),
]


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        _make_word(rng.randrange(vocabulary)) + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to test for name collisions."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def in_order(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _make_word(word_id: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pé", "du")[int(digit)]
        for digit in str(word_id)
    )
