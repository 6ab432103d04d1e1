"""Synthetic texts and table helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Column names that the operators also use, added to inputs to catch name collisions.
CLASHING_COLUMNS = """block bucket content copies count digest first identity ids key keys known language
    length n_tokens node offset original payload row score shard start tie words""".split()

# Edge cases for byte-level tokenizers: contractions, whitespace variants and non-Latin scripts.
_EDGE_CASE_FRAGMENTS = [
    *"'' sst rvelmd  \n\t  \x1c\x85\x00aé中1٣!́😀<",
    *("re", "ve", "ll", "the", "ing", "\r\n", "<|", "<|endoftext|>"),
]

EDGE_CASE_DOCUMENTS = [
    (7, "A plain text, and it's short."),
    (3, None),
    (4, ""),
    (5, " \n "),
    (None, "No id at all."),
    (9, "A row that comes twice."),
    (9, "A row that comes twice."),
    (9, "Another text under that id."),
    (-2, "Ünïcode 中文 😀 <|endoftext|> ends"),
    (2**62, " ".join(f"word{i % 997} {i}" for i in range(30_000))),
]


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(16)))
        for _ in range(count)
    ]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the extra columns in `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        spark.createDataFrame(to_arrow_table("documents", rows)).drop("lang")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(corpus_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet, empty by default. Omitted trailing values are null."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows_by_table.get(table_name, ())),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str | Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(corpus_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
