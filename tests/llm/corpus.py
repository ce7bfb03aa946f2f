"""Small document tables for tests. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tillmart.expected import expected_sql

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ein ung keit ber zu ü ä ß pf".split(),
    "el": "κα λη με ρα το πο σύ νθ".split(),
}

CONFLICTING_COLUMNS = "_base _key _place _removal _salt _verdict _winner count fingerprint group hash host ids length score".split()


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    """Generate one line of text in a synthetic language, deterministic for a given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


LONG_TEXT = "\n".join(generate_text(1000 + line, 500) for line in range(110))

# doc_id, text, lang, source
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "a"),
    (1, generate_text(1), "en", "a"),
    (2, generate_text(1), None, None),
    (3, None, "en", "a"),
    (4, "", "de", "b"),
    (5, " \t\n\x0b\x0c\r", "en", "b"),
    (6, "12 34 !!", "en", "b"),
    (7, LONG_TEXT, "en", "a"),
    (8, generate_text(8, lang="de"), "de", "b"),
    (8, generate_text(9, lang="de"), "de", "b"),
    (-9, "Ünï 😀 it's\u00a0a\x00b <|endoftext|>", None, "b"),
    (None, generate_text(10), "en", None),
    (None, None, None, None),
]


def document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents. If omitted, ``lang`` defaults to "en" and ``source`` to "a"."""
    full_rows = [
        (*row, *("en", "a")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in full_rows], _DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(document_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS`, a column with a dot in its name, and a map column that cannot be hashed or sorted."""
    extra_columns = {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "a.b")}
    return df.select(create_map(lit(1), lit(2)).alias("tags"), "*").withColumns(
        extra_columns
    )


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def run_reference_sql(name: str, **tables: pa.Table) -> tuple[list[str], list[tuple]]:
    """Run the named reference query over ``tables`` in DuckDB and return its column names and sorted rows."""
    connection = duckdb.connect()
    for table_name, table in tables.items():
        connection.register(table_name, table)
    result = connection.sql(expected_sql(name))
    return result.columns, sorted(result.fetchall())
