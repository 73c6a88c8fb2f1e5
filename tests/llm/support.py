"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxspark.sources.literals import create_literal_df
from tests.support import get_test_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Regression cases for word splitting, case folding and byte handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "no\u00a0break\u2003or\x1cseparator\x85splits these",
    "nul\x00byte \x01 and ▁marker▁ <s> <0x41> <|endoftext|>",
    "ÀÉÎ İstanbul ΟΔΟΣ e\u0301 😀😀 漢字かな \U0010ffff",
]


def split(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: object, size: int, vocabulary: int = 100_000) -> list[str]:
    """Return `size` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(size)]


def documents(spark: SparkSession, records: list, partitions: int = 3) -> DataFrame:
    """Build a `documents` DataFrame from texts (with IDs from 0) or from `(doc_id, text, lang, source)` tuples."""
    records = [
        record if isinstance(record, tuple) else (doc_id, record)
        for doc_id, record in enumerate(records)
    ]
    padded_records = [
        (*(*record, None, None)[:4], record[1] and len(record[1]) or None)
        for record in records
    ]
    return create_literal_df(spark, padded_records, DOCUMENTS_SCHEMA).coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns({name: lit("clash") for name in names.split()})


def given_documents(scale: str) -> list[dict]:
    """Read the `documents` test table for a scale factor, sorted by `doc_id`."""
    return (
        pq.read_table(f"{get_test_data_dir(scale)}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on the `documents` and `embeddings` in `data_dir`, with a UDF for CRC-32, which DuckDB lacks."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32_of_text",
            lambda text: zlib.crc32(text.encode()),
            ["VARCHAR"],
            "BIGINT",
        )
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()
