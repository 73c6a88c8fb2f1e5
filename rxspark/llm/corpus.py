"""Helpers for loading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from rxspark.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`. Its columns are `DOCUMENT_COLUMNS`."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table from `data_dir`. It has `vec_id` and `embedding` columns."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, filename)
