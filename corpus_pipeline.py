"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last return the `documents` schema. Every stage accepts an empty table, drops
extra columns, and processes texts of any length without truncation.
"""

import sys
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, when

from rxspark import cli
from rxspark.llm.corpus import DOCUMENT_COLUMNS, load_documents
from rxspark.llm.language import has_letter, identify_language, train_dictionaries
from rxspark.llm.mixing import mix_sources, explode_copies
from rxspark.llm.near_duplicates import drop_near_duplicates
from rxspark.llm.pieces import encode_pieces
from rxspark.llm.queries import MIX_PARAMS, load_default_piece_model
from rxspark.llm.repeated_passages import remove_repeated_passages
from rxspark.runtime import ScratchSpace, new_scratch_dir
from rxspark.sources import files
from rxspark.sources.tables import get_table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill null `lang` values with the prediction.

    Null texts, texts without letters and ties between languages count as unidentified. Dictionaries are
    trained on the labelled documents; if there are none, every text containing a letter is kept.
    Long texts are classified in full, and duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    if not (dictionaries := train_dictionaries(docs)):
        return docs.filter(has_letter("text"))
    accepted_df = identify_language(docs, dictionaries).filter("NOT rejected")
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest `doc_id` per cluster.

    Duplicate rows collapse to one. Null and blank texts never match and are kept. Long texts are
    compared on all their shingles.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and drop documents left empty.

    `n_chars` is recomputed for modified rows. Other rows, including null texts, are unchanged. Long texts
    are searched in full. Duplicate rows collapse to one unless they are shorter than the minimum passage.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS), min_words=50)
    n_chars = when(col("n_removed") > 0, length("text").cast("long")).otherwise(
        col("n_chars")
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights. Copies share a `doc_id`.

    A null source is treated as a separate source, and documents without words are excluded. Long texts
    are never truncated. Duplicate rows each count towards their source and get their own copies.
    """
    return explode_copies(
        mix_sources(docs.select(*DOCUMENT_COLUMNS), **MIX_PARAMS)
    ).select(*DOCUMENT_COLUMNS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `piece_ids` (null for a null text), a token count and a round-trip check.

    Long texts are encoded in full, and duplicate rows get identical ids.
    """
    encoded_df = encode_pieces(
        docs.select(*DOCUMENT_COLUMNS), load_default_piece_model(), verify=True
    )
    return encoded_df.withColumn("n_pieces", array_size("piece_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]

# The reason recorded for documents that each stage drops.
DROP_REASONS = {
    "language_id": "unclear_language",
    "near_dedup": "near_duplicate",
    "suffix_array_dedup": "only_repeated_passages",
    "source_mixing": "not_drawn",
}


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on a data directory's `documents` table, materializing each stage as Parquet.

    The final output is written to `output_dir` (by default a new shared scratch directory) and returned.
    Each intermediate output is deleted once the next is complete. If `stages_dir` is set, intermediate
    outputs are kept there instead, and an interrupted run resumes after the last completed stage.

    The `doc_id` and `reason` of dropped documents are written, partitioned by `stage`, to the `dropped`
    table in `stages_dir` if set, otherwise to `<output_dir>_dropped`.
    """
    *preprocessing_stages, (_, encode) = STAGES
    docs = load_documents(spark, sf_dir)
    output_path = output_dir or new_scratch_dir(spark)
    if files.exists(spark, output_path):
        raise FileExistsError(f"{output_path} exists already")
    with ExitStack() as scratch_stack:
        if stages_dir:
            docs = _resume_pipeline(preprocessing_stages, docs, sf_dir, stages_dir)
        else:
            for name, stage in preprocessing_stages:
                with scratch_stack.pop_all():
                    input_df, docs = docs, scratch_stack.enter_context(
                        ScratchSpace(spark)
                    ).table(stage(spark, docs, sf_dir))
                    _write_dropped_docs(
                        name, input_df, docs, f"{output_path.rstrip('/')}_dropped"
                    )
        return _write_atomically(encode(spark, docs, sf_dir), output_path)


def _resume_pipeline(
    stages: list, docs: DataFrame, sf_dir: str, stages_dir: str
) -> DataFrame:
    """Resume after the last completed stage in `stages_dir`, which must have been built from the same input."""
    spark = docs.sparkSession
    fingerprint_path = f"{stages_dir}/_input"
    table_path = files.qualify_path(spark, get_table_path(sf_dir, "documents"))
    n_files, n_bytes = files.measure(spark, table_path)
    fingerprint = f"{table_path} ({n_files} files, {n_bytes} bytes)"
    if not (saved_fingerprint := files.read_text_file(spark, fingerprint_path)):
        files.write_note(spark, fingerprint_path, fingerprint)
    elif saved_fingerprint != fingerprint:
        raise ValueError(
            f"{stages_dir} holds the stages of {saved_fingerprint}, not of {fingerprint}"
        )
    n_completed = max(
        (
            n
            for n, (name, _) in enumerate(stages, 1)
            if files.exists(spark, f"{stages_dir}/{name}")
        ),
        default=0,
    )
    if n_completed:
        docs = spark.read.parquet(
            files.literal_path(f"{stages_dir}/{stages[n_completed - 1][0]}")
        )
    for name, stage in stages[n_completed:]:
        write_dropped = partial(
            _write_dropped_docs, name, docs, folder=f"{stages_dir}/dropped"
        )
        docs = _write_atomically(
            stage(spark, docs, sf_dir), f"{stages_dir}/{name}", write_dropped
        )
    return docs


def _write_dropped_docs(
    stage: str, given: DataFrame, kept: DataFrame, folder: str
) -> None:
    dropped_df = (
        given.select("doc_id").distinct().subtract(kept.select("doc_id").distinct())
    )
    _write_atomically(
        dropped_df.withColumn("reason", lit(DROP_REASONS.get(stage, stage))),
        f"{folder}/stage={stage}",
    )


def _write_atomically(
    rows: DataFrame,
    folder: str,
    before_commit: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write a table atomically, calling `before_commit` on the staged data, and return the committed table."""
    reader = rows.sparkSession.read.schema(rows.schema)
    with files.replacing(rows.sparkSession, folder) as staging_path:
        rows.write.parquet(staging_path, compression="zstd")
        if before_commit:
            before_commit(reader.parquet(files.literal_path(staging_path)))
    return reader.parquet(files.literal_path(folder))


if __name__ == "__main__":
    sys.exit(
        cli.main(
            parser=cli.build_parser(
                {"run": run}, "Turn raw documents into a training corpus."
            )
        )
    )
