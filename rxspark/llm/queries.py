"""Queries that run each operator with its production parameters over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, crc32, expr, lit, sha2

from rxspark.llm.alignment import align_tokenizers
from rxspark.llm.collocations import mine_collocations
from rxspark.llm.corpus import load_documents, load_embeddings, get_tokenizer_path
from rxspark.llm.language import identify_language, train_dictionaries
from rxspark.llm.licenses import scan_licenses
from rxspark.llm.lm_scoring import score_documents, train_language_model
from rxspark.llm.mixing import mix_sources
from rxspark.llm.near_duplicates import find_near_duplicates
from rxspark.llm.nearest import nearest_by_inner_product
from rxspark.llm.pieces import PieceModel, encode_pieces, load_piece_model
from rxspark.llm.repeated_passages import remove_repeated_passages
from rxspark.llm.repeated_windows import remove_repeated_windows
from rxspark.llm.token_files import read_token_files, write_token_files
from rxspark.llm.token_pairs import TokenizerPair
from rxspark.llm.words import extract_words
from rxspark.runtime import new_scratch_dir

# Source weights cycle through 5, 2 and 1, and the total budget is 1.5 times the corpus size.
MIX_PARAMS = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, and read back each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_dir(spark)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        load_documents(spark, data_dir), token_dir, tokenizer_path, end_id=1
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word windows, and return each document's counts and a digest of the remaining words."""
    deduplicated = remove_repeated_windows(_texts(spark, data_dir), window_words=35)
    digest = sha2(array_join(extract_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check whether they decode to the original text."""
    encoded = encode_pieces(
        _texts(spark, data_dir), load_default_piece_model(tokenizer_dir), verify=True
    )
    return encoded.select(
        "doc_id",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
        "piece_ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    embeddings = load_embeddings(spark, data_dir)
    return nearest_by_inner_product(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    return scan_licenses(load_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using `MIX_PARAMS`, and return the number of words sampled from each document."""
    mixed = mix_sources(
        load_documents(spark, data_dir).select("doc_id", "text", "source"), **MIX_PARAMS
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% similarity on four-word shingles, and pick one to keep per cluster."""
    return find_near_duplicates(
        load_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% of the documents and flagging the rest as held out."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = load_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    predictions = identify_language(
        docs.drop("lang"), train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each passage of 50+ words, and return the removed spans and remaining text."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir), min_words=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", "removed_spans", "text"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(
        load_documents(spark, data_dir),
        min_count=30,
        max_words=4,
        absorbed_percent=80,
        top=2000,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 6/7 of the documents, flagging the rest as held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _texts(spark, data_dir)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    scored = score_documents(docs, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return counts and a digest of the groups."""
    aligned = align_tokenizers(
        load_documents(spark, data_dir), standard_tokenizer_pair(tokenizer_dir)
    )
    return aligned.withColumn(
        "groups_sha256", expr("if(groups = '', '', sha2(groups, 256))")
    ).drop("groups")


def standard_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the 50k byte-level BPE tokenizer and the 32k SentencePiece tokenizer."""
    filenames = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return TokenizerPair(
        *(get_tokenizer_path(filename, tokenizer_dir) for filename in filenames)
    )


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32k SentencePiece model. It was trained with BPE, so probabilities are approximated from ranks."""
    return load_piece_model(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir), scores_are_ranks=True
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir).select("doc_id", "text")
