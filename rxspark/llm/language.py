"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of words. The predicted language is the one whose
dictionary gives the smallest compressed size, and the *margin* is the fraction of bytes saved over the
runner-up. Texts are first normalized to lowercase letters, then compressed in short chunks so that a long
text is matched against the dictionary rather than against itself.
"""

import re
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_like,
    row_number,
    xxhash64,
)

from rxspark.llm.batches import (
    Batches,
    add_computed_columns,
    get_arrow_schema,
    to_utf8_bytes,
    tuples_to_batches,
    slice_batches,
    well_formed,
)
from rxspark.operators.ranking import with_position
from rxspark.runtime import collect_bounded
from rxspark.sources.literals import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_COMPRESSION_LEVEL = 5
_CHUNK_BYTES = 1024

# Longer runs of letters, as in scripts without spaces, are split into several training words.
_TRAINING_WORD_PATTERN = rb"[^ ]{1,32}"

# Zstandard leaves a block uncompressed unless it saves several bytes, so without padding all short texts would tie.
_PADDING = bytes(64)
_WORD_COUNTS_SCHEMA = "lang string, word binary, texts long"
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def train_dictionaries(
    labeled_docs: DataFrame,
    examples_per_language: int = 1024,
    dictionary_words: int = 1 << 14,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang`, most common language first.

    Up to `examples_per_language` distinct texts are sampled by hash, so duplicates and row order have no effect.
    Texts are not truncated. Each dictionary holds the top `dictionary_words` words by document frequency, with
    the most frequent last, where matches are cheapest to encode. Rows with a null `lang` or no letters in the
    text are ignored. Raises an error if there are more than `MAX_LANGUAGES` languages.
    """
    valid_docs = labeled_docs.filter(col("lang").isNotNull() & has_letter("text"))
    texts = valid_docs.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )

    counts = texts.groupBy("lang").agg(approx_count_distinct("draw").alias("n"))
    counts = sorted(
        collect_bounded(counts, MAX_LANGUAGES, "languages"),
        key=lambda row: (-row.n, row.lang),
    )
    # Prefilter to about twice the sample size, so window partitions stay small even for very common languages.
    fractions = [
        (row.lang, 2 * examples_per_language / max(row.n, 1)) for row in counts
    ]
    fractions = create_literal_df(
        labeled_docs.sparkSession, fractions, "lang string, share double"
    )
    sample = (
        texts.join(broadcast(fractions), "lang")
        .filter("draw <= share")
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(col("place") <= examples_per_language)
    )
    ranked = with_position(
        _compute_word_rarity(sample.select("lang", "text")),
        ["lang"],
        ["rarity", "word"],
    )
    top_words = ranked.filter(col("position") <= dictionary_words).select(
        "position", "lang", "word"
    )
    words_by_lang = {row.lang: [] for row in counts}
    for _, lang, word in sorted(top_words.collect(), reverse=True):
        words_by_lang[lang].append(word)
    return {
        lang: b" ".join([b"", *words, b""]) for lang, words in words_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, its margin as `score` (0 to 1), and a `rejected` flag for margins below `min_margin`.

    Only `text` is read, without truncation. Ties go to the language listed first in `dictionaries` and are
    rejected. With a single language, the margin is relative to a blank dictionary. Texts that are null or have
    no letters get 'und' with score 0 and are rejected, as are all texts if `dictionaries` is empty. Rows are
    classified independently, so null or duplicate IDs and empty input need no special handling.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    added_schema = "lang_pred string, score double, rejected boolean"
    return add_computed_columns(
        docs,
        "text",
        added_schema,
        lambda: LanguageClassifier(dictionaries_bc.value, min_margin).classify,
    )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script."""
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


class LanguageClassifier:
    """Classifies texts by compressed size. Each task creates its own instance and compressors."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._languages = list(dictionaries)
        self._min_margin = min_margin
        dictionary_contents = [*dictionaries.values(), b" "][
            : max(2, len(dictionaries))
        ]
        self._meter = _CompressedSizeEstimator(dictionary_contents)
        self._letter = regex.compile(r"\p{L}")

    def classify(self, texts: pa.Array) -> list[list]:
        """Return the predicted language, margin and rejected flag of each text, as three columns."""
        texts = well_formed(texts)
        predictions = [
            (
                self._judge(normalized)
                if text and self._languages and self._letter.search(text)
                else (UNDETERMINED, 0.0, True)
            )
            for text, normalized in zip(texts.to_pylist(), _normalize_texts(texts))
        ]
        return [list(column) for column in zip(*predictions)]

    def _judge(self, text: bytes) -> tuple[str, float, bool]:
        sizes = self._meter.sizes(text)
        best = int(np.argmin(sizes[: len(self._languages)]))
        margin = max(0.0, 1 - sizes[best] / min(sizes[:best] + sizes[best + 1 :]))
        return self._languages[best], margin, margin < self._min_margin


class _CompressedSizeEstimator:
    """Measures the compressed size of a text with each dictionary, excluding the overhead of an empty frame."""

    def __init__(self, dictionary_contents: list[bytes]) -> None:
        # Use fixed parameters. By default Zstandard tunes them to each dictionary's size, favoring some languages.
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_CHUNK_BYTES,
            dict_size=max(map(len, dictionary_contents)),
        )
        self._compressors = []
        for content in dictionary_contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        self._overhead = len(self._compressors[0].compress(_PADDING))

    def sizes(self, text: bytes) -> list[int]:
        chunks = [
            text[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        compressed_sizes = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        )
        return [
            max(1, size - self._overhead * len(chunks)) for size in compressed_sizes
        ]


def _compute_word_rarity(sample: DataFrame) -> DataFrame:
    """Compute each word's `rarity`, its negated document frequency, per language."""
    schema = get_arrow_schema(_WORD_COUNTS_SCHEMA)

    def count_doc_freqs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            texts = zip(
                batch["lang"].to_pylist(), _normalize_texts(well_formed(batch["text"]))
            )
            doc_freqs = Counter(
                (lang, word)
                for lang, text in texts
                for word in set(re.findall(_TRAINING_WORD_PATTERN, text))
            )
            yield from tuples_to_batches(
                ((*key, n_texts) for key, n_texts in doc_freqs.items()), schema
            )

    return (
        sample.mapInArrow(count_doc_freqs, _WORD_COUNTS_SCHEMA)
        .groupBy("lang", "word")
        .agg((-F.sum("texts")).alias("rarity"))
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts, replace ASCII non-letters with spaces, and leave a single space around each word."""
    lowered = to_utf8_bytes(pc.utf8_lower(texts))
    return [
        b" ".join([b"", *text.translate(_ASCII_LETTERS_ONLY).split(), b""])
        for text in lowered
    ]
