"""Train a maximum-entropy language model on a corpus and score documents with it.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. All training
tokens are counted. The most frequent are predicted from context by `max_entropy`; the rest share one
extra class, within which probabilities are proportional to add-one smoothed counts. The model therefore
has the same support as the add-one unigram model, which is used to initialize training.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each round, learners run SGD
from the same weights on their own partitions, and Spark sums their updates by shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from rxspark.llm.batches import (
    Batches,
    add_computed_columns,
    get_arrow_schema,
    to_utf8_bytes,
    share,
    slice_batches,
)
from rxspark.llm.max_entropy import BRANCHING_FACTOR, SgdLearner, MaxEntropy
from rxspark.llm.ragged import (
    lengths_to_offsets,
    to_binary_array,
    sum_segments,
    split_words,
    from_binary_array,
)
from rxspark.llm.tallies import is_top_within_budget, aggregate_counts
from rxspark.runtime import ScratchSpace

# Counts of the most frequent words are broadcast, up to these count and byte length limits. The rest are joined.
MAX_BROADCAST_WORDS = 1 << 18
_MAX_BROADCAST_WORD_LENGTH = 64

_SLICE_BYTES = 4 << 20
_ROWS_PER_SHARD = 1 << 13
_UPDATES_PER_SUM = 256

_WORD_COUNTS_SCHEMA = "word binary, count long"
_UPDATES_SCHEMA = "learner long, shard long, evidence binary"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, rare array<binary>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in a corpus of `n_tokens` tokens, `n_distinct` unique. End-of-text is the empty word."""

    words: pa.Array
    counts: np.ndarray
    n_predicted: int
    n_tokens: int
    n_distinct: int

    def frequencies(self) -> np.ndarray:
        """Return the add-one counts of the predicted words, followed by the total for all other and unseen words."""
        smoothed_counts = self.counts[: self.n_predicted] + 1
        return np.append(
            smoothed_counts, self.n_tokens + self.n_distinct + 1 - smoothed_counts.sum()
        )

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in `words`, or `len(words)` if it is out of vocabulary."""
        return pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a bounded-size vocabulary and network, plus a table with the `count` of every other `word`."""

    vocabulary: Vocabulary
    network: MaxEntropy
    rare_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    predicted_words: int = 1 << 13,
    row_bits: int = 18,
    rounds: int = 4,
    tokens_per_learner: int = 1 << 22,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Train for one epoch on the full texts, split into `rounds` that each use a subset of the documents.

    The model has `2 ** row_bits` weight rows of 64 bytes each. Documents are assigned to learners and
    sorted by a hash of `doc_id` and `text`, so the result does not depend on the input partitioning.

    Null text is treated as empty and yields only the end-of-text token. `doc_id` may be null, and duplicate
    rows are all counted. Other columns are ignored. Empty input gives a model with an empty vocabulary.
    """
    if (
        min(predicted_words, row_bits, rounds, broadcast_words) < 0
        or tokens_per_learner < 1
    ):
        raise ValueError(
            "tokens_per_learner must be positive, and no other size may be negative"
        )
    texts = docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.table(_count_tokens(texts))
        is_short = length("word") <= _MAX_BROADCAST_WORD_LENGTH
        is_common = is_short & is_top_within_budget(
            counts.filter(is_short), lit(1), broadcast_words
        )
        common_counts = (
            counts.filter(is_common)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        words = common_counts["word"].combine_chunks()
        totals = counts.selectExpr("coalesce(sum(count), 0)", "count(*)")
        vocabulary = Vocabulary(
            words.cast(pa.large_binary()),
            common_counts["count"].to_numpy(),
            min(predicted_words, len(words)),
            *totals.first(),
        )
        network = MaxEntropy.untrained(vocabulary.frequencies(), row_bits)
        for round_idx in range(rounds if vocabulary.n_tokens else 0):
            n_learners = math.ceil(vocabulary.n_tokens / rounds / tokens_per_learner)
            network = _train_round(
                network,
                vocabulary,
                texts.filter(pmod("draw", lit(rounds)) == round_idx),
                n_learners,
            )
        return LanguageModel(
            vocabulary, network, scratch.keep(counts.filter(~is_common))
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each full text's log10 probability under the model (`score`) and the add-one baseline (`base_score`).

    Also returns `doc_id`, `n_tokens` (including end-of-text) and `n_known` (tokens seen in training).
    Null text is treated as empty. Each input row produces one output row, even if its `doc_id` is null or
    duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    shared_scorer = share(docs.sparkSession, _Scorer(model.vocabulary, model.network))
    scored = add_computed_columns(
        docs.select("doc_id", "text"),
        "text",
        _SCORES_SCHEMA,
        lambda: shared_scorer.value,
        consume=True,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        scored = scratch.table(scored.withColumn("row", monotonically_increasing_id()))
        # Rare words were scored as unseen (an add-one count of 1), so correct for their actual counts.
        corrections = (
            scored.select("row", explode("rare").alias("word"))
            .join(model.rare_counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("gain")
            )
        )
        return scratch.keep(
            scored.join(corrections, "row", "left").selectExpr(
                "doc_id",
                "n_tokens",
                "n_known + coalesce(n_rare, 0) AS n_known",
                "base_score + coalesce(gain, 0) AS base_score",
                "score + coalesce(gain, 0) AS score",
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the tokens of all texts, and the offsets that delimit each text."""
    encoded_texts = to_utf8_bytes(texts)
    words, word_starts = split_words(b"\n".join(encoded_texts).lower())
    text_offsets = np.searchsorted(
        word_starts,
        lengths_to_offsets(np.fromiter(map(len, encoded_texts), np.int64) + 1),
    )
    data, byte_offsets = from_binary_array(words)
    return to_binary_array(
        data, np.insert(byte_offsets, text_offsets[1:], byte_offsets[text_offsets[1:]])
    ), text_offsets + np.arange(len(text_offsets))


def _count_tokens(texts: DataFrame) -> DataFrame:
    schema = get_arrow_schema(_WORD_COUNTS_SCHEMA)

    def count_partition(batches: Batches) -> Batches:
        batch_counts = (
            _tokenize(batch["text"])[0].value_counts()
            for batch in slice_batches(batches, "text", _SLICE_BYTES)
        )
        for partial_counts in aggregate_counts(
            (counts.field("values"), counts.field("counts").to_numpy())
            for counts in batch_counts
        ):
            yield pa.record_batch(list(partial_counts), schema=schema)

    return (
        texts.select("text")
        .mapInArrow(count_partition, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _train_round(
    network: MaxEntropy, vocabulary: Vocabulary, texts: DataFrame, n_learners: int
) -> MaxEntropy:
    """Run one training round. Learner updates are tree-aggregated, so only their sum is collected to the driver."""
    shared_model = share(texts.sparkSession, (network, vocabulary))
    schema = get_arrow_schema(_UPDATES_SCHEMA)

    def train_partition(batches: Batches) -> Batches:
        learner = SgdLearner(shared_model.value[0])
        vocab = shared_model.value[1]
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            tokens, offsets = _tokenize(batch["text"])
            learner.learn(np.minimum(vocab.places(tokens), vocab.n_predicted), offsets)
        update = learner.evidence()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(update), _ROWS_PER_SHARD):
            if (shard := update[start : start + _ROWS_PER_SHARD]).any():
                yield pa.record_batch(
                    [[partition_id], [start], [shard.tobytes()]], schema=schema
                )

    def sum_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.frombuffer(part.as_buffer(), np.float32)
            for batch in batches
            for part in batch["evidence"]
        )
        total = sum(part.astype(np.float64) for part in parts).astype(np.float32)
        yield pa.record_batch(
            [[key[0].as_py()], [key[1].as_py()], [total.tobytes()]], schema=schema
        )

    learner_id = pmod(shiftright("draw", 32), lit(n_learners)).cast("int")
    updates = (
        texts.repartitionById(n_learners, learner_id)
        .sortWithinPartitions("draw")
        .mapInArrow(train_partition, _UPDATES_SCHEMA)
    )
    while n_learners > 1:
        n_learners = math.ceil(n_learners / _UPDATES_PER_SUM)
        updates = updates.withColumn("learner", expr(f"learner div {_UPDATES_PER_SUM}"))
        updates = updates.groupBy("learner", "shard").applyInArrow(
            sum_updates, _UPDATES_SCHEMA
        )
    total_update = np.zeros((len(network.weights), BRANCHING_FACTOR + 1), np.float32)
    with ScratchSpace(texts.sparkSession) as scratch:
        for _, start, shard in scratch.table(updates).collect():
            total_update[start : start + _ROWS_PER_SHARD] = np.frombuffer(
                shard, np.float32
            ).reshape(-1, BRANCHING_FACTOR + 1)
    shared_model.destroy()
    return network.updated(total_update)


@dataclass(frozen=True)
class _Scorer:
    """Scores texts with the broadcast vocabulary and network, and lists out-of-vocabulary words in `rare`."""

    vocabulary: Vocabulary
    network: MaxEntropy

    def __call__(self, texts: pa.Array) -> list:
        (tokens, offsets), vocab = _tokenize(texts), self.vocabulary
        vocab_indices = vocab.places(tokens)
        frequencies = vocab.frequencies()
        token_ids = np.minimum(vocab_indices, vocab.n_predicted)
        is_rare = vocab_indices == len(vocab.words)
        log_counts = np.log10(np.append(vocab.counts, 0) + 1).take(vocab_indices)
        in_class_log_probs = log_counts - np.log10(frequencies).take(token_ids)
        scores = (
            self.network.log_probabilities(token_ids, offsets) / math.log(10)
            + in_class_log_probs
        )
        base_scores = log_counts - math.log10(frequencies.sum())
        n_rare = sum_segments(is_rare, offsets)
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare).astype(np.int32),
            tokens.filter(is_rare).cast(pa.binary()),
        )
        doc_scores = (
            np.add.reduceat(values, offsets[:-1]) for values in (base_scores, scores)
        )
        return [np.diff(offsets), np.diff(offsets) - n_rare, *doc_scores, rare_words]
