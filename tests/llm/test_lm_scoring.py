import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from rxspark.llm import lm_scoring, max_entropy, queries
from rxspark.llm.lm_scoring import score_documents, train_language_model
from rxspark.llm.max_entropy import BRANCHING_FACTOR, SgdLearner, MaxEntropy
from rxspark.sql import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    run_corpus_sql,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_test_data_dir, rows


def tokens(text):
    return [*split(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), None]


def random_network(n_tokens):
    rng = np.random.default_rng(1)
    network = MaxEntropy.untrained(rng.zipf(1.5, n_tokens), row_bits=8)
    return replace(
        network, weights=rng.normal(size=network.weights.shape).astype(np.float32)
    )


@pytest.mark.parametrize("n_tokens", [1, 2, 16, 17, 31, 32, 700])
def test_next_token_probabilities_form_a_distribution(n_tokens):
    token_ids = np.array([[0, n_tokens - 1, token] for token in range(n_tokens)])
    offsets = np.arange(n_tokens + 1) * 3
    log_probs = random_network(n_tokens).log_probabilities(token_ids.ravel(), offsets)
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)
    untrained = MaxEntropy.untrained(
        frequencies := np.arange(1, n_tokens + 1) ** 3, row_bits=4
    )
    probs = np.exp(untrained.log_probabilities(token_ids.ravel(), offsets)[2::3])
    assert probs == pytest.approx(frequencies / frequencies.sum(), 1e-4)


def test_batch_scoring_matches_sequential_scoring():
    network = random_network(300)
    offsets = np.array([0, 1, 900, 2500])
    token_ids = np.random.default_rng(2).integers(300, size=offsets[-1])
    (log_priors, paths, path_offsets), contexts, expected = (
        network.classes,
        max_entropy._hash_context_features(token_ids, offsets),
        [],
    )
    for token, hashes in zip(token_ids, contexts.T.tolist()):
        expected.append(0)
        for node, child in (
            divmod(int(branch), BRANCHING_FACTOR)
            for branch in paths[path_offsets[token] : path_offsets[token + 1]]
        ):
            logits = log_priors[node] + sum(
                network.weights[(feature_hash + node) % 256] for feature_hash in hashes
            )
            expected[-1] += logits[child] - np.logaddexp.reduce(logits)
    actual = network.log_probabilities(token_ids, offsets)
    assert actual == pytest.approx(expected, abs=1e-4)
    assert actual[900:] == pytest.approx(
        network.log_probabilities(token_ids[900:], np.array([0, 1600]))
    )


def test_update_from_single_learner_reproduces_its_weights():
    initial_network = random_network(40)
    learner = SgdLearner(initial_network)
    learner.learn(np.arange(4000) % 40, np.array([0, 4000]))
    assert initial_network.updated(learner.evidence()).weights == pytest.approx(
        learner._model.weights, abs=1e-5
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"broadcast_words": 12, "predicted_words": 5}, {"broadcast_words": 0}],
    ids=str,
)
def test_counts_and_base_scores_match_brute_force(spark, like_a_cluster, sizes):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:],
        "x" * 100,
        "ONE One Àéî",
        *(" ".join(random_words(n, 40, 60)) for n in range(9)),
    ]
    eval_texts = [
        *train_texts,
        "one unseen word",
        " ".join(random_words("long", 900_000, 90)),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = train_language_model(
        documents(spark, [(None, text) for text in train_texts]),
        row_bits=8,
        rounds=0,
        **sizes,
    )
    docs = documents(
        spark, [(i // 2 or None, text) for i, text in enumerate(eval_texts)]
    )
    docs = with_conflicting_columns(docs, "row word score rare")
    actual = rows(
        score_documents(docs, model), "n_tokens", "base_score", "n_known", "score"
    )
    expected = []
    for doc_tokens in map(tokens, eval_texts):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        expected.append(
            (
                len(doc_tokens),
                base_score,
                sum(token in counts for token in doc_tokens),
                base_score,
            )
        )
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)), rel=1e-6)
    assert (model.vocabulary.n_tokens, model.vocabulary.n_distinct) == (
        counts.total(),
        len(counts),
    )


def generate_sentence(rng, rule):
    first, second = rng.randrange(6), rng.randrange(6)
    last = {
        "bigram": second,
        "trigram": (first + second) % 6,
        "skip": first,
        "none": rng.randrange(6),
    }[rule]
    return f"a{first} b{second} c{last}"


@pytest.mark.parametrize("rule", ["bigram", "trigram", "skip"])
def test_distributed_training_learns_each_feature_type(spark, monkeypatch, rule):
    monkeypatch.setattr(lm_scoring, "_UPDATES_PER_SUM", 2)
    rng = random.Random(rule)
    texts = [
        " ".join(generate_sentence(rng, doc_rule) for _ in range(100))
        for doc_rule in [rule] * 2001 + ["none"]
    ]
    model = train_language_model(
        documents(spark, texts[:-2]), row_bits=14, rounds=2, tokens_per_learner=110_000
    )
    scores_df = score_documents(documents(spark, texts[-2:]), model)
    (_, patterned_score, base_score), (_, random_score, _) = rows(
        scores_df, "doc_id", "score", "base_score"
    )
    optimal_score = -200 * math.log10(6)
    chance_score = -300 * math.log10(6)
    assert optimal_score > patterned_score > (
        optimal_score + chance_score
    ) / 2 and chance_score > max(random_score, base_score)


def test_model_is_independent_of_partitioning_and_row_order(spark):
    records = [(n, " ".join(random_words(n, 50, 30))) for n in range(80)]
    first, second = (
        train_language_model(
            docs, row_bits=10, rounds=2, tokens_per_learner=1100
        ).network
        for docs in (documents(spark, records, 1), documents(spark, records[::-1], 5))
    )
    assert first.weights.any() and np.array_equal(first.weights, second.weights)


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert rows(score_documents(documents(spark, [None, "two words"]), model)) == [
        (0, 1, 0, 0, 0),
        (1, 3, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), model).collect() == []


def test_query_base_scores_match_sql_and_model_beats_baseline_on_held_out_texts(spark):
    data_dir = get_test_data_dir("sf0.01")
    result_df = queries.language_model_scores(spark, data_dir)
    assert_same_rows(
        result_df.drop("score"), run_corpus_sql(load_sql("add_one_scores"), data_dir)
    )
    held_out = result_df.where("held_out").toPandas()
    assert (held_out.score < 0).all() and (
        held_out.score > held_out.base_score
    ).mean() > 0.9
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.15
