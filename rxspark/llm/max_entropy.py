"""A hashed maximum-entropy model for next-token prediction, with a hierarchical softmax.

Tokens are grouped by frequency into a tree of classes (Goodman, "Classes for Fast Maximum Entropy
Training", 2001), so a token's probability is the product of a few softmaxes over `BRANCHING_FACTOR`
children each. The logits at each node are the log frequencies of its children plus one weight row per
context feature. Rows are indexed by hashing the feature with the class (Mikolov et al., 2011), so the
model size is independent of the corpus size.
"""

import heapq
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from rxspark.llm.ragged import lengths_to_offsets
from rxspark.llm.words import concat_ranges, mix_hash64

# Number of children per class. Their weights fill one cache line.
BRANCHING_FACTOR = 16

# Token lags for each context feature: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 1024
_MAX_LOGIT = 30
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))

# A row's step size is `_LEARNING_RATE / (_PRIOR_VISITS + visits)`. This approximates a Newton step for a row
# that has a Gaussian prior and shares each error with the other features.
_LEARNING_RATE = 6.0
_PRIOR_VISITS = 48.0


class ClassTree(NamedTuple):
    """A class tree. Token `t` has the path `choices[edges[t]:edges[t + 1]]`, encoded as class * `BRANCHING_FACTOR` + child."""

    log_shares: np.ndarray
    choices: np.ndarray
    edges: np.ndarray


def build_class_tree(frequencies: np.ndarray) -> ClassTree:
    """Build a Huffman tree by repeatedly merging the least frequent nodes, so that frequent tokens have short paths."""
    n_tokens = len(frequencies)
    n_classes = max(1, -(-(n_tokens - 1) // (BRANCHING_FACTOR - 1)))
    heap = sorted(zip(frequencies.tolist(), range(n_tokens)))
    log_priors = np.full((n_classes, BRANCHING_FACTOR), -np.inf, np.float32)
    parent_slots = np.full(n_tokens + n_classes, -1)
    for class_id in range(n_classes):
        n_children = (
            BRANCHING_FACTOR
            if class_id
            else n_tokens - (n_classes - 1) * (BRANCHING_FACTOR - 1)
        )
        weights, children = map(
            list, zip(*(heapq.heappop(heap) for _ in range(n_children)))
        )
        log_priors[class_id, :n_children] = np.log(np.divide(weights, sum(weights)))
        parent_slots[children] = class_id * BRANCHING_FACTOR + np.arange(n_children)
        heapq.heappush(heap, (sum(weights), n_tokens + class_id))
    levels = [parent_slots[:n_tokens]]
    while (levels[-1] >= 0).any():
        levels.append(
            np.where(
                levels[-1] >= 0,
                parent_slots[n_tokens + levels[-1] // BRANCHING_FACTOR],
                -1,
            )
        )
    paths = np.column_stack(levels)
    return ClassTree(
        log_priors,
        paths[paths >= 0].astype(np.int32),
        lengths_to_offsets((paths >= 0).sum(axis=1)),
    )


class _ForwardPass(NamedTuple):
    """Results for each node on a batch's token paths: token index, target index, weight rows per feature and softmax."""

    owners: np.ndarray
    members: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class MaxEntropy:
    """Model state: the class tree, the hashed `weights` table and each row's training update count (`visits`)."""

    classes: ClassTree
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, row_bits: int) -> "MaxEntropy":
        """Return a zero-weight model, equivalent to the unigram distribution given by `frequencies`."""
        weights = np.zeros((1 << row_bits, BRANCHING_FACTOR), np.float32)
        return cls(
            build_class_tree(frequencies), weights, np.zeros(len(weights), np.float32)
        )

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token. `offsets` marks the text boundaries."""
        contexts = _hash_context_features(tokens, offsets)
        log_probs = np.zeros(len(tokens))
        for batch in (
            slice(start, start + _BATCH_TOKENS)
            for start in range(0, len(tokens), _BATCH_TOKENS)
        ):
            token_indices, target_indices, *_, probabilities = self.forward(
                tokens[batch], contexts[:, batch]
            )
            log_probs[batch] = np.bincount(
                token_indices,
                np.log(probabilities.take(target_indices), dtype=np.float64),
            )
        return log_probs

    def updated(self, total_update: np.ndarray) -> "MaxEntropy":
        """Return a new model after applying the summed `SgdLearner.evidence` of learners initialized from this one.

        Weight deltas are precision-weighted, so they are effectively summed for rows that each learner
        rarely updated and averaged for rows that all learners updated often.
        """
        visits = self.visits + total_update[:, BRANCHING_FACTOR]
        deltas = total_update[:, :BRANCHING_FACTOR] / (_PRIOR_VISITS + visits[:, None])
        return replace(self, weights=self.weights + deltas, visits=visits)

    def forward(self, tokens: np.ndarray, contexts: np.ndarray) -> _ForwardPass:
        """Compute the softmaxes for a batch, reading only the required weight rows."""
        path_starts = self.classes.edges.take(tokens)
        depths = self.classes.edges.take(tokens + 1) - path_starts
        branches = self.classes.choices.take(concat_ranges(path_starts, depths))
        token_indices = np.repeat(np.arange(len(tokens)), depths)
        class_ids = branches // BRANCHING_FACTOR
        rows = (contexts.take(token_indices, axis=1) + class_ids) & (
            len(self.weights) - 1
        )
        weights = self.weights.take(rows, axis=0)
        logits = weights.sum(axis=0).clip(-_MAX_LOGIT, _MAX_LOGIT)
        logits += self.classes.log_shares.take(class_ids, axis=0)
        probs = np.exp(logits, out=logits)
        probs /= np.einsum("ij->i", probs)[:, None]
        return _ForwardPass(
            token_indices,
            (np.arange(len(branches)) - class_ids) * BRANCHING_FACTOR + branches,
            rows,
            weights,
            probs,
        )


class SgdLearner:
    """Trains a task-local copy of a model by stochastic gradient ascent on the log likelihood."""

    def __init__(self, start: MaxEntropy) -> None:
        self._start = start
        self._model = replace(start, weights=start.weights.copy())
        self._visits = np.zeros_like(start.visits)

    def learn(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Run one pass over the texts delimited by `offsets`, in mini-batches strided across all texts.

        If a row occurs more than once in a batch, only one of its gradients is applied, as in lock-free
        training. This prevents a heavily repeated word from causing an excessively large update in one step.
        """
        contexts = _hash_context_features(tokens, offsets)
        n_batches = -(-len(tokens) // _BATCH_TOKENS)
        precision = _PRIOR_VISITS + self._start.visits
        for batch in (
            slice(batch_idx, None, n_batches) for batch_idx in range(n_batches)
        ):
            _, target_indices, rows, weights, errors = self._model.forward(
                tokens[batch], contexts[:, batch]
            )
            errors.ravel()[target_indices] -= 1
            self._visits[rows] = visits = self._visits.take(rows) + 1
            weights -= np.einsum(
                "fi,ij->fij", _LEARNING_RATE / (precision.take(rows) + visits), errors
            )
            self._model.weights.view(_ROW_DTYPE).ravel()[rows.ravel()] = weights.view(
                _ROW_DTYPE
            ).ravel()

    def evidence(self) -> np.ndarray:
        """Return each row's precision-weighted delta, with this learner's visit count as the last column."""
        precision = _PRIOR_VISITS + self._start.visits + self._visits
        return np.column_stack(
            [
                (self._model.weights - self._start.weights) * precision[:, None],
                self._visits,
            ]
        )


def _hash_context_features(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the context features of each token. Positions before the start of a text use a reserved padding token."""
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    token_ids = tokens.astype(np.uint64) + 1
    lagged_ids = {
        lag: np.roll(token_ids, lag) * (positions >= lag)
        for lag in set().union(*FEATURES)
    }
    hashes = np.empty((len(FEATURES), len(tokens)), np.uint64)
    for feature_idx, feature in enumerate(FEATURES):
        hashes[feature_idx] = (feature_idx + 1) << 32
        for lag in feature:
            hashes[feature_idx] = mix_hash64(hashes[feature_idx] + lagged_ids[lag])
    return hashes.view(np.int64)
