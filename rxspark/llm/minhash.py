"""MinHash signatures, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (VLDB 2012). Signatures store one byte per MinHash value, as in Li and König,
"b-Bit Minwise Hashing" (WWW 2010).
"""

import math

import numpy as np

from rxspark.llm.words import mix_hash64

_MAX_BAND_ROWS = 8
_SHINGLE_BATCH_SIZE = 1024


def band_miss_probability(similarity: float, band_rows: int, n_bands: int) -> float:
    """Return the probability that two sets with the given Jaccard similarity share no LSH band."""
    return (1 - similarity**band_rows) ** n_bands


class MinHashFilter:
    """Uses MinHash signatures to select pairs of sets whose Jaccard similarity may reach `threshold`.

    Uses the largest band size for which a pair exactly at the threshold is missed with at most
    `miss_probability`. Pairs that share a band are compared `batch_size` hashes at a time, and pruned
    once the posterior probability of reaching the threshold falls below `miss_probability` divided by
    the number of batches. The false negative rate is much lower for pairs further above the threshold.
    """

    def __init__(
        self,
        threshold: float,
        miss_probability: float,
        n_hashes: int = 256,
        batch_size: int = 32,
    ) -> None:
        if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        valid_band_rows = [
            rows
            for rows in range(1, _MAX_BAND_ROWS + 1)
            if band_miss_probability(threshold, rows, n_hashes // rows)
            <= miss_probability
        ]
        if not valid_band_rows:
            raise ValueError(
                f"{n_hashes} hashes are too few for this threshold and miss probability"
            )
        self.n_hashes = n_hashes
        self.band_rows = valid_band_rows[-1]
        self.n_bands = n_hashes // valid_band_rows[-1]
        self._multipliers = (
            mix_hash64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        starts = range(0, n_hashes, batch_size)
        self._batches = [
            slice(start, min(start + batch_size, n_hashes)) for start in starts
        ]
        min_posterior = miss_probability / len(self._batches)
        self.least_matches = [
            _min_required_matches(batch.stop, threshold, min_posterior)
            for batch in self._batches
        ]

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a signature of `n_hashes` bytes for each set of well-mixed 64-bit hashes."""
        min_hashes = np.full((len(shingle_sets), self.n_hashes), 0xFFFFFFFF, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = (
                    values[start : start + _SHINGLE_BATCH_SIZE, None]
                    * self._multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        return mix_hash64(min_hashes.astype(np.uint64)).astype(np.uint8)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bands of each signature, packed into 64-bit integers."""
        padded = np.zeros((len(signatures), self.n_bands, _MAX_BAND_ROWS), np.uint8)
        truncated = signatures[:, : self.n_bands * self.band_rows]
        padded[:, :, : self.band_rows] = truncated.reshape(
            len(signatures), self.n_bands, self.band_rows
        )
        return padded.view(np.uint64)[:, :, 0]

    def survivors(
        self,
        signatures: np.ndarray,
        bands: np.ndarray,
        query_idx: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the row indices in `candidates` that share a band with row `query_idx` and are not pruned."""
        candidates = candidates[(bands[candidates] == bands[query_idx]).any(axis=1)]
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(self._batches, self.least_matches):
            if not len(candidates):
                break
            matches += (
                signatures[candidates, batch] == signatures[query_idx, batch]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates


def posterior_at_least(threshold: float, n_matches: int, n_compared: int) -> float:
    """Return P(similarity >= `threshold`) given `n_matches` out of `n_compared` hashes, under a uniform prior.

    Accounts for the 1/256 chance that different MinHash values collide on the same byte.
    """
    grid_size = 2000
    match_probability = (1 + 255 * (np.arange(grid_size) + 0.5) / grid_size) / 256
    log_likelihood = n_matches * np.log(match_probability) + (
        n_compared - n_matches
    ) * np.log1p(-match_probability)
    weights = np.exp(log_likelihood - log_likelihood.max())
    return (
        weights[min(math.floor(threshold * grid_size), grid_size - 1) :].sum()
        / weights.sum()
    )


def _min_required_matches(
    n_compared: int, threshold: float, min_posterior: float
) -> int:
    return next(
        (
            n
            for n in range(n_compared)
            if posterior_at_least(threshold, n, n_compared) >= min_posterior
        ),
        n_compared,
    )
