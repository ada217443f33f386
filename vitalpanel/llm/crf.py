"""A binary linear-chain conditional random field (CRF), vectorized over concatenated sequences.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a
transition weight (*coupling*) for each adjacent positive pair. With two tags, this is as
expressive as a full transition matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from vitalpanel.llm.common.arrays import IntMap, prefix_scan

NO_FEATURE = 0

_MAX_SCORE = 30.0


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: weights for hashed ``features``, a bias and a transition weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores tokens from a feature matrix with one column per token."""
        weight_lookup = IntMap(4 * len(self.features), missing=0.0)
        weight_lookup.put(self.features, self.weights)
        return lambda features: self.bias + sum(map(weight_lookup.get, features))


def compute_marginals(
    scores: np.ndarray, is_first: np.ndarray, coupling: float
) -> tuple[np.ndarray, ...]:
    """Return P(token is positive) and P(it and its predecessor both are), by forward-backward."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(is_first, 1.0, np.exp(coupling))
    forward = _forward_odds(odds, transitions)
    backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    unary = forward * backward / odds
    prev_forward = np.where(is_first, 0.0, np.roll(forward, 1))
    pairwise = prev_forward * transitions * backward
    return unary / (1 + unary), pairwise / (1 + prev_forward + backward + pairwise)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    sample_weight: np.ndarray,
    l2_penalty: float = 0.2,
    steps: int = 60,
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional log-likelihood with ``steps`` iterations of Rprop.

    ``sample_weight`` holds the weight of each token's sequence. Only features seen on positive
    tokens get a weight. The fixed iteration count also acts as early stopping.
    """
    vocab = np.setdiff1d(features[:, tags], [NO_FEATURE])
    in_vocab = np.isin(features, vocab)
    token_idx = np.nonzero(in_vocab)[1]
    feature_idx = np.searchsorted(vocab, features[in_vocab])
    positive_pairs = tags & np.roll(tags, 1) & ~is_first
    params, step_sizes, signs = np.zeros((3, len(vocab) + 2)) + [[0.0], [0.5], [0.0]]
    params[-2] = np.log((sample_weight @ tags + 0.5) / (sample_weight.sum() + 100))
    for _ in range(steps):
        scores = params[-2] + np.bincount(token_idx, params[feature_idx], len(tags))
        unary, pairwise = compute_marginals(scores, is_first, params[-1])
        residuals = sample_weight * (tags - unary)
        gradient = np.append(
            np.bincount(feature_idx, residuals[token_idx], len(vocab))
            - l2_penalty * params[:-2],
            [
                residuals.sum(),
                sample_weight @ (positive_pairs - pairwise) - l2_penalty * params[-1],
            ],
        )
        sign_agreement = (np.sign(gradient) * signs).astype(int)
        step_sizes = np.minimum(
            step_sizes * np.choose(sign_agreement + 1, [0.5, 1.0, 1.2]), 1.0
        )
        signs = np.where(sign_agreement < 0, 0.0, np.sign(gradient))
        params = params + signs * step_sizes
    return LinearChainCRF(vocab, params[:-2], float(params[-2]), float(params[-1]))


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each token is positive, given the tokens up to and including it.

    Each token maps the previous odds x to (ax + b) / (cx + 1). These maps are closed under
    composition, so a prefix scan replaces a loop over the tokens.
    """

    def compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        (a, b, c), (p, q, r) = earlier, later
        return np.array([p * a + q * c, p * b + q, r * a + c]) / (r * b + 1)

    return prefix_scan(
        np.array([odds * transitions, odds, np.ones(len(odds))]), compose
    )[1]
