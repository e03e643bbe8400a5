"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyway.llm.kernels import arrays

OUTSIDE, BEGIN, INSIDE = range(3)

_FORBIDDEN_SCORE = -1e4


class TokenSequences(NamedTuple):
    """Concatenated sequences. Each feature holds one weight index per token; ``fences`` marks separator tokens.

    Separators are always tagged outside, and the first and last tokens must be separators.
    """

    features: list[np.ndarray]
    fences: np.ndarray


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights for begin and inside, relative to outside, and tag transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, tokens: TokenSequences) -> np.ndarray:
        """Return the emission score for each token and tag."""
        scores = np.zeros((len(tokens.fences), 3), np.float32)
        scores[:, BEGIN:] = sum(
            self.weights.take(feature, axis=0) for feature in tokens.features
        )
        scores[tokens.fences, BEGIN:] = _FORBIDDEN_SCORE
        return scores

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Find the best tags with Viterbi decoding, vectorised across the spans between tokens known to be outside."""
        tags = np.zeros(len(scores), np.int8)
        steps = _positions_by_step(self._undecided(scores))
        if not steps:
            return tags
        trellis = [self.transitions[OUTSIDE] + scores[steps[0]]]
        for positions in steps[1:]:
            trellis.append(
                (trellis[-1][: len(positions), :, None] + self.transitions).max(axis=1)
                + scores[positions]
            )
        for positions, path_scores in zip(reversed(steps), reversed(trellis)):
            tags[positions] = (
                path_scores + self.transitions.T[tags[positions + 1]]
            ).argmax(axis=1)
        return tags

    def _undecided(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens in any span that could score higher than its all-outside tagging."""
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_incoming = gains.max(axis=0)
        upper_bounds = np.maximum(
            scores[:, BEGIN] + max_incoming[BEGIN],
            scores[:, INSIDE] + max_incoming[INSIDE],
        )
        prefix_sums = np.concatenate(([0], np.cumsum(upper_bounds, dtype=np.float64)))
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_span_gain + gains[BEGIN:, OUTSIDE].max() > 0


def _positions_by_step(mask: np.ndarray) -> list[np.ndarray]:
    """For each step, return the positions at that offset within the runs of true values, longest run first."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    return [starts[:run_count] + step for step, run_count in enumerate(active_counts)]


def marginals(
    scores: np.ndarray, transitions: np.ndarray, is_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
    steps = _positions_by_step(~is_separator)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = emissions.copy()
    for positions in steps:
        unnormalised = (forward[positions - 1] @ exp_transitions) * emissions[positions]
        forward[positions] = unnormalised / unnormalised.sum(axis=1, keepdims=True)
    for positions in reversed(steps):
        unnormalised = (backward[positions + 1] @ exp_transitions.T) * emissions[
            positions
        ]
        backward[positions] = unnormalised / unnormalised.sum(axis=1, keepdims=True)
    joint = (forward[:-1] @ exp_transitions) * backward[1:]
    totals = joint.sum(axis=1, keepdims=True)
    return (
        np.concatenate((forward[:1], joint / totals)),
        (forward[:-1].T @ (backward[1:] / totals)) * exp_transitions,
    )


def fit(
    tokens: TokenSequences,
    tags: np.ndarray,
    n_features: int,
    epochs: int = 40,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad."""
    active_indices, compact_indices = np.unique(
        np.stack(tokens.features), return_inverse=True
    )
    tokens = TokenSequences(list(compact_indices), tokens.fences)
    one_hot = np.eye(3)[tags]
    model = LinearChainCRF(
        np.zeros((len(active_indices), 2), np.float32), np.zeros((3, 3))
    )
    squared_sums = [np.ones_like(param) for param in model]
    for _ in range(epochs):
        tag_probs, expected_transitions = marginals(
            model.scores(tokens), model.transitions, tokens.fences
        )
        residuals = np.ascontiguousarray((one_hot - tag_probs).T[BEGIN:])
        weight_grads = [
            sum(
                np.bincount(feature, residual, len(active_indices))
                for feature in tokens.features
            )
            for residual in residuals
        ]
        for param, grad, squared_sum in zip(
            model,
            (
                np.stack(weight_grads, axis=1),
                one_hot[:-1].T @ one_hot[1:] - expected_transitions,
            ),
            squared_sums,
        ):
            grad = grad - l2_penalty * param
            squared_sum += grad**2
            param += grad / np.sqrt(squared_sum)
    weights = np.zeros((n_features, 2), np.float32)
    weights[active_indices] = model.weights
    return LinearChainCRF(weights, model.transitions)
