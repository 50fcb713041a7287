"""A linear-chain conditional random field (Lafferty et al., 2001) over the labels bad (0) and good (1).

Chains are concatenated and processed as one batch. The forward and backward recursions are prefix products of
2 x 2 matrices, computed by recursive doubling, so the number of numpy passes is logarithmic in the maximum
chain length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from muletrace.llm.arrays import lengths_to_offsets, concat_ranges
from muletrace.llm.quality.features import (
    NUM_SHAPE_FEATURES,
    WORD_BUCKETS,
    LineFeatures,
)

# Before training, a line has a prior probability of about 0.9 of being good.
_PRIOR_LOG_ODDS = 2.0
# Weight vector layout: bias, label transitions, shape features (line and neighbours), hashed word features.
_WEIGHT_COUNTS = (1, 4, NUM_SHAPE_FEATURES, WORD_BUCKETS)
_LBFGS_HISTORY_SIZE = 10


class ChainIndex:
    """Position and neighbour indices of each line in concatenated chains of the given lengths."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.behind = concat_ranges(0, lengths)
        self.ahead = np.repeat(lengths, lengths) - 1 - self.behind
        indices = np.arange(len(self.behind))
        self.previous, self.following = indices - (self.behind > 0), indices + (
            self.ahead > 0
        )

    def forward_backward(
        self, log_odds: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return pairwise marginals ``[previous label, current label, line]`` and the log partition function."""
        log_scale = np.logaddexp(0, log_odds)
        potentials = np.exp(
            transitions[:, :, None] * (self.behind > 0)
            + np.stack([-log_scale, log_odds - log_scale])
        )
        forward = _running_products(potentials, self.behind).sum(axis=0)
        backward = _running_products(
            potentials.transpose(1, 0, 2)[:, :, ::-1], self.ahead[::-1]
        ).sum(axis=0)[:, ::-1]
        forward_joint = (
            np.where(self.behind > 0, forward[:, self.previous], 0.5)[:, None]
            * potentials
        )
        joint = forward_joint * np.where(
            self.ahead > 0, backward[:, self.following], 0.5
        )
        return joint / joint.sum(axis=(0, 1)), float(
            np.log(forward_joint.sum(axis=(0, 1))).sum() + log_scale.sum()
        )


@dataclass(frozen=True)
class LineCrf:
    """A CRF over line labels, with its weights stored as a single vector."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        lines: LineFeatures,
        chains: ChainIndex,
        labels: np.ndarray,
        penalty: float,
        max_steps: int,
    ) -> LineCrf:
        """Maximise the log-likelihood of the line ``labels``, with L2 regularization of strength ``penalty``."""

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(weights).loss(lines, chains, labels)
            return (
                loss + penalty / 2 * _dot(weights, weights),
                gradient + penalty * weights,
            )

        return cls(_minimize(objective, np.zeros(sum(_WEIGHT_COUNTS)), max_steps))

    def marginals(self, lines: LineFeatures, chains: ChainIndex) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole chain."""
        return np.minimum(
            chains.forward_backward(*self.potentials(lines))[0][:, 1].sum(axis=0), 1
        )

    def potentials(self, lines: LineFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary log-odds (from each line and its two neighbours) and the transition weights."""
        bias, transitions, shape_weights, word_weights = np.split(
            self.weights, np.cumsum(_WEIGHT_COUNTS)[:-1]
        )
        word_sums = np.add.reduceat(
            word_weights[lines.word_buckets],
            lengths_to_offsets(lines.words_per_line)[:-1],
        )
        log_odds = (
            _PRIOR_LOG_ODDS
            + bias
            + (lines.shapes * shape_weights).sum(axis=1)
            + word_sums / lines.words_per_line
        )
        return log_odds, transitions.reshape(2, 2)

    def loss(
        self, lines: LineFeatures, chains: ChainIndex, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the line ``labels`` and its gradient."""
        log_odds, transitions = self.potentials(lines)
        joint, log_partition = chains.forward_backward(log_odds, transitions)
        has_previous = chains.behind > 0
        transition_counts = np.bincount(
            (2 * labels[chains.previous] + labels)[has_previous], minlength=4
        )
        residuals = joint[:, 1].sum(axis=0) - labels
        word_residuals = np.repeat(
            residuals / lines.words_per_line, lines.words_per_line
        )
        gradient = [
            [residuals.sum()],
            (joint * has_previous).sum(axis=2).ravel() - transition_counts,
            np.einsum("l,ls->s", residuals, lines.shapes),
            np.bincount(lines.word_buckets, word_residuals, WORD_BUCKETS),
        ]
        return log_partition - _dot(log_odds, labels) - _dot(
            transitions.ravel(), transition_counts
        ), np.concatenate(gradient)


def _running_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute inclusive prefix products of the matrices in each chain, normalized to avoid underflow."""
    products = matrices / matrices.sum(axis=(0, 1))
    stride = 1
    active = np.flatnonzero(positions >= stride)
    while len(active):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = product / product.sum(axis=(0, 1))
        stride *= 2
        active = active[positions[active] >= stride]
    return products


def _minimize(
    objective: Callable, x: np.ndarray, max_steps: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the relative loss decrease is within ``tolerance``."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * _dot(gradient, step):
            step /= 2
        loss_decrease = loss - trial[0]
        gradient_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if loss_decrease <= tolerance * abs(loss):
            break
        history.append((step, gradient_delta))
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product that, unlike a multithreaded one, is bitwise reproducible on any number of cores."""
    return float((a * b).sum())
