"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hourbook.llm.arrays import run_slices
from hourbook.llm.optimize import dot, minimize


class ChainCrf(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    The score of a label sequence is the dot product of ``weights`` and the features, summed over
    items labeled 1, plus ``transitions[a][b]`` for each transition from label a to label b.
    """

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most likely labels for contiguous sequences identified by ``sequence_ids``."""
        emissions = np.einsum("ij,j", features, np.array(self.weights)).tolist()
        labels = np.empty(len(emissions), bool)
        for sequence_slice in run_slices(sequence_ids):
            labels[sequence_slice] = self._viterbi(emissions[sequence_slice])
        return labels

    def _viterbi(self, emissions: Sequence[float]) -> list[bool]:
        """Decode one sequence with the Viterbi algorithm, breaking ties in favor of label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0 = 0.0
        best_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            scores_0 = best_0 + trans_00, best_1 + trans_10
            scores_1 = best_0 + trans_01, best_1 + trans_11
            backpointers.append(
                (scores_0[1] >= scores_0[0], scores_1[1] >= scores_1[0])
            )
            best_0 = max(scores_0)
            best_1 = max(scores_1) + emission
        path = [best_1 >= best_0]
        for prev_0, prev_1 in reversed(backpointers):
            path.append(prev_1 if path[-1] else prev_0)
        return path[::-1]


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, positions: np.ndarray, prior: ChainCrf
) -> ChainCrf:
    """Fit a CRF by MAP estimation with a Gaussian prior centered on ``prior``.

    ``positions`` holds each item's zero-based index within its sequence.
    """
    prior_mean = np.concatenate([prior.weights, np.ravel(prior.transitions)])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = chain_loss(params, features, labels, positions)
        delta = params - prior_mean
        return nll + dot(delta, delta) / 2, gradient + delta

    *weights, trans_00, trans_01, trans_10, trans_11 = (
        minimize(loss, prior_mean).round(4).tolist()
    )
    return ChainCrf(tuple(weights), ((trans_00, trans_01), (trans_10, trans_11)))


def chain_loss(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, positions: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient with the forward-backward algorithm.

    ``params`` holds the feature weights followed by the four transition scores. Each step is
    vectorized across all sequences.
    """
    transitions = params[-4:].reshape(2, 2)
    emissions = np.column_stack(
        [np.zeros(len(labels)), np.einsum("ij,j", features, params[:-4])]
    )
    indices_by_pos = [
        np.flatnonzero(positions == pos)
        for pos in range(1, positions.max(initial=0) + 1)
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in indices_by_pos:
        path_scores = forward[idx - 1, :, None] + transitions
        forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for idx in reversed(indices_by_pos):
        path_scores = transitions + (emissions[idx] + backward[idx])[:, None, :]
        backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])

    logits = forward + backward
    log_z = np.logaddexp(logits[:, 0], logits[:, 1])
    next_idx = np.flatnonzero(positions)
    suffix_scores = emissions[next_idx] + backward[next_idx] - log_z[next_idx, None]
    expected = np.exp(
        forward[next_idx - 1, :, None] + transitions + suffix_scores[:, None, :]
    ).sum(axis=0)
    observed = np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4)
    nll = (
        log_z[positions == 0].sum()
        - dot(emissions[:, 1], labels)
        - dot(observed, params[-4:])
    )
    residuals = np.exp(logits[:, 1] - log_z) - labels
    return nll, np.concatenate(
        [np.einsum("i,ij", residuals, features), expected.ravel() - observed]
    )
