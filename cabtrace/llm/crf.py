"""A linear-chain conditional random field with two labels, 0 and 1."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

_CHAIN_LENGTH = 32


class LinearChainCRF(NamedTuple):
    """A CRF scoring `features @ weights` per label 1 and `transitions[a, b]` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Decode the most likely labels of each sequence delimited by `bounds`. Ties favour 0."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        labels = [False] * len(features)
        for start, end in pairwise(bounds.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (best_0 + t00, best_1 + t10)
                to_1 = (best_0 + t01, best_1 + t11)
                backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + emission
            labels[end - 1] = best_1 > best_0
            for i in range(end - 2, start - 1, -1):
                labels[i] = backpointers[i - start][labels[i + 1]]
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(label = 1) per item and expected transition counts for equal-length chains."""
        scores = (features @ self.weights)[..., None] * [0, 1]
        # Transition weights are never extreme, so per-step rescaling avoids overflow and underflow.
        emit = np.exp(scores - scores.max(-1, keepdims=True))
        trans = np.exp(self.transitions)
        forward = emit.copy()
        backward = np.ones_like(emit)
        for i in range(1, emit.shape[1]):
            forward[:, i] = _normalise(forward[:, i - 1] @ trans * emit[:, i], -1)
            backward[:, -i - 1] = _normalise(
                emit[:, -i] * backward[:, -i] @ trans.T, -1
            )
        pairs = forward[:, :-1, :, None] * trans * (emit * backward)[:, 1:, None, :]
        return _normalise(forward * backward, -1)[..., 1], _normalise(
            pairs, (2, 3)
        ).sum((0, 1))


def _normalise(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis, keepdims=True)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float = 0.05,
    n_iterations: int = 100,
) -> LinearChainCRF:
    """Fit a CRF to one long sequence by maximising conditional likelihood with an L2 `penalty`.

    The sequence is split into short chains that are processed as one batch. As in Rprop, each
    weight has its own step size, which grows while its gradient keeps the same sign. All weights
    stay 0 unless both labels are present.
    """
    n_features = features.shape[1]
    params = np.zeros(n_features + 4)
    model = LinearChainCRF(params[:n_features], params[n_features:].reshape(2, 2))
    if labels.all() or not labels.any():
        return model
    chains = np.resize(
        np.arange(len(labels)), (-(-len(labels) // _CHAIN_LENGTH), _CHAIN_LENGTH)
    )
    features = features[chains]
    labels = labels[chains].astype(int)
    observed_trans = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )

    step_sizes = np.full_like(params, 0.1)
    prev_signs = np.zeros_like(params)
    for _ in range(n_iterations):
        probs, expected_trans = model.marginals(features)
        feature_grad = np.tensordot(labels - probs, features, 2)
        grad = (
            np.append(feature_grad, observed_trans - expected_trans.ravel())
            - penalty * params
        )
        signs = np.sign(grad)
        step_sizes = np.minimum(
            step_sizes * np.where(signs == -prev_signs, 0.5, 1.2), 1.0
        )
        params += step_sizes * signs
        prev_signs = signs
    return model
