"""A linear-chain conditional random field that labels items as content or boilerplate."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

# A sequence's feature matrix and its per-row labels (true for content).
Example = tuple[np.ndarray, np.ndarray]

# Training sequences are split into chunks of this length so they can be batched in one array.
CHAIN_LENGTH = 64


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission ``weights`` for content; ``transitions[a, b]`` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding; ties resolve to boilerplate."""
        scores = (features @ self.weights).tolist()
        if not scores:
            return np.zeros(0, bool)
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transitions.tolist()
        )
        boilerplate_score, content_score = 0.0, scores[0]
        backpointers = []
        for score in scores[1:]:
            to_boilerplate = (
                boilerplate_score + stay_boilerplate,
                content_score + leave_content,
            )
            to_content = (
                boilerplate_score + enter_content,
                content_score + stay_content,
            )
            backpointers.append(
                (to_boilerplate[1] > to_boilerplate[0], to_content[1] > to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + score
        path = [content_score > boilerplate_score]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return np.array(path[::-1])


def fit_chain_crf(
    examples: Iterable[Example], prior: np.ndarray, l2_penalty: float = 1.0
) -> ChainCrf:
    """Fit a CRF by maximising conditional likelihood with an L2 penalty centred on ``prior``.

    With no examples, the model has the ``prior`` weights and zero transition scores.
    """
    chains = [
        (
            seq_features[start : start + CHAIN_LENGTH],
            seq_labels[start : start + CHAIN_LENGTH],
        )
        for seq_features, seq_labels in examples
        for start in range(0, len(seq_labels), CHAIN_LENGTH)
    ]
    features = np.zeros((CHAIN_LENGTH, len(chains), len(prior)))
    labels = np.zeros((CHAIN_LENGTH, len(chains)), int)
    mask = np.zeros((CHAIN_LENGTH, len(chains)), bool)
    for chain_index, (seq_features, seq_labels) in enumerate(chains):
        features[: len(seq_labels), chain_index] = seq_features
        labels[: len(seq_labels), chain_index] = seq_labels
        mask[: len(seq_labels), chain_index] = True
    transition_ids = (2 * labels[:-1] + labels[1:])[mask[1:]]
    observed = np.r_[
        features[labels == 1].sum(axis=0), np.bincount(transition_ids, minlength=4)
    ]
    prior_mean = np.r_[prior, np.zeros(4)]

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = _forward_backward(
            _unpack_parameters(parameters), features, mask
        )
        deviation = parameters - prior_mean
        loss = (
            log_partition
            - observed @ parameters
            + l2_penalty * (deviation @ deviation) / 2
        )
        return loss, expected - observed + l2_penalty * deviation

    return _unpack_parameters(_minimise_lbfgs(compute_loss_and_gradient, prior_mean))


def _unpack_parameters(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _forward_backward(
    model: ChainCrf, features: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition and expected feature and transition counts, summed over chains."""
    scores = np.einsum("tcf,f->tc", features, model.weights)
    emission = np.stack([np.zeros_like(scores), scores], axis=-1)
    # Padded positions carry the last label forward at zero cost.
    padding_transitions = np.array([[0.0, -np.inf], [-np.inf, 0.0]])
    log_potentials = np.where(
        mask[1:, :, None, None],
        model.transitions + emission[1:, :, None],
        padding_transitions,
    )
    forward = emission.copy()
    backward = np.zeros_like(emission)
    for t, log_potential in enumerate(log_potentials):
        forward[t + 1] = np.logaddexp.reduce(
            forward[t][:, :, None] + log_potential, axis=1
        )
    for t in reversed(range(len(log_potentials))):
        backward[t] = np.logaddexp.reduce(
            log_potentials[t] + backward[t + 1][:, None], axis=2
        )
    log_partition = np.logaddexp.reduce(forward[-1], axis=1)
    content_marginals = np.exp(forward[..., 1] + backward[..., 1] - log_partition)
    log_pair_marginals = (
        forward[:-1, :, :, None]
        + log_potentials
        + backward[1:, :, None]
        - log_partition[:, None, None]
    )
    transition_counts = np.exp(log_pair_marginals[mask[1:]]).sum(axis=0)
    return (
        log_partition.sum(),
        np.r_[
            np.einsum("tc,tcf->f", content_marginals, features),
            transition_counts.ravel(),
        ],
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iterations: int = 200,
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn`` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-2:
            break
        direction, alphas = gradient.copy(), []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
        while (trial := loss_fn(parameters - direction))[0] > loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((-direction, trial[1] - gradient))
        parameters, (loss, gradient) = parameters - direction, trial
    return parameters
