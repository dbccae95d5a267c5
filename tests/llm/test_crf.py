from __future__ import annotations

import itertools

import numpy as np

from basketcast.llm.crf import ChainCrf, fit_chain_crf


def path_scores(model: ChainCrf, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: features @ model.weights @ path
        + model.transitions[path[:-1], path[1:]].sum()
        for path in itertools.product((0, 1), repeat=len(features))
    }


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    for length in [*range(2, 9)] * 5:
        model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        features = rng.normal(size=(length, 3))
        scores = path_scores(model, features)
        assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_fit_minimises_regularised_negative_log_likelihood():
    rng = np.random.default_rng(2)
    examples = [(rng.normal(size=(n, 2)), rng.random(n) < 0.5) for n in (2, 3, 5, 6)]
    prior_mean = np.array([0.5, -1, 0, 0, 0, 0])

    def loss(params: np.ndarray) -> float:
        total = ((params - prior_mean) ** 2).sum() / 2
        for features, labels in examples:
            scores = path_scores(
                ChainCrf(params[:2], params[2:].reshape(2, 2)), features
            )
            total += np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels)]
        return total

    model = fit_chain_crf(examples, prior_mean[:2])
    fitted_params = np.r_[model.weights, model.transitions.ravel()]
    assert all(
        loss(fitted_params + step) > loss(fitted_params)
        for step in np.r_[np.eye(6), -np.eye(6)] / 20
    )


def test_empty_training_set_uses_prior_and_labels_ties_as_boilerplate():
    model = fit_chain_crf([], np.array([1.0]))
    assert model.decode(np.array([[1.0], [0.0], [-1.0]])).tolist() == [
        True,
        False,
        False,
    ]
    assert model.decode(np.zeros((0, 1))).tolist() == []
