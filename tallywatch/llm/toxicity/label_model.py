"""A generative model of voter (labelling function) outputs, given a text's latent label.

Each voter depends on the label and on at most one other voter. The dependencies form the tree that
explains most of the voters' correlation (Friedman, Geiger and Goldszmidt, "Bayesian Network
Classifiers", 1997), so correlated voters are not double-counted. The tree and probabilities are
fitted jointly by expectation maximization, using the count of each vote combination. Known labels
help, but are not required.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-6

# Weight of each voter's prior rates, as a pseudo-count of texts.
PRIOR_WEIGHT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters. Label 1 is toxic, and a voter's value is 1 if it fires.

    ``rates[voter, label]`` is a voter's firing rate. ``parents[voter]`` is the voter it depends on,
    or itself if none, and ``given[voter, label, parent's value]`` is its conditional firing rate.
    ``correlations[voter, voter]`` holds the residual correlations after conditioning on the label.
    """

    prior: np.ndarray
    rates: np.ndarray
    parents: np.ndarray
    given: np.ndarray
    correlations: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision for the label on which its firing rate is highest."""
        joint = self.rates * self.prior
        return joint[np.arange(len(joint)), self.rates.argmax(axis=1)] / joint.sum(
            axis=1
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        rates = self.given[np.arange(len(self.parents)), :, votes[:, self.parents]]
        return _posterior(self.prior, rates, votes)


def fit_label_model(
    votes: np.ndarray, n_texts: np.ndarray, labels: np.ndarray, prior_rates: np.ndarray
) -> LabelModel:
    """Fit to rows of votes weighted by ``n_texts``, with ``labels`` of 0, 1 or NaN (unlabelled).

    ``prior_rates[voter, label]`` are the initial firing rates, which also break label symmetry.
    """
    is_labelled = ~np.isnan(labels)
    probs = np.where(
        is_labelled, labels, _posterior(np.array([0.8, 0.2]), prior_rates, votes)
    )
    for _ in range(MAX_ITERATIONS):
        model = _maximize_likelihood(
            votes, n_texts[:, None] * np.c_[1 - probs, probs], prior_rates
        )
        prev_probs = probs
        probs = np.where(is_labelled, labels, model.posterior(votes))
        if np.abs(probs - prev_probs).max(initial=0) < TOLERANCE:
            break
    return model


def _posterior(prior: np.ndarray, rates: np.ndarray, votes: np.ndarray) -> np.ndarray:
    log_joint = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
        axis=1
    ) + np.log(prior)
    return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))


def _maximize_likelihood(
    votes: np.ndarray, counts: np.ndarray, prior_rates: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the model from the expected ``counts[row, label]``."""
    n_rows, n_voters = votes.shape
    voters = np.arange(n_voters)
    totals = counts.sum(axis=0)
    rates = (votes.T @ counts + PRIOR_WEIGHT * prior_rates) / (totals + PRIOR_WEIGHT)

    one_hot = np.stack([1 - votes, votes], axis=2).reshape(n_rows, 2 * n_voters)
    # Joint counts, indexed by label, first voter, its value, second voter and its value.
    joint = np.stack([(one_hot.T * weights) @ one_hot for weights in counts.T])
    joint = joint.reshape(2, n_voters, 2, n_voters, 2)
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True)
    independent /= np.maximum(totals, 1e-9).reshape(2, 1, 1, 1, 1)

    mutual_info = (joint * np.log((joint + 1e-9) / (independent + 1e-9))).sum(
        axis=(0, 2, 4)
    )
    parents = _max_spanning_forest(mutual_info - np.log(totals.sum() + 2))
    parent_joint = joint[:, parents, :, voters, :]
    conditional_rates = (parent_joint[..., 1] + rates[:, :, None]) / (
        parent_joint.sum(axis=3) + 1
    )
    conditional_rates[parents == voters] = rates[parents == voters, :, None]

    covariances = (joint - independent)[:, :, 1, :, 1].sum(axis=0)
    stds = np.sqrt(np.maximum(covariances.diagonal(), 1e-9))
    prior = (totals + 1) / (totals.sum() + 2)
    conditional_rates = conditional_rates.clip(1e-12, 1 - 1e-12)
    return LabelModel(
        prior, rates, parents, conditional_rates, covariances / np.outer(stds, stds)
    )


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum-weight spanning forest, using Prim's algorithm."""
    parents = np.arange(len(weights))
    best_weights = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
