"""A conditional random field (CRF) over a page's DOM tree.

A node is in state 1 if it is or contains article text, and in state 0 otherwise. Each parent-child
edge has one log potential per pair of states, linear in the child's features. An upward and a
downward pass of sum-product message passing give exact marginals in linear time. Predictions thus
depend on context: a short line can be classified as content because of its neighbours, and a long
one as boilerplate because it is inside a comment thread.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tallywatch.llm.extraction.dom import Node
from tallywatch.llm.extraction.features import extract_node_features

L2_PENALTY = 0.2
MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 10


class Forest:
    """A batch of trees, flattened to vectorize inference over all nodes at the same depth."""

    def __init__(self, trees: Sequence[Sequence[Node]]):
        vocab = {}
        feature_set_ids = []
        parents = []
        depths = []
        for nodes in trees:
            root = len(parents)
            feature_set_ids += [
                vocab.setdefault(features, len(vocab))
                for features in extract_node_features(nodes)
            ]
            parents.append(-1)
            depths.append(0)
            for node in nodes[1:]:
                parents.append(root + node.parent)
                depths.append(depths[root + node.parent] + 1)
        self.looks = list(vocab)
        self.look_numbers = np.array(feature_set_ids, int)
        self.parents = np.array(parents, int)
        depths = np.array(depths, int)
        self.levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths))[:-1])

    def infer(self, potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Compute pairwise marginals from log ``potentials[node, parent_state, node_state]``.

        Also return the log partition function. Roots have a virtual parent fixed in state 0.
        """
        child_messages = np.zeros((len(self.parents) + 1, 2))
        conditionals = np.empty_like(potentials)
        for level in reversed(self.levels):
            scores = potentials[level] + child_messages[level, None, :]
            messages = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
            conditionals[level] = np.exp(scores - messages[:, :, None])
            np.add.at(child_messages, self.parents[level], messages)

        marginals = np.zeros_like(child_messages)
        marginals[-1, 0] = 1
        pair_marginals = np.empty_like(potentials)
        for level in self.levels:
            pair_marginals[level] = (
                marginals[self.parents[level], :, None] * conditionals[level]
            )
            marginals[level] = pair_marginals[level].sum(axis=1)
        return pair_marginals, child_messages[-1, 0]


@dataclass(frozen=True)
class ContentModel:
    """CRF with ``weights[row, parent_state, node_state]``; ``rows`` maps feature names to rows."""

    rows: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, forest: Forest, labels: Sequence[bool]) -> "ContentModel":
        """Fit weights by maximizing the L2-regularized log-likelihood of the node labels."""
        features = [feature_set.features() for feature_set in forest.looks]
        rows = {name: row for row, name in enumerate(sorted(set().union(*features)))}
        feature_matrix = np.zeros((len(features), len(rows)))
        for i, names in enumerate(features):
            feature_matrix[i, [rows[name] for name in names]] = 1
        states = np.array([*labels, False], int)
        observed = np.zeros((len(labels), 2, 2))
        observed[np.arange(len(labels)), states[forest.parents], states[:-1]] = 1

        def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            potentials = (feature_matrix @ weights)[forest.look_numbers].reshape(
                -1, 2, 2
            )
            expected, log_partition = forest.infer(potentials)
            residuals = np.zeros((len(features), 4))
            np.add.at(
                residuals, forest.look_numbers, (expected - observed).reshape(-1, 4)
            )
            loss = log_partition - np.vdot(potentials, observed)
            return (
                loss + L2_PENALTY * np.vdot(weights, weights) / 2,
                feature_matrix.T @ residuals + L2_PENALTY * weights,
            )

        return cls(
            rows,
            _minimize_lbfgs(loss_and_grad, np.zeros((len(rows), 4))).reshape(-1, 2, 2),
        )

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's content probability, ignoring features unseen in training."""
        potentials = np.zeros((len(forest.looks), 2, 2))
        for i, feature_set in enumerate(forest.looks):
            known_rows = [
                self.rows[name] for name in feature_set.features() if name in self.rows
            ]
            potentials[i] = self.weights[known_rows].sum(axis=0)
        pair_marginals, _ = forest.infer(potentials[forest.look_numbers])
        return pair_marginals[:, :, 1].sum(axis=1)


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Return the minimizer of a strictly convex function, using L-BFGS from ``point``."""
    (loss, grad), history = loss_and_grad(point), []
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(grad) < 1e-2:
            break
        step = -_apply_inverse_hessian(grad, history)
        while (trial := loss_and_grad(point + step))[0] > loss + 1e-4 * np.vdot(
            grad, step
        ):
            step /= 2
        history = [*history, (step, trial[1] - grad)][-LBFGS_HISTORY_SIZE:]
        point, (loss, grad) = point + step, trial
    return point


def _apply_inverse_hessian(grad: np.ndarray, history: list[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / np.linalg.norm(grad)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, grad) / np.vdot(step, grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + step * (
            alpha - np.vdot(grad_diff, grad) / np.vdot(step, grad_diff)
        )
    return grad
