"""A tree-structured conditional random field (CRF) with binary node labels.

Each node is linked to its parent by a 2 x 2 potential, the exponential of the sum of its feature
weights. Roots have a virtual parent with label 1. Sum-product message passing computes exact
marginals and is vectorised over all nodes at the same depth across a batch of trees.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from sponsorlens.llm.arrays import find_runs


class Forest:
    """A batch of trees in flat arrays. `parents` is -1 for roots, and parents must precede their children."""

    def __init__(self, parents: np.ndarray, features: np.ndarray):
        self.parents, self.features = parents, features
        depths = [0] * len(parents)
        for node, parent in enumerate(parents.tolist()):
            depths[node] = depths[parent] + 1 if parent >= 0 else 0
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, find_runs(np.sort(depths))[0][1:])

    def log_potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return the log potentials, indexed by node, parent label and node label."""
        return sum(weights[column] for column in self.features.T)

    def pair_marginals(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each node's (parent label, node label) marginals and the log partition function."""
        # The extra row, at index -1, represents the roots' virtual parent.
        child_messages = np.zeros((len(self.parents) + 1, 2))
        conditionals = np.empty_like(log_potentials)
        for level in reversed(self.levels):
            log_joint = log_potentials[level] + child_messages[level, None]
            upward = np.logaddexp(log_joint[..., 0], log_joint[..., 1])
            conditionals[level] = np.exp(log_joint - upward[..., None])
            for label in (0, 1):
                np.add.at(
                    child_messages[:, label], self.parents[level], upward[:, label]
                )

        beliefs = np.tile([0.0, 1.0], (len(self.parents) + 1, 1))
        pairwise = np.empty_like(log_potentials)
        for level in self.levels:
            pairwise[level] = downward = (
                beliefs[self.parents[level], :, None] * conditionals[level]
            )
            beliefs[level] = downward[:, 0] + downward[:, 1]
        return pairwise, child_messages[-1, 1]

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each node."""
        return self.pair_marginals(self.log_potentials(weights))[0][:, :, 1].sum(axis=1)


def fit(
    forest: Forest,
    labels: np.ndarray,
    feature_count: int,
    l2_penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Fit the CRF weights by maximum likelihood with L2 regularisation."""
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), np.append(labels, 1)[forest.parents], labels] = 1
    # There are far fewer distinct feature combinations than nodes, so sum the weights once per combination.
    combinations, combination_ids = np.unique(
        forest.features, axis=0, return_inverse=True
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_potentials = weights.reshape(-1, 2, 2)[combinations].sum(axis=1)[
            combination_ids
        ]
        expected, log_partition = forest.pair_marginals(log_potentials)
        combination_grads = [
            np.bincount(combination_ids, column)
            for column in (expected - observed).reshape(-1, 4).T
        ]
        feature_grads = [
            np.bincount(
                combinations.ravel(),
                np.repeat(column, combinations.shape[1]),
                feature_count,
            )
            for column in combination_grads
        ]
        loss = (
            log_partition
            - (log_potentials * observed).sum()
            + l2_penalty * weights @ weights / 2
        )
        return loss, np.column_stack(feature_grads).ravel() + l2_penalty * weights

    return _minimise_lbfgs(
        compute_loss_and_gradient, np.zeros(4 * feature_count), max_iter
    ).reshape(-1, 2, 2)


def _minimise_lbfgs(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while (trial := objective(x - step))[0] > loss - 1e-4 * step @ gradient:
            step /= 2
        history.append((-step, trial[1] - gradient))
        x, (loss, gradient) = x - step, trial
    return x
