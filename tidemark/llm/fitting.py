"""Numerical routines for fitting this package's small models to sampled data."""

from collections import deque
from collections.abc import Callable

import numpy as np

from tidemark.llm.arrays import sigmoid

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, x0: np.ndarray, max_iter: int = 80) -> np.ndarray:
    """Minimize a smooth function with L-BFGS. ``objective`` returns the loss and its gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        for _ in range(30):
            # A large trial step may overflow. The line search halves it like any rejected step.
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(x + step)
            if -np.inf < new_loss <= loss + 1e-4 * (step @ gradient):
                break
            step = step / 2
        if not loss - new_loss > 1e-7 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression whose weights have a unit normal prior with mean ``prior``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + deviation @ deviation / 2
        )
        return loss, features.T @ (sigmoid(logits) - labels) + deviation

    return minimize(objective, prior)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm; zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def fit_spherical_kmeans(
    points: np.ndarray, num_clusters: int, num_iter: int = 10
) -> np.ndarray:
    """Cluster unit vectors by cosine similarity; return at most ``num_clusters`` unit centroids."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:num_clusters]]
    batches = np.array_split(points, len(points) // 4096 + 1)
    for _ in range(num_iter):
        assignments = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        order = np.argsort(assignments, kind="stable")
        _, cluster_starts = np.unique(assignments[order], return_index=True)
        centroids = normalize_rows(np.add.reduceat(points[order], cluster_starts))
    return centroids


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
