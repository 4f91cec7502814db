"""Brute-force NumPy reference implementations of the clustering computations."""

from __future__ import annotations

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right, axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_ss(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_kmeans_labels(points: np.ndarray, k: int, starts: int = 25) -> np.ndarray:
    """Run K-Means to convergence from ``starts`` k-means++ initialisations and return the lowest-inertia labels."""
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels, prev_labels = pairwise_distances(points, centroids).argmin(axis=1), None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                pairwise_distances(points, cluster_means(points, labels)).argmin(
                    axis=1
                ),
                labels,
            )
        runs.append(labels)
    return min(runs, key=lambda labels: within_ss(points, labels))


def silhouette(points: np.ndarray, labels: np.ndarray, power: int = 1) -> np.ndarray:
    """Return each point's silhouette score, using pairwise distances raised to ``power``."""
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        if sizes[label] > 1:
            distance_sums = np.bincount(
                labels, np.linalg.norm(points - point, axis=1) ** power
            )
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = (b - a) / max(a, b)
    return scores
