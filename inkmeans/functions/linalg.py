"""Small NumPy kernels used inside Spark tasks: nearest centres and cluster sums.

They work on one Arrow batch at a time; Spark partitions the rows and reduces
the per-partition sums, so nothing here ever sees the whole table.
"""

from __future__ import annotations

import numpy as np


def sq_norms(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def one_hot(assign: np.ndarray, n_groups: int) -> np.ndarray:
    """(n_groups, rows) indicator matrix; ``one_hot(a, k) @ x`` sums rows per group."""
    return (assign[None, :] == np.arange(n_groups)[:, None]).astype(np.float64)


def nearest(x: np.ndarray, centres: np.ndarray, x_norms: np.ndarray | None = None) -> np.ndarray:
    """Index of the nearest centre of every row under squared Euclidean distance.

    Uses ||x||^2 - 2 x.c + ||c||^2 so one matrix product covers all centres.
    Identical centres are scored once and share the score, so an exact tie
    between equal centres always goes to the lower index, as does any exact
    tie ``argmin`` sees.
    """
    if x_norms is None:
        x_norms = sq_norms(x)
    uniq, inverse = np.unique(centres, axis=0, return_inverse=True)
    inverse = np.asarray(inverse).reshape(-1)
    d_uniq = x_norms[:, None] - 2.0 * (x @ uniq.T) + sq_norms(uniq)[None, :]
    return np.argmin(d_uniq[:, inverse], axis=1)


class CentreTable:
    """The centres of several fits side by side, so that one matrix product finds the nearest of each fit.

    Ties are settled as by ``nearest``.
    """

    def __init__(self, fits: list[np.ndarray]):
        self.centres, place = np.unique(np.vstack(fits), axis=0, return_inverse=True)
        self.norms = sq_norms(self.centres)
        self.columns = np.split(np.asarray(place).reshape(-1), np.cumsum([len(c) for c in fits])[:-1])

    def nearest(self, x: np.ndarray, x_norms: np.ndarray) -> list[np.ndarray]:
        """For each fit, the index of every row's nearest centre."""
        scores = x_norms[:, None] - 2.0 * (x @ self.centres.T) + self.norms[None, :]
        return [np.argmin(scores[:, columns], axis=1) for columns in self.columns]


def exact_sq_dist(x: np.ndarray, centres: np.ndarray, assign: np.ndarray) -> np.ndarray:
    """Squared distance of every row to its assigned centre, by direct difference."""
    diff = x - centres[assign]
    return np.einsum("ij,ij->i", diff, diff)


def mean_sq_dist_to_groups(
    x: np.ndarray, x_norms: np.ndarray, counts: np.ndarray, sums: np.ndarray, norm_sums: np.ndarray
) -> np.ndarray:
    """Mean squared distance from every row to the members of every group.

    With a group's size N, vector sum Y and sum of squared norms P, the mean
    squared distance from x to its members is ||x||^2 + P/N - 2 x.Y/N. Empty
    groups give +inf. Cost O(rows * groups * dim), no pairwise work.
    """
    safe = np.where(counts > 0, counts, 1.0)
    out = x_norms[:, None] + (norm_sums / safe)[None, :] - 2.0 * (x @ sums.T) / safe[None, :]
    out = np.maximum(out, 0.0)
    out[:, counts <= 0] = np.inf
    return out


def silhouette_rows(
    x: np.ndarray, x_norms: np.ndarray, own: np.ndarray, counts: np.ndarray, sums: np.ndarray,
    norm_sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per-row a, b and silhouette for rows assigned to groups ``own``.

    a is the mean squared distance to the other members of the own group (0 for
    a single-member group), b the smallest mean squared distance to another
    non-empty group. s = (b - a) / max(a, b), 0 for a single-member group or
    when a == b. b and s are NaN (null) when no other group has members.
    """
    return silhouette_from_means(mean_sq_dist_to_others(x, x_norms, own, counts, sums, norm_sums), own, counts)


def mean_sq_dist_to_others(
    x: np.ndarray, x_norms: np.ndarray, own: np.ndarray, counts: np.ndarray, sums: np.ndarray,
    norm_sums: np.ndarray,
) -> np.ndarray:
    """Like ``mean_sq_dist_to_groups``, but a row doesn't count as a member of its own group."""
    means = mean_sq_dist_to_groups(x, x_norms, counts, sums, norm_sums)
    rows = np.arange(len(x))
    n_own = counts[own]
    with np.errstate(invalid="ignore"):
        means[rows, own] = np.where(n_own > 1, means[rows, own] * n_own / np.maximum(n_own - 1, 1), 0.0)
    return means


def silhouette_from_means(means: np.ndarray, own: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """a, b and silhouette of rows from their mean distance to the other members of every group (+inf: empty group)."""
    rows = np.arange(len(means))
    n_own = counts[own]
    a = means[rows, own]
    others = means.copy()
    others[rows, own] = np.inf
    b = others.min(axis=1) if others.shape[1] else np.full(len(means), np.inf)
    has_b = np.isfinite(b)
    top = np.maximum(a, b)
    with np.errstate(invalid="ignore", divide="ignore"):
        s = np.where(a == b, 0.0, (b - a) / np.where(top > 0, top, 1.0))
    s = np.where(n_own > 1, s, 0.0)
    s = np.where(has_b, s, np.nan)
    b = np.where(has_b, b, np.nan)
    return a, b, s
