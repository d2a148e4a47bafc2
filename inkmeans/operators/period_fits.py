"""K-means fits that each see the rows of some periods only, all advanced in the same passes.

A fit that grows with the data needs refitting over ever more periods. Here the
fits of all periods share each reading of the rows, so a long history costs as
many passes as its slowest fit needs rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.functions.arrays import from_matrix, in_slices, to_matrix
from inkmeans.functions.linalg import exact_sq_dist, nearest, one_hot, silhouette_rows, sq_norms
from inkmeans.operators.kmeans import _PARTIAL_SCHEMA, Fit, _collect_stats

Periods = dict  # name of a fit -> (first, last) period whose rows it sees


def _parts(batches, names: list, periods: Periods, period_col: str, features: str, dim: int):
    """(number of the fit, its rows, their squared norms) for every batch and fit with rows in it."""
    for batch in in_slices(batches):
        when = batch.column(period_col).to_numpy()
        x = to_matrix(batch.column(features), dim)
        norms = sq_norms(x)
        parts: dict = {}
        for i, name in enumerate(names):
            first, last = span = periods[name]
            if span not in parts:
                seen = (when >= first) & (when <= last)
                parts[span] = x[seen], norms[seen]
            if len(parts[span][0]):
                yield i, *parts[span]


def stats_within(periods: Periods, period_col: str):
    """Like ``cluster_stats``, for ``lloyd``: each fit is measured on the rows of its own periods."""

    def measure(points: DataFrame, centres: dict, dim: int, features: str = "features", previous: dict | None = None) -> dict:
        names, previous = sorted(centres), previous or {}
        sizes = {i: len(centres[name]) for i, name in enumerate(names)}

        def run(batches):
            totals: dict = {}
            for i, x, norms in _parts(batches, names, periods, period_col, features, dim):
                c, before = centres[names[i]], previous.get(names[i])
                own = nearest(x, c, norms)
                scalars, sums = totals.setdefault(i, (np.zeros((4, len(c))), np.zeros((len(c), dim))))
                weights = np.ones(len(x)), exact_sq_dist(x, c, own), norms
                scalars[:3] += [np.bincount(own, weights=w, minlength=len(c)) for w in weights]
                scalars[3, 0] += len(x) if before is None else (nearest(x, before, norms) != own).sum()
                sums += one_hot(own, len(c)) @ x
            for i, (scalars, sums) in totals.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), i, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)),
                     *map(pa.array, scalars), from_matrix(sums)],
                    ["k", "cluster", "n", "cost", "norm_sum", "changed", "sums"])

        found = _collect_stats(points.select(period_col, features).mapInArrow(run, _PARTIAL_SCHEMA), sizes, dim)
        return {name: found[i] for i, name in enumerate(names)}

    return measure


def silhouettes_within(points: DataFrame, fits: dict, periods: Periods, period_col: str, dim: int,
                       features: str = "features") -> dict:
    """Mean silhouette of each fit over the rows of its periods, None where they fill fewer than two clusters.

    The stats of a fit have to be those of the same rows.
    """
    out = dict.fromkeys(fits)
    names = sorted(name for name, fit in fits.items() if fit.stats.n_clusters >= 2)
    if not names:
        return out

    def run(batches):
        for i, x, norms in _parts(batches, names, periods, period_col, features, dim):
            fit = fits[names[i]]
            s = fit.stats
            scores = silhouette_rows(x, norms, nearest(x, fit.centres, norms), s.counts, s.sums, s.norm_sums)[2]
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([len(x)]), pa.array([float(scores.sum())])],
                                             ["i", "n", "total"])

    totals = points.select(period_col, features).mapInArrow(run, "i long, n long, total double")
    for row in totals.groupBy("i").agg((F.sum("total") / F.sum("n")).alias("mean")).collect():
        out[names[row.i]] = row["mean"]
    return out


def score_within(points: DataFrame, centres: dict, periods: Periods, period_col: str, dim: int) -> dict:
    """Mean silhouette of given centres, each over the rows of its periods alone."""
    if not centres:
        return {}
    stats = stats_within(periods, period_col)(points, centres, dim)
    fits = {name: Fit(len(c), c, 0, stats[name]) for name, c in centres.items()}
    return silhouettes_within(points, fits, periods, period_col, dim)
