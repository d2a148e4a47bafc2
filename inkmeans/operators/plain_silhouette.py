"""Silhouette under plain Euclidean distance, with bounds for its error.

Mean distances, unlike mean squared ones, don't follow from sums per cluster, so
the exact score needs the distance between all rows. Here a sample of rows is
compared with all rows. The silhouette from root mean squared distances, known
for every row at little cost, lies close to the wanted one: the sample only has to
tell the mean difference between the two, which varies little.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.functions.arrays import from_matrix, to_matrix
from inkmeans.functions.linalg import (
    mean_sq_dist_to_others, nearest, one_hot, silhouette_from_means, sq_norms,
)
from inkmeans.operators.kmeans import Fit

SAMPLE_ROWS = 2048
# The bounds lie this many standard errors from the estimate, and at most this far from each other.
STANDARD_ERRORS = 6
MAX_WIDTH = 0.02
# Rows whose distances to the sample a task holds at once.
BLOCK = 1024


def _rough(x: np.ndarray, fit: Fit) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each row, and its silhouette from root mean squared distances."""
    norms, stats = sq_norms(x), fit.stats
    own = nearest(x, fit.centres, norms)
    means = mean_sq_dist_to_others(x, norms, own, stats.counts, stats.sums, stats.norm_sums)
    return own, silhouette_from_means(np.sqrt(means), own, stats.counts)[2]


def _rough_means(points: DataFrame, fits: dict[int, Fit], dim: int, features: str) -> dict[int, float]:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = to_matrix(batch.column(0), dim)
                totals = [float(_rough(x, fit)[1].sum()) for fit in fits.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(fits), pa.int32()), pa.array([len(x)] * len(fits)), pa.array(totals)], ["k", "n", "total"])

    totals = points.select(features).mapInArrow(run, "k int, n long, total double")
    return {r.k: r.mean for r in totals.groupBy("k").agg((F.sum("total") / F.sum("n")).alias("mean")).collect()}


def _distance_sums(points: DataFrame, sample: np.ndarray, fits: dict[int, Fit], dim: int, features: str) -> np.ndarray:
    """Summed distance from each sampled row to the members of each cluster, the clusters of all fits side by side."""
    centres = [fit.centres for fit in fits.values()]
    shape = len(sample), sum(map(len, centres))
    schema = "row int, sums array<double>"

    def compare(batches):
        sums, sample_norms = np.zeros(shape), sq_norms(sample)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                x = to_matrix(batch.column(0).slice(start, BLOCK), dim)
                norms = sq_norms(x)
                members = np.vstack([one_hot(nearest(x, c, norms), len(c)) for c in centres])
                squares = sample_norms[:, None] + norms[None, :] - 2.0 * (sample @ x.T)
                sums += np.sqrt(np.maximum(squares, 0.0)) @ members.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), from_matrix(sums)], ["row", "sums"])

    def add_up(batches):
        sums, seen = np.zeros(shape), np.zeros(shape[0], bool)
        for batch in batches:
            rows = batch.column("row").to_numpy()
            np.add.at(sums, rows, to_matrix(batch.column("sums"), shape[1]))
            seen[rows] = True
        rows = np.flatnonzero(seen).astype(np.int32)
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(rows), from_matrix(sums[rows])], ["row", "sums"])

    parts = points.select(features).mapInArrow(compare, schema)
    table = parts.repartition("row").mapInArrow(add_up, schema).toArrow()
    out = np.zeros(shape)
    out[table.column("row").to_numpy()] = to_matrix(table.column("sums"), shape[1])
    return out


def euclidean_silhouettes(points: DataFrame, fits: dict[int, Fit], id_col: str, dim: int, features: str = "features",
                          sample_rows: int = SAMPLE_ROWS) -> dict[int, tuple[float, float, float] | None]:
    """(estimate, lower, upper) of the mean silhouette of every fit; None where fewer than two clusters have rows.

    The sample holds the rows whose ids hash lowest, so reruns agree. It
    doubles until all bounds are narrow enough. Where it takes in every row the result is exact.
    """
    out: dict = dict.fromkeys(fits)
    usable = {k: fit for k, fit in fits.items() if fit.stats.n_clusters >= 2}
    if not usable:
        return out
    n = int(next(iter(usable.values())).stats.counts.sum())
    rough_means = _rough_means(points, usable, dim, features) if n > sample_rows else {}
    while True:
        drawn = points.orderBy(F.xxhash64(id_col), id_col).select(features).limit(sample_rows).toArrow()
        sample = to_matrix(drawn.column(0), dim)
        sums = _distance_sums(points, sample, usable, dim, features)
        first = 0
        for k, fit in usable.items():
            counts = fit.stats.counts
            own, rough = _rough(sample, fit)
            members = np.tile(counts, (len(sample), 1))
            members[np.arange(len(sample)), own] -= 1
            means = np.where(counts > 0, sums[:, first:first + len(counts)] / np.maximum(members, 1), np.inf)
            first += len(counts)
            exact = silhouette_from_means(means, own, counts)[2]
            if len(sample) == n:
                out[k] = (float(exact.mean()),) * 3
                continue
            off = exact - rough
            error = STANDARD_ERRORS * float(off.std(ddof=1)) * math.sqrt((1 - len(sample) / n) / len(sample))
            mean = min(max(rough_means[k] + float(off.mean()), -1.0), 1.0)
            out[k] = mean, max(mean - error, -1.0), min(mean + error, 1.0)
        if all(out[k][2] - out[k][1] <= MAX_WIDTH for k in usable):
            return out
        sample_rows *= 2
