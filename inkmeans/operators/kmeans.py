"""K-means on Spark: reproducible Lloyd iterations for many k at once, and MLlib fits.

Data flow of one Lloyd round for every k still running:

1. the current centres of every k (at most sum(k) x dim doubles, a proven
   bound independent of the data) ship with the task closure, which Spark
   broadcasts once it is large;
2. each task assigns its rows to their nearest centre with a NumPy matrix
   product over Arrow batches and emits per-(k, cluster) partial sums only -
   never rows - so each task sends sum(k) * (dim + 4) numbers;
3. Spark reduces the partial sums with a hash aggregate on (k, cluster, pos)
   and the driver collects the sum(k) new centres.

The input is persisted once per sweep, the plan never grows across rounds
(centres come back as plain numbers), and all k advance together, so a sweep
over k = 2..10 costs as many Spark jobs as its slowest k needs rounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.functions.arrays import from_matrix, in_slices, to_matrix
from inkmeans.functions.linalg import CentreTable, exact_sq_dist, nearest, one_hot, silhouette_rows, sq_norms
from inkmeans.operators.storage import Persisted, with_vectors

_PARTIAL_SCHEMA = (
    "k int, cluster int, n double, cost double, norm_sum double, changed double, sums array<double>"
)


@dataclass
class ClusterStats:
    """Per-cluster sums of one assignment: size, cost, vector sum, sum of squared norms."""

    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray
    norm_sums: np.ndarray
    changed: int = 0

    @property
    def n_clusters(self) -> int:
        return int((self.counts > 0).sum())

    @property
    def cost(self) -> float:
        return float(self.costs.sum())


@dataclass
class Progress:
    """Where a running fit stands: rounds done, the centres they led to, and those of the round before."""

    rounds: int
    centres: np.ndarray
    previous: np.ndarray


@dataclass
class Fit:
    """A fitted K-means model for one k: final centres and the stats of the final assignment."""

    k: int
    centres: np.ndarray
    rounds: int
    stats: ClusterStats | None = None
    meta: dict = field(default_factory=dict)


class PartialSums:
    """Sums of the nearest-centre assignment of every fit, over the rows that one task adds.

    Without ``previous_by_k`` all costs are added up. With it they are only complete if no row changed cluster.
    """

    def __init__(self, dim: int, centres_by_k: dict, previous_by_k: dict | None):
        self.keys = sorted(centres_by_k)
        self.blocks = [np.asarray(centres_by_k[k], dtype=np.float64) for k in self.keys]
        self.with_costs = previous_by_k is None
        self.prev = [None if self.with_costs or k not in previous_by_k else np.asarray(previous_by_k[k]) for k in self.keys]
        self.scored = CentreTable(self.blocks + [p for p in self.prev if p is not None]) if self.keys else None
        self.scalars = [np.zeros((4, len(c))) for c in self.blocks]
        self.sums = np.zeros((sum(map(len, self.blocks)), dim))

    def add(self, x: np.ndarray) -> None:
        norms = sq_norms(x)
        assigned = self.scored.nearest(x, norms) if self.keys else []
        before = iter(assigned[len(self.keys):])
        for (n, cost, norm_sum, moved), c, p, assign in zip(self.scalars, self.blocks, self.prev, assigned):
            changed = len(x) if p is None else int((next(before) != assign).sum())
            # Rows still move after a pass with changes, so nobody asks for its cost.
            if self.with_costs or not changed:
                cost += np.bincount(assign, weights=exact_sq_dist(x, c, assign), minlength=len(c))
            n += np.bincount(assign, minlength=len(c))
            norm_sum += np.bincount(assign, weights=norms, minlength=len(c))
            moved[0] += changed
        if self.keys:
            self.sums += np.vstack([one_hot(assign, len(c)) for assign, c in zip(assigned, self.blocks)]) @ x

    def batch(self):
        """One row per fit and cluster, as in ``_PARTIAL_SCHEMA``."""
        import pyarrow as pa

        sizes = [len(c) for c in self.blocks]
        clusters = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(self.keys, np.int32), sizes)), pa.array(clusters),
             *map(pa.array, np.hstack(self.scalars)), from_matrix(self.sums)],
            names=["k", "cluster", "n", "cost", "norm_sum", "changed", "sums"])


def _partials_fn(features: str, dim: int, centres_by_k: dict, previous_by_k: dict | None):
    """Batch function: per-partition partial sums of the nearest-centre assignment of every fit."""

    def run(batches):
        found = None
        for batch in in_slices(batches):
            found = found or PartialSums(dim, centres_by_k, previous_by_k)
            found.add(to_matrix(batch.column(features), dim))
        if found is not None and found.keys:
            yield found.batch()

    return run


def _add_up(dim: int):
    """Batch function: one row of totals per (k, cluster) from the partial rows of a partition."""
    scalars = ["n", "cost", "norm_sum", "changed"]

    def run(batches):
        import pyarrow as pa

        totals: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            sums = to_matrix(batch.column("sums"), dim)
            rest = np.column_stack([batch.column(name).to_numpy() for name in scalars])
            for i, key in enumerate(zip(batch.column("k").to_pylist(), batch.column("cluster").to_pylist())):
                held = totals.setdefault(key, [np.zeros(dim), np.zeros(len(scalars))])
                held[0] += sums[i]
                held[1] += rest[i]
        if totals:
            rest = np.vstack([held[1] for held in totals.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in totals], pa.int32()), pa.array([j for _, j in totals], pa.int32()),
                 *[pa.array(rest[:, i]) for i in range(len(scalars))],
                 from_matrix(np.vstack([held[0] for held in totals.values()]))],
                names=["k", "cluster", *scalars, "sums"])

    return run


def _collect_stats(partials: DataFrame, sizes: dict[int, int], dim: int) -> dict[int, ClusterStats]:
    """Total the per-partition partial sums into one ClusterStats per k.

    Spark adds the partial rows of each (k, cluster), so the driver only ever
    receives sum(k) rows however many partitions the input has.
    """
    out = {k: ClusterStats(np.zeros(kc), np.zeros(kc), np.zeros((kc, dim)), np.zeros(kc)) for k, kc in sizes.items()}
    table = partials.repartition("k", "cluster").mapInArrow(_add_up(dim), _PARTIAL_SCHEMA).toArrow()
    if not table.num_rows:
        return out
    sums = to_matrix(table.column("sums"), dim)
    for i, row in enumerate(table.drop(["sums"]).to_pylist()):
        s, j = out[row["k"]], row["cluster"]
        s.sums[j], s.counts[j], s.costs[j], s.norm_sums[j] = sums[i], row["n"], row["cost"], row["norm_sum"]
        s.changed += int(row["changed"])
    return out


def cluster_stats(points: DataFrame, centres_by_k: dict[int, np.ndarray], dim: int,
                  features: str = "features", previous_by_k: dict | None = None) -> dict[int, ClusterStats]:
    """Stats of the nearest-centre assignment of ``points`` for every k (one Spark job).

    With the centres of the round before, rows that changed cluster are counted; costs are only complete if none did.
    All rows of a k that is missing there count as changed.
    """
    fn = _partials_fn(features, dim, centres_by_k, previous_by_k)
    partials = points.select(features).mapInArrow(fn, _PARTIAL_SCHEMA)
    return _collect_stats(partials, {k: len(c) for k, c in centres_by_k.items()}, dim)


def first_k_starts(points: DataFrame, ks: list[int], order_cols: list[str], features: str, dim: int) -> dict[int, np.ndarray]:
    """Start of each k: the vectors of the k first rows in ``order_cols`` order.

    Only max(ks) rows reach the driver (a top-k per partition, no full sort).
    """
    top = points.orderBy(*order_cols).select(features).limit(max(ks)).toArrow()
    mat = to_matrix(top.column(features), dim)
    return {k: mat[:k].copy() for k in ks if k <= len(mat)}


def _stands_still(before: ClusterStats, after: ClusterStats) -> bool:
    """Whether two rounds may have the same assignment: sizes are equal, and sums up to the order of adding."""
    slack = 1e-9 * np.abs(after.sums).max(initial=0.0)
    return np.array_equal(before.counts, after.counts) and np.allclose(before.sums, after.sums, rtol=0, atol=slack)


def lloyd(points: DataFrame, starts: dict[int, np.ndarray], dim: int, max_iter: int | None = 20,
          features: str = "features", stop_early: bool = True, on_finished=None, measure=cluster_stats,
          log=None) -> dict[int, Fit]:
    """Lloyd's algorithm from given starts, for several k at once.

    Round t assigns every row to its nearest centre of round t-1 (ties to the
    lower cluster number) and moves each centre to the mean of its rows; a
    centre without rows stays. A k stops once its assignment equals the
    previous one. That takes a pass of its own, which counts changed rows
    exactly and gives the final stats; it is made once the sums of a k stand
    still, so that other rounds need no distances to the centres before. k values still running after ``max_iter`` rounds
    (None: no limit) get one more pass for their final assignment. ``on_finished(fits)`` is
    called with every group of k as soon as they are final. ``measure`` takes the place of ``cluster_stats`` where
    each fit has rows of its own. With a ``log`` (see ``operators.round_log``) every round is recorded, and fits that
    it holds go on from there instead of from their start.
    """
    current = {k: np.array(c, dtype=np.float64) for k, c in starts.items()}
    previous: dict[int, np.ndarray] = {}
    rounds = {k: 0 for k in current}
    for k, state in (log.read() if log is not None else {}).items():
        if k in current:
            rounds[k], current[k], previous[k] = state.rounds, state.centres, state.previous
    done: dict[int, Fit] = {}
    running = set(current)
    latest: dict[int, ClusterStats] = {}

    def finish(batch: dict[int, Fit]) -> None:
        done.update(batch)
        if on_finished is not None and batch:
            on_finished(batch)

    while live := sorted(k for k in running if max_iter is None or rounds[k] < max_iter):
        stats = measure(points, {k: current[k] for k in live}, dim, features, {})
        still = [k for k in live if stop_early and k in previous and (k not in latest or _stands_still(latest[k], stats[k]))]
        if still:
            stats |= measure(points, {k: current[k] for k in still}, dim, features, {k: previous[k] for k in still})
        latest = stats
        settled = {}
        for k in live:
            s = stats[k]
            if stop_early and k in previous and s.changed == 0:
                settled[k] = Fit(k, current[k], rounds[k], s)
                continue
            rounds[k] += 1
            moved = current[k].copy()
            filled = s.counts > 0
            moved[filled] = s.sums[filled] / s.counts[filled][:, None]
            previous[k] = current[k]
            current[k] = moved
        running -= set(settled)
        finish(settled)
        if log is not None and running:
            log.write({k: Progress(rounds[k], current[k], previous[k]) for k in sorted(running)})
    if running:
        final = measure(points, {k: current[k] for k in running}, dim, features)
        finish({k: Fit(k, current[k], rounds[k], final[k]) for k in sorted(running)})
    return {k: done[k] for k in sorted(done)}


def fit_first_k(points: DataFrame, ks: list[int], order_cols: list[str], dim: int, max_iter: int = 20,
                features: str = "features", stop_early: bool = True, persist: bool = True,
                on_finished=None, log=None) -> dict[int, Fit]:
    """Reproducible K-means for every k in ``ks``: start from the first k rows, then Lloyd."""
    data = points.select(*order_cols, features)
    stored = Persisted(data, dim * 8) if persist else None
    if stored is not None:
        data = stored.view
    try:
        starts = first_k_starts(data, ks, order_cols, features, dim)
        if not starts:
            return {}
        return lloyd(data, starts, dim, max_iter, features, stop_early, on_finished, log=log)
    finally:
        if stored is not None:
            stored.release()


def fit_mllib(points: DataFrame, k: int, dim: int, seed: int = 42, max_iter: int = 20,
              features: str = "features", persist: bool = True) -> Fit:
    """K-means with Spark ML's k-means|| start, finished to a Lloyd fixed point.

    Spark ML may stop on its tolerance before the assignment settles; more
    Lloyd rounds from its centres make every row sit at its nearest centre and
    every centre the mean of its rows.
    """
    return fit_mllib_many(points, {k: (k, seed)}, dim, features, max_iter, persist)[k]


def fit_mllib_many(points: DataFrame, specs: dict, dim: int, features: str = "features", mllib_rounds: int = 20,
                   persist: bool = True) -> dict:
    """Several Spark ML K-means fits at once: ``specs`` maps a fit name to (k, seed).

    Each fit gets its k-means|| start and first rounds from Spark ML; then all
    fits advance together through shared Lloyd rounds (one Spark job per round
    for all of them) until no row moves in any of them. With ``persist=False``
    the fits read ``points`` as they are, for callers that hold a stored copy.
    """
    from pyspark.ml.clustering import KMeans

    stored = Persisted(points.select(features), dim * 8) if persist else None
    data = stored.view if persist else points
    try:
        # Spark ML would cache its input once per fit. The fits share these vectors, which go before the Lloyd rounds.
        vec = with_vectors(data.select(features), dim, features).select("vec").persist(StorageLevel.MEMORY_AND_DISK)

        def start(spec):
            k, seed = spec
            model = KMeans(k=k, seed=seed, maxIter=mllib_rounds, featuresCol="vec").fit(vec)
            return np.array([np.asarray(c) for c in model.clusterCenters()], dtype=np.float64), model.summary.numIter

        # The fits are independent chains of small jobs; Spark runs jobs from
        # several driver threads at once, which keeps the executors busy.
        names = list(specs)
        try:
            vec.count()
            results = run_concurrently([lambda spec=specs[n]: start(spec) for n in names])
        finally:
            vec.unpersist()
        starts = {n: r[0] for n, r in zip(names, results)}
        rounds = {n: r[1] for n, r in zip(names, results)}
        fits = lloyd(data, starts, dim, None, features)
        for name, fit in fits.items():
            fit.meta["mllib_rounds"] = rounds[name]
        return fits
    finally:
        if stored is not None:
            stored.release()


def run_concurrently(tasks: list, workers: int = 4) -> list:
    """Results of zero-argument ``tasks`` (each submitting Spark jobs), run from a few driver threads."""
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _rows_fn(keys_cols: list[str], features: str, dim: int, fits: dict[int, Fit], with_silhouette: bool):
    ks = sorted(fits)
    centres = [fits[k].centres for k in ks]
    stats = [fits[k].stats for k in ks]

    def run(batches):
        import pyarrow as pa

        for batch in in_slices(batches):
            x = to_matrix(batch.column(features), dim)
            norms = sq_norms(x)
            out_k, out_c, out_d, out_a, out_b, out_s = [], [], [], [], [], []
            for k, c, st in zip(ks, centres, stats):
                assign = nearest(x, c, norms)
                out_k.append(np.full(len(x), k, dtype=np.int32))
                out_c.append(assign.astype(np.int32))
                out_d.append(exact_sq_dist(x, c, assign))
                if with_silhouette:
                    a, b, s = silhouette_rows(x, norms, assign, st.counts, st.sums, st.norm_sums)
                    out_a.append(a)
                    out_b.append(b)
                    out_s.append(s)
            arrays = [pa.concat_arrays([batch.column(col)] * len(ks)) for col in keys_cols]
            arrays += [pa.array(np.concatenate(out_k)), pa.array(np.concatenate(out_c)),
                       pa.array(np.concatenate(out_d))]
            names = keys_cols + ["k", "cluster", "sq_dist"]
            if with_silhouette:
                arrays += [pa.array(np.concatenate(v), from_pandas=True) for v in (out_a, out_b, out_s)]
                names += ["a", "b", "silhouette"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def assign_rows(points: DataFrame, fits: dict[int, Fit], key_cols: list[str], dim: int,
                features: str = "features", with_silhouette: bool = False) -> DataFrame:
    """Rows of (keys..., k, cluster, sq_dist[, a, b, silhouette]) for every row and every fit.

    The final assignment: nearest final centre, ties to the lower number. With
    ``with_silhouette`` each row also gets its silhouette from the fit's
    cluster stats (linear in rows x clusters, no pairwise join).
    """
    if with_silhouette and any(f.stats is None for f in fits.values()):
        raise ValueError("silhouette needs the stats of the final assignment")
    schema_fields = [points.schema[c] for c in key_cols]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields] + ["k int"])
    schema += ", cluster int, sq_dist double"
    if with_silhouette:
        schema += ", a double, b double, silhouette double"
    fn = _rows_fn(key_cols, features, dim, fits, with_silhouette)
    return points.select(*key_cols, features).mapInArrow(fn, schema)
