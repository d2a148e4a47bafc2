"""K-means and silhouette on small exact cases, against NumPy, and their invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain_impl as R
from inkmeans.operators.kmeans import assign_rows, cluster_stats, fit_first_k, fit_mllib, lloyd
from inkmeans.plans.common import best_k


def frame(spark, points, clusters=None, labels=None):
    rows = []
    for i, p in enumerate(points):
        row = [i, [float(v) for v in p]]
        if clusters is not None:
            row.append(int(clusters[i]))
        if labels is not None:
            row.append(int(labels[i]))
        rows.append(tuple(row))
    schema = "image_id bigint, features array<double>"
    if clusters is not None:
        schema += ", cluster int"
    if labels is not None:
        schema += ", label int"
    return spark.createDataFrame(rows, schema)


def test_two_pairs_fit(spark):
    df = frame(spark, [(0, 0), (1, 1), (9, 8), (8, 9)])
    fit = fit_first_k(df, [2], ["image_id"], 2)[2]
    assert np.allclose(sorted(fit.centres.tolist()), [[0.5, 0.5], [8.5, 8.5]])
    assert fit.stats.cost == pytest.approx(2.0)
    rows = assign_rows(df, {2: fit}, ["image_id"], 2, with_silhouette=True)
    assert rows.agg(F.avg("silhouette")).first()[0] == pytest.approx(0.984375)


def four_groups(spark):
    bases = [(0, 0), (20, 0), (0, 20), (20, 20)]
    labels = [0, 1, 7, 8]
    offsets = [(0, 0), (1, 0), (0, 1), (1, 1)]
    rows = []
    for oi, off in enumerate(offsets):
        for bi, base in enumerate(bases):
            rows.append((4 * oi + bi, labels[bi], [float(base[0] + off[0]), float(base[1] + off[1])]))
    return spark.createDataFrame(rows, "image_id bigint, label int, features array<double>")


def test_four_separated_groups_pick_k4(spark):
    df = four_groups(spark)
    fits = fit_first_k(df, list(range(2, 11)), ["image_id"], 2)
    rows = assign_rows(df, fits, ["image_id"], 2, with_silhouette=True)
    scores = {r[0]: r[1] for r in rows.groupBy("k").agg(F.avg("silhouette")).collect()}
    expected = {2: 0.617567, 3: 0.711192, 4: 0.996584, 5: 0.830736}
    for k, v in expected.items():
        assert scores[k] == pytest.approx(v, abs=1e-6)
    assert best_k(scores) == 4
    assert fits[4].stats.cost == pytest.approx(8.0)
    purity = assign_rows(df.select("image_id", "label", "features"), {4: fits[4]}, ["image_id", "label"], 2)
    per = purity.groupBy("cluster").agg(F.count_distinct("label").alias("n")).collect()
    assert all(r["n"] == 1 for r in per)


def test_midway_row_goes_to_lower_cluster(spark):
    df = frame(spark, [(1.0,)])
    fits = lloyd(df, {2: np.array([[0.0], [2.0]])}, 1, max_iter=0)
    assert assign_rows(df, fits, ["image_id"], 1).first()["cluster"] == 0


def test_identical_starts_keep_lower_cluster(spark):
    df = frame(spark, [(3.0, 3.0), (3.0, 3.0), (5.0, 5.0)])
    fit = lloyd(df, {2: np.array([[3.0, 3.0], [3.0, 3.0]])}, 2, max_iter=0)[2]
    assert fit.stats.counts.tolist() == [3.0, 0.0]


def test_first_k_matches_numpy_and_ignores_partitioning(spark, sf001):
    cur, _ = R.curate(sf001)
    b = cur[(cur.split == "train") & cur.label.isin([0, 1, 7, 8])]
    x = np.stack(b.features.values)
    pts = spark.createDataFrame(
        [(int(i), [float(v) for v in f]) for i, f in zip(b.image_id, b.features)],
        "image_id bigint, features array<double>",
    )
    for parts in (1, 7):
        fits = fit_first_k(pts.repartition(parts), [2, 3, 4, 5], ["image_id"], 784)
        scored = assign_rows(pts, fits, ["image_id"], 784, with_silhouette=True)
        means = {r[0]: r[1] for r in scored.groupBy("k").agg(F.avg("silhouette")).collect()}
        for k in (2, 3, 4, 5):
            centres, assign, dist = R.lloyd_first_k(x, b.image_id.values, k)
            assert np.allclose(fits[k].centres, centres, rtol=1e-9, atol=1e-9)
            assert fits[k].stats.cost == pytest.approx(dist.sum(), rel=1e-9)
            assert means[k] == pytest.approx(R.silhouette(x, assign)[0], rel=1e-9)


def test_mllib_fit_is_a_lloyd_fixed_point(spark, sf001):
    cur, _ = R.curate(sf001)
    b = cur[(cur.split == "train") & cur.label.isin([0, 1, 7, 8])]
    pts = spark.createDataFrame(
        [(int(i), [float(v) for v in f]) for i, f in zip(b.image_id, b.features)],
        "image_id bigint, features array<double>",
    )
    fit = fit_mllib(pts, 4, 784, seed=3)
    rows = assign_rows(pts, {4: fit}, ["image_id"], 784).toPandas()
    x = np.stack(b.features.values)
    order = {int(i): j for j, i in enumerate(b.image_id)}
    xs = x[[order[i] for i in rows.image_id]]
    d = ((xs[:, None, :] - fit.centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(xs)), rows.cluster.values]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    scale = np.abs(fit.centres).max()
    for j in np.unique(rows.cluster):
        assert np.allclose(xs[rows.cluster.values == j].mean(0), fit.centres[j], atol=1e-4 * scale)
    assert fit.stats.counts.sum() == len(xs)


def test_labels_do_not_change_fits(spark):
    df = four_groups(spark)
    relabelled = df.withColumn("label", F.lit(3))
    a = fit_first_k(df, [3], ["image_id"], 2)[3].centres
    b = fit_first_k(relabelled, [3], ["image_id"], 2)[3].centres
    assert np.array_equal(a, b)


def test_only_fits_that_stand_still_are_compared_with_the_round_before(spark):
    x = np.random.default_rng(3).integers(0, 50, (400, 3)).astype(float)
    df = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")
    compared = []

    def measure(points, centres, dim, features, previous=None):
        compared.append(len(previous or {}))
        return cluster_stats(points, centres, dim, features, previous)

    fit = lloyd(df, {4: x[:4]}, 3, None, measure=measure)[4]
    assert fit.rounds > 3 and compared == [0] * (fit.rounds + 1) + [1]
    away = ((x[:, None] - fit.centres) ** 2).sum(axis=2)
    own = away.argmin(axis=1)
    assert np.allclose(fit.centres, [x[own == j].mean(axis=0) for j in range(4)])
    assert fit.stats.cost == pytest.approx(away.min(axis=1).sum())
