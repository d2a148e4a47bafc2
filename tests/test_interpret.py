"""Reports on the baseline fit (first-k, set b, k = 4) against a NumPy / pandas rebuild."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import plain_impl as R
from inkmeans.plans import fits, interpret


@pytest.fixture(scope="module")
def expected(sf001):
    cur, _ = R.curate(sf001)
    b = cur[(cur.split == "train") & cur.label.isin([0, 1, 7, 8])].reset_index(drop=True)
    x = np.stack(b.features.values)
    centres, assign, dist = R.lloyd_first_k(x, b.image_id.values, 4)
    mean, s = R.silhouette(x, assign)
    return pd.DataFrame({"image_id": b.image_id, "label": b.label.astype(int), "cluster": assign,
                         "sq_dist": dist, "s": s, "scanned_at": b.scanned_at}), centres, mean


def by_id(df, cols):
    return {r["image_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_assignment_and_silhouettes(spark, sf001, expected):
    exp, _, mean = expected
    got = by_id(interpret.assign_clusters(spark, sf001), ["label", "cluster", "sq_dist"])
    assert len(got) == len(exp)
    for r in exp.itertuples():
        label, cluster, d = got[r.image_id]
        assert (label, cluster) == (r.label, r.cluster)
        assert d == pytest.approx(r.sq_dist, rel=1e-9)
    rows = by_id(interpret.row_silhouettes(spark, sf001), ["silhouette"])
    for r in exp.itertuples():
        assert rows[r.image_id][0] == pytest.approx(r.s, rel=1e-9, abs=1e-12)
    assert fits.silhouette_score(spark, sf001).first()["silhouette"] == pytest.approx(mean, rel=1e-9)


def test_summary_contingency_purity(spark, sf001, expected):
    exp, centres, _ = expected
    summary = {r["cluster"]: r for r in interpret.cluster_summary(spark, sf001).collect()}
    for c, grp in exp.groupby("cluster"):
        assert summary[c]["n"] == len(grp)
        assert summary[c]["cost"] == pytest.approx(grp.sq_dist.sum(), rel=1e-9)
        assert summary[c]["silhouette"] == pytest.approx(grp.s.mean(), rel=1e-9, abs=1e-12)
    cont = {(r["cluster"], r["label"]): r["n"] for r in interpret.contingency(spark, sf001).collect()}
    assert cont == dict(Counter(zip(exp.cluster, exp.label)))
    purity = {r["cluster"]: r for r in interpret.purity(spark, sf001).collect()}
    total_major = 0
    for c, grp in exp.groupby("cluster"):
        counts = grp.label.value_counts()
        top = counts.max()
        major = min(counts[counts == top].index)
        total_major += top
        assert (purity[c]["majority_label"], purity[c]["n_majority"]) == (major, top)
    for r in purity.values():
        assert r["overall_purity"] == pytest.approx(total_major / len(exp))
    dists = {(r[0], r[1]): r[2] for r in interpret.centre_distances(spark, sf001).collect()}
    for (a, b), d in dists.items():
        assert d == pytest.approx(((centres[a] - centres[b]) ** 2).sum(), rel=1e-9)
    grid = interpret.centroid_grid(spark, sf001).filter("grid_row = 14 and grid_col = 14").collect()
    for r in grid:
        assert r["value"] == pytest.approx(centres[r["cluster"]][14 * 28 + 14], rel=1e-9, abs=1e-12)


def test_examples_per_cluster(spark, sf001, expected):
    exp, _, _ = expected
    reps = interpret.representative_images(spark, sf001).collect()
    outs = interpret.outlier_images(spark, sf001).collect()
    for c, grp in exp.groupby("cluster"):
        near = grp.sort_values(["sq_dist", "image_id"]).image_id.tolist()[:5]
        far = grp.sort_values(["sq_dist", "image_id"], ascending=[False, True]).image_id.tolist()[:5]
        assert [r["image_id"] for r in sorted(reps, key=lambda r: r["rank"]) if r["cluster"] == c] == near
        assert [r["image_id"] for r in sorted(outs, key=lambda r: r["rank"]) if r["cluster"] == c] == far
    assert all(r["source_uri"] for r in outs)


def test_agreement_scores_on_known_tables():
    n, ari, nmi = interpret.agreement_scores([(0, 0, 5), (1, 1, 5)])
    assert (n, ari, nmi) == (10, 1.0, 1.0)
    n, ari, nmi = interpret.agreement_scores([(0, 0, 2), (0, 1, 2), (1, 0, 2), (1, 1, 2)])
    assert nmi == pytest.approx(0.0, abs=1e-12)
    assert ari < 0.0
    assert interpret.agreement_scores([(0, 3, 4)])[1] is None


def test_weekly_drift_shares(spark, sf001, expected):
    exp, _, _ = expected
    weeks = pd.to_datetime(exp.scanned_at, utc=True).dt.tz_localize(None).dt.normalize()
    monday = (weeks - pd.to_timedelta(weeks.dt.weekday, unit="D")).dt.date
    want = Counter(zip(monday, exp.cluster))
    got = {(r["week"], r["cluster"]): r["n"] for r in interpret.cluster_drift_by_week(spark, sf001).collect()}
    assert got == dict(want)


def test_sampled_silhouette_is_exact_at_full_fraction(spark, sf001, expected):
    _, _, mean = expected
    row = interpret.approx_silhouette_sampled(spark, sf001, fraction=1.0).first()
    assert row["n"] == row["n_sampled"]
    assert row["silhouette"] == pytest.approx(mean, rel=1e-9)
    assert not math.isnan(interpret.approx_silhouette_sampled(spark, sf001).first()["silhouette"])


def test_holdout_purity_agrees_with_its_parts(spark, sf001):
    holdout = interpret.assign_holdout(spark, sf001).collect()
    train_major = {r["cluster"]: r["majority_label"] for r in interpret.purity(spark, sf001).collect()}
    rows = {r["cluster"]: r for r in interpret.holdout_purity(spark, sf001).collect()}
    assert sum(r["n_test"] for r in rows.values()) == len(holdout)
    for c, r in rows.items():
        labels = Counter(h["label"] for h in holdout if h["cluster"] == c)
        top = max(labels.values())
        assert r["test_majority_label"] == min(lb for lb, n in labels.items() if n == top)
        assert r["test_purity"] == pytest.approx(top / r["n_test"])
        assert r["train_majority_label"] == train_major.get(c)
        assert r["agrees"] == (train_major.get(c) == r["test_majority_label"])


def test_baseline_centres_and_cost(spark, sf001, expected):
    exp, centres, _ = expected
    rows = {r["cluster"]: r for r in fits.fit_kmeans_first_k(spark, sf001).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    for j, r in rows.items():
        assert r["n"] == (exp.cluster == j).sum()
        assert r["centre"] == pytest.approx(centres[j], rel=1e-9, abs=1e-9)
    cost = fits.cluster_cost(spark, sf001).first()
    assert (cost["k"], cost["n"]) == (4, len(exp))
    assert cost["cost"] == pytest.approx(exp.sq_dist.sum(), rel=1e-9)
    assert cost["mean_cost"] == pytest.approx(exp.sq_dist.mean(), rel=1e-9)


def test_misassigned_images_leave_the_majority(spark, sf001, expected):
    exp, _, _ = expected
    majority = {c: min(n.index[n == n.max()]) for c, n in
                ((c, g.label.value_counts()) for c, g in exp.groupby("cluster"))}
    wanted = {(r.image_id, r.label, r.cluster, majority[r.cluster]) for r in exp.itertuples()
              if r.label != majority[r.cluster]}
    got = interpret.misassigned_images(spark, sf001).select("image_id", "label", "cluster", "majority_label").collect()
    assert len(got) == len(wanted)
    assert set(map(tuple, got)) == wanted


def test_agreement_counts_pairs_of_images(spark, sf001, expected):
    exp, _, _ = expected
    cluster, label = exp.cluster.to_numpy(), exp.label.to_numpy()
    upper = np.triu_indices(len(exp), 1)
    same_c, same_l = (cluster[:, None] == cluster)[upper], (label[:, None] == label)[upper]
    by_chance = same_c.sum() * same_l.sum() / len(same_c)
    rand = ((same_c & same_l).sum() - by_chance) / ((same_c.sum() + same_l.sum()) / 2 - by_chance)
    got = interpret.cluster_label_agreement(spark, sf001).first()
    assert got["n"] == len(exp)
    assert got["adjusted_rand"] == pytest.approx(rand, rel=1e-9)


def test_elbow_and_best_k_follow_plain_fits(spark, sf001):
    cur, _ = R.curate(sf001)
    scores = {}
    for name, labels in (("a", [0, 1]), ("b", [0, 1, 7, 8])):
        rows = cur[(cur.split == "train") & cur.label.isin(labels)]
        x = np.stack(rows.features.values)
        for k in range(2, 11):
            _, assign, dist = R.lloyd_first_k(x, rows.image_id.values, k)
            scores[name, k] = R.silhouette(x, assign)[0], dist.sum()
    elbow = {r["k"]: r for r in fits.elbow_curve(spark, sf001).collect()}
    assert sorted(elbow) == list(range(2, 11)) and elbow[2]["drop"] is None
    for k, r in elbow.items():
        assert r["cost"] == pytest.approx(scores["b", k][1], rel=1e-9)
        if k > 2:
            assert r["drop"] == pytest.approx(1 - scores["b", k][1] / scores["b", k - 1][1], rel=1e-6, abs=1e-9)
    for r in fits.best_k_per_set(spark, sf001).collect():
        best = max(range(2, 11), key=lambda k: scores[r["set_name"], k][0])
        assert r["k"] == best
        assert r["silhouette"] == pytest.approx(scores[r["set_name"], best][0], rel=1e-9)


def test_silhouette_by_label(spark, sf001, expected):
    exp, _, _ = expected
    got = {r["label"]: r for r in interpret.silhouette_by_label(spark, sf001).collect()}
    assert set(got) == set(exp.label)
    for label, grp in exp.groupby("label"):
        assert (got[label]["n"], got[label]["n_clusters"]) == (len(grp), grp.cluster.nunique())
        assert got[label]["mean_silhouette"] == pytest.approx(grp.s.mean(), rel=1e-9, abs=1e-12)
        assert got[label]["share_positive"] == pytest.approx((grp.s > 0).mean())


def test_silhouettes_of_true_classes(spark, sf001):
    cur, _ = R.curate(sf001)
    train = cur[(cur.split == "train") & cur.label.notna()]

    def score(labels):
        rows = train[train.label.isin(labels)]
        return len(rows), R.silhouette(np.stack(rows.features.values), rows.label.values.astype(int))[0]

    for r in fits.label_silhouette(spark, sf001).collect():
        n, mean = score({"a": [0, 1], "b": [0, 1, 7, 8]}[r["set_name"]])
        assert (r["n"], r["silhouette"]) == (n, pytest.approx(mean, rel=1e-9, abs=1e-12))
    pairs = fits.class_pair_silhouette(spark, sf001).collect()
    assert len(pairs) == 45
    for r in pairs:
        n, mean = score([r["label_1"], r["label_2"]])
        assert (r["n"], r["silhouette"]) == (n, pytest.approx(mean, rel=1e-9, abs=1e-12))
        assert r["rank"] == 1 + sum(other["silhouette"] > r["silhouette"] for other in pairs)
