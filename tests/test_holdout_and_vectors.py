"""Hold-out scores, writer groups, principal axes and vector files, against plain NumPy or by hand."""

import numpy as np
import pytest

import plain_impl as R
from inkmeans.plans import explore, fits, interpret
from inkmeans.sources.vectors import load_vectors


def test_chosen_k_follows_train_scores_alone(spark, sf01):
    rows = {r["k"]: r for r in fits.sweep_k_holdout(spark, sf01).collect()}
    sweep = {r["k"]: r["silhouette"] for r in fits.sweep_k(spark, sf01).collect()}
    assert {k: r["train_silhouette"] for k, r in rows.items()} == pytest.approx(sweep)
    assert [k for k, r in rows.items() if r["chosen"]] == [max(sorted(sweep), key=sweep.get)]
    curated, _ = R.curate(sf01)
    x = np.stack(curated[(curated.split == "test") & curated.label.isin([0, 1])].features.values)
    fitted = fits.train_subset_fit(spark, sf01, fits.SET_A, fits.K_RANGE)
    fitted.release()
    square = ((x[:, None] - x[None]) ** 2).sum(2)
    for k in (2, 5):
        own = ((x[:, None] - fitted.fits[k].centres[None]) ** 2).sum(2).argmin(1)
        scores = []
        for i, c in enumerate(own):
            mates = (own == c).sum() - 1
            a = square[i, own == c].sum() / mates if mates else 0.0
            b = min(square[i, own == o].mean() for o in set(own) - {c})
            scores.append((b - a) / max(a, b) if mates and max(a, b) > 0 else 0.0)
        assert rows[k]["n_clusters"] == len(set(own))
        assert rows[k]["test_silhouette"] == pytest.approx(np.mean(scores), rel=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_writer_groups_add_up_to_all_images(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = interpret.silhouette_by_writer_group(spark, folder).collect()
    whole = fits.silhouette_score(spark, folder).first()
    assert len({r["writer_group"] for r in groups}) == len(groups)
    assert sum(r["n"] for r in groups) == whole["n"]
    assert sum(r["n"] * r["mean_silhouette"] for r in groups) / whole["n"] == pytest.approx(whole["silhouette"])
    mix = interpret.writer_cluster_mix(spark, folder).groupBy("writer_group").sum("n").collect()
    assert {r[0]: r[1] for r in mix} == {r["writer_group"]: r["n"] for r in groups}


def test_axes_capture_variance_in_order(spark, sf001):
    rows = explore.pca_explained_variance(spark, sf001).orderBy("n_axes").collect()
    curated, _ = R.curate(sf001)
    x = np.stack(curated[curated.split == "train"].features.values)
    variances = np.linalg.eigvalsh(np.cov(x.T))[::-1].clip(0)
    assert [r["n_axes"] for r in rows] == list(range(1, 785))
    assert [r["cumulative_share"] for r in rows] == pytest.approx(np.cumsum(variances) / variances.sum(), abs=1e-9)


def test_vectors_load_from_both_formats(spark, tmp_path):
    # Made-up vectors, good and bad.
    rows = [(1, 3, [1.0, 2.0]), (2, None, [0.0, 0.5]), (3, 4, [1.0]), (4, 5, [1.0, float("nan")]), (5, 6, None),
            (6, 7, [None, 1.0])]
    table, lines = str(tmp_path / "table"), tmp_path / "lines.txt"
    spark.createDataFrame(rows, "key long, class int, point array<double>").write.parquet(table)
    loaded = load_vectors(spark, table, "parquet", 2, str(tmp_path / "bad_rows"), "key", "class", "point")
    assert sorted(map(tuple, loaded.collect())) == [("parquet", 1, 3, [1.0, 2.0]), ("parquet", 2, None, [0.0, 0.5])]
    assert {r["key"] for r in spark.read.parquet(str(tmp_path / "bad_rows")).collect()} == {3, 4, 5, 6}

    lines.write_bytes(b"# export\n3 2:7\r\n3 2:7\n\n4 3:1\n5")
    loaded = load_vectors(spark, str(lines), "text", 2, str(tmp_path / "bad_lines"))
    assert sorted(r["features"] for r in loaded.collect()) == [[0.0, 0.0], [0.0, 7.0], [0.0, 7.0]]
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "bad_lines")).collect()] == ["4 3:1"]
    with pytest.raises(ValueError):
        load_vectors(spark, str(lines), "csv", 2, str(tmp_path / "none"))


def test_label_reports_stay_in_the_jvm(spark, sf01):
    for job in (explore.class_counts, explore.filter_labels_01, explore.writer_contribution, explore.feature_stats):
        assert "MapInArrow" not in job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
