"""Known answers on the shared embedding vectors, and plan properties that matter at scale."""

import pytest

from inkmeans.plans import explore, fits

# Silhouette per k of the 5-round first-k sweeps on the sf0.01 embedding vectors.
EMBEDDING_SF001_01 = {2: 0.028590, 3: 0.030972, 4: 0.024514, 5: 0.034520, 6: 0.033235, 7: 0.026652,
                      8: 0.028006, 9: 0.026760, 10: 0.024641}
EMBEDDING_SF001_0871 = {2: 0.033705, 3: 0.028925, 4: 0.025969, 5: 0.025878, 6: 0.026478, 7: 0.025146,
                        8: 0.019944, 9: 0.019257, 10: 0.022046}


@pytest.mark.parametrize("job,expected,best", [
    (fits.embedding_cluster_sweep_01, EMBEDDING_SF001_01, 5),
    (fits.embedding_cluster_sweep_0871, EMBEDDING_SF001_0871, 2),
])
def test_embedding_sweeps_match_known_values(spark, sf01, job, expected, best):
    rows = {r["k"]: r for r in job(spark, sf01).collect()}
    assert sorted(rows) == sorted(expected)
    for k, v in expected.items():
        assert rows[k]["silhouette"] == pytest.approx(v, abs=1e-6)
    assert [k for k, r in rows.items() if r["is_best"]] == [best]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_train_only_jobs_never_scan_the_test_table(spark, sf01):
    plan = plan_text(explore.filter_labels_01(spark, sf01))
    assert "train_digits" in plan and "test_digits" not in plan


def test_latest_delivery_is_limited_before_the_shuffle(spark, sf01):
    plan = plan_text(explore.filter_labels_0871(spark, sf01))
    assert "WindowGroupLimit" in plan
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_scans_read_only_needed_columns(spark, sf01):
    plan = plan_text(explore.writer_contribution(spark, sf01))
    assert "ReadSchema: struct<writer_id:bigint,writer_group:string>" in plan


def test_each_label_set_marks_one_best_k(spark, sf001, tmp_path):
    import plain_impl as R

    rows = fits.cluster_each_label_set(spark, sf001, out_dir=str(tmp_path / "sets")).collect()
    cur, _ = R.curate(sf001)
    train = cur[cur.split == "train"]
    sets = {"a": [0, 1], "b": [0, 1, 7, 8], "all": list(range(10))}
    assert {r["set_name"] for r in rows} == set(sets)
    for name, labels in sets.items():
        mine = [r for r in rows if r["set_name"] == name]
        n = int(train.label.isin(labels).sum())
        assert {r["n"] for r in mine} == {n}
        assert sorted(r["k"] for r in mine) == [k for k in range(2, 11) if k <= n]
        best = [r for r in mine if r["is_best"]]
        assert len(best) == 1
        top = max(r["silhouette"] for r in mine if r["silhouette"] is not None)
        assert best[0]["silhouette"] == top
        assert best[0]["k"] == min(r["k"] for r in mine if r["silhouette"] == top)
    only_a = fits.cluster_each_label_set(spark, sf001, set_name="a", ks=[2, 3], out_dir=str(tmp_path / "a")).collect()
    assert sorted((r["set_name"], r["k"]) for r in only_a) == [("a", 2), ("a", 3)]


def test_label_set_without_images_gives_no_rows(spark, sf001, tmp_path):
    # Made-up label set naming a class that no image carries.
    import shutil

    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copyfile(f"{sf001}/train_digits.parquet", tables / "train_digits.parquet")
    shutil.copyfile(f"{sf001}/test_digits.parquet", tables / "test_digits.parquet")
    spark.createDataFrame([("none", 42)], "set_name string, label int").write.parquet(str(tables / "label_sets.parquet"))
    rows = fits.cluster_each_label_set(spark, str(tables), out_dir=str(tmp_path / "o")).collect()
    assert rows == []


def test_approx_quartiles_have_bounded_rank_error(spark, sf001):
    import numpy as np

    import plain_impl as R

    cur, _ = R.curate(sf001)
    x = np.stack(cur[cur.split == "train"].features.values)
    n = len(x)
    for r in explore.approx_feature_quantiles(spark, sf001).collect():
        col = np.sort(x[:, r["pos"]])
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in col
            lo, hi = np.searchsorted(col, q, "left"), np.searchsorted(col, q, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
