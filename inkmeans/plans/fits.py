"""Jobs around the reproducible K-means fits: centres, sweeps over k, best k, costs."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.functions.vectors import is_finite_vector
from inkmeans.operators.kmeans import assign_rows, cluster_stats, fit_first_k
from inkmeans.operators.round_log import RoundLog
from inkmeans.operators.silhouette import group_silhouette, pairwise_group_silhouettes
from inkmeans.operators.storage import Persisted
from inkmeans.plans.common import (
    K_RANGE, LABEL_SETS, MAX_ROUNDS, SET_A, SET_B, SubsetFit, best_k, centres_frame, curated_split, baseline_fit,
    input_fingerprint, train_subset, train_subset_fit,
)
from inkmeans.session import output_dir
from inkmeans.sources.tables import SPLIT_TABLES, read_embeddings, read_label_sets, table_path

HOLDOUT_SCHEMA = "k int, n_clusters int, test_silhouette double, train_silhouette double, chosen boolean"


def silhouettes(fitted: SubsetFit, key_cols: list[str] = ()) -> dict[int, float | None]:
    """Mean row silhouette of the final assignment of every fitted k (one Spark job)."""
    usable = {k: f for k, f in fitted.fits.items() if f.stats.n_clusters >= 2}
    scores: dict[int, float | None] = {k: None for k in fitted.fits}
    if usable:
        sub = SubsetFit(fitted.points, usable)
        for r in sub.rows(list(key_cols), with_silhouette=True).groupBy("k").agg(F.avg("silhouette")).collect():
            scores[r[0]] = r[1]
    return scores


def sweep_table(fitted: SubsetFit) -> list[tuple]:
    """(k, n_clusters, cost, silhouette) for every fitted k, in k order."""
    scores = silhouettes(fitted)
    return [(k, f.stats.n_clusters, f.stats.cost, scores[k]) for k, f in sorted(fitted.fits.items())]


def fit_kmeans_first_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline fit: four centres of set b from the four smallest image ids, then Lloyd."""
    fitted = baseline_fit(spark, tables_dir)
    try:
        return centres_frame(spark, fitted.fits)
    finally:
        fitted.release()


def sweep_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-k fits of set a for k = 2..10, each scored by cost and silhouette."""
    fitted = train_subset_fit(spark, tables_dir, SET_A, K_RANGE)
    try:
        rows = sweep_table(fitted)
    finally:
        fitted.release()
    return spark.createDataFrame(rows, "k int, n_clusters int, cost double, silhouette double")


def sweep_k_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each k's train-fitted centres of set a scored on the test images of its classes.

    ``chosen`` marks the k that the train silhouettes pick; test images move no
    centre and have no say in the choice.
    """
    fitted = train_subset_fit(spark, tables_dir, SET_A, K_RANGE)
    try:
        train_scores = silhouettes(fitted)
    finally:
        fitted.release()
    if not fitted.fits:
        return spark.createDataFrame([], HOLDOUT_SCHEMA)
    test = Persisted(curated_split(spark, tables_dir, "test", labels=SET_A, packed=True), DIM * 8)
    try:
        stats = cluster_stats(test.view, {k: fit.centres for k, fit in fitted.fits.items()}, DIM)
        held = {k: replace(fit, stats=stats[k]) for k, fit in fitted.fits.items()}
        test_scores = silhouettes(SubsetFit(test.view, held))
    finally:
        test.release()
    chosen = best_k(train_scores)
    rows = [(k, stats[k].n_clusters, test_scores[k], train_scores[k], k == chosen) for k in sorted(held)]
    return spark.createDataFrame(rows, HOLDOUT_SCHEMA)


def best_k_per_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For set a and set b: the k in 2..10 with the highest silhouette, and its cost."""
    out = []
    for name in ("a", "b"):
        fitted = train_subset_fit(spark, tables_dir, LABEL_SETS[name], K_RANGE)
        try:
            table = sweep_table(fitted)
        finally:
            fitted.release()
        scores = {k: s for k, _, _, s in table}
        k = best_k(scores)
        if k is not None:
            cost = next(c for kk, _, c, _ in table if kk == k)
            out.append((name, k, scores[k], cost))
    return spark.createDataFrame(out, "set_name string, k int, silhouette double, cost double")


def cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances of the baseline fit."""
    fitted = baseline_fit(spark, tables_dir)
    try:
        fit = next(iter(fitted.fits.values()))
        n = int(fit.stats.counts.sum())
        row = (fit.k, n, fit.stats.cost, fit.stats.cost / n)
    finally:
        fitted.release()
    return spark.createDataFrame([row], "k int, n bigint, cost double, mean_cost double")


def elbow_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of the first-k fits of set b for k = 2..10 and the relative drop from k - 1."""
    fitted = train_subset_fit(spark, tables_dir, SET_B, K_RANGE)
    try:
        costs = {k: f.stats.cost for k, f in fitted.fits.items()}
    finally:
        fitted.release()
    rows = []
    for k in sorted(costs):
        before = costs.get(k - 1)
        drop = None if before is None or before == 0 else (before - costs[k]) / before
        rows.append((k, costs[k], drop))
    return spark.createDataFrame(rows, "k int, cost double, drop double")


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the baseline fit's final assignment of set b."""
    fitted = baseline_fit(spark, tables_dir)
    try:
        fit = next(iter(fitted.fits.values()))
        score = silhouettes(fitted)[fit.k]
        row = (fit.k, int(fit.stats.counts.sum()), score)
    finally:
        fitted.release()
    return spark.createDataFrame([row], "k int, n bigint, silhouette double")


def is_best_flags(scores: dict[int, float | None]) -> dict[int, bool]:
    winner = best_k(scores)
    return {k: k == winner for k in scores}


def label_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the true classes of set a and set b, as a baseline for fitted clusters."""
    rows = []
    for name in ("a", "b"):
        points = train_subset(spark, tables_dir, LABEL_SETS[name], packed=True)
        n, n_classes, score = group_silhouette(points, "label", list(LABEL_SETS[name]), DIM)
        rows.append((name, n, n_classes, score))
    return spark.createDataFrame(rows, "set_name string, n bigint, n_classes int, silhouette double")


def class_pair_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of classes ranked by the silhouette of their train images with the class as cluster."""
    train = curated_split(spark, tables_dir, "train", packed=True).filter(F.col("label").isNotNull())
    pairs = pairwise_group_silhouettes(train, "label", list(range(10)), DIM)
    ranked = pairs.select(
        F.col("group_1").cast("int").alias("label_1"), F.col("group_2").cast("int").alias("label_2"),
        "n", "silhouette",
    )
    # 45 rows at most: one window over the pair table.
    return ranked.withColumn("rank", F.rank().over(Window.orderBy(F.col("silhouette").desc())).cast("int"))


def overall_purity(fitted: SubsetFit, k: int) -> float | None:
    """Sum of majority counts over labelled rows for the fit of k (majority ties to the smaller label)."""
    sub = SubsetFit(fitted.points, {k: fitted.fits[k]})
    counts = sub.rows(["image_id", "label"]).filter(F.col("label").isNotNull()).groupBy("cluster", "label").count()
    table = counts.collect()
    best: dict = {}
    for r in table:
        c, lb, n = r["cluster"], r["label"], r["count"]
        if c not in best or n > best[c][1] or (n == best[c][1] and lb < best[c][0]):
            best[c] = (lb, n)
    total = sum(r["count"] for r in table)
    return None if total == 0 else sum(n for _, n in best.values()) / total


def compare_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set a next to set b: size, classes, true-class silhouette, best k, its silhouette and purity."""
    out = []
    for name in ("a", "b"):
        labels = LABEL_SETS[name]
        points = train_subset(spark, tables_dir, labels, packed=True)
        n, n_classes, label_score = group_silhouette(points, "label", list(labels), DIM)
        fitted = train_subset_fit(spark, tables_dir, labels, K_RANGE)
        try:
            scores = silhouettes(fitted)
            k = best_k(scores)
            purity = overall_purity(fitted, k) if k is not None else None
        finally:
            fitted.release()
        out.append((name, n, n_classes, label_score, k, None if k is None else scores[k], purity))
    return spark.createDataFrame(
        out,
        "set_name string, n bigint, n_classes int, label_silhouette double, best_k int, "
        "best_silhouette double, overall_purity double",
    )


def cluster_each_label_set(spark: SparkSession, tables_dir: str, set_name: str | None = None,
                           ks: list[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """First-k sweep for every class set of label_sets (or one), marking each set's best k.

    Writes the score table and, per set, the best fit's centres and assignment
    under ``out_dir``.
    """
    ks = list(ks or K_RANGE)
    sets = read_label_sets(spark, tables_dir)
    if set_name is not None:
        sets = sets.filter(F.col("set_name") == set_name)
    # label_sets names a handful of small class lists; bounded by sets x classes.
    members: dict[str, list[int]] = {}
    for r in sets.distinct().collect():
        members.setdefault(r["set_name"], []).append(int(r["label"]))
    target = output_dir(spark, "label_set_sweeps", tables_dir, out_dir)
    rows = []
    for name in sorted(members):
        fitted = train_subset_fit(spark, tables_dir, members[name], ks)
        try:
            if not fitted.fits:
                continue
            n = int(next(iter(fitted.fits.values())).stats.counts.sum())
            scores = silhouettes(fitted)
            flags = is_best_flags(scores)
            for k, f in sorted(fitted.fits.items()):
                rows.append((name, k, n, f.stats.cost, scores[k], flags[k]))
            winner = best_k(scores)
            if winner is not None:
                best = {winner: fitted.fits[winner]}
                centres_frame(spark, best).write.mode("overwrite").parquet(f"{target}/centres/set_name={name}")
                SubsetFit(fitted.points, best).rows(["image_id"]).drop("k").write.mode("overwrite").parquet(
                    f"{target}/assignment/set_name={name}"
                )
        finally:
            fitted.release()
    scores_df = spark.createDataFrame(
        rows, "set_name string, k int, n bigint, cost double, silhouette double, is_best boolean"
    )
    scores_df.write.mode("overwrite").parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def embedding_sweep(spark: SparkSession, tables_dir: str, labels, dim: int = 64, rounds: int = 5) -> DataFrame:
    """First-k sweep over the labelled embedding vectors of ``labels`` for k = 2..10, exactly ``rounds`` rounds."""
    emb = read_embeddings(spark, tables_dir).select(
        F.col("vec_id").alias("image_id"), "label",
        F.col("embedding").cast("array<double>").alias("features"),
    )
    points = emb.filter(F.col("label").isin(list(labels)) & is_finite_vector(F.col("features"), dim))
    stored = Persisted(points, dim * 8)
    data = stored.view
    try:
        fits = fit_first_k(data, K_RANGE, ["image_id"], dim, rounds, stop_early=True, persist=False)
        fitted = SubsetFit(data, fits)
        usable = {k: f for k, f in fits.items() if f.stats.n_clusters >= 2}
        scores = {k: None for k in fits}
        if usable:
            scored = assign_rows(data, usable, ["image_id"], dim, with_silhouette=True)
            for r in scored.groupBy("k").agg(F.avg("silhouette")).collect():
                scores[r[0]] = r[1]
        flags = is_best_flags(scores)
        rows = [(k, f.stats.n_clusters, f.stats.cost, scores[k], flags[k]) for k, f in sorted(fitted.fits.items())]
    finally:
        stored.release()
    return spark.createDataFrame(rows, "k int, n_clusters int, cost double, silhouette double, is_best boolean")


def embedding_cluster_sweep_01(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part (a) sweep over the shared embedding vectors labelled 0 or 1."""
    return embedding_sweep(spark, tables_dir, SET_A)


def embedding_cluster_sweep_0871(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part (b) sweep over the shared embedding vectors labelled 0, 1, 7 or 8."""
    return embedding_sweep(spark, tables_dir, SET_B)


def resume_k_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   ks: list[int] | None = None) -> DataFrame:
    """The set a sweep, recorded k by k so a stopped run resumes without refitting finished k.

    All unfinished k advance together; each k is written as its own Parquet
    folder ``k=<k>`` the moment its fit settles (a committed write leaves a
    ``_SUCCESS`` marker, so a crash mid-write leaves only that k to redo). A
    rerun lists the committed k and fits only the rest, each from the last round
    that was logged. Results are kept under a
    fingerprint of the input files, so new or changed files start a new sweep.
    """
    ks = list(ks or K_RANGE)
    target = output_dir(spark, "resume_sweep", tables_dir, out_dir)
    scores_dir = sweep_scores_dir(spark, tables_dir, target)
    rounds_dir = f"{target}/rounds/{scores_dir.rsplit('/', 1)[1]}"
    done = recorded_ks(spark, scores_dir)
    todo = [k for k in ks if k not in done]
    if todo:
        stored = Persisted(train_subset(spark, tables_dir, SET_A, packed=True), DIM * 8)
        data = stored.view

        def record(finished: dict) -> None:
            scores = silhouettes(SubsetFit(data, finished))
            for k, fit in finished.items():
                row = [(fit.stats.n_clusters, fit.stats.cost, scores[k])]
                spark.createDataFrame(row, "n_clusters int, cost double, silhouette double").coalesce(1).write.mode(
                    "overwrite"
                ).parquet(f"{scores_dir}/k={k}")

        log = RoundLog(spark, rounds_dir)
        try:
            fit_first_k(data, todo, ["image_id"], DIM, MAX_ROUNDS, persist=False, on_finished=record, log=log)
        finally:
            stored.release()
    if not recorded_ks(spark, scores_dir):
        return spark.createDataFrame([], "k int, n_clusters int, cost double, silhouette double")
    result = spark.read.parquet(scores_dir)
    return result.filter(F.col("k").isin(ks)).select(
        F.col("k").cast("int").alias("k"), "n_clusters", "cost", "silhouette"
    )


def sweep_scores_dir(spark: SparkSession, tables_dir: str, target: str) -> str:
    """Folder of the recorded sweep over the train table as it is now."""
    files = input_fingerprint(spark, [table_path(tables_dir, SPLIT_TABLES["train"])])[1]
    return f"{target}/scores/{hashlib.sha1(repr(files).encode()).hexdigest()[:16]}"


def recorded_ks(spark: SparkSession, path: str) -> set[int]:
    """k values whose result folder holds a committed Parquet write."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(conf)
    if not fs.exists(hp):
        return set()
    out = set()
    for st in fs.listStatus(hp):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("k=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.add(int(name[2:]))
    return out
