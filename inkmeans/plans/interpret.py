"""Jobs that interpret the baseline fit (first-k K-means of set b with k = 4).

Cluster numbers are arbitrary names: they are never compared with labels,
only cross-tabulated against them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans import DIM, GRID_WIDTH
from inkmeans.functions.timeparts import utc_week_start
from inkmeans.operators.kmeans import assign_rows
from inkmeans.plans.common import (
    SET_B, curated_split, baseline_fit,
)
from inkmeans.sources.tables import read_writers

ASSIGN_COLUMNS = ["image_id", "label", "cluster", "sq_dist"]


def baseline_rows(spark: SparkSession, tables_dir: str, keep: list[str] = (), with_silhouette: bool = False,
                   keep_columns: list[str] | None = None) -> DataFrame:
    """Final assignment of set b under the baseline fit: image_id, label, keep..., cluster, sq_dist[, a, b, s]."""
    fitted = baseline_fit(spark, tables_dir, keep_columns)
    fitted.release()
    return fitted.rows(["image_id", "label", *keep], with_silhouette=with_silhouette).drop("k")


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image of set b with its cluster in the baseline fit and squared distance to its centre."""
    return baseline_rows(spark, tables_dir).select(*ASSIGN_COLUMNS)


def row_silhouettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image of set b with its a, b and silhouette within the baseline fit."""
    return baseline_rows(spark, tables_dir, with_silhouette=True).select("image_id", "cluster", "a", "b", "silhouette")


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, share, cost and mean silhouette of every non-empty cluster of the baseline fit."""
    rows = baseline_rows(spark, tables_dir, with_silhouette=True)
    per = rows.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum("sq_dist").alias("cost"), F.avg("silhouette").alias("silhouette")
    )
    total = per.select(F.sum("n")).scalar()
    return per.select(
        "cluster", "n", (F.col("n") / total).alias("share"), "cost",
        (F.col("cost") / F.col("n")).alias("mean_sq_dist"), "silhouette",
    )


def contingency_of(rows: DataFrame) -> DataFrame:
    """(cluster, label, n, share_of_cluster, share_of_label) over labelled rows.

    The windows run over the aggregated table (clusters x classes rows), not
    over images.
    """
    counts = rows.filter(F.col("label").isNotNull()).groupBy("cluster", "label").agg(F.count("*").alias("n"))
    return counts.select(
        "cluster", "label", "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("cluster"))).alias("share_of_cluster"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("label"))).alias("share_of_label"),
    )


def purity_of(rows: DataFrame) -> DataFrame:
    """Majority label (ties to the smaller), its count and purity per cluster, plus overall purity."""
    counts = rows.filter(F.col("label").isNotNull()).groupBy("cluster", "label").agg(F.count("*").alias("n_label"))
    order = Window.partitionBy("cluster").orderBy(F.col("n_label").desc(), F.col("label").asc())
    ranked = counts.select(
        "cluster", "label", "n_label",
        F.sum("n_label").over(Window.partitionBy("cluster")).alias("n"),
        F.row_number().over(order).alias("rk"),
    ).filter("rk = 1")
    total = counts.select(F.sum("n_label")).scalar()
    return ranked.select(
        "cluster", "n", F.col("label").alias("majority_label"), F.col("n_label").alias("n_majority"),
        (F.col("n_label") / F.col("n")).alias("purity"),
        (F.sum("n_label").over(Window.partitionBy()) / total).alias("overall_purity"),
    )


def contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the baseline fit cross-tabulated against the true classes."""
    return contingency_of(baseline_rows(spark, tables_dir))


def purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster of the baseline fit named by its majority class, with its purity."""
    return purity_of(baseline_rows(spark, tables_dir))


def centroid_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each final centre of the baseline fit laid out as a 28 x 28 image, empty clusters included."""
    fitted = baseline_fit(spark, tables_dir)
    fitted.release()
    fit = next(iter(fitted.fits.values()))
    rows = [(j, [float(v) for v in c]) for j, c in enumerate(fit.centres)]
    centres = spark.createDataFrame(rows, "cluster int, centre array<double>")
    return centres.select("cluster", F.posexplode("centre").alias("pos", "value")).select(
        "cluster",
        (F.col("pos") / GRID_WIDTH).cast("int").alias("grid_row"),
        (F.col("pos") % GRID_WIDTH).cast("int").alias("grid_col"),
        "value",
    )


def centre_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared and plain Euclidean distance between every pair of final centres."""
    fitted = baseline_fit(spark, tables_dir)
    fitted.release()
    c = next(iter(fitted.fits.values())).centres
    rows = []
    for i in range(len(c)):
        for j in range(i + 1, len(c)):
            d = float(((c[i] - c[j]) ** 2).sum())
            rows.append((i, j, d, math.sqrt(d)))
    return spark.createDataFrame(rows, "cluster_a int, cluster_b int, sq_distance double, distance double")


def silhouette_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each true class of set b sits within the baseline fit's clusters."""
    rows = baseline_rows(spark, tables_dir, with_silhouette=True)
    return rows.groupBy("label").agg(
        F.count("*").alias("n"),
        F.avg("silhouette").alias("mean_silhouette"),
        (F.count_if(F.col("silhouette") > 0) / F.count("*")).alias("share_positive"),
        F.count_distinct("cluster").cast("int").alias("n_clusters"),
    )


def misassigned_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images of set b whose class differs from their cluster's majority class."""
    rows = baseline_rows(spark, tables_dir)
    # One row per cluster: a bounded (k rows) side, safe to broadcast.
    majority = F.broadcast(purity_of(rows).select("cluster", "majority_label"))
    return rows.join(majority, "cluster").filter(F.col("label") != F.col("majority_label")).select(
        "image_id", "label", "cluster", "majority_label", "sq_dist"
    )


def agreement_scores(pairs: list[tuple[int, int, int]]) -> tuple[int, float | None, float]:
    """(n, adjusted Rand index, normalised mutual information) from (cluster, label, n) counts."""
    n = sum(c for _, _, c in pairs)
    by_c: dict = {}
    by_l: dict = {}
    for cl, lb, c in pairs:
        by_c[cl] = by_c.get(cl, 0) + c
        by_l[lb] = by_l.get(lb, 0) + c

    def comb2(x):
        return x * (x - 1) / 2.0

    sum_ij = sum(comb2(c) for _, _, c in pairs)
    sum_a = sum(comb2(v) for v in by_c.values())
    sum_b = sum(comb2(v) for v in by_l.values())
    total = comb2(n)
    expected = sum_a * sum_b / total if total else 0.0
    denom = (sum_a + sum_b) / 2.0 - expected
    ari = None if denom == 0 else (sum_ij - expected) / denom

    def entropy(counts):
        return -sum((v / n) * math.log(v / n) for v in counts if v > 0)

    h_c, h_l = entropy(by_c.values()), entropy(by_l.values())
    mi = sum((c / n) * math.log((c * n) / (by_c[cl] * by_l[lb])) for cl, lb, c in pairs if c > 0)
    nmi = 1.0 if h_c == 0 and h_l == 0 else mi / ((h_c + h_l) / 2.0)
    return n, ari, nmi


def label_scores(rows: DataFrame) -> tuple[float | None, float | None, float | None]:
    """(overall purity, adjusted Rand index, normalised mutual information) of rows with ``cluster`` and ``label``.

    Only the contingency table reaches the driver: clusters x classes rows. All null without a labelled row.
    """
    table = [tuple(r) for r in rows.filter("label is not null").groupBy("cluster", "label").count().collect()]
    if not table:
        return None, None, None
    most: dict = {}
    for cluster, _, count in table:
        most[cluster] = max(count, most.get(cluster, 0))
    n, adjusted_rand, nmi = agreement_scores(table)
    return sum(most.values()) / n, adjusted_rand, nmi


def cluster_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted Rand index and normalised mutual information of the baseline fit against the classes.

    Both come from the contingency table, whose size is clusters x classes
    whatever the number of images, so it is totalled on the driver.
    """
    table = contingency_of(baseline_rows(spark, tables_dir)).select("cluster", "label", "n").collect()
    n, ari, nmi = agreement_scores([(r[0], r[1], r[2]) for r in table])
    return spark.createDataFrame([(n, ari, nmi)], "n bigint, adjusted_rand double, nmi double")


def _extremes(rows: DataFrame, nearest_first: bool, n: int, extra: list[str]) -> DataFrame:
    """First n rows of every cluster by sq_dist (ascending or descending), ties to the smaller id.

    ``row_number() <= n`` lets Spark cut every cluster to n rows per task
    before the shuffle (WindowGroupLimit), so a huge cluster never lands
    whole in one task.
    """
    dist = F.col("sq_dist").asc() if nearest_first else F.col("sq_dist").desc()
    w = Window.partitionBy("cluster").orderBy(dist, F.col("image_id").asc())
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "cluster", F.col("rank").cast("int").alias("rank"), "image_id", "label", "sq_dist", *extra
    )


def representative_images(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n images nearest each centre of the baseline fit."""
    return _extremes(baseline_rows(spark, tables_dir), True, n, [])


def outlier_images(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n images farthest from each centre of the baseline fit, with where each scan came from."""
    rows = baseline_rows(spark, tables_dir, keep=["source_uri"], keep_columns=["source_uri"])
    return _extremes(rows, False, n, ["source_uri"])


def holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated test images of classes 0, 1, 7, 8 assigned to the baseline fit's centres."""
    fitted = baseline_fit(spark, tables_dir)
    fitted.release()
    test = curated_split(spark, tables_dir, "test", labels=SET_B, packed=True)
    return assign_rows(test, fitted.fits, ["image_id", "label"], DIM).drop("k")


def assign_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out test images of classes 0, 1, 7, 8 with their nearest train-fitted centre."""
    return holdout_rows(spark, tables_dir).select(*ASSIGN_COLUMNS)


def holdout_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each cluster's majority class on test images agrees with its train majority."""
    test = purity_of(holdout_rows(spark, tables_dir)).select(
        "cluster", F.col("n").alias("n_test"), F.col("majority_label").alias("test_majority_label"),
        F.col("purity").alias("test_purity"),
    )
    train = purity_of(baseline_rows(spark, tables_dir)).select(
        "cluster", F.col("majority_label").alias("train_majority_label")
    )
    return test.join(train, "cluster", "left").select(
        "cluster", "n_test", "test_majority_label", "test_purity", "train_majority_label",
        (F.col("test_majority_label") == F.col("train_majority_label")).alias("agrees"),
    ).withColumn("agrees", F.coalesce("agrees", F.lit(False)))


def _with_writer_group(spark: SparkSession, tables_dir: str, per_writer: DataFrame) -> DataFrame:
    """Adds ``writer_group`` to rows totalled per writer; unknown writers and groups share 'unknown'.

    Images are totalled before this join, so a writer of very many images
    is one row in it.
    """
    writers = read_writers(spark, tables_dir).select("writer_id", F.lower(F.trim("writer_group")).alias("grp"))
    return per_writer.join(writers, "writer_id", "left").withColumn("writer_group", F.coalesce("grp", F.lit("unknown")))


def writer_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How writer groups spread over the baseline fit's clusters."""
    per_writer = baseline_rows(spark, tables_dir, keep=["writer_id"]).groupBy("cluster", "writer_id").agg(
        F.count("*").alias("n_images"))
    counts = _with_writer_group(spark, tables_dir, per_writer).groupBy("cluster", "writer_group").agg(
        F.sum("n_images").alias("n"), F.count("writer_id").alias("n_writers")
    )
    return counts.select(
        "cluster", "writer_group", "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("cluster"))).alias("share_of_cluster"),
        "n_writers",
    )


def silhouette_by_writer_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of each writer group's images within the baseline fit."""
    rows = baseline_rows(spark, tables_dir, keep=["writer_id"], with_silhouette=True)
    per_writer = rows.groupBy("writer_id").agg(F.count("*").alias("n_images"), F.sum("silhouette").alias("total"))
    return _with_writer_group(spark, tables_dir, per_writer).groupBy("writer_group").agg(
        F.sum("n_images").alias("n"), (F.sum("total") / F.sum("n_images")).alias("mean_silhouette")
    )


def cluster_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cluster of the baseline fit among set b images scanned in each ISO week."""
    rows = baseline_rows(spark, tables_dir, keep=["scanned_at"])
    counts = rows.groupBy(utc_week_start(F.col("scanned_at")).alias("week"), "cluster").agg(F.count("*").alias("n"))
    return counts.select(
        "week", "cluster", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("week"))).alias("share")
    )


def approx_silhouette_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Silhouette of the baseline fit estimated on a Bernoulli sample of its rows.

    Sampled rows are scored against the cluster sums of all rows, so the
    estimate is unbiased and exact when ``fraction`` is 1.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    fitted = baseline_fit(spark, tables_dir)
    try:
        fit = next(iter(fitted.fits.values()))
        n = int(fit.stats.counts.sum())
        sample = fitted.points if fraction == 1 else fitted.points.sample(fraction=fraction, seed=seed)
        scored = assign_rows(sample, fitted.fits, ["image_id"], DIM, with_silhouette=True)
        n_sampled, score = scored.agg(F.count("*"), F.avg("silhouette")).first()
    finally:
        fitted.release()
    if fit.stats.n_clusters < 2:
        score = None
    return spark.createDataFrame([(n, int(n_sampled), score)], "n bigint, n_sampled bigint, silhouette double")
