"""Curation and exploration jobs over the delivered and curated image tables."""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans import DIM, GRID_WIDTH
from inkmeans.functions.vectors import REASONS, clean_label, first_nonzero, sparse_reason, vector_nonzero, vector_sum
from inkmeans.operators.curate import (CURATED_COLUMNS, curate_kept, densify_valid, keep_latest, sparse_images,
                                       with_reason)
from inkmeans.operators.storage import Persisted, write_once
from inkmeans.plans.common import SET_A, SET_B, curated_split
from inkmeans.session import output_dir
from inkmeans.sources.tables import read_both_splits, read_digits, read_writers


# ---------------------------------------------------------------- curation


def ingest_digit_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate both image tables and write ``curated`` and ``quarantine`` under ``out_dir``.

    A rerun overwrites both outputs. Returns the written curated table. The
    winning deliveries are stored, still sparse, so that both outputs share one
    reading and one shuffle of the deliveries.
    """
    target = output_dir(spark, "ingest", tables_dir, out_dir)
    kept = write_once(with_reason(keep_latest(read_both_splits(spark, tables_dir))))
    curated, quarantine = curate_kept(kept)
    curated.write.mode("overwrite").partitionBy("split").parquet(f"{target}/curated")
    quarantine.write.mode("overwrite").partitionBy("split").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/curated").select(*CURATED_COLUMNS)


def invalid_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows that fail vector validation, by split and first failing reason."""
    kept = keep_latest(read_both_splits(spark, tables_dir)).select(
        "split", sparse_reason(F.col("features")).alias("reason")
    )
    counts = kept.groupBy("split").agg(
        F.count("*").alias("kept"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    )
    stacked = counts.select(
        "split", "kept",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REASONS])).alias("r"),
    )
    return stacked.select(
        "split", F.col("r.reason").alias("reason"), F.col("r.n").alias("n"), (F.col("r.n") / F.col("kept")).alias("share")
    ).filter("n > 0")


def label_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: images without a usable kept label, relabelled and redelivered images, exact copies."""
    delivered = read_both_splits(spark, tables_dir)
    kept = keep_latest(delivered.select("split", "image_id", "label", "loaded_at", "source_uri")).select(
        "split", "image_id", F.col("label").alias("kept_label")
    )
    per_image = delivered.groupBy("split", "image_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("label").alias("n_labels")
    )
    images = per_image.join(kept, ["split", "image_id"]).groupBy("split").agg(
        F.count("*").alias("n_images"),
        F.count_if(F.col("kept_label").isNull()).alias("n_null_label"),
        F.count_if(F.col("kept_label").isNotNull() & clean_label(F.col("kept_label")).isNull()).alias("n_bad_label"),
        F.count_if(F.col("n_labels") >= 2).alias("n_relabelled"),
        F.count_if(F.col("n_rows") > 1).alias("n_redelivered"),
    )
    columns = [c for c in delivered.columns if c != "split"]
    copies = delivered.groupBy("split", *columns).count().groupBy("split").agg(
        F.sum(F.col("count") - 1).alias("n_exact_copies")
    )
    return images.join(copies, "split").select(
        "split", "n_images", "n_null_label", "n_bad_label", "n_relabelled", "n_redelivered", "n_exact_copies"
    )


def profile_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every delivered row per split, copies included."""
    return profile_rows(read_both_splits(spark, tables_dir))


def profile_rows(delivered: DataFrame) -> DataFrame:
    vals = F.col("features.values")
    finite = F.filter(vals, lambda v: ~F.isnan(v) & (F.abs(v) != float("inf")))
    lc = clean_label(F.col("label"))
    rows = delivered.select(
        "split", "image_id", lc.alias("clean_label"), F.col("label").isNull().alias("null_label"),
        sparse_reason(F.col("features")).isNotNull().alias("invalid"),
        F.col("features.size").alias("size"),
        F.array_min(finite).alias("vmin"), F.array_max(finite).alias("vmax"),
        F.when(F.col("features").isNotNull(), F.coalesce(F.size(F.filter(vals, lambda v: v != 0.0)), F.lit(0)))
        .alias("nnz"),
    )
    return rows.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("image_id").alias("n_ids"),
        F.count_distinct("clean_label").alias("n_classes"),
        F.count_if("null_label").alias("n_null_label"),
        F.count_if("invalid").alias("n_invalid"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.min("vmin").alias("min_value"),
        F.max("vmax").alias("max_value"),
        F.avg("nnz").alias("mean_nonzero"),
    )


# ---------------------------------------------------------------- subsets


def filter_labels_01(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set a: curated train images of classes 0 and 1."""
    return sparse_images(read_digits(spark, tables_dir, "train"), SET_A).select("image_id", "label")


def filter_labels_0871(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set b: curated train images of classes 0, 8, 7 and 1, taken from the full table."""
    return sparse_images(read_digits(spark, tables_dir, "train"), SET_B).select("image_id", "label")


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of set a: image id and pixel vector, with the label removed."""
    return curated_split(spark, tables_dir, "train", labels=SET_A).select("image_id", "features")


# ---------------------------------------------------------------- exploration


def preview_digits(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n curated train images with the smallest ids, with an ink summary."""
    first = sparse_images(read_digits(spark, tables_dir, "train")).orderBy("image_id").limit(n)
    return densify_valid(first).select(
        "image_id", "label",
        vector_nonzero(F.col("features")).alias("n_nonzero"),
        vector_sum(F.col("features")).alias("ink"),
        first_nonzero(F.col("features")).alias("first_value"),
    )


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated images per class over both splits, null label included, with shares."""
    counts = sparse_images(read_both_splits(spark, tables_dir)).groupBy("label").count()
    total = counts.select(F.sum("count")).scalar()
    return counts.select("label", F.col("count").alias("n"), (F.col("count") / total).alias("share"))


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class make-up of each split next to the same class's share in the other split."""
    counts = sparse_images(read_both_splits(spark, tables_dir)).groupBy("split", "label").count()
    shares = counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("split")))
    other = shares.select(
        F.when(F.col("split") == "train", "test").otherwise("train").alias("split"),
        "label", F.col("share").alias("share_other"),
    )
    return _balance(shares, other)


def _balance(shares: DataFrame, other: DataFrame) -> DataFrame:
    s = shares.alias("s")
    o = other.alias("o")
    joined = s.join(o, (F.col("s.split") == F.col("o.split")) & F.col("s.label").eqNullSafe(F.col("o.label")), "left")
    return joined.select(
        F.col("s.split").alias("split"), F.col("s.label").alias("label"), F.col("s.count").alias("n"),
        F.col("s.share").alias("share"), F.coalesce(F.col("o.share_other"), F.lit(0.0)).alias("share_other"),
    )


def pixel_stats(images: DataFrame, group_cols: list[str]) -> DataFrame:
    """Statistics of every pixel position per group of sparse ``images``: one row per (group..., pos).

    Columns: pos, n (images of the group), n_lit, mean, std, low and high. Only
    lit pixels are exploded, each image adding one row at position -1 to be
    counted by; the zeros follow from the number of images. Rows are combined
    inside each task, so the shuffle carries at most 785 rows per group and task.
    """
    lit = F.filter(F.arrays_zip(F.col("features.indices").alias("pos"), F.col("features.values").alias("v")),
                   lambda p: p["v"] != 0.0)
    marker = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(0.0).alias("v")))
    per_pos = (
        images.select(*group_cols, F.explode(F.concat(marker, lit)).alias("p")).groupBy(*group_cols, "p.pos")
        .agg(F.count("*").alias("n"), F.sum("p.v").alias("total"), F.var_pop("p.v").alias("var"),
             F.min("p.v").alias("low"), F.max("p.v").alias("high"))
    )
    grids = per_pos.groupBy(*group_cols).agg(
        F.max(F.when(F.col("pos") == -1, F.col("n"))).alias("n"),
        F.map_from_entries(F.collect_list(F.struct("pos", F.struct("n", "total", "var", "low", "high")))).alias("lit"),
    ).filter("n is not null")
    rows = grids.select(*group_cols, "n", "lit", F.explode(F.sequence(F.lit(0), F.lit(DIM - 1))).alias("pos")).select(
        *group_cols, "pos", "n", F.try_element_at("lit", "pos").alias("s"))
    n_lit = F.coalesce("s.n", F.lit(0))
    dark = F.col("n") - n_lit
    # Squared deviations of the lit pixels, plus those between lit pixels and zeros.
    spread = F.coalesce(F.col("s.var") * n_lit + F.col("s.total") ** 2 / n_lit * dark / F.col("n"), F.lit(0.0))
    return rows.select(
        *group_cols, "pos", "n", n_lit.alias("n_lit"),
        (F.coalesce("s.total", F.lit(0.0)) / F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("std"),
        F.when(dark > 0, 0.0).otherwise(F.col("s.low")).alias("low"), F.coalesce("s.high", F.lit(0.0)).alias("high"),
    )


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std, min, max and non-zero count of every pixel position over curated train images."""
    return pixel_stats(sparse_images(read_digits(spark, tables_dir, "train")), []).select(
        "pos", "mean", "std", F.col("low").alias("min_value"), F.col("high").alias("max_value"),
        F.col("n_lit").alias("n_nonzero"),
    )


def class_mean_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean image of every class as a 28 x 28 grid."""
    train = sparse_images(read_digits(spark, tables_dir, "train")).filter(F.col("label").isNotNull())
    return pixel_stats(train, ["label"]).select(
        "label",
        (F.col("pos") / GRID_WIDTH).cast("int").alias("grid_row"),
        (F.col("pos") % GRID_WIDTH).cast("int").alias("grid_col"),
        F.col("mean").alias("value"), "n",
    )


def ink_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ink (sum of intensities / 255) and lit pixels per image, averaged per split and class."""
    imgs = sparse_images(read_both_splits(spark, tables_dir)).select(
        "split", "label", vector_sum(F.col("features.values")).alias("ink"),
        vector_nonzero(F.col("features.values")).alias("nnz"),
    )
    return imgs.groupBy("split", "label").agg(
        F.count("*").alias("n"),
        F.avg(F.col("ink") / 255.0).alias("mean_ink"),
        F.avg("nnz").alias("mean_nonzero"),
        F.count_if(F.col("nnz") == 0).alias("blank"),
    )


def pixel_intensity_histogram(spark: SparkSession, tables_dir: str, width: float = 32.0) -> DataFrame:
    """Counts of pixel intensities in buckets of ``width`` per class, zeros included.

    Only non-zero pixels are exploded; the zeros of each image are added to
    bucket 0 from its non-zero count, so the shuffle carries no zero pixels.
    """
    train = sparse_images(read_digits(spark, tables_dir, "train")).select(
        "label", F.col("features.values").alias("pixels"), vector_nonzero(F.col("features.values")).alias("nnz")
    )
    lit_pixels = train.select("label", F.explode(F.filter("pixels", lambda v: v != 0.0)).alias("v")).select(
        "label", F.least(F.floor(F.col("v") / width), F.lit(int(255 // width))).cast("int").alias("bucket")
    ).groupBy("label", "bucket").agg(F.count("*").alias("n_pixels"))
    zeros = train.groupBy("label").agg(
        F.sum(DIM - F.col("nnz")).alias("n_pixels"), F.count("*").alias("n_images")
    )
    images = zeros.select("label", "n_images")
    both = lit_pixels.unionByName(zeros.select("label", F.lit(0).alias("bucket"), "n_pixels"))
    summed = both.groupBy("label", "bucket").agg(F.sum("n_pixels").alias("n_pixels")).filter("n_pixels > 0")
    joined = summed.join(images, summed["label"].eqNullSafe(images["label"])).select(
        summed["label"], "bucket", "n_pixels", (F.col("n_pixels") / (DIM * F.col("n_images"))).alias("share")
    )
    return joined.select("label", "bucket", F.col("n_pixels").cast("long").alias("n_pixels"), "share")


def split_feature_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and lit share of every pixel position in train versus test."""
    stats = pixel_stats(sparse_images(read_both_splits(spark, tables_dir)), ["split"])

    def of(split: str, value: Column) -> Column:
        return F.max(F.when(F.col("split") == split, value))

    lit_share = F.col("n_lit") / F.col("n")
    shifts = stats.groupBy("pos").agg(
        of("train", F.col("mean")).alias("mean_train"), of("test", F.col("mean")).alias("mean_test"),
        of("train", lit_share).alias("nonzero_train"), of("test", lit_share).alias("nonzero_test"),
    )
    return shifts.select(
        "pos", "mean_train", "mean_test", (F.col("mean_test") - F.col("mean_train")).alias("diff"),
        "nonzero_train", "nonzero_test",
    )


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pixel variance that the first n principal axes of curated train images capture, n = 1..784.

    Null in every row if the images don't vary; no images give no rows.
    """
    train = curated_split(spark, tables_dir, "train").select(array_to_vector("features").alias("features"))
    images = Persisted(train, DIM * 8)
    try:
        n = images.rows
        shares = PCA(k=DIM, inputCol="features").fit(images.view).explainedVariance.toArray() if n > 1 else [math.nan] * DIM
    finally:
        images.release()
    total, rows = 0.0, []
    for axis, share in enumerate(shares if n else [], 1):
        total += float(share)
        rows.append((axis, None if math.isnan(total) else min(total, 1.0)))
    return spark.createDataFrame(rows, "n_axes int, cumulative_share double")


def approx_feature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of every pixel position (rank error about 1/accuracy of the rows)."""
    train = curated_split(spark, tables_dir, "train")
    q = train.select(F.posexplode("features").alias("pos", "v")).groupBy("pos").agg(
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        F.col("pos").cast("int").alias("pos"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def writer_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated images per writer and split, and whether the writer is on file."""
    per_writer = sparse_images(read_both_splits(spark, tables_dir)).groupBy("writer_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count("*").alias("n"),
    )
    writers = read_writers(spark, tables_dir).select(
        "writer_id", F.lower(F.trim("writer_group")).alias("writer_group"), F.lit(True).alias("known")
    )
    # writers grows with the number of people, not images; the join is left to
    # Spark's size-based choice of broadcast or shuffle.
    joined = per_writer.join(writers, "writer_id", "left")
    return joined.select(
        "writer_id", "n_train", "n_test",
        (F.col("n") / per_writer.select(F.sum("n")).scalar()).alias("share"),
        F.coalesce("known", F.lit(False)).alias("known"),
        "writer_group",
    )


# ---------------------------------------------------------------- answer SQL
# DuckDB statements of the same results over the delivered tables (registered
# as views under their names). Tests compare the jobs above with them.

DELIVERED_SQL = """
delivered AS (
    SELECT image_id, label, features, writer_id, source_uri, scanned_at, loaded_at, 'train' AS split
    FROM train_digits
    UNION ALL
    SELECT image_id, label, features, writer_id, source_uri, scanned_at, loaded_at, 'test' AS split
    FROM test_digits
)"""

KEPT_SQL = DELIVERED_SQL + """,
kept AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY split, image_id
            ORDER BY loaded_at DESC, (label IS NULL) ASC, label DESC NULLS LAST, source_uri ASC) AS rk
        FROM delivered)
    WHERE rk = 1
),
checked AS (
    SELECT *, CASE
        WHEN features IS NULL THEN 'null_features'
        WHEN features.size IS NULL OR features.size <> 784 THEN 'bad_size'
        WHEN features.indices IS NULL OR struct_extract(features, 'values') IS NULL
            OR len(features.indices) <> len(struct_extract(features, 'values'))
            OR len(list_filter(features.indices, lambda i: i IS NULL OR i < 0 OR i > 783)) > 0 THEN 'bad_index'
        WHEN len(list_distinct(features.indices)) <> len(features.indices) THEN 'repeated_index'
        WHEN len(list_filter(struct_extract(features, 'values'),
            lambda v: v IS NULL OR isnan(v) OR isinf(v) OR v < 0 OR v > 255)) > 0 THEN 'bad_value'
    END AS reason
    FROM kept
)"""

CURATED_SQL = "WITH " + KEPT_SQL + """,
curated AS (
    SELECT image_id, split,
        CASE WHEN label IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN CAST(label AS INTEGER) END AS label,
        list_transform(range(784), lambda p: coalesce(
            struct_extract(features, 'values')[list_position(features.indices, p)], 0.0)) AS features,
        writer_id, scanned_at
    FROM checked WHERE reason IS NULL
)"""

INGEST_DIGIT_TABLES_SQL = CURATED_SQL + """
SELECT image_id, split, label, features, writer_id, scanned_at FROM curated"""

FILTER_LABELS_01_SQL = CURATED_SQL + """
SELECT image_id, label FROM curated WHERE split = 'train' AND label IN (0, 1)"""

FILTER_LABELS_0871_SQL = CURATED_SQL + """
SELECT image_id, label FROM curated WHERE split = 'train' AND label IN (0, 1, 7, 8)"""

SELECT_FEATURES_SQL = CURATED_SQL + """
SELECT image_id, features FROM curated WHERE split = 'train' AND label IN (0, 1)"""

CLASS_COUNTS_SQL = CURATED_SQL + """
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM curated GROUP BY label"""

CLASS_BALANCE_BY_SPLIT_SQL = CURATED_SQL + """,
shares AS (
    SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
    FROM curated GROUP BY split, label
)
SELECT s.split, s.label, s.n, s.share, coalesce(o.share, 0.0) AS share_other
FROM shares s LEFT JOIN shares o ON o.split <> s.split AND o.label IS NOT DISTINCT FROM s.label"""

INK_BY_LABEL_SQL = CURATED_SQL + """
SELECT split, label, count(*) AS n,
    avg(list_sum(features) / 255.0) AS mean_ink,
    avg(len(list_filter(features, lambda v: v <> 0))) AS mean_nonzero,
    count(*) FILTER (WHERE len(list_filter(features, lambda v: v <> 0)) = 0) AS blank
FROM curated GROUP BY split, label"""

PREVIEW_DIGITS_SQL = CURATED_SQL + """
SELECT image_id, label,
    CAST(len(list_filter(features, lambda v: v <> 0)) AS INTEGER) AS n_nonzero,
    list_sum(features) AS ink,
    list_filter(features, lambda v: v <> 0)[1] AS first_value
FROM curated WHERE split = 'train' ORDER BY image_id LIMIT 10"""

PROFILE_DIGITS_SQL = "WITH " + DELIVERED_SQL + """,
checked AS (
    SELECT *, CASE
        WHEN features IS NULL OR features.size IS NULL OR features.size <> 784
            OR features.indices IS NULL OR struct_extract(features, 'values') IS NULL
            OR len(features.indices) <> len(struct_extract(features, 'values'))
            OR len(list_filter(features.indices, lambda i: i IS NULL OR i < 0 OR i > 783)) > 0
            OR len(list_distinct(features.indices)) <> len(features.indices)
            OR len(list_filter(struct_extract(features, 'values'),
                lambda v: v IS NULL OR isnan(v) OR isinf(v) OR v < 0 OR v > 255)) > 0 THEN 1 ELSE 0 END AS invalid,
        list_filter(struct_extract(features, 'values'), lambda v: NOT isnan(v) AND NOT isinf(v)) AS finite
    FROM delivered
)
SELECT split, count(*) AS n_rows, count(DISTINCT image_id) AS n_ids,
    count(DISTINCT CASE WHEN label IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN label END) AS n_classes,
    count(*) FILTER (WHERE label IS NULL) AS n_null_label,
    CAST(sum(invalid) AS BIGINT) AS n_invalid,
    min(features.size) AS min_size, max(features.size) AS max_size,
    min(list_min(finite)) AS min_value, max(list_max(finite)) AS max_value,
    avg(CASE WHEN features IS NOT NULL THEN
        coalesce(len(list_filter(struct_extract(features, 'values'), lambda v: v <> 0)), 0) END) AS mean_nonzero
FROM checked GROUP BY split"""

INVALID_VECTOR_REPORT_SQL = "WITH " + KEPT_SQL + """
SELECT split, reason, count(*) AS n, count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY split) AS total FROM checked)
WHERE reason IS NOT NULL GROUP BY split, reason"""

LABEL_QUALITY_REPORT_SQL = "WITH " + KEPT_SQL + """,
per_image AS (
    SELECT split, image_id, count(*) AS n_rows, count(DISTINCT label) AS n_labels FROM delivered
    GROUP BY split, image_id
),
images AS (
    SELECT p.split, count(*) AS n_images,
        count(*) FILTER (WHERE k.label IS NULL) AS n_null_label,
        count(*) FILTER (WHERE k.label IS NOT NULL AND k.label NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)) AS n_bad_label,
        count(*) FILTER (WHERE p.n_labels >= 2) AS n_relabelled,
        count(*) FILTER (WHERE p.n_rows > 1) AS n_redelivered
    FROM per_image p JOIN kept k USING (split, image_id) GROUP BY p.split
),
copies AS (
    SELECT split, CAST(sum(c - 1) AS BIGINT) AS n_exact_copies FROM (
        SELECT split, count(*) AS c FROM delivered
        GROUP BY split, image_id, label, features, writer_id, source_uri, scanned_at, loaded_at)
    GROUP BY split
)
SELECT i.split, n_images, n_null_label, n_bad_label, n_relabelled, n_redelivered, n_exact_copies
FROM images i JOIN copies USING (split)"""

_PIXELS_SQL = """,
pixels AS (
    SELECT split, label, unnest(range(784)) AS pos, unnest(features) AS v FROM curated
)"""

FEATURE_STATS_SQL = CURATED_SQL + _PIXELS_SQL + """
SELECT CAST(pos AS INTEGER) AS pos, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    max(v) AS max_value, count(*) FILTER (WHERE v <> 0) AS n_nonzero
FROM pixels WHERE split = 'train' GROUP BY pos"""

CLASS_MEAN_GRID_SQL = CURATED_SQL + _PIXELS_SQL + """
SELECT label, CAST(pos // 28 AS INTEGER) AS grid_row, CAST(pos % 28 AS INTEGER) AS grid_col, avg(v) AS value,
    count(*) AS n
FROM pixels WHERE split = 'train' AND label IS NOT NULL GROUP BY label, pos"""

SPLIT_FEATURE_SHIFT_SQL = CURATED_SQL + _PIXELS_SQL + """
SELECT CAST(pos AS INTEGER) AS pos,
    avg(v) FILTER (WHERE split = 'train') AS mean_train,
    avg(v) FILTER (WHERE split = 'test') AS mean_test,
    avg(v) FILTER (WHERE split = 'test') - avg(v) FILTER (WHERE split = 'train') AS diff,
    avg(CASE WHEN v <> 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train') AS nonzero_train,
    avg(CASE WHEN v <> 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'test') AS nonzero_test
FROM pixels GROUP BY pos"""

PIXEL_INTENSITY_HISTOGRAM_SQL = CURATED_SQL + _PIXELS_SQL + """
SELECT label, CAST(least(floor(v / 32), 7) AS INTEGER) AS bucket, count(*) AS n_pixels,
    count(*) / (784.0 * any_value(n_images)) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY label) / 784 AS n_images FROM pixels WHERE split = 'train')
GROUP BY label, bucket"""

WRITER_CONTRIBUTION_SQL = CURATED_SQL + """
SELECT c.writer_id,
    count(*) FILTER (WHERE split = 'train') AS n_train,
    count(*) FILTER (WHERE split = 'test') AS n_test,
    count(*) / sum(count(*)) OVER () AS share,
    any_value(w.writer_id) IS NOT NULL AS known,
    any_value(lower(trim(w.writer_group))) AS writer_group
FROM curated c LEFT JOIN writers w ON w.writer_id = c.writer_id
GROUP BY c.writer_id"""
