"""Shared building blocks of the jobs: curated images, class subsets, the standard fits."""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.operators.curate import curate_images, curate_kept, keep_latest, labelled_images, with_reason
from inkmeans.operators.kmeans import Fit, assign_rows, fit_first_k
from inkmeans.operators.storage import Persisted
from inkmeans.sources.tables import SPLIT_TABLES, read_both_splits, read_digits, table_path

# The two class subsets studied side by side: set a and set b.
SET_A = (0, 1)
SET_B = (0, 1, 7, 8)
LABEL_SETS = {"a": SET_A, "b": SET_B}
K_RANGE = list(range(2, 11))
BASELINE_K = 4
MAX_ROUNDS = 20
# Bytes of one dense image vector, for sizing partitions of persisted inputs.
VECTOR_BYTES = DIM * 8


def curated_images(spark: SparkSession, tables_dir: str, keep_columns: list[str] | None = None) -> DataFrame:
    """Curated dense images of both splits (see ``operators.curate``)."""
    return curate_images(read_both_splits(spark, tables_dir), keep_columns)[0]


def quarantined_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate_images(read_both_splits(spark, tables_dir))[1]


def curated_split(spark: SparkSession, tables_dir: str, split: str, keep_columns: list[str] | None = None,
                  labels=None, packed: bool = False) -> DataFrame:
    """Curated images of one split (optionally of some classes only).

    Curation runs on that split's table alone: the other table is never
    scanned, and class selection happens before vectors are densified. Packed
    vectors suit whatever reads them with ``to_matrix``, such as all fits.
    """
    delivered = read_digits(spark, tables_dir, split)
    if labels is None:
        return curate_kept(with_reason(keep_latest(delivered)), keep_columns, packed=packed)[0]
    return labelled_images(delivered, labels, keep_columns, packed)


def class_subset(images: DataFrame, labels) -> DataFrame:
    """Rows whose label is one of ``labels``; null labels drop out, label order is irrelevant."""
    return images.filter(F.col("label").isin(sorted({int(x) for x in labels})))


def train_subset(spark: SparkSession, tables_dir: str, labels, keep_columns: list[str] | None = None,
                 packed: bool = False) -> DataFrame:
    return curated_split(spark, tables_dir, "train", keep_columns, labels, packed)


@dataclass
class SubsetFit:
    """A subset, its first-k fits and the means to tag its rows.

    ``points`` is the materialised, cached copy the fits read while it is held;
    after ``release`` it falls back to ``source``, the subset's own lineage, so
    DataFrames built afterwards stay valid.
    """

    points: DataFrame
    fits: dict[int, Fit]
    stored: Persisted | None = None
    source: DataFrame | None = None

    def rows(self, key_cols: list[str] = ("image_id", "label"), with_silhouette: bool = False) -> DataFrame:
        return assign_rows(self.points, self.fits, list(key_cols), DIM, with_silhouette=with_silhouette)

    def release(self) -> None:
        if self.stored is not None:
            self.stored.release()
            self.stored = None
            if self.source is not None:
                self.points = self.source


# Fitted models (centres and final-assignment stats, at most sum(k) x dim numbers each)
# keyed by the fingerprint of the input files and the fit parameters, so the many
# reports built on one fit reuse it instead of refitting. Bounded in size.
_FIT_MEMO: dict[tuple, dict[int, Fit]] = {}
_FIT_MEMO_SIZE = 32


def input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, modification time, length) of every file at any depth under ``paths``, via the Hadoop FS."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        files = fs.listFiles(hp, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getModificationTime(), st.getLen()))
    return (spark.sparkContext.applicationId, tuple(sorted(out)))


def fit_subset(points: DataFrame, ks: list[int], max_rounds: int = MAX_ROUNDS, order_cols=("image_id",),
               stop_early: bool = True, memo_key: tuple | None = None) -> SubsetFit:
    """Persist ``points`` and fit first-k K-means for every k in ``ks`` not above its row count.

    Only the order columns and the features reach the fit, so labels never
    influence the centres or the choice of k. With ``memo_key`` (which must
    identify the input data) an earlier identical fit is reused.
    """
    key = None if memo_key is None else (memo_key, tuple(ks), max_rounds, tuple(order_cols), stop_early)
    if key is not None and key in _FIT_MEMO:
        return SubsetFit(points, copy.deepcopy(_FIT_MEMO[key]))
    stored = Persisted(points, VECTOR_BYTES)
    fits = fit_first_k(stored.view, ks, list(order_cols), DIM, max_rounds, stop_early=stop_early, persist=False)
    if key is not None:
        if len(_FIT_MEMO) >= _FIT_MEMO_SIZE:
            _FIT_MEMO.pop(next(iter(_FIT_MEMO)))
        _FIT_MEMO[key] = copy.deepcopy(fits)
    return SubsetFit(stored.view, fits, stored, points)


def train_subset_fit(spark: SparkSession, tables_dir: str, labels, ks: list[int], max_rounds: int = MAX_ROUNDS,
                     keep_columns: list[str] | None = None) -> SubsetFit:
    """First-k fits of the curated train images of ``labels`` for every k in ``ks``."""
    points = train_subset(spark, tables_dir, labels, keep_columns, packed=True)
    key = (input_fingerprint(spark, [table_path(tables_dir, t) for t in SPLIT_TABLES.values()]),
           "train", tuple(sorted({int(x) for x in labels})))
    return fit_subset(points, ks, max_rounds, memo_key=key)


def baseline_fit(spark: SparkSession, tables_dir: str, keep_columns: list[str] | None = None) -> SubsetFit:
    """First-k fit of set b with k = 4, up to 20 rounds: the fit most reports interpret."""
    fitted = train_subset_fit(spark, tables_dir, SET_B, [BASELINE_K], keep_columns=keep_columns)
    if BASELINE_K not in fitted.fits:
        fitted.release()
        raise ValueError(f"set b needs at least {BASELINE_K} rows")
    return fitted


def centres_frame(spark: SparkSession, fits: dict[int, Fit], with_k: bool = False) -> DataFrame:
    """One row per (k,) cluster: n, centre, cost - from the stats of the final assignment."""
    rows = []
    for k, fit in sorted(fits.items()):
        for j, centre in enumerate(fit.centres):
            row = (int(j), int(fit.stats.counts[j]), [float(v) for v in centre], float(fit.stats.costs[j]))
            rows.append(((int(k),) + row) if with_k else row)
    schema = "cluster int, n bigint, centre array<double>, cost double"
    if with_k:
        schema = "k int, " + schema
    return spark.createDataFrame(rows, schema)


def best_k(scores: dict[int, float | None]) -> int | None:
    """k with the highest score; null scores are skipped and ties go to the smaller k."""
    best = None
    for k in sorted(scores):
        s = scores[k]
        if s is None or (isinstance(s, float) and np.isnan(s)):
            continue
        if best is None or s > scores[best]:
            best = k
    return best
