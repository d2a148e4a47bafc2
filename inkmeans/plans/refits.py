"""When does a model need refitting?"""

from __future__ import annotations

import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.functions.arrays import to_matrix
from inkmeans.functions.timeparts import utc_month_start
from inkmeans.operators.kmeans import lloyd
from inkmeans.operators.period_fits import score_within, silhouettes_within, stats_within
from inkmeans.operators.storage import Persisted
from inkmeans.plans.common import K_RANGE, MAX_ROUNDS, SET_A, VECTOR_BYTES, best_k, train_subset

EPOCH = datetime.date(1970, 1, 1)


def backtest_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set a refitted as scans accumulate, and each month's new images scored with the old and the new model.

    A month's model is the best first-k fit of all images scanned by its end.
    ``previous_silhouette`` falling well below ``own_silhouette`` tells that the model in use needs refitting.
    """
    return backtest(train_subset(spark, tables_dir, SET_A, packed=True))


def backtest(images: DataFrame) -> DataFrame:
    """See ``backtest_by_month``; ``images`` has image_id, features and scanned_at."""
    spark = images.sparkSession
    month = F.unix_date(utc_month_start(F.col("scanned_at"))).alias("month")
    stored = Persisted(images.select("image_id", month, "features"), VECTOR_BYTES)
    points = stored.view
    try:
        n_new = {r.month: r["count"] for r in points.groupBy("month").count().orderBy("month").collect()}
        # The first rows of each month are enough to know the first rows up to any month.
        in_order = Window.partitionBy("month").orderBy("image_id")
        first = points.withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= max(K_RANGE)).collect()
        first.sort(key=lambda r: r.image_id)
        starts, n_total, total = {}, {}, 0
        for m, n in n_new.items():
            total += n
            n_total[m] = total
            rows = to_matrix(pa.array([r.features for r in first if r.month <= m][:max(K_RANGE)]), DIM)
            starts |= {(m, k): rows[:k] for k in K_RANGE if k <= total}
        seen = {name: (min(n_new), name[0]) for name in starts}
        fits = lloyd(points, starts, DIM, MAX_ROUNDS, measure=stats_within(seen, "month")) if starts else {}
        scores = silhouettes_within(points, fits, seen, "month", DIM)

        chosen, tried, latest = {}, {}, None
        for m in n_new:
            chosen[m] = best_k({k: score for (when, k), score in scores.items() if when == m})
            if latest is not None:
                tried[m, "previous"] = latest
            if chosen[m] is not None:
                latest = tried[m, "own"] = fits[m, chosen[m]].centres
        on_new = score_within(points, tried, {name: (name[0], name[0]) for name in tried}, "month", DIM)
    finally:
        stored.release()
    rows = [(EPOCH + datetime.timedelta(days=m), n, n_total[m], chosen[m], scores.get((m, chosen[m])),
             on_new.get((m, "own")), on_new.get((m, "previous"))) for m, n in n_new.items()]
    return spark.createDataFrame(rows, "month date, n_new bigint, n_total bigint, k int, silhouette double, "
                                       "own_silhouette double, previous_silhouette double")
