"""Curation of delivered image tables into one dense, validated table.

Deliveries can repeat an image: byte-identical copies, the same row sent again
later, and later corrections with another label. Curation keeps one row per
(split, image_id) - the latest delivery, with ties broken by label and source -
validates its sparse vector, and densifies the valid ones. Invalid kept rows go
to a quarantine with the first reason that failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.functions.arrays import from_matrix, in_slices, pack_matrix, scatter_dense
from inkmeans.functions.vectors import clean_label, sparse_reason

CURATED_COLUMNS = ["image_id", "split", "label", "features", "writer_id", "scanned_at"]


def delivery_order() -> list:
    """Winner first: latest loaded_at, then a non-null label, the larger label, the smaller source."""
    return [
        F.col("loaded_at").desc(),
        F.col("label").isNull().asc(),
        F.col("label").desc(),
        F.col("source_uri").asc(),
    ]


def keep_latest(delivered: DataFrame) -> DataFrame:
    """One row per (split, image_id): the winning delivery.

    ``row_number() == 1`` over a window lets Spark plan a partial
    WindowGroupLimit before the shuffle, so repeated deliveries are cut down on
    the map side and only candidate winners cross the network. Keys are image
    ids, which are spread evenly; the bulk writer does not concentrate them.
    """
    w = Window.partitionBy("split", "image_id").orderBy(*delivery_order())
    return delivered.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def with_reason(kept: DataFrame) -> DataFrame:
    return kept.withColumn("reason", sparse_reason(F.col("features")))


def _densify_batches(packed: bool):
    convert = pack_matrix if packed else from_matrix

    def run(batches):
        import pyarrow as pa

        for batch in in_slices(batches):
            feats = batch.column("features")
            dense = scatter_dense(feats.field("indices"), feats.field("values"), DIM)
            names = [name for name in batch.schema.names if name != "features"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), convert(dense)], names=names + ["features"])

    return run


def densify_valid(valid: DataFrame, packed: bool = False) -> DataFrame:
    """Replace the sparse ``features`` struct of validated rows by a dense array<double>, or by packed bytes.

    Spark's higher-order functions can express the scatter, but they are
    interpreted per element; an Arrow batch scatter in NumPy measured about six
    times faster, and each task only touches its own partition.
    """
    others = [f for f in valid.schema.fields if f.name != "features"]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    out_schema += ", features binary" if packed else ", features array<double>"
    return valid.mapInArrow(_densify_batches(packed), out_schema)


def _valid_sparse(kept: DataFrame, labels=None, extra=()) -> DataFrame:
    valid = kept.filter(F.col("reason").isNull()).select(
        "image_id", "split", clean_label(F.col("label")).alias("label"),
        F.struct(F.col("features.indices").alias("indices"), F.col("features.values").alias("values")).alias("features"),
        "writer_id", "scanned_at", *extra,
    )
    return valid if labels is None else valid.filter(F.col("label").isin(sorted({int(x) for x in labels})))


def sparse_images(delivered: DataFrame, labels=None) -> DataFrame:
    """Curated images with their vectors left sparse, as (indices, values) in ``features``.

    For jobs that need labels or lit pixels only: nothing leaves the JVM, and
    columns a job doesn't use are dropped by the optimizer.
    """
    return _valid_sparse(with_reason(keep_latest(delivered)), labels)


def labelled_images(delivered: DataFrame, labels, keep_columns: list[str] | None = None, packed: bool = False) -> DataFrame:
    """Curated dense images of some classes only, as ``curate_images`` gives them.

    An image has the class of its winning delivery, so the vectors of deliveries
    with another label are never needed. They are left out before deliveries of
    an image are brought together.
    """
    wanted = clean_label(F.col("label")).isin(sorted({int(x) for x in labels}))
    kept = keep_latest(delivered.withColumn("features", F.when(wanted, F.col("features"))))
    return curate_kept(with_reason(kept), keep_columns, labels, packed)[0]


def curate_images(delivered: DataFrame, keep_columns: list[str] | None = None,
                  labels=None) -> tuple[DataFrame, DataFrame]:
    """Curated dense images and quarantined kept rows from delivered rows.

    ``delivered`` has the delivered columns plus ``split``. Returns
    (curated, quarantine). ``curated`` holds CURATED_COLUMNS plus any
    ``keep_columns`` (e.g. source_uri for provenance); ``quarantine`` holds the
    kept row as delivered with its ``reason``. With ``labels``, only curated
    images of those classes are produced: the class test runs on the winning
    delivery's cleaned label, before any vector is densified.
    """
    return curate_kept(with_reason(keep_latest(delivered)), keep_columns, labels)


def curate_kept(kept: DataFrame, keep_columns: list[str] | None = None, labels=None,
                packed: bool = False) -> tuple[DataFrame, DataFrame]:
    """As ``curate_images``, from winning deliveries with their ``reason``; vectors can be packed (``functions.arrays``)."""
    extra = list(keep_columns or [])
    quarantine = kept.filter(F.col("reason").isNotNull())
    curated = densify_valid(_valid_sparse(kept, labels, extra), packed).select(*CURATED_COLUMNS, *extra)
    return curated, quarantine
