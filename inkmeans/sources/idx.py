"""Labelled images from pairs of binary IDX files.

Pair NAME consists of ``NAME-images-idx3-ubyte`` and ``NAME-labels-idx1-ubyte``.
Both start with 32-bit numbers, highest byte first: a format number and a count,
and for images also the height and width. One byte per pixel or label follows.

Tasks read the headers first. Sound pairs are then cut into ranges of images,
and each task reads only the bytes of its own ranges, so one large file keeps
many tasks busy and no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.functions.arrays import from_matrix
from inkmeans.functions.files import open_place
from inkmeans.operators.storage import write_once

IMAGE_FORMAT, LABEL_FORMAT = 2051, 2049
IMAGE_HEADER, LABEL_HEADER = 16, 8
IMAGES_PER_BATCH = 1024


def _read(path: str, start: int, length: int) -> bytes:
    """Bytes of a file from ``start``; fewer than ``length`` where the file ends."""
    system, place = open_place(path)
    with system.open_input_file(place) as file:
        file.seek(start)
        return file.read(length)


def _read_headers(batches):
    import pyarrow as pa

    for batch in batches:
        heads = [
            pa.array([None if size is None else _read(path, 0, min(size, length))
                      for path, size in zip(batch.column(f"{kind}_path").to_pylist(),
                                            batch.column(f"{kind}_bytes").to_pylist(), strict=True)], pa.binary())
            for kind, length in (("image", IMAGE_HEADER), ("label", LABEL_HEADER))
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, *heads], names=[*batch.schema.names, "image_head", "label_head"])


def _number(head: str, place: int) -> Column:
    """The 32-bit number at ``place`` (from 0) of a header."""
    return F.conv(F.hex(F.substring(head, 4 * place + 1, 4)), 16, 10).cast("bigint")


def inspect_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pair in ``folder``: its files, what their headers say, and ``reason``, null for a sound pair.

    Spark lists no empty files, so a file without a single byte counts as missing.
    """
    name = r"([^/]*)-(image|label)s-idx[13]-ubyte$"
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*{images-idx3,labels-idx1}-ubyte").load(folder)
        .select("path", "length", F.regexp_extract("path", name, 1).alias("pair"), F.regexp_extract("path", name, 2).alias("kind"))
    )
    pairs = files.groupBy("pair").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(column))).alias(alias)
        for kind in ("image", "label") for column, alias in (("path", f"{kind}_path"), ("length", f"{kind}_bytes"))
    ])
    headed = pairs.mapInArrow(
        _read_headers, "pair string, image_path string, image_bytes bigint, label_path string, label_bytes bigint, "
                       "image_head binary, label_head binary")
    numbers = headed.select(
        "pair", "image_path", "image_bytes", "label_path", "label_bytes",
        _number("image_head", 0).alias("image_format"), _number("image_head", 1).alias("n_images"),
        F.try_multiply(_number("image_head", 2), _number("image_head", 3)).alias("n_pixels"),
        _number("label_head", 0).alias("label_format"), _number("label_head", 1).alias("n_labels"),
    )
    # A header can claim any size, so the product may not fit a bigint; then it matches no file.
    pixels = F.coalesce(F.try_multiply("n_images", "n_pixels"), F.lit(-1))
    return numbers.withColumn(
        "reason",
        F.when(F.col("image_path").isNull(), "no_image_file")
        .when(F.col("label_path").isNull(), "no_label_file")
        .when((F.col("image_bytes") < IMAGE_HEADER) | (F.col("label_bytes") < LABEL_HEADER), "short_header")
        .when(F.col("image_format") != IMAGE_FORMAT, "image_format")
        .when(F.col("label_format") != LABEL_FORMAT, "label_format")
        .when(pixels != F.col("image_bytes") - IMAGE_HEADER, "image_length")
        .when(F.col("n_labels") != F.col("label_bytes") - LABEL_HEADER, "label_length")
        .when(F.col("n_images") != F.col("n_labels"), "counts_differ"),
    )


def _read_ranges(batches):
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for part in batch.to_pylist():
            width = part["n_pixels"]
            for first in range(part["first"], part["after"], IMAGES_PER_BATCH):
                n = min(IMAGES_PER_BATCH, part["after"] - first)
                pixels = np.frombuffer(_read(part["image_path"], IMAGE_HEADER + first * width, n * width), np.uint8)
                labels = np.frombuffer(_read(part["label_path"], LABEL_HEADER + first, n), np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["pair"]] * n), pa.array(np.arange(first, first + n)), pa.array(labels.astype(np.int32)),
                     from_matrix(pixels.reshape(n, width).astype(np.float64))],
                    names=["pair", "position", "label", "features"])


def load_idx(spark: SparkSession, folder: str, quarantine_path: str, images_per_task: int = 10_000) -> DataFrame:
    """Images of all sound pairs in ``folder``: pair, position (from 0), label, features.

    Pairs that are not sound give no rows. They are written to
    ``quarantine_path`` with the first reason found, replacing what an earlier
    load left there.
    """
    pairs = write_once(inspect_pairs(spark, folder))
    pairs.filter("reason is not null").write.mode("overwrite").parquet(quarantine_path)
    ranges = pairs.filter("reason is null and n_images > 0 and n_pixels > 0").select(
        "pair", "image_path", "label_path", "n_pixels", "n_images",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_images") - 1, F.lit(images_per_task).cast("bigint"))).alias("first"),
    ).withColumn("after", F.least("n_images", F.col("first") + images_per_task))
    # Rows here are tiny but stand for much reading, so their number sets the number of tasks.
    spread = ranges.drop("n_images").repartition(max(ranges.count(), 1))
    return spread.mapInArrow(_read_ranges, "pair string, position bigint, label int, features array<double>")
