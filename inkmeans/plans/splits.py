"""A train and test split in which no writer and no repeated image stands on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans.operators.curate import sparse_images
from inkmeans.operators.linked import smallest_linked
from inkmeans.operators.storage import write_once
from inkmeans.plans.duplicates import VECTOR_KEYS, with_keys
from inkmeans.sources.tables import read_both_splits

# One image in seven is for testing.
TEST_ONE_IN = 7
_SLOT_BITS = 12


def image_groups(images: DataFrame) -> DataFrame:
    """Adds ``group_id``: the smallest image_id linked by equal ids, writers or non-blank pixels.

    Each writer's images are first represented by the smallest id among them,
    so that only links between writers are left to follow. ``images`` has
    image_id, writer_id, n_lit and the hashes of the lit pixels.
    """
    writers = images.filter("writer_id is not null").groupBy("writer_id").agg(F.min("image_id").alias("first_id"))
    named = write_once(images.join(writers, "writer_id", "left").withColumn(
        "first_id", F.coalesce("first_id", "image_id")))
    edges = None
    for keys, rows in ((["image_id"], named), (VECTOR_KEYS, named.filter("n_lit > 0"))):
        ends = rows.select(*keys, "first_id").distinct()
        lowest = ends.groupBy(*keys).agg(F.min("first_id").alias("low"), F.count("*").alias("n")).filter("n > 1")
        links = ends.join(lowest, keys).filter("first_id > low").select(F.col("first_id").alias("high"), "low")
        edges = links if edges is None else edges.unionByName(links)
    roots = smallest_linked(edges).select(F.col("high").alias("first_id"), F.col("low").alias("group_id"))
    return named.join(roots, "first_id", "left").withColumn("group_id", F.coalesce("group_id", "first_id")).drop("first_id")


def split_groups(groups: DataFrame, one_in: int = TEST_ONE_IN) -> DataFrame:
    """Adds ``new_split`` to ``groups`` (group_id, group_size): whole groups, about one row in ``one_in`` for testing.

    Groups stand in the order of a hash of their id, and the test split is the
    start of that order, cut where it comes closest to the wanted share. It can
    miss that share by half a group at most. Sizes are first added up per slot
    of the hash, so no task has to go through all groups.
    """
    placed = groups.withColumn("_hash", F.xxhash64("group_id")).withColumn("_slot", F.shiftright("_hash", 64 - _SLOT_BITS))
    everything = Window.partitionBy()
    slots = placed.groupBy("_slot").agg(F.sum("group_size").alias("_n")).select(
        "_slot", (F.sum("_n").over(everything.orderBy("_slot")) - F.col("_n")).alias("_start"),
        F.sum("_n").over(everything).alias("_total"))
    upto = F.col("_start") + F.sum("group_size").over(Window.partitionBy("_slot").orderBy("_hash", "group_id"))
    # There are at most 4,096 slots. A group is for testing if its middle lies within the wanted share.
    in_test = one_in * (2 * upto - F.col("group_size")) <= 2 * F.col("_total")
    return placed.join(F.broadcast(slots), "_slot").withColumn(
        "new_split", F.when(in_test, "test").otherwise("train")).select(*groups.columns, "new_split")


def split_by_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated image with its group of linked images and the side of the new split it is on."""
    images = with_keys(sparse_images(read_both_splits(spark, tables_dir))).select(
        "split", "image_id", "writer_id", "n_lit", *VECTOR_KEYS)
    grouped = image_groups(images).select("split", "image_id", "group_id")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(split_groups(sizes), "group_id").select(
        "split", "image_id", "group_id", "group_size", "new_split")
