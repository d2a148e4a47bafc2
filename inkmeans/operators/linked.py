"""Groups of rows that are linked by shared keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.operators.storage import Persisted, write_once

_EDGE_BYTES = 16


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (high, low) with every ``high`` and its other ends hung on its smallest end."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("root").alias("low"))).filter("high > low").distinct()


def _around(edges: DataFrame) -> DataFrame:
    """``edges`` (high, low) with every larger neighbour of a node hung on the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("near")).select(
        "high", F.least("high", "near").alias("root"))
    return both.filter("low > high").join(smallest, "high").select(
        F.col("low").alias("high"), F.col("root").alias("low")).distinct()


def smallest_linked(edges: DataFrame) -> DataFrame:
    """(high, low): every node of ``edges`` but the smallest of its group, with that smallest node.

    ``edges`` has bigint columns ``high`` > ``low``. Every round hangs nodes on
    the smallest node near them until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest chain. Rounds are
    written out, so the plan stays short and a lost executor costs one round.
    """
    mark = [F.count("*"), F.bit_xor(F.xxhash64("high", "low"))]
    held = Persisted(edges.distinct(), _EDGE_BYTES)
    seen = held.view.agg(*mark).first()
    while True:
        after = Persisted(_to_smallest(_around(held.view)), _EDGE_BYTES)
        held.release()
        held, before, seen = after, seen, after.view.agg(*mark).first()
        if seen == before:
            break
    try:
        return write_once(held.view)
    finally:
        held.release()
