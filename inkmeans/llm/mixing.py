"""Mixing sources to target weights without repeating any source too often.

Every source asks for a share of the mix by its weight. A source whose share
would need more than ``max_epochs`` passes over its documents is held at that
limit and its excess is shared out again by weight, until no source is above
its limit. Sources then repeat all documents a whole number of times and add a
seeded choice of documents for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents, stored, words_of

# A source's documents are dealt into this many parts, so that no task orders a whole source.
PARTS = 1024
SEED = 17


def fill_targets(sources: DataFrame, budget: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    ``budget`` defaults to the total size. Sources sorted by how soon they
    reach their limit fill in one sweep: a source is held at its limit exactly
    if the level that the remaining budget allows the sources from it onwards
    lies above its limit. Nulls and non-positive weights ask for nothing. The
    table has one row per source, which is what the single ordered window sees.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0)).cast("double"), F.lit(0.0))
    rows = sources.withColumn("_w", weight).withColumn("_limit", max_epochs * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.when(F.col("_w") > 0, F.col("_limit") / F.col("_w")).asc_nulls_last(),
                           F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    whole = F.sum("source_size").over(everything).cast("double") if budget is None else F.lit(float(budget))
    asked = F.when(F.col("_w") > 0, F.col("_limit")).otherwise(0.0)
    rows = rows.withColumn("_level", (whole - F.coalesce(F.sum(asked).over(before), F.lit(0.0)))
                           / F.nullif(F.sum("_w").over(onwards), F.lit(0.0)))
    free = (F.col("_w") > 0) & (F.col("_level") * F.col("_w") < F.col("_limit"))
    level = F.max(F.when(free, F.struct(-F.col("_limit") / F.col("_w"), F.col("_level")))).over(everything)
    rows = rows.withColumn("_final", level.getField("_level"))
    target = F.when(F.col("_w") <= 0, 0.0).otherwise(
        F.least("_limit", F.coalesce(F.col("_final") * F.col("_w"), F.col("_limit"))))
    return rows.withColumn("target", target).drop("_w", "_limit", "_level", "_final")


def mix_sources(sized: DataFrame, weights: Column, max_epochs: float = 3.0, seed: int = SEED) -> DataFrame:
    """One row per row of ``sized`` (doc_id, source, size) with source_size, target and ``copies``.

    ``weights`` gives a source's weight from ``rank``, its place among the
    sources by code point (from 0, null last), or from ``source`` itself.
    ``copies`` is how often the mix holds the document: each source's whole
    passes, plus one for documents in seeded order up to the one that brings
    the source nearest to its target. Null sources form one source; empty
    documents are never taken; reruns choose the same documents.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    rows = stored(sized.select("doc_id", "source", F.col("size").cast("long").alias("size"), place.alias("place"))
                  .withColumn("part", F.pmod(F.shiftright("place", 40), F.lit(PARTS)).cast("int")))
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = fill_targets(ranked.withColumn("weight", weights), max_epochs=max_epochs)
    passes = F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + F.lit(1e-12))
    targets = targets.withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(
        parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("part").alias("_part"), "before", "source_size", "target",
                "passes", "rest")
    )
    in_part = (Window.partitionBy("source", "part").orderBy("place", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    so_far = F.col("before") + F.coalesce(F.sum("size").over(in_part), F.lit(0))
    extra = (F.col("size") > 0) & (so_far + F.col("size") / 2 <= F.col("rest"))
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + extra.cast("int")).otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


# SQL for weights 1, 2 and 3 in turn over the sources in order.
TURNS = "rank % 3 + 1"


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.size(words_of(F.col(text_col))).alias("size"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    mix = mix_sources(_sized(read_documents(spark, tables_dir), "doc_id", "source", "text"), F.expr(TURNS))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  weights: str = TURNS) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix holds it, all columns kept.

    ``weights`` is SQL over ``source`` and ``rank`` (see ``mix_sources``). Null
    ids and sources are values like others; null and empty texts are never
    taken. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                        F.xxhash64(text).alias("text_key"), F.col(source_col).alias("source"),
                        F.size(words_of(F.col(text_col))).alias("size"))
    sized = keyed.select(F.struct("id", "text_key").alias("doc_id"), "source", "size")
    taken = (mix_sources(sized, F.expr(weights)).groupBy("doc_id.id", "doc_id.text_key")
             .agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0"))
    # Rows that repeat an id and its text were counted together, so one of them stands for all.
    held = keyed.select("row", "id", "text_key").join(stored(taken), ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    return held.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
