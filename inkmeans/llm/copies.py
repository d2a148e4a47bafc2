"""Exact copies of whole texts, found by refining groups step by step.

Texts are equal when they are identical after every run of white space became
one space. Equal texts have equal lengths, so a text whose length nobody shares
is settled at once; of the others only those that also share the hash of their
beginning are read in full and hashed.

Which lengths or beginnings occur twice is kept as a bit map of fixed size. A
bit may be shared by chance, which only costs a hash that was not needed. The
map is thus a safe broadcast at any corpus size, and no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents, single_spaced, stored

# Bits of each map; its table has at most SLOTS / 64 rows.
SLOTS = 1 << 22
PREFIX_CHARS = 64


def _slot(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bit map of the slots of ``keys`` that hold two rows or more, as (block, bits)."""
    return (
        rows.groupBy(_slot(keys).alias("slot")).count().filter("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    )


def _mark(rows: DataFrame, keys: list[str], repeated: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: whether another row may share these keys."""
    slotted = rows.withColumn("slot", _slot(keys)).withColumn("block", F.shiftright("slot", 6))
    hit = F.expr("coalesce(shiftright(bits, cast(slot % 64 as int)) & 1L, 0L) = 1L")
    return (slotted.join(F.broadcast(repeated), "block", "left")
            .withColumn(name, hit).drop("slot", "block", "bits"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_key.

    ``keep_id`` is the smallest id among equal texts and ``kept`` tells whether
    it is the row's own. ``carry`` adds columns computed from ``text`` (the
    normalised text) during the same pass. Null texts count as empty ones.
    Rows without an id stay only where no equal text has one. Rows that repeat
    an id and its text count towards ``group_size`` and share the verdict;
    ``text_key`` (hash of the raw text) tells rows of one id with different
    texts apart. An empty table gives no rows; other columns are ignored.
    """
    carry = carry or {}
    texts = single_spaced(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ), "text")
    beginning = F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("beginning")
    measured = stored(texts.select(F.length("text").alias("size"), beginning))

    # Each step looks only at rows that the one before could not settle.
    same_size = _repeated(measured, ["size"])
    open_rows = _mark(measured, ["size"], same_size, "open").filter("open")
    same_start = stored(_repeated(open_rows, ["size", "beginning"]))

    keyed = texts.withColumns({"size": F.length("text"), "beginning": beginning})
    hashed = stored(
        _mark(keyed, ["size", "beginning"], same_start, "open")
        .select("doc_id", "text_key", F.when(F.col("open"), F.sha2("text", 256)).alias("full_hash"),
                *[value.alias(name) for name, value in carry.items()])
    )
    groups = stored(
        hashed.filter("full_hash is not null").groupBy("full_hash")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    )
    # Both sides are stored tables, so adaptive execution can split the rows of a very large group.
    in_groups = hashed.join(groups, "full_hash", "left")
    keep = F.when(F.col("n") > 1, F.col("first_id")).otherwise(F.col("doc_id"))
    return in_groups.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_key", *carry,
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the SHA-256 of its normalised text."""
    found = group_copies(read_documents(spark, tables_dir), carry={"text_sha256": F.sha2("text", 256)})
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct normalised text, all columns kept.

    The row with the smallest id stays, or one of those without an id if no
    equal text has one; of several such rows, any one.
    """
    key = F.xxhash64("text")
    stay = (group_copies(docs, id_col, text_col, {"same_text": key}).filter("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("same_text").alias("kept_text")).distinct())
    rows = single_spaced(docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"),
                                     F.coalesce(text_col, F.lit("")).alias("text")), "text")
    held = rows.select("row", "doc_id", key.alias("same_text")).join(
        stay, F.expr("doc_id <=> kept_id and same_text = kept_text"))
    return held.dropDuplicates(["kept_text"]).select("row.*")
