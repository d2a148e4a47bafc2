"""Reading the corpus and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` once under the session's ``spark.checkpoint.dir`` and reads it back.

    Later steps then reread files that survive the loss of any executor,
    instead of computing ``df`` again. Without that setting, a single machine
    gets a temporary folder; on a cluster, whose machines share none, it is an error.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir is not set; it has to name a folder that all machines share")
        base = tempfile.mkdtemp(prefix="inkmeans-")
    path = f"{base.rstrip('/')}/inkmeans/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Bits of the map of wanted keys; its table has at most SLOTS / 64 rows.
SLOTS = 1 << 26


def maybe_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in ``wanted``; few others pass.

    A join with ``wanted`` then shuffles little else. The keys travel as a bit
    map of fixed size, which is a safe broadcast whatever the number of keys.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    blocks = (wanted.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits")))
    return (
        df.withColumn("_slot", slot).withColumn("_at", F.shiftright("_slot", 6))
        .join(F.broadcast(stored(blocks)), F.expr("_at = _block and shiftright(_bits, cast(_slot % 64 as int)) & 1L = 1L"),
              "left_semi")
        .drop("_slot", "_at")
    )


def _spaced(text: Column) -> Column:
    for char in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def single_spaced(df: DataFrame, text_col: str) -> DataFrame:
    """Replaces each run of white space in ``text_col`` by one space.

    Plain replacements are several times faster than a regular expression,
    which is left for the few texts that hold longer runs.
    """
    runs = F.contains(text_col, F.lit("  "))
    return df.withColumn(text_col, _spaced(F.col(text_col))).withColumn(
        text_col, F.when(runs, F.regexp_replace(text_col, " {2,}", " ")).otherwise(F.col(text_col)))


def words_of(text: Column) -> Column:
    """Array of the text's words, unchanged; null and empty texts have none."""
    return F.array_remove(F.split(_spaced(F.coalesce(text, F.lit(""))), " "), "")
