"""Labelled vectors from any path, as Parquet with named columns or as sparse text files, in one form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.functions.vectors import is_finite_vector
from inkmeans.sources.lines import parse_lines

FORMATS = ("parquet", "text")


def load_vectors(spark: SparkSession, path: str, file_format: str, dim: int, quarantine_path: str,
                 id_col: str = "id", label_col: str = "label", vector_col: str = "features") -> DataFrame:
    """Vectors of length ``dim`` with their labels: format, id, label, features.

    'parquet' takes the named columns; a vector loads if it has ``dim`` finite
    values. 'text' takes lines ``LABEL INDEX:VALUE ...`` that end in a line
    feed, by the rules of ``sources.lines``; their id is null. Rows and lines
    that don't load are written to ``quarantine_path``, replacing what an
    earlier load left there.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; known are {', '.join(FORMATS)}")
    if file_format == "text":
        lines = spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
            F.col("value").alias("line"))
        parsed, rejected = parse_lines(lines, dim)
        loaded = parsed.withColumn("id", F.col("line_no"))
        rejected = rejected.select("file_name", "line")
    else:
        rows = spark.read.parquet(path)
        fits = F.coalesce(is_finite_vector(F.col(vector_col), dim), F.lit(False))
        rejected = rows.filter(~fits)
        loaded = rows.filter(fits).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
            F.col(vector_col).cast("array<double>").alias("features"))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return loaded.select(F.lit(file_format).alias("format"), "id", "label", "features")
