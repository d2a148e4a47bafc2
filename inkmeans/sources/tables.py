"""Readers for the delivered tables, always with declared schemas.

Declaring the schema keeps the scan from inferring types, lets Parquet prune
columns and push filters down, and makes a streaming read of the same folder
possible (streams need a schema up front).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIGIT_SCHEMA = (
    "image_id BIGINT, label DOUBLE, "
    "features STRUCT<size: INT, indices: ARRAY<INT>, values: ARRAY<DOUBLE>>, "
    "writer_id BIGINT, source_uri STRING, scanned_at TIMESTAMP, loaded_at TIMESTAMP"
)
WRITER_SCHEMA = (
    "writer_id BIGINT, writer_group STRING, region STRING, handedness STRING, "
    "enrolled_on DATE, writer_code STRING"
)
LABEL_SET_SCHEMA = "set_name STRING, label INT"
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

SPLIT_TABLES = {"train": "train_digits", "test": "test_digits"}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one delivered table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_digits(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """One delivered image table ('train' or 'test'), tagged with its split."""
    path = table_path(tables_dir, SPLIT_TABLES[split])
    return spark.read.schema(DIGIT_SCHEMA).parquet(path).withColumn("split", F.lit(split))


def read_both_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both delivered image tables as one table with a ``split`` column."""
    return read_digits(spark, tables_dir, "train").unionByName(
        read_digits(spark, tables_dir, "test")
    )


def read_writers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(WRITER_SCHEMA).parquet(table_path(tables_dir, "writers"))


def read_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LABEL_SET_SCHEMA).parquet(table_path(tables_dir, "label_sets"))


def read_digit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, "digit_lines"))


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDING_SCHEMA).parquet(table_path(tables_dir, "embeddings"))
