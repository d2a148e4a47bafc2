"""Where jobs keep durable side outputs.

Side outputs (curated tables, quarantines, fitted centres, progress logs) live
under the shared folder the cluster names in ``spark.checkpoint.dir``, so they
survive the loss of any executor. Callers may always pass their own folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return "/".join([base.rstrip("/"), "inkmeans", *parts])


def output_dir(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a folder for ``job`` over ``tables_dir`` under the checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, job, tag)
