"""Materialising data that iterative jobs read many times."""

from __future__ import annotations

import math
import uuid

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.functions.arrays import from_matrix, in_slices, pack, to_matrix

# Aim for partitions of about this many bytes of unpacked vectors when an input is re-read every round.
TARGET_PARTITION_BYTES = 256 << 20


def _fs_path(spark, path: str):
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp, hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove(spark, path: str) -> None:
    """Deletes a folder that the calling job made itself; nothing happens if it wrote none."""
    hp, fs = _fs_path(spark, path)
    fs.delete(hp, True)


def finished_folders(spark, path: str) -> list[str]:
    """Names of the folders in ``path`` whose Parquet write was completed."""
    hp, fs = _fs_path(spark, path)
    if not fs.exists(hp):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hp)
                  if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")))


def write_once(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back; only cached where that is unset.

    For inputs of a lazy result that reads them several times. The files stay
    as long as the checkpoint folder does, since the result may run at any time.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{base.rstrip('/')}/inkmeans/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _map_column(df: DataFrame, source: str, target: str, kind: str, change) -> DataFrame:
    """``df`` with column ``target`` of type ``kind``, made of Arrow column ``source``, as its last."""
    kept = [f for f in df.schema.fields if f.name != target]

    def run(batches):
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), change(batch.column(source))],
                                             [*(f.name for f in kept), target])

    return df.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{target}` {kind}"]))


def with_vectors(df: DataFrame, dim: int, features: str = "features", output: str = "vec") -> DataFrame:
    """``df`` with its vectors, packed or not, also as Spark ML vectors, sparse where that is shorter."""
    from pyspark.ml.feature import VectorAssembler, VectorSizeHint
    from pyspark.ml.functions import array_to_vector

    if df.schema[features].dataType.typeName() == "binary":
        df = _map_column(df, features, "_dense", "array<double>", lambda column: from_matrix(to_matrix(column, dim)))
    else:
        df = df.withColumn("_dense", F.col(features))
    df = df.withColumn("_dense", array_to_vector("_dense"))
    sized = VectorSizeHint(inputCol="_dense", size=dim, handleInvalid="optimistic").transform(df)
    return VectorAssembler(inputCols=["_dense"], outputCol=output).transform(sized).drop("_dense")


class Persisted:
    """An input of an iterative job, written once and cached, with partitions sized to its rows.

    Vectors in an array column ``features`` are packed (see ``functions.arrays``):
    an image of whole intensities then takes an eighth of the memory, and of the
    time to reach a task. ``to_matrix`` and ``with_vectors`` read them.

    When the session names a shared ``spark.checkpoint.dir`` the rows are first
    written there as a Parquet table (in a folder of their own, removed again
    by ``release``). That cuts the lineage - a lost executor costs a re-read,
    not a re-run of curation - and the write is an ordinary job, so adaptive
    execution sizes its partitions; reading it back splits by file size. The
    table is then cached, and ``view`` coalesces the cached blocks (no
    shuffle) to about one partition per TARGET_PARTITION_BYTES, never fewer
    than the cores (or rows) available, so every round launches a sensible
    number of tasks whatever ``spark.sql.shuffle.partitions`` is.
    """

    def __init__(self, df: DataFrame, bytes_per_row: int):
        spark = df.sparkSession
        base = spark.conf.get("spark.checkpoint.dir", None)
        self.path = None
        if "features" in df.columns and df.schema["features"].dataType.simpleString() == "array<double>":
            df = _map_column(df, "features", "features", "binary", pack)
        source = df
        if base:
            self.path = f"{base.rstrip('/')}/inkmeans/work/{uuid.uuid4().hex}"
            df.write.parquet(self.path)
            source = spark.read.parquet(self.path)
        self.cached = source.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = self.cached.count()
        parts = self.cached.rdd.getNumPartitions()
        cores = spark.sparkContext.defaultParallelism
        wanted = max(math.ceil(self.rows * bytes_per_row / TARGET_PARTITION_BYTES), min(cores, max(self.rows, 1)))
        self.view = self.cached.coalesce(wanted) if wanted < parts else self.cached

    def release(self) -> None:
        self.cached.unpersist()
        if self.path is not None:
            remove(self.cached.sparkSession, self.path)
            self.path = None
