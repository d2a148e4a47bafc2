"""Centres of a running fit, written after every round, so that a stopped fit costs one round and not all."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import SparkSession

from inkmeans.operators.kmeans import Progress
from inkmeans.operators.storage import finished_folders, remove

_SCHEMA = "k int, cluster int, rounds int, centre array<double>, previous array<double>"


class RoundLog:
    """The state of several fits in a folder of its own, which must name the input and the kind of fit.

    Every round writes one small folder with the centres of all running fits
    and then removes the one it wrote before. What a stopped run left behind
    stays, and the furthest state of each k counts. Only centres are read back,
    so the driver holds no more than the models themselves.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.last = None

    def read(self) -> dict[int, Progress]:
        """The furthest state written for each k."""
        folders = finished_folders(self.spark, self.path)
        found: dict[int, Progress] = {}
        for folder in folders:
            rows: dict[int, list] = {}
            for row in self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/{folder}").collect():
                rows.setdefault(row["k"], []).append(row)
            for k, centres in rows.items():
                centres.sort(key=lambda row: row["cluster"])
                if k not in found or centres[0]["rounds"] > found[k].rounds:
                    found[k] = Progress(centres[0]["rounds"], np.array([row["centre"] for row in centres]),
                                        np.array([row["previous"] for row in centres]))
        return found

    def write(self, running: dict[int, Progress]) -> None:
        rows = [(k, j, state.rounds, centre.tolist(), before.tolist()) for k, state in running.items()
                for j, (centre, before) in enumerate(zip(state.centres, state.previous, strict=True))]
        path = f"{self.path}/{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)
        if self.last is not None:
            remove(self.spark, self.last)
        self.last = path
