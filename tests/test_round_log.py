"""A fit that was stopped goes on from its last round and ends where an unbroken one does."""

import numpy as np
import pytest

from inkmeans.operators.kmeans import fit_first_k
from inkmeans.operators.round_log import RoundLog


class Stopped(Exception):
    pass


class CountingLog(RoundLog):
    """Stops the fit after a number of rounds."""

    def __init__(self, spark, path, stop_after=None):
        super().__init__(spark, path)
        self.written = 0
        self.stop_after = stop_after

    def write(self, running):
        super().write(running)
        self.written += 1
        if self.written == self.stop_after:
            raise Stopped


def test_stopped_fit_goes_on_from_its_last_round(spark, tmp_path):
    x = np.random.default_rng(8).normal(size=(400, 3))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>").cache()
    whole = CountingLog(spark, str(tmp_path / "whole"))
    expected = fit_first_k(points, [2, 4, 5], ["id"], 3, 9, log=whole)
    assert whole.written > 6

    path = str(tmp_path / "stopped")
    with pytest.raises(Stopped):
        fit_first_k(points, [2, 4], ["id"], 3, 9, log=CountingLog(spark, path, 4))
    with pytest.raises(Stopped):
        fit_first_k(points, [2, 4], ["id"], 3, 9, log=CountingLog(spark, path, 2))
    # k = 5 starts afresh, next to fits that are six rounds ahead.
    fits = fit_first_k(points, [2, 4, 5], ["id"], 3, 9, log=CountingLog(spark, path))
    for k in (2, 4, 5):
        assert fits[k].rounds == expected[k].rounds
        assert np.allclose(fits[k].centres, expected[k].centres, rtol=1e-12)
        assert fits[k].stats.counts.tolist() == expected[k].stats.counts.tolist()

    last = CountingLog(spark, path)
    assert last.read()[4].rounds >= 6
    fit_first_k(points, [4], ["id"], 3, 9, log=last)
    assert last.written <= 3
