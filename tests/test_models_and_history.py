"""Nearest writer models and pixel quartiles by month against plain versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from inkmeans.plans import pixel_history
from inkmeans.sources.tables import read_digits
from plain_impl import curate, load_delivered, reason


def check_quartiles(rows, path):
    given = load_delivered(path)
    given = given[(given.split == "train") & given.features.map(lambda f: reason(f) is None)]
    dense = np.zeros((len(given), 784))
    for i, f in enumerate(given.features):
        dense[i, np.asarray(f["indices"], int)] = f["values"]
    month = given.loaded_at.dt.strftime("%Y-%m").to_numpy()
    found = {(r.month, r.pos): r for r in rows}
    assert len(found) == len(rows) == 784 * len(set(month))
    for name in sorted(set(month)):
        values = np.sort(dense[month <= name], axis=0)
        n = len(values)
        for pos in range(784):
            row = found[dt.date.fromisoformat(f"{name}-01"), pos]
            assert row.n_rows == n and row.q25 <= row.q50 <= row.q75
            for share, got in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75), strict=True):
                low, high = np.searchsorted(values[:, pos], got, "left"), np.searchsorted(values[:, pos], got, "right")
                assert low < high and low + 1 - 0.01 * n <= share * n + 1 and share * n <= high + 0.01 * n


def test_quartiles_by_month(spark, sf01, odd, tmp_path):
    for path in (sf01, odd):
        rows = pixel_history.feature_quantiles_by_month(spark, path, f"{tmp_path}/{path[-3:]}").collect()
        check_quartiles(rows, path)


def test_later_deliveries_continue_from_the_sketches(spark, sf001, tmp_path):
    rows = read_digits(spark, sf001, "train")
    state = f"{tmp_path}/state"
    pixel_history.add_delivery(rows.filter("loaded_at < '2025-04-10'"), state)
    early = {tuple(r) for r in pixel_history.quartiles_by_month(spark, state).collect()}
    # Earlier rows are gone from this delivery, so only the stored sketches can stand for them.
    pixel_history.add_delivery(rows.filter("loaded_at >= '2025-04-10'"), state)
    pixel_history.add_delivery(rows, state)
    found = pixel_history.quartiles_by_month(spark, state).collect()
    check_quartiles(found, sf001)
    april = dt.date(2025, 4, 1)
    assert {r for r in early if r[0] < april} == {tuple(r) for r in found if r.month < april}
    empty = rows.filter(F.lit(False))
    pixel_history.add_delivery(empty, f"{tmp_path}/none")
    assert pixel_history.quartiles_by_month(spark, f"{tmp_path}/none").count() == 0
