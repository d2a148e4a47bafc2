"""Stored vectors take few bytes and lose nothing."""

import numpy as np
import pyarrow as pa
import pytest

from inkmeans.functions.arrays import from_matrix, pack, to_matrix
from inkmeans.operators.kmeans import cluster_stats
from inkmeans.operators.storage import Persisted, with_vectors


def test_each_vector_takes_the_fewest_exact_bytes():
    x = np.array([[0, 255, 7], [0.5, 1, 2], [0.1, 1, 2], [-1, 0, 256], [1e300, np.nan, -np.inf]])
    packed = pack(from_matrix(x))
    assert [len(v) for v in packed.to_pylist()] == [3, 12, 24, 12, 24]
    for part in (slice(0, 5), slice(1, 4), slice(0, 1), slice(2, 3), slice(0, 0)):
        assert np.array_equal(to_matrix(packed[part], 3), x[part], equal_nan=True)
    with pytest.raises(ValueError, match="expected 3 values"):
        to_matrix(pa.array([b"abc", None]), 3)


def test_stored_images_are_small_and_read_by_fits_and_spark_ml(spark):
    x = np.random.default_rng(1).integers(0, 256, (50, 20)) * (np.arange(20) % 5 == 0)
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    stored = Persisted(spark.createDataFrame(rows, "image_id long, features array<double>"), 20 * 8)
    try:
        assert {len(r.features) for r in stored.view.collect()} == {20}
        vectors = {r.image_id: r.vec for r in with_vectors(stored.view, 20).collect()}
        assert all(np.array_equal(vectors[i].toArray(), x[i]) for i in range(50))
        centres = {2: x[:2].astype(float), 3: x[[0, 0, 5]].astype(float)}
        stats = cluster_stats(stored.view, centres, 20)
        for k, c in centres.items():
            away = ((x[:, None] - c) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            assert stats[k].counts.tolist() == np.bincount(own, minlength=k).tolist()
            assert stats[k].cost == away.min(axis=1).sum()
            assert np.array_equal(stats[k].sums, [x[own == j].sum(axis=0) for j in range(k)])
    finally:
        stored.release()
