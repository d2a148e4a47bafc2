"""Monthly refits, plain Euclidean silhouettes and cluster methods against plain versions."""

import datetime
import math

import numpy as np
import plain_impl

from inkmeans.operators.kmeans import fit_first_k
from inkmeans.operators.plain_silhouette import MAX_WIDTH, euclidean_silhouettes
from inkmeans.plans import  refits
from inkmeans.plans.common import best_k


def plain_silhouette(x, own):
    scores = []
    for i, group in enumerate(own):
        if (own == group).sum() == 1:
            scores.append(0.0)
            continue
        far = np.sqrt(((x - x[i]) ** 2).sum(-1))
        a = far[own == group].sum() / ((own == group).sum() - 1)
        b = min(far[own == g].mean() for g in set(own) - {group})
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_euclidean_silhouette_lies_within_bounds(spark):
    # Invented points: three groups of unlike size and width, and one far point.
    draw = np.random.default_rng(5)
    x = np.vstack([draw.normal(0, 1, (999, 40)), draw.normal(3, 2, (700, 40)),
                   draw.normal(-4, 0.5, (300, 40)), np.full((1, 40), 60.0)])
    rows = [(i, row.tolist()) for i, row in enumerate(x)]
    points = spark.createDataFrame(rows, "id long, features array<double>").repartition(3).cache()
    fits = fit_first_k(points, [2, 3, 5], ["id"], 40)
    own = {k: ((x[:, None] - fit.centres[None]) ** 2).sum(-1).argmin(1) for k, fit in fits.items()}
    exact = euclidean_silhouettes(points, fits, "id", 40)
    sampled = euclidean_silhouettes(points, fits, "id", 40, sample_rows=1500)
    assert any(lower < upper for _, lower, upper in sampled.values())
    for k in fits:
        expected = plain_silhouette(x, own[k])
        assert exact[k][0] == exact[k][1] == exact[k][2] and math.isclose(exact[k][0], expected, abs_tol=1e-9)
        mean, lower, upper = sampled[k]
        assert lower - 1e-9 <= expected <= upper + 1e-9 and lower <= mean <= upper and upper - lower <= MAX_WIDTH
    same = spark.createDataFrame([(i, [1.0] * 40) for i in range(4)], "id long, features array<double>")
    assert euclidean_silhouettes(same, fit_first_k(same, [2], ["id"], 40), "id", 40) == {2: None}
    points.unpersist()


def months_by_hand(ids, x, months):
    found, latest = [], None
    for month in sorted(set(months)):
        seen, new = months <= month, months == month
        fits = {k: plain_impl.lloyd_first_k(x[seen], ids[seen], k) for k in range(2, 11) if k <= seen.sum()}
        scores = {k: plain_impl.silhouette(x[seen], own)[0] for k, (_, own, _) in fits.items()}
        k = best_k(scores)

        def on_new(centres):
            return None if centres is None else plain_impl.silhouette(
                x[new], ((x[new][:, None] - centres[None]) ** 2).sum(-1).argmin(1))[0]

        own = None if k is None else fits[k][0]
        found.append((int(new.sum()), int(seen.sum()), k, scores.get(k), on_new(own), on_new(latest)))
        latest = latest if own is None else own
    return found


def test_backtest_equals_plain_refits(spark):
    # Invented images, few of them lit: one in the first month, equal ones in the second, then ever more groups.
    draw = np.random.default_rng(11)
    sizes = {"2024-01-31 23:59:59": 1, "2024-03-01 00:00:00": 40, "2024-04-09 12:00:00": 3, "2024-12-31 23:59:59": 60}
    rows, ids = [], draw.permutation(sum(sizes.values())).tolist()
    for group, (when, n) in enumerate(sizes.items()):
        for _ in range(n):
            x = np.zeros(784)
            x[:5] = 0 if group == 0 else draw.integers(0, 20, 5) + 100 * draw.integers(0, group + 1)
            rows.append((ids.pop(), datetime.datetime.fromisoformat(when).replace(tzinfo=datetime.timezone.utc), x.tolist()))
    images = spark.createDataFrame(rows, "image_id long, scanned_at timestamp, features array<double>").repartition(5)
    found = refits.backtest(images).collect()
    months = np.array([r[1].year * 12 + r[1].month for r in rows])
    expected = months_by_hand(np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), months)
    assert [str(r.month) for r in found] == ["2024-01-01", "2024-03-01", "2024-04-01", "2024-12-01"]
    for row, wanted in zip(found, expected, strict=True):
        for a, b in zip(row[1:], wanted, strict=True):
            assert a == b or math.isclose(a, b, abs_tol=1e-9)
    assert found[0].k is None and found[1].previous_silhouette is None
    assert refits.backtest(images.filter("false")).count() == 0
