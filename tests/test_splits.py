"""The split by writer, against groups found by plain merging."""

import random

import pytest
from pyspark.sql import functions as F

import plain_impl as R
from inkmeans.operators.linked import smallest_linked
from inkmeans.plans.splits import split_by_writer, split_groups


def plain_groups(links):
    """Smallest member of the group of each node, from pairs of linked nodes."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i + 1, i) for i in range(0, 60)]
    shuffled = rng.sample(range(1000, 1040), 40)
    zigzag = [tuple(sorted(p, reverse=True)) for p in zip(shuffled, shuffled[1:])]
    star = [(2000 + i, 2000) for i in range(1, 50)]
    loose = [(b, a) for a, b in (sorted(rng.sample(range(3000, 3200), 2)) for _ in range(110))]
    links = chain + zigzag + star + loose + chain[:5]
    found = {r["high"]: r["low"] for r in smallest_linked(spark.createDataFrame(links, "high long, low long")).collect()}
    assert found == {x: low for x, low in plain_groups(links).items() if x != low}
    assert smallest_linked(spark.createDataFrame([], "high long, low long")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_no_writer_or_copy_on_both_sides(spark, request, which):
    folder = request.getfixturevalue(which)
    curated, _ = R.curate(folder)
    links, seen = [], {}
    for image_id, writer, x in zip(curated.image_id, curated.writer_id, curated.features):
        links.append((image_id, image_id))
        for key in ([("w", int(writer))] if writer == writer and writer is not None else []) + ([x.tobytes()] if x.any() else []):
            links.append((image_id, seen.setdefault(key, image_id)))
    expected = plain_groups(links)
    rows = split_by_writer(spark, folder).collect()
    assert sorted((r["split"], r["image_id"]) for r in rows) == sorted(zip(curated.split, curated.image_id))
    assert all(r["group_id"] == expected[r["image_id"]] for r in rows)
    sides, sizes = {}, {}
    for r in rows:
        sides.setdefault(r["group_id"], set()).add(r["new_split"])
        sizes[r["group_id"]] = sizes.get(r["group_id"], 0) + 1
    assert all(len(s) == 1 for s in sides.values())
    assert all(r["group_size"] == sizes[r["group_id"]] for r in rows)
    share = sum(r["new_split"] == "test" for r in rows) / len(rows)
    assert abs(share - 1 / 7) <= max(sizes.values()) / len(rows) / 2


@pytest.mark.parametrize("sizes", [[1] * 700, [5], [1, 1, 400, 3, 90, 7], [2, 3] * 50])
def test_share_misses_by_half_a_group_at_most(spark, sizes):
    groups = spark.createDataFrame(list(enumerate(sizes)), "group_id long, group_size long")
    rows = split_groups(groups).collect()
    assert sorted((r["group_id"], r["group_size"]) for r in rows) == list(enumerate(sizes))
    test = sum(r["group_size"] for r in rows if r["new_split"] == "test")
    assert abs(test - sum(sizes) / 7) <= max(sizes) / 2
    again = {r["group_id"]: r["new_split"] for r in split_groups(groups.orderBy(F.desc("group_id"))).collect()}
    assert again == {r["group_id"]: r["new_split"] for r in rows}
