"""Near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from inkmeans.llm import near_copies
from inkmeans.llm.components import connected_components
from inkmeans.llm.overlap_search import link_sets
from inkmeans.llm.sketches import group_similar, sketch_sets
from rows import documents, no_documents, odd_documents


def shingles(text, size):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)}


def smallest(nodes, edges):
    """Smallest id reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_groups(pairs, size, percent):
    sets = {i: shingles(t, size) for i, t in pairs}
    ids = sorted(sets)
    edges = []
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    edges.append((a, b))
    label = smallest(ids, edges)
    return {(i, len(sets[i]), label[i]) for i in ids}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_given_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    _, pairs = documents(spark, path)
    expected = plain_groups(pairs, 4, 85)
    assert {tuple(r) for r in near_copies.near_copy_groups(spark, path).collect()} == expected
    assert sum(i != c for i, _, c in expected) > 20


@pytest.mark.parametrize(("size", "percent", "block"), [(5, 80, 4096), (2, 60, 7), (1, 95, 7)])
def test_families_near_the_threshold(spark, monkeypatch, size, percent, block):
    # Small blocks make each family span several units.
    monkeypatch.setattr(near_copies, "BLOCK", block)
    draw = random.Random(percent)
    pairs = []
    for family in range(6):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 9, 40, 120]))]
        for _ in range(25):
            text = [w if draw.random() > 0.02 else f"new{draw.randrange(9)}" for w in base]
            pairs.append((len(pairs) * 7 % 1000, " ".join(text[draw.randrange(2):])))
    docs = spark.createDataFrame(pairs, "doc_id long, text string").repartition(4)
    found = near_copies.group_near_copies(docs, size=size, percent=percent).collect()
    assert {tuple(r) for r in found} == plain_groups(pairs, size, percent)


def test_linked_sets_share_a_key():
    draw = np.random.default_rng(5)
    for percent in (60, 80, 85, 95):
        for n in [*range(1, 40), 300, 1000]:
            base = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64))
            # As many changes as the threshold allows, by removal and by exchange.
            drop = len(base) * (100 - percent) // 100
            swap = len(base) * (100 - percent) // (100 + percent)
            for other in (base[drop:], np.append(base[swap:], draw.integers(0, 1 << 63, swap, dtype=np.uint64))):
                if not len(other) or set(other.tolist()) == set(base.tolist()):
                    continue
                first = np.array([0, len(base), len(base) + len(other)])
                sets, keys = near_copies.class_keys(np.concatenate([base, other]), first, percent)
                assert set(keys[sets == 0]) & set(keys[sets == 1])


def test_search_compares_within_groups_only():
    sets = [[1, 2, 3, 4], [1, 2, 3, 4, 5], [9], [], [1, 2, 3, 4]]
    elements = np.array([e for s in sets for e in s], np.uint64)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    assert link_sets(elements, first, np.array([1, 1, 1, 1, 2]), 80).tolist() == [0, 0, 2, 3, 4]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (300, 200)]
    other = [(40, 100), (5, 300)]
    rows = [(0, *e) for e in edges] + [(1, *e) for e in other]
    found = connected_components(spark.createDataFrame(rows, "part int, a long, b long")).collect()
    for part, held in ((0, edges), (1, other)):
        expected = smallest({n for e in held for n in e}, held)
        assert sorted((r.node, r.component) for r in found if r.part == part) == sorted(expected.items())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: r.component_id for r in near_copies.group_near_copies(docs, size=4, percent=85).collect()}
    assert found == {1: 1, 2: 1, 10: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    assert near_copies.group_near_copies(no_documents(spark)).count() == 0
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4, 5, 6, 7, 8, 9]


def test_a_repeated_id_with_different_texts_links_both(spark):
    # Made-up words. Document 5 has a copy of document 1's text and one only similar to document 3's; document 7
    # repeats a text of 5 and is similar to 8 through another.
    def text(name, last="end"):
        return " ".join([*(f"{name}{i}" for i in range(60)), last])

    rows = [(1, text("a")), (5, text("a")), (5, text("b")), (3, text("b", "other")), (7, text("b")), (7, text("c")),
            (8, text("c", "other")), (9, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in near_copies.group_near_copies(docs).collect()}
    assert found == {(1, 1), (3, 1), (5, 1), (7, 1), (8, 1), (9, 9)}


def test_one_pair_for_each_text_that_shares_keys():
    # Made-up keys of one size class: sets of ids that are connected only through several keys.
    draw = np.random.default_rng(2)
    ids = draw.integers(0, 400, 3000)
    keys = (ids % 7 * 100 + draw.integers(0, 30, 3000)).astype(np.uint64) << np.uint64(near_copies.LEVEL_BITS)
    distinct, held, pairs = near_copies._connect(keys, ids)
    groups = {}
    for i in ids.tolist():
        groups.setdefault(i % 7, set()).add(i)
    assert len(distinct) == len(set(keys.tolist()))
    assert {tuple(p) for p in pairs.T.tolist()} == {(0, i, min(g)) for g in groups.values() for i in g if i != min(g)}
    assert all(h == min(groups[h % 7]) for h in held.tolist())


def test_long_unrelated_texts_share_no_key():
    draw = np.random.default_rng(4)
    for size in (4_300, 7_000, 40_000):
        sets = [np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64)) for _ in range(5)]
        first = np.cumsum([0, *map(len, sets)])
        _, keys = near_copies.class_keys(np.concatenate(sets), first, 80)
        assert len(np.unique(keys)) == len(keys)


def test_sketches_rule_out_texts_connected_by_chance():
    draw = np.random.default_rng(6)
    for percent, n in ((80, 60), (85, 300), (85, 6000)):
        base = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64))
        # As many changes as the threshold allows, by removal and by exchange, then sets that share a third only.
        drop, swap = len(base) * (100 - percent) // 100, len(base) * (100 - percent) // (100 + percent)
        sets = [base, base[drop:], np.append(base[swap:], draw.integers(0, 1 << 63, swap, dtype=np.uint64))]
        sets += [np.append(base[: n // 3], draw.integers(0, 1 << 63, n - n // 3, dtype=np.uint64)) for _ in range(90)]
        first = np.cumsum([0, *map(len, sets)])
        sketches = sketch_sets(np.concatenate(sets), first)
        labels = group_similar(sketches, np.diff(first), np.zeros(len(sets), np.int32), percent)
        assert labels[:3].tolist() == [0, 0, 0]
        assert len(set(labels.tolist())) > 80
        # Sets of one side are not compared with each other.
        sides = np.array([0, 1, 1, *[0] * 90])
        assert group_similar(sketches, np.diff(first), sides, percent)[:3].tolist() == [0, 0, 0]
        assert group_similar(sketches.slice(1, 3), np.diff(first)[1:4], sides[1:4], percent).tolist() == [0, 1, 2]


def test_sketches_of_short_unrelated_texts_hardly_ever_agree():
    # Random numbers in place of n-grams. Eight million pairs, as agreements by chance grow with the square of the corpus.
    n, size = 4000, 180
    sets = np.random.default_rng(7).integers(0, 1 << 63, n * size, dtype=np.uint64)
    labels = group_similar(sketch_sets(sets, np.arange(n + 1) * size), np.full(n, size), np.zeros(n, np.int32), 80)
    assert len(np.unique(labels)) == n


def test_whole_texts_are_not_copied_for_each_block_of_chance_candidates(spark, monkeypatch):
    # Made-up words. All texts hold one common passage, which connects many through keys; none are alike.
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    searched = []
    units = near_copies._units
    monkeypatch.setattr(near_copies, "_units", lambda sets, block: searched.append((block, units(sets, block))) or searched[-1][1])
    common = " ".join(f"common{i}" for i in range(12))
    docs = [(i, f"{common} " + " ".join(f"w{i}x{j}" for j in range(14))) for i in range(400)]
    found = near_copies.group_near_copies(spark.createDataFrame(docs, "doc_id long, text string"), size=4, percent=60)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i) for i, _ in docs}
    (_, before), (block, after) = searched
    assert block == 20 and before.count() > 200 and after.count() < before.count() / 4
