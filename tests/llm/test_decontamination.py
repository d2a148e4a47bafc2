"""Benchmark passages against a search for every window of every item."""

import hashlib
import random
import re

import numpy as np
import pytest

from inkmeans.llm import decontamination
from rows import documents, no_documents, odd_documents


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_leaks(docs, items, span):
    """(id, words, words hit, ids of the items found) of every document."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(span, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i: i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words = words_of(text)
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                held = windows.get(tuple(words[i: i + size]))
                if held:
                    hit.update(range(i, i + size))
                    found |= held
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def key(row):
    return str(row)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_given_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    _, docs = documents(spark, path)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    expected = [(i, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
                for i, n, hit, found in plain_leaks(docs, items, 10)]
    rows = decontamination.leaked_documents(spark, path).collect()
    assert sorted(map(tuple, rows), key=key) == sorted(expected, key=key)
    assert sum(r.contaminated for r in rows) > 5


@pytest.mark.parametrize("span", [1, 2, 5, 10])
def test_few_words_and_short_items(spark, span):
    # Made-up texts over few words, so that items, repeats and ties are everywhere.
    draw = random.Random(span)

    def text(longest, kinds=4):
        return " ".join(draw.choice("abcdefgh"[:kinds]) for _ in range(draw.randrange(longest)))

    docs = [(i, text(60, draw.choice([2, 4, 8]))) for i in range(150)]
    items = [(i % 25, text(30, draw.choice([4, 8]))) for i in range(30)] + [(None, "a b c d"), (99, None), (98, " . ")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                       spark.createDataFrame(items, "item_id long, text string"), span).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(plain_leaks(docs, items, span))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    items = docs.select(docs.doc_id.alias("item_id"), "text", "size").filter("doc_id in (2, 9)")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert found[1] == found[10] == (16, ["2"]) and found[4] == found[5] == (0, []) and found[9][1] == ["9"]
    assert decontamination.find_leaks(docs, items).count() == docs.count()
    assert decontamination.find_leaks(docs, items.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_leaks(no_documents(spark), items).count() == 0
    left = decontamination.drop_leaks(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 5, 6, 7, 8, None}


def test_passage_in_a_very_long_text(spark):
    # More than one slice of invented words around one passage.
    passage = " ".join(f"p{i}" for i in range(12))
    long = " ".join(np.random.default_rng(1).integers(0, 10**6, 900_000).astype(str))
    docs = spark.createDataFrame([(1, f"{long} {passage[:-4]} end"), (2, long)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.spans) for r in decontamination.find_leaks(docs, items).collect()}
    assert found[2] == (0, []) and found[1][0] == 11 and found[1][1][0].start == 900_000
