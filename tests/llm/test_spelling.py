"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from inkmeans.llm import spelling
from rows import documents, no_documents, odd_documents


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, factor=10):
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0][1] if others and -others[0][0] >= factor * n else None
        forms[word] = form
        rows[word] = (form, n, len(others), counts[form] if form else None)
    out = set()
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, n, n_near, form_n))
    return out


def test_counts_of_given_texts(spark, sf001, odd):
    for folder in (sf001, odd):
        table, pairs = documents(spark, folder)
        counts = Counter()
        for _, text in pairs:
            counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                          for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) > 6)
        expected = {(w, n) for w, n in counts.items() if n > 1}
        assert {tuple(r) for r in spelling.count_words(table).collect()} == expected


@pytest.mark.parametrize(("letters", "longest", "factor"), [("ab", 8, 2), ("abcé", 6, 10), ("ab", 60, 3)])
def test_made_up_words(spark, letters, longest, factor):
    draw = random.Random(longest)
    words = {"".join(draw.choice(letters) for _ in range(draw.randint(1, min(longest, 9)))) for _ in range(250)}
    # Neighbours of longer words too, up to one with more windows than usual.
    for size in range(10, longest, 7):
        base = "".join(draw.choice(letters) for _ in range(size))
        for i in draw.sample(range(size), 6):
            words |= {base, base[:i] + base[i + 1:], base[:i] + "z" + base[i:], base[:i] + "z" + base[i + 1:]}
    counts = {w: draw.choice([1, 2, 5, 30, 400, 5000, 90000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert {tuple(r) for r in spelling.group_variants(table, factor).collect()} == plain_variants(counts, factor)


def test_every_pair_is_met_once_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 10)
    words = ["letters" + a + b for a in "abcdefgh" for b in "abcdefgh"]
    found = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert {(r.word, r.n_near, r.form, r.root) for r in found} == {(w, 14, None, w) for w in words}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = {r.word: r.n for r in spelling.count_words(docs, least=1).collect()}
    assert found["x" * 3000] == 1 and found["stanbul"] == 1 and "brown" not in found
    assert spelling.group_variants(spelling.count_words(docs, shortest=1, least=1)).count() > 20
    assert spelling.group_variants(spelling.count_words(no_documents(spark))).count() == 0
    rows = [(None, 5), ("", 5), ("word", None), ("other", 1)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [tuple(r) for r in found] == [("other", None, "other", 1, 0, None)]
