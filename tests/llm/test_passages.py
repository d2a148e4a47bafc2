"""Shared passages against a plain search over all windows."""

import hashlib
import random
import re

import pytest

from inkmeans.llm import passages
from rows import documents, no_documents, odd_documents


def plain_removal(pairs, size):
    """(doc_id, text) -> (n_words, n_removed, kept text), by looking every window up."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in pairs]
    first = {}
    for i, words in split:
        for k in range(len(words) - size + 1):
            window = tuple(words[k: k + size])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k: k + size])] < i for j in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_given_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    _, pairs = documents(spark, path)
    expected = {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_removal(pairs, 13)}
    assert {tuple(r) for r in passages.documents_without_shared_passages(spark, path).collect()} == expected
    assert any(gone for _, _, gone, _ in expected)


@pytest.mark.parametrize("size", [1, 3, 13])
def test_few_distinct_words_and_many_copies(spark, size):
    # Few words make many equal windows, long runs of one word and frequent words only.
    draw = random.Random(size)
    pairs = [(i, draw.choice([" ", "\n"]).join(draw.choice("ab") * draw.choice([1, 1, 2]) for _ in range(draw.randrange(60))))
             for i in range(60)]
    pairs += [(100 + i, pairs[i % 3][1]) for i in range(20)] + [(200, "a " * 500), (201, "a " * 400)]
    docs = spark.createDataFrame(pairs, "doc_id long, text string").repartition(5)
    found = passages.remove_shared_passages(docs, size=size).collect()
    assert sorted(tuple(r) for r in found) == sorted(plain_removal(pairs, size))


def test_odd_rows(spark):
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, r.text) for r in odd_documents(spark).collect()]
    found = [(r.doc_id or 1 << 62, *tuple(r)[1:]) for r in passages.remove_shared_passages(odd_documents(spark)).collect()]
    assert sorted(found) == sorted(plain_removal(rows, 13))
    assert passages.remove_shared_passages(no_documents(spark)).count() == 0
