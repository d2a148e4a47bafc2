"""Token counts, licence phrases and languages against the libraries and plain Python."""

import math
import os
import re
import unicodedata
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from inkmeans.llm import languages, licences, token_counts
from inkmeans.llm.piece_model import read_model
from inkmeans.llm.tables import stored
from rows import documents, no_documents, odd_documents


def encoder():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_token_counts_equal_the_library(spark, folder, request):
    path = request.getfixturevalue(folder)
    _, pairs = documents(spark, path)
    count = encoder()
    expected = {(i, len((t or "").encode()), len(count.encode(t or ""))) for i, t in pairs}
    rows = token_counts.document_token_counts(spark, path).collect()
    assert {tuple(r)[:3] for r in rows} == expected
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)


def test_token_counts_of_odd_rows(spark):
    docs = odd_documents(spark)
    count = encoder()
    expected = sorted((r.doc_id or -1, len(count.encode(r.text or ""))) for r in docs.collect())
    rows = token_counts.count_tokens(docs, read_model()).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in rows) == expected
    assert token_counts.count_tokens(no_documents(spark), read_model()).count() == 0


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_places(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
              if words[i: i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(places), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in places})))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_licence_places(spark, folder, request):
    path = request.getfixturevalue(folder)
    _, pairs = documents(spark, path)
    rows = licences.licence_report(spark, path).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_places(t) for i, t in pairs}
    assert any(r.n_base for r in rows)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in rows)


def test_licences_of_odd_rows(spark):
    texts = ["MIT License, CC-BY, cc by", "gnu general public", "license mit", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "BSD 3-Clause License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: plain_places(t) for i, t in enumerate(texts)}
    assert [rows[i].labels for i in range(7)] == ["cc-by,mit", "", "", "", "", "mit", "bsd"]
    assert licences.scan_licences(odd_documents(spark)).count() == 12
    assert licences.scan_licences(no_documents(spark)).count() == 0


def test_language_of_held_out_documents(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = languages.document_languages(spark, sf01).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and 200 < len(held) < 500
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    profiles = languages.learn_profiles(docs)
    assert set(profiles) == {"en", "de"}
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_language(docs, profiles).collect()}
    assert found[1][0] == "en" and found[6][0] == "de" and found[9][0] in {"en", "de"}
    assert found[3] == found[4] == found[5] == ("und", 0.0)
    assert languages.learn_profiles(no_documents(spark)) == {}
    assert {r.lang_pred for r in languages.predict_language(docs, {}).collect()} == {"und"}


def plain_profile(texts, size):
    """The most frequent n-grams of one to three letters, a space standing for a word's edges."""
    counts = Counter()
    for text in texts:
        letters = "".join((c.lower() if len(c.lower()) == 1 else c) if unicodedata.category(c)[0] == "L" else " " for c in text)
        for word in letters.split():
            counts.update(word)
            counts.update((f" {word} ")[i:i + 2] for i in range(len(word) + 1))
            counts.update((f" {word} ")[i:i + 3] for i in range(len(word)))

    def code(gram):
        value = 0
        for char in gram:
            value = value << 21 | ord(char)
        return value

    return sorted(counts, key=lambda gram: (-counts[gram], code(gram)))[:size]


def test_languages_equal_comparing_profiles_one_by_one(spark):
    # Invented sentences; one text is longer than a slice of texts that tasks take at once.
    known = {"en": ["The old bridge near the river", "There is nothing to see here, they said."],
             "de": ["Die alte Brücke über den Fluss", "Hier gibt es nichts zu sehen, sagten sie."],
             "pl": ["Stary most nad rzeką, żółw i łódź"]}
    asked = ["the other river", "nichts über die Brücke", "rzeka i most", "x", "12 34", "ÉTÉ İstanbul ŁÓDŹ",
             "they see the bridge over there " * 150_000]
    rows = [(text, lang) for lang, texts in known.items() for text in texts]
    for size in (15, 300):
        profiles = languages.learn_profiles(spark.createDataFrame(rows, "text string, lang string"), size=size)
        plain = {lang: plain_profile(texts, size) for lang, texts in known.items()}
        assert {lang: len(profile) for lang, profile in profiles.items()} == {lang: len(p) for lang, p in plain.items()}
        docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
        found = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_language(docs, profiles, size=size).collect()}
        for i, text in enumerate(asked):
            own = plain_profile([text], size)
            off = {lang: sum(min(abs(profile.index(gram) - place), size) if gram in profile else size
                             for place, gram in enumerate(own)) for lang, profile in plain.items()}
            best = min(sorted(off), key=off.get) if own else "und"
            assert found[i][0] == best and math.isclose(found[i][1], 1 - off[best] / (size * len(own)) if own else 0.0, abs_tol=1e-12)


def test_clusters_need_a_shared_folder(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "")
    assert stored(session.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "spark://some-host:7077")
    with pytest.raises(ValueError, match="checkpoint"):
        stored(session.range(3))
