"""Licence notices in texts, found through the rarest words of known licence phrases.

An index lists at which place each phrase holds each of its words. For every
text only the phrases' rarest words, by how many documents of the corpus have
them, are looked up. Where they all stand at the same distances as in the
phrase, the phrase may start there, and its mandatory words are then verified
one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents
from inkmeans.llm.words import by_slice, hash_words, lower_ascii, split_words, text_bytes

# Licence phrases: (label, words; "*" stands for any one word).
BASE_PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
MORE_PHRASES = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("bsd", "bsd * clause license"),
    ("cc-by", "creative commons attribution"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
# How many of a phrase's rarest words must be in line before its other words are compared.
ANCHORS = 2

# Words consist of digits, lower-case letters and everything beyond ASCII.
_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[ord("0"): ord("9") + 1] = False
_SEPARATORS[ord("a"): ord("z") + 1] = False
_SEPARATORS[0x80:] = False


@dataclass(frozen=True)
class Phrase:
    label: str
    words: tuple[str, ...]
    base: bool

    @property
    def mandatory(self) -> list[tuple[int, str]]:
        return [(at, word) for at, word in enumerate(self.words) if word != "*"]


PHRASES = [Phrase(label, tuple(text.split()), base)
           for base, listed in ((True, BASE_PHRASES), (False, MORE_PHRASES)) for label, text in listed]


def _hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words, pa.string()))
    return hash_words(split_words(data, offsets, _SEPARATORS))


def _hashed(column: pa.Array):
    data, offsets = text_bytes(column)
    words = split_words(lower_ascii(data), offsets, _SEPARATORS)
    return words, hash_words(words)


def _positions(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words of the sorted ``vocabulary`` stand, and which word each is."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == hashes)
    return found, at[found]


def document_frequencies(docs: DataFrame, text_col: str, words: list[str]) -> dict[str, int]:
    """In how many rows each of the given words occurs; one number per listed word reaches the driver."""
    hashes = _hashes_of(words)
    order = np.argsort(hashes)
    vocabulary = hashes[order]

    def count(batches):
        held = np.zeros(len(vocabulary), np.int64)

        def part(batch: pa.RecordBatch):
            split, hashed = _hashed(batch.column(0))
            found, word = _positions(vocabulary, hashed)
            row = np.searchsorted(split.first, found, side="right") - 1
            held[:] += np.bincount(np.unique(row * len(vocabulary) + word) % len(vocabulary),
                                   minlength=len(vocabulary))
            return iter(())

        for _ in by_slice(part, 0)(batches):
            pass
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["word", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
    return {words[order[row["word"]]]: row["n"] for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[Phrase] = PHRASES) -> DataFrame:
    """One row per row of ``docs`` with all places of the given licence phrases.

    Columns: doc_id, n_words, n_base, first_word, last_word (places of base
    phrases, words counted from 0), base_labels, labels (distinct, sorted,
    comma-joined) and score, the length of the longest phrase found as a
    share of the longest phrase known for its label. Null and empty texts have
    no words and no labels; other columns are ignored.
    """
    vocabulary_words = sorted({word for phrase in phrases for _, word in phrase.mandatory})
    frequency = document_frequencies(docs, text_col, vocabulary_words)
    hashes = dict(zip(vocabulary_words, _hashes_of(vocabulary_words), strict=True))
    vocabulary = np.sort(np.array(list(hashes.values())))
    # The index: for each phrase, the places of its rarest words and of all mandatory ones.
    index = []
    for phrase in phrases:
        rarest = sorted(phrase.mandatory, key=lambda item: (frequency.get(item[1], 0), item[0]))[:ANCHORS]
        index.append(([(at, int(np.searchsorted(vocabulary, hashes[word]))) for at, word in rarest],
                      [(at, hashes[word]) for at, word in phrase.mandatory]))
    longest = {phrase.label: max(len(p.words) for p in phrases if p.label == phrase.label) for phrase in phrases}

    def part(batch: pa.RecordBatch):
        split, hashed = _hashed(batch.column(1))
        found, word = _positions(vocabulary, hashed)
        n = batch.num_rows
        n_base, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        score = np.zeros(n)
        labels: dict[int, set[str]] = {}
        base_labels: dict[int, set[str]] = {}
        for phrase, (anchors, mandatory) in zip(phrases, index, strict=True):
            starts = None
            for at, anchor in anchors:
                here = found[word == anchor] - at
                starts = here if starts is None else np.intersect1d(starts, here, assume_unique=True)
            starts = starts[starts >= 0]
            rows = np.searchsorted(split.first, starts, side="right") - 1
            within = starts + len(phrase.words) <= split.first[rows + 1]
            starts, rows = starts[within], rows[within]
            for at, expected in mandatory:
                right = hashed[starts + at] == expected
                starts, rows = starts[right], rows[right]
            if not len(rows):
                continue
            np.maximum.at(score, rows, len(phrase.words) / longest[phrase.label])
            for row in np.unique(rows).tolist():
                labels.setdefault(row, set()).add(phrase.label)
                if phrase.base:
                    base_labels.setdefault(row, set()).add(phrase.label)
            if phrase.base:
                n_base += np.bincount(rows, minlength=n)
                np.minimum.at(first, rows, starts - split.first[rows])
                np.maximum.at(last, rows, starts - split.first[rows])
        none = n_base == 0
        listed = [pa.array([",".join(sorted(held.get(row, ()))) for row in range(n)]) for held in (base_labels, labels)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(split.counts), pa.array(n_base), pa.array(first, mask=none),
             pa.array(last, mask=none), *listed, pa.array(score)],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(by_slice(part, 1), "doc_id long, n_words long, n_base long, first_word long, "
                           "last_word long, base_labels string, labels string, score double")


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence phrases: how many, where, and for which licences."""
    return scan_licences(read_documents(spark, tables_dir))
