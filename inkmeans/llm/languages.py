"""Language of texts by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A text gets the
same kind of profile, and the language whose profile holds the text's n-grams
the least out of place is predicted.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents
from inkmeans.llm.words import by_slice

# N-grams of one to GRAM letters; a word's edges count as a space.
GRAM = 3
PROFILE_SIZE = 300
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for everything that is no letter."""
    table = np.full(0x110000, 0x20, dtype=np.int64)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _grams(codes: np.ndarray) -> np.ndarray:
    """Codes of all n-grams that hold a letter; each letter takes 21 bits, so no two n-grams share a code."""
    codes = np.concatenate([[0x20], codes, [0x20]])
    codes = codes[np.append(True, (codes[1:] != 0x20) | (codes[:-1] != 0x20))]
    grams = [codes[codes != 0x20]]
    value = codes
    for n in range(2, GRAM + 1):
        value = (value[:-1] << 21) | codes[n - 1:]
        # A space may stand only at either end.
        inner = np.ones(len(value), dtype=bool)
        for j in range(1, n - 1):
            inner &= codes[j: j + len(value)] != 0x20
        grams.append(value[inner])
    return np.concatenate(grams)


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones the smaller code comes first."""
    distinct, counts = np.unique(grams, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:size]]


def _code_points(texts: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in pc.fill_null(texts, "").to_pylist()]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language over all rows with a text and a language.

    Each slice of texts adds up its own counts first. What reaches the driver
    is ``size`` codes for each language.
    """

    def count(batches):
        table = _letters()

        def part(batch: pa.RecordBatch):
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            points = _code_points(batch.column(0))
            for lang in sorted(set(langs)):
                chosen = [table[points[i]] for i in np.flatnonzero(langs == lang)]
                spaced = np.concatenate([np.append(codes, 0x20) for codes in chosen])
                grams, n = np.unique(_grams(spaced), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(n)], ["lang", "gram", "n"])

        yield from by_slice(part, 0)(batches)

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                     text_col: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score.

    An n-gram that a profile lacks counts as ``size`` places off. ``score`` is
    1 for a text whose n-grams are all in place and 0 for one that shares none.
    Texts that are null or have no letter get ``und`` and score 0, as does
    every text if there are no profiles; of equally near languages the first
    by name wins. Other columns are ignored.
    """
    languages = sorted(profiles)
    known = np.unique(np.array([gram for lang in languages for gram in profiles[lang]], dtype=np.int64))
    # places[l, g]: rank of the known n-gram g in language l; the last column stands for unknown n-grams.
    places = np.full((len(languages), len(known) + 1), -1, dtype=np.int64)
    for i, lang in enumerate(languages):
        places[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(batches):
        table = _letters()

        def one(codes: np.ndarray) -> tuple[str, float]:
            letters = table[codes]
            if not languages or not (letters != 0x20).any():
                return UNDETERMINED, 0.0
            top = _ranked(_grams(letters), size)
            at = np.minimum(np.searchsorted(known, top), len(known) - 1)
            held = places[:, np.where(known[at] == top, at, len(known))]
            off = np.where(held < 0, size, np.minimum(np.abs(held - np.arange(len(top))), size)).sum(axis=1)
            best = int(np.argmin(off))
            return languages[best], 1.0 - off[best] / (size * len(top))

        def part(batch: pa.RecordBatch):
            found = [one(codes) for codes in _code_points(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["doc_id", "lang_pred", "score"])

        yield from by_slice(part, 1)(batches)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _held_out(id_col: str) -> Column:
    """A fixed third of the ids, kept out of learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; profiles are learned without the held-out third."""
    docs = read_documents(spark, tables_dir)
    profiles = learn_profiles(docs.filter(~_held_out("doc_id")))
    return predict_language(docs, profiles).select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")
