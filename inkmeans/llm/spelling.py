"""Spelling variants: rare words one letter away from a much more frequent word.

Words that differ by one inserted, deleted or replaced letter have a common
beginning and a common end that together cover all of the longer word but one
letter. Beginnings and ends are measured for whole blocks of words at once, as
matrices of code points padded to equal width.

To decide which words are laid side by side, every word announces what is left
of it without a window of three letters, for each place of the window. Words one
letter apart agree outside some window. Groups thus hold only words that differ
within three letters, and stay small however large the vocabulary grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.llm.tables import stored
from inkmeans.llm.words import Words, by_slice, complete_groups, hash_words, split_words, text_bytes

# Letters left out of a key. Very long words use wider windows, so that no word has more than MAX_WINDOWS a length.
WINDOW = 3
MAX_WINDOWS = 16
# Rows of whole groups compared in one go, or one larger group.
BLOCK = 50_000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("a"): ord("z") + 1] = True
_LETTERS[0xC0:] = True


def _one_byte_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Latin letters as one byte each, A-Z in lower case, from UTF-8; any other byte becomes a space."""
    lead = data == 0xC3
    codes = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data)
    codes[data >= 0x80] = ord(" ")
    follows = np.flatnonzero(lead) + 1
    codes[follows] = data[follows] | 0x40
    return codes[~lead], offsets - np.append(0, np.cumsum(lead))[offsets]


def _count_batch(shortest: int):
    def run(batch: pa.RecordBatch):
        codes, offsets = _one_byte_letters(*text_bytes(batch.column(0)))
        words = split_words(codes, offsets, ~_LETTERS)
        long = words.ends - words.starts >= shortest
        kept = Words(codes, words.starts[long], words.ends[long], np.zeros(1, np.int64))
        _, first, n = np.unique(hash_words(kept), return_index=True, return_counts=True)
        spelt = [codes[a:b].tobytes().decode("latin-1")
                 for a, b in zip(kept.starts[first].tolist(), kept.ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(spelt, pa.string()), pa.array(n.astype(np.int64))], ["word", "n"])

    return run


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n) of every word of at least ``shortest`` letters that occurs ``least`` times or more.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z
    become lower case. Null and empty texts have none, and repeated rows count
    each time.
    """
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(by_slice(_count_batch(shortest), 0),
                                                                  "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _windows(words: DataFrame) -> DataFrame:
    """Each word under the hash of its letters outside each window.

    ``longer`` is the length of the longer word of the pairs that the row is for: the word's own, or one more.
    """
    width = F.greatest(F.lit(WINDOW), F.ceil(F.col("longer") / MAX_WINDOWS).cast("int"))
    left = F.col("window") * F.col("width")
    right = F.greatest(F.col("longer") - left - F.col("width"), F.lit(0))
    outside = [F.expr("substring(word, 1, `left`)"), F.expr("right(word, `right`)")]
    return (
        words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
        .withColumn("width", width)
        .withColumn("window", F.explode(F.sequence(F.lit(0), ((F.col("longer") - 1) / F.col("width")).cast("int"))))
        .withColumns({"left": left, "right": right})
        .select(F.xxhash64("longer", "window", *outside).alias("key"), "longer", "width", "window", "word", "n")
    )


def _code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    return np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1)


def _near_pairs(words: np.ndarray, keys: np.ndarray, longer: int, width: int,
                window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of words one letter apart, from rows sorted by key; each pair of words under one key only."""
    forwards, backwards = _code_points(words), _code_points([word[::-1] for word in words])
    sizes = np.array([len(word) for word in words])
    found = [np.zeros((2, 0), np.int64)]
    # The block is laid over itself, shifted by one more row each time, as far as the largest group reaches.
    shift, open_rows = 1, np.arange(len(words) - 1)
    while len(open_rows := open_rows[open_rows + shift < len(words)]):
        open_rows = open_rows[keys[open_rows] == keys[open_rows + shift]]
        a, b = open_rows, open_rows + shift
        start = np.argmax(forwards[a] != forwards[b], axis=1)
        end = np.argmax(backwards[a] != backwards[b], axis=1)
        near = (start + end >= longer - 1) & (np.maximum(sizes[a], sizes[b]) == longer)
        near &= (longer - end - 1) // width == window[a]  # the first of the windows that hold the edit
        found.append(np.stack([a[near], b[near]]))
        shift += 1
    return tuple(np.concatenate(found, axis=1))


def _compare(batches):
    """For every word with near words in its groups: how many, and the most frequent of them."""
    for table in complete_groups(batches, "key", BLOCK):
        longer = table.column("longer").to_numpy()
        for size in np.unique(longer):
            part = table.filter(pa.array(longer == size))
            words = part.column("word").to_pylist()
            n = part.column("n").to_numpy()
            a, b = _near_pairs(words, part.column("key").to_numpy(), int(size), part.column("width")[0].as_py(),
                               part.column("window").to_numpy())
            a, b = np.append(a, b), np.append(b, a)
            place = np.argsort(np.argsort(np.array(words, dtype=np.str_), kind="stable"), kind="stable")
            order = np.lexsort((place[b], -n[b], a))
            a, b = a[order], b[order]
            opens = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])
            best = b[opens].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in a[opens].tolist()], pa.string()),
                 pa.array(np.diff(np.append(opens, len(a)))), pa.array(n[best] if best else np.zeros(0, np.int64)),
                 pa.array([words[i] for i in best], pa.string())], ["word", "n_near", "near_n", "near"])


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """One row per row of ``words`` (word, n): word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other; ``n_near`` counts them. A word's ``form`` is its most
    frequent near word (of equals the first in code-point order), if that is at
    least ``factor`` times as frequent; else it is null, as is ``form_n``.
    ``root`` follows forms to the last one. ``factor`` must be above 1. Words
    are expected once each; null and empty ones, and words without a count, are
    left out. An empty table gives no rows.
    """
    words = stored(words.filter("word <> '' and n is not null").select("word", F.col("n").cast("long").alias("n")))
    rows = _windows(words).repartition("key").sortWithinPartitions("key")
    near = rows.mapInArrow(_compare, "word string, n_near long, near_n long, near string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    much = -F.col("best.n") >= F.col("n") * factor
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(much, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, -F.col("best.n")).alias("form_n")))
    return _with_roots(found)


def _with_roots(found: DataFrame) -> DataFrame:
    """Adds ``root``. Each round doubles how many forms are followed; counts grow at every step, so chains end."""
    steps = stored(found.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onwards = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")))
        steps = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                            "n", "n_near", "form_n")
