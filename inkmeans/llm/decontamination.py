"""Benchmark passages in documents, found by winnowing.

Of every ``span`` consecutive words only the shorter n-gram with the smallest
hash is kept as their fingerprint. Two texts that share ``span`` words keep the
same n-gram of them, so joining the fingerprints of documents and benchmark
misses no shared span. Each hit is then extended word by word in both directions
and stays if it reaches ``span`` words.

Fingerprints that no benchmark item has are dropped while a document is read.
What the items have is kept for that as a bit map of fixed size, so documents
send on little more than their hits. Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents, stored
from inkmeans.llm.words import (Words, by_slice, hash_runs, hash_words, lower_ascii, mix, runs_within, split_words,
                                text_bytes)

SPAN = 10
# Bits of the map of benchmark fingerprints.
SLOTS = 1 << 24

# Words consist of digits, lower-case letters and everything beyond ASCII.
_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[ord("0"): ord("9") + 1] = False
_SEPARATORS[ord("a"): ord("z") + 1] = False
_SEPARATORS[0x80:] = False

PRINTS = "array<struct<print: long, size: int, at: array<int>, near: array<long>>>"


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = split_words(lower_ascii(data), offsets, _SEPARATORS)
    return words, hash_words(words)


def _shape(span: int) -> tuple[int, int]:
    """Words of a fingerprint, and by how many words it can stand further right within ``span`` words."""
    gram = (span + 1) // 2
    return gram, span - gram


def winnow(hashes: np.ndarray, first: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words and hashes of the n-grams kept: the smallest of every ``span`` words, the last one of equals."""
    gram, slack = _shape(span)
    grams = hash_runs(hashes, gram)
    begin = runs_within(first, span)
    at, least = begin, grams[begin]
    for shift in range(1, slack + 1):
        other = grams[begin + shift]
        lower = other <= least
        at, least = np.where(lower, begin + shift, at), np.where(lower, other, least)
    at = np.unique(at)
    return at, grams[at]


def _surroundings(at: np.ndarray, hashes: np.ndarray, first: np.ndarray, span: int, outside: int) -> np.ndarray:
    """Word hashes around each kept n-gram, as far as a shared span can reach; ``outside`` beyond the text."""
    gram, slack = _shape(span)
    place = at[:, None] + np.arange(-slack, gram + slack)
    row = np.searchsorted(first, at, side="right") - 1
    inside = (place >= first[row][:, None]) & (place < first[row + 1][:, None])
    return np.where(inside, hashes[np.clip(place, 0, max(len(hashes) - 1, 0))], np.uint64(outside)).view(np.int64)


def _sized(prints: np.ndarray, size: int) -> np.ndarray:
    return mix(prints + np.uint64(size))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def _item_prints(span: int):
    def run(batch: pa.RecordBatch):
        words, hashes = _words(batch.column(1))
        at, prints = winnow(hashes, words.first, span)
        width = sum(_shape(span)) + _shape(span)[1]
        rows = [np.searchsorted(words.first, at, side="right") - 1]
        prints, sizes = [_sized(prints, span)], [np.full(len(at), span)]
        near = _surroundings(at, hashes, words.first, span, 1).ravel()
        for size in range(1, span):  # a shorter item is one fingerprint
            short = np.flatnonzero(words.counts == size)
            if len(short):
                rows.append(short)
                prints.append(_sized(hash_runs(hashes, size)[words.first[short]], size))
                sizes.append(np.full(len(short), size))
        held = np.where(np.concatenate(sizes) == span, width, 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(prints).view(np.int64)),
             pa.array(np.concatenate(sizes).astype(np.int32)), _lists(near, held)],
            ["item_id", "print", "size", "item_near"])

    return run


def _document_prints(span: int, sizes: list[int], known: np.ndarray):
    """Words of each document and its fingerprints that ``known`` has, each with all its places."""

    def listed(prints: np.ndarray) -> np.ndarray:
        slot = prints % np.uint64(SLOTS)
        return (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def run(batch: pa.RecordBatch):
        words, hashes = _words(batch.column(2))
        found = []
        for size in sizes:
            if size == span:
                at, prints = winnow(hashes, words.first, span)
            else:
                at = runs_within(words.first, size)
                prints = hash_runs(hashes, size)[at]
            prints = _sized(prints, size)
            kept = listed(prints)
            found.append((at[kept], prints[kept], np.full(kept.sum(), size)))
        at, prints, size = (np.concatenate(part) for part in zip(*found, strict=True)) if found else np.zeros((3, 0), int)
        row = np.searchsorted(words.first, at, side="right") - 1
        order = np.lexsort((at, prints, row))
        at, prints, size, row = at[order], prints[order], size[order], row[order]
        # One entry for each document and fingerprint.
        opens = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (prints[1:] != prints[:-1]))[: len(row)])
        places = np.diff(np.append(opens, len(row)))
        near = _surroundings(at[size == span], hashes, words.first, span, 0)
        entries = pa.StructArray.from_arrays(
            [pa.array(prints[opens].astype(np.uint64).view(np.int64)), pa.array(size[opens].astype(np.int32)),
             _lists((at - words.first[row]).astype(np.int32), places),
             _lists(near.ravel(), np.where(size[opens] == span, places * near.shape[1], 0))],
            ["print", "size", "at", "near"])
        each = np.bincount(row[opens], minlength=batch.num_rows)
        held = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(each)).astype(np.int32)), entries)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words.counts), held],
                                         ["doc_id", "row_key", "n_words", "prints"])

    return run


def _extend(span: int):
    """Spans of at least ``span`` equal words around the places of each joined fingerprint."""
    gram, slack = _shape(span)
    width = gram + 2 * slack

    def run(batches):
        for batch in batches:
            at, near = batch.column("at"), batch.column("near")
            places = np.asarray(at.value_lengths())
            start = np.asarray(at.flatten()).astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), places)
            size = np.asarray(batch.column("size"))[row].astype(np.int64)
            stop = start + size
            long = size == span
            if long.any():
                ours = np.asarray(near.flatten()).reshape(-1, width)
                lines = np.cumsum(np.asarray(batch.column("size")) == span) - 1
                equal = ours == np.asarray(batch.column("item_near").flatten()).reshape(-1, width)[lines[row[long]]]
                before = np.cumprod(equal[:, :slack][:, ::-1], axis=1).sum(axis=1)
                after = np.cumprod(equal[:, slack:], axis=1).sum(axis=1)
                start[long] -= before
                stop[long] = start[long] + np.where(after >= gram, before + after, 0)
            kept = stop - start >= size
            spans = pa.StructArray.from_arrays([pa.array(start[kept].astype(np.int32)),
                                                pa.array(stop[kept].astype(np.int32))], ["start", "end"])
            ends = np.append(0, np.cumsum(np.bincount(row[kept], minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("items"), pa.ListArray.from_arrays(pa.array(ends), spans)],
                ["row_key", "items", "spans"])

    return run


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def step(acc, x):
        return F.struct(F.greatest(acc["end"], x["end"]).alias("end"),
                        (acc["n"] + F.greatest(x["end"] - F.greatest(acc["end"], x["start"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, start, step, lambda acc: acc["n"])


def _bit_map(prints: DataFrame) -> np.ndarray:
    """Which slots the fingerprints take, as SLOTS bits; the driver gets no more than that."""
    slot = F.pmod("print", F.lit(SLOTS))
    blocks = (prints.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow())
    known = np.zeros(SLOTS // 64, np.uint64)
    known[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
    return known


def find_leaks(docs: DataFrame, items: DataFrame, span: int = SPAN, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, ``spans`` and ``items``.

    ``spans`` are the places (start, end; words from 0, end exclusive) that share
    at least ``span`` consecutive words with a benchmark item, or all words of
    an item that has fewer. They may overlap; ``n_hit`` counts each word once.
    ``items`` are the ids of those items as sorted strings. A-Z count as lower
    case, and anything but letters, digits and characters beyond ASCII ends a
    word. Null and empty texts have no words and neither hit nor are hit. Items
    without an id count for spans but aren't listed, and items that share an id
    are one. Rows that repeat an id each get their own result. Empty tables give
    no rows or no hits; other columns are ignored.
    """
    prints = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    prints = stored(
        prints.mapInArrow(by_slice(_item_prints(span), 1), "item_id string, print long, size int, item_near array<long>")
        .groupBy("print", "size", "item_near").agg(F.collect_set("item_id").alias("items")))
    sizes = sorted(row["size"] for row in prints.select("size").distinct().collect())
    # Rows with equal id and text have equal hits, so they may share a key.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    read = stored(rows.mapInArrow(by_slice(_document_prints(span, sizes, _bit_map(prints)), 2),
                                  f"doc_id {kind}, row_key long, n_words long, prints {PRINTS}"))
    # Both sides are stored tables: Spark knows their sizes, broadcasts a small one and splits hot fingerprints.
    joined = (read.filter(F.size("prints") > 0).dropDuplicates(["row_key"]).select("row_key", F.inline("prints"))
              .join(prints, ["print", "size"])
              .select("row_key", "size", "at", "near", "item_near", "items"))
    hits = (
        joined.mapInArrow(_extend(span), "row_key long, items array<string>, spans array<struct<start: int, end: int>>")
        .filter(F.size("spans") > 0).groupBy("row_key")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    none = {name: F.coalesce(name, F.array().cast(hits.schema[name].dataType)) for name in ("spans", "items")}
    return (read.drop("prints").join(hits, "row_key", "left").withColumns(none)
            .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many of its words repeat ten or more in a row of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_leaks(read_documents(spark, tables_dir), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_leaks(docs: DataFrame, items: DataFrame, span: int = SPAN, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns and rows without an id kept."""
    gone = find_leaks(docs, items, span, id_col, text_col).filter("n_hit > 0").select(F.col("doc_id").alias("_hit_id"))
    return docs.join(gone.distinct(), F.col(id_col) == F.col("_hit_id"), "left_anti")
