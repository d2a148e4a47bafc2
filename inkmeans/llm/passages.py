"""Passages that several documents share, removed from all but the first.

A passage is shared if a window of ``size`` words occurs in an earlier document
too. To compare all windows without shuffling each of them, neighbouring windows
whose rarest word is the same travel together as one packed string, to the bin
of that word. Equal windows have the same rarest word, so they always meet.

* Rarest words make even bins. Windows of frequent words alone, which would
  crowd the bins of those words, travel one by one and are spread by content.
* A packed string that several documents of one slice of the input share is
  settled there for all but the first of them. So however often a passage
  occurs, each slice sends it once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents
from inkmeans.llm.words import (Words, by_slice, complete_groups, hash_runs, hash_words, mix, runs_within, split_words,
                                text_bytes)

WINDOW = 13
# Word hashes are counted in this many slots to rank words by frequency.
SLOTS = 1 << 16
# A slot with more than this share of all words counts as frequent.
FREQUENT = 1 / 2048
# Rows without an id come after all others.
LAST = (1 << 63) - 1

_PACK = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32()), ("words", pa.binary())])
_SPANS = "bin int, pack binary, doc_id long, text_key int, start int, stop int"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _word_ranks(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Rank of each slot, rarest first, and the first rank that is frequent. Counts all words of all rows."""

    def count(batches):
        held = np.zeros(SLOTS, np.int64)

        def part(batch: pa.RecordBatch):
            held[:] += np.bincount(_slots(hash_words(split_words(*text_bytes(batch.column(0))))), minlength=SLOTS)
            return iter(())

        for _ in by_slice(part, 0)(batches):
            pass
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["slot", "n"])

    counts = np.zeros(SLOTS, np.int64)
    # At most SLOTS rows reach the driver, whatever the size of the corpus.
    for row in docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    order = np.argsort(counts, kind="stable")
    ranks = np.empty(SLOTS, np.uint64)
    ranks[order] = np.arange(SLOTS, dtype=np.uint64)
    return ranks, int(np.searchsorted(counts[order], max(counts.sum() * FREQUENT, 1), side="right"))


def _spaced_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts; all their bytes with one space after each word; where each word starts there."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", "")
    words = split_words(*text_bytes(texts))
    kept = np.zeros(len(words.data) + 1, dtype=np.int8)
    kept[words.starts] += 1
    kept[words.ends + 1] -= 1 if len(words.ends) else 0
    kept = np.cumsum(kept, dtype=np.int8)[:-1] > 0
    # Words one separator apart touch: the end of one span is the start of the next.
    data = words.data.copy()
    data[words.ends] = 0x20
    return words, data[kept], np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])


def _least_within(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each run of ``size`` neighbours."""
    span = 1
    while span < size and len(values) > 1:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _merged(group: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Touching or overlapping spans of one group as one; input in order of group and start, stops not falling."""
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (group[1:] != group[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(opens)
    return group[first], start[first], stop[np.append(first[1:], len(start)) - 1] if len(start) else stop


def _packer(ranks: np.ndarray, frequent: int, size: int, bins: int):
    """Turns a slice of texts into one pack of strings for each bin, and spans that are settled already."""

    def part(batch: pa.RecordBatch):
        ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        words, data, at = _spaced_words(batch.column(2))
        windows = runs_within(words.first, size)
        if not len(windows):
            return
        hashes = hash_words(words)
        order = (ranks[_slots(hashes)] << np.uint64(48)) | (hashes >> np.uint64(16))
        least = _least_within(order, size)[windows]
        lone = (least >> np.uint64(48)) >= frequent
        target = np.where(lone, hash_runs(hashes, size)[windows], mix(least))

        opens = np.ones(len(windows), dtype=bool)
        opens[1:] = lone[1:] | lone[:-1] | (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)
        place = np.arange(len(windows))
        opens |= (place - np.maximum.accumulate(np.where(opens, place, 0))) % size == 0
        first = np.flatnonzero(opens)
        count = np.diff(np.append(first, len(windows)))
        begin = windows[first]
        end = begin + count + size - 1
        row = np.searchsorted(words.first, begin, side="right") - 1
        begin_in_row = begin - words.first[row]

        held = data.tobytes()
        strings = pa.array([held[a:b] for a, b in zip(at[begin].tolist(), at[end].tolist(), strict=True)], pa.binary())
        same = strings.dictionary_encode()
        code = same.indices.to_numpy()
        earliest = np.full(len(same.dictionary), LAST)
        np.minimum.at(earliest, code, ids[row])
        settled = ids[row] > earliest[code]

        rows, start, stop = _merged(row[settled], begin_in_row[settled], (begin_in_row + end - begin)[settled])
        none = pa.nulls(len(rows), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array((rows % bins).astype(np.int32)), none, pa.array(ids[rows]), pa.array(keys[rows]),
             pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
            ["bin", "pack", "doc_id", "text_key", "start", "stop"])

        bin_of = (target[first] % np.uint64(bins)).astype(np.int32)
        sent = np.flatnonzero(~settled)
        sent = sent[np.argsort(bin_of[sent], kind="stable")]
        table = pa.RecordBatch.from_arrays(
            [pa.array(ids[row[sent]]), pa.array(keys[row[sent]]), pa.array(begin_in_row[sent].astype(np.int32)),
             strings.take(pa.array(sent))], schema=_PACK)
        used, cuts = np.unique(bin_of[sent], return_index=True)
        packs = [_packed(table.slice(a, b - a)) for a, b in zip(cuts, np.append(cuts, len(sent))[1:], strict=True)]
        empty = pa.nulls(len(used), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(packs, pa.binary()), pa.nulls(len(used), pa.int64()), empty, empty, empty],
            ["bin", "pack", "doc_id", "text_key", "start", "stop"])

    return part


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _PACK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _repeated_in_bin(packs: list[bytes], size: int) -> pa.RecordBatch:
    """Spans of the windows in one bin that an earlier document holds too."""
    table = pa.concat_tables([pa.ipc.open_stream(pack).read_all() for pack in packs]).combine_chunks()
    ids, keys, begin = (table.column(name).to_numpy() for name in ("doc_id", "text_key", "start"))
    words = split_words(*text_bytes(table.column("words").combine_chunks()))
    edges = pa.py_buffer(np.append(words.starts, len(words.data)))
    tokens = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, edges, pa.py_buffer(words.data)])
    numbers = tokens.dictionary_encode().indices.to_numpy()
    windows = runs_within(words.first, size)
    row = np.searchsorted(words.first, windows, side="right") - 1

    # Sorting brings equal windows together. Hashes sort fast; should two different windows ever share one,
    # the words themselves are sorted.
    value = hash_runs(mix(numbers.astype(np.uint64) + np.uint64(1)), size)[windows]
    order = np.argsort(value)
    alike = np.flatnonzero(value[order][1:] == value[order][:-1])
    a, b = windows[order[alike]], windows[order[alike + 1]]
    if any((numbers[a + j] != numbers[b + j]).any() for j in range(size)):
        every = np.lib.stride_tricks.sliding_window_view(numbers, size)[windows]
        value = np.unique(every, axis=0, return_inverse=True)[1]
        order = np.argsort(value)
    first = np.flatnonzero(np.append(True, value[order][1:] != value[order][:-1]))
    earliest = np.repeat(np.minimum.reduceat(ids[row[order]], first), np.diff(np.append(first, len(order))))
    late = np.zeros(len(windows), dtype=bool)
    late[order] = ids[row[order]] > earliest

    start = (windows - words.first[row])[late]
    rows, start, stop = _merged(row[late], start, start + size)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[rows]), pa.array(keys[rows]), pa.array((begin[rows] + start).astype(np.int32)),
         pa.array((begin[rows] + stop).astype(np.int32))], ["doc_id", "text_key", "start", "stop"])


def _search_bins(size: int):
    def search(batches):
        for table in complete_groups(batches, "bin", 1):
            bins = table.column("bin").to_numpy()
            for begin, end in zip(*(lambda cuts: (cuts, np.append(cuts[1:], len(bins))))(
                    np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))), strict=True):
                rows = table.slice(begin, end - begin)
                settled = rows.filter(pc.is_null(rows.column("pack"))).select(["doc_id", "text_key", "start", "stop"])
                yield from settled.to_batches()
                packs = rows.column("pack").drop_null().to_pylist()
                if packs:
                    yield _repeated_in_bin(packs, size)

    return search


def _remove(batch: pa.RecordBatch):
    """Texts without the words that their spans cover."""
    words, data, at = _spaced_words(batch.column(1))
    spans = batch.column(2)
    row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    flat = spans.flatten()
    edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edge, words.first[row] + flat.field("start").to_numpy(), 1)
    np.add.at(edge, words.first[row] + flat.field("stop").to_numpy(), -1)
    kept = np.cumsum(edge)[:-1] == 0

    before = np.concatenate([[0], np.cumsum(kept)])
    n_kept = np.diff(before[words.first])
    held = np.repeat(kept, np.diff(at))
    # No space after a row's last word.
    last = np.flatnonzero(kept)[before[words.first[1:]][n_kept > 0] - 1]
    held[at[last + 1] - 1] = False
    size = np.concatenate([[0], np.cumsum(held)])[at[words.first]]
    text = pa.Array.from_buffers(pa.large_string(), batch.num_rows,
                                 [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[held])])
    yield pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(words.counts), pa.array(words.counts - n_kept), text.cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept_text.

    A word goes if a window of ``size`` words around it also occurs in a
    document with a smaller id. Windows are judged on the texts as given.
    Remaining words are joined by single spaces. Texts that are null, empty or
    shorter than a window lose nothing. Rows without an id count as one last
    document, rows that repeat an id as parts of one document; an empty table
    gives no rows and other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc_id"),
                       F.hash(text).alias("text_key"), text.alias("text"))
    ranks, frequent = _word_ranks(rows)
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = rows.mapInArrow(by_slice(_packer(ranks, frequent, size, bins), 2), _SPANS)
    spans = packs.repartition("bin").sortWithinPartitions("bin").mapInArrow(
        _search_bins(size), "doc_id long, text_key int, start int, stop int")
    gone = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    left = rows.join(gone, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    cleaned = left.mapInArrow(by_slice(_remove, 1), "doc_id long, n_words long, n_removed long, kept_text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and the SHA-256 of what it keeps."""
    cleaned = remove_shared_passages(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
