"""Texts that share most of their word n-grams, grouped exactly.

Two texts are linked if the Jaccard similarity of their n-gram sets reaches a
threshold. Comparing all pairs is out of the question, so it is first settled
which texts can be linked at all:

1. Linked sets are of similar size and differ in at most d elements, where d
   follows from size and threshold. Dealt by hash into more than d classes,
   some class is therefore the same in both. Each text thus announces a key for
   each of its classes, and linked texts always share a key. Passages that many
   texts contain do not matter, since a whole class has to be the same.
2. In a large corpus, keys shared by chance connect very many texts. Short
   sketches of the texts connected in this way, separately for each class of
   sizes, rule out nearly all that are not linked (see ``sketches``).
3. Texts that are still connected are brought together and searched for real
   links through inverted lists (see ``overlap_search``).

Very large sets of candidates are split into blocks, and each pair of blocks is
searched on its own, so no task holds more than two blocks. Sketches are small
enough to be copied for that; whole texts are only where they really are alike.

Equal sets are represented by one of them throughout. Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.components import connected_components
from inkmeans.llm.overlap_search import link_sets
from inkmeans.llm.sketches import group_similar, sketch_sets
from inkmeans.llm.tables import maybe_in, read_documents, stored
from inkmeans.llm.words import (by_slice, complete_groups, hash_runs, hash_words, lower_ascii, mix, runs_within,
                                split_words, text_bytes)

WORDS = 5
PERCENT = 80
# The low bits of a key name the size class it stands for.
LEVEL_BITS = 10
# Candidates that one task compares with each other or with as many others.
BLOCK = 4096
# The same for candidates of which only sketches are compared.
SKETCH_BLOCK = 16384


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, sorted, and where each text's begin.

    A text of fewer than ``size`` words has its whole sequence as one n-gram.
    """
    data, offsets = text_bytes(texts)
    words = split_words(lower_ascii(data), offsets)
    hashes = hash_words(words)
    runs = hash_runs(hashes, size)[runs_within(words.first, size)]
    ends = np.cumsum(np.maximum(words.counts - size + 1, 0))
    sets = [np.unique(part) for part in np.split(runs, ends[:-1])] if len(texts) else []
    for n in range(1, size):
        for row in np.flatnonzero(words.counts == n):
            sets[row] = hash_runs(hashes[words.first[row]: words.first[row] + n], n)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), first


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values modulo 2 ** 64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def _size_classes(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of size classes such that linked sets are in the same or neighbouring classes."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
    return np.array([*bounds, bounds[-1] * 100 // percent + 2])


def _with_level(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    return (keys << np.uint64(LEVEL_BITS)) | np.minimum(level, (1 << LEVEL_BITS) - 1).astype(np.uint64)


def class_keys(elements: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) pairs such that any two linked, unequal sets share a key.

    Each size class has its own number of hash classes; a set uses that of its
    own size class and of the one below. A set whose elements fall into no more
    than d hash classes could differ in all of them. Linked sets without a
    common class are both of that kind, so those share one more key.
    """
    sizes = np.diff(first)
    bounds = _size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(bounds, sizes, side="right") - 1
    sets, keys = [], []
    for level in (own, own - 1):
        differ = np.where(level >= 0, (bounds[np.maximum(level, 0) + 1] - 1) * (100 - percent) // percent, 0)
        differ[sizes == 0] = 0
        # A fifth more than needed: even very long sets then practically never miss so many classes.
        classes = np.where(differ > 0, differ + differ // 5 + 2 + np.ceil(2 * np.sqrt(differ)).astype(np.int64), 0)
        start = np.concatenate([[0], np.cumsum(classes)])
        used = np.repeat(classes > 0, sizes)
        each = np.repeat(np.arange(len(sizes)), sizes)[used]
        slot = start[each] + (elements[used] % classes[each].astype(np.uint64)).astype(np.int64)
        content = np.zeros(start[-1], np.uint64)
        np.add.at(content, slot, mix(elements[used] + np.uint64(0x5851F42D4C957F2D)))
        filled = np.bincount(slot, minlength=start[-1]) > 0
        row = np.repeat(np.arange(len(sizes)), classes)
        number = np.arange(start[-1]) - start[row]
        salt = mix((level[row] * (1 << 32) + number).astype(np.uint64) + np.uint64(1))
        sets.append(row[filled])
        keys.append(_with_level(mix(content + salt), level[row])[filled])
        sparse = np.flatnonzero((differ > 0) & (np.bincount(row[filled], minlength=len(sizes)) <= differ))
        sets.append(sparse)
        keys.append(_with_level(np.full(len(sparse), 0x14057B7EF767814F, np.uint64), level[sparse]))
    return np.concatenate(sets), np.concatenate(keys)


def _connect(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys with one id each, and (size class, a, b) for every id that is connected to a smaller b.

    Ids are connected within their size class if they share a key, directly or
    through others. Each key and each pair names the smallest id of its set, so
    there is one pair per id and size class however many keys are shared.
    """
    level = (keys & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64)
    order = np.lexsort((ids, level))
    opens = np.append(True, (level[order][1:] != level[order][:-1]) | (ids[order][1:] != ids[order][:-1]))[: len(ids)]
    nodes = order[opens]
    node = np.empty(len(ids), np.int64)
    node[order] = np.cumsum(opens) - 1

    by_key = np.argsort(keys, kind="stable")
    keys, node = keys[by_key], node[by_key]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    members = np.diff(np.append(start, len(keys)))
    parent = np.arange(len(nodes))
    while len(keys):
        # Every set hangs itself under the smallest set that it shares a key with.
        root = parent[node]
        smallest = np.repeat(np.minimum.reduceat(root, start), members)
        if np.array_equal(root, smallest):
            break
        np.minimum.at(parent, root, smallest)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    moved = np.flatnonzero(parent != np.arange(len(nodes)))
    pairs = np.stack([level[nodes[moved]], ids[nodes[moved]], ids[nodes[parent[moved]]]])
    return keys[start], ids[nodes[parent[node[start]]]], pairs


def _pairs_batch(pairs: np.ndarray) -> pa.RecordBatch:
    n = pairs.shape[1]
    return pa.RecordBatch.from_arrays([pa.array((pairs[1] & 0xFFFF).astype(np.int32)), pa.nulls(n, pa.binary()),
                                       *map(pa.array, pairs)], ["bin", "pack", "part", "a", "b"])


def _announce(size: int, percent: int, bins: int):
    """Keys of a slice of texts, packed by bin. Texts of the slice that share a key are connected at once,
    and only one of them is sent on, so a key shared by very many texts stays small."""

    def part(batch: pa.RecordBatch):
        ids = batch.column(0).to_numpy()
        elements, first = _shingle_sets(batch.column(1), size)
        sets, keys = class_keys(elements, first, percent)
        keys, held, pairs = _connect(keys, ids[sets])
        yield _pairs_batch(pairs)
        target = ((keys >> np.uint64(LEVEL_BITS)) % np.uint64(bins)).astype(np.int32)
        order = np.argsort(target, kind="stable")
        used, cuts = np.unique(target[order], return_index=True)
        rows = np.stack([keys.view(np.int64), held])[:, order]
        packs = [rows[:, a:b].tobytes() for a, b in zip(cuts, np.append(cuts, len(order))[1:], strict=True)]
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packs, pa.binary()), none, none, none],
                                         ["bin", "pack", "part", "a", "b"])

    return part


def _meet(batches):
    """Pairs of texts that share a key, from the packs of each bin."""
    for table in complete_groups(batches, "bin", 1):
        known = table.filter(table.column("pack").is_null()).select(["part", "a", "b"])
        yield from known.to_batches()
        packs = [np.frombuffer(pack, np.int64).reshape(2, -1) for pack in table.column("pack").drop_null().to_pylist()]
        if packs:
            keys, ids = np.concatenate(packs, axis=1)
            yield _pairs_batch(_connect(keys.view(np.uint64), ids)[2]).select(["part", "a", "b"])


def _units(candidates: DataFrame, block: int) -> DataFrame:
    """(part, doc_id, side, unit) such that any two texts of a component share a unit.

    Units hold one block of a component or two, its sides, of about ``block`` texts each.
    """
    blocks = (candidates.groupBy("part", "component")
              .agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        candidates.join(blocks, ["part", "component"]).withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", F.col("node").alias("doc_id"), "side",
                F.xxhash64("part", "component", F.least("side", "other"), F.greatest("side", "other")).alias("unit"))
    )


def _sift(percent: int):
    """Candidates that share a unit and whose sketches don't rule out a link, as (part, a, b)."""

    def search(batches):
        for table in complete_groups(batches, "unit", BLOCK // 4):
            ids, part, unit, side, sizes = (table.column(name).to_numpy()
                                            for name in ("doc_id", "part", "unit", "side", "n_shingles"))
            sketches = table.column("sketch").combine_chunks()
            cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1), len(unit)]
            labels = np.concatenate([start + group_similar(sketches.slice(start, stop - start), sizes[start:stop],
                                                           side[start:stop], percent)
                                     for start, stop in zip(cuts, cuts[1:], strict=False)])
            moved = np.flatnonzero(ids != ids[labels])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (part[moved], ids[moved], ids[labels[moved]]))],
                                             ["part", "a", "b"])

    return search


def _link(size: int, percent: int):
    """Real links among the candidates that share a unit, as (a, b)."""

    def search(batches):
        for table in complete_groups(batches, "unit", BLOCK // 4):
            ids = table.column("doc_id").to_numpy()
            elements, first = _shingle_sets(table.column("text").combine_chunks(), size)
            labels = link_sets(elements, first, table.column("unit").to_numpy(), percent)
            # Every text names the smallest id of its set, so that sets which meet nowhere else are settled at once.
            smallest = ids.copy()
            np.minimum.at(smallest, labels, ids)
            moved = np.flatnonzero(ids != smallest[labels])
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(smallest[labels[moved]])], ["a", "b"])

    return search


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest id reachable through links; texts are
    linked if 100 * intersection >= percent * union of their sets of
    ``size``-word n-grams, A-Z taken as lower case. Null, empty and blank texts
    have no n-grams and are linked with nothing. Rows that share an id are one
    document and so linked with each other; rows without an id are linked with
    nothing and have no component. An empty table gives no rows; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession

    def measure(batch: pa.RecordBatch):
        elements, first = _shingle_sets(batch.column(1), size)
        sums = [_sums(mix(elements ^ np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), *map(pa.array, sums), sketch_sets(elements, first)],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"])

    content = ["n_shingles", "sum_a", "sum_b"]
    measured = stored(rows.mapInArrow(by_slice(measure, 1),
                                      "doc_id long, n_shingles long, sum_a long, sum_b long, sketch binary"))
    named = measured.filter("doc_id is not null and n_shingles > 0")
    equal = stored(named.groupBy(*content).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"))
    firsts = stored(named.drop("sketch").join(equal, content, "left")
                    .select(F.col("doc_id").alias("a"), F.coalesce("first_id", "doc_id").alias("b")))
    copies = firsts.filter("a <> b")
    # Rows that share an id may differ, so an id is only redundant if earlier documents hold all its texts.
    redundant = (firsts.groupBy(F.col("a").alias("node")).agg(F.bool_and(F.col("a") != F.col("b")).alias("held"))
                 .filter("held").drop("held"))

    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = rows.filter("doc_id is not null").mapInArrow(
        by_slice(_announce(size, percent, bins), 1), "bin int, pack binary, part long, a long, b long")
    shared = packs.repartition("bin").sortWithinPartitions("bin").mapInArrow(_meet, "part long, a long, b long")
    candidates = stored(connected_components(shared).join(redundant, "node", "left_anti"))
    sketches = _units(candidates, SKETCH_BLOCK).join(named.select("doc_id", "n_shingles", "sketch"), "doc_id")
    similar = sketches.repartition("unit").sortWithinPartitions("unit").mapInArrow(_sift(percent), "part long, a long, b long")
    units = stored(_units(stored(connected_components(similar)), BLOCK).select("doc_id", "unit"))
    links = maybe_in(rows, "doc_id", units).join(units, "doc_id").repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _link(size, percent), "a long, b long")
    components = stored(connected_components(links.union(copies).withColumn("part", F.lit(0))))
    return (
        measured.join(components, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: four-word n-grams, similarity of at least 0.85."""
    return group_near_copies(read_documents(spark, tables_dir), size=4, percent=85)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS,
                     percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; all columns kept.

    Rows without an id all stay.
    """
    groups = group_near_copies(docs, id_col, text_col, size, percent)
    gone = stored(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, docs[id_col] == F.col("_gone"), "left_anti")
