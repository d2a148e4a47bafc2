"""Splitting whole Arrow text columns into words with NumPy, without a Python object per word.

Texts stay UTF-8 bytes. All separators used here are ASCII bytes, which never
occur inside a multi-byte character, so splitting bytes splits characters right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words end at these bytes: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are handled in slices of about this many bytes, which bounds a task's working memory.
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a column: byte spans in ``data`` and, per row, where its words begin and end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of row i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column and the offsets of its rows; nulls count as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    at = at.astype(np.int64)
    held = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; others unchanged."""
    return _LOWER[data]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    """Maximal runs of bytes that are no separator; a row's end also ends a word."""
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[:-1] = ~separators[data]
    inside[-1] = False
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2] | edge[1:-1]
    stops = inside[:-1] & (~inside[1:] | edge[1:])
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that any bits of the result can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
# Words are hashed in runs of about this many bytes.
HASH_BYTES = 1 << 20
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64 for i below n; kept between calls."""
    held = _POWERS.get("up")
    if held is None or len(held) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, HASH_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words get equal hashes everywhere."""
    hashes = np.zeros(len(words.starts), np.uint64)
    begin = 0
    while begin < len(hashes):
        # Runs of words within about HASH_BYTES, or one longer word.
        origin = words.starts[begin]
        end = max(int(np.searchsorted(words.ends, origin + HASH_BYTES, side="right")), begin + 1)
        starts, ends = words.starts[begin:end] - origin, words.ends[begin:end] - origin
        up, down = _powers(int(ends[-1]))
        total = np.zeros(len(up) + 1, dtype=np.uint64)
        np.cumsum((words.data[origin: origin + len(up)].astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
        hashes[begin:end] = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        begin = end
    return hashes


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words (runs may cross rows; see ``runs_within``)."""
    size = max(len(hashes) - n + 1, 0)
    value = np.zeros(size, dtype=np.uint64)
    for j in range(n):
        value = value * np.uint64(_BASE) + hashes[j: j + size]
    return mix(value)


def runs_within(first: np.ndarray, n: int) -> np.ndarray:
    """Start words of the runs of ``n`` words that lie within one row."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    skipped = np.cumsum(np.diff(first) - counts) - (np.diff(first) - counts)
    return np.arange(counts.sum()) + np.repeat(skipped + first[0], counts)


def slices(batch: pa.RecordBatch, text_index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes; one longer text stands alone."""
    _, offsets = text_bytes(batch.column(text_index))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def complete_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``, each of about ``rows`` rows or one group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        keys = table.column(key).to_numpy()
        opens = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        while len(opens) and opens[-1] >= start + rows:
            stop = int(opens[np.searchsorted(opens, start + rows)])
            yield table.slice(start, stop - start).combine_chunks()
            start = stop
        held = table.slice(start).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def by_slice(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], text_index: int,
             limit: int = SLICE_BYTES) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``work`` to each slice of each batch."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_index, limit):
                yield from work(part)

    return run
