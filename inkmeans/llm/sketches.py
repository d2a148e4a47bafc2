"""Short bit sketches of sets, which rule out most pairs that differ too much to be linked.

Every element of a set flips one bit of its sketch. Two sketches therefore never
differ in more bits than their sets differ in elements: pairs are ruled out for
certain, and the few others are left to an exact comparison. A sketch takes
about a bit per element, a small part of the text that the set was made of.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from inkmeans.llm.components import join_sets
from inkmeans.llm.words import mix, text_bytes

# Sketches have a power of two of bits between these, so that a longer one can be folded to the length of a shorter.
# With 128 bits, one in 40,000 pairs of unrelated sets of 180 elements passes, which connects most of a large corpus.
LEAST_BITS, MOST_BITS = 256, 4096
# Sketches compared with all others at once.
ROWS = 64


def sketch_sets(elements: np.ndarray, first: np.ndarray) -> pa.Array:
    """The sketch of each set; ``elements[first[i]:first[i + 1]]`` are the distinct elements of set i."""
    sizes = np.diff(first)
    bits = np.clip(2 ** np.round(np.log2(np.maximum(sizes, 1))), LEAST_BITS, MOST_BITS).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(bits)])
    place = mix(elements + np.uint64(0x2545F4914F6CDD1D)) & np.repeat(bits - 1, sizes).astype(np.uint64)
    flips = np.bincount(np.repeat(start[:-1], sizes) + place.astype(np.int64), minlength=start[-1])
    data = np.packbits((flips & 1).astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes),
                                 [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(data)])


def _folded(sketches: pa.Array) -> np.ndarray:
    """Sketches as rows of 64-bit words, all folded to the length of the shortest."""
    data, offsets = text_bytes(sketches)
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), lengths.min() // 8), np.uint64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        held = data[offsets[rows][:, None] + np.arange(length)].view(np.uint64)
        out[rows] = np.bitwise_xor.reduce(held.reshape(len(rows), -1, out.shape[1]), axis=1)
    return out


def group_similar(sketches: pa.Array, sizes: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """A label per set, equal for sets that may be linked, directly or through others.

    Sets are linked if 100 * intersection >= percent * union. If there are two
    different ``sides``, only sets of different sides are compared.
    """
    words = _folded(sketches)
    order = np.argsort(sizes, kind="stable")
    left, right = order[sides[order] == sides.min()], order[sides[order] == sides.max()]
    within = sides.min() == sides.max()
    labels = np.arange(len(sizes))
    for start in range(0, len(left), ROWS):
        rows = left[start: start + ROWS]
        # Linked sets are of similar size.
        low = start if within else np.searchsorted(sizes[right], -(-percent * sizes[rows[0]] // 100))
        columns = right[low: np.searchsorted(sizes[right], 100 * sizes[rows[-1]] // percent, side="right")]
        differ = np.zeros((len(rows), len(columns)), np.int16)
        for word in words.T:
            differ += np.bitwise_count(word[rows, None] ^ word[None, columns])
        most = (sizes[rows, None] + sizes[None, columns]) * (100 - percent) // (100 + percent)
        one, other = np.nonzero(differ <= most)
        join_sets(labels, rows[one], columns[other])
    return labels
