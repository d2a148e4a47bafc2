"""Sets that overlap enough, found among a few thousand sets by searching inverted lists.

For each set, documents that hold at least T of its elements are wanted. Lists
of rare elements are short and are merged, which counts how often each document
appears in them. Lists of frequent elements are long and would cost the most,
so they are set aside and only probed, by binary search, for the documents that
can still reach T. (Known as DivideSkip.)
"""

from __future__ import annotations

import numpy as np

# Weight of a long list's length when deciding how many lists to set aside.
PROBE_COST = 0.01
# Documents probed at first; the number doubles while some remain.
FIRST_PROBES = 8


def link_sets(elements: np.ndarray, first: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """A label per set, equal for sets of one group that are linked, directly or through others.

    ``elements[first[i]:first[i + 1]]`` are the distinct elements of set i and
    ``groups`` are sorted numbers; links between groups are not looked for. Two
    sets are linked if 100 * intersection >= percent * union. Sets already
    connected are not compared again. For that reason no set connected to the
    first of its group needs a search of its own: whatever else it is linked
    to either is connected too or searches itself.
    """
    n = len(first) - 1
    sizes = np.diff(first)
    labels = np.arange(n)
    owner = np.repeat(np.arange(n), sizes)
    _, element = np.unique(elements, return_inverse=True)
    # All inverted lists in one array, sorted by element and then by set.
    lists = np.sort(element * n + owner)
    edges = np.searchsorted(lists, np.arange(element.max(initial=-1) + 2) * n)
    lengths = np.diff(edges)
    members = lists % n
    opening = np.searchsorted(groups, groups, side="left")
    closing = np.searchsorted(groups, groups, side="right")

    for i in range(n):
        if not sizes[i] or closing[i] - opening[i] < 2 or (i != opening[i] and labels[i] == labels[opening[i]]):
            continue
        own = element[first[i]: first[i + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        # No set shares fewer elements than this with set i if the two are linked.
        needed = -(-percent * int(sizes[i]) // 100)
        aside = min(needed - 1, int(needed / (PROBE_COST * np.log2(lengths[own[-1]] + 1) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside:]

        span = lengths[short]
        at = np.arange(span.sum()) + np.repeat(edges[short] - np.cumsum(span) + span, span)
        merged = np.bincount(members[at], minlength=n)
        near = np.flatnonzero(merged[opening[i]: closing[i]] >= max(needed - aside, 1)) + opening[i]
        near = near[(labels[near] != labels[i]) & (100 * np.minimum(sizes[near], sizes[i])
                                                  >= percent * np.maximum(sizes[near], sizes[i]))]
        near = near[np.argsort(-merged[near], kind="stable")]
        probes = FIRST_PROBES
        while len(near):
            tried, near = near[:probes], near[probes:]
            wanted = long[None, :] * n + tried[:, None]
            place = np.minimum(np.searchsorted(lists, wanted), len(lists) - 1)
            shared = merged[tried] + (lists[place] == wanted).sum(axis=1)
            linked = tried[100 * shared >= percent * (sizes[i] + sizes[tried] - shared)]
            if len(linked):
                joined = np.append(np.unique(labels[linked]), labels[i])
                labels[np.isin(labels, joined)] = joined.min()
                near = near[labels[near] != labels[i]]
            probes = min(2 * probes, 1024)
    return labels
