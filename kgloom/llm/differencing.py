"""Multiway Karmarkar-Karp differencing, shared by sharding and packing."""

from __future__ import annotations

import heapq

import numpy as np


def difference(partials: np.ndarray) -> np.ndarray:
    """Assign the slots of partial partitions to parts so that the parts' sums come out near equal.

    Each row of ``partials`` has one sum for each part-to-be, largest first. The
    two rows of largest spread are combined again and again, the largest sums of
    one with the smallest of the other, until one row is left. The result has,
    for each slot of each row, the part that it ends in.
    """
    n, k = partials.shape
    out = np.zeros((n, k), np.int64)
    if n == 0:
        return out
    sums = dict(enumerate(partials.astype(np.int64)))
    heap = [(int(s[-1] - s[0]), i) for i, s in sums.items()]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        node = n + len(merges)
        merges.append((a, b, order))
        sums[node] = both - both[-1]
        heapq.heappush(heap, (int(both[-1] - both[0]), node))
    parts = {n + len(merges) - 1: np.arange(k)}
    for node in range(n + len(merges) - 1, n - 1, -1):
        a, b, order = merges[node - n]
        own = parts.pop(node)
        first = np.empty(k, np.int64)
        first[order] = own
        parts[a], parts[b] = first, first[::-1]
    for i in range(n):
        out[i] = parts[i]
    return out


def balance(sizes: np.ndarray, k: int) -> np.ndarray:
    """Part (0 to k - 1) of each item, with near-equal sums of sizes."""
    partials = np.zeros((len(sizes), k), np.int64)
    partials[:, 0] = sizes
    return difference(partials)[:, 0]
