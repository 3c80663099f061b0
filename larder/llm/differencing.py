"""Karmarkar-Karp multiway differencing: split numbers into windows with near-equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Window number of each item, the sums of the ``windows`` windows being near-equal.

    A partial partition is a vector of window sums. The two partitions with the largest
    spread are merged again and again, the fullest windows of one with the emptiest of
    the other, so that their imbalances cancel.
    """
    lengths = np.asarray(lengths, np.int64)
    if windows == 1:
        return np.zeros(len(lengths), np.int64)
    # Only windows that hold something are stored, fullest first: (sums, ids of item trees).
    # Until every window holds an item, merging just lines up the next largest items, so
    # the largest ones start as one partition.
    order = np.argsort(-lengths, kind="stable")
    first, rest = order[:windows], order[windows:]
    sums = lengths[first]
    if len(first) == windows:
        sums = sums - sums[-1]  # only differences matter once every window holds something
    heap = [(-int(sums[0]), -1, sums, first)]
    heap += [(-int(lengths[i]), k, lengths[i:i + 1], np.array([i])) for k, i in enumerate(rest.tolist())]
    heapq.heapify(heap)
    trees: list[tuple[int, int]] = []
    serial = n_items = len(lengths)
    while len(heap) > 1:
        _, _, sums_a, ids_a = heapq.heappop(heap)
        _, _, sums_b, ids_b = heapq.heappop(heap)
        shared = max(0, len(sums_a) + len(sums_b) - windows)
        # The emptiest windows of a take the emptiest of b in opposite order; the rest meet empty windows.
        cut_a, cut_b = len(sums_a) - shared, len(sums_b) - shared
        joined = np.arange(n_items + len(trees), n_items + len(trees) + shared)
        trees.extend(zip(ids_a[cut_a:].tolist(), ids_b[cut_b:][::-1].tolist()))
        sums = np.concatenate([sums_a[:cut_a], sums_b[:cut_b], sums_a[cut_a:] + sums_b[cut_b:][::-1]])
        ids = np.concatenate([ids_a[:cut_a], ids_b[:cut_b], joined])
        order = np.argsort(-sums, kind="stable")
        sums, ids = sums[order], ids[order]
        if len(sums) == windows:
            sums = sums - sums[-1]
        serial += 1
        heapq.heappush(heap, (-int(sums[0]), serial, sums, ids))
    window = np.zeros(n_items + len(trees), np.int64)
    window[heap[0][3]] = np.arange(len(heap[0][3]))
    for node in range(len(trees) - 1, -1, -1):
        left, right = trees[node]
        window[left] = window[right] = window[n_items + node]
    return window[:n_items]


def balanced_windows(lengths: np.ndarray, capacity: int, slack: float = 0.005) -> np.ndarray:
    """Window number of each item so that no window holds more than ``capacity``.

    Starts from the fewest windows that could hold everything with ``slack`` to spare; the
    count rises while a window exceeds the capacity. Every length must be at most ``capacity``.
    """
    lengths = np.asarray(lengths, np.int64)
    windows = max(1, -(-int(lengths.sum() * (1 + slack)) // capacity))
    while True:
        window = difference(lengths, windows)
        fullest = int(np.bincount(window, lengths, minlength=1).max()) if len(lengths) else 0
        if fullest <= capacity:
            return window
        windows += max(1, (fullest - capacity) * windows // (2 * capacity))
