"""A hierarchical index of 64-bit fingerprints in Gray order, for Hamming-distance search.

Neighbours in Gray order differ in few bits, so runs of them share many. Each upper node
holds the bits that all fingerprints below it share; a child holds only the shared bits that
its parent lacks. A search adds up differences on the way down and drops a whole group once
the sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 8
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the binary-reflected Gray sequence."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


class GrayIndex:
    def __init__(self, codes: np.ndarray):
        """``codes``: unsigned 64-bit fingerprints sorted by ``gray_rank``."""
        self.size, self.codes, self.levels = len(codes), _grouped(codes), []
        if not len(codes):
            return
        # From the groups of fingerprints up: (number of nodes, patterns, own bits), by parent.
        pattern, mask = _shared(codes)
        while len(pattern) > 1:
            ones, shared = _shared(pattern, mask)
            own = mask & ~np.repeat(shared, FAN_OUT)[:len(mask)]
            self.levels.append((len(pattern), _grouped(pattern), _grouped(own)))
            pattern, mask = ones, shared
        self.root = pattern[0], mask[0]

    def search(self, queries: np.ndarray, limit: int, batch: int = 8) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields (query positions, code positions) of all pairs at most ``limit`` bits apart.

        Queries are sorted by ``gray_rank`` too: a group of neighbours goes down the index
        together, by the bits that they share, and meets whole groups of fingerprints.
        """
        if not len(queries) or not len(self.codes):
            return
        asked, (patterns, masks) = _grouped(queries), _shared(queries)
        for start in range(0, len(asked), batch):
            pattern, mask, some = (x[start:start + batch] for x in (patterns, masks, asked))
            total = np.bitwise_count((pattern ^ self.root[0]) & mask & self.root[1])
            query = np.flatnonzero(total <= limit)
            node, total = np.zeros(len(query), np.int64), total[query]
            for count, below, own in reversed(self.levels):
                apart = np.bitwise_count((below[node] ^ pattern[query][:, None]) & own[node] & mask[query][:, None])
                apart += total[:, None]
                near = np.flatnonzero(apart <= limit)
                above = near // FAN_OUT
                node = node[above] * FAN_OUT + near % FAN_OUT
                query, total = query[above], apart.ravel()[near]
                real = node < count  # not the padding of the last group
                node, query, total = node[real], query[real], total[real]
            apart = np.bitwise_count(some[query][:, :, None] ^ self.codes[node][:, None, :])
            near = np.flatnonzero(apart <= limit)
            pair, row, column = near // FAN_OUT ** 2, near // FAN_OUT % FAN_OUT, near % FAN_OUT
            found, code = (query[pair] + start) * FAN_OUT + row, node[pair] * FAN_OUT + column
            real = (found < len(queries)) & (code < self.size)
            yield found[real], code[real]


def _shared(pattern: np.ndarray, mask: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Values and mask of the bits shared within each group of ``FAN_OUT`` patterns."""
    mask = np.full(len(pattern), ALL_BITS) if mask is None else mask
    starts = np.arange(0, len(pattern), FAN_OUT)
    ones = np.bitwise_and.reduceat(pattern & mask, starts)
    zeros = np.bitwise_and.reduceat(~pattern & mask, starts)
    return ones, ones | zeros


def _grouped(values: np.ndarray) -> np.ndarray:
    return np.append(values, np.zeros(-len(values) % FAN_OUT, np.uint64)).reshape(-1, FAN_OUT)
