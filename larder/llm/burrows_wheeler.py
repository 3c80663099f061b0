"""Equal substrings of some texts, from their Burrows-Wheeler transform.

Suffixes are sorted by a bounded number of symbols, which is enough to search for strings up to
that length. Interval expansion then extends strings backwards, all strings of one length at a
time: the right end of a new interval is where suffixes have exactly that many symbols in common.
It stops at the wanted length, so long common prefixes are never measured.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # occurs in no UTF-8 text


def join_texts(texts: list[bytes]) -> np.ndarray:
    """The texts' bytes with a separator after each."""
    mark = bytes([SEPARATOR])
    return np.frombuffer(mark.join(texts) + mark, np.uint8)


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` symbols or more."""
    n, width = len(symbols), 8
    padded = np.concatenate([symbols, np.full(width, SEPARATOR, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, width)[:n].copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    while True:
        slots = np.flatnonzero(first)
        rank[order] = np.repeat(slots, np.diff(np.append(slots, n))) + 1
        # Only suffixes that still equal a neighbour are sorted again.
        tied = np.flatnonzero(~first | ~np.append(first[1:], True))
        if width >= depth or not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 2) + rank[np.minimum(suffixes + width, n)]
        again = np.argsort(keys)
        order[tied], keys = suffixes[again], keys[again]
        first[tied] = np.concatenate([[True], keys[1:] != keys[:-1]])
        width *= 2


def group_starts(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it differs from the one before within ``length`` symbols.

    Holds for suffixes with no separator among these symbols.
    """
    n = len(symbols)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)  # where the suffix that is longer by one symbol stands
    extended[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    earlier, later = np.full(n, -1), np.full(n, n)  # nearest positions with the same preceding symbol
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]
    later[by_symbol[:-1][same]] = by_symbol[1:][same]
    starts = np.zeros(n + 1, bool)
    starts[[0, n]] = True
    left, right = np.array([0]), np.array([n - 1])
    for _ in range(length):
        sizes = right - left + 1
        inside = np.arange(sizes.sum()) + np.repeat(left - np.cumsum(sizes) + sizes, sizes)
        inside_left, inside_right = np.repeat(left, sizes), np.repeat(right, sizes)
        text = before[inside] != SEPARATOR
        left = np.sort(extended[inside[text & (earlier[inside] < inside_left)]])
        right = np.sort(extended[inside[text & (later[inside] > inside_right)]])
        new = ~starts[right + 1]
        left, right = left[new], right[new]
        starts[right + 1] = True
        if not len(left):
            break
    return starts[:n]


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Positions in ``join_texts(texts)`` of all substrings of ``length`` bytes that also start earlier."""
    symbols = join_texts(texts)
    order = sort_suffixes(symbols, length)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    whole = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols)) >= length
    group = np.cumsum(group_starts(symbols, order, length))
    order, group = order[whole[order]], group[whole[order]]
    if not len(order):
        return order
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    return np.sort(order[order != earliest])
