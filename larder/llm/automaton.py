"""Probabilistic automata inferred from example strings by merging the states of a prefix tree."""

from __future__ import annotations

import math
from collections.abc import Iterable

SYMBOLS = 66  # letters, digits and the punctuation of encoded values
UNSEEN = 0.1  # weight of a symbol that a state has never read


class StringAutomaton:
    """How likely a string is to have the format of the example strings."""

    def __init__(self, examples: Iterable[str], significance: float = 0.01):
        self.total, self.ends, self.edges = [0], [0], [{}]  # edges: symbol -> [next state, count]
        for text in examples:
            state = 0
            self.total[0] += 1
            for symbol in text:
                edge = self.edges[state].get(symbol)
                if edge is None:
                    edge = self.edges[state][symbol] = [len(self.total), 0]
                    self.total.append(0)
                    self.ends.append(0)
                    self.edges.append({})
                edge[1] += 1
                state = edge[0]
                self.total[state] += 1
            self.ends[state] += 1
        self.margin = math.sqrt(0.5 * math.log(2 / significance))
        self._merge_states()

    def _merge_states(self) -> None:
        """Merge each state, most visited first, into the first kept state with compatible statistics."""
        kept = [0]
        while True:
            known = set(kept)
            fringe = [(self.total[edge[0]], state, symbol) for state in kept
                      for symbol, edge in self.edges[state].items() if edge[0] not in known]
            if not fringe:
                return
            _, state, symbol = max(fringe)
            new = self.edges[state][symbol][0]
            into = next((old for old in kept if self._compatible(old, new)), None)
            if into is None:
                kept.append(new)
            else:
                self.edges[state][symbol][0] = into
                self._fold(into, new)

    def _differ(self, one: int, one_total: int, other: int, other_total: int) -> bool:
        gap = abs(one / one_total - other / other_total)
        return gap > self.margin * (1 / math.sqrt(one_total) + 1 / math.sqrt(other_total))

    def _compatible(self, old: int, new: int) -> bool:
        pairs = [(old, new)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self.ends[a], self.total[a], self.ends[b], self.total[b]):
                return False
            for symbol in self.edges[a].keys() | self.edges[b].keys():
                left, right = self.edges[a].get(symbol), self.edges[b].get(symbol)
                if self._differ(left[1] if left else 0, self.total[a], right[1] if right else 0, self.total[b]):
                    return False
                if left and right:
                    pairs.append((left[0], right[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the subtree at ``tree`` to the states reached from ``into``."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            for symbol, (target, count) in self.edges[b].items():
                edge = self.edges[a].get(symbol)
                if edge is None:
                    self.edges[a][symbol] = [target, count]
                else:
                    edge[1] += count
                    pairs.append((edge[0], target))

    def table(self) -> tuple[list[int], list[int], list[dict]]:
        """The automaton as plain lists, for ``log_likelihood``: visits and ends by state, and next state and count by symbol."""
        return self.total, self.ends, self.edges


def log_likelihood(table: tuple[list[int], list[int], list[dict]], text: str) -> float:
    """Mean natural logarithm of the probabilities of the text's symbols and of its end."""
    total, ends, edges = table
    state, found = 0, 0.0
    for symbol in text:
        edge = edges[state].get(symbol)
        weight = total[state] + UNSEEN * SYMBOLS
        found += math.log(((edge[1] if edge else 0) + UNSEEN) / weight)
        state = edge[0] if edge else 0
    found += math.log((ends[state] + UNSEEN) / (total[state] + UNSEEN * SYMBOLS))
    return found / (len(text) + 1)
