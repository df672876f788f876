"""Suffix trees of number sequences, built in linear time, with constant-time common prefixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class SuffixTree:
    """The suffix tree of ``codes`` (whole numbers from 1 up), closed by an end mark smaller than all.

    ``rank`` gives the place of every suffix in sorted order, that of the end mark alone included.
    """

    def __init__(self, codes: list[int]):
        self._codes = [*codes, 0]
        self._width = max(self._codes) + 1
        self._build()
        self._tour()

    def _build(self) -> None:
        """Ukkonen's construction: reads the sequence once and keeps the tree of all that was read."""
        codes, width, n = self._codes, self._width, len(self._codes)
        begin, stop, link = [0], [0], [0]  # a node's label is codes[begin:stop]; the root is node 0
        child: dict[int, int] = {}  # by node and first code of the label
        node = edge = length = waiting = 0
        for at, code in enumerate(codes):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + codes[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(at)
                    stop.append(n)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                    unlinked = node
                else:
                    first = begin[below]
                    span = stop[below] - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if codes[first + length] == code:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(begin)
                    begin += (first, at)
                    stop += (first + length, n)
                    link += (0, 0)
                    begin[below] = first + length
                    child[key] = middle
                    child[middle * width + code] = middle + 1
                    child[middle * width + codes[first + length]] = below
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self._begin, self._stop, self._child = begin, stop, child

    def _tour(self) -> None:
        """Walk around the tree. Between two leaves only the shallowest node passed matters, as it is
        their lowest common ancestor; minima over stretches of these answer any pair of leaves."""
        children = defaultdict(list)
        for key in sorted(self._child, reverse=True):
            children[key // self._width].append(self._child[key])
        depth, above = [0] * len(self._begin), [0] * len(self._begin)
        rank, turns = [0] * len(self._codes), []
        path, turn = [0], 0
        while path:
            node = path.pop()
            if turn < 0:
                turn = above[node]
            below = children.get(node)
            if below is None:
                rank[len(rank) - depth[node]] = len(turns)
                turns.append(turn)
                turn = -1
                continue
            own = depth[node]
            for other in below:
                above[other] = own
                depth[other] = own + self._stop[other] - self._begin[other]
            path += below
        del self._begin, self._stop, self._child
        self.rank = np.array(rank)
        levels = [np.array(turns, "i4")]
        while (step := 1 << len(levels) - 1) * 2 <= len(turns):
            last = levels[-1]
            levels.append(np.concatenate([np.minimum(last[:-step], last[step:]), last[-step:]]))
        self._lowest = np.stack(levels)

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of the suffixes that start at ``a`` and ``b``, which differ."""
        first, last = self.rank[a], self.rank[b]
        first, last = np.minimum(first, last) + 1, np.maximum(first, last)
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(self._lowest[level, first], self._lowest[level, last + 1 - (1 << level)])
