"""A directed graph over vectors in which a greedy walk finds the nearest ones.

Vectors enter in growing groups. A beam search through the graph so far proposes neighbours for each
new vector. Of these it keeps the nearest, and after each kept one drops all that are much closer to
it than to the vector itself; so edges point in many directions, some of them far. Each edge also
gets its opposite, and lists that grow too long are pruned in the same way.
"""

from __future__ import annotations

import numpy as np

EDGES = 48
BEAM = 96
SLACK = 1.2  # an edge is dropped if a kept neighbour is so many times nearer to its end
GROUP = 1024
SEED = 7


def _distances(points: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of each row's ``ids`` to its vector in ``to``."""
    gap = points[ids]
    gap -= to[:, None, :]
    return np.einsum("ijk,ijk->ij", gap, gap)


class VectorGraph:
    """Search structure over ``points`` (32-bit floats, one row each, all different)."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = points
        self._start = int(np.argmin(_distances(points, np.arange(len(points))[None], points.mean(axis=0)[None])[0]))
        if edges is None:
            self.edges = np.full((len(points), EDGES), -1, "i4")
            self._build()
        else:
            self.edges = edges

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """``ids, distances`` (squared) of the ``beam`` nearest points found for each query, nearest
        first; -1 and infinity fill up the rest."""
        rows = np.arange(len(queries))
        ids, far = np.full((len(queries), beam), -1), np.full((len(queries), beam), np.inf, "f4")
        ids[:, 0], far[:, 0] = self._start, _distances(self.points, np.full((len(queries), 1), self._start), queries)[:, 0]
        followed = np.zeros(ids.shape, bool)
        seen = np.zeros((len(queries), len(self.points) + 1), bool)  # the last column stands for missing edges
        seen[:, [self._start, -1]] = True
        while True:
            nearest = np.where(followed, np.inf, far).argmin(axis=1)
            active = np.flatnonzero(~followed[rows, nearest] & np.isfinite(far[rows, nearest]))
            if not len(active):
                return np.where(np.isfinite(far), ids, -1), far
            followed[active, nearest[active]] = True
            new = self.edges[ids[active, nearest[active]]]
            gaps = _distances(self.points, new, queries[active])
            gaps[seen[active[:, None], new]] = np.inf
            seen[active[:, None], new] = True
            gaps = np.concatenate([far[active], gaps], axis=1)
            best = np.argpartition(gaps, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.take_along_axis(gaps, best, 1).argsort(axis=1, kind="stable"), 1)
            far[active] = np.take_along_axis(gaps, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], new], axis=1), best, 1)
            done = np.concatenate([followed[active], np.zeros(new.shape, bool)], axis=1)
            followed[active] = np.take_along_axis(done, best, 1)

    def _prune(self, owners: np.ndarray, candidates: np.ndarray) -> None:
        """Choose the edges of ``owners`` from their ``candidates`` (-1: none)."""
        own = _distances(self.points, candidates, self.points[owners])
        own[(candidates < 0) | (candidates == owners[:, None])] = np.inf
        vectors = self.points[candidates]
        lengths = np.einsum("ijk,ijk->ij", vectors, vectors)
        between = lengths[:, :, None] + lengths[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        chosen, rows = np.full((len(owners), EDGES), -1, "i4"), np.arange(len(owners))
        for i in range(EDGES):
            nearest = own.argmin(axis=1)
            found = np.isfinite(own[rows, nearest])
            if not found.any():
                break
            chosen[found, i] = candidates[rows, nearest][found]
            own[SLACK**2 * between[rows, nearest] <= own] = np.inf
            own[rows, nearest] = np.inf
        self.edges[owners] = chosen

    def _build(self) -> None:
        order = np.random.default_rng(SEED).permutation(len(self.points))
        # The search starts from one point, so that one enters first.
        order = np.concatenate([[self._start], order[order != self._start]])
        at = 1
        while at < len(order):
            new = order[at : at + min(at, GROUP)]
            at += len(new)
            found, _ = self.search(self.points[new])
            self._prune(new, found)
            self._add_opposites(new)

    def _add_opposites(self, new: np.ndarray) -> None:
        ends, starts = self.edges[new].ravel(), np.repeat(new, EDGES)
        ends, starts = ends[ends >= 0], starts[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        ends, starts = ends[by_end], starts[by_end]
        # A point gets its new neighbours in portions, so that no list grows without bound.
        place = np.arange(len(ends)) - np.searchsorted(ends, ends)
        for portion in range(place.max(initial=-1) // EDGES + 1):
            mine = place // EDGES == portion
            owners, row = np.unique(ends[mine], return_inverse=True)
            offered = np.full((len(owners), EDGES), -1)
            offered[row, place[mine] % EDGES] = starts[mine]
            both = np.concatenate([self.edges[owners], offered], axis=1)
            full = (both >= 0).sum(axis=1) > EDGES
            for i in range(0, full.sum(), GROUP):
                self._prune(owners[full][i : i + GROUP], both[full][i : i + GROUP])
            packed = np.take_along_axis(both[~full], np.argsort(both[~full] < 0, axis=1, kind="stable"), 1)
            self.edges[owners[~full]] = packed[:, :EDGES]
