"""A directed graph of vectors for beam search, with diverse edges by robust pruning."""

from __future__ import annotations

import numpy as np

#: Most edges of a node, nodes kept by a search, and nodes expanded at a time.
EDGES = 32
BEAM = 96
STRIDE = 6
#: An edge is spared if another kept neighbour is this much nearer to its end.
RELAXATION = 1.2
_BATCH = 512


class VectorGraph:
    """Search graph over the rows of ``points``; nearness is Euclidean distance."""

    def __init__(self, points: np.ndarray, beam: int = BEAM, seed: int = 0):
        self.points = points.astype(np.float32)
        self.norms = (self.points**2).sum(axis=1)
        self.beam = beam
        n = len(points)
        rng = np.random.default_rng(seed)
        self.entries = np.unique(np.append(rng.integers(0, n, 7), ((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1).argmin()))
        # A random graph, whose edges are replaced batch by batch.
        self.edges = np.full((n, EDGES), -1, np.int32)
        start = min(EDGES // 2, n - 1)
        if start:
            self.edges[:, :start] = (np.arange(n)[:, None] + rng.integers(1, n, (n, start))) % n
        order = rng.permutation(n)
        for i in range(0, n, _BATCH):
            self._insert(order[i : i + _BATCH])

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query (-1 where fewer) and their squared distances less the query's norm."""
        found = [self._search(queries[i : i + _BATCH].astype(np.float32)) for i in range(0, len(queries), _BATCH)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self.norms[nodes] - 2 * np.matmul(self.points[nodes], queries[:, :, None])[:, :, 0]

    def _search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = len(queries)
        ids = np.full((rows, self.beam), -1, np.int32)
        far = np.full((rows, self.beam), np.inf, np.float32)
        ids[:, : len(self.entries)] = self.entries
        far[:, : len(self.entries)] = self._distances(queries, np.tile(self.entries, (rows, 1)))
        open_ = ids >= 0
        active = np.arange(rows)
        while len(active):
            waiting = np.where(open_[active], far[active], np.inf)
            pick = np.argpartition(waiting, STRIDE, axis=1)[:, :STRIDE]
            chosen = np.where(np.isfinite(np.take_along_axis(waiting, pick, axis=1)), ids[active[:, None], pick], -1)
            going = (chosen >= 0).any(axis=1)
            active, pick, chosen = active[going], pick[going], chosen[going]
            if not len(active):
                break
            open_[active[:, None], pick] = False
            new = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(len(active), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            known = np.zeros(new.shape, bool)
            for c in range(self.beam):
                known |= new == ids[active, c][:, None]
            distance = np.where((new < 0) | known, np.inf, self._distances(queries[active], new))
            all_ids = np.concatenate([ids[active], new], axis=1)
            all_far = np.concatenate([far[active], distance], axis=1)
            all_open = np.concatenate([open_[active], np.isfinite(distance)], axis=1)
            best = np.argpartition(all_far, self.beam - 1, axis=1)[:, : self.beam]
            for kept, every in ((ids, all_ids), (far, all_far), (open_, all_open)):
                kept[active] = np.take_along_axis(every, best, axis=1)
            ids[~np.isfinite(far)] = -1
        return ids, far

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> None:
        """Give ``nodes`` diverse edges out of the candidates ``near`` (-1 for none)."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        distance = np.where(near < 0, np.inf, np.maximum(self._distances(self.points[nodes], near) + self.norms[nodes][:, None], 0))
        order = np.argsort(distance, axis=1)
        near, distance = np.take_along_axis(near, order, axis=1), np.take_along_axis(distance, order, axis=1)
        vectors = self.points[near]
        norms = self.norms[near]
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        left = np.isfinite(distance)
        edges = np.full((len(nodes), EDGES), -1, np.int32)
        rows = np.arange(len(nodes))
        for e in range(EDGES):
            nearest = left.argmax(axis=1)
            some = left[rows, nearest]
            if not some.any():
                break
            edges[some, e] = near[rows, nearest][some]
            left &= RELAXATION**2 * between[rows, nearest] > distance
            left[rows, nearest] = False
        self.edges[nodes] = edges

    def _insert(self, nodes: np.ndarray) -> None:
        near, _ = self._search(self.points[nodes])
        self._prune(nodes, np.concatenate([near, self.edges[nodes]], axis=1))
        # The way back: each new neighbour gets an edge too, and is pruned where it has no room.
        ends, starts = self.edges[nodes].ravel(), np.repeat(nodes, EDGES)
        order = np.argsort(ends, kind="stable")[(ends < 0).sum() :]
        ends, starts = ends[order], starts[order]
        targets, first, n = np.unique(ends, return_index=True, return_counts=True)
        more = np.full((len(targets), min(int(n.max(initial=0)), 2 * EDGES)), -1, np.int32)
        place = np.arange(len(ends)) - np.repeat(first, n)
        fits = place < more.shape[1]
        more[np.repeat(np.arange(len(targets)), n)[fits], place[fits]] = starts[fits]
        for i in range(0, len(targets), _BATCH):
            self._prune(targets[i : i + _BATCH], np.concatenate([self.edges[targets[i : i + _BATCH]], more[i : i + _BATCH]], axis=1))
