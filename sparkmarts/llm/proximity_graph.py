"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy blocks.

Layer 0 holds all vectors and each higher layer a random share of the one below.
Vectors join a layer in growing blocks: each block is searched in what is there,
and links go to near vectors that aren't closer to each other, so tight groups
stay connected with the rest.
"""

from __future__ import annotations

import numpy as np

LINKS, BUILD_BEAM, OPENED, BLOCK, FIRST_BLOCK = 12, 40, 4, 512, 64


class ProximityGraph:
    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        count = len(vectors)
        draws = np.random.default_rng(seed).random(count)
        # Members of a layer come first in this order, so each layer is a prefix of it.
        self.order = np.argsort(draws, kind="stable")
        self.vectors = self.vectors[self.order]
        sizes = [count]
        while sizes[-1] > FIRST_BLOCK:
            sizes.append(sizes[-1] // LINKS)
        self.sizes = sizes[::-1]
        self.layers: list[np.ndarray] = []
        for size in self.sizes:
            self.layers.append(self._layer(size))

    def _layer(self, size: int) -> np.ndarray:
        links = np.full((size, 2 * LINKS), -1, np.int32)
        done = min(size, FIRST_BLOCK)
        self._join(links, np.arange(done), np.full((done, 0), -1), np.zeros((done, 0), np.float32))
        while done < size:
            block = np.arange(done, min(size, done * 2, done + BLOCK))
            found, near = self._beam(self.vectors[block], links, self._entries(self.vectors[block], len(self.layers), done), BUILD_BEAM)
            self._join(links, block, found, near)
            done = int(block[-1]) + 1
        return links

    def _entries(self, queries: np.ndarray, above: int, limit: int) -> np.ndarray:
        """Per query a near one of the first ``limit`` vectors, found from the top down through the layers above."""
        entry = (queries @ self.vectors[:min(limit, self.sizes[0])].T).argmax(axis=1)
        for links in self.layers[1:above]:
            entry = self._beam(queries, links, entry, 4)[0][:, 0]
        return np.minimum(entry, limit - 1)

    def _join(self, links: np.ndarray, block: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        """Link new vectors with those found and with each other, in both directions."""
        own = self.vectors[block] @ self.vectors[block].T
        np.fill_diagonal(own, -2)
        count = min(LINKS, len(block) - 1)
        peers = np.argpartition(own, -count, axis=1)[:, -count:] if count else np.zeros((len(block), 0), int)
        found = np.concatenate([found, block[peers]], axis=1)
        near = np.concatenate([near, np.take_along_axis(own, peers, 1)], axis=1)
        links[block, :LINKS] = self._choose(found, near, LINKS)
        source, target = np.repeat(block, LINKS), links[block, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        likeness = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-likeness, target))
        source, target, likeness = source[order], target[order], likeness[order]
        hosts, first, counts = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, counts)
        top = rank < 2 * LINKS
        offered = np.full((len(hosts), 2 * LINKS), -1)
        offered[np.repeat(np.arange(len(hosts)), counts)[top], rank[top]] = source[top]
        # A vector may already be linked the other way round.
        offered[(offered[:, :, None] == links[hosts][:, None, :]).any(axis=2)] = -1
        offered = np.concatenate([links[hosts], offered], axis=1)
        likeness = np.einsum("ij,ikj->ik", self.vectors[hosts], self.vectors[offered])
        links[hosts] = self._choose(offered, np.where(offered >= 0, likeness, -2), 2 * LINKS)

    def _choose(self, found: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Of each row's candidates ``count`` links: first those nearer to the row than to its other links, then the nearest."""
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        picked = np.zeros(found.shape, bool)
        vectors = self.vectors[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        for k in range(found.shape[1]):
            blocked = (picked[:, :k] & (between[:, k, :k] >= near[:, k, None])).any(axis=1)
            picked[:, k] = ~blocked & (found[:, k] >= 0) & (picked[:, :k].sum(axis=1) < count * 3 // 4)
        rank = np.argsort(~picked * 2.0 + (found < 0) * 4.0, axis=1, kind="stable")[:, :count]
        chosen = np.take_along_axis(found, rank, 1)
        return np.pad(chosen, ((0, 0), (0, count - chosen.shape[1])), constant_values=-1)

    def _beam(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors that a best-first walk finds for each query, nearest first."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links)), bool)
        seen[rows, entry] = True
        ids = np.full((len(queries), width), -1)
        near = np.full((len(queries), width), -2, np.float32)
        opened = np.zeros((len(queries), width), bool)
        ids[:, 0], near[:, 0] = entry, np.einsum("ij,ij->i", queries, self.vectors[entry])
        active, several = rows, min(OPENED, width)
        while len(active):
            waiting = np.where(opened[active] | (ids[active] < 0), -3, near[active])
            best = np.argpartition(-waiting, several - 1, axis=1)[:, :several]
            going = np.take_along_axis(waiting, best, 1) > -3
            some = going.any(axis=1)
            active, best, going = active[some], best[some], going[some]
            if not len(active):
                break
            opened[active[:, None], best] |= going
            new = np.where(going[:, :, None], links[ids[active[:, None], best]], -1)
            # Two opened vectors may share a link; only the first takes it.
            for k in range(several):
                block = new[:, k]
                block[seen[active[:, None], block]] = -1
                row, column = np.nonzero(block >= 0)
                seen[active[row], block[row, column]] = True
            new = new.reshape(len(active), -1)
            row, column = np.nonzero(new >= 0)
            likeness = np.full(new.shape, -2, np.float32)
            likeness[row, column] = np.einsum("ij,ij->i", queries[active[row]], self.vectors[new[row, column]])
            all_near = np.concatenate([near[active], likeness], axis=1)
            keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, keep, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], new], axis=1), keep, 1)
            opened[active] = np.take_along_axis(np.concatenate([opened[active], np.zeros(new.shape, bool)], axis=1), keep, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(position, cosine) of the nearest vectors found per query; -1 fills up."""
        if width >= len(self.vectors):
            near = queries @ self.vectors.T
            return np.broadcast_to(self.order, near.shape), near
        ids, near = self._beam(queries, self.layers[-1], self._entries(queries, len(self.layers) - 1, len(self.vectors)), width)
        return np.where(ids >= 0, self.order[ids], -1), near
