"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Every vector is linked to near ones; a random few also form sparser layers above. A search enters
at the top and follows links towards the query, layer by layer. Many queries, or many vectors to
insert, take each step together.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 32


class Layer:
    """Vectors (rows of ``vectors`` by number) linked to up to ``links`` near ones each."""

    def __init__(self, vectors: np.ndarray, links: int):
        self.vectors = vectors
        self.links = np.full((len(vectors), links), -1, np.int32)
        self.nodes = np.zeros(0, np.int64)

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The up to ``beam`` nearest nodes that each query finds from its ``entries``, with their
        cosines, nearest first; free places hold node -1."""
        count, width = len(queries), self.links.shape[1]
        beam = max(beam, entries.shape[1])
        rows, at_once = np.arange(count), max(1, beam // 32)
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column takes node -1
        seen[rows[:, None], entries] = True
        nodes = np.full((count, beam), -1, np.int32)
        near = np.full((count, beam), -np.inf, np.float32)
        nodes[:, :entries.shape[1]] = entries
        near[:, :entries.shape[1]] = np.where(entries >= 0, self.cosines(queries, entries), -np.inf)
        waiting = near.copy()  # the cosines of nodes whose links are yet to be followed
        while len(rows):
            next_ = np.argpartition(-waiting[rows], at_once - 1, 1)[:, :at_once]
            open_ = np.take_along_axis(waiting[rows], next_, 1) > -np.inf
            going = open_.any(1)
            rows, next_, open_ = rows[going], next_[going], open_[going]
            if not len(rows):
                break
            waiting[rows[:, None], next_] = -np.inf
            found = np.where(open_[:, :, None], self.links[nodes[rows[:, None], next_]], -1).reshape(len(rows), -1)
            found[seen[rows[:, None], found]] = -1
            if at_once > 1:  # several nodes may lead to the same one
                found.sort(1)
                found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            seen[rows[:, None], found] = True
            if at_once > 1:
                found = -np.sort(-found, 1)[:, :max(width, int((found >= 0).sum(1).max()))]
            cosines = np.where(found >= 0, self.cosines(queries[rows], found), -np.inf)
            better = (cosines > near[rows].min(1)[:, None]).any(1)
            at, found, cosines = rows[better], found[better], cosines[better]
            if len(at):
                all_near = np.concatenate([near[at], cosines], 1)
                top = np.argpartition(-all_near, beam - 1, 1)[:, :beam]
                nodes[at] = np.take_along_axis(np.concatenate([nodes[at], found], 1), top, 1)
                near[at] = np.take_along_axis(all_near, top, 1)
                waiting[at] = np.take_along_axis(
                    np.concatenate([waiting[at], cosines], 1), top, 1)
        order = np.argsort(-near, 1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        return np.where(near > -np.inf, np.take_along_axis(nodes, order, 1), -1), near

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The cosine of each query with each node of its row."""
        return (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]

    def choose(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of each row's candidates, nearest first, the links to keep: a candidate is skipped
        while one nearer to it than the row's own vector is kept; free places go to the nearest
        of those skipped."""
        width = self.links.shape[1]
        ends = self.vectors[nodes]
        between = ends @ ends.transpose(0, 2, 1)
        kept = np.zeros(nodes.shape, bool)
        for i in range(nodes.shape[1]):
            covered = (kept[:, :i] & (between[:, i, :i] > near[:, i, None])).any(1)
            kept[:, i] = ~covered & (nodes[:, i] >= 0) & (kept.sum(1) < width)
        rank = np.where(nodes < 0, 2, ~kept) * nodes.shape[1] + np.arange(nodes.shape[1])
        order = np.argsort(rank, 1)[:, :width]
        chosen = np.take_along_axis(nodes, order, 1)
        return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)

    def insert(self, new: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
        """Links the nodes ``new`` to the layer and each other; returns what each found."""
        queries = self.vectors[new]
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        some = min(len(new) - 1, self.links.shape[1])
        peers = np.argsort(-among, 1)[:, :some]
        nodes, near = new[peers], np.take_along_axis(among, peers, 1)
        if len(self.nodes):
            found, cosines = self.search(queries, entries, beam)
            nodes, near = np.concatenate([nodes, found], 1), np.concatenate([near, cosines], 1)
        else:
            found = np.full((len(new), 1), -1)
        order = np.argsort(-near, 1, kind="stable")
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        self.nodes = np.concatenate([self.nodes, new])
        if not nodes.shape[1]:
            return found
        self.links[new] = self.choose(nodes, near)
        # The other direction: each linked node chooses anew between its links and the new ones.
        source, target = np.repeat(new, self.links.shape[1]), self.links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        cosines = np.einsum("pd,pd->p", self.vectors[source], self.vectors[target])
        order = np.lexsort((-cosines, target))
        source, target = source[order], target[order]
        linked, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        width = self.links.shape[1]
        offered = np.full((len(linked), width), -1, np.int64)
        near_enough = place < width
        offered[np.repeat(np.arange(len(linked)), counts)[near_enough], place[near_enough]] = source[near_enough]
        offered[(offered[:, :, None] == self.links[linked][:, None, :]).any(2)] = -1
        for part in np.array_split(np.arange(len(linked)), len(linked) // 1024 + 1):
            nodes = np.concatenate([self.links[linked[part]], offered[part]], 1)
            near = np.where(nodes >= 0, self.cosines(self.vectors[linked[part]], nodes), -np.inf)
            order = np.argsort(-near, 1, kind="stable")
            self.links[linked[part]] = self.choose(np.take_along_axis(nodes, order, 1),
                                                   np.take_along_axis(near, order, 1))
        return found


class SmallWorld:
    """The graph over ``vectors`` (unit length, float32). The same vectors give the same graph."""

    def __init__(self, vectors: np.ndarray, links: int = LINKS, build_beam: int = BUILD_BEAM):
        rng = np.random.default_rng(len(vectors))
        level = (-np.log(1 - rng.random(len(vectors))) / np.log(links)).astype(int)
        self.layers = [Layer(vectors, links * 2 if i == 0 else links) for i in range(level.max(initial=0) + 1)]
        order, at = rng.permutation(len(vectors)), 0
        while at < len(order):
            # A batch never exceeds half of what is linked already, so that it finds near nodes.
            batch = order[at:at + min(1024, max(32, at // 2))]
            entries = self._top(len(batch))
            for i in reversed(range(len(self.layers))):
                inside = level[batch] >= i
                layer = self.layers[i]
                found = np.full((len(batch), 1), -1)
                if (~inside).any() and len(layer.nodes):
                    found[~inside] = layer.search(vectors[batch[~inside]], entries[~inside], 1)[0][:, :1]
                if inside.any():
                    found[inside] = layer.insert(batch[inside], entries[inside], build_beam)[:, :1]
                entries = np.where(found >= 0, found, self._any(i - 1))
            at += len(batch)

    def _any(self, i: int) -> int:
        nodes = self.layers[i].nodes if i >= 0 else ()
        return int(nodes[0]) if len(nodes) else -1

    def _top(self, count: int) -> np.ndarray:
        return np.full((count, 1), self._any(len(self.layers) - 1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes (nearest first, -1 for none) and cosines that each query finds."""
        entries = self._top(len(queries))
        for i in reversed(range(1, len(self.layers))):
            entries = self.layers[i].search(queries, entries, 4)[0][:, :4]
            entries = np.where(entries >= 0, entries, -1)
            entries[:, 0] = np.where(entries[:, 0] >= 0, entries[:, 0], self._any(i - 1))
        return self.layers[0].search(queries, entries, beam)
