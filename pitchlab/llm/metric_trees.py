"""Metric trees over integer vectors, built middle-out around anchors, in NumPy.

A ball holds a centre, a radius and the sum and count of its vectors. Anchors are spread over the
vectors first, each taking the vectors nearest to it; then neighbouring balls are merged upwards
until one is left, and large ones are divided downwards in the same way. When vectors are to be
assigned to their nearest entries of a codebook, each ball inherits the entries that can still own
one of its vectors. Where one is left, the ball is owned as a whole and its cached sum is used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 32
MOST = 1 << 26  # components beyond this could overflow sums of squares
SLACK = 1e-9  # relative error allowed to distances in floating point


def spread_anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor of each point, by number from 0. Every new anchor is the point farthest from its
    own anchor. It can only take points that are more than half as far from their anchor as the
    two anchors are from each other; the others aren't looked at."""
    owner = np.zeros(len(points), np.int64)
    anchors = points[:1].copy()
    far = np.sqrt(((points - anchors[0]) ** 2).sum(1))
    for new in range(1, count):
        at = int(far.argmax())
        if far[at] == 0:
            break
        between = np.sqrt(((anchors - points[at]) ** 2).sum(1))
        maybe = np.flatnonzero(far > between[owner] / 2)
        distance = np.sqrt(((points[maybe] - points[at]) ** 2).sum(1))
        taken = distance < far[maybe]
        owner[maybe[taken]], far[maybe[taken]] = new, distance[taken]
        owner[at], far[at] = new, 0
        anchors = np.concatenate([anchors, points[at:at + 1]])
    return owner


def merged(centres: np.ndarray, radii: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
    """The pairs of balls to merge, in turn, until one is left: those whose common ball is the
    smallest. New balls are numbered on from the given ones."""
    size, total = len(centres), 2 * len(centres) - 1
    at = np.concatenate([centres, np.zeros((size - 1, centres.shape[1]))])
    radius, weight = (np.concatenate([x, np.zeros(size - 1)]) for x in (radii, counts))
    cost = np.full((total, total), np.inf)

    def common(ball: int, others: np.ndarray) -> np.ndarray:
        apart = np.sqrt(((at[others] - at[ball]) ** 2).sum(1))
        return np.maximum(np.maximum(radius[others], radius[ball]), (apart + radius[others] + radius[ball]) / 2)

    for i in range(1, size):
        cost[i, :i] = common(i, np.arange(i))
    open_, pairs = list(range(size)), []
    for new in range(size, total):
        a, b = map(int, np.unravel_index(cost[:new, :new].argmin(), (new, new)))
        pairs.append((a, b))
        weight[new] = weight[a] + weight[b]
        at[new] = (at[a] * weight[a] + at[b] * weight[b]) / weight[new]
        radius[new] = max(np.sqrt(((at[x] - at[new]) ** 2).sum()) + radius[x] for x in (a, b))
        cost[[a, b]], cost[:, [a, b]] = np.inf, np.inf
        open_ = [x for x in open_ if x not in (a, b)]
        cost[new, open_] = common(new, np.array(open_, int))
        open_.append(new)
    return pairs


@dataclass
class BallTree:
    """Balls over ``points`` (whole numbers). Ball 0 holds all; each ball holds the points
    ``order[begin:end]`` and has two smaller ones at ``child`` and ``child + 1``, or none (-1)."""

    points: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = LEAF) -> BallTree:
        if np.abs(points).max(initial=0) > MOST:
            raise ValueError(f"components must be within {MOST}")
        order, spans, child = np.arange(len(points)), [(0, len(points))], [-1]
        real = points.astype(float)
        waiting = [0]
        while waiting:
            ball = waiting.pop()
            begin, end = spans[ball]
            inside = order[begin:end]
            if end - begin <= leaf:
                continue
            owner = spread_anchors(real[inside], int(np.ceil(np.sqrt(end - begin))))
            count = np.bincount(owner)
            if len(count) == 1:  # all points are equal
                continue
            centres = np.stack([np.bincount(owner, x) / count for x in real[inside].T], 1)
            away = np.sqrt(((real[inside] - centres[owner]) ** 2).sum(1))
            radii = np.zeros(len(count))
            np.maximum.at(radii, owner, away)
            pairs = merged(centres, radii, count)
            # Downwards from the ball that holds all anchors: points of one ball stay together.
            of = {len(count) + len(pairs) - 1: ball}
            sizes = count.tolist()
            for a, b in pairs:
                sizes.append(sizes[a] + sizes[b])
            place = np.zeros(len(count), np.int64)
            for i in reversed(range(len(pairs))):
                ball = of.pop(len(count) + i)
                child[ball] = len(spans)
                start = spans[ball][0]
                for part in pairs[i]:
                    of[part] = len(spans)
                    spans.append((start, start + sizes[part]))
                    child.append(-1)
                    start += sizes[part]
            for part, ball in of.items():
                place[part] = spans[ball][0]
                waiting.append(ball)
            order[begin:end] = inside[np.argsort(place[owner], kind="stable")]
        begin, end = np.array(spans).T
        total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], 0, np.int64)])
        sums = total[end] - total[begin]
        centres = sums / np.maximum(end - begin, 1)[:, None]
        radius = np.array([np.sqrt(((real[order[a:b]] - c) ** 2).sum(1).max(initial=0)) for (a, b), c in zip(spans, centres)])
        small = lambda x: x.astype(np.int32)
        return cls(small(points), small(order), small(begin), small(end), small(np.array(child)), radius, sums)

    def owned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``entries`` is nearest to each point, the first if several are: balls and
        their owners, then the remaining points and theirs."""
        between = np.sqrt(((entries[:, None].astype(float) - entries[None]) ** 2).sum(2))
        first = ~np.tril(between == 0, -1).any(1)  # an entry equal to an earlier one owns nothing
        balls, able = np.zeros(1, np.int64), first[None]
        whole, points = [], []
        while len(balls):
            centre = self.sums[balls] / np.maximum(self.end[balls] - self.begin[balls], 1)[:, None]
            distance = ((centre[:, None] - entries[None]) ** 2).sum(2)
            best = np.where(able, distance, np.inf).argmin(1)
            rows = np.arange(len(balls))
            least = distance[rows, best][:, None]
            # An entry is out if the best one is nearer even to the point of the ball that lies
            # farthest in the entry's direction.
            reach = 2 * self.radius[balls][:, None] * between[best]
            able = able & (distance - least - reach <= SLACK * (distance + least + reach) + SLACK)
            able[rows, best] = True
            single = able.sum(1) == 1
            whole.append((balls[single], best[single]))
            leaf = ~single & (self.child[balls] < 0)
            if leaf.any():
                sizes = self.end[balls[leaf]] - self.begin[balls[leaf]]
                inside = self.order[ranges(self.begin[balls[leaf]], sizes)]
                exact = self.distances(inside, entries)
                exact = np.where(np.repeat(able[leaf], sizes, 0), exact, np.iinfo(np.int64).max)
                points.append((inside, exact.argmin(1)))
            deeper = ~single & ~leaf
            balls = np.concatenate([self.child[balls[deeper]], self.child[balls[deeper]] + 1])
            able = np.concatenate([able[deeper], able[deeper]])
        none = np.zeros(0, np.int64)
        return *(np.concatenate([none, *x]) for x in zip(*whole)), *(
            np.concatenate([none, *x]) for x in (zip(*points) if points else ((), ())))

    def distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The squared distance of each of some points, given by number, from each entry."""
        return np.stack([((self.points[points] - e) ** 2).sum(1) for e in entries.astype(np.int64)], 1)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum and the number of the points nearest to each entry."""
        balls, owners, points, nearest = self.owned(entries)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        np.add.at(sums, owners, self.sums[balls])
        np.add.at(counts, owners, self.end[balls] - self.begin[balls])
        np.add.at(sums, nearest, self.points[points])
        np.add.at(counts, nearest, 1)
        return sums, counts

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The number of the entry nearest to each point."""
        balls, owners, points, nearest = self.owned(entries)
        found = np.zeros(len(self.points), np.int64)
        sizes = self.end[balls] - self.begin[balls]
        found[self.order[ranges(self.begin[balls], sizes)]] = np.repeat(owners, sizes)
        found[points] = nearest
        return found


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each of several ranges, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
