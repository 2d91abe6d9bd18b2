"""A K2-treap over a grid of terms and documents, searched best first.

The grid has a row for each term and a column for each document; a cell holds
the impact of the term in the document.  The square around the grid is cut into
quarters again and again.  Only quarters that hold an impact are stored, each
with the largest impact in it and four bits that say which of its own quarters
are stored; the place of a quarter follows from the number of bits before its own.

A search for several terms goes down all their rows together.  It holds ranges
of documents, each with the quarter of every term's row there.  The weighted sum
of their maxima bounds every score in the range, so the best ranges are halved
first and those that cannot reach the best documents found are never opened.
"""

from __future__ import annotations

import numpy as np

# Ranges that are halved together; numpy then works on many at a time.
_AT_ONCE = 512
# For a set of quarters and one of them: how many of the set come before it.
_BEFORE = np.array([[(mask & ((1 << quarter) - 1)).bit_count() for quarter in range(4)] for mask in range(16)])


def _interleaved(rows: np.ndarray, cols: np.ndarray, depth: int) -> np.ndarray:
    """Codes whose two highest bits name the quarter, the next two the quarter in it, and so on."""
    codes = np.zeros(len(rows), np.int64)
    for bit in range(depth):
        codes |= ((rows >> bit) & 1) << (2 * bit + 1) | ((cols >> bit) & 1) << (2 * bit)
    return codes


class ImpactTreap:
    """The grid of ``impacts`` (above 0) at ``rows`` and ``cols``, no place twice."""

    def __init__(self, rows: np.ndarray, cols: np.ndarray, impacts: np.ndarray):
        highest = max(int(rows.max(initial=0)), int(cols.max(initial=0)))
        self.depth = highest.bit_length()
        codes = _interleaved(rows.astype(np.int64), cols.astype(np.int64), self.depth)
        order = np.argsort(codes, kind="stable")
        codes, most = codes[order], impacts[order].astype(np.int64)
        levels = [(most, np.zeros(len(codes), np.uint8))]
        for _ in range(self.depth):  # from the single cells up to the whole square
            above = codes >> 2
            starts = np.flatnonzero(np.diff(above, prepend=-1))
            stored = np.bitwise_or.reduceat((1 << (codes & 3)).astype(np.uint8), starts) if len(starts) else np.zeros(0, np.uint8)
            most = np.maximum.reduceat(most, starts) if len(starts) else most
            codes = above[starts]
            levels.append((most, stored))
        levels.reverse()
        # Place 0 stands for every quarter that is not stored.
        self.most = np.concatenate([[0], *(most for most, _ in levels)])
        self.stored = np.concatenate([np.zeros(1, np.uint8), *(stored for _, stored in levels)])
        sizes = np.bitwise_count(self.stored).astype(np.int64)
        self._first = 2 + np.cumsum(sizes) - sizes
        self._empty = len(codes) == 0

    def _quarters(self, places: np.ndarray, quarters: np.ndarray) -> np.ndarray:
        stored = self.stored[places]
        found = self._first[places] + _BEFORE[stored, quarters]
        return np.where(stored >> quarters & 1, found, 0)

    def search(self, rows: np.ndarray, weights: np.ndarray, best: BestDocuments, doc_ids: np.ndarray) -> None:
        """Offer ``best`` all documents that can be among them; ``doc_ids``, ascending, name the columns."""
        if self._empty:
            return
        places = (rows >> self.depth == 0).astype(np.int64)[None, :]  # rows beyond the square are empty
        starts, halvings = np.zeros(1, np.int64), np.zeros(1, np.int64)
        bounds = self.most[places] @ weights
        while bounds.any():
            if (halvings == self.depth).all():
                best.offer(bounds, doc_ids[starts])
                return
            if len(bounds) > _AT_ONCE:
                chosen = np.zeros(len(bounds), bool)
                chosen[np.argpartition(-bounds, _AT_ONCE)[:_AT_ONCE]] = True
            else:
                chosen = np.ones(len(bounds), bool)
            single = chosen & (halvings == self.depth)
            if single.any():
                best.offer(bounds[single], doc_ids[starts[single]])
            opened = chosen & ~single
            level, half = halvings[opened] + 1, self.depth - halvings[opened] - 1
            lower = (rows[None, :] >> half[:, None] & 1) * 2
            parts = [self._quarters(places[opened], lower + right) for right in (0, 1)]
            places = np.concatenate([places[~chosen], *parts])
            starts = np.concatenate([starts[~chosen], starts[opened], starts[opened] + (1 << half)])
            halvings = np.concatenate([halvings[~chosen], level, level])
            bounds = np.concatenate([bounds[~chosen], *(self.most[part] @ weights for part in parts)])
            open_ = bounds > 0
            open_[open_] = best.may_enter(bounds[open_], doc_ids[starts[open_]])
            places, starts, halvings, bounds = places[open_], starts[open_], halvings[open_], bounds[open_]


class BestDocuments:
    """The ``size`` documents of highest score; of equal scores those of smallest id."""

    def __init__(self, size: int):
        self.size = size
        self.scores = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[first], ids[first]

    def may_enter(self, bounds: np.ndarray, smallest_ids: np.ndarray) -> np.ndarray:
        """Which ranges can hold a document that belongs here, by their bound and smallest id."""
        if len(self.scores) < self.size:
            return np.ones(len(bounds), bool)
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (smallest_ids <= self.ids[-1]))
