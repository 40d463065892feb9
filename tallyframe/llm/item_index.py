"""BM25 index of test items, searched with block-max WAND.

Items are numbered and cut into blocks. Every term knows its highest score in the
whole index and in each block. A search walks the terms' posting lists together and
skips every item, or whole block, whose possible score stays below what counts as
a hit. An item is hit when the passage reaches the lowest score that a quote of it can
have, so no quote is lost before the words are compared.
"""

from __future__ import annotations

from bisect import bisect_left
from math import inf

import numpy as np
import pyarrow as pa

from tallyframe.llm.wordhash import Words, ragged, text_chunks

K1, B = 1.2, 0.75
BLOCK_ITEMS = 2

#: Entries of the table of passages by blocks that is held at once, whatever the length of a text.
TABLE_ENTRIES = 1 << 21


def item_words(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each lower-cased text."""
    found = []
    for chunk in text_chunks(pa.array([t.lower() for t in texts], pa.string())):
        words = chunk.words()
        found += np.split(words.hashes, words.bounds[1:-1])
    return found


class ItemIndex:
    """Index over the given items; those without words are never hit.

    ``quotes`` lists for each item the runs of its words that count as a quote when all
    but the given number of words are there, as (words, number).

    Inside, items are numbered by their own score, so that a block holds items that
    need similar scores; ``order`` leads back to the given places.
    """

    def __init__(self, items: list[np.ndarray], quotes: list[list[tuple[np.ndarray, int]]]):
        n, sizes = len(items), np.array([len(words) for words in items])
        owner = np.repeat(np.arange(n), sizes)
        self.terms, term = np.unique(np.concatenate(items), return_inverse=True)
        pairs, tf = np.unique(term * n + owner, return_counts=True)
        term, item = pairs // n, pairs % n
        df = np.bincount(term)
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes[item] / max(sizes.mean(), 1))
        scores = idf[term] * tf * (K1 + 1) / (tf + norm)

        def lowest(i: int, words: np.ndarray, missing: int) -> float:
            # The missing words may be those that weigh most, but one word is always left.
            own = np.sort(scores[np.searchsorted(pairs, np.searchsorted(self.terms, np.unique(words)) * n + i)])
            return max(own[0], own[: max(0, len(own) - missing)].sum())

        targets = np.array([min((lowest(i, *quote) for quote in quotes[i]), default=np.inf) for i in range(n)])
        self.order = np.argsort(targets, kind="stable")
        self.targets = targets[self.order]
        item = np.argsort(self.order)[item]
        by_term = np.lexsort((item, term))
        term, self.post_items, self.post_scores = term[by_term], item[by_term], scores[by_term]
        self.post_starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.n_blocks = -(-n // BLOCK_ITEMS)
        self.block_targets = np.minimum.reduceat(self.targets, np.arange(0, n, BLOCK_ITEMS))

        at = np.flatnonzero(np.diff(term * self.n_blocks + self.post_items // BLOCK_ITEMS, prepend=-1))
        self.blocks = self.post_items[at] // BLOCK_ITEMS
        self.block_scores = np.maximum.reduceat(self.post_scores, at)
        self.block_starts = np.searchsorted(term[at], np.arange(len(self.terms) + 1))
        self.top_scores = np.maximum.reduceat(self.post_scores, self.post_starts[:-1])
        self._lists: dict[int, tuple[list, list, dict]] = {}

    def promising(self, words: Words, cell_words: int) -> list[tuple[int, int, int, np.ndarray, list[int]]]:
        """(row, first word, end word, terms, blocks) of passages whose bound reaches a hit in these blocks.

        Rows are cut into cells of ``cell_words`` words; two neighbouring cells make a
        passage, so any run of ``cell_words`` words lies within one.
        """
        sizes = np.diff(words.bounds)
        n_cells = -(-sizes // cell_words)
        first_cell = np.cumsum(n_cells) - n_cells
        row = words.rows()
        cell = first_cell[row] + (np.arange(len(row)) - words.bounds[row]) // cell_words
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[place] == words.hashes
        keys = np.unique(cell[known] * len(self.terms) + place[known])
        cell, term = keys // len(self.terms), keys % len(self.terms)
        total = int(n_cells.sum())
        owner = np.repeat(np.arange(len(sizes)), n_cells)
        starts = np.searchsorted(cell, np.arange(total + 2))
        paired = np.append(owner[1:] == owner[:-1], False)
        found, step = [], max(1, TABLE_ENTRIES // self.n_blocks)
        for first in range(0, total, step):
            # One cell more than the passages that start here, as each reaches into the next.
            last = min(first + step + 1, total)
            own = slice(starts[first], starts[last])
            spread = np.diff(self.block_starts)[term[own]]
            at = ragged(self.block_starts[term[own]], spread)
            slot = np.repeat(cell[own] - first, spread) * self.n_blocks + self.blocks[at]
            bounds = np.bincount(slot, self.block_scores[at], minlength=(last - first) * self.n_blocks)
            bounds = bounds.reshape(last - first, self.n_blocks)
            joined = bounds[:step].copy()
            following = bounds[1 : step + 1]
            joined[: len(following)] += np.where(paired[first : first + len(following), None], following, 0)
            reached = joined >= self.block_targets - 1e-9
            for at in np.flatnonzero(reached.any(axis=1)).tolist():
                p = first + at
                begin = int(words.bounds[owner[p]] + (p - first_cell[owner[p]]) * cell_words)
                end = min(begin + 2 * cell_words, int(words.bounds[owner[p] + 1]))
                terms = np.unique(term[starts[p] : starts[p + 1 + paired[p]]])
                found.append((int(owner[p]), begin, end, terms, np.flatnonzero(reached[at]).tolist()))
        return found

    def _list(self, term: int) -> tuple[list, list, dict]:
        if term not in self._lists:
            own = slice(self.post_starts[term], self.post_starts[term + 1])
            top = slice(self.block_starts[term], self.block_starts[term + 1])
            blocks = dict(zip(self.blocks[top].tolist(), self.block_scores[top].tolist(), strict=True))
            self._lists[term] = (self.post_items[own].tolist(), self.post_scores[own].tolist(), blocks)
        return self._lists[term]

    def search(self, terms: np.ndarray, among: list[int] | None = None) -> list[tuple[int, float]]:
        """(item, score) of every item that a passage with these distinct terms hits.

        Only the blocks ``among`` are searched when given, in rising order.
        """
        lists = [(*self._list(t), float(self.top_scores[t])) for t in terms.tolist()]
        # A cursor: current item, place in the posting list, and the term's lists.
        cursors = [[items[0], 0, items, scores, blocks, top] for items, scores, blocks, top in lists]
        hits: list[tuple[int, float]] = []
        if among is None:
            self._walk(cursors, len(self.targets), float(self.targets.min()), hits)
            return hits
        for block in among:
            inside = [c for c in cursors if block in c[4]]
            for cursor in inside:
                _advance(cursor, block * BLOCK_ITEMS)
            self._walk(inside, (block + 1) * BLOCK_ITEMS, float(self.block_targets[block]), hits)
        return hits

    def _walk(self, cursors: list[list], end: int, lowest: float, hits: list[tuple[int, float]]) -> None:
        """Add the hits before item ``end``; ``lowest`` is the least score that any of them needs."""
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                bound += cursor[5]
                if bound >= lowest - 1e-9:
                    pivot = place
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block, ahead = item // BLOCK_ITEMS, cursors[: pivot + 1]
            if sum(c[4].get(block, 0.0) for c in ahead) < self.block_targets[block] - 1e-9:
                # No item of this block can be hit by these terms alone: go where the next term joins in.
                beyond = (block + 1) * BLOCK_ITEMS
                goal = min(beyond, cursors[pivot + 1][0]) if pivot + 1 < len(cursors) else beyond
                for cursor in ahead:
                    _advance(cursor, goal)
            elif ahead[0][0] == item:
                score = sum(c[3][c[1]] for c in ahead)
                if score >= self.targets[item] - 1e-9:
                    hits.append((item, score))
                for cursor in ahead:
                    _advance(cursor, item + 1)
            else:
                for cursor in ahead:
                    _advance(cursor, item)
            cursors = [c for c in cursors if c[0] < end]


def _advance(cursor: list, item: int) -> None:
    """Move to the first posting at or after ``item``; past the last one, to an endless item."""
    cursor[1] = bisect_left(cursor[2], item, cursor[1])
    cursor[0] = cursor[2][cursor[1]] if cursor[1] < len(cursor[2]) else inf
