"""BagMinHash signatures of word-shingle multisets.

Two multisets agree in a signature component with a probability equal to their
weighted Jaccard similarity (sum of smaller counts over sum of larger counts).
Every shingle drives Poisson processes over its discretised weight: one for
[0, 1), one for [1, 2), one for [2, 4) and so on, each with a rate equal to its
length. A point of a wide process belongs to one unit step of it and counts only
when the shingle's own count reaches that step. A component keeps its earliest point.
Since the earliest points decide, a process is followed only as far as is needed
to give every component a point.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm.wordhash import CHUNK_BYTES, TextBytes, mix, ragged, text_chunks

#: Words per shingle; a text with fewer words has one shingle of all its words.
SHINGLE_WORDS = 5
#: A text pair of similarity 0.8 shares no band with a probability below 0.0001.
BANDS, BAND_ROWS = 40, 7
COMPONENTS = BANDS * BAND_ROWS

_U64 = np.uint64
_GOLDEN = _U64(0x9E3779B97F4A7C15)


def shingle_counts(chunk: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle hash, count) of every distinct shingle, ordered by row and hash."""
    words = chunk.words()
    at, hashes = words.grams(tuple(range(SHINGLE_WORDS)))
    rows = words.rows()[at]
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        place = ragged(np.zeros(len(short), dtype=np.int64), sizes[short]).astype(_U64)
        own = words.hashes[ragged(words.bounds[short], sizes[short])] * (_U64(2) * place + _U64(1))
        firsts = np.cumsum(sizes[short]) - sizes[short]
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, mix(np.add.reduceat(own, firsts))])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_rows: int) -> np.ndarray:
    """Signature of each row, as an array of ``n_rows`` by ``COMPONENTS``; rows without shingles get zeros."""
    owner, seed, low, count = [rows], [hashes], [np.zeros(len(rows), dtype=np.int64)], [counts]
    start = 1
    while (more := counts > start).any():
        owner.append(rows[more])
        seed.append(mix(hashes[more] ^ mix(np.full(1, start, dtype=_U64))))
        low.append(np.full(more.sum(), start))
        count.append(counts[more])
        start *= 2
    owner, seed, low, count = map(np.concatenate, (owner, seed, low, count))
    total = np.bincount(rows, counts, minlength=n_rows)
    result = np.zeros((n_rows, COMPONENTS), dtype=_U64)
    open_rows, patience = np.flatnonzero(total), np.log(COMPONENTS) + 4
    while len(open_rows):
        slot = np.full(n_rows, -1)
        slot[open_rows] = np.arange(len(open_rows))
        own = np.flatnonzero(slot[owner] >= 0)
        horizon = patience * COMPONENTS / total[open_rows]
        times = np.full(len(open_rows) * COMPONENTS, np.inf)
        values = np.zeros(len(times), dtype=_U64)
        for cell, time, value in _points(slot[owner[own]], seed[own], low[own], count[own], horizon):
            before = times[cell]
            np.minimum.at(times, cell, time)
            first = (times[cell] == time) & (time < before)
            values[cell[first]] = value[first]
        missed = np.isinf(times).reshape(-1, COMPONENTS).any(axis=1)
        result[open_rows[~missed]] = values.reshape(-1, COMPONENTS)[~missed]
        open_rows, patience = open_rows[missed], patience * 2
    return result


def _points(slot, seed, low, count, horizon):
    """Blocks of (component cell, time, identity) of the processes' points up to each row's horizon."""
    rate = np.maximum(low, 1)
    now, made = np.zeros(len(slot)), np.zeros(len(slot), dtype=np.int64)
    while len(slot):
        size = (rate * (horizon[slot] - now)).astype(np.int64) + 1
        size = np.minimum(size, 1 + 500_000 // len(slot))
        ends = np.cumsum(size)
        process = np.repeat(np.arange(len(slot)), size)
        number = ragged(made, size).astype(_U64)
        identity = mix(seed[process] + (number + _U64(1)) * _GOLDEN)
        waits = -np.log(((identity >> _U64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate[process]
        sums = np.cumsum(waits)
        time = sums + (now - np.where(ends > size, sums[ends - size - 1], 0.0))[process]
        draw = mix(identity ^ _GOLDEN)
        component = (draw % _U64(COMPONENTS)).astype(np.int64)
        step = low[process] + ((draw >> _U64(32)) % rate[process].astype(_U64)).astype(np.int64)
        good = (time <= horizon[slot[process]]) & (step < count[process])
        yield slot[process[good]] * COMPONENTS + component[good], time[good], identity[good]
        now, made = time[ends - 1], made + size
        on = now < horizon[slot]
        slot, seed, low, count, rate = slot[on], seed[on], low[on], count[on], rate[on]
        now, made = now[on], made[on]


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; equal bands of two texts give equal hashes."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS)
    odd = (_U64(2) * np.arange(BAND_ROWS, dtype=_U64) + _U64(1)) * _GOLDEN
    return mix((mix(parts) * odd).sum(axis=2) + np.arange(BANDS, dtype=_U64))


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingle multisets of each text pair; 0 without words."""
    out = np.zeros(len(left))
    size = np.cumsum(sum(pc.fill_null(pc.binary_length(side), 0).to_numpy(zero_copy_only=False) for side in (left, right)))
    cuts = np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(left)]):
        a, b = left.slice(first, last - first), right.slice(first, last - first)
        if not len(a):
            continue
        keys = []
        for side in (a, b):
            found = [(r + c.first, h, n) for c in text_chunks(side) for r, h, n in [shingle_counts(c)]]
            keys.append([np.concatenate(part) for part in zip(*found, strict=True)])
        (ra, ha, na), (rb, hb, nb) = keys
        rows, hashes, counts = np.concatenate([ra, rb]), np.concatenate([ha, hb]), np.concatenate([na, nb])
        order = np.lexsort((hashes, rows))
        rows, hashes, counts = rows[order], hashes[order], counts[order]
        same = np.flatnonzero((rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1]))
        shared = np.bincount(rows[same], np.minimum(counts[same], counts[same + 1]), minlength=len(a))
        total = np.bincount(rows, counts, minlength=len(a))
        out[first : first + len(a)] = shared / np.maximum(total - shared, 1)
    return out


def cross_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of every text of ``left`` (rows) with every text of ``right`` (columns)."""
    sides = []
    for side in (left, right):
        found = [(r + c.first, h, n) for c in text_chunks(side) for r, h, n in [shingle_counts(c)]]
        sides.append([np.concatenate(part) for part in zip(*found, strict=True)])
    (ra, ha, na), (rb, hb, nb) = sides
    bounds = np.searchsorted(ra, np.arange(len(left) + 1))
    total = np.bincount(rb, nb, minlength=len(right))
    out = np.zeros((len(left), len(right)))
    for row, (first, last) in enumerate(pairwise(bounds.tolist())):
        if first == last:
            continue
        own, counts = ha[first:last], na[first:last]
        at = np.minimum(np.searchsorted(own, hb), len(own) - 1)
        same = np.flatnonzero(own[at] == hb)
        shared = np.bincount(rb[same], np.minimum(counts[at[same]], nb[same]), minlength=len(right))
        out[row] = shared / np.maximum(counts.sum() + total - shared, 1)
    return out
