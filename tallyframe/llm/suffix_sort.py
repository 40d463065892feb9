"""Order of all suffixes of a byte array, by induced sorting.

A suffix that starts a rise after a fall is a seed. Only the seeds are sorted by
comparison; all other suffixes follow from them. Each byte value has a queue, the queues
are worked off in order, and a suffix that is taken puts the one that starts a
byte earlier into the queue of that byte. A queue is handled in whole batches.
"""

from __future__ import annotations

import numpy as np


def _rising(data: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end of the data is smaller than any byte."""
    step = np.sign(np.diff(data.astype(np.int16), append=-1)).astype(np.int8)
    at = np.where(step != 0, np.arange(len(data)), len(data))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return step[following] > 0


def _sort_seeds(data: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The seeds by the order of their next ``depth`` bytes, compared eight at a time from the last to the first."""
    padded = np.concatenate([data, np.zeros(depth + 8, dtype=np.uint8)])
    words = [padded[seeds[:, None] + np.arange(at, at + 8)].view(">u8").ravel() for at in range(0, depth, 8)]
    return seeds[np.lexsort(words[::-1])]


def _induce(data: np.ndarray, first: list[np.ndarray], wanted: np.ndarray, order: range) -> list[list[np.ndarray]]:
    """Queues by byte after one sweep: each suffix taken brings in the one before it, if that is ``wanted``."""
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]

    def push(taken: np.ndarray) -> None:
        before = taken[taken > 0] - 1
        before = before[wanted[before]]
        values = data[before]
        by_value = np.argsort(values, kind="stable")
        cuts = np.searchsorted(values[by_value], np.arange(257))
        for value in np.unique(values).tolist():
            queues[value].append(before[by_value[cuts[value] : cuts[value + 1]]])

    if wanted[-1]:
        queues[data[-1]].append(np.array([len(data) - 1]))
    for value in order:
        done = 0
        while done < len(queues[value]):
            push(queues[value][done])
            done += 1
        if len(first[value]):
            push(first[value])
    return queues


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix in an order in which equal strings of ``depth`` bytes stand together."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    rising = _rising(data)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = _sort_seeds(data, seeds, depth)
    by_value = np.argsort(data[seeds], kind="stable")
    seeds = np.split(seeds[by_value], np.searchsorted(data[seeds][by_value], np.arange(1, 256)))
    falls = _induce(data, seeds, ~rising, range(256))
    falls = [np.concatenate([np.zeros(0, dtype=np.int64), *queue]) for queue in falls]
    # The second sweep runs from the largest suffix to the smallest.
    rises = _induce(data, [queue[::-1] for queue in falls], rising, range(255, -1, -1))
    parts = []
    for fall, queue in zip(falls, rises, strict=True):
        parts += [fall, np.concatenate([np.zeros(0, dtype=np.int64), *queue])[::-1]]
    return np.concatenate(parts)
