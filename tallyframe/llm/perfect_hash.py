"""Minimal perfect hashing of integer keys: n known keys get the places 0 to n - 1 at a few bits each.

Every level has a bit for each place that its keys may take. A key that has a place to
itself sets the bit and is done; keys that meet go on to the next, smaller level. The
place of a key is the number of bits set before its own. Sets of keys can be hashed
apart, in slices chosen by the key, and put together afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyframe.llm.wordhash import mix

#: Bits of a level for each key that reaches it, and levels; the odds that a key passes them all are below 2^-60.
ROOM, LEVELS = 2.0, 48

_U64 = np.uint64
_SEEDS = mix(np.arange(1, LEVELS + 2, dtype=_U64))


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each key."""
    return (mix(keys.astype(_U64) ^ _SEEDS[LEVELS]) % _U64(slices)).astype(np.int64)


def _spots(keys: np.ndarray, level: int, words: np.ndarray) -> np.ndarray:
    """The bit of each key on a level with the given number of 64-bit words."""
    return (mix(keys.astype(_U64) ^ _SEEDS[level]) % (words.astype(_U64) * _U64(64))).astype(np.int64)


def hash_slice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words of each level, bits as 64-bit words) for distinct keys of one slice."""
    sizes, bits = np.zeros(LEVELS, dtype=np.int64), []
    for level in range(LEVELS):
        if not len(keys):
            break
        sizes[level] = 1 + int(ROOM * len(keys)) // 64
        spots = _spots(keys, level, sizes[level : level + 1])
        alone = np.bincount(spots, minlength=64 * sizes[level]) == 1
        bits.append(np.packbits(alone, bitorder="little").view(_U64))
        keys = keys[~alone[spots]]
    if len(keys):
        raise ValueError("keys are not distinct")
    return sizes, np.concatenate([np.zeros(0, dtype=_U64), *bits])


@dataclass
class PerfectHash:
    """The hash over all slices; ``sizes`` has a row for each slice and ``bits`` their words one after the other."""

    sizes: np.ndarray
    bits: np.ndarray

    def __post_init__(self):
        self.starts = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def __len__(self) -> int:
        return int(self.ranks[-1])

    def slice_bounds(self) -> np.ndarray:
        """First place of every slice, and the end of the last."""
        return self.ranks[np.concatenate([[0], np.cumsum(self.sizes.sum(axis=1))])]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; one that was not hashed gets any place, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        own, left = slice_of(keys, len(self.sizes)), np.arange(len(keys))
        for level in range(LEVELS):
            left = left[self.sizes[own[left], level] > 0]
            if not len(left):
                break
            spot = _spots(keys[left], level, self.sizes[own[left], level])
            word, bit = self.starts[own[left], level] + spot // 64, (spot % 64).astype(_U64)
            there = (self.bits[word] >> bit) & _U64(1) == 1
            below = self.bits[word[there]] & ((_U64(1) << bit[there]) - _U64(1))
            out[left[there]] = self.ranks[word[there]] + np.bitwise_count(below)
            left = left[~there]
        return out
