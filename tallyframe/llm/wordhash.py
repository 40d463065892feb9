"""Word hashes of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

Text operators that only compare or count words need no Python string per word:
a polynomial hash over the bytes gives every word a 64-bit value in a few array
passes. Rows are taken in chunks of bounded size, so memory follows the chunk (or
the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (splitmix finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))

#: True for bytes of words delimited by white space only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACES)] = False

#: True for letters, digits, underscore and every byte beyond ASCII.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=_U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_up_to(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(size).bit_length()))[:size]


@dataclass
class TextBytes:
    """Rows ``first`` .. ``first + rows`` of a text column as one byte array with row offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self) -> np.ndarray:
        """Running hash over the bytes, from which ``range_hashes`` reads any byte range."""
        values = _BYTE_VALUES[self.data] * _powers_up_to(_BASE, len(self.data) + 1)[:-1]
        out = np.zeros(len(self.data) + 1, dtype=_U64)
        np.cumsum(values, out=out[1:])
        return out

    def range_hashes(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range that depends on its bytes only."""
        shift = _powers_up_to(_BASE_INVERSE, len(self.data) + 1)[starts]
        return mix((prefix[ends] - prefix[starts]) * shift + (ends - starts).astype(_U64))

    def words(self, letters: np.ndarray = WORD_BYTES) -> Words:
        """Maximal runs of bytes for which ``letters`` holds; no run crosses rows."""
        inside = letters[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        hashes = self.range_hashes(self.prefix_hash(), starts, ends)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of consecutive rows; row ``r`` holds words ``bounds[r]`` to ``bounds[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """(index of first word, hash) of each word tuple at the given word distances within a row.

        ``(0, 1, 2)`` gives trigrams, ``(0, 2)`` pairs that skip one word.
        """
        last = np.repeat(self.bounds[1:], np.diff(self.bounds)) - steps[-1]
        at = np.flatnonzero(np.arange(len(self.hashes)) < last)
        total = np.full(len(at), steps[-1] + 1, dtype=_U64)
        for k, step in enumerate(steps):
            total = total * _U64(_BASE) + self.hashes[at + step] * _U64(2 * k + 1)
        return at, mix(total)


def text_chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[TextBytes]:
    """The column's UTF-8 bytes in runs of rows of about ``limit`` bytes; a null counts as empty.

    A text longer than ``limit`` makes a chunk of its own and is never cut.
    """
    pieces = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    done = 0
    for piece in pieces:
        piece = pc.fill_null(piece, "") if piece.null_count else piece
        if not len(piece):
            continue
        wide = pa.types.is_large_string(piece.type) or pa.types.is_large_binary(piece.type)
        _, offsets, data = piece.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
        offsets = offsets[piece.offset : piece.offset + len(piece) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(piece):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(piece))
            own = offsets[first : last + 1]
            yield TextBytes(done + first, data[own[0] : own[-1]], own - own[0])
            first = last
        done += len(piece)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i]`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
