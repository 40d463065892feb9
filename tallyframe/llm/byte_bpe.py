"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is first split by the vocabulary's pattern. Within a piece the pair of
neighbouring tokens with the lowest rank merges first, the leftmost of equals. A
segment tree over the byte positions holds the lowest (rank, position) of every
range, so a merge costs a few updates of logarithmic length, however long the piece.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.wordhash import ragged
from tallyframe.sources.tables import read_table

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a task remembers before it starts afresh, and characters encoded at a time.
REMEMBERED_PIECES = 200_000
CHUNK_CHARS = 500_000

#: Pieces up to this many bytes, a power of two, are merged many at a time.
SHORT = 16

_NONE, _NO_TOKEN = 1 << 62, (1 << 31) - 1


class Vocabulary:
    """Token ids by bytes, token bytes by id, and the rank of every pair that merges."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.single = [ranks[bytes([b])] for b in range(256)]
        size = max(ranks.values()) + 1
        self.lengths = np.zeros(size, dtype=np.int64)
        by_id = sorted((rank, token) for token, rank in ranks.items())
        self.lengths[[rank for rank, _ in by_id]] = [len(token) for _, token in by_id]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for _, token in by_id), dtype=np.uint8)
        self.known = _Pieces(self)

    @cached_property
    def pairs(self) -> dict[int, int]:
        """Rank of every pair of tokens that merges; the key holds both ids. Decoding does without."""
        ranks = self.ranks
        return {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }

    @cached_property
    def sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of ``pairs`` in order, and their ranks."""
        keys = np.fromiter(self.pairs, dtype=np.int64, count=len(self.pairs))
        order = np.argsort(keys)
        return keys[order], np.fromiter(self.pairs.values(), dtype=np.int64, count=len(self.pairs))[order]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        pairs, n = self.pairs, len(piece)
        ids = [self.single[b] for b in piece]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        size = 1 << (n - 1).bit_length()
        tree = [_NONE] * (2 * size)
        for at in range(n - 1):
            rank = pairs.get(ids[at] << 32 | ids[at + 1])
            if rank is not None:
                tree[size + at] = rank * size + at
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = size + at
            tree[node] = value
            while node > 1:
                node >>= 1
                lowest = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == lowest:
                    break
                tree[node] = lowest

        while tree[1] != _NONE:
            rank, at = divmod(tree[1], size)
            right, left = after[at], before[at]
            far = after[right]
            ids[at], ids[right], after[at] = rank, -1, far
            put(right, _NONE)
            joined = None
            if far < n:
                before[far] = at
                joined = pairs.get(rank << 32 | ids[far])
            put(at, _NONE if joined is None else joined * size + at)
            if left >= 0:
                joined = pairs.get(ids[left] << 32 | rank)
                put(left, _NONE if joined is None else joined * size + left)
        return [token for token in ids if token >= 0]

    def merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many pieces of at most ``SHORT`` bytes at once, with one small tree per row.

        Returns all ids, piece by piece, and the number of ids of each piece.
        """
        n, size = len(pieces), SHORT
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        own = np.arange(size) < lengths[:, None]
        # One more column stands for "no token": it never forms a pair.
        ids = np.full((n, size + 1), _NO_TOKEN, dtype=np.int64)
        ids[:, :size][own] = np.array(self.single)[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.minimum(np.arange(1, size + 2), lengths[:, None])
        after[np.arange(n), lengths - 1] = size
        before = np.tile(np.arange(-1, size), (n, 1))
        tree = np.full((n, 2 * size), _NONE, dtype=np.int64)
        tree[:, size:] = self._leaves(ids[:, :-1], ids[:, 1:], np.arange(size))
        for node in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], size)
            right, left = after[rows, at], before[rows, at]
            far = after[rows, right]
            ids[rows, at], ids[rows, right], after[rows, at], before[rows, far] = rank, _NO_TOKEN, far, at
            # Node 0 belongs to no range and takes what would lie left of the first token.
            changed = [size + right, size + at, np.where(left < 0, 0, size + left)]
            tree[rows, changed[0]] = _NONE
            tree[rows, changed[1]] = self._leaves(rank, ids[rows, far], at)
            tree[rows, changed[2]] = self._leaves(ids[rows, left], rank, left)
            for _ in range(size.bit_length() - 1):
                changed = [node >> 1 for node in changed]
                for node in changed:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != _NONE]
        tokens = ids != _NO_TOKEN
        return ids[tokens], tokens.sum(axis=1)

    def _leaves(self, first: np.ndarray, second: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree values of token pairs at the given positions of short pieces."""
        keys = first << 32 | second
        known, ranks = self.sorted_pairs
        found = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[found] == keys, ranks[found] * SHORT + at, _NONE)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text)."""
        pieces = [self.pattern.findall(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = _Pieces(self)
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), dtype=np.int64)
        self.known.merge_new()
        lengths = self.known.lengths[places]
        sizes = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(sizes[np.cumsum([0, *map(len, pieces)])])
        return self.known.ids[ragged(self.known.starts[places], lengths)], counts


class _Pieces(dict):
    """Place of each piece met so far; new pieces wait until ``merge_new`` finds their ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.new: list[bytes] = []
        self.ids = np.zeros(0, dtype=np.int64)
        self.starts, self.lengths = self.ids, self.ids

    def __missing__(self, piece: str) -> int:
        self.new.append(piece.encode())
        self[piece] = place = len(self)
        return place

    def merge_new(self) -> None:
        """Add the ids of the waiting pieces."""
        short = np.fromiter((1 < len(p) <= SHORT for p in self.new), dtype=bool, count=len(self.new))
        whole = np.fromiter((p in self.vocabulary.ranks for p in self.new), dtype=bool, count=len(self.new))
        short &= ~whole
        lengths = np.zeros(len(self.new), dtype=np.int64)
        ids, lengths[short] = self.vocabulary.merge_short([self.new[i] for i in np.flatnonzero(short)])
        others = [self.vocabulary.merge(self.new[i]) for i in np.flatnonzero(~short)]
        lengths[~short] = [len(found) for found in others]
        order = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)])
        starts = np.zeros(len(self.new), dtype=np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        rest = np.fromiter((token for found in others for token in found), dtype=np.int64)
        self.ids = np.concatenate([self.ids, ids, rest])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.new = []


class _RankFile:
    """The content of a rank file, parsed where it is first used and dropped with the task."""

    def __init__(self, ranks: bytes, pattern: str):
        self.ranks, self.pattern = ranks, pattern

    @cached_property
    def vocabulary(self) -> Vocabulary:
        lines = (line.split() for line in self.ranks.splitlines() if line)
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines}, self.pattern)


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary per length, cut from the bytes of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    parts = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), parts).cast(pa.binary())


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    texts, done = pc.fill_null(texts, ""), []
    group = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    for first, last in pairwise(cuts):
        ids, counts = vocabulary.encode(texts.slice(first, last - first).to_pylist())
        done.append(_binary(ids.astype("<u4"), 4 * counts))
    return pa.chunked_array(done, pa.binary()).combine_chunks()


def _decode_ids(vocabulary: Vocabulary, packed: pa.Array) -> pa.Array:
    def texts():
        for value in packed:
            if not value.is_valid:
                yield None
                continue
            tokens = np.frombuffer(value.as_buffer(), dtype="<u4")
            yield vocabulary.bytes[ragged(vocabulary.starts[tokens], vocabulary.lengths[tokens])].tobytes()

    return pa.array(texts(), pa.binary())


def encode(text: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """Token ids of the whole text as packed little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file: base64 of a token and its rank per line.
    No special tokens are recognised; a null text is encoded like an empty one.
    """
    file = _RankFile(ranks, pattern)

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return _encode_texts(file.vocabulary, texts)

    return run.asNondeterministic()(text)


def decode(ids: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """The bytes that packed token ids stand for; null ids stay null."""
    file = _RankFile(ranks, pattern)

    @F.arrow_udf("binary")
    def run(packed: pa.Array) -> pa.Array:
        return _decode_ids(file.vocabulary, packed)

    return run.asNondeterministic()(ids)


def encode_and_decode(text: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """Struct of ``ids`` as by ``encode`` and ``decoded`` as by ``decode``, in one pass through Python."""
    file = _RankFile(ranks, pattern)

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def run(texts: pa.Array) -> pa.Array:
        ids = _encode_texts(file.vocabulary, texts)
        return pa.StructArray.from_arrays([ids, _decode_ids(file.vocabulary, ids)], ["ids", "decoded"])

    return run.asNondeterministic()(text)


def read_ranks(folder: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file ``name`` of a tokenizer folder."""
    return Path(folder, name).read_bytes()


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids (packed token ids), n_tokens, and lossless: decoding the ids gives the text back."""
    both = documents.select("doc_id", "text", encode_and_decode(F.col("text"), ranks).alias("both"))
    both = both.select("doc_id", "text", "both.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), same.alias("lossless"))


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode the texts; doc_id, n_tokens, and SHA-256 of the packed ids and of the decoded bytes."""
    both = documents.select("doc_id", encode_and_decode(F.col("text"), ranks).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, by the vocabulary in the folder TOKENIZER_DIR names."""
    ranks = read_ranks(os.environ["TOKENIZER_DIR"])
    return token_digests(read_table(spark, folder, "documents"), ranks)
