"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where cuts coincide, the tokens fall into groups;
tokens whose bytes overlap are linked. How many documents of the corpus link a pair
of ids tells usual counterparts from chance ones.

The first pass aligns every text and counts documents by pair. The distinct pairs get a
minimal perfect hash, so that counts are plain vectors indexed by it; the vectors of
all tasks are summed in a tree. The second pass aligns the texts again and looks the
counts up, each checked against the stored pair. All tables are bounded by
the two vocabularies, not by the corpus, and go out in parts of ``TABLE_PAIRS`` pairs.

No token of either vocabulary reaches from a word over the space behind it. So texts are
cut there, and a task aligns every distinct word only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.byte_bpe import PATTERN, Vocabulary
from tallyframe.llm.frames import col, fresh_name, stored
from tallyframe.llm.perfect_hash import PerfectHash, hash_slice, slice_of
from tallyframe.llm.wordhash import ragged
from tallyframe.sources.tables import read_table

#: Characters aligned at a time; a longer text is taken whole.
CHUNK_CHARS = 300_000
#: Words whose alignment a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Pairs are hashed, counted and summed in this many slices.
SLICES = 64
#: Pairs that a task gathers before it hands them on, pairs sent to the executors at once, and vectors summed at once.
TASK_PAIRS, TABLE_PAIRS, FAN = 2_000_000, 30_000_000, 32

#: Where a text can be cut: at a space after a word, unless nothing follows; and texts where other spaces stand.
WORD_END, OTHER_SPACE = re.compile(r"(?<=\S) (?=.)", re.DOTALL), re.compile(r"(?:\A|\s) | \Z")
#: The pattern of the encoder fails on longer runs of white space.
LONG_SPACE = re.compile(r"\s{10000}")

FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
ALIGNED = "struct<" + ", ".join(f"{name}: long" for name in FIGURES) + ", groups: string>"


@dataclass
class TokenTable:
    """Byte strings by token id."""

    lengths: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> TokenTable:
        return cls(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)), np.frombuffer(b"".join(tokens), dtype=np.uint8))

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens one after the other."""
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


def _byte_level(vocabulary: bytes) -> tuple[Callable[[str], list[int]], TokenTable]:
    """Encoder and token bytes of a byte-level BPE vocabulary file whose ids follow the order of its merges."""
    content = json.loads(vocabulary)
    # Printable bytes stand for themselves, all others for the code points from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    quick = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        return Vocabulary(ranks, PATTERN).encode([text])[0].tolist() if len(text) > 10_000 and LONG_SPACE.search(text) else quick(text)

    return encode, TokenTable.of(tokens)


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> TokenTable:
    def one(number: int) -> bytes:
        piece = model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()

    return TokenTable.of([one(number) for number in range(model.get_piece_size())])


@dataclass
class Alignment:
    """Tokens and links of several texts, with the text and the group that each belongs to."""

    a: np.ndarray
    b: np.ndarray
    a_row: np.ndarray
    b_row: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_row: np.ndarray
    #: True for the last link of each group.
    closes: np.ndarray


class Tokenizers:
    """Two vocabulary files, parsed where they are first used: ``a`` byte-level BPE, ``b`` a sentencepiece model."""

    def __init__(self, a: bytes, b: bytes):
        self.a_file, self.b_file = a, b

    @classmethod
    def read(cls, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Tokenizers:
        return cls(Path(folder, a).read_bytes(), Path(folder, b).read_bytes())

    @cached_property
    def a(self) -> tuple[Callable[[str], list[int]], TokenTable]:
        return _byte_level(self.a_file)

    @cached_property
    def b(self) -> tuple[sentencepiece.SentencePieceProcessor, TokenTable]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.b_file)
        return model, _piece_bytes(model)

    @cached_property
    def by_word(self) -> bool:
        """Whether no piece of ``b`` reaches from a word over the space behind it; a byte-level token never does."""
        model = self.b[0]
        return not any(re.search("[^▁]▁", model.id_to_piece(number)) for number in range(model.get_piece_size()))

    def words(self, text: str) -> list[str]:
        """The text in parts that can be aligned by themselves; the space before each part but the first is left out."""
        if not self.by_word:
            return [text]
        return WORD_END.split(text) if OTHER_SPACE.search(text) else text.split(" ")

    def __getstate__(self):
        return {"a_file": self.a_file, "b_file": self.b_file}

    def align(self, texts: list[str]) -> Alignment:
        """Align texts that are not empty; one whose bytes a tokenizer does not give back has no tokens."""
        (encode_a, a_bytes), (b_model, b_bytes) = self.a, self.b
        wanted = [b" " + t.encode() for t in texts]
        sizes = np.fromiter(map(len, wanted), dtype=np.int64, count=len(texts))
        # Texts that end with a word are encoded together: no byte-level token reaches over the space behind it.
        stops = [0, *(at + 1 for at, text in enumerate(texts[:-1]) if text[-1].isspace()), len(texts)]
        a = np.concatenate([np.array(encode_a(" " + " ".join(texts[i:j])), dtype=np.int64) for i, j in pairwise(stops) if i < j])
        a_row = np.searchsorted(np.cumsum(sizes), np.cumsum(a_bytes.lengths[a]))
        lists = b_model.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(texts))
        b = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(counts.sum()))
        sides = [[a, a_row, a_bytes], [b, np.repeat(np.arange(len(texts)), counts), b_bytes]]
        good = np.ones(len(texts), dtype=bool)
        for flat, row, table in sides:
            good &= np.bincount(row, table.lengths[flat], minlength=len(texts)) == sizes
        self._keep(sides, good)
        source = np.frombuffer(b"".join(w for w, ok in zip(wanted, good, strict=True) if ok), dtype=np.uint8)
        ends, rows = np.cumsum(sizes[good]), np.flatnonzero(good)
        for flat, _, table in sides:
            good[rows[np.searchsorted(ends, np.flatnonzero(table.joined(flat) != source), side="right")]] = False
        self._keep(sides, good)

        (a, a_row, _), (b, b_row, _) = sides
        total = int(sizes[good].sum())
        cuts = np.zeros((2, total + 1), dtype=bool)
        for side, (flat, _, table) in zip(cuts, sides, strict=True):
            side[np.cumsum(table.lengths[flat])] = True
        # Between two neighbouring cuts lies one token of each side, and every overlap is one such stretch.
        at = np.flatnonzero(cuts[0] | cuts[1])
        a_ends, b_ends = cuts[0][at], cuts[1][at]
        a_at, b_at = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        closes = a_ends & b_ends
        group = np.cumsum(closes) - closes
        return Alignment(a, b, a_row, b_row, group[a_ends], group[b_ends], a[a_at], b[b_at], a_row[a_at], closes)

    @staticmethod
    def _keep(sides: list, good: np.ndarray) -> None:
        if not good.all():
            for side in sides:
                own = good[side[1]]
                side[0], side[1] = side[0][own], side[1][own]

    def pairs(self, found: Alignment) -> np.ndarray:
        """One number for each link's pair of ids."""
        return found.link_a * len(self.b[1].lengths) + found.link_b

    def n_pairs(self) -> int:
        return len(self.a[1].lengths) * len(self.b[1].lengths)


class _Words(dict):
    """Place of each word met so far, with what ``describe`` finds for the words that are new."""

    def __init__(self, tokenizers: Tokenizers, describe: Callable[[list[str]], None]):
        self.tokenizers, self.describe, self.new = tokenizers, describe, []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(text, place) of every word of the texts."""
        parts = [self.tokenizers.words(text) for text in texts]
        places = np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), dtype=np.int64)
        if self.new:
            self.describe(self.new)
            self.new = []
        return np.repeat(np.arange(len(texts)), list(map(len, parts))), places


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(rows, texts) of the texts that are neither null nor empty, some ``CHUNK_CHARS`` at a time."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[rows]) // CHUNK_CHARS)) + 1
    for own in np.split(rows, cuts):
        if len(own):
            yield own, texts.take(pa.array(own)).to_pylist()


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is many times faster here than numpy's own hashing."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


class _LinkedPairs:
    """The distinct pairs linked in each word; a word that cannot be aligned has none."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers, self.words = tokenizers, _Words(tokenizers, self._add)
        self.pairs, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _add(self, words: list[str]) -> None:
        found, size = self.tokenizers.align(words), self.tokenizers.n_pairs()
        once = _distinct(found.link_row * size + self.tokenizers.pairs(found))
        self.pairs = np.concatenate([self.pairs, once % size])
        self.lengths = np.concatenate([self.lengths, np.bincount(once // size, minlength=len(words))])

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(pair, number of the texts that link it)."""
        row, place = self.words.places(texts)
        failed = np.zeros(len(texts), dtype=bool)
        failed[row[self.lengths[place] == 0]] = True
        once = _distinct((row * len(self.words) + place)[~failed[row]])
        row, place = once // len(self.words), once % len(self.words)
        lengths = self.lengths[place]
        pairs = self.pairs[ragged((np.cumsum(self.lengths) - self.lengths)[place], lengths)]
        size = self.tokenizers.n_pairs()
        return np.unique(_distinct(np.repeat(row, lengths) * size + pairs) % size, return_counts=True)


def count_pairs(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(slice, keys, counts): in how many of a task's texts each pair of ids is linked; ``texts`` has one column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linked = _LinkedPairs(tokenizers)
        keys, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]

        def split() -> pa.RecordBatch:
            own = slice_of(keys[0], SLICES)
            order = np.argsort(own, kind="stable")
            bounds = np.searchsorted(own[order], np.arange(SLICES + 1))
            parts = [pa.array(np.arange(SLICES), pa.int32()), _lists(keys[0][order], bounds), _lists(counts[0][order], bounds)]
            return pa.RecordBatch.from_arrays(parts, ["slice", "keys", "counts"])

        for batch in batches:
            for _, some in _chunks(batch.column(0)):
                if len(linked.words) > REMEMBERED_WORDS:
                    linked = _LinkedPairs(tokenizers)
                for values, new in zip((keys, counts), linked.count(some), strict=True):
                    values.append(new)
                if sum(map(len, keys[1:])) > max(TASK_PAIRS, len(keys[0])) / 2:
                    keys, counts = ([part] for part in _merged(keys, counts))
                    if len(keys[0]) > TASK_PAIRS:
                        yield split()
                        keys, counts = [keys[0][:0]], [counts[0][:0]]
        keys, counts = ([part] for part in _merged(keys, counts))
        if len(keys[0]):
            yield split()

    return texts.mapInArrow(run, "slice int, keys array<long>, counts array<long>")


@F.arrow_udf(T.StructType().add("sizes", T.ArrayType(T.LongType())).add("bits", T.BinaryType()))
def _hashed(keys: pa.Array) -> pa.Array:
    found = [hash_slice(own.values.to_numpy()) for own in keys]
    return pa.array([{"sizes": sizes, "bits": bits.tobytes()} for sizes, bits in found], pa.struct([("sizes", pa.list_(pa.int64())), ("bits", pa.binary())]))


def _sum_vectors(counted: DataFrame, known: PerfectHash) -> DataFrame:
    """(slice, counts) with the counts of each slice's pairs in the order of the hash, summed in a tree of tasks."""
    bounds = known.slice_bounds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vector = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([own[0]], pa.int32()), pa.array([own[1]], pa.int64()), _lists(vector[:0], [0, 0]), _lists(vector, [0, len(vector)])],
                ["slice", "branch", "keys", "counts"],
            )

        for batch in batches:
            for row in range(batch.num_rows):
                place = batch["slice"][row].as_py(), batch["branch"][row].as_py()
                if place != own:
                    if own is not None:
                        yield done()
                    own, vector = place, np.zeros(bounds[place[0] + 1] - bounds[place[0]], dtype=np.int64)
                keys, counts = (batch[name][row].values.to_numpy() for name in ("keys", "counts"))
                # The first round brings pairs, later ones whole vectors.
                vector[known.places(keys) - bounds[own[0]] if len(keys) else slice(None)] += counts
        if own is not None:
            yield done()

    rows = counted.where(F.size("keys") > 0)
    width = rows.agg(F.max("branch")).first()[0] or 0
    while True:
        width //= FAN
        dealt = rows.withColumn("branch", F.floor(F.col("branch") / FAN)).repartition("slice", "branch").sortWithinPartitions("slice", "branch")
        rows = stored(dealt.mapInArrow(run, "slice int, branch long, keys array<long>, counts array<long>"), "count-vectors")
        if not width:
            return rows.select("slice", "counts")


@dataclass
class PairCounts:
    """How many texts link each pair of some slices, and whether no other pair of its first id has more."""

    known: PerfectHash
    first: int
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, best) of each pair; 0 and False for pairs of other slices."""
        at = self.known.places(keys) - self.first
        inside = (at >= 0) & (at < len(self.keys))
        at = np.where(inside, at, 0)
        inside &= self.keys[at] == keys
        return np.where(inside, self.counts[at], 0), self.best[at] & inside


def corpus_counts(texts: DataFrame, tokenizers: Tokenizers) -> Iterator[PairCounts]:
    """Counts of all pairs linked in ``texts`` (one column), in parts of about ``TABLE_PAIRS`` pairs; one empty part at least."""
    counted = count_pairs(texts, tokenizers).withColumn("branch", F.spark_partition_id().cast("long"))
    counted = stored(counted, "pairs").select("slice", "branch", "keys", "counts")
    distinct = counted.select("slice", F.explode("keys").alias("key")).distinct()
    # Bounded by the vocabularies: a slice never holds more than a 64th of all pairs of ids.
    keys = stored(distinct.groupBy("slice").agg(F.collect_list("key").alias("keys")), "distinct-pairs")
    sizes, bits = np.zeros((SLICES, len(hash_slice(np.zeros(0))[0])), dtype=np.int64), [b""] * SLICES
    for row in keys.select("slice", _hashed("keys").alias("hash")).toLocalIterator():
        sizes[row["slice"]], bits[row["slice"]] = row["hash"]["sizes"], bytes(row["hash"]["bits"])
    known = PerfectHash(sizes, np.frombuffer(b"".join(bits), dtype=np.uint64))
    vectors = stored(_sum_vectors(counted, known).join(keys, "slice"), "pair-table")

    bounds, small = known.slice_bounds(), np.min_scalar_type(tokenizers.n_pairs())
    per_a = len(tokenizers.b[1].lengths)

    def table(slices: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs and counts of neighbouring slices, by place."""
        first, size = bounds[slices[0]], bounds[slices[-1] + 1] - bounds[slices[0]]
        pairs, counts = np.zeros(size, dtype=small), np.zeros(size, dtype=np.int64)
        for batch in vectors.where(F.col("slice").isin(slices)).toArrow().to_batches():
            for number, own, sums in zip(batch["slice"].to_pylist(), batch["keys"], batch["counts"], strict=True):
                own = own.values.to_numpy()
                pairs[known.places(own) - first] = own
                counts[bounds[number] - first : bounds[number + 1] - first] = sums.values.to_numpy()
        return pairs, counts

    parts, group = [], (bounds[:-1] // TABLE_PAIRS).tolist()
    for number in range(SLICES):
        if number and group[number] == group[number - 1]:
            parts[-1].append(number)
        else:
            parts.append([number])
    highest = np.zeros(len(tokenizers.a[1].lengths), dtype=np.int64)
    for slices in parts:
        pairs, counts = table(slices)
        np.maximum.at(highest, pairs // per_a, counts)
    for slices in parts:
        if len(parts) > 1:
            pairs, counts = table(slices)
        yield PairCounts(known, int(bounds[slices[0]]), pairs, counts, counts == highest[pairs // per_a])


def _written(found: Alignment, numbers: TokenTable, rows: int) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``numbers`` holds every id in decimal and a comma."""
    a_at = np.arange(len(found.a)) + np.searchsorted(found.b_group, found.a_group, side="left")
    b_at = np.arange(len(found.b)) + np.searchsorted(found.a_group, found.b_group, side="right")
    ids, row = np.zeros((2, len(a_at) + len(b_at)), dtype=np.int64)
    ids[a_at], ids[b_at], row[a_at], row[b_at] = found.a, found.b, found.a_row, found.b_row
    text, ends = numbers.joined(ids), np.cumsum(numbers.lengths[ids])
    for at, group, mark in ((a_at, found.a_group, b"|"), (b_at, found.b_group, b";")):
        last = np.diff(group, append=-1) != 0
        text[ends[at[last]] - 1] = mark[0]
    written = text.tobytes()
    bounds = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(rows + 1))].tolist()
    return [written[first : max(first, last - 1)].decode() for first, last in pairwise(bounds)]


class _WordFigures:
    """``FIGURES`` and written groups of each word, with counts of the given pairs only."""

    def __init__(self, tokenizers: Tokenizers, counts: PairCounts):
        self.tokenizers, self.counts, self.words = tokenizers, counts, _Words(tokenizers, self._add)
        size = max(len(side[1].lengths) for side in (tokenizers.a, tokenizers.b))
        self.numbers = TokenTable.of([b"%d," % number for number in range(size)])
        self.figures, self.written = np.zeros((len(FIGURES), 0), dtype=np.int64), []

    def _add(self, words: list[str]) -> None:
        found, n = self.tokenizers.align(words), len(words)
        count, best = self.counts.look_up(self.tokenizers.pairs(found))
        rows = (found.a_row, found.b_row, found.link_row[found.closes], found.link_row, found.link_row[best])
        sums = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(found.link_row, np.arange(n + 1))]
        new = np.array([*(np.bincount(row, minlength=n) for row in rows), np.diff(sums)])
        self.figures = np.concatenate([self.figures, new], axis=1)
        self.written += _written(found, self.numbers, n)

    def describe(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """(figures, groups) of each text: all zeros and empty if one of its words cannot be aligned."""
        row, place = self.words.places(texts)
        bounds = np.searchsorted(row, np.arange(len(texts) + 1))
        own = self.figures[:, place]
        sums = np.concatenate([np.zeros((len(FIGURES), 1), dtype=np.int64), np.cumsum(own, axis=1)], axis=1)[:, bounds]
        failed = np.zeros(len(texts), dtype=bool)
        failed[row[own[0] == 0]] = True
        written = [self.written[at] for at in place.tolist()]
        groups = ["" if bad else ";".join(written[a:b]) for bad, (a, b) in zip(failed.tolist(), pairwise(bounds.tolist()), strict=True)]
        return np.where(failed, 0, np.diff(sums, axis=1)), groups


class _Describer:
    """What a task knows of the words it has met; every task starts with nothing."""

    def __init__(self, tokenizers: Tokenizers, counts: PairCounts):
        self.tokenizers, self.counts, self.known = tokenizers, counts, None

    def describe(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        if self.known is None or len(self.known.words) > REMEMBERED_WORDS:
            self.known = _WordFigures(self.tokenizers, self.counts)
        return self.known.describe(texts)


def _describe(text: Column, tokenizers: Tokenizers, counts: PairCounts) -> Column:
    """Alignment of the whole text, with counts of the given pairs only."""
    task = _Describer(tokenizers, counts)

    @F.arrow_udf(ALIGNED)
    def run(texts: pa.Array) -> pa.Array:
        figures, groups = np.zeros((len(FIGURES), len(texts)), dtype=np.int64), [""] * len(texts)
        for rows, some in _chunks(texts):
            figures[:, rows], written = task.describe(some)
            for row, own in zip(rows.tolist(), written, strict=True):
                groups[row] = own
        return pa.StructArray.from_arrays([*map(pa.array, figures), pa.array(groups, pa.string())], [*FIGURES, "groups"])

    return run.asNondeterministic()(text)


def align_texts(docs: DataFrame, tokenizers: Tokenizers, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``name``: how the two tokenizers' tokens of the whole text go together.

    Its fields are n_a and n_b (tokens), n_groups, n_links, n_best (links that no other link of their
    first id beats in the corpus), count_sum (documents with the same pair, summed over the links) and
    groups, the ids written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or whose bytes one of
    the tokenizers does not give back, has zeros and no groups. Rows repeated whole count each.
    """
    found, before = fresh_name(docs, "found"), fresh_name(docs, "before")
    own = [col(c) for c in docs.columns]
    for number, counts in enumerate(corpus_counts(docs.select(col(text)), tokenizers)):
        if not number:
            docs = docs.select(*own, _describe(col(text), tokenizers, counts).alias(name))
            continue
        both = stored(docs, "aligned").withColumnRenamed(name, before).withColumn(found, _describe(col(text), tokenizers, counts))
        joined = col(before)
        for part in ("n_best", "count_sum"):
            joined = joined.withField(part, col(before)[part] + col(found)[part])
        docs = both.select(*own, joined.alias(name))
    return docs


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of every document by the vocabularies in the folder TOKENIZER_DIR names.

    Columns: doc_id, the figures of ``align_texts``, and groups_sha256, the digest of the written groups
    (empty for a document without tokens).
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_texts(documents, Tokenizers.read(os.environ["TOKENIZER_DIR"]), "found")
    digest = F.when(F.col("found.n_a") > 0, F.sha2(F.col("found.groups").cast("binary"), 256)).otherwise("")
    return stored(aligned.select("doc_id", *(f"found.{name}" for name in FIGURES), digest.alias("groups_sha256")), "alignments")
