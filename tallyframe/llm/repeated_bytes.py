"""Removal of byte strings that an earlier document holds already, found by sorting suffixes.

Every ``LENGTH`` bytes of a text hold an anchor: a short string whose hash is the lowest
around. Equal strings have equal anchors, so only the surroundings of anchors that
several documents share can be repeated. Spark deals these surroundings over shards by
anchor and sorts them, spilling to disk. Each shard then orders the suffixes of its
different surroundings by induced sorting (see ``suffix_sort``), where equal strings of
``LENGTH`` bytes stand together, and marks those that a smaller document id holds too.

Exact copies of a text are one text until the end. Whole texts are shuffled once, by id;
every later step meets them there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.frames import col, stored
from tallyframe.llm.suffix_sort import suffix_order
from tallyframe.llm.wordhash import TextBytes, ragged, text_chunks
from tallyframe.sources.tables import read_table

#: Bytes that must be equal, and bytes of an anchor.
LENGTH, ANCHOR = 50, 20
#: A shard sorts about so many bytes at a time, always with all surroundings of an anchor.
BLOCK_BYTES = 8 << 20

SPAN = "first int, last int"


def _sliding(fold: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``fold`` (minimum or maximum) of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = fold(values[:-span], values[span:]), 2 * span
    rest = width - span
    return fold(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(chunk: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, last byte + 1, hash) of the surroundings of each anchor, as places in the chunk.

    The anchor of ``LENGTH`` bytes of a text is the string with the lowest hash in them. Neighbouring
    strings of ``LENGTH`` bytes with one anchor make up its surroundings.
    """
    size, grams = len(chunk.data), LENGTH - ANCHOR + 1
    if size < LENGTH:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    starts = np.arange(size - ANCHOR + 1)
    # The upper 40 bits tell anchors apart well enough, and the zeros below them shrink the shuffle.
    # Anchors that share a hash by chance only cost a comparison.
    hashes = chunk.range_hashes(chunk.prefix_hash(), starts, starts + ANCHOR) >> np.uint64(24) << np.uint64(24) | np.uint64(1 << 24)
    lowest = _sliding(np.minimum, hashes, grams)
    # Strings that reach into the next text count for nothing.
    lowest[np.arange(len(lowest)) + LENGTH > np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))[: len(lowest)]] = 0
    heads = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
    ends = np.append(heads[1:], len(lowest))
    heads, ends = heads[lowest[heads] > 0], ends[lowest[heads] > 0]
    # An anchor that comes again and again has long surroundings; they are cut.
    parts = -(-(ends - heads) // grams)
    at = np.repeat(heads, parts) + grams * ragged(np.zeros(len(parts), dtype=np.int64), parts)
    return at, np.minimum(at + grams, np.repeat(ends, parts)) + LENGTH - 1, lowest[at]


def _distinct_pairs(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _anchor_hashes(texts: pa.Array) -> pa.Array:
    """The distinct anchors of each text."""
    counts, found = np.zeros(len(texts), dtype=np.int64), [np.zeros(0, dtype=np.uint64)]
    for chunk in text_chunks(texts):
        at, _, hashes = _anchors(chunk)
        rows, hashes = _distinct_pairs(np.searchsorted(chunk.offsets, at, side="right") - 1, hashes)
        counts[chunk.first : chunk.first + chunk.rows] = np.bincount(rows, minlength=chunk.rows)
        found.append(hashes)
    ends = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))


PIECE = T.StructType().add("anchor", T.LongType()).add("first", T.IntegerType()).add("bytes", T.BinaryType())


@F.arrow_udf(T.ArrayType(PIECE))
def _surroundings(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """The surroundings of shared anchors, and where they start."""
    rows = []
    for chunk in text_chunks(texts):
        at, ends, hashes = _anchors(chunk)
        data, own = chunk.data.tobytes(), np.searchsorted(at, chunk.offsets).tolist()
        hashes = hashes.view(np.int64)
        for row in range(chunk.rows):
            begin, here = int(chunk.offsets[row]), slice(own[row], own[row + 1])
            wanted = np.sort(shared[chunk.first + row].values.to_numpy())
            keys = hashes[here]
            there = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
            rows.append([
                {"anchor": key, "first": first - begin, "bytes": data[first:end]}
                for key, first, end in zip(keys[there].tolist(), at[here][there].tolist(), ends[here][there].tolist(), strict=True)
            ])
    return pa.array(rows, pa.list_(pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("bytes", pa.binary())])))


def _repeats(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, first byte) of every ``LENGTH`` bytes of a piece that a piece with a smaller id holds too."""
    order = suffix_order(data, LENGTH)
    piece = np.searchsorted(bounds, order, side="right") - 1
    inside = order + LENGTH <= bounds[piece + 1]
    order, piece = order[inside], piece[inside]
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for at in range(LENGTH):
        left = np.flatnonzero(same)
        same[left] = data[order[left] + at] == data[order[left - 1] + at]
    group = np.cumsum(~same) - 1
    lowest = np.minimum.reduceat(ids[piece], np.flatnonzero(~same)) if len(order) else ids[:0]
    again = lowest[group] < ids[piece]
    return piece[again], (order - bounds[piece])[again]


def _mark_block(block: pa.Table) -> pa.RecordBatch:
    """(id, part, first, last) of the repeated bytes of surroundings that are sorted by anchor, bytes and id."""
    anchor, id, first = (block[name].to_numpy() for name in ("anchor", "id", "first"))
    pieces = block["bytes"].combine_chunks()
    sizes = np.diff(np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset : pieces.offset + len(pieces) + 1])
    new = np.ones(len(id), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | pc.not_equal(pieces[1:], pieces[:-1]).to_numpy(zero_copy_only=False)
    heads, own = np.flatnonzero(new), np.cumsum(new) - 1
    # The same surroundings in a smaller document: all of it is repeated.
    whole = id > id[heads][own]
    spans = [(np.flatnonzero(whole), first[whole], (first + sizes)[whole])]

    # Sort the suffixes of surroundings that differ but have an anchor in common.
    group = np.cumsum(np.diff(anchor[heads], prepend=anchor[0]) != 0)
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    different = pieces.take(pa.array(heads[several]))
    data = np.frombuffer(b"".join(different.to_pylist()), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum(sizes[heads[several]])])
    piece, start = _repeats(data, bounds, id[heads[several]])
    order = np.lexsort((start, piece))
    piece, start = piece[order], start[order]
    if len(piece):
        opens = np.ones(len(piece), dtype=bool)
        opens[1:] = (piece[1:] != piece[:-1]) | (start[1:] > start[:-1] + 1)
        at = np.flatnonzero(opens)
        span_piece, begin, end = several[piece[at]], start[at], start[np.append(at[1:], len(piece)) - 1] + LENGTH
        # They hold wherever the document with the smallest id has these surroundings.
        holders = np.flatnonzero(~whole)
        low, high = np.searchsorted(span_piece, own[holders], side="left"), np.searchsorted(span_piece, own[holders], side="right")
        place, holder = ragged(low, high - low), np.repeat(holders, high - low)
        spans.append((holder, first[holder] + begin[place], first[holder] + end[place]))
    rows, firsts, lasts = (np.concatenate(column) for column in zip(*spans, strict=True))
    owners = block.select(["id", "part"]).take(pa.array(rows)).combine_chunks()
    found = owners.append_column("first", pa.array(firsts, pa.int32())).append_column("last", pa.array(lasts, pa.int32()))
    return found.to_batches()[0] if len(rows) else pa.RecordBatch.from_pylist([], found.schema)


def _mark_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(part.nbytes for part in waiting) < BLOCK_BYTES:
            continue
        block = pa.Table.from_batches(waiting).combine_chunks()
        cut = int(np.searchsorted(block["anchor"].to_numpy(), block["anchor"][-1].as_py()))
        if cut:
            yield _mark_block(block[:cut].combine_chunks())
            waiting = block[cut:].to_batches()
    if sum(part.num_rows for part in waiting):
        yield _mark_block(pa.Table.from_batches(waiting).combine_chunks())


REMAINS = T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType())


@F.arrow_udf(REMAINS)
def _without(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """What is left of each text without the given spans, which may overlap."""
    rows = []
    for text, first, last in zip(texts, firsts, lasts, strict=True):
        data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
        change = np.zeros(len(data) + 1, dtype=np.int64)
        if first.is_valid:
            np.add.at(change, first.values.to_numpy(), 1)
            np.add.at(change, last.values.to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(gone[:1].any())
        rows.append({"n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text and its exact copies."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, text).alias("b"))


def repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, id, remains) for every different text of ``LENGTH`` bytes or more.

    ``key`` is its ``text_key``, ``id`` the smallest id that has it, and ``remains`` tells what is left there:
    n_removed, n_spans and the kept bytes. All bytes go that lie in ``LENGTH`` equal bytes of a
    document with a smaller id; whether those bytes go there as well makes no difference. Under larger
    ids than ``id`` the text goes altogether. Rows without id are left out.
    """
    plain = docs.select(col(id).alias("id"), F.coalesce(col(text), F.lit("")).alias("text"))
    plain = plain.where((F.octet_length("text") >= LENGTH) & F.col("id").isNotNull()).withColumn("key", text_key(F.col("text")))
    # The texts that an id is the first to have, numbered by part. All joins are by id alone, so Spark reuses one shuffle of the texts.
    own = plain.groupBy("key").agg(F.min("id").alias("id")).groupBy("id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    texts = plain.repartition("id").dropDuplicates(["id", "key"]).join(own.hint("merge"), "id")
    texts = texts.select("id", F.array_position("keys", F.col("key")).alias("part"), "key", "text").where("part > 0")

    anchors = texts.select("id", F.explode(_anchor_hashes("text")).alias("anchor"))
    holders = Window.partitionBy("anchor")
    shared = anchors.select("id", "anchor", F.min("id").over(holders).alias("low"), F.max("id").over(holders).alias("high"))
    shared = shared.where("low < high").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    pieces = texts.join(shared.hint("merge"), "id").select("id", "part", F.explode(_surroundings("text", "anchors")).alias("piece"))
    sharded = pieces.select("part", "piece.anchor", "id", "piece.first", "piece.bytes").repartition("anchor").sortWithinPartitions("anchor", "bytes", "id")
    span = T.StructType([*sharded.select("id", "part").schema, T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])
    spans = sharded.mapInArrow(_mark_shard, span).groupBy("id").agg(F.collect_list(F.struct("part", "first", "last")).alias("spans"))
    joined = texts.join(spans.hint("merge"), "id", "left").withColumn("spans", F.filter("spans", lambda s: s["part"] == F.col("part")))
    return joined.select("key", "id", _without("text", F.col("spans.first"), F.col("spans.last")).alias("remains"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes that a document with a smaller id holds.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256 of the bytes that are left.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_bytes(documents).select(
        "key", F.col("id").alias("first_id"), "remains.n_removed", "remains.n_spans", F.sha2("remains.kept", 256).alias("kept_sha256")
    )
    found = stored(found, "remains")
    bytes_of = documents.select(
        "doc_id", text_key(F.col("text")).alias("key"), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("own")
    )
    copy, none = F.col("doc_id") > F.col("first_id"), F.lit(0).cast("long")
    return bytes_of.join(found, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", none)).alias("n_removed"),
        F.when(copy, F.lit(1).cast("long")).otherwise(F.coalesce("n_spans", none)).alias("n_spans"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "own")).alias("kept_sha256"),
    )
