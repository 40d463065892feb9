"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations that start with the same turns share a node for each of these turns. A
node is named by the combined hashes of its turns and their places, so names are running
totals: the turns of one conversation may be spread over many tasks.

Sums over subtrees are built in bands of ``BAND`` levels. A node hands its values only
to its ancestors within its band. The tops of the bands form a trie of their own with a
``BAND``-th of the levels, which is summed in the same way; then the finished sum of
each top goes to its ancestors in the band above. So a node is copied at most ``BAND``
times, and the rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.frames import stored

BAND = 8

#: A node with more than this share of all nodes as children is hot; there are never more than ``HOT_SHARE`` of them.
HOT_SHARE = 1000

SUMS = ("n_leaves", "saved_chars")


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _running(turns: DataFrame, fold: Callable, join: Callable, values: dict[str, Column]) -> DataFrame:
    """``turns`` with the running ``fold`` of each value over its conversation.

    Each part of a conversation is folded by itself and then joined with the fold of the parts before it.
    """
    own = turns.select("*", *(value.alias(f"own_{name}") for name, value in values.items()))
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "said").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = own.groupBy("conv_id", "part").agg(*(fold(f"own_{name}").alias(name) for name in values))
    earlier = parts.select("conv_id", "part", *(F.coalesce(fold(name).over(before), F.lit(0)).alias(f"before_{name}") for name in values))
    both = own.select("*", *(fold(f"own_{name}").over(within).alias(f"within_{name}") for name in values)).join(earlier, ["conv_id", "part"])
    return both.select(*turns.columns, *(join(F.col(f"before_{n}"), F.col(f"within_{n}")).alias(n) for n in values))


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, level, node, parent, chars) for every turn; ``node`` names the conversation up to and including it.

    Turns are taken by ``turn``, null first, and those with equal numbers in the order of a
    hash. A null role or text counts as empty; turns without conv_id are left out. ``chars``
    is the length of the turn's text in code points.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"))
    short = turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said"), F.length(text).cast("long").alias("chars"))
    dealt = short.repartitionByRange("conv_id", "turn", "said").withColumn("part", F.spark_partition_id())
    numbered = _running(stored(dealt, "turns"), F.sum, lambda x, y: x + y, {"level": F.lit(1).cast("long")})
    numbered = stored(numbered, "numbered-turns")
    step = {"a": F.xxhash64("level", "said.a", "said.b"), "b": F.xxhash64("said.b", "said.a", "level")}
    named = _running(numbered, F.bit_xor, lambda x, y: x.bitwiseXOR(y), step)
    before = F.struct(*(F.col(n).bitwiseXOR(value).alias(n) for n, value in step.items()))
    return stored(named.select("conv_id", "level", F.struct("a", "b").alias("node"), before.alias("parent"), "chars"), "prefixes")


def _subtree_sums(steps: DataFrame, values: DataFrame) -> DataFrame:
    """(node, *SUMS): the ``values`` of every node summed over its subtree.

    ``steps`` has the columns conv_id, level, node and parent; the root has no step.
    """
    band = F.floor((F.col("level") - 1) / BAND)
    way = Window.partitionBy("conv_id", band).orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    # The ancestors of a node down from the top of its parent's band.
    traced = stored(steps.withColumn("above", F.collect_list("parent").over(way)), "traced")
    above = traced.groupBy("node").agg(F.any_value("level").alias("level"), F.any_value("above").alias("above"))
    above = stored(above, "above")
    is_top = F.coalesce(F.col("level") % BAND == 0, F.lit(True))
    reach = F.when(is_top, F.array("node")).otherwise(F.concat("above", F.array("node")))

    def summed(rows: DataFrame, reached: Column) -> DataFrame:
        return rows.select(F.explode(reached).alias("node"), *SUMS).groupBy("node").agg(*(F.sum(n).alias(n) for n in SUMS))

    within = stored(summed(values.join(above, "node", "left"), reach), "band-sums")
    tops = above.where(F.col("level") % BAND == 0)
    if tops.isEmpty():
        return within
    higher = traced.where(F.col("level") % BAND == 0).select(
        "conv_id", (F.col("level") / BAND).cast("long").alias("level"), "node", F.col("above")[0].alias("parent")
    )
    roots = tops.select("node").unionByName(values.sparkSession.range(1).select(_root().alias("node")))
    finished = _subtree_sums(higher, within.join(roots, "node", "left_semi"))
    from_below = summed(tops.join(finished, "node"), F.col("above"))
    return within.unionByName(from_below).groupBy("node").agg(*(F.sum(n).alias(n) for n in SUMS))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; the few parents of very many nodes are broadcast."""
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * HOT_SHARE > total).alias("hot")
    )
    hot, others = F.broadcast(parents.where("hot")).drop("hot"), parents.where("not hot").drop("hot")
    marked = nodes.join(hot, "parent", "left")
    rest = marked.where("parent_conv_id is null").drop("parent_conv_id").join(others, "parent", "left")
    return marked.where("parent_conv_id is not null").unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has the columns conv_id, turn, role and text; ``conversations`` lists every
    conv_id, also those without turns, which end at the root. Without conversations there
    is no node. Rows that repeat an id there count once.

    Nodes: node, level (0 for the root), conv_id (the smallest one that starts like this),
    parent, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the subtree,
    itself included) and saved_chars (code points that need not be stored again, because all
    conversations of a node share its last text, summed over the subtree). Ends: conv_id, node.
    """
    steps = prefixes(turns)
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    last = steps.groupBy("conv_id").agg(F.max_by("node", "level").alias("node"))
    ends = stored(ids.join(last, "conv_id", "left").withColumn("node", F.coalesce("node", _root())), "ends")
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    shared = steps.groupBy("node").agg(*members, *(F.any_value(n).alias(n) for n in ("level", "parent", "chars")))
    root = ends.agg(*members).where("n_convs > 0").select(
        _root().alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("level"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("chars")
    )
    nodes = stored(shared.unionByName(root), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = stored(_with_parents(stored(nodes, "nodes")), "nodes")
    values = nodes.select(
        "node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars")
    )
    return nodes.drop("chars").join(_subtree_sums(steps, values), "node"), ends


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas; rows arrive sorted, and only a running digest is held."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    schema = pa.schema([("node", pair), ("ends_sha256", pa.string())])
    for batch in batches:
        for own, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if own != node:
                if node is not None:
                    yield done()
                node, digest = own, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if node is not None:
        yield done()


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ascending ids of the conversations that end at each node.

    A digest reads its list from first to last, so the ids of one node pass through one task, one batch at a time.
    """
    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.select("node", "conv_id").mapInArrow(_digest_lists, "node struct<a: long, b: long>, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie, with the digest of the conversations that end there.

    Columns: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (counted in
    code points) and ends_sha256 (that of an empty list where no conversation ends).
    """
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", F.col("level").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
