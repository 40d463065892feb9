"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Texts get BagMinHash signatures, cut into bands. Texts that share a band form a
bucket, and every member of a bucket is compared exactly with the bucket's smallest
member first, so that most work grows with the members, not with their pairs. Members
of a bucket that do not end up in one group are compared with its best connected
members, and then with each other. Groups are the connected components of the
verified links.

Exact copies (ignoring case) are one node, named by a 64-bit hash of the text, so
copies cost nothing after the first step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.bag_minhash import BANDS, band_hashes, cross_similarities, shingle_counts, signatures, similarities
from tallyframe.llm.components import components
from tallyframe.llm.frames import col, fresh_name, stored
from tallyframe.llm.wordhash import text_chunks
from tallyframe.sources.tables import read_table

SIMILARITY = 0.8

#: In an unresolved bucket of up to this many texts, members are compared pair by pair;
#: larger ones in blocks of about so many texts.
SMALL_BUCKET, BLOCK_TEXTS = 32, 64


def text_node(text: Column) -> Column:
    """Hash that stands for a text and its exact copies; null for a text without words."""
    return F.when(text.rlike(r"[A-Za-z0-9_]|[^\x00-\x7F]"), F.xxhash64(F.lower(text)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    found = np.zeros((len(texts), BANDS), dtype=np.uint64)
    for chunk in text_chunks(texts):
        found[chunk.first : chunk.first + chunk.rows] = band_hashes(signatures(*shingle_counts(chunk), chunk.rows))
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(found.view(np.int64).ravel())
    )


@F.arrow_udf(T.DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(similarities(left, right))


@F.arrow_udf(T.ArrayType(T.StructType().add("high", T.LongType()).add("low", T.LongType())))
def _links_across(left: pa.Array, right: pa.Array) -> pa.Array:
    """For each row, the similar pairs of a text of one block and a text of the other that are in different groups."""
    high, low, ends = [], [], [0]
    for at in range(len(left)):
        (a, a_root, a_text), (b, b_root, b_text) = (side.slice(at, 1).flatten().flatten() for side in (left, right))
        close = cross_similarities(a_text, b_text) >= SIMILARITY
        one, two = np.nonzero(close & (a_root.to_numpy()[:, None] != b_root.to_numpy()[None, :]))
        high.append(np.maximum(a.to_numpy()[one], b.to_numpy()[two]))
        low.append(np.minimum(a.to_numpy()[one], b.to_numpy()[two]))
        ends.append(ends[-1] + len(one))
    pairs = [np.concatenate([np.zeros(0, dtype=np.int64), *side]) for side in (high, low)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(map(pa.array, pairs)), ["high", "low"]))


def _bucket_leaders(keys: DataFrame) -> DataFrame:
    """(node, key, leader, size) for keys that more than one node has; the leader is the smallest node."""
    buckets = keys.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("size"))
    return keys.join(buckets.where("size > 1"), "key")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct pairs (high, low) whose texts are similar enough."""
    left = texts.select(F.col("node").alias("high"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("low"), F.col("text").alias("right"))
    both = pairs.distinct().join(left, "high").join(right, "low")
    compared = both.select("high", "low", _similarity("left", "right").alias("similarity"))
    return compared.where(F.col("similarity") >= SIMILARITY).select("high", "low")


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, node, root, n) of the buckets whose n ``members`` are not all in one group yet."""
    grouped = members.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("n"))
    return stored(grouped.join(mixed.where("a != b").select("key", "n"), "key"), "apart")


def _join_groups(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The components after further links between them."""
    if links.isEmpty():
        return roots
    return components(links.unionByName(roots.select(F.col("node").alias("high"), F.col("root").alias("low"))))


def _with_hubs(apart: DataFrame) -> DataFrame:
    """``apart`` with the hub of each bucket: the member whose buckets are the largest in sum.

    A text that many others were copied from shares more buckets than any of its copies.
    """
    weights = apart.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = apart.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node", "root")).alias("hub"))
    return apart.join(hubs, "key")


def _groups_apart(apart: DataFrame) -> int:
    return apart.select("key", "root").distinct().count()


def _close_in_blocks(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between all members of a bucket that are in different groups.

    Members outside the bucket's largest group are compared with every member. Both
    sides are dealt into blocks, and each pair of blocks is one row, so a large bucket
    spreads over the tasks.
    """
    sizes = apart.groupBy("key", "root", "n").agg(F.count("*").alias("size"))
    main = sizes.groupBy("key", "n").agg(F.max(F.struct("size", "root")).alias("main"))
    main = main.select(
        "key",
        F.col("main.root").alias("main"),
        F.ceil((F.col("n") - F.col("main.size")) / BLOCK_TEXTS).cast("int").alias("left_blocks"),
        F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("right_blocks"),
    )
    dealt = apart.drop("n").join(main, "key").join(texts, "node")

    def blocks(some: DataFrame, own: str, other: str) -> DataFrame:
        some = some.withColumn(own, F.pmod(F.xxhash64("node", "key"), F.col(f"{own}_blocks")).cast("int"))
        some = some.groupBy("key", own, f"{other}_blocks").agg(F.collect_list(F.struct("node", "root", "text")).alias(f"{own}_texts"))
        return some.select("key", own, f"{own}_texts", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    left, right = blocks(dealt.where("root != main"), "left", "right"), blocks(dealt, "right", "left")
    both = left.join(right, ["key", "left", "right"])
    return both.select(F.explode(_links_across("left_texts", "right_texts")).alias("link")).select("link.*").distinct()


def _link_the_rest(members: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """The components once no bucket holds a similar pair in different groups.

    Large buckets are first compared with their hubs, as long as that halves the groups
    that are apart; what is left of them is compared in full, as small buckets are.
    """
    apart = _apart(members.where("node != leader"), roots)
    large = apart.where(F.col("n") > SMALL_BUCKET)
    before = _groups_apart(large)
    while before:
        hubs = stored(_with_hubs(large), "hubs")
        to_hub = hubs.where("root != hub.root").select(F.col("node").alias("high"), F.col("hub.node").alias("low"))
        roots = _join_groups(stored(_verify(to_hub, texts), "links"), roots)
        # A hub has been compared with its whole bucket.
        large = _apart(hubs.where("node != hub.node"), roots)
        after = _groups_apart(large)
        if after > before / 2:
            break
        before = after

    apart = _apart(apart.where(F.col("n") <= SMALL_BUCKET).unionByName(large), roots)
    few = apart.where(F.col("n") <= SMALL_BUCKET)
    other = few.select("key", F.col("node").alias("low"), F.col("root").alias("low_root"))
    close = few.join(other, "key").where("node > low and root != low_root").select(F.col("node").alias("high"), "low")
    links = _verify(close, texts)
    many = apart.where(F.col("n") > SMALL_BUCKET)
    if not many.isEmpty():
        links = links.unionByName(_close_in_blocks(many, texts))
    return _join_groups(stored(links, "links"), roots)


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(node, group_id) for every text that has an exact or near copy; see ``text_node``.

    ``group_id`` is the smallest id of the group. Texts without words (null, empty,
    punctuation) belong to no group; rows repeated whole count as copies.
    """
    plain = docs.select(col(id).alias("id"), text_node(col(text)).alias("node"), F.lower(col(text)).alias("text"))
    plain = plain.where("node is not null")
    sketched = plain.select("node", _bands.asNondeterministic()("text").alias("bands"))
    bands = stored(sketched.groupBy("node").agg(F.any_value("bands").alias("bands")), "bands")

    members = stored(_bucket_leaders(bands.select("node", F.explode("bands").alias("key"))), "buckets")
    needed = members.select("node").distinct()
    texts = plain.groupBy("node").agg(F.any_value("text").alias("text"))
    texts = stored(texts.join(needed, "node", "left_semi"), "texts")

    to_leader = members.where("node != leader").select(F.col("node").alias("high"), F.col("leader").alias("low"))
    links = stored(_verify(to_leader, texts), "links")
    roots = components(links)
    roots = _link_the_rest(members, texts, roots)

    nodes = plain.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("id").alias("group_id"), F.sum("copies").alias("size"))
    return stored(nodes.join(groups.where("size > 1"), "root").select("node", "group_id"), "groups")


def keep_one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without all but one, that with the smallest id, of each group of exact or near copies.

    Of rows repeated whole one stays; texts without words all stay.
    """
    node, group = fresh_name(docs, "node"), fresh_name(docs, "group_id")
    marked = docs.withColumn(node, text_node(col(text)))
    groups = duplicate_groups(docs, id, text).toDF(node, group)
    alone = marked.join(groups, node, "left_anti")
    firsts = marked.join(groups, node).where(col(id).eqNullSafe(col(group))).dropDuplicates([group])
    own = [col(c) for c in docs.columns]
    return alone.select(*own).unionByName(firsts.select(*own))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document.

    Columns: doc_id and group_id, the smallest doc_id among its exact and near
    copies (its own when it has none).
    """
    documents = read_table(spark, folder, "documents")
    groups = duplicate_groups(documents)
    nodes = documents.select("doc_id", text_node(F.col("text")).alias("node"))
    return nodes.join(groups, "node", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
