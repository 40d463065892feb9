"""Sharding through a fixed number of virtual slots.

A record's id decides its slot for good. The bytes of every slot are summed up, and
a map from slots to shards spreads them evenly. The map is a small versioned table:
rebalancing edits it and moves whole slots, while records never change their slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.frames import col, fresh_name, scratch_path
from tallyframe.sources.tables import read_table

SLOTS = 8_192
#: A shard may be this much larger than the mean before a rebalance moves slots out of it.
SLACK = 0.01

SlotMap = dict[int, int]


def slot_of(id: Column) -> Column:
    """Virtual slot of a record; records without an id share one."""
    return F.pmod(F.xxhash64(id), F.lit(SLOTS)).cast("int")


def assign_slots(slot_bytes: dict[int, int], shards: int) -> SlotMap:
    """A new map: the largest slots first, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    slot_map = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, shard = loads[0]
        slot_map[slot] = shard
        heapq.heapreplace(loads, (load + slot_bytes.get(slot, 0), shard))
    return slot_map


def rebalance(slot_map: SlotMap, slot_bytes: dict[int, int], shards: int) -> SlotMap:
    """The map edited for new slot sizes or another number of shards, with few slots moved.

    Slots leave shards that no longer exist or exceed the mean by more than ``SLACK``,
    and go where the fewest bytes are. All other slots stay.
    """
    mean = sum(slot_bytes.values()) / shards
    kept: SlotMap = {}
    loads = dict.fromkeys(range(shards), 0)
    moving = []
    for slot in sorted(slot_map, key=lambda s: (-slot_bytes.get(s, 0), s)):
        shard, size = slot_map[slot], slot_bytes.get(slot, 0)
        if shard in loads and (loads[shard] + size <= mean * (1 + SLACK) or not loads[shard]):
            kept[slot] = shard
            loads[shard] += size
        else:
            moving.append(slot)
    heap = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    for slot in moving:
        load, shard = heap[0]
        kept[slot] = shard
        heapq.heapreplace(heap, (load + slot_bytes.get(slot, 0), shard))
    return kept


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str, version: int) -> None:
    """Store a version of the map under ``path``; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The stored version of the map: one row (slot, shard) for each of the ``SLOTS`` slots."""
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def shard_records(records: DataFrame, shards: int, map_path: str, id: str = "id", size: str = "size") -> DataFrame:
    """All columns of ``records``, then the record's shard and its place within the shard.

    The new columns are called ``shard`` and ``place``, with an underscore added where
    the name is taken. Shards get nearly equal sums of ``size``; a null size counts as 0.
    Places count from 0 without gaps, slot by slot. The map is stored as version 1 below
    ``map_path``.
    """
    spark = records.sparkSession
    packed = records.select(
        F.struct(*map(col, records.columns)).alias("record"),
        slot_of(col(id)).alias("slot"),
        F.coalesce(col(size), F.lit(0)).alias("size"),
        col(id).alias("id"),
    )
    totals = packed.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    slot_map = assign_slots({r["slot"]: r["bytes"] for r in totals}, shards)
    save_slot_map(spark, slot_map, map_path, 1)
    rows, filled, firsts = {r["slot"]: r["rows"] for r in totals}, dict.fromkeys(range(shards), 0), []
    for slot, shard in sorted(slot_map.items()):
        firsts.append((slot, filled[shard]))
        filled[shard] += rows.get(slot, 0)
    first = spark.createDataFrame(firsts, "slot int, first long")
    where = load_slot_map(spark, map_path, 1).join(first, "slot")
    number = F.row_number().over(Window.partitionBy("slot").orderBy("id", "size", F.hash("record")))
    placed = packed.withColumn("number", number).join(F.broadcast(where), "slot")
    place = (F.col("first") + F.col("number") - 1).alias(fresh_name(records, "place"))
    own = [F.col("record").getField(c).alias(c) for c in records.columns]
    return placed.select(*own, F.col("shard").alias(fresh_name(records, "shard")), place)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard, with nearly equal bytes in all shards.

    Columns: doc_id, size (UTF-8 bytes of the text and 16 for the record), text_crc32,
    law (``bytes``), shard, slot (place within the shard, from 0) and grown_shard (null:
    under this law a further shard is filled by editing the slot map).
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shard_records(records, shards, scratch_path(records, "slot-maps"))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
