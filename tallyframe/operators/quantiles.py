"""Exact order statistics per group that stay parallel when one group is huge.

A percentile aggregate buffers all of a group's values in one task, and a
window sorts a whole group in one task.  Here values are first collapsed to
(group, value, multiplicity), then range-partitioned on (group, value) so a
large group is spread over many partitions; per-partition totals give each
partition's starting rank, and only the one partition holding the wanted rank
is scanned with a (partition-local) running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(
    df: DataFrame, group: str, value: str, q: float, out: str, partitions: int | None = None
) -> DataFrame:
    """Per group, the smallest value v such that at least ``q`` of the group's values are <= v.

    ``df`` holds one row per value occurrence.  Returns (group, out, _n) where
    ``_n`` is the number of values.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (
        counted.repartitionByRange(parts, group, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy(group, "_pid").agg(F.sum("_c").alias("_s"))
    w = Window.partitionBy(group).orderBy("_pid")
    offsets = totals.select(
        group, "_pid", "_s",
        F.coalesce(F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_s").over(Window.partitionBy(group)).alias("_n"),
    ).withColumn("_target", F.ceil(F.col("_n") * F.lit(q)).cast("long"))
    holder = offsets.filter((F.col("_offset") < F.col("_target")) & (F.col("_target") <= F.col("_offset") + F.col("_s")))
    inside = ranged.join(holder.select(group, "_pid", "_offset", "_target", "_n"), [group, "_pid"])
    running = F.sum("_c").over(
        Window.partitionBy(group, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    )
    located = inside.withColumn("_cum", F.col("_offset") + running).filter(F.col("_cum") >= F.col("_target"))
    return located.groupBy(group).agg(F.min(value).alias(out), F.first("_n").alias("_n"))
