"""Comparing tables: domain probes, keyed diffs, set differences and report assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def literal_domain(spark, col: str, values: Sequence) -> DataFrame:
    """A one-column DataFrame of allowed values (a fixed, small list)."""
    return spark.createDataFrame([(v,) for v in values], [col])


def unexpected_categories(df: DataFrame, col: str, domain: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``col`` is outside ``domain`` (a fixed list, so the probe stays in the task)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*domain))


def keyed_diff(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Rows present on one side only, or on both with a different value, matched on ``keys``.

    Output: the keys (from whichever side has them), then ``expected_<v>`` and
    ``actual_<v>`` for each value.  Values compare with SQL ``<>``: a null on
    either side is not a difference by itself.
    """
    e = expected.select(*keys, *[F.col(v).alias(f"expected_{v}") for v in values]).withColumn(
        "_in_expected", F.lit(True)
    )
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], *[F.col(v).alias(f"actual_{v}") for v in values]).withColumn(
        "_in_actual", F.lit(True)
    )
    cond = reduce(lambda x, y: x & y, [F.col(k) == F.col(f"_a_{k}") for k in keys])
    j = e.join(a, cond, "full_outer")
    differs = reduce(
        lambda x, y: x | y,
        [F.coalesce(F.col(f"expected_{v}") != F.col(f"actual_{v}"), F.lit(False)) for v in values],
    )
    only_one = F.col("_in_expected").isNull() | F.col("_in_actual").isNull()
    out = [F.coalesce(F.col(k), F.col(f"_a_{k}")).alias(k) for k in keys]
    for v in values:
        out += [F.col(f"expected_{v}"), F.col(f"actual_{v}")]
    return j.filter(only_one | differs).select(*out)


def rows_missing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that ``right`` lacks (SQL ``EXCEPT``; nulls compare equal)."""
    return left.subtract(right)


def union_tagged(frames: Mapping[str, DataFrame], out: str) -> DataFrame:
    """``UNION ALL`` of frames with the same columns, each tagged with its name in ``out``."""
    tagged = [df.select("*", F.lit(tag).alias(out)) for tag, df in frames.items()]
    return reduce(lambda x, y: x.unionByName(y), tagged)


def symmetric_diff(
    expected: DataFrame,
    actual: DataFrame,
    out: str = "reconciliation_issue",
    missing_tag: str = "missing_from_mart",
    unexpected_tag: str = "unexpected_in_mart",
) -> DataFrame:
    """Distinct rows only in ``expected`` or only in ``actual`` (nulls compare equal), tagged.

    Both sides are unioned with a side marker and grouped on every column once:
    one shuffle instead of two anti joins, and the set semantics of ``EXCEPT``
    (a repeated row is reported once).
    """
    cols = expected.columns
    both = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a")).unionByName(
        actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    )
    sides = both.groupBy(*cols).agg(F.max("_e").alias("_e"), F.max("_a").alias("_a"))
    return sides.filter(F.col("_e") != F.col("_a")).select(
        *cols, F.when(F.col("_e") == 1, F.lit(missing_tag)).otherwise(F.lit(unexpected_tag)).alias(out)
    )


def combine_summaries(frames: Sequence[DataFrame]) -> DataFrame:
    """Assemble one-row summaries into a single row, keeping the column order given.

    Each summary is unpivoted to ``(metric, value)`` pairs, the pairs are unioned
    and pivoted back to one row: a handful of rows, no cartesian product.
    """
    names = [c for df in frames for c in df.columns]
    pairs = reduce(
        lambda x, y: x.unionByName(y),
        [
            df.select(F.explode(F.create_map(*[x for c in df.columns for x in (F.lit(c), F.col(c).cast("long"))])).alias("metric", "value"))
            for df in frames
        ],
    )
    row = pairs.groupBy().pivot("metric", names).agg(F.first("value"))
    return row.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
