"""Data-quality checks.  Each returns the violating rows; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, out: str = "row_count") -> DataFrame:
    """Non-null values of ``col`` that occur on more than one row, with their row count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(out))
        .filter(F.col(out) > 1)
    )


def check_accepted_values(
    df: DataFrame, col: str, values: Sequence, out: str = "row_count"
) -> DataFrame:
    """Non-null values of ``col`` outside ``values`` (exact comparison), with their row count."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(out))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no ``field`` value in ``parent``.

    Both tables may be large, so they are sorted and merged; neither is sent to every executor.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(col).isNotNull()).join(
        keys.hint("merge"), F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_grain(df: DataFrame, keys: Sequence[str], out: str = "row_count") -> DataFrame:
    """Key values that occur on more than one row (nulls group together), with the row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) > 1)


def any_rule(rules: Sequence[Column]) -> Column:
    """True when any rule holds; a rule that evaluates to null does not fire."""
    return reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules])


def check_rows(df: DataFrame, rules: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """Rows breaking any of the row rules (each a boolean Column that is true on a violation)."""
    out = df.filter(any_rule(rules))
    return out.select(*cols) if cols else out


def failing_counts(
    df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """One pass over ``df`` counting the rows that break each named rule: one row, one column per rule."""
    return df.agg(
        *[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()]
    )
