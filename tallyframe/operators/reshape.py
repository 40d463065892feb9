"""Reshaping: list cells to long rows, matrix columns to rows, and collapsing repeats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import list_tokens, normalise_option


def split_selections(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    out: str = "option",
    pos: str = "position",
    sep: str = ";",
    recode: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per non-blank token of a ``sep``-list cell, with its 1-based position.

    Positions are given before blanks are dropped (in ``a;;b``, ``b`` is 3);
    tokens lose outer spaces and exact ``recode`` labels are replaced.  Null
    cells give no rows.
    """
    exploded = df.filter(F.col(col).isNotNull()).select(
        *keys, F.posexplode(list_tokens(col, sep)).alias("_pos", "_token")
    )
    return exploded.select(
        *keys,
        normalise_option(F.col("_token"), recode).alias(out),
        (F.col("_pos") + 1).cast("int").alias(pos),
    ).filter(F.col(out) != F.lit(""))


def unpivot_matrix(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[tuple[str, str, int]],
    label: str = "level",
    order: str = "level_order",
    value: str = "cell",
) -> DataFrame:
    """Turn level columns into ``(label, order, cell)`` rows (one Generate, one scan).

    ``columns`` lists ``(column, level label, level order)``; null cells are dropped.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(lbl).alias(label), F.lit(o).cast("int").alias(order), F.col(c).alias(value)
            )
            for c, lbl, o in columns
        ]
    )
    return df.select(*keys, F.inline(rows)).filter(F.col(value).isNotNull())


def collapse_selections(
    df: DataFrame, grain: Sequence[str], pos: str, count: str | None = None
) -> DataFrame:
    """Deduplicate to ``grain``, keeping the earliest position and optionally the repeat count."""
    aggs = [F.min(pos).cast("int").alias(pos)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*grain).agg(*aggs)
