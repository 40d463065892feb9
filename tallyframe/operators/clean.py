"""Projections, filters and predicates: cleaning, typing, renaming and flagging answers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import to_decimal
from tallyframe.functions.text import DEFAULT_MISSING, clean_text


def clean_missing(
    df: DataFrame, cols: Iterable[str], markers: Sequence[str] = DEFAULT_MISSING
) -> DataFrame:
    """Trim the listed columns and turn whole-cell missing markers into null, in one projection."""
    targets = set(cols)
    return df.select(
        *[clean_text(c, markers).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def safe_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert text columns to ``decimal(p,s)`` types; a value that is no plain numeral becomes null."""

    def convert(c: str) -> Column:
        t = types[c].replace(" ", "").lower()
        if not t.startswith("decimal("):
            return F.col(c).try_cast(t).alias(c)
        p, s = (int(x) for x in t[len("decimal(") : -1].split(","))
        return to_decimal(F.col(c), p, s).alias(c)

    return df.select(*[convert(c) if c in types else F.col(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns by an explicit ``(source, target)`` list."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def keep_answered(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed answer is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def recode_expr(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact labels; any other value (null included) passes through."""
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def recode_labels(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact labels in ``col`` (``'Other (write in):'`` to ``'Other'`` and the like)."""
    return df.withColumn(col, recode_expr(F.col(col), mapping))


def ordinal_expr(c: Column, levels: Sequence[tuple[str, int]]) -> Column:
    """Sort key of a label: its order among ``levels``, null for any unknown label."""
    out = None
    for label, order in levels:
        out = (F.when if out is None else out.when)(c == F.lit(label), F.lit(order))
    return out.cast("int")


def encode_ordinal(
    df: DataFrame, col: str, levels: Sequence[tuple[str, int]], out: str
) -> DataFrame:
    """Add an integer sort key ``out`` for the labels of ``col``."""
    return df.withColumn(out, ordinal_expr(F.col(col), levels))


def substantive_expr(c: Column, excluded: Sequence[str]) -> Column:
    """False for the excluded options, true for every other value (null included)."""
    return F.when(c.isin(*excluded), F.lit(False)).otherwise(F.lit(True))


def flag_substantive(df: DataFrame, col: str, excluded: Sequence[str], out: str) -> DataFrame:
    """Add a boolean ``out``: false exactly for the excluded options."""
    return df.withColumn(out, substantive_expr(F.col(col), excluded))


def flag_answered(df: DataFrame, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one boolean per question: true when any of its columns holds a value."""
    return df.select(
        "*",
        *[
            (F.coalesce(*[F.col(c) for c in cols]).isNotNull() if len(cols) > 1 else F.col(cols[0]).isNotNull()).alias(name)
            for name, cols in flags.items()
        ],
    )
