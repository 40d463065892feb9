"""The staged view: every raw answer column cleaned, typed and renamed in one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import to_decimal
from tallyframe.functions.text import clean_text
from tallyframe.plans.schema import ID, MONEY, STAGED_COLUMNS, TEXT, WHOLE


def staged_expr(raw: str, kind: str) -> Column:
    """The staging expression of one raw column."""
    if kind == ID:
        return F.col(raw)
    cleaned = clean_text(raw)
    if kind == TEXT:
        return cleaned
    if kind == WHOLE:
        return to_decimal(cleaned, 38, 0)
    if kind == MONEY:
        return to_decimal(cleaned, 38, 2)
    raise ValueError(f"unknown column kind {kind!r}")


def stage_responses(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean, type and rename the 172 raw columns; no row is dropped or added.

    The respondent id passes through unchanged; answers are trimmed and blank or
    ``NA`` cells become null; 40 whole-number columns become ``decimal(38,0)``
    and the two money columns ``decimal(38,2)``, null where the text is no plain
    numeral.  One ``select`` keeps the plan flat.  ``columns`` (staged names)
    limits the projection to what a model reads, which keeps the plans small;
    the scan is pruned to the matching raw columns either way.
    """
    wanted = None if columns is None else set(columns)
    return raw.select(
        *[staged_expr(r, k).alias(s) for r, s, k in STAGED_COLUMNS if wanted is None or s in wanted]
    )
