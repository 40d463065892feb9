"""Text expressions: missing-value cleaning and ';'-list tokenising."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MISSING = ("", "NA")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, markers: Iterable[str] = DEFAULT_MISSING) -> Column:
    """Trim outer spaces (U+0020 only) and turn whole-cell missing markers into null.

    ``' NA '`` becomes null, while ``'na'``, ``'N/A'`` or a tab are kept: the
    markers must match the whole trimmed cell exactly.
    """
    out = F.trim(_col(c))
    for m in markers:
        out = F.nullif(out, F.lit(m))
    return out


def list_tokens(c: str | Column, sep: str = ";") -> Column:
    """Split a list cell into its raw tokens (empty tokens kept, so positions stay true)."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(_col(c), pattern, -1)


def normalise_option(token: Column, recode: dict[str, str] | None = None) -> Column:
    """Trim a token's outer spaces and apply exact-label recodes."""
    out = F.trim(token)
    for old, new in (recode or {}).items():
        out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
    return out
