"""Cross-tabulation: distinct respondent counts, zero-filled distributions, shares and ranks.

Distinct counts are exact.  Every aggregation is keyed on the respondent id
first (map-side combined), so a group holding a large part of the rows is
spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share, share_decimal


def count_respondents(df: DataFrame, by: Sequence[str], id_col: str, out: str) -> DataFrame:
    """Distinct respondents per cell of ``by``."""
    return df.groupBy(*by).agg(F.count_distinct(id_col).alias(out))


def add_share(
    df: DataFrame, n: str, d: str, out: str, scale: int = 4, as_decimal: bool = False
) -> DataFrame:
    """Add ``out = n / d`` rounded half up to ``scale`` decimals (null on a zero base)."""
    expr = (
        share_decimal(F.col(n), F.col(d), scale)
        if as_decimal
        else half_up_share(F.col(n), F.col(d), scale)
    )
    return df.withColumn(out, expr)


def level_counters(
    df: DataFrame,
    group: str,
    level: str,
    id_col: str,
    levels: Sequence[tuple[str, int]],
    out_base: str = "_base",
) -> DataFrame:
    """Per group: distinct respondents (``out_base``) and, per known level i, distinct respondents ``_n<i>``.

    The population is the rows with both columns present.  One aggregation keyed
    on (group, respondent) sets a flag per known level; a tiny per-group sum
    follows.  The counters add up over batches holding disjoint respondents.
    """
    pop = df.filter(F.col(group).isNotNull() & F.col(level).isNotNull())
    flags = [
        F.max(F.when(F.col(level) == F.lit(label), F.lit(1)).otherwise(F.lit(0))).alias(f"_l{i}")
        for i, (label, _) in enumerate(levels)
    ]
    per_respondent = pop.groupBy(group, id_col).agg(*flags)
    return per_respondent.groupBy(group).agg(
        F.count(F.lit(1)).alias(out_base),
        *[F.sum(f"_l{i}").cast("long").alias(f"_n{i}") for i in range(len(levels))],
    )


def level_cells(
    counters: DataFrame,
    group: str,
    levels: Sequence[tuple[str, int]],
    out_group: str,
    out_level: str,
    out_order: str,
    out_count: str,
    out_base: str,
    out_share: str,
    base: str = "_base",
) -> DataFrame:
    """Explode level counters to one row per group and known level, with the half-up share of the base."""
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias(out_level),
                F.lit(order).cast("int").alias(out_order),
                F.col(f"_n{i}").cast("long").alias(out_count),
            )
            for i, (label, order) in enumerate(levels)
        ]
    )
    exploded = counters.select(F.col(group).alias(out_group), F.col(base).cast("long").alias(out_base), F.inline(cells))
    return exploded.select(
        out_group,
        out_level,
        out_order,
        out_count,
        out_base,
        half_up_share(F.col(out_count), F.col(out_base)).alias(out_share),
    )


def level_distribution(
    df: DataFrame,
    group: str,
    level: str,
    id_col: str,
    levels: Sequence[tuple[str, int]],
    out_group: str,
    out_level: str,
    out_order: str,
    out_count: str,
    out_base: str,
    out_share: str,
) -> DataFrame:
    """Zero-filled distribution of ``level`` within each ``group``.

    The group base counts every distinct respondent of the group, whatever its
    level text; each of the known ``levels`` gets one row per group with the
    distinct respondents giving exactly that text (0 if none) and its half-up
    share of the base.  Two small aggregations and a literal explode: no join
    and no cross product.
    """
    counters = level_counters(df, group, level, id_col, levels)
    return level_cells(counters, group, levels, out_group, out_level, out_order, out_count, out_base, out_share)


def join_respondents(left: DataFrame, right: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the number of respondents.

    Both sides are sorted by id. Left to itself, Spark takes a few columns of a wide file for a small
    table, collects all their rows on the driver and sends them to every executor.
    """
    return left.join(right.hint("merge"), id_col, how)


def spread_join(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", parts: int = 32) -> DataFrame:
    """Join where a few keys may hold most rows of ``large``.

    Each key's rows are dealt over ``parts`` parts by their own hash, and ``small``
    (a row per group or distinct value) is repeated for every part.  Both sides are
    sorted: write-in options make ``small`` grow too, and the driver should not hold it.
    """
    dealt = large.withColumn("_part", F.pmod(F.xxhash64(*large.columns), F.lit(parts)).cast("int"))
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated.hint("merge"), [*keys, "_part"], how).drop("_part")


def dense_rank_desc(
    df: DataFrame,
    by: Sequence[str],
    metric: str,
    flag: str,
    out: str,
) -> DataFrame:
    """Dense rank of ``metric`` (largest is 1) among the rows where ``flag`` is true, per ``by``.

    Rows whose flag is false or null keep a null rank.  The window runs over the
    distinct metric values only (at most about sqrt(2 * total) of them per
    group), which are then joined back, so a group with very many rows never
    has to be sorted in one task, nor do the many rows that share a small value.
    """
    # The flag is a key, not a filter: both uses of df keep one plan, and Spark shuffles its rows once.
    values = df.select(*by, flag, metric).distinct()
    ranking = Window.partitionBy(*by, flag).orderBy(F.col(metric).desc())
    ranked = values.withColumn("_rank", F.dense_rank().over(ranking))
    joined = spread_join(df, ranked, [*by, flag, metric], "left")
    return joined.select(*df.columns, F.when(F.col(flag), F.col("_rank")).cast("int").alias(out))


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort of a (small) report."""
    return df.orderBy(*keys)


def attach_attributes(long: DataFrame, wide: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Inner many-to-one join of long answer rows to respondent attributes (every wide row of the key joins)."""
    return long.join(wide.select(key, *cols), key, "inner")


def attach_denominators(counts: DataFrame, totals: DataFrame, keys: Sequence[str], small: bool = False) -> DataFrame:
    """Inner join of cell counts to their bases on ``keys``; a null key drops out.

    ``small=True`` broadcasts the bases; pass it only when their number is bounded
    by a fixed list (for example the five trust levels).
    """
    return counts.join(F.broadcast(totals) if small else totals, list(keys), "inner")


def complete_grid(
    groups: DataFrame, levels: Sequence[tuple[str, int]], level_col: str, order_col: str
) -> DataFrame:
    """Every row of ``groups`` once per known level: a literal array exploded per row, no cartesian join."""
    grid = F.array(
        *[F.struct(F.lit(label).alias(level_col), F.lit(order).cast("int").alias(order_col)) for label, order in levels]
    )
    return groups.select("*", F.inline(grid))


def fill_zero_counts(grid: DataFrame, counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str]) -> DataFrame:
    """Left join of a complete grid to observed counts; a missing cell counts 0."""
    j = grid.join(counts, list(keys), "left")
    return j.select(
        *[c for c in grid.columns],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
    )


def conditional_counts(df: DataFrame, predicates: dict) -> DataFrame:
    """One pass counting all rows (``row_count``) and the rows where each named predicate holds."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()],
    )


def distinct_profile(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Global distinct counts of several columns (``distinct_<col>``), optionally only where ``where`` holds."""
    return df.agg(
        *[
            F.count_distinct(F.when(where, F.col(c)) if where is not None else F.col(c)).alias(f"distinct_{c}")
            for c in cols
        ]
    )


def repeat_totals(df: DataFrame, count_col: str) -> DataFrame:
    """Rows whose count exceeds 1, and the surplus tokens beyond the first (0 on empty input)."""
    n = F.col(count_col)
    return df.agg(
        F.count_if(n > 1).alias("rows_with_repeats"),
        F.coalesce(F.sum(F.greatest(n - 1, F.lit(0))), F.lit(0)).cast("long").alias("repeated_tokens"),
    )


def groups_having(df: DataFrame, by: Sequence, aggs: Sequence, predicate) -> DataFrame:
    """Grouped aggregates filtered by a HAVING-style predicate; a group key may be an expression."""
    return df.groupBy(*by).agg(*aggs).filter(predicate)


def distinct_counts_by_levels(
    df: DataFrame, id_col: str, levels: dict[str, Sequence[str]], out: str = "n"
) -> DataFrame:
    """Distinct ``id_col`` counts at several groupings in one aggregation pass.

    The rows of each id are gathered as a set, which gives the distinct keys of
    every level (with a ``_level`` tag, the other columns null).  What is left is
    a plain count, so no task holds a table of ids per group.  Cells and their bases thus come from a single pass over
    the (possibly joined) input instead of one pass per grouping, and consumers
    of different levels share the same shuffle output.
    """
    all_cols: list[str] = []
    for cols in levels.values():
        for c in cols:
            if c not in all_cols:
                all_cols.append(c)
    types = {f.name: f.dataType for f in df.schema.fields}

    def keys(name: str, cols: Sequence[str]) -> Column:
        def key(row: Column) -> Column:
            own = [(row[c] if c in cols else F.lit(None).cast(types[c])).alias(c) for c in all_cols]
            return F.struct(F.lit(name).alias("_level"), *own)

        return F.array_distinct(F.transform("_rows", key))

    per_id = df.groupBy(id_col).agg(F.collect_set(F.struct(*all_cols)).alias("_rows"))
    expanded = per_id.select(id_col, F.inline(F.concat(*[keys(name, cols) for name, cols in levels.items()])))
    return expanded.groupBy("_level", *all_cols).agg(F.count(id_col).alias(out))


def level_rows(counts: DataFrame, level: str, cols: Sequence[str], out: str = "n", alias: str | None = None) -> DataFrame:
    """The rows of one level from :func:`distinct_counts_by_levels`, keyed by its own columns."""
    return counts.filter(F.col("_level") == level).select(*cols, F.col(out).alias(alias or out))


def respondent_shares(
    df: DataFrame,
    cell: Sequence[str],
    bases: dict[str, Sequence[str]],
    id_col: str,
    count: str = "respondent_count",
    scale: int = 4,
) -> DataFrame:
    """Distinct respondents per ``cell``, with each coarser base and the share of it.

    ``bases`` maps an output base column to its grouping (a subset of ``cell``);
    for base ``b`` the share column is ``share_of_<b>``.  Cells and bases come
    from one multi-level distinct count; windows over those aggregate-sized rows
    attach each base, so the input is read once and nothing is joined back.
    A zero base gives a null share.
    """
    levels = {"cell": list(cell), **{f"base:{b}": list(cols) for b, cols in bases.items()}}
    counts = distinct_counts_by_levels(df, id_col, levels)
    out = counts
    for b, cols in bases.items():
        win = Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(1))
        out = out.withColumn(b, F.max(F.when(F.col("_level") == f"base:{b}", F.col("n"))).over(win))
    cells = out.filter(F.col("_level") == "cell")
    return cells.select(
        *cell,
        F.col("n").alias(count),
        *[F.col(b) for b in bases],
        *[half_up_share(F.col("n"), F.col(b), scale).alias(f"share_of_{b}") for b in bases],
    )


def rank_eligible(df: DataFrame, by: Sequence[str], metric: str, flag: str, out: str) -> DataFrame:
    """Dense rank by descending ``metric`` among flagged rows of each ``by`` group; others get null.

    A window over the (already aggregated) rows of each group; see
    :func:`dense_rank_desc` for a form that sorts only distinct metric values.
    """
    w = Window.partitionBy(*by, flag).orderBy(F.col(metric).desc())
    return df.withColumn(out, F.when(F.col(flag), F.dense_rank().over(w)).cast("int"))
