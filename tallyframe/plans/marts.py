"""The three cross-tabulation marts and their generic forms.

* trust_by_role -- AI-trust distribution within each developer role, zero-filled.
* trust_by_frustration -- prevalence and rank of each AI frustration per trust level.
* trust_by_task -- AI adoption status counts per trust level and development task.

Each mart has its own population and base.  Bases are always distinct counts of
respondents, never sums of cells, so multi-select shares need not add up to 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share, share_decimal
from tallyframe.operators.clean import ordinal_expr, substantive_expr
from tallyframe.operators.tabulate import (
    dense_rank_desc,
    distinct_counts_by_levels,
    join_respondents,
    level_distribution,
    spread_join,
)
from tallyframe.plans.schema import NON_FRUSTRATIONS, TRUST_LEVELS

ID = "response_id"
TRUST = "ai_trust_level"
TRUST_ORDER = "ai_trust_order"
TRUST_LABELS = tuple(label for label, _ in TRUST_LEVELS)


def trust_by_group(staged: DataFrame, group: str, out_group: str, base: str, share: str) -> DataFrame:
    """Zero-filled distribution of the five trust levels within each value of ``group``."""
    return level_distribution(
        staged.select(ID, group, TRUST),
        group=group,
        level=TRUST,
        id_col=ID,
        levels=TRUST_LEVELS,
        out_group=out_group,
        out_level=TRUST,
        out_order=TRUST_ORDER,
        out_count="respondent_count",
        out_base=base,
        out_share=share,
    )


def trust_by_role(staged: DataFrame) -> DataFrame:
    """Five trust rows per developer role with the share of the role's respondents.

    The role base counts every respondent of the role who answered trust, an
    unknown trust text (``'Unsure'``) included; such respondents reach no cell,
    so that role's shares then sum below 1.
    """
    return trust_by_group(
        staged, "developer_role", "developer_role", "role_respondent_count",
        "respondent_share_within_role",
    )


def known_trust_rows(staged: DataFrame) -> DataFrame:
    """Distinct (respondent, trust level, order) for the five known trust labels, exact match."""
    return (
        staged.select(ID, TRUST)
        .filter(F.col(TRUST).isin(*TRUST_LABELS))
        .distinct()
        .select(ID, TRUST, ordinal_expr(F.col(TRUST), TRUST_LEVELS).alias(TRUST_ORDER))
    )


def prevalence_by_group(
    long: DataFrame,
    groups: DataFrame,
    group_cols: Sequence[str],
    option: str,
    base: str,
    share: str,
    flag: str,
    rank: str,
    excluded: Sequence[str] = NON_FRUSTRATIONS,
) -> DataFrame:
    """Option prevalence per group of a multi-select long table.

    ``long`` holds distinct (response_id, option); ``groups`` distinct
    (response_id, *group_cols).  Every group row of an id joins every option row
    of that id.  The base counts the distinct ids of the group with any option;
    each observed (group, option) cell counts distinct ids, gets its half-up
    share as decimal(5,4), a flag (false for the excluded options) and a dense
    rank among the flagged cells of its group.
    """
    joined = join_respondents(long.select(ID, option), groups, ID)
    # A group may hold very many write-in options, so no window or join task gets a whole group.
    cells = joined.groupBy(*group_cols, option).agg(F.count_distinct(ID).alias("respondent_count"))
    cells = cells.withColumn(flag, substantive_expr(F.col(option), excluded))
    bases = joined.groupBy(group_cols[0]).agg(F.count_distinct(ID).alias(base))
    ranked = dense_rank_desc(cells, [group_cols[0]], "respondent_count", flag, rank)
    return spread_join(ranked, bases, [group_cols[0]]).select(
        *group_cols,
        option,
        flag,
        "respondent_count",
        base,
        share_decimal(F.col("respondent_count"), F.col(base)).alias(share),
        rank,
    )


def trust_by_frustration(staged: DataFrame, frustrations: DataFrame) -> DataFrame:
    """Prevalence of each AI-frustration option per trust level, with flag and rank.

    Joins the long frustration rows to the known trust label of every staged row
    with the same id (an unknown label drops out), so an id whose rows carry
    different trust levels counts under each.
    """
    out = prevalence_by_group(
        frustrations,
        known_trust_rows(staged),
        [TRUST, TRUST_ORDER],
        "ai_frustration",
        base="trust_group_respondent_count",
        share="respondent_share_within_trust",
        flag="is_actual_frustration",
        rank="frustration_rank_within_trust",
    )
    return out.select(
        TRUST, TRUST_ORDER, "ai_frustration", "is_actual_frustration", "respondent_count",
        "trust_group_respondent_count", "respondent_share_within_trust",
        "frustration_rank_within_trust",
    )


def matrix_by_trust(
    staged: DataFrame,
    long: DataFrame,
    item: str,
    level: str,
    level_order: str,
    item_base: str,
    item_share: str,
) -> DataFrame:
    """Counts per trust level, item and answer level of a matrix question's long table.

    Bases: distinct ids per trust level with any long row, and distinct ids per
    (trust level, item) under any answer level.  Only observed cells appear.
    """
    joined = join_respondents(long.select(ID, item, level, level_order), known_trust_rows(staged), ID)
    counts = distinct_counts_by_levels(
        joined,
        ID,
        {
            "cell": [TRUST, TRUST_ORDER, item, level, level_order],
            "item": [TRUST, item],
            "group": [TRUST],
        },
    )
    # Cells and both bases come from one aggregation; windows over its (aggregate-sized)
    # rows attach the bases without joining the output back to itself.
    def is_level(name: str):
        return F.col("_level") == name

    with_bases = counts.withColumn(
        "trust_group_respondent_count", F.max(F.when(is_level("group"), F.col("n"))).over(Window.partitionBy(TRUST))
    ).withColumn(item_base, F.max(F.when(is_level("item"), F.col("n"))).over(Window.partitionBy(TRUST, item)))
    return with_bases.filter(is_level("cell")).select(
        TRUST, TRUST_ORDER, item, level, level_order, F.col("n").alias("respondent_count"),
        "trust_group_respondent_count", item_base,
        half_up_share(F.col("n"), F.col("trust_group_respondent_count")).alias("respondent_share_within_trust"),
        half_up_share(F.col("n"), F.col(item_base)).alias(item_share),
    )


def trust_by_task(staged: DataFrame, tasks: DataFrame) -> DataFrame:
    """AI adoption status counts per trust level and task, with shares of the trust group and of the task.

    A respondent who gave a task two statuses counts under both, so a task's
    status shares may sum above 1.
    """
    return matrix_by_trust(
        staged, tasks, "ai_task", "ai_task_status", "ai_task_status_order",
        "trust_task_respondent_count", "respondent_share_within_trust_task",
    )
