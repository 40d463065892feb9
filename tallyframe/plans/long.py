"""Long (one row per respondent and selection) forms of the list and matrix questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.reshape import collapse_selections, split_selections, unpivot_matrix
from tallyframe.plans.schema import (
    AGENT_CHALLENGES_PREFIX,
    AGENT_IMPACT_PREFIX,
    AGREEMENT_LEVELS,
    OTHER,
    OTHER_WRITE_IN,
    RAW_TO_STAGED,
    TASK_STATUS_COLUMNS,
    TECHNOLOGY_CATEGORIES,
    TECHNOLOGY_RELATIONS,
)

ID = "response_id"
OTHER_RECODE = {OTHER_WRITE_IN: OTHER}


def frustrations_long(staged: DataFrame) -> DataFrame:
    """One row per respondent and normalised AI-frustration option.

    Tokens are numbered from 1 before blanks are dropped; ``'Other (write in):'``
    becomes ``'Other'`` before repeats are merged; all rows of one id are
    gathered: ``frustration_position`` is the smallest token number and
    ``source_selection_count`` the number of tokens.
    """
    tokens = split_selections(
        staged, [ID], "ai_frustrations", out="ai_frustration", pos="frustration_position",
        recode=OTHER_RECODE,
    )
    return collapse_selections(
        tokens, [ID, "ai_frustration"], "frustration_position", count="source_selection_count"
    ).select(ID, "ai_frustration", "frustration_position", "source_selection_count")


def _matrix_long(
    staged: DataFrame,
    columns: list[tuple[str, str, int]],
    item: str,
    level: str,
    order: str,
    pos: str,
) -> DataFrame:
    cells = unpivot_matrix(staged, [ID], columns, label=level, order=order, value="_cell")
    tokens = split_selections(
        cells, [ID, level, order], "_cell", out=item, pos=pos, recode=OTHER_RECODE
    )
    return collapse_selections(tokens, [ID, item, level, order], pos).select(
        ID, item, level, order, pos
    )


def tasks_long(staged: DataFrame) -> DataFrame:
    """One row per respondent, task and AI-use status, with the task's first position in that status list.

    A task listed under two statuses gives two rows (the conflict is reported by
    a check, not resolved here).
    """
    cols = [(RAW_TO_STAGED[raw], label, order) for raw, label, order in TASK_STATUS_COLUMNS]
    return _matrix_long(staged, cols, "ai_task", "ai_task_status", "ai_task_status_order", "task_position")


def _agent_columns(prefix: str) -> list[tuple[str, str, int]]:
    return [(RAW_TO_STAGED[prefix + suffix], label, order) for suffix, label, order in AGREEMENT_LEVELS]


def agent_impact_long(staged: DataFrame) -> DataFrame:
    """One row per respondent, AI-agent impact statement and agreement level."""
    return _matrix_long(
        staged, _agent_columns(AGENT_IMPACT_PREFIX), "statement", "agreement_level",
        "agreement_order", "statement_position",
    )


def agent_challenges_long(staged: DataFrame) -> DataFrame:
    """One row per respondent, AI-agent challenge statement and agreement level."""
    return _matrix_long(
        staged, _agent_columns(AGENT_CHALLENGES_PREFIX), "statement", "agreement_level",
        "agreement_order", "statement_position",
    )


def technology_columns(categories: Sequence[str] = TECHNOLOGY_CATEGORIES) -> list[tuple[str, str, str]]:
    """(staged column, category, relation) for the have / want / admired lists of the categories."""
    return [
        (RAW_TO_STAGED[cat + suffix], cat, rel)
        for cat in categories
        for suffix, rel in TECHNOLOGY_RELATIONS
    ]


def technology_tokens(staged: DataFrame, categories: Sequence[str] = TECHNOLOGY_CATEGORIES) -> DataFrame:
    """(response_id, category, relation, technology) for every non-blank token, repeats kept.

    Consumers that aggregate with idempotent functions (max flags, distinct
    counts) can read this directly and skip a deduplication shuffle.
    """
    rows = F.array(
        *[
            F.struct(F.lit(cat).alias("category"), F.lit(rel).alias("relation"), F.col(c).alias("_cell"))
            for c, cat, rel in technology_columns(categories)
        ]
    )
    cells = staged.select(ID, F.inline(rows)).filter(F.col("_cell").isNotNull())
    tokens = cells.select(
        ID, "category", "relation", F.explode(F.split("_cell", ";", -1)).alias("_token")
    ).select(ID, "category", "relation", F.trim("_token").alias("technology"))
    return tokens.filter(F.col("technology") != "")


def technology_usage_long(staged: DataFrame) -> DataFrame:
    """One row per distinct respondent, technology category, relation and technology.

    Tokens are trimmed, blanks dropped, nothing recoded and case kept; all rows
    of one id are gathered: the lists are shuffled whole, which is far less than
    their options one by one.
    """
    return technology_tokens(staged.repartition(ID)).distinct()
