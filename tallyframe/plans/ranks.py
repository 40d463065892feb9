"""Rank-order questions: first choices and the full distribution of positions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share, to_decimal
from tallyframe.functions.text import clean_text
from tallyframe.plans.schema import RANK_GROUPS

ID = "RESPONSEID"


def rank_cells(raw: DataFrame) -> DataFrame:
    """(response_id, rank_group, option_column, rank_position) for every converted rank value."""
    cells = F.array(
        *[
            F.struct(F.lit(g).alias("rank_group"), F.lit(c).alias("option_column"),
                     to_decimal(clean_text(c), 38, 0).alias("rank_position"))
            for g, cols in RANK_GROUPS for c in cols
        ]
    )
    return raw.select(F.col(ID).alias("response_id"), F.inline(cells)).filter(F.col("rank_position").isNotNull())


def rank_position_distribution(raw: DataFrame) -> DataFrame:
    """Distinct respondents per (rank group, option column, position given)."""
    return rank_cells(raw).groupBy("rank_group", "option_column", "rank_position").agg(
        F.count_distinct("response_id").alias("respondent_count")
    )


def rank_top_choice(raw: DataFrame) -> DataFrame:
    """Per option column: respondents ranking it first, respondents ranking it, and the first-choice share."""
    # A respondent is one row with two numbers per group; bit i tells of the group's option i.
    ranks = raw.select(ID, *[to_decimal(clean_text(c), 38, 0).alias(c) for _, cols in RANK_GROUPS for c in cols])

    def bits(cols: Sequence[str], holds: Callable[[Column], Column]) -> Column:
        return F.bit_or(reduce(Column.bitwiseOR, [F.when(holds(F.col(c)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(cols)]))

    masks = []
    for group, cols in RANK_GROUPS:
        masks += [bits(cols, Column.isNotNull).alias(f"{group}_ranked"), bits(cols, lambda rank: rank == 1).alias(f"{group}_first")]
    per_id = ranks.groupBy(ID).agg(*masks)

    def having(mask: str, i: int) -> Column:
        return F.count_if(F.getbit(mask, F.lit(i)) == 1)

    counts = per_id.agg(*[
        F.array(*[
            F.struct(
                F.lit(group).alias("rank_group"), F.lit(c).alias("option_column"),
                having(f"{group}_first", i).alias("first_choice_count"), having(f"{group}_ranked", i).alias("ranked_count"),
                F.count_if(F.col(f"{group}_ranked") != 0).alias("_ranked_respondents"),
            )
            for i, c in enumerate(cols)
        ]).alias(group)
        for group, cols in RANK_GROUPS
    ])
    return counts.select(F.inline(F.concat(*[group for group, _ in RANK_GROUPS]))).select(
        "rank_group", "option_column", "first_choice_count", "ranked_count",
        half_up_share(F.col("first_choice_count"), F.col("_ranked_respondents")).alias("first_choice_share"),
    )
