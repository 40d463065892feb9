"""Further cross-tabulations of the staged answers: trust by country and experience,
sentiment by role, frustrations by role, frustration pairs, task adoption and the
AI-agent impact statements by trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share
from tallyframe.operators.reshape import split_selections
from tallyframe.operators.tabulate import distinct_counts_by_levels, join_respondents
from tallyframe.plans import marts
from tallyframe.plans.schema import EXPERIENCE_BANDS, OTHER, OTHER_WRITE_IN

ID = "response_id"


def trust_by_country(staged: DataFrame) -> DataFrame:
    """Zero-filled trust distribution within each country (as the role mart, with country)."""
    return marts.trust_by_group(
        staged, "country", "country", "country_respondent_count", "respondent_share_within_country"
    )


def trust_by_ai_usage_status(staged: DataFrame) -> DataFrame:
    """Zero-filled trust distribution within each AI usage status (as the role mart, with the usage answer)."""
    return marts.trust_by_group(
        staged, "ai_usage_status", "ai_usage_status", "usage_status_respondent_count",
        "respondent_share_within_usage_status",
    )


def experience_band(years):
    """Band label of a whole number of coding years; null for negative or missing years."""
    out = None
    for label, lower in reversed(EXPERIENCE_BANDS):
        cond = years >= F.lit(lower)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def trust_by_experience_band(staged: DataFrame) -> DataFrame:
    """Zero-filled trust distribution within each years-of-coding band."""
    banded = staged.select(ID, "ai_trust_level", experience_band(F.col("years_coding_total")).alias("experience_band"))
    return marts.trust_by_group(
        banded, "experience_band", "experience_band", "band_respondent_count", "respondent_share_within_band"
    )


def observed_distribution(
    df: DataFrame, group: str, value: str, count: str, base: str, share: str
) -> DataFrame:
    """Observed (group, value) cells of distinct respondents with the share of the group's respondents.

    The population is the rows with both columns present; every value text is kept.
    """
    pop = df.select(ID, group, value).filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = distinct_counts_by_levels(pop, ID, {"cell": [group, value], "base": [group]})
    with_base = counts.withColumn(
        base, F.max(F.when(F.col("_level") == "base", F.col("n"))).over(Window.partitionBy(group))
    )
    return with_base.filter(F.col("_level") == "cell").select(
        group, value, F.col("n").alias(count), base, half_up_share(F.col("n"), F.col(base)).alias(share)
    )


def ai_sentiment_by_role(staged: DataFrame) -> DataFrame:
    """Overall AI sentiment by developer role, observed cells only."""
    return observed_distribution(
        staged, "developer_role", "ai_sentiment", "respondent_count", "role_respondent_count",
        "respondent_share_within_role",
    )


def frustration_by_role(staged: DataFrame, frustrations: DataFrame) -> DataFrame:
    """Prevalence and dense rank of each AI frustration within each developer role."""
    roles = staged.select(ID, "developer_role").filter(F.col("developer_role").isNotNull()).distinct()
    out = marts.prevalence_by_group(
        frustrations, roles, ["developer_role"], "ai_frustration",
        base="role_group_respondent_count", share="respondent_share_within_role",
        flag="is_actual_frustration", rank="frustration_rank_within_role",
    )
    return out.select(
        "developer_role", "ai_frustration", "is_actual_frustration", "respondent_count",
        "role_group_respondent_count", "respondent_share_within_role", "frustration_rank_within_role",
    )


def frustration_pair_counts(staged: DataFrame, frustrations: DataFrame) -> DataFrame:
    """Respondents choosing both options of each pair, per trust level.

    Pairs are formed within one respondent's own option list (bounded by the
    option count), never across respondents.
    """
    a = frustrations.select(ID, F.col("ai_frustration").alias("option_a"))
    b = frustrations.select(F.col(ID).alias("_id_b"), F.col("ai_frustration").alias("option_b"))
    pairs = a.join(b.hint("merge"), (F.col(ID) == F.col("_id_b")) & (F.col("option_a") < F.col("option_b"))).select(
        ID, "option_a", "option_b"
    )
    trust = marts.known_trust_rows(staged)
    counts = join_respondents(pairs, trust, ID).groupBy("ai_trust_level", "option_a", "option_b").agg(
        F.count(F.lit(1)).alias("respondent_count")
    )
    bases = (
        join_respondents(frustrations.select(ID).distinct(), trust, ID)
        .groupBy("ai_trust_level").agg(F.count_distinct(ID).alias("trust_group_respondent_count"))
    )
    return counts.join(F.broadcast(bases), "ai_trust_level").select(
        "ai_trust_level", "option_a", "option_b", "respondent_count", "trust_group_respondent_count",
        half_up_share(F.col("respondent_count"), F.col("trust_group_respondent_count")).alias("share_of_trust_group"),
    )


def task_adoption_summary(tasks: DataFrame) -> DataFrame:
    """Per task: respondents using AI now, planning to, or not planning to (conflicts count in each)."""
    order = F.col("ai_task_status_order")
    per_id = tasks.groupBy("ai_task", ID).agg(
        F.max(order.isin(1, 2).cast("int")).alias("_now"),
        F.max(order.isin(3, 4).cast("int")).alias("_plan"),
        F.max((order == 5).cast("int")).alias("_no"),
    )
    g = per_id.groupBy("ai_task").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum("_now").cast("long").alias("currently_using"),
        F.sum("_plan").cast("long").alias("planning"),
        F.sum("_no").cast("long").alias("not_planning"),
    )
    return g.withColumn("current_share", half_up_share(F.col("currently_using"), F.col("respondents")))


def agent_impact_by_trust(staged: DataFrame, impact: DataFrame) -> DataFrame:
    """Agreement with each AI-agent impact statement per trust level, with two shares."""
    return marts.matrix_by_trust(
        staged, impact, "statement", "agreement_level", "agreement_order",
        "trust_statement_respondent_count", "respondent_share_within_trust_statement",
    )


def approx_respondents_by_cell(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct respondents per (trust level, frustration option) and per trust level.

    Cells are the observed ones of the frustration mart.  The raw tokens are not
    collapsed per respondent first: HyperLogLog++ sketches (relative error about
    ``rsd``) ignore repeats, are built map-side and merged across tasks, so the
    only exact work left is the join that gives each token its trust levels.
    """
    tokens = split_selections(
        staged, [ID], "ai_frustrations", out="ai_frustration", pos="_pos", recode={OTHER_WRITE_IN: OTHER}
    )
    joined = join_respondents(tokens.select(ID, "ai_frustration"), marts.known_trust_rows(staged), ID)
    cells = joined.groupBy("ai_trust_level", "ai_frustration").agg(
        F.approx_count_distinct(ID, rsd).cast("double").alias("approx_respondent_count")
    )
    groups = joined.groupBy("ai_trust_level").agg(
        F.approx_count_distinct(ID, rsd).cast("double").alias("approx_trust_group_count")
    )
    return cells.join(F.broadcast(groups), "ai_trust_level").select(
        "ai_trust_level", "ai_frustration", "approx_respondent_count", "approx_trust_group_count"
    )


def agent_challenges_by_trust(staged: DataFrame, challenges: DataFrame) -> DataFrame:
    """Agreement with each AI-agent challenge statement per trust level, with two shares."""
    return marts.matrix_by_trust(
        staged, challenges, "statement", "agreement_level", "agreement_order",
        "trust_statement_respondent_count", "respondent_share_within_trust_statement",
    )
