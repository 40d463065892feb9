"""Compensation and job-satisfaction summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.quantiles import lower_quantile

ID = "response_id"


def compensation_values(staged: DataFrame) -> DataFrame:
    """Distinct (respondent, role, yearly USD value) with a role and a positive value."""
    return (
        staged.select(ID, "developer_role", F.col("compensation_yearly_usd").alias("value"))
        .filter(F.col("developer_role").isNotNull() & (F.col("value") > 0))
        .distinct()
    )


def compensation_summary_by_role(staged: DataFrame) -> DataFrame:
    """Per role: respondents, values, exact lower median, minimum and maximum (no outlier removed)."""
    values = compensation_values(staged)
    stats = values.groupBy("developer_role").agg(
        F.count_distinct(ID).alias("respondents"),
        F.count(F.lit(1)).alias("value_count"),
        F.min("value").alias("min_usd"),
        F.max("value").alias("max_usd"),
    )
    median = lower_quantile(values, "developer_role", "value", 0.5, "median_usd")
    return stats.join(median.select("developer_role", "median_usd"), "developer_role").select(
        "developer_role", "respondents", "value_count",
        F.col("median_usd").cast("decimal(38,2)").alias("median_usd"),
        F.col("min_usd").cast("decimal(38,2)").alias("min_usd"),
        F.col("max_usd").cast("decimal(38,2)").alias("max_usd"),
    )


def approx_compensation_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per role from mergeable sketches (bounded memory per group)."""
    values = compensation_values(staged)
    return values.groupBy("developer_role").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "developer_role", "value_count",
        F.col("_q")[0].alias("approx_p50"), F.col("_q")[1].alias("approx_p90"),
    )


def job_satisfaction_by_remote_work(staged: DataFrame) -> DataFrame:
    """Per remote-work arrangement (null as its own group): rows, scored rows, mean, min and max score."""
    score = F.col("job_satisfaction_score")
    return staged.groupBy("remote_work").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count(score).alias("scored_rows"),
        F.avg(score.cast("double")).alias("mean_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
