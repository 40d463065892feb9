"""Keeping the marts current as data arrives.

* :func:`streaming_trust_by_role` -- the role mart over respondents the submission
  log shows as completed, updated as completion events stream in.
* :func:`incremental_marts_refresh` -- the three marts updated batch by batch as
  answer files arrive, from each batch plus kept counters.

Both keep additive counters (distinct respondents per cell and per base).  They
stay exact because a respondent enters exactly once: a completed id is
deduplicated by the stream's state, and an answer batch holds all rows of its
respondents.  A batch's contribution is written under its batch id, so a
replayed batch replaces its own contribution and never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.numbers import half_up_share, share_decimal
from tallyframe.operators.clean import substantive_expr
from tallyframe.operators.tabulate import dense_rank_desc, distinct_counts_by_levels, level_cells, level_counters
from tallyframe.plans import marts as mart_models
from tallyframe.operators.reshape import split_selections, unpivot_matrix
from tallyframe.plans.schema import (
    NON_FRUSTRATIONS,
    OTHER,
    OTHER_WRITE_IN,
    RAW_TO_STAGED,
    TASK_STATUS_COLUMNS,
    TRUST_LEVELS,
)
from tallyframe.plans.staging import stage_responses
from tallyframe.streaming.tables import AVAILABLE_NOW, VersionedTable, stored_rows, summed

ID = "response_id"
TRUST = "ai_trust_level"
TRUST_ORDER = "ai_trust_order"
ROLE_COUNTS = ["_base"] + [f"_n{i}" for i in range(len(TRUST_LEVELS))]

ROLE_COUNTER_SCHEMA = T.StructType(
    [T.StructField("developer_role", T.StringType())] + [T.StructField(c, T.LongType()) for c in ROLE_COUNTS]
)
ROLE_MART_SCHEMA = T.StructType([
    T.StructField("developer_role", T.StringType()),
    T.StructField("ai_trust_level", T.StringType()),
    T.StructField("ai_trust_order", T.IntegerType()),
    T.StructField("respondent_count", T.LongType()),
    T.StructField("role_respondent_count", T.LongType()),
    T.StructField("respondent_share_within_role", T.DoubleType()),
])


def role_counters(staged: DataFrame) -> DataFrame:
    """Per role: respondents answering role and trust, and respondents per known trust label."""
    return level_counters(staged.select(ID, "developer_role", TRUST), "developer_role", TRUST, ID, TRUST_LEVELS)


def role_mart_from_counters(counters: DataFrame) -> DataFrame:
    """The role mart (five rows per role, shares of the role base) from summed counters."""
    return level_cells(
        counters, "developer_role", TRUST_LEVELS, "developer_role", TRUST, TRUST_ORDER,
        "respondent_count", "role_respondent_count", "respondent_share_within_role",
    )


def streaming_trust_by_role(
    spark: SparkSession,
    events: DataFrame,
    responses: DataFrame,
    out: str,
    id_column: str = "RESPONSEID",
    trigger: dict | None = None,
) -> DataFrame:
    """The role mart over answer rows whose id has a 'completed' event, kept current per micro-batch.

    The stream keeps each completed id once (``dropDuplicates`` state).  For a
    batch's new ids the matching answer rows are staged and counted per role; the
    mart is recomputed from the counts of all batches and replaced.
    """
    completed = events.filter(F.col("event_type") == "completed").select(ID).dropDuplicates([ID])
    mart_table = VersionedTable(spark, f"{out}/table", ROLE_MART_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = responses.join(batch.withColumnRenamed(ID, id_column), id_column, "left_semi")
        counted = role_counters(stage_responses(rows, [ID, "developer_role", TRUST]))
        counted.write.mode("overwrite").parquet(f"{out}/counters/batch={batch_id}")
        counters = summed(stored_rows(spark, f"{out}/counters", ROLE_COUNTER_SCHEMA), ["developer_role"], ROLE_COUNTS)
        mart_table.commit(role_mart_from_counters(counters), batch_id)

    q = (
        completed.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return mart_table.read()


# --- incremental refresh of the three marts ----------------------------------

CONTRIBUTION_KEYS = {
    "role": ["developer_role"],
    "frustration_cells": [TRUST, TRUST_ORDER, "item"],
    "frustration_bases": [TRUST],
    "task_cells": [TRUST, TRUST_ORDER, "item", "status", "status_order"],
    "task_item_bases": [TRUST, "item"],
    "task_group_bases": [TRUST],
}
ALL_KEYS = ["developer_role", TRUST, TRUST_ORDER, "item", "status", "status_order"]
ALL_COUNTS = ROLE_COUNTS + ["n"]

# Staged columns the three marts read.
MART_COLUMNS = [
    ID, "developer_role", TRUST, "ai_frustrations",
    "ai_tasks_currently_mostly_ai", "ai_tasks_currently_partially_ai", "ai_tasks_plan_to_mostly_use",
    "ai_tasks_plan_to_partially_use", "ai_tasks_do_not_plan_to_use",
]


def batch_contributions(staged: DataFrame) -> DataFrame:
    """Additive counters of one answer batch for the three marts, as one long table tagged by ``kind``.

    Counts only need distinct (respondent, option) pairs, which the distinct
    counts provide, so the raw tokens are used without collapsing them into the
    long tables first (positions and repeat counts are not needed here).
    """
    # The frustrations are one more list beside the task lists, without a status: all are split, joined and counted together.
    columns = [("ai_frustrations", None, None)] + [(RAW_TO_STAGED[raw], label, order) for raw, label, order in TASK_STATUS_COLUMNS]
    cells = unpivot_matrix(staged, [ID], columns, label="status", order="status_order", value="_cell")
    chosen = split_selections(
        cells, [ID, "status", "status_order"], "_cell", out="item", pos="_pos", recode={OTHER_WRITE_IN: OTHER}
    ).drop("_pos")
    question = F.when(F.col("status").isNull(), "frustration").otherwise("task")
    counts = distinct_counts_by_levels(
        chosen.withColumn("_question", question).join(mart_models.known_trust_rows(staged), ID), ID,
        {
            "cells": ["_question", TRUST, TRUST_ORDER, "item", "status", "status_order"],
            "item_bases": ["_question", TRUST, "item"],
            "group_bases": ["_question", TRUST],
        },
    )
    kind = F.concat_ws("_", "_question", "_level")
    kind = F.when(kind == "frustration_group_bases", "frustration_bases").otherwise(kind)
    lists = counts.withColumn("kind", kind).filter(F.col("kind").isin(*CONTRIBUTION_KEYS))
    role = role_counters(staged).withColumn("kind", F.lit("role"))
    out = role.unionByName(lists, allowMissingColumns=True)
    return out.select(
        "kind",
        F.col("developer_role").cast("string"), F.col(TRUST).cast("string"), F.col(TRUST_ORDER).cast("int"),
        F.col("item").cast("string"), F.col("status").cast("string"), F.col("status_order").cast("int"),
        *[F.col(c).cast("long").alias(c) for c in ALL_COUNTS],
    )


def summed_contributions(spark: SparkSession, out: str) -> DataFrame:
    """Counters summed per kind and key over every batch written so far (a small table)."""
    return summed(spark.read.parquet(f"{out}/contributions"), ["kind", *ALL_KEYS], ALL_COUNTS)


def _kind(total: DataFrame, kind: str, rename: dict[str, str]) -> DataFrame:
    cols = CONTRIBUTION_KEYS[kind] + (ROLE_COUNTS if kind == "role" else ["n"])
    df = total.filter(F.col("kind") == kind).select(*cols)
    for a, b in rename.items():
        df = df.withColumnRenamed(a, b)
    return df


def marts_from_contributions(total: DataFrame) -> dict[str, DataFrame]:
    """The three marts from the summed counters."""
    role = role_mart_from_counters(_kind(total, "role", {}))
    fc = _kind(total, "frustration_cells", {"item": "ai_frustration", "n": "respondent_count"})
    fb = _kind(total, "frustration_bases", {"n": "trust_group_respondent_count"})
    fr = fc.join(fb, TRUST).select(
        TRUST, TRUST_ORDER, "ai_frustration",
        substantive_expr(F.col("ai_frustration"), NON_FRUSTRATIONS).alias("is_actual_frustration"),
        "respondent_count", "trust_group_respondent_count",
        share_decimal(F.col("respondent_count"), F.col("trust_group_respondent_count")).alias("respondent_share_within_trust"),
    )
    fr = dense_rank_desc(fr, [TRUST], "respondent_count", "is_actual_frustration", "frustration_rank_within_trust")
    tc = _kind(total, "task_cells", {"item": "ai_task", "status": "ai_task_status",
                                      "status_order": "ai_task_status_order", "n": "respondent_count"})
    ti = _kind(total, "task_item_bases", {"item": "ai_task", "n": "trust_task_respondent_count"})
    tg = _kind(total, "task_group_bases", {"n": "trust_group_respondent_count"})
    task = tc.join(ti, [TRUST, "ai_task"]).join(tg, TRUST).select(
        TRUST, TRUST_ORDER, "ai_task", "ai_task_status", "ai_task_status_order", "respondent_count",
        "trust_group_respondent_count", "trust_task_respondent_count",
        half_up_share(F.col("respondent_count"), F.col("trust_group_respondent_count")).alias("respondent_share_within_trust"),
        half_up_share(F.col("respondent_count"), F.col("trust_task_respondent_count")).alias("respondent_share_within_trust_task"),
    )
    return {"trust_by_role": role, "trust_by_frustration": fr, "trust_by_task": task}


def apply_answer_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, out: str) -> None:
    """Fold one batch of raw answer rows into the kept counters and replace the three marts.

    The batch's contribution is written under its batch id (a replay replaces
    it); the marts are then recomputed from the summed counters, never from
    earlier batches' rows.
    """
    staged = stage_responses(raw_batch, MART_COLUMNS).persist()
    try:
        # Several stages start on the kept rows at once. Unless all rows are kept by then, each executor reads the batch again.
        staged.count()
        batch_contributions(staged).write.mode("overwrite").parquet(f"{out}/contributions/batch={batch_id}")
    finally:
        staged.unpersist()
    total = summed_contributions(spark, out).persist()
    try:
        for name, mart in marts_from_contributions(total).items():
            mart.write.mode("overwrite").parquet(f"{out}/marts/{name}")
    finally:
        total.unpersist()


def incremental_marts_refresh(spark: SparkSession, answers: DataFrame, out: str, trigger: dict | None = None) -> DataFrame:
    """Refresh the three marts from a stream of answer files, one micro-batch at a time.

    ``answers`` is a streaming DataFrame of raw answer rows in which all rows of
    one respondent arrive in the same file.  Returns the task mart after the
    last batch.
    """
    q = (
        answers.writeStream.foreachBatch(lambda df, bid: apply_answer_batch(spark, df, bid, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_marts(spark, out)["trust_by_task"]


def read_marts(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The stored marts of an incremental refresh."""
    return {n: spark.read.parquet(f"{out}/marts/{n}") for n in ("trust_by_role", "trust_by_frustration", "trust_by_task")}
