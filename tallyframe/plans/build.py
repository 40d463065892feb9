"""The end-to-end build: staged view, long views, stored marts, dashboard exports and all checks.

The raw table is scanned once: a narrow staged copy (the columns the models and
checks read) is persisted meanwhile.  The two long tables and the marts are stored,
and the checks read them from there.  The published views stay lazy definitions over
the raw table.  Every store overwrites, so a rerun after a stop, or on the same
input, leaves the same tables and returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import long as long_models
from tallyframe.plans import marts as mart_models
from tallyframe.plans.model_checks import Models, run_checks
from tallyframe.plans.schema import RAW_TO_STAGED, TASK_STATUS_COLUMNS
from tallyframe.plans.staging import stage_responses
from tallyframe.sources.sinks import export_csv, publish_table, publish_view, read_csv_text

# Staged columns the models and checks read.
MODEL_COLUMNS = [
    "response_id", "developer_role", "ai_trust_level", "ai_frustrations",
    "purchase_influence", "technology_selection_context",
    *[RAW_TO_STAGED[raw] for raw, _, _ in TASK_STATUS_COLUMNS],
]


def stored_models(raw: DataFrame, out: str) -> Models:
    """The six models: the long tables and marts stored below ``out``, the narrow staged copy persisted.

    The checks read each of them several times.  A stored table is a plain scan for its readers,
    while plans over persisted tables that rest on each other hold all that led to them, and the
    driver keeps those plans for every check that runs.  The caller unpersists ``stage_responses``.
    """
    narrow = stage_responses(raw, MODEL_COLUMNS).persist()
    try:
        fl = publish_table(long_models.frustrations_long(narrow), f"{out}/long/frustrations_long")
        tl = publish_table(long_models.tasks_long(narrow), f"{out}/long/tasks_long")
        role = publish_table(mart_models.trust_by_role(narrow), f"{out}/marts/trust_by_role")
        fr = publish_table(mart_models.trust_by_frustration(narrow, fl), f"{out}/marts/trust_by_frustration")
        task = publish_table(mart_models.trust_by_task(narrow, tl), f"{out}/marts/trust_by_task")
    except BaseException:
        narrow.unpersist()
        raise
    return Models(narrow, fl, tl, role, fr, task)


def checked_report(spark: SparkSession, models: Models) -> DataFrame:
    """The 67-row quality report over the models."""
    return run_checks(spark, models)


def survey_build(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Build and publish every model, export the role and frustration marts, run the 67 checks.

    The staged view and the two long views are published lazily; the three marts
    are written as tables under ``out/marts`` (replaced on each run) and exported
    as CSV under ``out/exports``.  Returns the stored quality report: one
    (model, check, failing_rows) row per check.  A failing check is reported,
    never raised.
    """
    staged = publish_view(stage_responses(raw), "stage_responses")
    publish_view(long_models.frustrations_long(staged), "frustrations_long")
    publish_view(long_models.tasks_long(staged), "tasks_long")
    models = stored_models(raw, out)
    try:
        export_role_mart(models.trust_by_role, f"{out}/exports/trust_by_role")
        export_frustration_mart(models.trust_by_frustration, f"{out}/exports/trust_by_frustration")
        return publish_table(run_checks(spark, models), f"{out}/quality_report")
    finally:
        models.stage_responses.unpersist()


def export_role_mart(mart: DataFrame, path: str) -> str:
    """The role mart as one dashboard CSV (upper-case header, plain decimal shares)."""
    return export_csv(mart, path)


def export_frustration_mart(mart: DataFrame, path: str) -> str:
    """The frustration mart as one dashboard CSV (TRUE/FALSE flags, four-decimal shares, empty null rank)."""
    return export_csv(mart, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported CSV read back with every column as text."""
    return read_csv_text(spark, path)
