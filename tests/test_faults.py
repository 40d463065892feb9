"""Each written check returns nothing on a correct build and fires on the fault it exists for."""

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import long, model_checks as mc
from tallyframe.plans.staging import stage_responses
from tallyframe.sources.tables import read_table


@pytest.fixture(scope="module")
def models(spark, sf_small):
    staged = stage_responses(read_table(spark, sf_small, "survey_responses")).persist()
    m = mc.build_models(staged)
    return mc.Models(staged, *[df.persist() for df in (
        m.frustrations_long, m.tasks_long, m.trust_by_role, m.trust_by_frustration, m.trust_by_task)])


def first_key(df, cols):
    return df.orderBy(*cols).select(*cols).first()


def where_key(df, row):
    cond = F.lit(True)
    for k, v in row.asDict().items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def test_correct_build_passes_row_and_grain_checks(models):
    assert mc.check_frustrations_grain(models.frustrations_long).count() == 0
    assert mc.check_tasks_grain(models.tasks_long).count() == 0
    assert mc.check_role_mart_grain(models.trust_by_role).count() == 0
    assert mc.check_frustration_mart_grain(models.trust_by_frustration).count() == 0
    assert mc.check_task_mart_grain(models.trust_by_task).count() == 0
    assert mc.check_flag_and_rank(models.trust_by_frustration).count() == 0
    assert mc.check_frustration_shares(models.trust_by_frustration).count() == 0
    assert mc.check_task_metrics(models.trust_by_task).count() == 0
    assert mc.check_task_share_bounds(models.trust_by_task).count() == 0
    assert mc.check_role_share_bounds(models.trust_by_role).count() == 0
    assert mc.orphan_long_rows(models).count() == 0


def test_repeated_rows_trip_the_grain_checks(models):
    fl = models.frustrations_long
    dup = fl.unionByName(fl.limit(1))
    assert [r.row_count for r in mc.check_frustrations_grain(dup).collect()] == [2]
    task = models.trust_by_task
    assert mc.check_task_mart_grain(task.unionByName(task.limit(2))).count() == 2


def test_share_out_of_bounds_trips_every_share_rule(models):
    role = models.trust_by_role
    key = first_key(role, ["developer_role", "ai_trust_level"])
    broken = role.withColumn(
        "respondent_share_within_role",
        F.when(where_key(role, key), F.lit(1.5)).otherwise(F.col("respondent_share_within_role")),
    )
    assert mc.check_role_share_bounds(broken).count() == 1
    assert mc.check_complete_distribution(broken).filter(F.col("developer_role") == key.developer_role).count() == 1
    task = models.trust_by_task
    tkey = first_key(task, ["ai_trust_level", "ai_task", "ai_task_status"])
    tbroken = task.withColumn(
        "respondent_share_within_trust",
        F.when(where_key(task, tkey), F.lit(1.5)).otherwise(F.col("respondent_share_within_trust")),
    )
    assert mc.check_task_share_bounds(tbroken).count() == 1
    assert mc.check_task_metrics(tbroken).count() == 1


def test_null_share_fails_role_rule_but_passes_task_bounds(models):
    role = models.trust_by_role
    key = first_key(role, ["developer_role", "ai_trust_level"])
    nulled = role.withColumn(
        "respondent_share_within_role",
        F.when(where_key(role, key), F.lit(None).cast("double")).otherwise(F.col("respondent_share_within_role")),
    )
    assert mc.check_role_share_bounds(nulled).count() == 1
    task = models.trust_by_task
    tkey = first_key(task, ["ai_trust_level", "ai_task", "ai_task_status"])
    tnulled = task.withColumn(
        "respondent_share_within_trust_task",
        F.when(where_key(task, tkey), F.lit(None).cast("double")).otherwise(F.col("respondent_share_within_trust_task")),
    )
    assert mc.check_task_share_bounds(tnulled).count() == 0


def test_flipped_flag_and_wrong_rank_are_reported(models):
    fr = models.trust_by_frustration
    key = first_key(fr.filter("is_actual_frustration"), ["ai_trust_level", "ai_frustration"])
    flipped = fr.withColumn(
        "is_actual_frustration", F.when(where_key(fr, key), F.lit(False)).otherwise(F.col("is_actual_frustration"))
    )
    assert mc.check_flag_and_rank(flipped).count() >= 1
    reranked = fr.withColumn(
        "frustration_rank_within_trust",
        F.when(where_key(fr, key), F.col("frustration_rank_within_trust") + 7).otherwise(F.col("frustration_rank_within_trust")),
    )
    assert mc.check_flag_and_rank(reranked).count() == 1


def test_dropped_or_changed_mart_rows_fail_reconciliation(spark, models):
    task = models.trust_by_task
    key = first_key(task, ["ai_trust_level", "ai_task", "ai_task_status"])
    dropped = task.filter(~where_key(task, key))
    issues = [r.reconciliation_issue for r in mc.check_task_mart_reconcile(spark, models.stage_responses, dropped).collect()]
    assert issues == ["missing_from_mart"]
    changed = task.withColumn(
        "respondent_count", F.when(where_key(task, key), F.col("respondent_count") + 1).otherwise(F.col("respondent_count"))
    )
    issues = sorted(r.reconciliation_issue for r in mc.check_task_mart_reconcile(spark, models.stage_responses, changed).collect())
    assert issues == ["missing_from_mart", "unexpected_in_mart"]


def test_shifted_or_foreign_long_rows_fail_reconciliation(spark, models):
    fl = models.frustrations_long
    key = first_key(fl, ["response_id", "ai_frustration"])
    shifted = fl.withColumn(
        "frustration_position",
        F.when(where_key(fl, key), F.col("frustration_position") + 1).otherwise(F.col("frustration_position")),
    )
    diff = mc.check_frustrations_reconcile(spark, models.stage_responses, shifted).collect()
    assert len(diff) == 1 and diff[0].expected_frustration_position + 1 == diff[0].actual_frustration_position
    foreign = fl.unionByName(fl.limit(1).withColumn("response_id", F.lit(-5).cast("long")))
    diff = mc.check_frustrations_reconcile(spark, models.stage_responses, foreign).collect()
    assert len(diff) == 1 and diff[0].expected_frustration_position is None
    orphans = mc.orphan_long_rows(mc.Models(models.stage_responses, foreign, models.tasks_long, models.trust_by_role,
                                            models.trust_by_frustration, models.trust_by_task)).collect()
    assert [(r.model, r.response_id) for r in orphans] == [("frustrations_long", -5)]


def findings(row):
    """The audit's counters that are not zero on a table with a fault, without the plain totals."""
    faults = ("lost", "invented", "doubled", "altered", "with_blanks")
    return {f: row[f"selections_{f}"] for f in faults if row[f"selections_{f}"]}


def changed_long_tables(fl, key, position):
    """One fault of each kind on the row of ``key``, with what the audit must find."""
    hit = where_key(fl, key)
    moved = F.when(hit, F.col(position) + 1).otherwise(F.col(position))
    blank = F.when(~hit, F.col(position))
    foreign = fl.filter(hit).withColumn("response_id", F.lit(-5).cast("long"))
    return [
        (fl, {}),
        (fl.filter(~hit), {"lost": 1}),
        (fl.unionByName(foreign), {"invented": 1}),
        (fl.unionByName(fl.filter(hit)), {"doubled": 1}),
        (fl.withColumn(position, moved), {"altered": 1}),
        (fl.withColumn(position, blank), {"altered": 1, "with_blanks": 1}),
    ]
