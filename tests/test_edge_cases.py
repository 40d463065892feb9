"""The models on a hand-built table whose expected rows are worked out by hand."""

from decimal import Decimal

import pytest

from tallyframe.plans import long, marts, model_checks
from tallyframe.plans.staging import stage_responses
from tests.fixtures import A, B, EDGE_ROWS, N, raw_frame


@pytest.fixture(scope="module")
def staged(spark):
    return stage_responses(raw_frame(spark, EDGE_ROWS))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_frustrations_long(staged):
    got = rows(long.frustrations_long(staged), "response_id", "ai_frustration", "frustration_position",
               "source_selection_count")
    assert got == sorted([
        (1, A, 1, 1), (1, "Other", 2, 1), (2, A, 1, 2), (2, B, 3, 1), (3, N, 1, 1),
        (5, B, 1, 1), (5, "NA", 2, 1), (6, "Other (write in): slow", 1, 1),
    ])


def test_tasks_long(staged):
    got = rows(long.tasks_long(staged), "response_id", "ai_task", "ai_task_status_order", "task_position")
    assert got == sorted([
        (1, "Docs", 1, 1), (1, "Tests", 1, 2), (2, "Docs", 1, 1), (2, "Tests", 2, 1),
        (4, "Docs", 1, 1), (4, "Docs", 2, 1), (5, "Tests", 1, 1), (6, "Docs", 2, 1),
    ])


def test_trust_by_role_zero_fills_and_keeps_unknown_trust_in_base(staged):
    m = {(r.developer_role, r.ai_trust_order): r for r in marts.trust_by_role(staged).collect()}
    assert len(m) == 10
    assert m[("Student", 1)].respondent_count == 2
    assert m[("Student", 1)].role_respondent_count == 3
    assert m[("Student", 1)].respondent_share_within_role == pytest.approx(0.6667)
    assert m[("Retired", 5)].respondent_share_within_role == 1.0
    zero = [k for k, r in m.items() if r.respondent_count == 0]
    assert len(zero) == 8 and all(m[k].respondent_share_within_role == 0.0 for k in zero)


def test_trust_by_frustration_flags_and_ranks(staged):
    fl = long.frustrations_long(staged)
    got = rows(marts.trust_by_frustration(staged, fl), "ai_trust_order", "ai_frustration", "respondent_count",
               "trust_group_respondent_count", "respondent_share_within_trust", "frustration_rank_within_trust")
    assert got == sorted([
        (1, A, 2, 3, Decimal("0.6667"), 1), (1, B, 1, 3, Decimal("0.3333"), 2),
        (1, "Other", 1, 3, Decimal("0.3333"), 2), (1, N, 1, 3, Decimal("0.3333"), None),
    ])


def test_trust_by_task(staged):
    tl = long.tasks_long(staged)
    got = rows(marts.trust_by_task(staged, tl), "ai_trust_order", "ai_task", "ai_task_status_order",
               "respondent_count", "trust_group_respondent_count", "trust_task_respondent_count")
    assert got == sorted([
        (1, "Docs", 1, 2, 2, 2), (1, "Tests", 1, 1, 2, 2), (1, "Tests", 2, 1, 2, 2),
        (5, "Docs", 1, 1, 1, 1), (5, "Docs", 2, 1, 1, 1),
    ])


def test_checks_fire_where_the_data_is_odd(spark, staged):
    models = model_checks.build_models(staged)
    bad = {(r.model, r.column_name, r.bad_value) for r in model_checks.accepted_value_violations(models).collect()}
    assert ("stage_responses", "ai_trust_level", "Unsure") in bad
    assert ("frustrations_long", "ai_frustration", "NA") in bad
    assert ("frustrations_long", "ai_frustration", "Other (write in): slow") in bad
    assert ("frustrations_long", "source_selection_count", "2") in bad
    assert rows(model_checks.check_single_status(models.tasks_long), "response_id", "ai_task") == [(4, "Docs")]
    assert rows(model_checks.check_complete_distribution(models.trust_by_role), "developer_role") == [("Student",)]
    assert rows(model_checks.check_status_shares(models.trust_by_task), "ai_trust_level", "ai_task") == [
        ("Highly distrust", "Docs")
    ]
    report = {(r.model, r.check): r.failing_rows for r in model_checks.run_checks(spark, models).collect()}
    assert len(report) == 67
    assert report[("tasks_long", "check_single_status")] == 1
    assert report[("frustrations_long", "check_frustrations_reconcile")] == 0
    assert report[("trust_by_task", "check_task_mart_reconcile")] == 0
