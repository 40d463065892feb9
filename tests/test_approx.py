"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math

import pytest

from tallyframe.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "sf0.01")


def test_approx_respondents_by_cell(spark, folder):
    exact = {(r.ai_trust_level, r.ai_frustration): (r.respondent_count, r.trust_group_respondent_count)
             for r in jobs.trust_by_frustration(spark, folder).collect()}
    approx = {(r.ai_trust_level, r.ai_frustration): (r.approx_respondent_count, r.approx_trust_group_count)
              for r in jobs.approx_respondents_by_cell(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, (n, base) in exact.items():
        a, b = approx[k]
        for want, got in ((n, a), (base, b)):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want), (k, want, got)


def test_approx_compensation_quantiles(spark, folder):
    values = {}
    for r in jobs.compensation.compensation_values(
        jobs.staged(spark, folder, ["response_id", "developer_role", "compensation_yearly_usd"])
    ).collect():
        values.setdefault(r.developer_role, []).append(float(r.value))
    got = {r.developer_role: r for r in jobs.approx_compensation_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for role, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[role].value_count == n
        for q, v in ((0.5, got[role].approx_p50), (0.9, got[role].approx_p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (role, v)
            assert any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks), (role, q)
