"""Every job with a SQL formulation returns the same rows as DuckDB running that SQL."""

import pytest

from tallyframe.plans import jobs, sql
from tests.compare import duck_rows, same_rows

NAMES = sql.available()


SPECIAL = {"stage_responses": jobs.stage_responses_job}


def job_for(name):
    return SPECIAL.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = job_for(name)(spark, folder)
    expected = duck_rows(folder, sql.text(name))
    ok, why = same_rows(df.collect(), expected)
    assert ok, f"{name} on {which}: {why}"
