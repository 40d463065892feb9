"""Row order and partitioning of the input change no result."""

from pyspark.sql import functions as F

from tallyframe.plans import long, marts
from tallyframe.plans.staging import stage_responses
from tallyframe.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marts_ignore_row_order_and_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "survey_responses")
    shuffled = raw.repartition(7).orderBy(F.rand(11)).repartition(3)
    for build in (
        lambda s: long.frustrations_long(s),
        lambda s: long.tasks_long(s),
        lambda s: marts.trust_by_role(s),
        lambda s: marts.trust_by_frustration(s, long.frustrations_long(s)),
        lambda s: marts.trust_by_task(s, long.tasks_long(s)),
    ):
        assert same(build(stage_responses(raw)), build(stage_responses(shuffled)))


def test_exact_copies_do_not_change_distinct_counts(spark, odd_dir):
    raw = read_table(spark, odd_dir, "survey_responses")
    doubled = raw.unionByName(raw)
    a = marts.trust_by_role(stage_responses(raw))
    b = marts.trust_by_role(stage_responses(doubled))
    assert same(a, b)
    fa = marts.trust_by_frustration(stage_responses(raw), long.frustrations_long(stage_responses(raw)))
    sb = stage_responses(doubled)
    fb = marts.trust_by_frustration(sb, long.frustrations_long(sb))
    assert same(fa, fb)


def test_day_buckets_do_not_depend_on_the_session_time_zone(spark, sf_small):
    from tallyframe.plans import jobs

    def run():
        return [
            sorted((tuple(r) for r in job(spark, sf_small).collect()), key=repr)
            for job in (jobs.late_event_report, jobs.session_durations, jobs.daily_completions_windowed)
        ]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
