"""Reports on small tables whose results are worked out by hand, hot keys included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe.plans import events, marts, model_checks, technology
from tests.fixtures import A, N

START = dt.datetime(2026, 6, 1, 12, 0, 0)
USAGE = "response_id long, category string, relation string, technology string"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def log(spark, rows):
    """An event log from (response_id, type, seconds after the start or None); ids follow the order."""
    full = [
        (i, who, kind, None if s is None else at(s), at((s or 0) + 1), None, "web", "")
        for i, (who, kind, s) in enumerate(rows)
    ]
    return spark.createDataFrame(
        full,
        "event_id long, response_id long, event_type string, event_time timestamp, received_time timestamp, "
        "page int, channel string, client_info string",
    )


def test_durations_with_one_respondent_holding_half_the_events(spark):
    kiosk = [(9, "page_saved", -5), (9, "started", 0), (9, "completed", 1000.5), (9, "completed", 3000)]
    kiosk += [(9, "page_saved", s) for s in range(1, 2001)]
    others = [(i, kind, s) for i in range(100, 800) for kind, s in (("started", 10), ("page_saved", 20), ("completed", 70))]
    odd = [(1, "completed", 5), (1, "started", 50), (1, "page_saved", 60), (2, "page_saved", 5), (3, "started", None)]
    table = log(spark, kiosk + others + odd)
    found = events.session_durations(table.unionByName(table.limit(50)))
    assert "_part" in found._jdf.queryExecution().optimizedPlan().toString()
    rows = {r.response_id: (r.duration_seconds, r.page_saves) for r in found.collect()}
    assert rows.pop(9) == (1000, 1000)
    assert rows.pop(1) == (None, 1)
    assert rows == {i: (60, 1) for i in range(100, 800)}


def test_frustration_ranks_with_thousands_of_write_ins(spark):
    # Respondents 0-2999 each type a text of their own; some also tick offered options.
    write_ins = spark.range(3000).select(F.col("id").alias("response_id"), F.concat(F.lit("own "), "id").alias("ai_frustration"))
    ticked = [(i, A) for i in range(10)] + [(i, "B") for i in range(10)] + [(i, "C") for i in range(4)] + [(i, N) for i in range(20)]
    long = write_ins.unionByName(spark.createDataFrame(ticked, "response_id long, ai_frustration string"))
    staged = spark.range(3001).select(F.col("id").alias("response_id"), F.lit("Highly trust").alias("ai_trust_level"))
    mart = marts.trust_by_frustration(staged, long).cache()
    got = {r.ai_frustration: r for r in mart.collect()}
    assert len(got) == 3004 and {r.trust_group_respondent_count for r in got.values()} == {3000}
    assert [got[o].frustration_rank_within_trust for o in (A, "B", "C", "own 7", N)] == [1, 1, 2, 3, None]
    assert got[A].respondent_share_within_trust == Decimal("0.0033")
    assert model_checks.check_flag_and_rank(mart).count() == 0
    rank = F.when(F.col("ai_frustration") == "C", 3).otherwise(F.col("frustration_rank_within_trust"))
    wrong = model_checks.check_flag_and_rank(mart.withColumn("frustration_rank_within_trust", rank)).collect()
    assert [(r.ai_frustration, r.expected_frustration_rank_within_trust) for r in wrong] == [("C", 2)]
    for plan in (marts.trust_by_frustration(staged, long), model_checks.check_flag_and_rank(mart)):
        text = plan._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in text.splitlines() if "Window [" in line]
        assert windows and all("ai_frustration" not in line for line in windows)


def usage(spark, have: dict, want: dict | None = None):
    rows = [(i, "LANGUAGE", "have", t) for i, items in have.items() for t in items]
    rows += [(i, "LANGUAGE", "want", t) for i, items in (want or {}).items() for t in items]
    return spark.createDataFrame(rows, USAGE)


def test_language_pairs_sets_and_moves(spark):
    # Respondent 1 lists C twice.
    table = usage(spark, {1: "CCGR", 2: "CG", 3: "C", 4: "R"}, {1: "R", 3: "GC", 5: "C"})
    pairs = {tuple(r) for r in technology.language_pair_counts(table).collect()}
    assert pairs == {("C", "G", 2, 3, 0.6667), ("C", "R", 1, 3, 0.3333), ("G", "R", 1, 2, 0.5)}
    moves = {tuple(r) for r in technology.language_have_want_transitions(table).collect()}
    assert moves == {
        ("C", "R", 1, 3, 0.3333), ("G", "R", 1, 2, 0.5), ("R", "R", 1, 2, 0.5), ("C", "G", 1, 3, 0.3333), ("C", "C", 1, 3, 0.3333)
    }
    sets = {"".join(r.itemset): (r.set_size, r.support_count, r.support_share)
            for r in technology.frequent_language_sets(table, min_share=0.5).collect()}
    assert sets == {"C": (1, 3, 0.75), "G": (1, 2, 0.5), "R": (1, 2, 0.5), "CG": (2, 2, 0.5)}
    every = {"".join(r.itemset) for r in technology.frequent_language_sets(table, min_share=0.01).collect()}
    assert every == {"C", "G", "R", "CG", "CR", "GR", "CGR"}
    assert technology.frequent_language_sets(table.limit(0)).count() == 0


def test_technology_components(spark):
    # A and B share both users of B, B and C one of two; D shares one of C's three users with C.
    table = usage(spark, {1: "AB", 2: "ABC", 4: "CD", 5: "D", 6: "D", 7: "A", 8: "C"})
    got = {r.technology: (r.user_count, r.component, r.component_size) for r in technology.technology_components(table).collect()}
    first = "LANGUAGE/A"
    assert got == {"A": (3, first, 3), "B": (2, first, 3), "C": (3, first, 3), "D": (3, "LANGUAGE/D", 1)}


def test_submission_log_reports(spark):
    table = log(spark, [(1, "started", 0), (1, "completed", 9), (2, "started", 0), (2, "page_saved", 5), (3, "completed", 7)])
    table = table.unionByName(table)
    assert [(r.response_id, r.event_count) for r in events.abandoned_sessions(table).collect()] == [(2, 2)]
    assert [tuple(r) for r in events.completion_funnel_by_channel(table).collect()] == [("web", 2, 2, 1, 1.0)]
    late = events.late_event_report(table).first()
    assert (late.delivered_rows, late.distinct_events, late.late_events, late.null_time_events) == (10, 5, 0, 0)
    answers = spark.createDataFrame([(1,), (2,), (2,)], "RESPONSEID long")
    gaps = sorted(tuple(r) for r in events.export_log_reconciliation(answers, table).collect())
    assert gaps == [(2, 2, 0), (3, 0, 1)]
