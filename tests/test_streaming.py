"""Streaming jobs: the final rows equal the batch definition, and a stop and restart changes nothing."""

import datetime
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import jobs, sql
from tallyframe.plans.schema import TASK_STATUS_COLUMNS, TRUST_LEVELS
from tallyframe.streaming import events as se
from tallyframe.streaming import marts as sm
from tallyframe.streaming.tables import progress_folder, stored_rows
from tests.compare import duck_rows, same_rows


def arrivals(spark, folder, parts):
    """Write the event log in ``parts`` arrival files under a new folder; return (folder, schema)."""
    ev = spark.read.parquet(f"{folder}/response_events.parquet")
    src = tempfile.mkdtemp(prefix="run-events-")
    return src, ev.schema, ev, parts


def write_part(ev, src, i, parts):
    ev.filter(F.pmod(F.col("event_id"), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(f"{src}/{i}")


def stream(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")


@pytest.mark.parametrize(
    "name,job",
    [
        ("deduplicated_events", se.deduplicated_events),
        ("response_status_upsert", se.response_status_upsert),
        ("completed_responses_stream", se.completed_responses_stream),
        ("daily_completions_windowed", se.daily_completions_windowed),
    ],
)
def test_restart_between_arrivals_gives_the_batch_result(spark, odd_dir, name, job):
    src, schema, ev, parts = arrivals(spark, odd_dir, 3)
    out = tempfile.mkdtemp(prefix="run-out-")
    write_part(ev, src, 0, parts)
    job(spark, stream(spark, src, schema), out)          # first run, then a stop
    for i in (1, 2):
        write_part(ev, src, i, parts)
    result = job(spark, stream(spark, src, schema), out)  # restart resumes from the checkpoint
    again = job(spark, stream(spark, src, schema), out)   # a rerun with nothing new changes nothing
    expected = duck_rows(odd_dir, sql.text(name))
    for df in (result, again):
        ok, why = same_rows(df.collect(), expected)
        assert ok, why


def test_streaming_role_mart_restart(spark, odd_dir):
    src, schema, ev, parts = arrivals(spark, odd_dir, 2)
    out = tempfile.mkdtemp(prefix="run-out-")
    answers = spark.read.parquet(f"{odd_dir}/survey_responses.parquet")
    write_part(ev, src, 0, parts)
    sm.streaming_trust_by_role(spark, stream(spark, src, schema), answers, out)
    write_part(ev, src, 1, parts)
    result = sm.streaming_trust_by_role(spark, stream(spark, src, schema), answers, out)
    ok, why = same_rows(result.collect(), duck_rows(odd_dir, sql.text("streaming_trust_by_role")))
    assert ok, why


def test_incremental_refresh_any_order_and_replay(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/survey_responses.parquet")
    out = tempfile.mkdtemp(prefix="run-inc-")
    batches = [raw.filter(F.pmod(F.col("RESPONSEID"), F.lit(4)) == b) for b in range(4)]
    for bid, b in enumerate([batches[3], batches[1], batches[0], batches[2]]):
        sm.apply_answer_batch(spark, b, bid, out)
    sm.apply_answer_batch(spark, batches[0], 2, out)  # a replayed batch replaces its own contribution
    got = sm.read_marts(spark, out)
    for name in ("trust_by_role", "trust_by_frustration", "trust_by_task"):
        expected = getattr(jobs, name)(spark, sf_small)
        assert got[name].exceptAll(expected).count() == 0, name
        assert expected.exceptAll(got[name]).count() == 0, name


def test_lists_of_a_batch_meet_trust_in_one_join(spark):
    trust, other = TRUST_LEVELS[0][0], TRUST_LEVELS[1][0]
    rows = [
        (1, "Dev", trust, "Other (write in):;x; ", "x;x", None, None, None, "Other"),
        (1, "Dev", None, "x;y", None, "x", None, None, None),
        (2, "Dev", trust, None, ";", None, None, None, "x"),
        (3, None, "Unsure", "x", "x", None, None, None, None),
        (None, "Dev", other, "x", "x", None, None, None, None),
    ]
    staged = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == sm.ID else 'string'}" for c in sm.MART_COLUMNS))
    contributions = sm.batch_contributions(staged)
    plan = contributions._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin\b", plan)) == 1
    first, second, last = (TASK_STATUS_COLUMNS[i][1] for i in (0, 1, -1))
    found = [(r.kind, r.item, r.status, r.n) for r in contributions.filter("kind != 'role'").collect()]
    assert sorted(found, key=str) == sorted([
        ("frustration_cells", "Other", None, 1), ("frustration_cells", "x", None, 1), ("frustration_cells", "y", None, 1),
        ("frustration_bases", None, None, 1), ("task_group_bases", None, None, 2),
        ("task_cells", "x", first, 1), ("task_cells", "x", second, 1), ("task_cells", "x", last, 1), ("task_cells", "Other", last, 1),
        ("task_item_bases", "x", None, 2), ("task_item_bases", "Other", None, 1),
    ], key=str)


@pytest.mark.parametrize(
    "name",
    ["deduplicated_events", "response_status_upsert", "completed_responses_stream", "daily_completions_windowed",
     "streaming_trust_by_role"],
)
def test_job_resumes_on_a_log_that_gains_part_files(spark, odd_dir, name):
    folder = tempfile.mkdtemp(prefix="run-log-")
    log = spark.read.parquet(f"{odd_dir}/response_events.parquet")
    spark.read.parquet(f"{odd_dir}/survey_responses.parquet").write.parquet(f"{folder}/survey_responses.parquet")
    early = F.pmod(F.col("event_id"), F.lit(2)) == 0
    log.filter(early).write.parquet(f"{folder}/response_events.parquet")
    job = getattr(jobs, name)
    first = len(job(spark, folder).collect())
    log.filter(~F.coalesce(early, F.lit(False))).write.mode("append").parquet(f"{folder}/response_events.parquet")
    result = job(spark, folder).collect()
    ok, why = same_rows(result, duck_rows(odd_dir, sql.text(name)))
    assert ok and first <= len(result), why
    # Progress is kept in one place: the second call read the added files as a second batch.
    progress = spark.read.text(f"{jobs.run_folder(spark, folder, name)}/_checkpoint/commits/1")
    assert progress.count() > 0


@pytest.mark.parametrize("name", ["deduplicated_events", "daily_completions_windowed"])
def test_job_starts_over_when_the_log_is_replaced(spark, odd_dir, name):
    folder = tempfile.mkdtemp(prefix="run-log-")
    log, job = spark.read.parquet(f"{odd_dir}/response_events.parquet"), getattr(jobs, name)
    for part in (F.col("event_id") % 3 == 0, F.col("event_id") % 3 == 1, F.lit(True)):
        log.where(part).write.mode("overwrite").parquet(f"{folder}/response_events.parquet")
        result = job(spark, folder).collect()
    ok, why = same_rows(result, duck_rows(odd_dir, sql.text(name)))
    assert ok, why
    assert sorted(job(spark, folder).collect(), key=str) == sorted(result, key=str)


def test_a_file_changed_in_place_is_noticed(spark):
    base = tempfile.mkdtemp(prefix="run-inputs-")
    schema = "path string, length long, modificationTime timestamp"
    times = [datetime.datetime(2026, 1, day) for day in (1, 2)]

    def folder(*files):
        return progress_folder(spark, spark.createDataFrame(files, schema), base).removeprefix(base)

    one, two = ("a", 5, times[0]), ("b", 5, times[0])
    assert [folder(one), folder(one), folder(one, two), folder(two, one)] == [""] * 4
    assert [folder(one, ("b", 5, times[1])), folder(one, ("b", 5, times[1]))] == ["/start=1"] * 2
    assert [folder(one), folder(one, two), folder(one, ("b", 6, times[0]))] == ["/start=2", "/start=2", "/start=3"]


def test_only_a_missing_path_counts_as_no_state(spark):
    schema = "n long"
    folder = tempfile.mkdtemp(prefix="run-state-")
    parsed = spark.createDataFrame([], schema).schema
    assert stored_rows(spark, f"{folder}/none", parsed).count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        stored_rows(spark, "nosuchscheme://host/state", parsed)
