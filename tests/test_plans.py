"""Plan properties: scans read only the columns a job needs, and no Python runs per row."""

import re

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.tabulate import spread_join
from tallyframe.plans import associations, build, jobs, rebuilds, technology
from tallyframe.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_role_mart_scans_three_columns(spark, sf_small):
    plan = plan_text(jobs.role_mart(spark, sf_small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        assert "AIFRUSTRATION" not in line and "AIEXPLAIN" not in line
        assert "DEVTYPE" in line and "AIACC" in line


def test_marts_run_without_python_workers(spark, sf_small):
    for job in (jobs.role_mart, jobs.frustration_mart, jobs.task_mart, jobs.frustrations_long):
        plan = plan_text(job(spark, sf_small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_role_mart_needs_no_join(spark, sf_small):
    plan = plan_text(jobs.role_mart(spark, sf_small))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_respondents_are_not_sent_to_every_executor(spark, sf_small):
    for job in (jobs.frustration_mart, jobs.check_flag_and_rank, jobs.task_mart, jobs.not_null_violations, jobs.orphan_long_rows):
        joins = [line for line in plan_text(job(spark, sf_small)).splitlines() if "HashJoin" in line or "MergeJoin" in line]
        assert joins and not [line for line in joins if "Broadcast" in line and "response_id" in line]


def test_rebuilt_task_mart_merges_respondents(spark, sf_small):
    plan = plan_text(rebuilds.rebuild_trust_by_task(spark, jobs.staged(spark, sf_small, jobs.TASK_MART_INPUT)))
    joins = [line for line in plan.splitlines() if "HashJoin" in line or "MergeJoin" in line]
    assert joins and not [line for line in joins if "Broadcast" in line and "response_id" in line]


def test_counts_hold_no_table_of_ids_per_group(spark, sf_small):
    for job, group in ((jobs.task_mart, "_level"), (jobs.rank_top_choice, "rank_group")):
        keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan_text(job(spark, sf_small)))
        assert keys and not [k for k in keys if re.search(rf"\b{group}#", k) and re.search("response_?id", k, re.IGNORECASE)]


def test_lists_are_shuffled_whole(spark, sf_small):
    for job in (jobs.technology_usage_long, jobs.multiselect_option_counts):
        shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan_text(job(spark, sf_small)))
        by_id = [keys for keys in shuffles if re.search("response_?id", keys, re.IGNORECASE)]
        assert by_id and all(keys.count("#") == 1 for keys in by_id)


def test_admiration_holds_one_number_per_respondent_and_technology(spark):
    rows = [
        (1, "A", "have", "x"), (1, "A", "have", "x"), (1, "A", "admired", "x"), (1, "A", "want", "y"), (2, "A", "admired", "x"),
        (2, "A", "want", "x"), (2, "A", "want", "y"), (None, "A", "have", "x"), (None, "A", "admired", "x"), (3, "B", "admired", "x"),
    ]
    usage = spark.createDataFrame(rows, "response_id long, category string, relation string, technology string")
    result = technology.technology_admiration(usage)
    assert {tuple(row) for row in result.collect()} == {("A", "x", 2, 1, 2, 1.0, 0.5), ("A", "y", 0, 2, 0, None, 1.0), ("B", "x", 0, 0, 0, None, None)}
    held = re.findall(r"Aggregate\(keys=\[([^\]]*response_id[^\]]*)\], functions=\[([^\]]*)\]", plan_text(result))
    assert held and all(keys.count("#") == 3 and functions.count("#") == 1 for keys, functions in held)


def test_pairs_are_formed_without_comparing_items(spark):
    lists = spark.createDataFrame([(["a", "b", "c"],), (["b", "c"],)], "items array<string>")
    pairs = technology._pair_counts(lists)
    assert "lambdafunction" not in plan_text(pairs)
    assert {(r.a, r.b): r.both for r in pairs.collect()} == {
        ("a", "a"): 1, ("a", "b"): 1, ("a", "c"): 1, ("b", "b"): 2, ("b", "c"): 2, ("c", "c"): 2,
    }


def test_regression_has_no_task_per_shuffle_partition(spark, monkeypatch):
    parts = []

    def fit(learner, rows):
        parts.append(rows.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(associations.LogisticRegression, "fit", fit)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        people = spark.range(400).select(
            (F.col("id") + 1).alias("RESPONSEID"), F.when(F.col("id") % 2 == 0, "Highly trust").otherwise("Highly distrust").alias("AIACC"),
            F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("Q"),
        )
        with pytest.raises(InterruptedError):
            associations.adjusted_trust_effects(people.groupBy("RESPONSEID").agg(F.min("AIACC").alias("AIACC"), F.min("Q").alias("Q")), ["Q"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts[0] < 300


def test_models_are_published_by_name(spark, sf_small):
    published = {
        "trust_by_role": jobs.trust_by_role,
        "trust_by_frustration": jobs.trust_by_frustration,
        "trust_by_task": jobs.trust_by_task,
        "frustrations_long": jobs.frustrations_long,
        "tasks_long": jobs.tasks_long,
    }
    for name, job in published.items():
        rows = job(spark, sf_small).count()
        job(spark, sf_small)
        assert rows > 0 and spark.table(name).count() == rows


def test_small_side_of_a_spread_join_stays_off_the_driver(spark):
    cells = spark.range(100).selectExpr("id % 5 as level", "id as cell")
    joined = spread_join(cells, cells.groupBy("level").count(), ["level"])
    assert {tuple(row) for row in joined.collect()} == {(cell % 5, cell, 20) for cell in range(100)}
    assert "SortMergeJoin" in plan_text(joined) and "Broadcast" not in plan_text(joined)


def test_checks_scan_stored_models(spark, sf_small, tmp_path):
    models = build.stored_models(read_table(spark, sf_small, "survey_responses"), str(tmp_path))
    try:
        for name, model in models.by_name().items():
            assert ("InMemoryTableScan" in plan_text(model)) == (name == "stage_responses"), name
    finally:
        models.stage_responses.unpersist()
