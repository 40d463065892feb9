"""The 67 data checks on the staged view, the long tables and the marts.

Each check returns the violating rows (empty means pass).  The declared column
checks (not null, unique, accepted values, relationships) are fused into one
aggregation per model; the written checks are separate plans.  ``run_checks``
runs them all and reports one failing-row count per check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share
from tallyframe.operators.checks import any_rule, check_grain, check_relationship, check_rows
from tallyframe.operators.clean import substantive_expr
from tallyframe.operators.compare import keyed_diff, symmetric_diff
from tallyframe.operators.tabulate import spread_join
from tallyframe.plans import long as long_models
from tallyframe.plans import marts as mart_models
from tallyframe.plans.rebuilds import rebuild_frustrations_long, rebuild_trust_by_task
from tallyframe.plans.schema import (
    FRUSTRATION_LABELS,
    NON_FRUSTRATIONS,
    PURCHASE_INFLUENCE_LABELS,
    TASK_STATUS_COLUMNS,
    TECHNOLOGY_SELECTION_CONTEXTS,
    TRUST_LEVELS,
)

TRUST_LABELS = [label for label, _ in TRUST_LEVELS]
STATUS_LABELS = [label for _, label, _ in TASK_STATUS_COLUMNS]
ORDERS_1_TO_5 = [1, 2, 3, 4, 5]


@dataclass
class Models:
    """The six built models, by their published names."""

    stage_responses: DataFrame
    frustrations_long: DataFrame
    tasks_long: DataFrame
    trust_by_role: DataFrame
    trust_by_frustration: DataFrame
    trust_by_task: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "stage_responses": self.stage_responses,
            "frustrations_long": self.frustrations_long,
            "tasks_long": self.tasks_long,
            "trust_by_role": self.trust_by_role,
            "trust_by_frustration": self.trust_by_frustration,
            "trust_by_task": self.trust_by_task,
        }


def build_models(staged: DataFrame) -> Models:
    """All six models, lazily, from the staged view."""
    fl = long_models.frustrations_long(staged)
    tl = long_models.tasks_long(staged)
    return Models(
        stage_responses=staged,
        frustrations_long=fl,
        tasks_long=tl,
        trust_by_role=mart_models.trust_by_role(staged),
        trust_by_frustration=mart_models.trust_by_frustration(staged, fl),
        trust_by_task=mart_models.trust_by_task(staged, tl),
    )


# --- declared column checks -------------------------------------------------

def not_null_columns(models: Models) -> dict[str, list[str]]:
    """Checked columns per model: the staged id and every long / mart column but the rank."""
    out = {"stage_responses": ["response_id"]}
    for name, df in models.by_name().items():
        if name != "stage_responses":
            out[name] = [c for c in df.columns if c != "frustration_rank_within_trust"]
    return out


ACCEPTED_VALUES: dict[str, dict[str, list]] = {
    "stage_responses": {
        "purchase_influence": list(PURCHASE_INFLUENCE_LABELS),
        "technology_selection_context": list(TECHNOLOGY_SELECTION_CONTEXTS),
        "ai_trust_level": TRUST_LABELS,
    },
    "frustrations_long": {
        "ai_frustration": list(FRUSTRATION_LABELS),
        "source_selection_count": [1],
    },
    "tasks_long": {"ai_task_status": STATUS_LABELS, "ai_task_status_order": ORDERS_1_TO_5},
    "trust_by_role": {"ai_trust_level": TRUST_LABELS, "ai_trust_order": ORDERS_1_TO_5},
    "trust_by_frustration": {
        "ai_trust_level": TRUST_LABELS,
        "ai_trust_order": ORDERS_1_TO_5,
        "is_actual_frustration": [True, False],
    },
    "trust_by_task": {
        "ai_trust_level": TRUST_LABELS,
        "ai_trust_order": ORDERS_1_TO_5,
        "ai_task_status": STATUS_LABELS,
        "ai_task_status_order": ORDERS_1_TO_5,
    },
}


def _bad_value(c: str, allowed: list) -> Column:
    return F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c).cast("string"))


def not_null_violations(models: Models) -> DataFrame:
    """Null count of each of the 33 checked columns, one aggregation per model; every column listed."""
    frames = []
    for name, cols in not_null_columns(models).items():
        df = models.by_name()[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols])
        frames.append(counts.select(F.lit(name).alias("model"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, frames)


def accepted_value_violations(models: Models) -> DataFrame:
    """Every value outside its allowed list for the 16 declared checks, with its row count."""
    frames = []
    for name, checks in ACCEPTED_VALUES.items():
        df = models.by_name()[name]
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), _bad_value(c, allowed).alias("bad_value")) for c, allowed in checks.items()]
        )
        frames.append(
            df.select(F.inline(pairs)).filter(F.col("bad_value").isNotNull()).select(F.lit(name).alias("model"), "*")
        )
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("model", "column_name", "bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def orphan_long_rows(models: Models) -> DataFrame:
    """Long rows whose non-null respondent id does not occur in the staged view."""
    parent = models.stage_responses.select("response_id")
    return reduce(
        DataFrame.unionByName,
        [
            check_relationship(models.by_name()[m].select("response_id"), "response_id", parent, "response_id")
            .select(F.lit(m).alias("model"), "response_id")
            for m in ("frustrations_long", "tasks_long")
        ],
    )


def duplicate_response_ids(staged: DataFrame) -> DataFrame:
    """Respondent ids occurring on more than one staged row, with the row count."""
    return check_grain(staged.filter(F.col("response_id").isNotNull()), ["response_id"])


# --- written checks ----------------------------------------------------------

def check_frustrations_grain(fl: DataFrame) -> DataFrame:
    return check_grain(fl, ["response_id", "ai_frustration"])


def check_tasks_grain(tl: DataFrame) -> DataFrame:
    return check_grain(tl, ["response_id", "ai_task", "ai_task_status"])


def check_role_mart_grain(m: DataFrame) -> DataFrame:
    return check_grain(m, ["developer_role", "ai_trust_level"])


def check_frustration_mart_grain(m: DataFrame) -> DataFrame:
    return check_grain(m, ["ai_trust_level", "ai_frustration"])


def check_task_mart_grain(m: DataFrame) -> DataFrame:
    return check_grain(m, ["ai_trust_level", "ai_task", "ai_task_status"])


def check_single_status(tl: DataFrame) -> DataFrame:
    """(respondent, task) pairs carrying more than one distinct status."""
    return (
        tl.groupBy("response_id", "ai_task")
        .agg(F.count_distinct("ai_task_status").alias("status_count"))
        .filter(F.col("status_count") > 1)
    )


def check_frustrations_reconcile(spark: SparkSession, staged: DataFrame, fl: DataFrame) -> DataFrame:
    """Missing, extra and mismatched long frustration rows against an independent rebuild."""
    expected = rebuild_frustrations_long(spark, staged)
    return keyed_diff(
        expected, fl, ["response_id", "ai_frustration"], ["frustration_position", "source_selection_count"]
    ).select(
        "response_id", "ai_frustration", "expected_frustration_position", "actual_frustration_position",
        "expected_source_selection_count", "actual_source_selection_count",
    )


def check_complete_distribution(m: DataFrame) -> DataFrame:
    """Roles without five trust rows, whose counts miss the base, or whose shares miss 1 by over 0.001."""
    g = m.groupBy("developer_role").agg(
        F.count(F.lit(1)).alias("trust_level_row_count"),
        F.sum("respondent_count").cast("long").alias("summed_respondent_count"),
        F.max("role_respondent_count").cast("long").alias("role_respondent_count"),
        F.sum("respondent_share_within_role").cast("double").alias("summed_share"),
    )
    return check_rows(
        g,
        [
            F.col("trust_level_row_count") != 5,
            F.col("summed_respondent_count") != F.col("role_respondent_count"),
            F.abs(F.col("summed_share") - 1) > 0.001,
        ],
    )


def check_flag_and_rank(m: DataFrame) -> DataFrame:
    """Mart rows whose flag or dense rank differs from an independent recomputation."""
    base = m.select(
        "ai_trust_level", "ai_frustration", "respondent_count", "is_actual_frustration",
        "frustration_rank_within_trust",
        substantive_expr(F.col("ai_frustration"), NON_FRUSTRATIONS).alias("expected_is_actual_frustration"),
    )
    # Number the distinct counts of the expected-true rows from the largest down; a missing count comes last.
    base = base.withColumn("_n", F.coalesce("respondent_count", F.lit(-1)))
    counts = base.filter("expected_is_actual_frustration").select("ai_trust_level", "_n").distinct()
    order = Window.partitionBy("ai_trust_level").orderBy(F.col("_n").desc())
    numbered = counts.withColumn("_expected_rank", F.row_number().over(order))
    j = spread_join(base, numbered, ["ai_trust_level", "_n"], "left").withColumn(
        "expected_frustration_rank_within_trust",
        F.when(F.col("expected_is_actual_frustration"), F.col("_expected_rank")).cast("int"),
    )
    flag, eflag = F.col("is_actual_frustration"), F.col("expected_is_actual_frustration")
    rank, erank = F.col("frustration_rank_within_trust"), F.col("expected_frustration_rank_within_trust")
    return check_rows(
        j,
        [
            flag.isNull(),
            flag != eflag,
            eflag & rank.isNull(),
            eflag & (rank != erank),
            ~eflag & rank.isNotNull(),
        ],
        [
            "ai_trust_level", "ai_frustration", "respondent_count", "is_actual_frustration",
            "expected_is_actual_frustration", "frustration_rank_within_trust",
            "expected_frustration_rank_within_trust",
        ],
    )


def check_status_shares(m: DataFrame) -> DataFrame:
    """(trust, task) groups whose base varies, whose counts miss it, or whose shares miss 1 by over 0.0005."""
    g = m.groupBy("ai_trust_level", "ai_task").agg(
        F.sum("respondent_count").cast("long").alias("summed_status_respondent_count"),
        F.min("trust_task_respondent_count").cast("long").alias("minimum_task_denominator"),
        F.max("trust_task_respondent_count").cast("long").alias("maximum_task_denominator"),
        F.sum("respondent_share_within_trust_task").cast("double").alias("summed_status_share"),
    )
    return check_rows(
        g,
        [
            F.col("minimum_task_denominator") != F.col("maximum_task_denominator"),
            F.col("summed_status_respondent_count") != F.col("maximum_task_denominator"),
            F.abs(F.col("summed_status_share") - 1) > 0.0005,
        ],
    )


def _outside_unit(c: Column) -> Column:
    return (c < 0) | (c > 1)


def frustration_share_rules(m: DataFrame) -> list[Column]:
    """Row rules of the frustration mart: each is true on a violating row."""
    n, d, s = F.col("respondent_count"), F.col("trust_group_respondent_count"), F.col("respondent_share_within_trust")
    return [
        n.isNull(), d.isNull(), s.isNull(), n <= 0, d <= 0, n > d, _outside_unit(s),
        F.abs(s.cast("double") - half_up_share(n, d)) > 0.00001,
    ]


def check_frustration_shares(m: DataFrame) -> DataFrame:
    return check_rows(
        m, frustration_share_rules(m),
        ["ai_trust_level", "ai_frustration", "respondent_count", "trust_group_respondent_count", "respondent_share_within_trust"],
    )


def task_metric_rules(m: DataFrame) -> list[Column]:
    """Row rules of the task mart on counts, bases and share formulas (a rule on a null does not fire)."""
    n, tb, gb = F.col("respondent_count"), F.col("trust_task_respondent_count"), F.col("trust_group_respondent_count")
    s1, s2 = F.col("respondent_share_within_trust"), F.col("respondent_share_within_trust_task")
    return [
        n < 0, tb <= 0, gb <= 0, n > tb, tb > gb, _outside_unit(s1), _outside_unit(s2),
        F.abs(s1 - half_up_share(n, gb)) > 0.00005,
        F.abs(s2 - half_up_share(n, tb)) > 0.00005,
    ]


def check_task_metrics(m: DataFrame) -> DataFrame:
    return check_rows(
        m, task_metric_rules(m),
        ["ai_trust_level", "ai_task", "ai_task_status", "respondent_count", "trust_task_respondent_count",
         "trust_group_respondent_count", "respondent_share_within_trust", "respondent_share_within_trust_task"],
    )


def task_share_bound_rules(m: DataFrame) -> list[Column]:
    s1, s2 = F.col("respondent_share_within_trust"), F.col("respondent_share_within_trust_task")
    return [s1.isNotNull() & _outside_unit(s1), s2.isNotNull() & _outside_unit(s2)]


def check_task_share_bounds(m: DataFrame) -> DataFrame:
    return check_rows(
        m, task_share_bound_rules(m),
        ["ai_trust_level", "ai_task", "ai_task_status", "respondent_share_within_trust", "respondent_share_within_trust_task"],
    )


def role_share_bound_rules(m: DataFrame) -> list[Column]:
    s = F.col("respondent_share_within_role")
    return [s.isNull(), _outside_unit(s)]


def check_role_share_bounds(m: DataFrame) -> DataFrame:
    return check_rows(m, role_share_bound_rules(m), ["developer_role", "ai_trust_level", "respondent_share_within_role"])


# Row-rule checks by model: they are counted inside the model's one declared-checks aggregation.
ROW_RULE_CHECKS = {
    "trust_by_frustration": [("check_frustration_shares", frustration_share_rules)],
    "trust_by_task": [("check_task_metrics", task_metric_rules), ("check_task_share_bounds", task_share_bound_rules)],
    "trust_by_role": [("check_role_share_bounds", role_share_bound_rules)],
}


def check_task_mart_reconcile(spark: SparkSession, staged: DataFrame, m: DataFrame) -> DataFrame:
    """Distinct rows missing from or unexpected in the task mart, against an independent rebuild."""
    expected = rebuild_trust_by_task(spark, staged)
    return symmetric_diff(expected, m.select(*expected.columns))


def written_checks(spark: SparkSession, models: Models) -> list[tuple[str, str, DataFrame]]:
    """(model, check name, violating rows) for the 15 written checks."""
    s, fl, tl = models.stage_responses, models.frustrations_long, models.tasks_long
    role, fr, task = models.trust_by_role, models.trust_by_frustration, models.trust_by_task
    return [
        ("frustrations_long", "check_frustrations_grain", check_frustrations_grain(fl)),
        ("tasks_long", "check_tasks_grain", check_tasks_grain(tl)),
        ("trust_by_role", "check_role_mart_grain", check_role_mart_grain(role)),
        ("trust_by_frustration", "check_frustration_mart_grain", check_frustration_mart_grain(fr)),
        ("trust_by_task", "check_task_mart_grain", check_task_mart_grain(task)),
        ("tasks_long", "check_single_status", check_single_status(tl)),
        ("frustrations_long", "check_frustrations_reconcile", check_frustrations_reconcile(spark, s, fl)),
        ("trust_by_role", "check_complete_distribution", check_complete_distribution(role)),
        ("trust_by_frustration", "check_flag_and_rank", check_flag_and_rank(fr)),
        ("trust_by_task", "check_status_shares", check_status_shares(task)),
        ("trust_by_frustration", "check_frustration_shares", check_frustration_shares(fr)),
        ("trust_by_task", "check_task_metrics", check_task_metrics(task)),
        ("trust_by_task", "check_task_share_bounds", check_task_share_bounds(task)),
        ("trust_by_role", "check_role_share_bounds", check_role_share_bounds(role)),
        ("trust_by_task", "check_task_mart_reconcile", check_task_mart_reconcile(spark, s, task)),
    ]


def check_plans(spark: SparkSession, models: Models) -> list[tuple[str, str, DataFrame]]:
    """(model, check, one-row DataFrame with ``failing_rows``) for each of the 67 checks.

    The declared column checks of one model share one aggregation, which is
    returned once under the pseudo check name ``*declared*`` with one column per check.
    """
    out = []
    nn = not_null_columns(models)
    for name, df in models.by_name().items():
        rules: dict[str, Column] = {}
        for c in nn.get(name, []):
            rules[f"not_null:{c}"] = F.count_if(F.col(c).isNull())
        for c, allowed in ACCEPTED_VALUES.get(name, {}).items():
            rules[f"accepted_values:{c}"] = F.count_distinct(_bad_value(c, allowed))
        for check, rule_fn in ROW_RULE_CHECKS.get(name, []):
            rules[check] = F.count_if(any_rule(rule_fn(df)))
        out.append((name, "*declared*", df.agg(*[e.cast("long").alias(k) for k, e in rules.items()])))
    out.append(("stage_responses", "unique:response_id", duplicate_response_ids(models.stage_responses)))
    parent = models.stage_responses.select("response_id")
    for m in ("frustrations_long", "tasks_long"):
        child = models.by_name()[m].select("response_id")
        out.append((m, "relationships:response_id", check_relationship(child, "response_id", parent, "response_id")))
    fused = {check for checks in ROW_RULE_CHECKS.values() for check, _ in checks}
    out.extend(c for c in written_checks(spark, models) if c[1] not in fused)
    return out


def run_checks(spark: SparkSession, models: Models, parallel_jobs: int = 8) -> DataFrame:
    """Run the 67 checks as separate jobs, as a test runner does, and report the failing-row counts.

    Each check is a distributed job over the (ideally persisted) models and only
    its count comes back.  Up to ``parallel_jobs`` checks are submitted at once
    from separate threads so the cluster's scheduler can overlap them.
    """
    from concurrent.futures import ThreadPoolExecutor

    plans = check_plans(spark, models)

    def run(item):
        model, check, df = item
        if check == "*declared*":
            r = df.first().asDict()
            return [(model, k, int(v)) for k, v in r.items()]
        return [(model, check, int(df.count()))]

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        results = list(pool.map(run, plans))
    rows = [row for part in results for row in part]
    return spark.createDataFrame(rows, "model string, check string, failing_rows bigint")
