"""Published mart values as arithmetic goldens, and the long reshape against a pure-Python model."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share, share_decimal
from tallyframe.plans import long
from tallyframe.plans.staging import stage_responses
from tests.fixtures import raw_frame

# (count, base, share as published) for cells of the frustration mart.
FRUSTRATION_GOLDENS = [
    (3031, 6270, "0.4834"), (56, 6270, "0.0089"), (3339, 6270, "0.5325"), (3123, 6270, "0.4981"),
    (1316, 6270, "0.2099"), (1037, 6270, "0.1654"), (704, 6270, "0.1123"), (189, 945, "0.2000"),
]
# (count, base, share as published) for cells of the role mart.
ROLE_GOLDENS = [(87, 2231, 0.039), (3, 234, 0.0128)]


def test_published_shares(spark):
    df = spark.createDataFrame([(n, d) for n, d, _ in FRUSTRATION_GOLDENS], "n long, d long")
    got = [r.s for r in df.select(share_decimal(F.col("n"), F.col("d")).alias("s")).collect()]
    assert got == [Decimal(s) for _, _, s in FRUSTRATION_GOLDENS]
    df = spark.createDataFrame([(n, d) for n, d, _ in ROLE_GOLDENS], "n long, d long")
    got = [r.s for r in df.select(half_up_share(F.col("n"), F.col("d")).alias("s")).collect()]
    assert got == [s for _, _, s in ROLE_GOLDENS]


def python_frustrations_long(rows):
    out = {}
    for rid, cell in rows:
        if cell is None:
            continue
        c = cell.strip(" ")
        if c in ("", "NA"):
            continue
        for pos, tok in enumerate(c.split(";"), start=1):
            t = tok.strip(" ")
            if t == "":
                continue
            t = "Other" if t == "Other (write in):" else t
            first, n = out.get((rid, t), (pos, 0))
            out[(rid, t)] = (min(first, pos), n + 1)
    return sorted((rid, t, p, n) for (rid, t), (p, n) in out.items())


TOKENS = st.sampled_from(["A", " A", "B ", "", " ", "NA", "Other", "Other (write in):", "Other (write in): x", "a;b"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.lists(TOKENS, max_size=5).map(";".join))),
                min_size=1, max_size=12))
def test_frustrations_long_matches_python(spark, rows):
    raw = raw_frame(spark, [{"RESPONSEID": rid, "AIFRUSTRATION": cell} for rid, cell in rows])
    got = sorted(tuple(r) for r in long.frustrations_long(stage_responses(raw, ["response_id", "ai_frustrations"])).collect())
    assert got == python_frustrations_long(rows)


STATUS_COLUMNS = [
    ("AITOOLCURRENTLYMOSTLYAI", 1), ("AITOOLCURRENTLYPARTIALLYAI", 2), ("AITOOLPLANTOMOSTLYUSEAI", 3),
    ("AITOOLPLANTOPARTIALLYUSEAI", 4), ("AITOOLDONTPLANTOUSEAIFORTHISTASK", 5),
]
TASK_COLS = [
    "ai_tasks_currently_mostly_ai", "ai_tasks_currently_partially_ai", "ai_tasks_plan_to_mostly_use",
    "ai_tasks_plan_to_partially_use", "ai_tasks_do_not_plan_to_use",
]


def python_tasks_long(rows):
    out = {}
    for row in rows:
        rid = row["RESPONSEID"]
        for col, order in STATUS_COLUMNS:
            cell = row.get(col)
            if cell is None or cell.strip(" ") in ("", "NA"):
                continue
            for pos, tok in enumerate(cell.strip(" ").split(";"), start=1):
                t = tok.strip(" ")
                if t == "":
                    continue
                t = "Other" if t == "Other (write in):" else t
                key = (rid, t, order)
                out[key] = min(out.get(key, pos), pos)
    return sorted((rid, t, o, p) for (rid, t, o), p in out.items())


TASK_CELLS = st.one_of(st.none(), st.lists(st.sampled_from(["Docs", " Docs ", "Tests", "", "NA", "Other (write in):"]),
                                           max_size=4).map(";".join))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.fixed_dictionaries({"RESPONSEID": st.integers(1, 3),
                                       **{c: TASK_CELLS for c, _ in STATUS_COLUMNS}}), min_size=1, max_size=8))
def test_tasks_long_matches_python(spark, rows):
    raw = raw_frame(spark, rows)
    got = long.tasks_long(stage_responses(raw, ["response_id", *TASK_COLS]))
    got = sorted((r.response_id, r.ai_task, r.ai_task_status_order, r.task_position) for r in got.collect())
    assert got == python_tasks_long(rows)
