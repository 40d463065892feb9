"""Generic operators on small hand-built frames, against brute-force Python."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import checks, clean, compare, reshape, tabulate

LEVELS = [("high", 1), ("mid", 2), ("low", 3)]


def test_split_positions_count_blanks_and_recode(spark):
    df = spark.createDataFrame([(1, "a;; b ;a"), (2, ";"), (3, None), (4, "Other (write in):;Other")],
                               "id long, cell string")
    long = reshape.split_selections(df, ["id"], "cell", recode={"Other (write in):": "Other"})
    got = sorted(tuple(r) for r in long.collect())
    assert got == [(1, "a", 1), (1, "a", 4), (1, "b", 3), (4, "Other", 1), (4, "Other", 2)]
    collapsed = reshape.collapse_selections(long, ["id", "option"], "position", count="n")
    assert sorted(tuple(r) for r in collapsed.collect()) == [(1, "a", 1, 2), (1, "b", 3, 1), (4, "Other", 1, 2)]


def test_unpivot_matrix_drops_null_cells(spark):
    df = spark.createDataFrame([(1, "x", None), (2, None, "y")], "id long, c1 string, c2 string")
    got = reshape.unpivot_matrix(df, ["id"], [("c1", "first", 1), ("c2", "second", 2)])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "first", 1, "x"), (2, "second", 2, "y")]


def test_grid_fill_and_distribution_agree(spark):
    rows = [(1, "g1", "high"), (2, "g1", "high"), (2, "g1", "low"), (3, "g1", "odd"), (4, "g2", "mid"), (5, None, "mid")]
    df = spark.createDataFrame(rows, "id long, g string, lvl string")
    dist = tabulate.level_distribution(df, "g", "lvl", "id", LEVELS, "g", "lvl", "ord", "n", "base", "share")
    got = {(r.g, r.lvl): (r.n, r.base, r.share) for r in dist.collect()}
    groups = df.filter("g is not null and lvl is not null").groupBy("g").agg(F.count_distinct("id").alias("base"))
    grid = tabulate.complete_grid(groups, LEVELS, "lvl", "ord")
    counts = df.groupBy("g", "lvl").agg(F.count_distinct("id").alias("n"))
    filled = {(r.g, r.lvl): (r.n, r.base) for r in tabulate.fill_zero_counts(grid, counts, ["g", "lvl"], ["n"]).collect()}
    assert {k: v[:2] for k, v in got.items()} == filled
    assert got[("g1", "high")] == (2, 3, 0.6667) and got[("g2", "low")] == (0, 1, 0.0)


def test_dense_rank_both_ways(spark):
    rows = [("t", "a", 5, True), ("t", "b", 5, True), ("t", "c", 3, True), ("t", "d", 9, False), ("u", "a", 1, True)]
    df = spark.createDataFrame(rows, "t string, o string, n long, f boolean")
    r1 = {(r.t, r.o): r.rk for r in tabulate.dense_rank_desc(df, ["t"], "n", "f", "rk").collect()}
    assert r1 == {("t", "a"): 1, ("t", "b"): 1, ("t", "c"): 2, ("t", "d"): None, ("u", "a"): 1}
    plain = F.dense_rank().over(Window.partitionBy("t", "f").orderBy(F.desc("n")))
    assert r1 == {(r.t, r.o): r.rk for r in df.withColumn("rk", F.when(F.col("f"), plain)).collect()}


def test_compare_operators(spark):
    e = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", None)], "k long, v string, p long")
    a = spark.createDataFrame([(1, "a", 1), (2, "b", 5), (4, "d", 1), (3, "c", None), (3, "c", None)], "k long, v string, p long")
    diff = sorted(tuple(r) for r in compare.keyed_diff(e, a, ["k"], ["p"]).collect())
    assert diff == [(2, 2, 5), (4, None, 1)]
    sym = sorted(tuple(r) for r in compare.symmetric_diff(e, a).collect())
    assert sym == [(2, "b", 2, "missing_from_mart"), (2, "b", 5, "unexpected_in_mart"), (4, "d", 1, "unexpected_in_mart")]
    assert sorted(tuple(r) for r in compare.rows_missing(a, e).collect()) == [(2, "b", 5), (4, "d", 1)]
    one = compare.combine_summaries([e.agg(F.count(F.lit(1)).alias("x")), a.agg(F.max("p").alias("y"))])
    assert tuple(one.first()) == (3, 5)


def test_checks_and_counters(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (None, "x", 2), (2, None, 1)], "id long, v string, n long")
    assert [tuple(r) for r in checks.check_unique(df, "id").collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in checks.check_accepted_values(df, "v", ["a", "b"]).collect()) == [("x", 1)]
    parent = spark.createDataFrame([(1,)], "id long")
    assert [r.id for r in checks.check_relationship(df, "id", parent, "id").collect()] == [2]
    assert tuple(tabulate.repeat_totals(df, "n").first()) == (2, 3)
    assert tuple(tabulate.repeat_totals(df.limit(0), "n").first()) == (0, 0)
    counts = tabulate.conditional_counts(df, {"null_id": F.col("id").isNull(), "big": F.col("n") > 1}).first()
    assert (counts.row_count, counts.null_id, counts.big) == (4, 1, 2)
    prof = tabulate.distinct_profile(df, ["id", "v"], where=F.col("n") == 1).first()
    assert (prof.distinct_id, prof.distinct_v) == (2, 1)
    having = tabulate.groups_having(df, [F.col("id")], [F.sum("n").alias("s")], F.col("s") > 2).collect()
    assert [(r.id, r.s) for r in having] == [(1, 4)]


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(" NA ", "2.5", "x"), ("a", "1,000", None)], "a string, b string, c string")
    cleaned = clean.safe_cast(clean.clean_missing(df, ["a", "b"]), {"b": "decimal(38,0)"})
    assert [tuple(r) for r in cleaned.collect()] == [(None, 3, "x"), ("a", None, None)]
    flagged = clean.flag_answered(cleaned, {"any": ["a", "c"]})
    assert [r.any for r in flagged.collect()] == [True, True]
    ordered = clean.encode_ordinal(df, "c", [("x", 1)], "o")
    assert [r.o for r in ordered.collect()] == [1, None]
    sub = clean.flag_substantive(df, "c", ["x"], "f")
    assert [r.f for r in sub.collect()] == [False, True]


def test_respondent_shares_and_rank_eligible(spark):
    rows = [(1, "t1", "a"), (1, "t1", "b"), (2, "t1", "a"), (3, "t2", "a"), (3, "t2", "a")]
    df = spark.createDataFrame(rows, "id long, t string, o string")
    got = {(r.t, r.o): (r.respondent_count, r.base, r.share_of_base)
           for r in tabulate.respondent_shares(df, ["t", "o"], {"base": ["t"]}, "id").collect()}
    assert got == {("t1", "a"): (2, 2, 1.0), ("t1", "b"): (1, 2, 0.5), ("t2", "a"): (1, 1, 1.0)}
    cells = spark.createDataFrame([("t", "a", 5, True), ("t", "b", 7, False), ("t", "c", 5, True), ("t", "d", 2, True)],
                                  "t string, o string, n long, f boolean")
    ranks = {r.o: r.rk for r in tabulate.rank_eligible(cells, ["t"], "n", "f", "rk").collect()}
    assert ranks == {"a": 1, "b": None, "c": 1, "d": 2}


def test_command_line_lists_every_job(capsys):
    from tallyframe.__main__ import job_names, main

    names = job_names()
    assert "trust_by_role" in names and "survey_build" in names and "staged" not in names
    assert main(["list"]) == 0
    assert "trust_by_task" in capsys.readouterr().out
