"""Exact per-group lower quantiles against a brute-force sort, with one very large group."""

import math
import random

from tallyframe.operators.quantiles import lower_quantile


def brute(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


def test_lower_quantile_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(1, 500)) for _ in range(3000)]          # a third of all rows and more
    rows += [(f"g{i % 40}", rnd.randint(1, 10**6)) for i in range(2500)]
    rows += [("one", 42), ("tie", 5), ("tie", 5), ("tie", 5), ("tie", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    for q in (0.5, 0.9, 0.01, 1.0):
        got = {r.g: (r.out, r._n) for r in lower_quantile(df, "g", "v", q, "out", partitions=7).collect()}
        groups = {}
        for g, v in rows:
            groups.setdefault(g, []).append(v)
        assert set(got) == set(groups)
        for g, vs in groups.items():
            assert got[g] == (brute(vs, q), len(vs)), (g, q)
