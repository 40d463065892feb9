"""Expression helpers against exact arithmetic and hand-picked texts."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share, share_decimal, to_decimal
from tallyframe.functions.text import clean_text


def exact_half_up(n: int, d: int, scale: int = 4) -> Fraction:
    q = Fraction(n, d) * 10**scale
    return Fraction(int(q + Fraction(1, 2)), 10**scale)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=40))
def test_half_up_share_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_share(F.col("n"), F.col("d")).alias("s"),
                    share_decimal(F.col("n"), F.col("d"), 4, 12).alias("k")).collect()
    for r in got:
        want = exact_half_up(r.n, r.d)
        assert r.s == float(want)
        assert Fraction(r.k) == want


def test_share_ties_round_up_and_zero_base_is_null(spark):
    df = spark.createDataFrame([(57, 800), (1, 32), (50, 101), (3, 0), (0, 7)], "n long, d long")
    got = [r.s for r in df.select(half_up_share(F.col("n"), F.col("d")).alias("s")).collect()]
    assert got == [0.0713, 0.0313, 0.495, None, 0.0]


def test_number_conversion(spark):
    texts = ["7", " 12 ", "2.5", "1e3", "1,000", "1e40", "abc", "NaN", "-1", "120k", "€60000",
             "٣٤", "7 years", "-2.5", "+5", ".5", "NA", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_decimal(clean_text("t"), 38, 0).alias("v")).collect()]
    assert got == [Decimal(7), Decimal(12), Decimal(3), Decimal(1000), None, None, None, None, Decimal(-1),
                   None, None, None, None, Decimal(-3), Decimal(5), Decimal(1), None, None]
    money = [r.v for r in df.select(to_decimal(clean_text("t"), 38, 2).alias("v")).collect()]
    assert money[2] == Decimal("2.50")


def test_cleaning_trims_spaces_only_and_matches_whole_cells(spark):
    texts = [" NA ", "NA", "na", "N/A", "", "   ", "\tx", " a  b ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(clean_text("t").alias("v")).collect()]
    assert got == [None, None, "na", "N/A", None, None, "\tx", "a  b", None]
