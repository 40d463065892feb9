"""Which answers go with trusting AI: option by option, and with all other answers held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share
from tallyframe.functions.text import list_tokens
from tallyframe.plans.respondents import TRUST_LABELS

TRUST = "AIACC"
TRUSTING = ("Highly trust", "Somewhat trust")

#: Answers of fewer respondents share one category, and the pull of each effect towards none.
MIN_RESPONDENTS, PENALTY = 30, 0.001


def trust_association_scan(people: DataFrame, single: list[str], multiple: list[str], options: DataFrame) -> DataFrame:
    """Per offered option: how many chose it, how many of them trust AI, and the same for the others who answered.

    ``people`` has one row per respondent with the trust answer and the questions ``single`` and ``multiple``
    (lists parted by semicolons). All options are counted in one pass over the answers. ``z_score`` is the
    difference of the two shares in standard errors; it is null where nobody, or everybody, trusts.
    """

    def tokens(question: str):
        if question in single:
            return F.array(question)
        return F.array_distinct(F.filter(F.transform(list_tokens(question), lambda token: F.trim(token)), lambda token: token != ""))

    # The label null stands for having answered at all.
    cells = F.array(
        *(F.struct(F.lit(q).alias("column_name"), F.when(F.col(q).isNotNull(), F.concat(F.array(F.lit(None).cast("string")), tokens(q))).alias("labels")) for q in [*single, *multiple])
    )
    trusting = F.col(TRUST).isin(*TRUSTING).cast("long").alias("trusting")
    rows = people.where(F.col(TRUST).isin(*TRUST_LABELS)).select(trusting, F.inline(cells)).where("labels is not null")
    counts = rows.select("column_name", "trusting", F.explode("labels").alias("option_label")).groupBy("column_name", "option_label")
    counts = counts.agg(F.count("*").alias("n"), F.sum("trusting").alias("t"))
    answered = counts.where("option_label is null").select("column_name", F.col("n").alias("all_n"), F.col("t").alias("all_t"))
    offered = options.where(F.col("column_name").isin(*single, *multiple)).select("column_name", "option_label").distinct()
    both = offered.join(counts, ["column_name", "option_label"], "left").join(answered, "column_name", "left")
    both = both.select("column_name", "option_label", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "t", "all_n", "all_t")))
    n1, t1, n2, t2 = F.col("n"), F.col("t"), F.col("all_n") - F.col("n"), F.col("all_t") - F.col("t")
    p = F.try_divide(F.col("all_t").cast("double"), F.col("all_n").cast("double"))
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1.cast("double")) + F.try_divide(F.lit(1.0), n2.cast("double"))))
    difference = F.try_divide(t1.cast("double"), n1.cast("double")) - F.try_divide(t2.cast("double"), n2.cast("double"))
    return both.select(
        "column_name",
        "option_label",
        n1.alias("chooser_count"),
        n2.alias("other_count"),
        half_up_share(t1, n1).alias("chooser_trust_share"),
        half_up_share(t2, n2).alias("other_trust_share"),
        F.round(F.try_divide(difference, spread), 4).alias("z_score"),
    )


def adjusted_trust_effects(people: DataFrame, questions: list[str]) -> DataFrame:
    """How each answer changes the odds of trusting AI when all other answers stay the same.

    A logistic regression over the categories of all ``questions``; rare and missing answers to a
    question share the category null. Every effect is pulled towards none by ``PENALTY`` times its square.
    """
    rows = people.where(F.col(TRUST).isin(*TRUST_LABELS)).select(F.col(TRUST).isin(*TRUSTING).cast("double").alias("label"), *questions)
    # Stored in few large parts: the regression goes over them hundreds of times, with one task per part.
    rows = rows.checkpoint()
    cells = F.array(*(F.struct(F.lit(q).alias("column_name"), F.col(q).alias("answer")) for q in questions))
    counts = rows.select(F.inline(cells)).groupBy("column_name", "answer").agg(F.count("*").alias("n"))
    often = counts.where((F.col("n") >= MIN_RESPONDENTS) & F.col("answer").isNotNull())
    known = {q: [] for q in questions}
    for row in often.toLocalIterator():
        known[row["column_name"]].append(row["answer"])
    # A leading mark tells answers from the common category.
    coded = rows.select("label", *(F.when(F.col(q).isin(*known[q]), F.concat(F.lit("="), q)).otherwise("other").alias(q) for q in questions))
    if coded.select("label").distinct().count() < 2:
        raise ValueError("all respondents trust AI, or none does: there is nothing to compare")
    indexed, hot = [f"{q}_index" for q in questions], [f"{q}_hot" for q in questions]
    indexer = StringIndexer(inputCols=questions, outputCols=indexed, stringOrderType="alphabetAsc").fit(coded)
    encoder = OneHotEncoder(inputCols=indexed, outputCols=hot, dropLast=False)
    numbered = indexer.transform(coded)
    features = VectorAssembler(inputCols=hot, outputCol="features").transform(encoder.fit(numbered).transform(numbered))
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=1000).fit(features.select("label", "features"))
    names = [(q, label[1:] if label.startswith("=") else None) for q, labels in zip(questions, indexer.labelsArray, strict=True) for label in labels]
    effects = [(q, answer, float(effect)) for (q, answer), effect in zip(names, model.coefficients.toArray(), strict=True)]
    effects = people.sparkSession.createDataFrame(effects, "question string, text string, effect double")
    answer = F.when(F.col("n") >= MIN_RESPONDENTS, F.col("answer"))
    totals = counts.groupBy("column_name", answer.alias("answer")).agg(F.sum("n").alias("respondent_count"))
    same = (F.col("column_name") == F.col("question")) & F.col("answer").eqNullSafe(F.col("text"))
    return totals.join(effects, same).select("column_name", "answer", "respondent_count", F.exp("effect").alias("odds_ratio"))
