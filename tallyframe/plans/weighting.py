"""Weights that make those who answered the trust question stand for all respondents, and estimates from them.

Respondents fall into cells by their answers to three questions. Spark counts the cells;
the fit needs only these counts, so it works on one small table however many people
took part. The weights are raked: each question in turn scales them to its totals, until
all three hold at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.plans.respondents import TRUST_LABELS
from tallyframe.plans.schema import TRUST_LEVELS

MARGINS = ("AGE", "DEVTYPE", "COUNTRY")
TRUST = "AIACC"

#: Answers of fewer answering respondents share one category.
MIN_ANSWERING = 30
#: Largest relative error of a total, and sweeps after which there is taken to be no solution.
TOLERANCE, SWEEPS = 1e-9, 20_000
#: No weight is taken for positive below this, nor for finite above its inverse.
SMALLEST = 1e-12
#: Different combinations of answers that are fitted at most; more call for coding open answers first.
MAX_CELLS = 5_000_000
#: Groups that are left out in turn to measure the error of an estimate.
ERROR_GROUPS = 20


class NoWeightsError(ValueError):
    """The totals cannot be met by any positive weights."""


def _cells(people: DataFrame, *more: str) -> pd.DataFrame:
    """Respondents by their answers to the three questions, to the trust question and ``more``."""
    level = F.when(F.col(TRUST).isin(*TRUST_LABELS), F.col(TRUST)).alias(TRUST)
    counts = people.select(*MARGINS, level, *more).groupBy(*MARGINS, TRUST, *more).agg(F.count("*").alias("n"))
    found = counts.limit(MAX_CELLS + 1).toPandas()
    if len(found) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(MARGINS)}: code their open answers first")
    return found


def categories(cells: pd.DataFrame) -> list[np.ndarray]:
    """For each question, the category of every cell; 0 is that of missing and rare answers."""
    answering, found = np.where(cells[TRUST].notna(), cells["n"], 0), []
    for question in MARGINS:
        codes, texts = pd.factorize(cells[question])
        often = np.bincount(codes + 1, answering, minlength=len(texts) + 1) >= MIN_ANSWERING
        often[0] = False
        found.append(np.where(often[codes + 1], codes + 1, 0))
    return found


def rake(answering: np.ndarray, everyone: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """Weight of a respondent of each cell, a product of one factor per question.

    In every category, the weights of the ``answering`` respondents add up to ``everyone`` in it. Cells
    where nobody answered have no weight.
    """
    totals = [np.bincount(group, everyone) for group in groups]
    for question, group, total in zip(MARGINS, groups, totals, strict=True):
        if ((total > 0) & (np.bincount(group, answering) == 0)).any():
            raise NoWeightsError(f"a category of {question} has respondents, but none who answered the trust question")
    own = np.flatnonzero(answering)
    counts, groups, weights = answering[own], [group[own] for group in groups], np.ones(len(own))
    for _ in range(SWEEPS):
        worst = 0.0
        for group, total in zip(groups, totals, strict=True):
            factor = total[group] / np.bincount(group, counts * weights, minlength=len(total))[group]
            worst = max(worst, np.abs(factor - 1).max(initial=0.0))
            weights = weights * factor
        # Without a solution some weights grow or shrink without end, or all go in circles.
        if not ((weights > SMALLEST) & (weights < 1 / SMALLEST)).all():
            break
        if worst < TOLERANCE:
            found = np.zeros(len(answering))
            found[own] = weights
            return found
    raise NoWeightsError(f"no positive weights meet the totals of {', '.join(MARGINS)} at once")


def nonresponse_weights(people: DataFrame) -> DataFrame:
    """(response_id, DEVTYPE, ai_trust_level, weight) of everyone who gave one of the five trust levels.

    ``people`` has one row per respondent with RESPONSEID, the three questions and the trust answer. Raises
    ``NoWeightsError`` where no weights exist.
    """
    cells = _cells(people)
    answering = np.where(cells[TRUST].notna(), cells["n"], 0)
    cells["weight"] = rake(answering, cells["n"].to_numpy(), categories(cells))
    per_cell = cells[cells[TRUST].notna()].drop_duplicates(list(MARGINS))
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in per_cell[[*MARGINS, "weight"]].itertuples(index=False)]
    names = [f"cell_{n}" for n in MARGINS]
    table = people.sparkSession.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", weight double")
    same = [F.col(question).eqNullSafe(F.col(name)) for question, name in zip(MARGINS, names, strict=True)]
    weighted = people.where(F.col(TRUST).isin(*TRUST_LABELS)).join(table, same)
    return weighted.select(F.col("RESPONSEID").alias("response_id"), "DEVTYPE", F.col(TRUST).alias("ai_trust_level"), "weight")


def survey_estimates(weighted: DataFrame) -> DataFrame:
    """Weighted distribution of trust within each role: five rows per role, zero-filled."""
    level, weight = F.col("ai_trust_level"), F.col("weight")
    cells = F.array(
        *(
            F.struct(
                F.lit(label).alias("ai_trust_level"),
                F.lit(order).cast("int").alias("ai_trust_order"),
                F.count_if(level == label).alias("respondent_count"),
                F.coalesce(F.sum(F.when(level == label, weight)), F.lit(0.0)).alias("weighted_count"),
            )
            for label, order in TRUST_LEVELS
        )
    )
    roles = weighted.where("DEVTYPE is not null").groupBy(F.col("DEVTYPE").alias("developer_role")).agg(F.sum("weight").alias("total"), cells.alias("cells"))
    return roles.select("developer_role", "total", F.inline("cells")).select(
        "developer_role", "ai_trust_level", "ai_trust_order", "respondent_count", "weighted_count",
        (F.col("weighted_count") / F.col("total")).alias("weighted_share"),
    )


@dataclass
class _Shares:
    """Weighted share of each (role, level) cell of the estimates."""

    role: np.ndarray
    level: np.ndarray
    n_roles: int

    def of(self, weights: np.ndarray) -> np.ndarray:
        own = (self.role >= 0) & (self.level >= 0)
        sums = np.bincount(self.role[own] * len(TRUST_LEVELS) + self.level[own], weights[own], minlength=self.n_roles * len(TRUST_LEVELS))
        sums = sums.reshape(self.n_roles, len(TRUST_LEVELS))
        total = sums.sum(axis=1, keepdims=True)
        return np.divide(sums, total, out=np.full(sums.shape, np.nan), where=total > 0)


def survey_estimate_errors(people: DataFrame) -> DataFrame:
    """The estimates per role with their standard errors, by leaving out one of ``ERROR_GROUPS`` groups at a time.

    Each time the weights are fitted anew to the respondents that are left. A role whose
    weighted respondents are all in one group has no error.
    """
    cells = _cells(people.withColumn("part", F.pmod("RESPONSEID", F.lit(ERROR_GROUPS)).cast("int")), "part")
    groups, everyone, part = categories(cells), cells["n"].to_numpy(), cells["part"].to_numpy()
    answering = np.where(cells[TRUST].notna(), everyone, 0)
    level = cells[TRUST].map({label: at for at, label in enumerate(TRUST_LABELS)}).fillna(-1).astype(int).to_numpy()
    codes, roles = pd.factorize(cells["DEVTYPE"].where(cells[TRUST].notna()))
    shares = _Shares(codes, level, len(roles))

    def estimate(kept: np.ndarray) -> np.ndarray:
        return shares.of(answering * kept * rake(answering * kept, everyone * kept, groups))

    whole, parts = estimate(np.ones(len(cells))), np.unique(part)
    apart = np.array([estimate((part != one).astype(float)) for one in parts]).reshape(len(parts), *whole.shape)
    errors = np.sqrt((len(parts) - 1) / max(len(parts), 1) * ((apart - whole) ** 2).sum(axis=0))
    own = (codes >= 0) & (level >= 0)
    counts = np.bincount(codes[own] * len(TRUST_LEVELS) + level[own], everyone[own], minlength=whole.size).reshape(whole.shape)
    rows = [
        (role, label, order, int(counts[r, k]), float(whole[r, k]), None if np.isnan(errors[r, k]) else round(float(errors[r, k]), 8))
        for r, role in enumerate(roles)
        for k, (label, order) in enumerate(TRUST_LEVELS)
    ]
    names = "developer_role string, ai_trust_level string, ai_trust_order int, respondent_count long, weighted_share double, standard_error double"
    return people.sparkSession.createDataFrame(rows, names)
