"""Merged respondents, quality flags, weights, adjusted effects and copied questionnaires, on made-up answers."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyframe.plans import associations, copies, weighting
from tallyframe.plans.schema import TRUST_LEVELS

LABELS = [label for label, _ in TRUST_LEVELS]
PEOPLE = "RESPONSEID long, AGE string, DEVTYPE string, COUNTRY string, AIACC string"


def made_up_people(n: int = 900) -> list[tuple]:
    picks, rows = random.Random(7), []
    for k in range(n):
        age, role, country = picks.choice(["young", "old", None]), picks.choice(["Dev", "Ops"]), picks.choice(["A", "A", "B"])
        if k % 97 == 0:
            country = f"rare {k}"
        silent = picks.random() < (0.5 if age == "old" else 0.2)
        rows.append((k, age, role, country, picks.choice([None, "Unsure"]) if silent else picks.choice(LABELS)))
    return rows


def category(question: int, rows: list[tuple]):
    counts = Counter(r[question] for r in rows if r[4] in LABELS)
    return lambda row: row[question] if row[question] is not None and counts[row[question]] >= 30 else None


def test_weights_meet_every_total(spark):
    rows = made_up_people()
    found = {r.response_id: r.weight for r in weighting.nonresponse_weights(spark.createDataFrame(rows, PEOPLE)).collect()}
    assert set(found) == {r[0] for r in rows if r[4] in LABELS} and min(found.values()) > 0
    cells = [category(question, rows) for question in (1, 2, 3)]
    for cell in cells:
        wanted, reached = Counter(map(cell, rows)), defaultdict(float)
        for row in rows:
            reached[cell(row)] += found.get(row[0], 0)
        assert all(math.isclose(reached[c], n, rel_tol=1e-8) for c, n in wanted.items())
    # A product of one factor per question: the ratio of two ages is the same in every role and country.
    by_cell = {tuple(cell(row) for cell in cells): found[row[0]] for row in rows if row[0] in found}
    ratios = [by_cell["young", role, country] / by_cell["old", role, country] for role in ("Dev", "Ops") for country in ("A", "B")]
    assert max(ratios) - min(ratios) < 1e-8


def test_impossible_totals_are_refused(spark):
    silent = [(k, "old", "Dev", "A", None) for k in range(40)] + [(k + 40, "young", "Dev", "A", LABELS[0]) for k in range(40)]
    with pytest.raises(weighting.NoWeightsError, match="AGE"):
        weighting.nonresponse_weights(spark.createDataFrame(silent, PEOPLE))
    # Everyone who answered is young and Dev or old and Ops, but the totals of ages and roles differ.
    torn = [(k, *(("young", "Dev") if k % 2 else ("old", "Ops")), "A", LABELS[0]) for k in range(80)]
    torn += [(k + 80, "young", "Ops", "A", None) for k in range(30)]
    with pytest.raises(weighting.NoWeightsError, match="at once"):
        weighting.nonresponse_weights(spark.createDataFrame(torn, PEOPLE))


def test_estimates_and_errors_agree_with_leaving_groups_out(spark):
    rows = [r for r in made_up_people(1_500) if not str(r[3]).startswith("rare")]
    people = spark.createDataFrame(rows, PEOPLE)

    def shares(some: list[tuple]) -> dict:
        weights = {r[0]: 1.0 for r in some if r[4] in LABELS}
        for _ in range(200):
            for question in (1, 2, 3):
                wanted, reached = Counter(r[question] for r in some), defaultdict(float)
                for r in some:
                    reached[r[question]] += weights.get(r[0], 0)
                weights = {r[0]: weights[r[0]] * wanted[r[question]] / reached[r[question]] for r in some if r[0] in weights}
        sums = defaultdict(float)
        for r in some:
            for key in ((r[2], r[4]), r[2]):
                sums[key] += weights.get(r[0], 0)
        return {(role, label): sums[role, label] / sums[role] for role in ("Dev", "Ops") for label in LABELS}

    whole, parts = shares(rows), [shares([r for r in rows if r[0] % 20 != part]) for part in range(20)]
    estimates = weighting.survey_estimates(weighting.nonresponse_weights(people)).collect()
    assert len(estimates) == 10 and all(math.isclose(r.weighted_share, whole[r.developer_role, r.ai_trust_level], rel_tol=1e-7) for r in estimates)
    for r in weighting.survey_estimate_errors(people).collect():
        key = r.developer_role, r.ai_trust_level
        error = math.sqrt(19 / 20 * sum((part[key] - whole[key]) ** 2 for part in parts))
        assert math.isclose(r.weighted_share, whole[key], rel_tol=1e-7) and math.isclose(r.standard_error, error, rel_tol=1e-3)


def test_adjusted_effects_are_the_best_fit(spark):
    rows = made_up_people(700)
    found = associations.adjusted_trust_effects(spark.createDataFrame(rows, PEOPLE), ["AGE", "DEVTYPE", "COUNTRY"]).collect()
    effects = {(r.column_name, r.answer): math.log(r.odds_ratio) for r in found}
    asked = [r for r in rows if r[4] in LABELS]
    cells = [category(question, rows) for question in (1, 2, 3)]
    keys = [[(name, cell(r)) for name, cell in zip(("AGE", "DEVTYPE", "COUNTRY"), cells, strict=True)] for r in asked]
    assert {(r.column_name, r.answer): r.respondent_count for r in found} == Counter(k for own in keys for k in own)
    trusting = [r[4] in associations.TRUSTING for r in asked]
    low, high = -20.0, 20.0
    for _ in range(80):
        constant = (low + high) / 2
        chances = [1 / (1 + math.exp(-constant - sum(effects[k] for k in own))) for own in keys]
        low, high = (constant, high) if sum(chances) < sum(trusting) else (low, constant)
    for key, effect in effects.items():
        slope = sum(p - y for p, y, own in zip(chances, trusting, keys, strict=True) if key in own) / len(asked)
        assert abs(slope + 2 * 0.001 * effect) < 1e-6
    with pytest.raises(ValueError, match="nothing to compare"):
        associations.adjusted_trust_effects(spark.createDataFrame([r for r in rows if r[4] == LABELS[0]], PEOPLE), ["AGE"])


def test_copied_questionnaires_are_found(spark):
    picks, columns = random.Random(3), [f"q{k}" for k in range(80)]
    sheets = [[str(picks.randrange(4)) for _ in columns] for _ in range(60)]
    rows = [(k, *sheet) for k, sheet in enumerate(sheets)]
    for k, sheet in enumerate(sheets * 2):
        copy = list(sheet)
        for at in picks.sample(range(80), picks.randrange(14)):
            copy[at] = picks.choice(["NA", " ", "other"])
        rows.append((100 + k, *copy))
    rows += [(500, *sheets[0]), (500, *sheets[1]), (501, *sheets[0][:49], *[None] * 31), (502, *sheets[0][:49], *[None] * 31)]
    wanted = {}
    told = [(r[0], {(c, v.strip()) for c, v in enumerate(r[1:]) if v and v.strip() not in ("", "NA")}) for r in rows]
    for a, own in told:
        for b, other in told:
            alike = len(own & other) / len(own | other)
            if a < b and alike >= 0.8 and min(len(own), len(other)) >= 50:
                wanted[a, b] = max(alike, wanted.get((a, b), 0))
    raw = spark.createDataFrame(rows, "RESPONSEID long, " + ", ".join(f"{c} string" for c in columns))
    found = {(r.response_id_a, r.response_id_b): r.similarity for r in copies.copied_answer_pairs(raw, columns).collect()}
    assert set(found) <= set(wanted) and all(math.isclose(wanted[pair], alike) for pair, alike in found.items())
    assert {pair for pair, alike in wanted.items() if alike == 1} <= set(found) and len(found) >= 0.95 * len(wanted) > 100
