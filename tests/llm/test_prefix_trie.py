"""The conversation trie against a plain Python version on small, awkward conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from tallyframe.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows, leaves, saved = set(), {}, {}
    for own in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == own]
        leaves[own] = sum(leaves[n] for n in children) or 1
        saved[own] = sum(saved[n] for n in children) + (len(members[own]) - 1) * (len(own[-1][1]) if own else 0)
        ends = ",".join(str(c) for c in sorted(members[own]) if len(said[c]) == len(own))
        parent = min(members[own[:-1]]) if own else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[own]), len(own), parent, len(members[own]), len(children), leaves[own], saved[own], digest))
    return rows


def test_trie_matches_a_plain_version_over_several_bands(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BAND", 2)
    monkeypatch.setattr(prefix_trie, "HOT_SHARE", 3)
    # Made-up turns.
    picks = random.Random(4)
    said = {c: [(picks.choice(["user", "assistant"]), picks.choice(["hi", "é🙂"])) for _ in range(picks.randrange(12))] for c in range(60)}
    said |= {100: [], 101: said[3], 102: [("", ""), ("user", "long " * 5_000)], -7: [("user", "hi")] * 30}
    rows = [(c, t if t else None, r or None, x or None, "extra") for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "extra")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*said, 100, None]], "conv_id long")
    found = prefix_trie.trie_digests(turns, ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(said)


def test_trie_of_nothing_and_of_silent_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.trie_digests(none, none.select("conv_id")).count() == 0
    ids = spark.range(3).select(F.col("id").alias("conv_id"))
    assert {tuple(r) for r in prefix_trie.trie_digests(none, ids).collect()} == plain_trie({0: [], 1: [], 2: []})
