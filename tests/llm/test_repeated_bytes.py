"""Removal of repeated byte strings against a plain version, and the suffix order behind it."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import repeated_bytes
from tallyframe.llm.suffix_sort import suffix_order


def plain_removal(rows):
    """{(id, text): (bytes, removed, spans, digest of the rest)}"""
    lowest = {}
    for key, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            window = data[at : at + 50]
            lowest[window] = min(key, lowest.get(window, key))
    found = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if lowest[data[at : at + 50]] < key:
                gone[at : at + 50] = [True] * 50
        spans = sum(now and not before for before, now in zip([False, *gone], gone, strict=False))
        kept = bytes(b for b, out in zip(data, gone, strict=True) if not out)
        found[key, text] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("block", [1, 8 << 20])
def test_removal_matches_a_plain_version(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block)
    picks = random.Random(6)
    pool = ["".join(picks.choice("abcdé ") for _ in range(200)) for _ in range(6)] + ["x" * 180, "ab" * 90]
    rows = [(k, "".join(text[(a := picks.randrange(150)) : a + picks.randrange(20, 120)] for text in picks.choices(pool, k=4))) for k in range(60)]
    rows += [(70, None), (71, ""), (72, pool[0][:49]), (73, pool[0]), (74, pool[0]), (-5, pool[0]), (75, "x" * 3_000), (76, "x" * 60), (77, "é" * 40)]
    rows += [(74, pool[0]), (3, pool[1])]
    frame = spark.createDataFrame([(k, t, 0, 1) for k, t in rows], "doc_id long, text string, row int, anchor int").repartition(4)
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = repeated_bytes.deduplicated_documents(spark, str(tmp_path)).collect()
    wanted = plain_removal(rows)
    assert sorted(tuple(r) for r in found) == sorted((key, *wanted[key, text]) for key, text in rows)


def test_nothing_is_removed_from_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.repeated_bytes(none).count() == 0


def test_whole_texts_are_shuffled_once(spark, capsys):
    text = F.concat(F.sha2(F.expr("string(id)"), 256), F.lit("the same passage stands at the end of every one of these texts"))
    docs = spark.range(200).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = repeated_bytes.repeated_bytes(docs)
    found.collect()
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "REPARTITION_BY_COL" in line and "hashpartitioning(id#" in line]
    assert len(shuffles) == 3
    assert sum("ReusedExchange" not in line for line in shuffles) == 1


def test_suffix_order_matches_plain_sorting():
    picks = np.random.default_rng(1)
    for _ in range(200):
        data = picks.integers(97, 98 + picks.integers(1, 4), picks.integers(0, 60)).astype(np.uint8)
        text = data.tobytes()
        assert suffix_order(data, 64).tolist() == sorted(range(len(text)), key=lambda at: text[at:])
