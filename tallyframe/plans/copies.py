"""Respondents whose whole questionnaires are nearly the same."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import clean_text

SIMILARITY, MIN_ANSWERS = 0.8, 50

#: Keys of a questionnaire and lowest hashes in each. Two of similarity 0.8 share no key with a probability of 0.6%.
KEYS, KEY_HASHES = 45, 10

_FACTORS = np.random.default_rng(20).integers(1, 1 << 62, (2, KEYS * KEY_HASHES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _keys(answers: pa.Array) -> pa.Array:
    """Hashes of a few lowest answers at a time, where each hash orders the answers anew."""
    out = np.zeros((len(answers), KEYS), dtype=np.uint64)
    odd = _FACTORS[1, :KEY_HASHES]
    for row, own in enumerate(answers):
        hashes = own.values.to_numpy().view(np.uint64)
        mixed = hashes[:, None] * _FACTORS[0] + _FACTORS[1]
        lowest = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).min(axis=0)
        out[row] = (lowest.reshape(KEYS, KEY_HASHES) * odd).sum(axis=1) + np.arange(KEYS, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(answers) + 1) * KEYS, pa.int32()), pa.array(out.view(np.int64).ravel()))


def copied_answer_pairs(raw: DataFrame, columns: Sequence[str], id_column: str = "RESPONSEID") -> DataFrame:
    """Pairs of respondents with a questionnaire each whose answers are at least ``SIMILARITY`` alike.

    The similarity is the number of equal answers over the number of different ones in both together, so a
    question answered differently counts twice. Questionnaires of fewer than ``MIN_ANSWERS`` answers are left
    out. Equal questionnaires always meet; others meet when they share a key, and are then compared exactly.
    """
    cells = F.array(*(F.struct(F.lit(at).alias("at"), F.col(c).alias("text")) for at, c in enumerate(columns)))
    cells = F.filter(cells, lambda cell: clean_text(cell["text"]).isNotNull())
    told = F.transform(cells, lambda cell: F.xxhash64(cell["at"], F.trim(cell["text"])))
    # Stored before the filter, which would work the answers out again.
    rows = raw.select(F.col(id_column).alias("id"), told.alias("answers")).checkpoint().where(F.size("answers") >= MIN_ANSWERS)
    # Equal questionnaires are one sheet, with its respondents counted apart.
    rows = rows.select("id", F.xxhash64("answers").alias("sheet"), "answers").checkpoint()
    sheets = rows.groupBy("sheet").agg(F.any_value("answers").alias("answers")).checkpoint()
    # Spark takes whole questionnaires for a few bytes each, so every large join says that it sorts and merges.
    keys = sheets.select("sheet", F.explode(_keys("answers")).alias("key"))
    other = keys.select(F.col("sheet").alias("sheet_b"), "key")
    met = keys.withColumnRenamed("sheet", "sheet_a").join(other.hint("merge"), "key").where("sheet_a < sheet_b").select("sheet_a", "sheet_b").distinct()
    both = met.join(sheets.toDF("sheet_a", "a").hint("merge"), "sheet_a").join(sheets.toDF("sheet_b", "b").hint("merge"), "sheet_b")
    shared = F.size(F.array_intersect("a", "b"))
    close = both.select("sheet_a", "sheet_b", (shared / (F.size("a") + F.size("b") - shared)).alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    people = rows.select("id", "sheet").distinct()
    a, b = people.toDF("id_a", "sheet_a").hint("merge"), people.toDF("id_b", "sheet_b").hint("merge")
    across = close.join(a, "sheet_a").join(b, "sheet_b").select("id_a", "id_b", "similarity")
    within = a.join(b, F.col("sheet_a") == F.col("sheet_b")).select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(within).where("id_a != id_b")
    ends = F.least("id_a", "id_b").alias("response_id_a"), F.greatest("id_a", "id_b").alias("response_id_b")
    return pairs.groupBy(*ends).agg(F.max("similarity").alias("similarity"))
