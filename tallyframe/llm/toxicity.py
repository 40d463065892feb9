"""Toxicity scores: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are single words, word pairs and pairs that skip one word, each hashed
to one of ``BUCKETS`` positions and counted once per text. FTRL-proximal gives
every position its own learning rate and sets weak weights to exactly zero, so
the model is a short list of (position, weight) that fits in a closure.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import col, stored
from tallyframe.llm.wordhash import text_chunks
from tallyframe.sources.tables import read_table

BUCKETS = 1 << 20
#: At most this many labelled rows are used for training, chosen by a hash of their id.
TRAINING_ROWS = 12_000

#: Learning rate scale and offset, and the pull of each weight towards zero.
ALPHA, BETA, L1 = 1.0, 1.0, 5.0
EPOCHS, BATCH_ROWS = 3, 16


@dataclass
class ToxicityModel:
    """Non-zero weights by feature position, and the intercept."""

    positions: np.ndarray
    weights: np.ndarray
    intercept: float

    @property
    def informed(self) -> bool:
        """False for a model that was trained on no row."""
        return bool(len(self.positions) or self.intercept)

    @cached_property
    def table(self) -> np.ndarray:
        """The weights by position, zeros included; each task builds its own from the short lists."""
        out = np.zeros(BUCKETS)
        out[self.positions] = self.weights
        return out

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Log odds of the label for each text."""
        out = np.full(len(texts), self.intercept)
        for first, rows, keys in _features(texts):
            keys = np.unique(keys[self.table[keys & (BUCKETS - 1)] != 0])
            out[first : first + rows] += np.bincount(
                keys // BUCKETS, self.table[keys & (BUCKETS - 1)], minlength=rows
            )
        return out


def _features(texts: pa.Array):
    """Yield (first row, rows, keys) per chunk; a key is row of the chunk * BUCKETS + position."""
    for chunk in text_chunks(texts):
        words = chunk.words()
        rows = words.rows()
        keys = []
        for kind, steps in enumerate(((0,), (0, 1), (0, 2))):
            at, grams = words.grams(steps)
            position = ((grams + np.uint64(kind)) & np.uint64(BUCKETS - 1)).astype(np.int64)
            keys.append(rows[at] * BUCKETS + position)
        yield chunk.first, chunk.rows, np.concatenate(keys)


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train on the given rows in order, in small batches, for ``EPOCHS`` passes."""
    by_row: list[np.ndarray] = []
    for _, rows, keys in _features(texts):
        keys = np.unique(keys)
        cuts = np.searchsorted(keys, np.arange(1, rows) * BUCKETS)
        by_row += [(k % BUCKETS).astype(np.int32) for k in np.split(keys, cuts)]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        size = np.sqrt(n[at])
        strength = np.where(at == BUCKETS, 0.0, L1)
        pull = np.sign(z[at]) * strength - z[at]
        return np.where(np.abs(z[at]) <= strength, 0.0, pull * ALPHA / (BETA + size))

    for _ in range(EPOCHS):
        for first in range(0, len(by_row), BATCH_ROWS):
            part = by_row[first : first + BATCH_ROWS]
            lengths = np.array([len(p) + 1 for p in part])
            flat = np.concatenate([np.append(p, BUCKETS) for p in part])
            row = np.repeat(np.arange(len(part)), lengths)
            at, slot = np.unique(flat, return_inverse=True)
            w = weights(at)
            margin = np.bincount(row, w[slot], minlength=len(part))
            error = 1 / (1 + np.exp(-np.clip(margin, -35, 35))) - labels[first : first + len(part)]
            gradient = np.bincount(slot, error[row], minlength=len(at))
            squares = np.bincount(slot, error[row] ** 2, minlength=len(at))
            step = (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += squares
    w = weights(np.arange(BUCKETS + 1))
    positions = np.flatnonzero(w[:BUCKETS])
    return ToxicityModel(positions, w[positions], float(w[BUCKETS]))


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``TRAINING_ROWS`` rows of ``labelled``, in one task on an executor.

    Rows without a 0/1 label are left out; a null text counts as empty. Without
    any labelled row the model scores every text 0.5. The rows are picked and
    ordered by a hash of id and text, so a retried task yields the same model.
    """
    order = F.xxhash64(col(id), col(text))
    sample = (
        labelled.where(col(label).isin(0, 1))
        .select(F.lower(col(text)).alias("text"), col(label).cast("double").alias("label"), order.alias("at"))
        .orderBy("at", "label", "text")
        .limit(TRAINING_ROWS)
    )

    def fit_rows(batches):
        rows = pa.Table.from_batches(list(batches))
        if not rows.num_rows:
            return
        rows = rows.sort_by([("at", "ascending"), ("label", "ascending"), ("text", "ascending")])
        model = fit(rows["text"], rows["label"].to_numpy())
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame(
                {
                    "position": np.append(model.positions, BUCKETS).astype(np.int64),
                    "weight": np.append(model.weights, model.intercept),
                }
            ),
            preserve_index=False,
        )

    found = sample.coalesce(1).mapInArrow(fit_rows, "position long, weight double").toPandas()
    own = found["position"] < BUCKETS
    return ToxicityModel(
        found["position"][own].to_numpy(), found["weight"][own].to_numpy(), float(found["weight"][~own].sum())
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that the whole text is toxic; a null text is scored like an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(model.margins(texts), -35, 35))))

    return score.asNondeterministic()(F.lower(text))


def held_out(id: Column) -> Column:
    """True for the fifth of ids that is kept out of training."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def train_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents whose id is not held out."""
    marked = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = stored(
        marked.distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS), "toxicity-labels"
    )
    texts = documents.select("doc_id", "text")
    return train(texts.join(F.broadcast(chosen), "doc_id"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.

    Columns: doc_id, held_out (its label was never seen), score from 0 to 1, and
    predicted (1 from a score of 0.5).
    """
    documents = read_table(spark, folder, "documents")
    model = train_on_labels(documents, read_table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
