"""Training-corpus pipeline: from raw documents to token ids.

Toxic documents go first, then passages that repeat across documents, near copies, and
documents that quote test items; what is left is tokenized. ``run`` writes every stage's
result as Parquet to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.byte_bpe import read_ranks, round_trip
from tallyframe.llm.decontaminate import drop_leaked
from tallyframe.llm.frames import fresh_name, stored
from tallyframe.llm.line_dedup import drop_repeated_lines
from tallyframe.llm.near_dedup import keep_one_per_group
from tallyframe.llm.toxicity import toxicity, train_on_labels
from tallyframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, scores below 0.5.

    Null texts are scored like empty ones. Without any label nothing is known to be toxic, and all stay.
    """
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5) if model.informed else docs


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines of passages that occur earlier; ``n_chars`` follows the text.

    A document of which nothing is left goes; one that was null or empty before stays.
    """
    removed = fresh_name(docs, "removed_lines")
    # Stored, or Spark would copy the cutting of texts into the conditions below.
    shorter = stored(drop_repeated_lines(docs, removed), "shorter")
    kept = shorter.where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text"))
    return kept.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).drop(removed)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies; texts without words all stay."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no item of the benchmark; null and empty texts quote nothing."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, packed token ids, their number, and whether decoding gives the text back; a null text has no tokens."""
    return round_trip(docs, read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``; further columns pass through all but the last."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
