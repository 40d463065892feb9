"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.storage import job_folder

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def col(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def fresh_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def scratch_path(df: DataFrame, name: str) -> str:
    """A new folder for this run below the shared folder of the session."""
    return job_folder(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python workers in batches of about ``BATCH_BYTES`` meanwhile.

    A batch is held several times over, in the executor and in its worker, and texts
    fill Spark's usual batches to the brim. A longer text is a batch of its own.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage ends there.

    Any executor can read the files again after another one is lost.
    """
    path = scratch_path(df, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
