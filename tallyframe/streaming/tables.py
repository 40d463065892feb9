"""Idempotent table writers for ``foreachBatch`` sinks.

Without a transactional table format, a mutable result table is kept as
versions: batch ``n`` writes the whole new state to ``v=<n>`` and then records
``n`` in a small commit log.  A replayed batch overwrites its own version and
reads only versions committed before it, so it can never count anything twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Process everything available, then stop (pass e.g. {"processingTime": "1 minute"} to keep running).
AVAILABLE_NOW = {"availableNow": True}

COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows stored at ``path``, none when nothing was written there yet; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def progress_folder(spark: SparkSession, files: DataFrame, base: str) -> str:
    """``base``, or a new folder inside it each time that a file of an earlier call is no longer among ``files``.

    Files are known by path, length and time of change, and remembered in ``base/_inputs``.
    """
    seen = stored_rows(spark, f"{base}/_inputs", T.StructType([*files.schema.fields, T.StructField("start", T.LongType())]))
    start = seen.agg(F.max("start")).first()[0] or 0
    known = seen.where(F.col("start") == start)
    if not known.join(files, files.columns, "left_anti").isEmpty():
        start, known = start + 1, known.limit(0)
    added = files.join(known, files.columns, "left_anti").withColumn("start", F.lit(start).cast("long"))
    added.write.mode("append").parquet(f"{base}/_inputs")
    return f"{base}/start={start}" if start else base


class VersionedTable:
    """A table replaced as a whole by each committed batch, readable at its latest version."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.folder}/_commits"

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/v={version:012d}"

    def latest_version(self, before: int | None = None) -> int | None:
        """The largest committed version (optionally below ``before``), or None."""
        commits = stored_rows(self.spark, self._commits, COMMIT_SCHEMA)
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else int(row.v)

    def read(self, before: int | None = None) -> DataFrame:
        """The latest committed state (below version ``before`` if given); empty when none."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(v))

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` (replacing a partial earlier attempt) and record it."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self._version_path(version))
        self.spark.createDataFrame([(version,)], COMMIT_SCHEMA).write.mode("append").parquet(self._commits)


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of ``updates`` (one per key) where there is one, else that of ``current``.

    Either side is read once, so the stateful part behind a micro-batch runs once.
    """
    row = F.struct(*[c for c in current.columns if c not in keys]).alias("_row")
    both = current.select(*keys, row, F.lit(0).alias("_new")).unionByName(
        updates.select(*keys, row, F.lit(1).alias("_new"))
    )
    return both.groupBy(*keys).agg(F.max_by("_row", "_new").alias("_row")).select(*keys, "_row.*")


def summed(rows: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Counters summed per key; null keys are a group of their own."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
