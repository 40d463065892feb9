"""Streaming jobs over the submission log (``response_events``).

The log is read as a file stream; each job drops redelivered copies with a
``dropDuplicates`` on ``event_id`` (state kept per event id in the state store,
so a copy is recognised however late it comes), then aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.plans.events import SECONDS_PER_DAY, utc_day_start
from tallyframe.sources.tables import read_table
from tallyframe.streaming.tables import AVAILABLE_NOW, VersionedTable, stored_rows, summed, upsert

ID = "response_id"


def event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The submission log of ``folder`` as a stream of its files.

    ``response_events.parquet`` may be one file or a folder of part files, to
    which more are added. Files count however old they are.
    """
    reader = spark.readStream.schema(read_table(spark, folder, "response_events").schema)
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only by a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/response_events.{{parquet}}")


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def deduplicated_events(spark: SparkSession, source: DataFrame, out: str, trigger: dict | None = None) -> DataFrame:
    """Append each distinct event once to ``out/table``; progress in ``out/_checkpoint``.

    The Parquet file sink commits every micro-batch atomically through its
    metadata log, so a restart resumes from the last committed batch without
    losing or repeating rows.
    """
    q = (
        source.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{out}/table")


STATUS_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("events_seen", T.LongType()),
    T.StructField("last_event_type", T.StringType()),
    T.StructField("last_page", T.IntegerType()),
    T.StructField("last_channel", T.StringType()),
    T.StructField("last_received_time", T.TimestampType()),
    T.StructField("first_received_time", T.TimestampType()),
    T.StructField("completed", T.BooleanType()),
])


def _upsert_writer(table: VersionedTable, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(upsert(table.read(before=batch_id), batch, keys), batch_id)

    return write


def response_status_upsert(spark: SparkSession, source: DataFrame, out: str, trigger: dict | None = None) -> DataFrame:
    """Current status per respondent session, merged by response_id after every micro-batch.

    A streaming aggregation keeps one state row per respondent; in update mode
    each batch emits the changed rows, which replace the stored ones.
    """
    latest = F.max(F.struct("received_time", "event_id", "event_type", "page", "channel")).alias("_last")
    agg = (
        source.dropDuplicates(["event_id"])
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("events_seen"),
            latest,
            F.min("received_time").alias("first_received_time"),
            F.max((F.col("event_type") == "completed")).alias("completed"),
        )
        .select(
            ID, "events_seen",
            F.col("_last.event_type").alias("last_event_type"),
            F.col("_last.page").alias("last_page"),
            F.col("_last.channel").alias("last_channel"),
            F.col("_last.received_time").alias("last_received_time"),
            "first_received_time", "completed",
        )
    )
    table = VersionedTable(spark, f"{out}/table", STATUS_SCHEMA)
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_writer(table, [ID]))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    _run(q)
    return table.read()


COMPLETION_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("completion_count", T.LongType()),
    T.StructField("first_completed_received", T.TimestampType()),
    T.StructField("last_completed_received", T.TimestampType()),
    T.StructField("first_completed_event_time", T.TimestampType()),
])


def completed_responses_stream(spark: SparkSession, source: DataFrame, out: str, trigger: dict | None = None) -> DataFrame:
    """One row per respondent who completed: number of completions, first and last arrival, first event time."""
    agg = (
        source.filter(F.col("event_type") == "completed")
        .dropDuplicates(["event_id"])
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("completion_count"),
            F.min("received_time").alias("first_completed_received"),
            F.max("received_time").alias("last_completed_received"),
            F.min("event_time").alias("first_completed_event_time"),
        )
    )
    table = VersionedTable(spark, f"{out}/table", COMPLETION_SCHEMA)
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_writer(table, [ID]))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    _run(q)
    return table.read()


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("completions", T.LongType()),
    T.StructField("late_dropped", T.LongType()),
])


def daily_completions_windowed(
    spark: SparkSession, source: DataFrame, out: str, lateness_hours: int = 48, trigger: dict | None = None
) -> DataFrame:
    """Completions per UTC day of event time and channel; events arriving over ``lateness_hours``
    after their day ends are not counted but tallied in ``late_dropped``.

    Lateness is decided per event from its own times, so the counts do not
    depend on how the stream is cut into batches.  No window is held open in
    memory: each batch stores counts of the windows its new events fall in, a
    replayed batch replaces its own, and the result is their sum.
    """
    limit = SECONDS_PER_DAY + lateness_hours * 3600
    events = (
        source.filter((F.col("event_type") == "completed") & F.col("event_time").isNotNull())
        .dropDuplicates(["event_id"])
        .select(
            utc_day_start(F.col("event_time")).alias("window_start"),
            "channel",
            (F.unix_micros("received_time") > F.unix_micros(utc_day_start(F.col("event_time"))) + F.lit(limit * 1_000_000)).alias("_late"),
        )
    )
    keys = ["window_start", "channel"]

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*keys).agg(
            F.count_if(~F.col("_late")).alias("completions"),
            F.count_if(F.col("_late")).alias("late_dropped"),
        )
        counted.write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    q = (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    _run(q)
    return summed(stored_rows(spark, f"{out}/table", WINDOW_SCHEMA), keys, ["completions", "late_dropped"])
