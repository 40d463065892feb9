"""Batch reports on the survey platform's submission log.

Redelivered events are identical copies sharing an ``event_id``; every report
counts an event once.  Per-respondent state is computed with map-side combined
aggregations; where a report must compare each event with its respondent's
aggregate, the events of very hot respondents, such as a kiosk, are dealt over
many parts of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share

ID = "response_id"
SECONDS_PER_DAY = 86400

#: A respondent with at least one in HOT_SHARE events is hot, so there are never more hot ones than that.
HOT_SHARE, HOT_PARTS = 1000, 64


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies of a redelivered event are identical)."""
    return events.dropDuplicates(["event_id"])


def utc_day_start(ts: Column) -> Column:
    """Start of the UTC day holding ``ts`` (independent of the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY) * SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts`` (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def earliest_channel(events: DataFrame) -> DataFrame:
    """Per respondent, the channel of its earliest event by received_time, ties by smaller event_id."""
    return events.groupBy(ID).agg(
        F.min_by("channel", F.struct("received_time", "event_id")).alias("channel")
    )


def session_durations(events: DataFrame) -> DataFrame:
    """Per respondent with a timed 'started' event: first start, first completion after it, duration and page saves.

    Events are compared with their respondent's start and completion in joins.
    The events of a hot respondent are dealt over ``HOT_PARTS`` parts by event id,
    and its one session row is repeated for each part.
    """
    ev = distinct_events(events).filter(F.col("event_time").isNotNull()).select(ID, "event_id", "event_type", "event_time")
    started = F.when(F.col("event_type") == "started", F.col("event_time"))
    sessions = ev.groupBy(ID).agg(F.min(started).alias("first_started"), F.count(F.lit(1)).alias("_events"))
    total = sessions.select(F.sum("_events")).scalar()
    hot = F.broadcast(sessions.filter(F.col("_events") * HOT_SHARE >= total).select(ID, F.lit(HOT_PARTS).alias("_parts")))

    def per_part(rows: DataFrame) -> DataFrame:
        parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
        return rows.withColumn("_part", F.explode(parts)).drop("_parts")

    part = F.coalesce(F.pmod(F.xxhash64("event_id"), F.col("_parts")), F.lit(0)).cast("int")
    dealt = ev.join(hot, ID, "left").withColumn("_part", part)
    starts = per_part(sessions.filter(F.col("first_started").isNotNull()).select(ID, "first_started").join(hot, ID, "left"))
    after = dealt.join(starts, [ID, "_part"]).filter(F.col("event_time") >= F.col("first_started"))
    firsts = after.groupBy(ID, "first_started", "_parts").agg(
        F.min(F.when(F.col("event_type") == "completed", F.col("event_time"))).alias("first_completed")
    )
    saves = (
        after.filter(F.col("event_type") == "page_saved").select(ID, "_part", "event_time")
        .join(per_part(firsts.select(ID, "_parts", "first_completed")), [ID, "_part"])
        .filter(F.col("first_completed").isNull() | (F.col("event_time") <= F.col("first_completed")))
        .groupBy(ID).agg(F.count(F.lit(1)).alias("page_saves"))
    )
    return firsts.join(saves, ID, "left").select(
        ID, "first_started", "first_completed",
        F.when(
            F.col("first_completed").isNotNull(),
            F.floor((F.unix_micros("first_completed") - F.unix_micros("first_started")) / 1_000_000),
        ).cast("long").alias("duration_seconds"),
        F.coalesce("page_saves", F.lit(0)).cast("long").alias("page_saves"),
    )


def abandoned_sessions(events: DataFrame) -> DataFrame:
    """Respondents with a 'started' and no 'completed' event: last page, last arrival, events and first channel."""
    ev = distinct_events(events)
    t = F.col("event_type")
    per = ev.groupBy(ID).agg(
        F.max((t == "started").cast("int")).alias("_started"),
        F.max((t == "completed").cast("int")).alias("_completed"),
        F.max("page").alias("last_page"),
        F.max("received_time").alias("last_received_time"),
        F.count(F.lit(1)).alias("event_count"),
        F.min_by("channel", F.struct("received_time", "event_id")).alias("channel"),
    )
    return per.filter((F.col("_started") == 1) & (F.col("_completed") == 0)).select(
        ID, F.col("last_page").cast("int").alias("last_page"), "last_received_time", "event_count", "channel"
    )


def page_dropoff_by_channel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Abandoned questionnaires by last page reached and first channel, with the page's title and the share of the channel.

    ``pages`` lists the questionnaire's pages, a fixed small table; its largest number is the final page.
    """
    groups = abandoned_sessions(events).groupBy("last_page", "channel").agg(F.count(F.lit(1)).alias("respondent_count"))
    groups = groups.withColumn("_channel", F.sum("respondent_count").over(Window.partitionBy("channel")))
    titles = F.broadcast(pages.select(F.col("page_number").alias("_page"), "page_title"))
    final = pages.select(F.max("page_number")).scalar()
    return groups.join(titles, F.col("last_page") == F.col("_page"), "left").select(
        "last_page", "channel", "page_title", F.coalesce(F.col("last_page") >= final, F.lit(False)).alias("on_final_page"),
        "respondent_count", half_up_share(F.col("respondent_count"), F.col("_channel")).alias("share_of_channel"),
    )


def completion_funnel_by_channel(events: DataFrame) -> DataFrame:
    """Started, completed and abandoned questionnaires per first channel, with the completion rate."""
    ev = distinct_events(events)
    t = F.col("event_type")
    per = ev.groupBy(ID).agg(
        F.max((t == "started").cast("int")).alias("_s"),
        F.max((t == "completed").cast("int")).alias("_c"),
        F.min_by("channel", F.struct("received_time", "event_id")).alias("channel"),
    )
    g = per.groupBy("channel").agg(
        F.sum("_s").cast("long").alias("started"),
        F.sum("_c").cast("long").alias("completed"),
        F.count_if((F.col("_s") == 1) & (F.col("_c") == 0)).alias("abandoned"),
    )
    return g.select("channel", "started", "completed", "abandoned",
                    half_up_share(F.col("completed"), F.col("started")).alias("completion_rate"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows delivered, distinct events, late, clock-skewed and untimed events."""
    et, rt = F.col("event_time"), F.col("received_time")
    per_event = events.groupBy(utc_date(rt).alias("received_day"), "event_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max((rt > et + F.expr("INTERVAL 1 HOUR")).cast("int")).alias("_late"),
        F.max((et > rt).cast("int")).alias("_skewed"),
        F.max(et.isNull().cast("int")).alias("_untimed"),
    )
    return per_event.groupBy("received_day").agg(
        F.sum("_copies").cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_events"),
        F.coalesce(F.sum("_skewed"), F.lit(0)).cast("long").alias("skewed_events"),
        F.sum("_untimed").cast("long").alias("null_time_events"),
    )


def export_log_reconciliation(responses: DataFrame, events: DataFrame, id_column: str = "RESPONSEID") -> DataFrame:
    """Ids with answer rows but no completion, or a completion but no answer row."""
    answers = responses.groupBy(F.col(id_column).alias(ID)).agg(F.count(F.lit(1)).alias("answer_rows"))
    completed = (
        distinct_events(events).filter(F.col("event_type") == "completed")
        .groupBy(ID).agg(F.count(F.lit(1)).alias("completed_events"))
    )
    j = answers.join(completed, ID, "full_outer").select(
        ID,
        F.coalesce("answer_rows", F.lit(0)).cast("long").alias("answer_rows"),
        F.coalesce("completed_events", F.lit(0)).cast("long").alias("completed_events"),
    )
    return j.filter(
        ((F.col("answer_rows") > 0) & (F.col("completed_events") == 0))
        | ((F.col("completed_events") > 0) & (F.col("answer_rows") == 0))
    )
