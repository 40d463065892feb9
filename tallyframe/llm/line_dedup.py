"""Removal of repeated passages: windows of lines or sentences that occurred before.

A text is cut into units: its lines, and the sentences of long lines. Every three
consecutive units (those without a word are passed over) form a window, and so do one
or two that are long enough together. A window is named by a 128-bit hash. Its first
occurrence, by document id and place, stays whole; all other units that a later
occurrence covers go. Only hashes, ids and unit numbers are shuffled until the marked units are
joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import col, fresh_name, stored
from tallyframe.sources.tables import read_table

#: Lines of more words are cut into sentences, and one or two units of more words are a window.
LONG_WORDS = 50
#: The place behind the white space that follows a sentence; only starts of words are looked at closely.
SENTENCE_END = r"""(?=\S)(?<=\s)(?<=[.!?\u2026]["')\]\u00bb\u201d]{0,2}\s{1,4})"""


def _units(text: Column) -> Column:
    """Array of (line number, part): every line, or each sentence of a long one; nothing is left out but line feeds."""

    def parts(line: Column) -> Column:
        # So many words take at least twice as many characters.
        long = (F.length(line) > 2 * LONG_WORDS) & (F.size(F.split(F.trim(line), r"\s+")) > LONG_WORDS)
        return F.when(long, F.split(line, SENTENCE_END, -1)).otherwise(F.array(line))

    return F.flatten(
        F.transform(
            F.split(text, "\n", -1),
            lambda line, at: F.transform(parts(line), lambda part: F.struct(at.alias("line"), part.alias("part"))),
        )
    )


def _filled_units(text: Column) -> Column:
    """Array of (unit number, words, two hashes of the unit) for every unit that holds a word.

    White space at the ends of a unit and the width of gaps make no difference.
    """
    units = F.transform(
        _units(text),
        lambda unit, at: F.struct(at.alias("at"), F.trim(F.regexp_replace(unit["part"], r"\s+", " ")).alias("part")),
    )
    return F.transform(
        F.filter(units, lambda x: x["part"] != ""),
        lambda x: F.struct(
            x["at"].alias("at"),
            (F.length(x["part"]) - F.length(F.replace(x["part"], F.lit(" "), F.lit(""))) + 1).alias("words"),
            F.xxhash64(x["part"]).alias("h"),
            F.xxhash64(x["part"], x["part"]).alias("g"),
        ),
    )


def _windows(*units: str) -> Column:
    """The windows (h1, h2, last unit) that start with the first of three consecutive units."""

    def window(n: int) -> Column:
        own = [F.col(unit) for unit in units[:n]]
        found = F.struct(
            F.xxhash64(*(u["h"] for u in own)).alias("h1"),
            F.xxhash64(*(u["g"] for u in own)).alias("h2"),
            own[-1]["at"].alias("last"),
        )
        enough = own[-1].isNotNull()
        if n < len(units):
            enough &= sum((u["words"] for u in own), F.lit(0)) > LONG_WORDS
        return F.when(enough, found)

    return F.array_compact(F.array(*(window(n) for n in range(1, len(units) + 1))))


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, version, spans) of texts that repeat an earlier window.

    A span is (first unit, last unit, stays), counted from 0; it stays where the window
    occurs for the first time, and goes elsewhere.
    ``version`` is a hash of the text that tells rows of equal id apart. Rows repeated
    whole share one result. Null and empty texts have no window.
    """
    units = docs.select(
        col(id).alias("id"), F.xxhash64(col(text)).alias("version"), _filled_units(col(text)).alias("units")
    )
    triples = F.arrays_zip(
        F.col("units").alias("a"), F.slice("units", 2, F.size("units")).alias("b"), F.slice("units", 3, F.size("units")).alias("c")
    )
    windows = (
        units.select("id", "version", F.explode(triples).alias("w"))
        .select("id", "version", F.col("w.a.at").alias("first"), F.explode(_windows("w.a", "w.b", "w.c")).alias("window"))
        .select("window.h1", "window.h2", F.struct("id", "version", "first").alias("place"), "window.last")
    )
    windows = stored(windows, "windows")
    firsts = windows.groupBy("h1", "h2").agg(F.min("place").alias("kept"), F.max("place").alias("other"))
    # Stored, so that the join can split a window that very many texts share.
    firsts = stored(firsts.where("kept != other").drop("other"), "firsts")
    stays = (F.col("place") == F.col("kept")).alias("stays")
    spans = F.collect_set(F.struct("place.first", "last", stays)).alias("spans")
    marked = windows.join(firsts, ["h1", "h2"]).groupBy("place.id", "place.version").agg(spans)
    return marked.where(F.exists("spans", lambda s: ~s["stays"]))


def drop_repeated_lines(docs: DataFrame, removed: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without what later occurrences of a window cover; ``removed`` is the number of lines that lost text.

    Whatever the first occurrence of a repeated window covers stays, so every repeated
    passage is left whole once. A null text stays null; a text that only repeats earlier
    passages becomes empty.
    """
    own, version, found_version, spans, units = (
        fresh_name(docs, name) for name in ("own_id", "version", "found_version", "spans", "units")
    )
    found = repeated_spans(docs, id, text).toDF(own, found_version, spans)
    same = col(id).eqNullSafe(col(own)) & (col(version) == col(found_version))
    joined = docs.withColumn(version, F.xxhash64(col(text))).join(found, same, "left")

    def covered(some: Column) -> Column:
        return F.flatten(F.transform(some, lambda s: F.sequence(s["first"], s["last"])))

    again, firsts = F.filter(col(spans), lambda s: ~s["stays"]), F.filter(col(spans), lambda s: s["stays"])
    marked = joined.withColumn(units, F.when(col(spans).isNotNull(), _units(col(text))))
    marked = marked.withColumn(spans, F.array_except(covered(again), covered(firsts)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(col(units)) - 1), col(spans))
    kept = F.transform(kept, lambda at: F.get(col(units), at))
    # A line feed goes before each part that is on another line than the part before it.
    lines = F.transform(kept, lambda unit: unit["line"])
    beside = F.arrays_zip(kept.alias("unit"), F.concat(F.slice(lines, 1, 1), lines).alias("before"))
    parts = F.transform(
        beside,
        lambda x: F.concat(F.when(x["unit"]["line"] != x["before"], "\n").otherwise(""), x["unit"]["part"]),
    )
    new = F.when(col(spans).isNull(), col(text)).otherwise(F.array_join(parts, ""))
    touched = F.size(F.array_distinct(F.transform(col(spans), lambda at: F.get(col(units), at)["line"])))
    columns = [new.alias(c) if c == text else col(c) for c in docs.columns]
    return marked.select(*columns, F.when(col(spans).isNull(), 0).otherwise(touched).alias(removed))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that occur earlier.

    Columns: doc_id, text (what is left of it) and removed_lines.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, "removed_lines")
