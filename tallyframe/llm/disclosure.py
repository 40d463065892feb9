"""Personal data in texts, and the terms that give protected entities away.

Emails, IP addresses, card and phone numbers are found by pattern. Each such value
is a protected entity. Other words can reveal it: over the whole corpus, the pointwise
mutual information of a term and an entity is set against the entity's own
information. A term that carries nearly all of it tells a reader which entity is meant
even when the value itself is masked, so the term is masked as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.frames import col, fresh_name, stored
from tallyframe.sources.tables import read_table

# The patterns follow the leftmost, longest match. The guards in front keep a search
# from starting anew inside a run that has failed already, and possessive quantifiers
# keep long runs from being tried twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")

#: A term discloses an entity when it carries this share of the entity's information ...
DISCLOSURE = 0.95
#: ... and stands with it in at least this many different texts.
SUPPORT = 3

WORD = r"\p{L}{3,}+"


def _luhn(digits: Column) -> Column:
    """True if the digits end in the check digit that the Luhn formula gives."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(values, lambda d, at: F.when(at % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the pattern is what its kind says."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _pieces(text: Column, pattern: Column) -> Column:
    """Array of (gap, value): every match and the text before it; the last has no value."""
    gaps = F.split(text, pattern, -1)
    return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))


def _matches(texts: DataFrame, kind: str, pattern: Column) -> DataFrame:
    """(key, kind, value, start) of every match; positions count code points from 0."""
    found = texts.select("key", F.posexplode(_pieces(F.col("text"), pattern)).alias("at", "piece"))
    found = found.where("piece.value is not null").select(
        "key", "at", "piece.value", F.length("piece.gap").alias("gap")
    )
    # Rows repeated whole have the same key and must count once.
    found = found.dropDuplicates(["key", "at"])
    ends = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("key").orderBy("at"))
    return found.select("key", F.lit(kind).alias("kind"), "value", (ends - F.length("value")).alias("start"))


def personal_data(texts: DataFrame) -> DataFrame:
    """All matches of the four kinds in ``texts`` (key, text) that hold."""
    hints = {"email": "@", "ip": ".", "phone": "+"}
    found = None
    for kind, pattern in PATTERNS.items():
        some = texts.where(F.contains("text", F.lit(hints[kind]))) if kind in hints else texts
        rows = _matches(some.where(F.col("text").rlike(pattern)), kind, F.lit(pattern)).where(_holds(kind, F.col("value")))
        found = rows if found is None else found.unionByName(rows)
    return found


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def revealing_terms(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """(key, terms) of texts that hold an entity and terms that disclose it; terms are in lower case.

    Of n texts, let an entity stand in c, a term in t, and both in b. The
    term then carries log(b n / (c t)) of the entity's log(n / c). The counts cover all
    texts, copies included; ``SUPPORT`` counts different texts only.
    """
    known = entities.groupBy("value").agg(
        F.count_distinct("key").alias("entity_texts"), F.count_distinct("key.version").alias("support")
    )
    holders = entities.join(known.where(F.col("support") >= SUPPORT), "value").select("value", "entity_texts", "key").distinct()
    # Pieces of addresses and numbers are no terms. Rows repeated whole have the same key and must count once.
    plain = F.regexp_replace(F.lower("text"), r"(?<!\S)[^\s@0-9]*+[@0-9]\S*+", " ")
    words = texts.join(holders.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    words = words.select("key", _words(plain).alias("terms"))
    together = stored(holders.join(words, "key").select("value", "entity_texts", "key", F.explode("terms").alias("term")), "entity-terms")
    pairs = together.groupBy("value", "entity_texts", "term").agg(
        F.count("*").alias("both"), F.count_distinct("key.version").alias("support")
    )
    spread = texts.select(F.explode(_words(F.lower("text"))).alias("term"))
    spread = spread.groupBy("term").agg(F.count("*").alias("term_texts"))
    total = texts.count()
    own = F.log(F.lit(total) / F.col("entity_texts"))
    carried = F.log(F.col("both") * F.lit(total) / (F.col("entity_texts") * F.col("term_texts")))
    telling = pairs.where(F.col("support") >= SUPPORT).join(spread, "term")
    telling = telling.where((own > 0) & (carried >= DISCLOSURE * own)).select("value", "term")
    return together.join(telling, ["value", "term"]).groupBy("key").agg(F.collect_set("term").alias("terms"))


def _term_pattern(terms: Column) -> Column:
    return F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(terms), "|"), F.lit(r")(?![\p{L}\p{N}])")
    )


def _keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(key, text) of texts that are not empty; the key is the id and a hash of the text."""
    key = F.struct(col(id).alias("id"), F.xxhash64(col(text)).alias("version"))
    return docs.where(col(text) != "").select(key.alias("key"), col(text).alias("text"))


def find_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, version, spans, terms) of texts with something to mask.

    Spans are (start, order, kind, end), sorted; ``order`` is the kind's place in
    ``KINDS``. ``version`` is the text's xxhash64, which tells rows of equal id apart;
    rows repeated whole share one result. Null and empty texts have no span.
    """
    texts = _keyed(docs, id, text)
    entities = stored(personal_data(texts), "entities")
    terms = stored(revealing_terms(texts, entities), "terms")
    # Every entity holds a digit or an @, so other texts cannot have terms to mask.
    marked = texts.where(F.col("text").rlike("[0-9@]")).join(terms, "key")
    found = entities.unionByName(_matches(marked, "term", _term_pattern(F.col("terms"))))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    span = F.struct("start", order, "kind", (F.col("start") + F.length("value")).alias("end"))
    spans = found.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return spans.join(terms, "key", "left").select("key.*", "spans", "terms")


def sanitise(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity and disclosing term replaced by its kind, such as ``[EMAIL]``.

    Where kinds overlap, the first in the order of ``KINDS`` decides.
    """
    own, version, terms = (fresh_name(docs, name) for name in ("own_id", "version", "terms"))
    found = find_spans(docs, id, text).select("id", "version", "terms").toDF(own, version, terms)
    joined = docs.join(found, col(id).eqNullSafe(col(own)) & (F.xxhash64(col(text)) == col(version)), "left")

    def masked(value: Column, kind: str, pattern: Column) -> Column:
        def piece(p: Column) -> Column:
            mask = F.when(_holds(kind, p["value"]), F.lit(f"[{kind.upper()}]")).otherwise(p["value"])
            return F.concat(p["gap"], F.when(p["value"].isNull(), F.lit("")).otherwise(mask))

        return F.array_join(F.transform(_pieces(value, pattern), piece), "")

    new = col(text)
    for kind, pattern in PATTERNS.items():
        new = masked(new, kind, F.lit(pattern))
    new = F.when(col(terms).isNotNull(), masked(new, "term", _term_pattern(col(terms)))).otherwise(new)
    new = F.when(col(version).isNull(), col(text)).otherwise(new)
    return joined.select(*(new.alias(c) if c == text else col(c) for c in docs.columns))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing terms in every document.

    Columns: doc_id; n_email, n_ip, n_card, n_phone; base_sha256 of the four kinds'
    spans written as kind:start:end and joined by commas; spans, all spans written alike.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_spans(documents)
    keys = documents.select("doc_id", F.xxhash64("text").alias("own"))
    joined = keys.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("version")), "left")
    spans = joined.select("doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))

    def written(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return spans.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
