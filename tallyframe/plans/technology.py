"""Technology usage analytics over the long have / want / admired lists.

Pairs and itemsets are always formed inside one respondent's own list (its
length is bounded by the technologies offered plus write-ins), then counted
with map-side combined aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import half_up_share

ID = "response_id"
RELATION_BITS = {"have": 1, "want": 2, "admired": 4}


def technology_admiration(usage: DataFrame) -> DataFrame:
    """Per (category, technology): users, wanters, admirers among users, and two shares.

    ``usage`` may repeat (respondent, category, relation, technology) rows: every
    aggregate here is a set bit or a distinct count.
    """
    # Every token is counted at two levels in the same passes: per technology and per
    # category (technology left null).  A row per respondent and level is held until all
    # tokens are read, so it is kept short: one number has a bit for each relation.  At the
    # category level, the want bit counts the respondents wanting anything in the category.
    # A window over the aggregate-sized rows then attaches that base to each technology row.
    levels = F.explode(F.array("technology", F.lit(None).cast("string"))).alias("technology")
    bits = F.lit(0)
    for relation, bit in RELATION_BITS.items():
        bits = F.when(F.col("relation") == relation, bit).otherwise(bits)
    per_id = (
        usage.select(ID, "category", bits.alias("_bits"), levels)
        .groupBy("category", "technology", ID)
        .agg(F.bit_or("_bits").alias("_bits"))
    )

    def respondents(*relations: str) -> Column:
        wanted = sum(RELATION_BITS[relation] for relation in relations)
        return F.count_if(F.col("_bits").bitwiseAND(wanted) == wanted)

    counts = per_id.groupBy("category", "technology").agg(
        respondents("have").alias("used_count"),
        respondents("want").alias("wanted_count"),
        respondents("have", "admired").alias("admired_count"),
    )
    of_category = F.when(F.col("technology").isNull(), F.col("wanted_count"))
    with_base = counts.withColumn("_want_base", F.max(of_category).over(Window.partitionBy("category")))
    return with_base.filter(F.col("technology").isNotNull()).select(
        "category", "technology", "used_count", "wanted_count", "admired_count",
        half_up_share(F.col("admired_count"), F.col("used_count")).alias("admired_share"),
        half_up_share(F.col("wanted_count"), F.col("_want_base")).alias("desired_share"),
    )


def _lists(rows: DataFrame, item: str = "technology") -> DataFrame:
    """The sorted distinct items of each respondent, as array ``items``."""
    return rows.groupBy(ID).agg(F.sort_array(F.collect_set(item)).alias("items"))


def _pair_counts(lists: DataFrame) -> DataFrame:
    """Respondents having both ``a`` and ``b``, for a <= b; the pair of an item with itself counts its users."""
    firsts = lists.select("items", F.posexplode("items").alias("at", "a"))
    # The items are sorted, so those from its own place on are not smaller.
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))


def _languages(usage: DataFrame, *relations: str) -> DataFrame:
    return usage.filter((F.col("category") == "LANGUAGE") & F.col("relation").isin(*relations))


def language_pair_counts(usage: DataFrame) -> DataFrame:
    """Respondents who have worked with both languages of each pair, with the share of the first's users."""
    counts = _pair_counts(_lists(_languages(usage, "have")))
    users = F.max(F.when(F.col("a") == F.col("b"), F.col("both"))).over(Window.partitionBy("a"))
    return counts.withColumn("a_user_count", users).filter("a != b").select(
        F.col("a").alias("technology_a"), F.col("b").alias("technology_b"), F.col("both").alias("pair_respondent_count"),
        "a_user_count", half_up_share(F.col("both"), F.col("a_user_count")).alias("share_of_a_users"),
    )


def language_have_want_transitions(usage: DataFrame) -> DataFrame:
    """Respondents who used one language and want another (or the same), with the share of its users."""
    def having(relation: str) -> Column:
        return F.collect_set(F.when(F.col("relation") == relation, F.col("technology")))

    lists = _languages(usage, "have", "want").groupBy(ID).agg(having("have").alias("have"), having("want").alias("want"))
    # A target of null stands for "has used it" and counts the users.
    targets = F.concat("want", F.array(F.lit(None).cast("string")))
    moves = lists.select(F.explode("have").alias("from_language"), targets.alias("targets")).select(
        "from_language", F.explode("targets").alias("to_language")
    )
    counts = moves.groupBy("from_language", "to_language").agg(F.count(F.lit(1)).alias("respondent_count"))
    users = F.max(F.when(F.col("to_language").isNull(), F.col("respondent_count"))).over(Window.partitionBy("from_language"))
    return counts.withColumn("from_user_count", users).filter("to_language is not null").select(
        "from_language", "to_language", "respondent_count", "from_user_count",
        half_up_share(F.col("respondent_count"), F.col("from_user_count")).alias("share_of_from_users"),
    )


def frequent_language_sets(usage: DataFrame, min_share: float = 0.01, max_size: int = 3) -> DataFrame:
    """Frequent sets of 1 to ``max_size`` languages.

    Support threshold: max(1, ceil(min_share * T)) where T is the number of
    respondents with any language.  Each respondent's list is cut to the languages
    that are frequent by themselves; the sets within it are counted in one aggregation.
    """
    lists = _lists(_languages(usage, "have")).checkpoint()
    total = lists.count()
    threshold = max(1, math.ceil(min_share * total))
    users = lists.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # At most (mean list length / min_share) languages are frequent.
    frequent = users.filter(F.col("n") >= threshold).agg(F.collect_list("item")).scalar()
    sets = lists.select(F.array_intersect("items", frequent).alias("items"))
    sets = sets.select("items", F.explode("items").alias("last")).select("items", F.array("last").alias("itemset"))
    for size in range(2, max_size + 1):
        later = F.filter("items", lambda item: item > F.element_at("itemset", -1))
        longest = F.when(F.size("itemset") == size - 1, later).otherwise(F.array().cast("array<string>"))
        grown = F.transform(longest, lambda item: F.concat("itemset", F.array(item)))
        sets = sets.select("items", F.explode(F.concat(F.array("itemset"), grown)).alias("itemset"))
    counts = sets.groupBy("itemset").agg(F.count(F.lit(1)).alias("support_count"))
    return counts.filter(F.col("support_count") >= threshold).select(
        "itemset",
        F.size("itemset").cast("int").alias("set_size"),
        "support_count",
        half_up_share(F.col("support_count"), F.lit(total)).alias("support_share"),
    )


def technology_components(usage: DataFrame) -> DataFrame:
    """Connected components of the co-use graph of technologies (under 'have').

    Two technologies are linked when the respondents having both number at least
    half of the smaller user count.  Components are found by iterated
    minimum-label propagation on DataFrames, cutting lineage with reliable
    checkpoints; each iteration ships only a count of changed labels to the driver.
    """
    node = F.struct(F.concat_ws("/", "category", "technology").alias("node"), "category", "technology")
    have = usage.filter(F.col("relation") == "have").select(ID, node.alias("technology"))
    counts = _pair_counts(_lists(have)).checkpoint()
    nodes = counts.filter("a = b").select("a.*", F.col("both").alias("user_count"))
    co = counts.filter("a != b").select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), "both")
    ua = nodes.select(F.col("node").alias("a"), F.col("user_count").alias("ua"))
    ub = nodes.select(F.col("node").alias("b"), F.col("user_count").alias("ub"))
    edges = (
        co.join(ua, "a").join(ub, "b")
        .filter(F.col("both") * 2 >= F.least("ua", "ub"))
        .select("a", "b")
    )
    both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        proposed = (
            both_ways.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("_proposed"))
        )
        updated = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("_proposed", "label")).alias("label"),
            (F.col("_proposed") < F.col("label")).alias("_changed"),
        ).checkpoint()
        changed = updated.filter("_changed").count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        nodes.join(labels, "node").join(sizes, "label")
        .select("category", "technology", F.col("user_count").cast("long").alias("user_count"),
                F.col("label").alias("component"), F.col("component_size").cast("long").alias("component_size"))
    )
