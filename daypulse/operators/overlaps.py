"""Rank, for every item, the others that share most members with it.

Pairs of items are counted member by member, but only for members with few items. A broad
member, perhaps a robot that touched the whole catalogue, would give a pair for any two of its items.
Seen through broad members alone, items with the same broad members and equally many
members in all are alike. They form a class, and classes are compared instead of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.operators import metrics
from daypulse.session import stable


def jaccard(shared: str, size: str, other_size: str) -> Column:
    return F.col(shared) / (F.col(size) + F.col(other_size) - F.col(shared))


def pairs_within(members: DataFrame, member: str, item: str) -> DataFrame:
    """``item, other`` and the number of members they share, for any two rows of one member, both ways and with itself."""
    return members.join(members.select(member, F.col(item).alias("other")), member).groupBy(item, "other").agg(F.count("*").alias("shared"))


def most_alike(members: DataFrame, item: str, member: str, n: int = 10, broad: int = 1000) -> DataFrame:
    """The ``n`` items most like each item by the Jaccard similarity of their members, ties by the smaller id.

    Returns ``item, rank, other, shared, similarity``; items that share nothing are no pair. Repeated rows count once,
    rows with a null never. A member with more than ``broad`` items is compared by classes, which
    changes the work but not the result: other members give at most ``broad`` pairs per row.
    Work for broad members grows with the pairs of classes that share one.
    """
    rows = stable(members.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct())
    is_broad = rows.groupBy("member").agg(F.count("*").alias("items")).where(F.col("items") > broad).select("member", F.lit(True).alias("broad"))
    marked = rows.join(is_broad, "member", "left")

    # Two hashes stand for the set of an item's broad members, so that no list is gathered.
    in_set = [F.coalesce(F.bit_xor(F.when(F.col("broad"), F.xxhash64("member", F.lit(seed)))), F.lit(0)).alias(f"set{seed}") for seed in (1, 2)]
    items = stable(marked.groupBy("item").agg(F.count("*").alias("size"), F.count("broad").alias("n_broad"), *in_set))
    alike = ["size", "n_broad", "set1", "set2"]
    classes = items.where("n_broad > 0").groupBy(*alike).agg(F.min("item").alias("class"))
    in_class = stable(items.join(classes, alike).select("item", "size", "class"))

    sizes = in_class.where("item = class").select("class", "size")
    of_class = marked.where("broad").join(sizes.select(F.col("class").alias("item")), "item", "left_semi").select("member", F.col("item").alias("class"))
    class_pairs = stable(pairs_within(of_class, "member", "class"))

    # An item may be its own best match, so each class keeps one more than is asked for, of classes and of their items.
    by_likeness = [F.desc("similarity"), F.asc("other")]
    other_sizes = sizes.select(F.col("class").alias("other"), F.col("size").alias("other_size"))
    scored = class_pairs.join(sizes, "class").join(other_sizes, "other").withColumn("similarity", jaccard("shared", "size", "other_size"))
    best_classes = metrics.top_n_per_group(scored, ["class"], by_likeness, n + 1).select("class", F.col("other").alias("of"), "shared", "similarity")
    first_items = metrics.top_n_per_group(in_class, ["class"], [F.asc("item")], n + 1).select(F.col("class").alias("of"), F.col("item").alias("other"))
    best_items = metrics.top_n_per_group(best_classes.join(first_items, "of"), ["class"], by_likeness, n + 1).select("class", "other", "shared")
    through_broad = in_class.select("item", "class").join(best_items, "class").select("item", "other", "shared")

    few = pairs_within(marked.where("broad IS NULL").select("member", "item"), "member", "item")
    class_of = in_class.select("item", "class")
    few = few.join(class_of, "item", "left").join(class_of.select(F.col("item").alias("other"), F.col("class").alias("other_class")), "other", "left")
    more = class_pairs.select("class", F.col("other").alias("other_class"), F.col("shared").alias("more"))
    through_few = few.join(more, ["class", "other_class"], "left").select("item", "other", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))

    # A pair found both ways has its whole count in the second one, which is the larger.
    pairs = through_broad.unionByName(through_few).where("item <> other").groupBy("item", "other").agg(F.max("shared").alias("shared"))
    size = items.select("item", "size")
    scored = pairs.join(size, "item").join(size.select(F.col("item").alias("other"), F.col("size").alias("other_size")), "other")
    ranked = metrics.top_n_per_group(scored.withColumn("similarity", jaccard("shared", "size", "other_size")), ["item"], by_likeness, n)
    return ranked.select("item", "rank", "other", "shared", "similarity")
