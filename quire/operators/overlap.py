"""The items that share most members, by Jaccard similarity: a top-k set join.

Comparing all items of one member grows with the square of their number, so members
are handled by how many items they have:

- The items of an ordinary member are paired and the pairs counted.
- The few busy members only matter through which of them an item has (its
  signature).  Items of one signature and size share equally many busy members with any
  given item, so among those that share nobody else only the first few by name can be
  in a list.  Signatures and sizes are compared instead of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.aggregates import top_per_group

BUSY = 500  # items above which a member counts as busy


def _similarity(shared: Column, a: str, b: str) -> Column:
    return shared / (F.col(a) + F.col(b) - shared)


def most_overlapping(links: DataFrame, item: str, member: str, k: int = 10, busy: int = BUSY) -> DataFrame:
    """``item, rank_no, other, shared, similarity``: the ``k`` items most like each one.

    Repeated links count once.  Ties go to more shared members, then to the smaller
    other item.  Items without a shared member have no rows.
    """
    links = links.select(F.col(item).alias("item"), F.col(member).alias("member")).where("item IS NOT NULL AND member IS NOT NULL")
    links = links.distinct().checkpoint()
    sized = links.join(links.groupBy("item").agg(F.count("*").alias("size")), "item")
    many = links.groupBy("member").agg(F.count("*").alias("items")).where(F.col("items") > busy).select("member").checkpoint()

    signed = links.join(many, "member").groupBy("item").agg(F.array_sort(F.collect_set("member")).alias("busy"))
    signed = signed.join(links.groupBy("item").agg(F.count("*").alias("size")), "item").checkpoint()

    ordinary = sized.join(many, "member", "left_anti")
    left, right = (ordinary.select("member", F.col("item").alias(x), F.col("size").alias(f"size_{x}")) for x in ("a", "b"))
    counted = left.join(right, "member").where("a < b").groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    for x in ("a", "b"):
        counted = counted.join(signed.select(F.col("item").alias(x), F.col("busy").alias(f"busy_{x}")), x, "left")
    both = F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    both = F.when(F.col("busy_a").isNotNull() & F.col("busy_b").isNotNull(), both).otherwise(0)
    counted = counted.withColumn("shared", F.col("shared") + both)
    pairs = counted.select(F.explode(F.array(F.struct("a", "b", "size_a", "size_b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("size_b").alias("size_a"), F.col("size_a").alias("size_b")
    ))).alias("pair"), "shared").select("pair.*", "shared")

    # k + 1 items for each class, since an item is in its own class.
    first = top_per_group(signed, ["busy", "size"], [F.col("item").asc()], k + 1)
    classes = first.groupBy("busy", "size").agg(F.collect_list("item").alias("items"))
    one = classes.select(F.explode("busy").alias("member"), F.col("busy").alias("busy_a"), F.col("size").alias("size_a"))
    two = classes.select(F.explode("busy").alias("member"), F.col("busy").alias("busy_b"), F.col("size").alias("size_b"), "items")
    met = one.join(two, "member").drop("member").dropDuplicates(["busy_a", "size_a", "busy_b", "size_b"])
    met = met.withColumn("shared", F.size(F.array_intersect("busy_a", "busy_b")).cast("long"))
    met = met.withColumn("similarity", _similarity(F.col("shared"), "size_a", "size_b")).withColumn("b", F.explode("items"))
    order = [F.col("similarity").desc(), F.col("shared").desc(), F.col("b").asc()]
    best = top_per_group(met, ["busy_a", "size_a"], order, k + 1, "place")
    own = signed.select(F.col("item").alias("a"), F.col("busy").alias("busy_a"), F.col("size").alias("size_a"))
    through_busy = best.join(own, ["busy_a", "size_a"]).where("a <> b").select("a", "b", "size_a", "size_b", "shared")

    # A pair found both ways has its whole number of shared members in the larger count.
    every = pairs.unionByName(through_busy).groupBy("a", "b", "size_a", "size_b").agg(F.max("shared").alias("shared"))
    scored = every.withColumn("similarity", _similarity(F.col("shared"), "size_a", "size_b"))
    return top_per_group(scored, ["a"], order, k).select(
        F.col("a").alias("item"), "rank_no", F.col("b").alias("other"), "shared", "similarity"
    )
