"""Restaurants to suggest to buyers, from what other buyers ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Restaurants of one buyer that are paired with the rest in one go.
BLOCK = 64


def restaurant_likeness(baskets: DataFrame) -> DataFrame:
    """Per restaurant, all others that share a buyer with it, most alike first.

    ``baskets`` has one row per buyer with the sorted array ``restaurants``. Returns ``restaurant_id`` and ``others``,
    an array of (unlikeness, restaurant_id), where likeness is the share of the buyers of either that bought from both.
    Equal baskets are counted once, with their number. A buyer of very many restaurants is cut into blocks that
    spread over tasks. The pairs are added up before they are shuffled; there are at most as many as pairs of restaurants.
    """
    kinds = baskets.groupBy("restaurants").agg(F.count("*").alias("buyers"))
    buyers = kinds.select(F.explode("restaurants").alias("id"), "buyers").groupBy("id").agg(F.sum("buyers").alias("all"))
    size = F.size("restaurants")
    blocks = (kinds.filter(size > 1).select("restaurants", "buyers", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / BLOCK).cast("int"))).alias("block"))
              .repartition("restaurants", "block"))
    pairs = (blocks.select("restaurants", "buyers", F.posexplode(F.slice("restaurants", F.col("block") * BLOCK + 1, BLOCK)).alias("at", "a"), "block")
             .select("a", "buyers", F.explode(F.slice("restaurants", F.col("block") * BLOCK + F.col("at") + 2, size)).alias("b"))
             .groupBy("a", "b").agg(F.sum("buyers").alias("both")))
    alike = (pairs.join(buyers.select(F.col("id").alias("a"), F.col("all").alias("all_a")), "a")
             .join(buyers.select(F.col("id").alias("b"), F.col("all").alias("all_b")), "b")
             .select("a", "b", (-F.col("both") / (F.col("all_a") + F.col("all_b") - F.col("both"))).alias("unlikeness")))
    ways = F.explode(F.array(F.struct(F.col("a").alias("from"), F.col("b").alias("to")), F.struct(F.col("b").alias("from"), F.col("a").alias("to"))))
    return (alike.select(ways.alias("way"), "unlikeness").groupBy(F.col("way.from").alias("restaurant_id"))
            .agg(F.sort_array(F.collect_list(F.struct("unlikeness", F.col("way.to").alias("restaurant_id")))).alias("others")))


def recommend_restaurants(orders: DataFrame, count: int = 5) -> DataFrame:
    """For every buyer, the ``count`` restaurants not ordered from yet that are most like one they know.

    Likeness is that of ``restaurant_likeness``; a restaurant counts by its highest likeness to any the buyer ordered
    from, which ``because_of`` names (the smallest id on ties). Ties go to the smaller id. Repeated orders count once,
    and orders without a buyer or restaurant not at all.

    A buyer of n restaurants needs only the first n - 1 + count entries of each one's list: whatever stands before a
    suggested restaurant there is either known to the buyer, or suggested before it.
    """
    bought = orders.filter("user_id IS NOT NULL AND restaurant_id IS NOT NULL").select("user_id", "restaurant_id").distinct()
    baskets = bought.groupBy("user_id").agg(F.sort_array(F.collect_set("restaurant_id")).alias("restaurants"))
    known = baskets.select("user_id", F.size("restaurants").alias("n"), F.explode("restaurants").alias("restaurant_id"))
    near = (known.join(restaurant_likeness(baskets), "restaurant_id")
            .select("user_id", F.col("restaurant_id").alias("because_of"), F.explode(F.slice("others", 1, F.col("n") - 1 + count)).alias("other"))
            .select("user_id", F.col("other.restaurant_id").alias("restaurant_id"), F.struct(F.col("other.unlikeness").alias("unlikeness"), "because_of").alias("reason")))
    # Rows are dealt out by buyer before they are merged: merging sorts them, and a task that reads few buyers may make many.
    # The number of shares is given, as shares joined by their compressed size would be large once they are sorted.
    # A known restaurant comes along without a reason, so that one aggregate both finds the best reason and leaves it out.
    marked = near.withColumn("known", F.lit(False)).unionByName(bought.select("user_id", "restaurant_id", F.lit(None).cast(near.schema["reason"].dataType).alias("reason"), F.lit(True).alias("known")))
    shares = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = marked.repartition(shares, "user_id").groupBy("user_id", "restaurant_id").agg(F.min("reason").alias("reason"), F.max("known").alias("known")).filter("NOT known")
    order = Window.partitionBy("user_id").orderBy("reason.unlikeness", "restaurant_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("user_id", "rank", "restaurant_id", "reason.because_of", (-F.col("reason.unlikeness")).alias("similarity")))
