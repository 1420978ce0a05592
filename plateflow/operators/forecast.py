"""Forecasts of coming demand from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_city_orders(orders: DataFrame, cutoff: dt.date, days: int = 30, history: int = 42) -> DataFrame:
    """Expected orders per city and date for the ``days`` days after ``cutoff``.

    The straight line that best fits the daily orders of all cities over the last ``history`` days is continued, and
    every city gets its share of those days' orders. A line for each city would follow chance where orders are few.
    ``orders`` has one row per order; a NULL city is a city of its own. Later orders are not looked at, a city whose
    orders are all older than the fitted days gets 0, and no value is negative.
    """
    day = F.date_diff("order_date", F.lit(cutoff))  # 0 on the last day, negative before
    recent = day > -history
    # The sums over orders are those over days: a day counts once for each of its orders, a day without any adds nothing.
    cities = (orders.filter(F.col("order_date") <= F.lit(cutoff)).groupBy("city")
              .agg(F.count(F.when(recent, 1)).alias("n"), F.coalesce(F.sum(F.when(recent, day)), F.lit(0)).alias("moment")))
    everywhere = Window.partitionBy()  # one row per city
    middle = -(history - 1) / 2
    spread = history * (history * history - 1) / 12
    total = F.sum("n").over(everywhere)
    slope = (F.sum("moment").over(everywhere) - total * middle) / spread
    ahead = F.date_diff("order_date", F.lit(cutoff))
    return (cities.select("city", F.try_divide("n", total).alias("share"), (total / history).alias("level"), slope.alias("slope"))
            .withColumn("order_date", F.explode(F.sequence(F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), days))))
            .select("city", "order_date",
                    F.coalesce(F.col("share") * F.greatest(F.col("level") + F.col("slope") * (ahead - middle), F.lit(0.0)), F.lit(0.0)).alias("expected_orders")))
