"""The six metric views as SQL definitions that are kept with the analytics database.

Any process that opens the database can query them by name. They read the stored tables at that time, and the
segmentation counts days up to the day of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.quality import filled_values
from plateflow.plans.loads import load_all, new_warehouse
from plateflow.schemas import CART_STEP, CHECKOUT_STEP, COMPLETE_STEP, FUNNEL_STEPS, PAYMENT_STEP
from plateflow.sources.catalog import Warehouse


def _share(part: str, whole: str) -> str:
    """A percentage, exact before it is rounded to 2 places; NULL if the whole is 0."""
    return f"CAST(round(try_divide(CAST({part} AS DECIMAL(20, 0)) * 100, CAST({whole} AS DECIMAL(20, 0))), 2) AS DOUBLE)"


def _mean(amount: str) -> str:
    return f"CAST(round(try_divide(sum({amount}), CAST(count({amount}) AS DECIMAL(20, 0))), 2) AS DECIMAL(18, 2))"


_STEPS = ", ".join(f"'{step}'" for step in FUNNEL_STEPS)
_FLAGS = {"reached_cart": CART_STEP, "reached_checkout": CHECKOUT_STEP, "reached_payment": PAYMENT_STEP, "completed": COMPLETE_STEP}

FUNNEL_VIEW = f"""
WITH steps AS (
  SELECT event_type, array_position(array({_STEPS}), event_type) AS place, count(DISTINCT user_id) AS total_users
  FROM {{database}}.events WHERE user_id IS NOT NULL AND event_type IN ({_STEPS}) GROUP BY event_type)
SELECT event_type, total_users, {_share("total_users", "first(total_users) OVER (ORDER BY place)")} AS conversion_rate_pct,
       {_share("total_users", "lag(total_users) OVER (ORDER BY place)")} AS step_drop_off_pct
FROM steps ORDER BY place"""

ACTIVE_USERS_VIEW = """
WITH days AS (
  SELECT CAST(event_timestamp AS DATE) AS activity_date, count(DISTINCT user_id) AS DAU FROM {database}.events GROUP BY 1)
SELECT activity_date, DAU, if(activity_date IS NULL, 0L, DAU) AS WAU, if(activity_date IS NULL, 0L, DAU) AS MAU FROM days ORDER BY activity_date"""

RETENTION_VIEW = f"""
WITH days AS (
  SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day FROM {{database}}.events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
weeks AS (
  SELECT DISTINCT user_id, date_format(first_day, 'yyyy-MM-01') AS cohort_month, CAST(datediff(day, first_day) DIV 7 AS INT) AS week_number
  FROM days JOIN firsts USING (user_id) WHERE datediff(day, first_day) < 35),
counts AS (SELECT cohort_month, week_number, count(*) AS active_users FROM weeks GROUP BY cohort_month, week_number)
SELECT cohort_month, week_number, active_users,
       {_share("active_users", "max(if(week_number = 0, active_users, NULL)) OVER (PARTITION BY cohort_month)")} AS retention_rate_pct
FROM counts ORDER BY cohort_month, week_number"""

COHORT_VIEW = f"""
WITH months AS (SELECT DISTINCT user_id, date_format(order_date, 'yyyy-MM-01') AS order_month FROM {{database}}.orders WHERE user_id IS NOT NULL),
counts AS (
  SELECT date_format(signup_date, 'yyyy-MM-01') AS cohort_month, order_month, count(*) AS active_users
  FROM months JOIN {{database}}.users USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, order_month, active_users,
       {_share("active_users", "first(active_users) OVER (PARTITION BY cohort_month ORDER BY order_month)")} AS retention_pct
FROM counts ORDER BY cohort_month, order_month"""

SEGMENTATION_VIEW = f"""
WITH buyers AS (
  SELECT user_id, count(*) AS total_orders, {_mean("order_value")} AS avg_order_value, CAST(sum(order_value) AS DECIMAL(18, 2)) AS total_revenue,
         max(order_date) AS last_order_date
  FROM {{database}}.orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, city, device_type, channel, age_bucket, coalesce(total_orders, 0L) AS total_orders, avg_order_value, total_revenue, last_order_date,
       datediff(current_date(), last_order_date) AS days_since_last_order,
       CASE WHEN total_orders >= 8 THEN 'Power' WHEN total_orders >= 4 THEN 'Regular' WHEN total_orders >= 1 THEN 'Casual' ELSE 'Churned' END AS user_segment
FROM {{database}}.users LEFT JOIN buyers USING (user_id)"""

ABANDONMENT_VIEW = f"""
WITH flags AS (
  SELECT session_id, max(cart_value) AS cart_value, {", ".join(f"coalesce(bool_or(event_type = '{step}'), false) AS {name}" for name, step in _FLAGS.items())}
  FROM {{database}}.events WHERE session_id IS NOT NULL GROUP BY session_id),
sums AS (
  SELECT count(*) AS total_sessions, count_if(reached_cart) AS added_to_cart, count_if(reached_checkout) AS reached_checkout,
         count_if(reached_payment) AS reached_payment, count_if(completed) AS completed_order, count_if(reached_cart AND NOT completed) AS abandoned_sessions,
         {_mean("if(reached_cart AND NOT completed, cart_value, NULL)")} AS avg_abandoned_cart_value
  FROM flags)
SELECT total_sessions, added_to_cart, reached_checkout, reached_payment, completed_order, abandoned_sessions,
       {_share("abandoned_sessions", "added_to_cart")} AS abandonment_rate_pct, avg_abandoned_cart_value
FROM sums"""

METRIC_VIEWS = {
    "vw_funnel_analysis": FUNNEL_VIEW,
    "vw_dau_wau_mau": ACTIVE_USERS_VIEW,
    "vw_retention_analysis": RETENTION_VIEW,
    "vw_cohort_analysis": COHORT_VIEW,
    "vw_user_segmentation": SEGMENTATION_VIEW,
    "vw_cart_abandonment": ABANDONMENT_VIEW,
}


def persist_metric_views(warehouse: Warehouse) -> DataFrame:
    """Store the six views with the database, and report how well each of their columns is filled."""
    warehouse.store_views(METRIC_VIEWS)
    filled = filled_values({name: warehouse.spark.table(warehouse.name(name)) for name in METRIC_VIEWS})
    return filled.select(F.col("table_name").alias("view_name"), "column_name", "ordinal", F.col("stored_rows").alias("view_rows"), "filled_values")


def persist_metric_views_job(spark: SparkSession, root: str) -> DataFrame:
    return persist_metric_views(load_all(new_warehouse(spark, "views"), root))
