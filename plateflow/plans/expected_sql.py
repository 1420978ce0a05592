"""Independent SQL statements of what the report jobs return, for checking them.

Each constant is plain SQL (DuckDB dialect) over the raw exports registered as views named
``app_users``, ``app_sessions``, ``app_events`` and ``food_orders``. They restate the definitions
in the job docstrings without sharing code with the Spark jobs, and round in integers so the
expected values are exact. Money comes back as ``DECIMAL(18,2)`` and rates as ``DOUBLE``.
"""

from __future__ import annotations


def _pct(n: str, d: str) -> str:
    """100*n/d rounded to 2 places half away from zero, NULL when d is 0 or NULL."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * ((20000 * abs(CAST({n} AS HUGEINT)) + ({d})) // (2 * ({d}))) AS DOUBLE)"
            f" / 100.0 END)")


def _mean_money(v: str) -> str:
    """Mean of non-NULL amounts rounded to cents half away from zero; NULL if none."""
    cents = f"CAST(sum({v}) * 100 AS HUGEINT)"
    n = f"count({v})"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({cents}) * ((2 * abs({cents}) + {n}) "
            f"// (2 * {n})) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END)")


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


def _strip(c: str) -> str:
    return f"trim({c}, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)))"


def _clean(c: str) -> str:
    return f"nullif(lower({_strip(c)}), '')"


_AMOUNT = (f"CASE WHEN regexp_full_match({_strip('cart_value')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
           f"THEN TRY_CAST({_strip('cart_value')} AS DECIMAL(18,2)) END")

STEPS = ("app_open", "search", "restaurant_view", "add_to_cart", "checkout_initiated",
         "payment_attempted", "order_completed")
_STEP_LIST = ", ".join(f"'{s}'" for s in STEPS)
_STEP_POS = "list_position([" + _STEP_LIST + "], event_type)"

LOADED_USERS_CTE = f"""
users AS (
  SELECT user_id, signup_date, {_clean('city')} AS city, {_clean('device_type')} AS device_type,
         {_clean('channel')} AS channel, {_clean('age_bucket')} AS age_bucket
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rn) AS k
        FROM (SELECT *, row_number() OVER () AS rn FROM app_users) WHERE user_id IS NOT NULL)
  WHERE k = 1)"""

LOADED_EVENTS_CTE = f"""
events AS (
  SELECT DISTINCT event_id, session_id, user_id, {_clean('event_type')} AS event_type,
         event_timestamp, restaurant_id, item_id, {_AMOUNT} AS cart_value,
         {_clean('city')} AS city, {_clean('device_type')} AS device_type
  FROM app_events)"""

LOADED_ORDERS_CTE = f"""
orders AS (
  SELECT DISTINCT order_id, user_id, session_id, order_date, order_timestamp, order_value,
         {_clean('payment_method')} AS payment_method, restaurant_id, {_clean('city')} AS city,
         CASE lower({_strip('is_first_order')}) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_first_order
  FROM food_orders WHERE order_id IS NOT NULL)"""

LOADED_SESSIONS_CTE = """
sessions AS (SELECT DISTINCT * FROM app_sessions WHERE session_id IS NOT NULL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


FUNNEL_SQL = _with(LOADED_EVENTS_CTE, f"""
reach AS (
  SELECT event_type, {_STEP_POS} AS pos, count(DISTINCT user_id) AS total_users
  FROM events WHERE user_id IS NOT NULL AND event_type IN ({_STEP_LIST}) GROUP BY event_type),
rated AS (
  SELECT event_type, pos, total_users,
         first_value(total_users) OVER (ORDER BY pos) AS base,
         lag(total_users) OVER (ORDER BY pos) AS prev
  FROM reach)""") + f"""
SELECT event_type, total_users, {_pct('total_users', 'base')} AS conversion_rate_pct,
       {_pct('total_users', 'prev')} AS step_drop_off_pct
FROM rated ORDER BY pos"""

FUNNEL_LOSSES_SQL = f"""
WITH f AS ({FUNNEL_SQL}),
p AS (SELECT event_type, total_users, lag(total_users) OVER (ORDER BY {_STEP_POS}) AS prev,
             {_STEP_POS} AS pos FROM f)
SELECT event_type, CAST(prev - total_users AS BIGINT) AS lost_users,
       {_pct('prev - total_users', 'prev')} AS lost_pct
FROM p WHERE prev IS NOT NULL ORDER BY pos"""

TOP_DROP_OFF_STEPS_SQL = f"""
SELECT event_type, step_drop_off_pct FROM ({FUNNEL_SQL})
WHERE step_drop_off_pct IS NOT NULL ORDER BY step_drop_off_pct DESC, event_type LIMIT 3"""

ACTIVE_USERS_SQL = _with(LOADED_EVENTS_CTE) + """
SELECT CAST(event_timestamp AS DATE) AS activity_date, count(DISTINCT user_id) AS DAU,
       CASE WHEN CAST(event_timestamp AS DATE) IS NULL THEN 0 ELSE count(DISTINCT user_id) END AS WAU,
       CASE WHEN CAST(event_timestamp AS DATE) IS NULL THEN 0 ELSE count(DISTINCT user_id) END AS MAU
FROM events
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

DAU_TREND_SQL = f"""
SELECT activity_date, DAU FROM ({ACTIVE_USERS_SQL})
WHERE activity_date IS NOT NULL ORDER BY activity_date DESC LIMIT 30"""

_USER_DAYS = """
ud AS (SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS d FROM events
       WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL)"""

ROLLING_ACTIVE_USERS_SQL = _with(LOADED_EVENTS_CTE, _USER_DAYS) + """
SELECT t.d AS activity_date,
       (SELECT count(*) FROM ud x WHERE x.d = t.d) AS DAU,
       (SELECT count(DISTINCT user_id) FROM ud x WHERE x.d BETWEEN t.d - 6 AND t.d) AS WAU,
       (SELECT count(DISTINCT user_id) FROM ud x
         WHERE date_trunc('month', x.d) = date_trunc('month', t.d)) AS MAU
FROM (SELECT DISTINCT d FROM ud) t ORDER BY 1"""

DAILY_ACTIVE_USERS_BY_DEVICE_SQL = _with(LOADED_EVENTS_CTE) + """
SELECT CAST(event_timestamp AS DATE) AS activity_date, device_type, count(DISTINCT user_id) AS dau
FROM events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""

_WEEKS = """
fs AS (SELECT user_id, min(d) AS first_seen FROM ud GROUP BY user_id),
wk AS (SELECT DISTINCT ud.user_id, fs.first_seen, CAST(floor((ud.d - fs.first_seen) / 7) AS INTEGER) AS week_number
       FROM ud JOIN fs USING (user_id) WHERE (ud.d - fs.first_seen) BETWEEN 0 AND 34)"""

WEEKLY_RETENTION_SQL = _with(LOADED_EVENTS_CTE, _USER_DAYS, _WEEKS, """
c AS (SELECT strftime(first_seen, '%Y-%m-01') AS cohort_month, week_number, count(*) AS active_users
      FROM wk GROUP BY 1, 2),
b AS (SELECT cohort_month, active_users AS base FROM c WHERE week_number = 0)""") + f"""
SELECT c.cohort_month, c.week_number, c.active_users, {_pct('c.active_users', 'b.base')} AS retention_rate_pct
FROM c LEFT JOIN b USING (cohort_month) ORDER BY 1, 2"""

RETENTION_BY_COHORT_SQL = f"""
SELECT cohort_month, week_number, retention_rate_pct FROM ({WEEKLY_RETENTION_SQL})
ORDER BY cohort_month, week_number"""

BEST_RETENTION_COHORT_SQL = f"""
SELECT cohort_month, retention_rate_pct FROM ({WEEKLY_RETENTION_SQL})
WHERE week_number = 4 ORDER BY retention_rate_pct DESC, cohort_month LIMIT 1"""

RETENTION_HEATMAP_SQL = f"""
SELECT cohort_month,
       max(CASE WHEN week_number = 0 THEN retention_rate_pct END) AS week_0,
       max(CASE WHEN week_number = 1 THEN retention_rate_pct END) AS week_1,
       max(CASE WHEN week_number = 2 THEN retention_rate_pct END) AS week_2,
       max(CASE WHEN week_number = 3 THEN retention_rate_pct END) AS week_3,
       max(CASE WHEN week_number = 4 THEN retention_rate_pct END) AS week_4
FROM ({WEEKLY_RETENTION_SQL}) GROUP BY cohort_month ORDER BY cohort_month"""

RETENTION_BY_CHANNEL_SQL = _with(LOADED_USERS_CTE, LOADED_EVENTS_CTE, _USER_DAYS, _WEEKS, """
c AS (SELECT u.channel, wk.week_number, count(*) AS active_users
      FROM wk JOIN users u USING (user_id) GROUP BY 1, 2),
b AS (SELECT channel, active_users AS base FROM c WHERE week_number = 0)""") + f"""
SELECT c.channel, c.week_number, c.active_users, {_pct('c.active_users', 'b.base')} AS retention_rate_pct
FROM c LEFT JOIN b ON c.channel IS NOT DISTINCT FROM b.channel ORDER BY 1 NULLS FIRST, 2"""

_BUYER_MONTHS = """
bm AS (SELECT DISTINCT o.user_id, strftime(u.signup_date, '%Y-%m-01') AS cohort_month,
              strftime(o.order_date, '%Y-%m-01') AS order_month
       FROM orders o JOIN users u USING (user_id)),
cnt AS (SELECT cohort_month, order_month, count(*) AS active_users FROM bm GROUP BY 1, 2)"""

ORDER_COHORTS_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, _BUYER_MONTHS, """
b AS (SELECT cohort_month, active_users AS base FROM
      (SELECT *, row_number() OVER (PARTITION BY cohort_month ORDER BY order_month) AS k FROM cnt)
      WHERE k = 1)""") + f"""
SELECT cnt.cohort_month, cnt.order_month, cnt.active_users, {_pct('cnt.active_users', 'b.base')} AS retention_pct
FROM cnt JOIN b ON cnt.cohort_month IS NOT DISTINCT FROM b.cohort_month
ORDER BY 1 NULLS FIRST, 2"""

COHORT_SIZE_RETENTION_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, _BUYER_MONTHS, """
sz AS (SELECT strftime(signup_date, '%Y-%m-01') AS cohort_month, count(*) AS cohort_users
       FROM users GROUP BY 1)""") + f"""
SELECT cnt.cohort_month, cnt.order_month, cnt.active_users, sz.cohort_users,
       {_pct('cnt.active_users', 'sz.cohort_users')} AS retention_pct
FROM cnt JOIN sz ON cnt.cohort_month IS NOT DISTINCT FROM sz.cohort_month
ORDER BY 1 NULLS FIRST, 2"""

_FLAGS = """
flags AS (
  SELECT session_id, max(user_id) AS user_id,
         max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS reached_cart,
         max(CASE WHEN event_type = 'checkout_initiated' THEN 1 ELSE 0 END) AS reached_checkout,
         max(CASE WHEN event_type = 'payment_attempted' THEN 1 ELSE 0 END) AS reached_payment,
         max(CASE WHEN event_type = 'order_completed' THEN 1 ELSE 0 END) AS completed_order,
         max(cart_value) AS cart_value
  FROM events WHERE session_id IS NOT NULL GROUP BY session_id)"""

SESSION_STAGE_FLAGS_SQL = _with(LOADED_EVENTS_CTE, _FLAGS) + """
SELECT session_id, user_id, CAST(reached_cart AS INTEGER) AS reached_cart,
       CAST(reached_checkout AS INTEGER) AS reached_checkout,
       CAST(reached_payment AS INTEGER) AS reached_payment,
       CAST(completed_order AS INTEGER) AS completed_order, cart_value
FROM flags ORDER BY session_id"""

CART_ABANDONMENT_SQL = _with(LOADED_EVENTS_CTE, _FLAGS, """
a AS (SELECT count(*) AS total_sessions, CAST(sum(reached_cart) AS BIGINT) AS added_to_cart,
             CAST(sum(reached_checkout) AS BIGINT) AS reached_checkout,
             CAST(sum(reached_payment) AS BIGINT) AS reached_payment,
             CAST(sum(completed_order) AS BIGINT) AS completed_order,
             CAST(sum(CASE WHEN reached_cart = 1 AND completed_order = 0 THEN 1 ELSE 0 END) AS BIGINT)
               AS abandoned_sessions,
             """ + _mean_money("CASE WHEN reached_cart = 1 AND completed_order = 0 THEN cart_value END")
                           + """ AS avg_abandoned_cart_value
      FROM flags)""") + f"""
SELECT total_sessions, added_to_cart, reached_checkout, reached_payment, completed_order,
       abandoned_sessions, {_pct('abandoned_sessions', 'added_to_cart')} AS abandonment_rate_pct,
       avg_abandoned_cart_value
FROM a"""

ABANDONMENT_SUMMARY_SQL = f"""
SELECT total_sessions, added_to_cart, completed_order, abandonment_rate_pct, avg_abandoned_cart_value
FROM ({CART_ABANDONMENT_SQL})"""

USER_ABANDONMENT_RATE_SQL = _with(LOADED_EVENTS_CTE, """
pu AS (SELECT user_id, bool_or(event_type = 'add_to_cart') AS carted,
              bool_or(event_type = 'order_completed') AS completed
       FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT count(*) FILTER (WHERE carted) AS carted_users,
             count(*) FILTER (WHERE carted AND NOT completed) AS abandoned_users FROM pu)""") + f"""
SELECT carted_users, abandoned_users, {_pct('abandoned_users', 'carted_users')} AS user_abandonment_rate_pct
FROM c"""

_TOTALS = f"""
tot AS (SELECT user_id, count(*) AS total_orders, {_mean_money('order_value')} AS avg_order_value,
               {_money('sum(order_value)')} AS total_revenue, max(order_date) AS last_order_date
        FROM orders WHERE user_id IS NOT NULL GROUP BY user_id)"""

USER_SEGMENTATION_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, _TOTALS) + """
SELECT u.user_id, u.city, u.device_type, u.channel, u.age_bucket,
       CAST(coalesce(t.total_orders, 0) AS BIGINT) AS total_orders, t.avg_order_value, t.total_revenue,
       t.last_order_date, CAST(DATE '2024-06-30' - t.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN coalesce(t.total_orders, 0) >= 8 THEN 'Power'
            WHEN coalesce(t.total_orders, 0) >= 4 THEN 'Regular'
            WHEN coalesce(t.total_orders, 0) >= 1 THEN 'Casual' ELSE 'Churned' END AS user_segment
FROM users u LEFT JOIN tot t USING (user_id) ORDER BY u.user_id"""

REVENUE_BY_SEGMENT_SQL = f"""
SELECT user_segment, count(user_id) AS total_users, {_money('sum(total_revenue)')} AS segment_revenue,
       {_mean_money('avg_order_value')} AS avg_order_value
FROM ({USER_SEGMENTATION_SQL}) GROUP BY user_segment ORDER BY segment_revenue DESC NULLS LAST, user_segment"""

CHURNED_USERS_SQL = f"""
SELECT count(*) AS churned_users FROM ({USER_SEGMENTATION_SQL})
WHERE last_order_date IS NULL OR days_since_last_order > 60"""

POWER_USERS_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE) + f"""
SELECT o.user_id, u.city, u.channel, count(*) AS total_orders, {_money('sum(o.order_value)')} AS total_spent
FROM orders o JOIN users u USING (user_id)
GROUP BY o.user_id, u.city, u.channel HAVING count(*) >= 8
ORDER BY total_spent DESC NULLS LAST, o.user_id LIMIT 20"""

TOP_CITIES_SQL = _with(LOADED_ORDERS_CTE) + f"""
SELECT city, count(*) AS total_orders, {_money('sum(order_value)')} AS total_revenue
FROM orders GROUP BY city ORDER BY total_orders DESC, city NULLS FIRST LIMIT 5"""

ORDERS_BY_CITY_SQL = _with(LOADED_ORDERS_CTE) + f"""
SELECT city, count(*) AS total_orders, {_money('sum(order_value)')} AS total_revenue,
       {_mean_money('order_value')} AS avg_order_value
FROM orders GROUP BY city ORDER BY total_orders DESC, city NULLS FIRST"""

PAYMENT_METHOD_SHARE_SQL = _with(LOADED_ORDERS_CTE, """
c AS (SELECT payment_method, count(*) AS total_orders FROM orders GROUP BY 1),
t AS (SELECT sum(total_orders) AS n FROM c)""") + f"""
SELECT payment_method, total_orders, {_pct('total_orders', 't.n')} AS pct_share
FROM c, t ORDER BY total_orders DESC, payment_method NULLS FIRST"""

NEW_VS_REPEAT_SQL = _with(LOADED_ORDERS_CTE) + f"""
SELECT CASE WHEN is_first_order THEN 'New' ELSE 'Repeat' END AS order_type, count(*) AS total_orders,
       {_mean_money('order_value')} AS avg_order_value
FROM orders GROUP BY is_first_order ORDER BY is_first_order DESC NULLS LAST"""

MONTHLY_REVENUE_SQL = _with(LOADED_ORDERS_CTE) + f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
       {_money('sum(order_value)')} AS total_revenue
FROM orders GROUP BY 1 ORDER BY 1"""

REVENUE_TREND_SQL = _with(LOADED_ORDERS_CTE) + f"""
SELECT order_date, count(*) AS total_orders, {_money('sum(order_value)')} AS total_revenue
FROM orders GROUP BY 1 ORDER BY 1"""

TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS total_users FROM app_users"

_BUYERS = "buyers AS (SELECT DISTINCT user_id FROM orders WHERE user_id IS NOT NULL)"

CONVERSION_RATE_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, _BUYERS, """
c AS (SELECT count(*) AS total_users, count(b.user_id) AS converted_users
      FROM users u LEFT JOIN buyers b USING (user_id))""") + f"""
SELECT total_users, converted_users, {_pct('converted_users', 'total_users')} AS conversion_rate_pct FROM c"""

CONVERSION_BY_CHANNEL_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, _BUYERS, """
c AS (SELECT u.channel, count(*) AS total_users, count(b.user_id) AS converted_users
      FROM users u LEFT JOIN buyers b USING (user_id) GROUP BY u.channel)""") + f"""
SELECT channel, total_users, converted_users, {_pct('converted_users', 'total_users')} AS conversion_rate_pct
FROM c ORDER BY conversion_rate_pct DESC NULLS LAST, channel NULLS FIRST"""

CONVERSION_BY_DEVICE_SQL = _with(LOADED_EVENTS_CTE, LOADED_ORDERS_CTE, _BUYERS, """
a AS (SELECT DISTINCT device_type, user_id FROM events WHERE user_id IS NOT NULL),
c AS (SELECT a.device_type, count(*) AS total_users, count(b.user_id) AS converted_users
      FROM a LEFT JOIN buyers b USING (user_id) GROUP BY a.device_type)""") + f"""
SELECT device_type, total_users, converted_users, {_pct('converted_users', 'total_users')} AS conversion_rate_pct
FROM c ORDER BY conversion_rate_pct DESC NULLS LAST, device_type NULLS FIRST"""

REPEAT_ORDER_RATE_SQL = _with(LOADED_ORDERS_CTE, """
c AS (SELECT count(*) AS total_orders,
             count(*) FILTER (WHERE NOT coalesce(is_first_order, false)) AS repeat_orders FROM orders)""") + f"""
SELECT total_orders, repeat_orders, {_pct('repeat_orders', 'total_orders')} AS repeat_order_rate_pct FROM c"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH m AS (SELECT count(*) AS total_orders, {_money('sum(order_value)')} AS total_revenue,
                  {_mean_money('order_value')} AS avg_order_value
           FROM ({_with(LOADED_ORDERS_CTE)} SELECT * FROM orders)),
     r AS ({CONVERSION_RATE_SQL})
SELECT m.total_orders, r.conversion_rate_pct, m.total_revenue, m.avg_order_value FROM m, r"""

USERS_BY_CITY_CHANNEL_SQL = _with(LOADED_USERS_CTE) + """
SELECT 'city_channel' AS level, city, channel, count(*) AS users FROM users GROUP BY city, channel
UNION ALL SELECT 'city', city, NULL, count(*) FROM users GROUP BY city
UNION ALL SELECT 'channel', NULL, channel, count(*) FROM users GROUP BY channel
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM users
ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST"""

FUNNEL_BY_CHANNEL_SQL = _with(LOADED_USERS_CTE, LOADED_EVENTS_CTE, f"""
r AS (SELECT u.channel, e.event_type, {_STEP_POS.replace('event_type', 'e.event_type')} AS pos,
             count(DISTINCT e.user_id) AS total_users
      FROM events e JOIN users u USING (user_id)
      WHERE e.event_type IN ({_STEP_LIST}) GROUP BY 1, 2, 3)""") + f"""
SELECT channel, event_type, total_users,
       {_pct('total_users', 'first_value(total_users) OVER (PARTITION BY channel ORDER BY pos)')} AS conversion_rate_pct
FROM r ORDER BY channel NULLS FIRST, pos"""

FUNNEL_BY_DEVICE_SQL = _with(LOADED_EVENTS_CTE, f"""
r AS (SELECT device_type, event_type, {_STEP_POS} AS pos, count(DISTINCT user_id) AS total_users
      FROM events WHERE user_id IS NOT NULL AND event_type IN ({_STEP_LIST}) GROUP BY 1, 2, 3)""") + f"""
SELECT device_type, event_type, total_users,
       {_pct('total_users', 'first_value(total_users) OVER (PARTITION BY device_type ORDER BY pos)')} AS conversion_rate_pct
FROM r ORDER BY device_type NULLS FIRST, pos"""

SESSION_DEPTH_DISTRIBUTION_SQL = _with(LOADED_EVENTS_CTE, f"""
d AS (SELECT session_id, max({_STEP_POS}) AS depth FROM events
      WHERE session_id IS NOT NULL AND event_type IN ({_STEP_LIST}) GROUP BY session_id),
c AS (SELECT depth, count(*) AS sessions FROM d GROUP BY depth),
t AS (SELECT sum(sessions) AS n FROM c)""") + f"""
SELECT CAST(depth AS INTEGER) AS depth, [{_STEP_LIST}][depth] AS step_name, sessions,
       {_pct('sessions', 't.n')} AS pct
FROM c, t ORDER BY depth"""

STEP_TRANSITION_TIMES_SQL = _with(LOADED_EVENTS_CTE, f"""
s AS (SELECT session_id, event_timestamp AS ts, {_STEP_POS} AS pos,
             lead({_STEP_POS}) OVER w AS next_pos, lead(event_timestamp) OVER w AS next_ts
      FROM events
      WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN ({_STEP_LIST})
      WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id))""") + f"""
SELECT [{_STEP_LIST}][pos] AS from_step, [{_STEP_LIST}][pos + 1] AS to_step, count(*) AS transitions,
       avg(epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS avg_seconds,
       CAST(floor(max(epoch_us(next_ts) - epoch_us(ts)) / 1e6) AS BIGINT) AS max_seconds
FROM s WHERE next_pos = pos + 1 GROUP BY pos ORDER BY pos"""

COHORT_REVENUE_LTV_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, """
su AS (SELECT user_id, date_trunc('month', signup_date) AS cs FROM users WHERE signup_date IS NOT NULL),
sz AS (SELECT cs, count(*) AS cohort_users FROM su GROUP BY cs),
ov AS (SELECT su.cs, CAST(datediff('month', su.cs, date_trunc('month', o.order_date)) AS INTEGER) AS mi,
              o.order_value
       FROM orders o JOIN su USING (user_id)),
rv AS (SELECT cs, mi, sum(order_value) AS revenue FROM ov WHERE mi >= 0 GROUP BY cs, mi),
span AS (SELECT cs, unnest(range(0, max(mi) + 1)) AS mi FROM rv GROUP BY cs),
g AS (SELECT span.cs, span.mi, sz.cohort_users, CAST(coalesce(rv.revenue, 0) AS DECIMAL(18,2)) AS revenue
      FROM span JOIN sz USING (cs) LEFT JOIN rv ON rv.cs = span.cs AND rv.mi = span.mi),
cu AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY cs ORDER BY mi) AS DECIMAL(18,2)) AS cumulative_revenue
       FROM g)""") + """
SELECT strftime(cs, '%Y-%m') AS cohort_month, CAST(mi AS INTEGER) AS month_index, cohort_users, revenue,
       cumulative_revenue,
       CAST(CAST(sign(cumulative_revenue) * ((2 * abs(CAST(cumulative_revenue * 100 AS HUGEINT)) + cohort_users)
                // (2 * cohort_users)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS ltv_per_user
FROM cu ORDER BY 1, 2"""

TIME_TO_FIRST_ORDER_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, """
f AS (SELECT user_id, min(order_date) AS first_order FROM orders GROUP BY user_id),
d AS (SELECT u.channel, CAST(f.first_order - u.signup_date AS INTEGER) AS days
      FROM users u JOIN f USING (user_id) WHERE u.signup_date IS NOT NULL)""") + """
SELECT channel, count(*) AS buyers, avg(days) AS avg_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days, count(*) FILTER (WHERE days BETWEEN 0 AND 7) AS within_7_days
FROM d GROUP BY channel ORDER BY channel NULLS FIRST"""

RESTAURANT_PERFORMANCE_SQL = _with(LOADED_EVENTS_CTE, LOADED_ORDERS_CTE, """
v AS (SELECT restaurant_id, count(DISTINCT session_id) AS n FROM events
      WHERE event_type = 'restaurant_view' AND restaurant_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1),
c AS (SELECT restaurant_id, count(DISTINCT session_id) AS n FROM events
      WHERE event_type = 'add_to_cart' AND restaurant_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1),
o AS (SELECT restaurant_id, count(*) AS n, sum(order_value) AS revenue FROM orders
      WHERE restaurant_id IS NOT NULL GROUP BY 1),
k AS (SELECT restaurant_id FROM events WHERE restaurant_id IS NOT NULL
      UNION SELECT restaurant_id FROM o)""") + f"""
SELECT k.restaurant_id, coalesce(v.n, 0) AS viewed_sessions, coalesce(c.n, 0) AS carted_sessions,
       coalesce(o.n, 0) AS orders, {_money('o.revenue')} AS revenue,
       {_pct('coalesce(o.n, 0)', 'coalesce(c.n, 0)')} AS cart_to_order_pct
FROM k LEFT JOIN v USING (restaurant_id) LEFT JOIN c USING (restaurant_id) LEFT JOIN o USING (restaurant_id)
ORDER BY 1"""

BUILD_SESSIONS_SQL = _with(LOADED_EVENTS_CTE) + """
SELECT session_id, max(user_id) AS user_id, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end, CAST(min(event_timestamp) AS DATE) AS session_date
FROM events WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id ORDER BY session_id"""

ENRICH_EVENTS_SQL = _with(LOADED_USERS_CTE, LOADED_EVENTS_CTE) + """
SELECT e.event_id, e.session_id, e.user_id, e.event_type, e.event_timestamp, u.city, u.device_type
FROM events e LEFT JOIN users u USING (user_id) ORDER BY e.event_id"""

CARRY_SESSION_CONTEXT_SQL = _with(LOADED_EVENTS_CTE) + """
SELECT event_id, session_id, event_timestamp,
       CASE WHEN session_id IS NULL OR event_timestamp IS NULL THEN restaurant_id
            ELSE last_value(restaurant_id IGNORE NULLS) OVER w END AS restaurant_id,
       CASE WHEN session_id IS NULL OR event_timestamp IS NULL THEN cart_value
            ELSE last_value(cart_value IGNORE NULLS) OVER w END AS cart_value
FROM events
WINDOW w AS (PARTITION BY session_id, (session_id IS NULL OR event_timestamp IS NULL)
             ORDER BY event_timestamp, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY event_id"""

ORDERS_FROM_EVENTS_SQL = _with(LOADED_EVENTS_CTE, f"""
t AS (SELECT * FROM events WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, event_id DESC) AS k
      FROM t WHERE event_type IN ({_STEP_LIST})),
last AS (SELECT session_id, event_id, event_type, event_timestamp FROM f WHERE k = 1),
cv AS (SELECT session_id, cart_value FROM
       (SELECT session_id, cart_value, row_number() OVER (PARTITION BY session_id
               ORDER BY event_timestamp DESC, event_id DESC) AS k
        FROM t WHERE event_type IN ({_STEP_LIST}) AND cart_value IS NOT NULL) WHERE k = 1),
rs AS (SELECT session_id, restaurant_id FROM
       (SELECT session_id, restaurant_id, row_number() OVER (PARTITION BY session_id
               ORDER BY event_timestamp DESC, event_id DESC) AS k
        FROM t WHERE event_type IN ({_STEP_LIST}) AND restaurant_id IS NOT NULL) WHERE k = 1),
us AS (SELECT session_id, max(user_id) AS user_id FROM t WHERE event_type IN ({_STEP_LIST}) GROUP BY 1),
fst AS (SELECT session_id, CAST(min(event_timestamp) AS DATE) AS order_date FROM t GROUP BY 1)""") + """
SELECT last.session_id, 'ORD' || lpad(CAST(last.event_id AS VARCHAR), 8, '0') AS order_id, us.user_id,
       fst.order_date, last.event_timestamp AS order_timestamp, cv.cart_value AS order_value, rs.restaurant_id
FROM last JOIN us USING (session_id) JOIN fst USING (session_id)
LEFT JOIN cv USING (session_id) LEFT JOIN rs USING (session_id)
WHERE last.event_type = 'order_completed' ORDER BY 1"""

FLAG_FIRST_ORDERS_SQL = _with(LOADED_ORDERS_CTE) + """
SELECT order_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY order_timestamp, order_id) = 1 AS is_first_order
FROM orders ORDER BY order_id"""

PERIODIC_SEGMENTS_SQL = _with(LOADED_ORDERS_CTE, """
p AS (SELECT user_id, CAST(floor((order_date - DATE '2024-01-01') / 30) AS INTEGER) AS k, order_date,
             order_value
      FROM orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT user_id, k, count(*) AS n, avg(CAST(order_value AS DOUBLE)) AS v, max(order_date) AS last
      FROM p WHERE k BETWEEN 0 AND 5 GROUP BY user_id, k)""") + """
SELECT user_id, DATE '2024-01-01' + 30 * k AS period_start,
       CAST(date_trunc('month', DATE '2024-01-01' + 30 * k) AS DATE) AS segment_month,
       CASE WHEN n >= 8 THEN 'power' WHEN n >= 4 THEN 'regular' ELSE 'casual' END AS segment,
       CAST(n AS INTEGER) AS orders_30d, v AS avg_order_value, last AS last_order_date
FROM g ORDER BY 1, 2"""

MONTHLY_SEGMENTS_SQL = _with(LOADED_ORDERS_CTE, """
g AS (SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n,
             avg(CAST(order_value AS DOUBLE)) AS v, max(order_date) AS last
      FROM orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)""") + """
SELECT user_id, m AS segment_month,
       CASE WHEN n >= 8 THEN 'power' WHEN n >= 4 THEN 'regular' ELSE 'casual' END AS segment,
       CAST(n AS INTEGER) AS orders_30d, v AS avg_order_value, last AS last_order_date
FROM g ORDER BY 1, 2"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH ms AS ({MONTHLY_SEGMENTS_SQL}),
b AS (SELECT min(segment_month) AS lo, max(segment_month) AS hi FROM ms),
months AS (SELECT CAST(unnest(generate_series(lo, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m
           FROM b WHERE lo < hi),
pairs AS (SELECT months.m, u.user_id FROM months, (SELECT DISTINCT user_id FROM ms) u),
j AS (SELECT pairs.m AS from_month, coalesce(a.segment, 'none') AS from_segment,
             coalesce(c.segment, 'none') AS to_segment
      FROM pairs LEFT JOIN ms a ON a.user_id = pairs.user_id AND a.segment_month = pairs.m
      LEFT JOIN ms c ON c.user_id = pairs.user_id
                    AND c.segment_month = CAST(pairs.m + INTERVAL 1 MONTH AS DATE)
      WHERE a.user_id IS NOT NULL OR c.user_id IS NOT NULL)
SELECT from_month, from_segment, to_segment, count(*) AS users FROM j GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

SESSIONS_BY_INACTIVITY_GAP_SQL = _with(LOADED_EVENTS_CTE, """
t AS (SELECT user_id, event_timestamp AS ts,
             lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
      FROM events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT user_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
      FROM t)""") + """
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count
FROM c GROUP BY user_id, v ORDER BY 1, 2"""

ORDER_EVENT_RECONCILIATION_SQL = _with(LOADED_EVENTS_CTE, LOADED_ORDERS_CTE, """
done AS (SELECT DISTINCT session_id FROM events WHERE session_id IS NOT NULL AND event_type = 'order_completed'),
ps AS (SELECT session_id, count(*) AS n, min(order_id) AS first_id FROM orders
       WHERE session_id IS NOT NULL GROUP BY session_id)""") + """
SELECT o.session_id, 'order_without_completion' AS issue, o.order_id FROM orders o
WHERE o.session_id IS NOT NULL AND o.session_id NOT IN (SELECT session_id FROM done)
UNION ALL
SELECT d.session_id, 'completion_without_order', NULL FROM done d
WHERE d.session_id NOT IN (SELECT session_id FROM ps)
UNION ALL
SELECT session_id, 'several_orders', first_id FROM ps WHERE n > 1
ORDER BY 1, 2, 3 NULLS FIRST"""

ORPHAN_ROWS_REPORT_SQL = _with(LOADED_USERS_CTE, LOADED_SESSIONS_CTE, LOADED_EVENTS_CTE,
                               LOADED_ORDERS_CTE) + """
SELECT 'events' AS table_name, 'user_id' AS column_name, count(*) AS orphan_rows,
       count(DISTINCT user_id) AS orphan_keys
FROM events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'events', 'session_id', count(*), count(DISTINCT session_id)
FROM events WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)
UNION ALL SELECT 'sessions', 'user_id', count(*), count(DISTINCT user_id)
FROM sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'orders', 'user_id', count(*), count(DISTINCT user_id)
FROM orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'orders', 'session_id', count(*), count(DISTINCT session_id)
FROM orders WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)"""

SESSION_LENGTH_BY_DEVICE_SQL = _with(LOADED_USERS_CTE, LOADED_SESSIONS_CTE) + """
SELECT u.device_type, count(*) AS sessions, count(s.session_end) AS closed_sessions,
       avg(epoch_us(s.session_end) - epoch_us(s.session_start)) / 1e6 AS avg_duration_seconds,
       CAST(floor(max(epoch_us(s.session_end) - epoch_us(s.session_start)) / 1e6) AS BIGINT)
         AS max_duration_seconds
FROM sessions s LEFT JOIN users u USING (user_id) GROUP BY u.device_type ORDER BY 1 NULLS FIRST"""

REVENUE_CONCENTRATION_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, """
sp AS (SELECT u.user_id, CAST(coalesce(sum(o.order_value), 0) AS DECIMAL(18,2)) AS spend
       FROM users u LEFT JOIN orders o USING (user_id) GROUP BY u.user_id),
n AS (SELECT count(*) AS n FROM sp),
ranked AS (SELECT spend, row_number() OVER (ORDER BY spend DESC, user_id) AS r FROM sp),
cut AS (SELECT spend AS c FROM ranked, n WHERE r = greatest(1, CAST(ceil(n.n / 10.0) AS BIGINT))),
agg AS (SELECT count(*) AS total_users,
               count(*) FILTER (WHERE spend >= cut.c AND spend > 0) AS top_users,
               CAST(coalesce(sum(spend) FILTER (WHERE spend >= cut.c AND spend > 0), 0) AS DECIMAL(18,2)) AS top_revenue,
               CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS total_revenue
        FROM sp LEFT JOIN cut ON true)""") + """
SELECT total_users, top_users, top_revenue, total_revenue,
       CASE WHEN total_revenue = 0 THEN NULL ELSE
         CAST(sign(top_revenue) * ((20000 * abs(CAST(top_revenue * 100 AS HUGEINT)) + CAST(total_revenue * 100 AS HUGEINT))
              // (2 * CAST(total_revenue * 100 AS HUGEINT))) AS DOUBLE) / 100.0 END AS revenue_share_pct
FROM agg"""

RFM_SCORES_SQL = _with(LOADED_USERS_CTE, LOADED_ORDERS_CTE, """
b AS (SELECT o.user_id, CAST(DATE '2024-06-30' - max(o.order_date) AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(coalesce(sum(o.order_value), 0) AS DECIMAL(18,2)) AS monetary
      FROM orders o WHERE o.user_id IN (SELECT user_id FROM users) GROUP BY o.user_id),
n AS (SELECT count(*) AS n FROM b)""") + """
SELECT user_id, recency_days, frequency, monetary,
       CAST((5 * row_number() OVER (ORDER BY recency_days DESC, user_id) + n.n - 1) // n.n AS INTEGER) AS r_score,
       CAST((5 * row_number() OVER (ORDER BY frequency, user_id) + n.n - 1) // n.n AS INTEGER) AS f_score,
       CAST((5 * row_number() OVER (ORDER BY monetary, user_id) + n.n - 1) // n.n AS INTEGER) AS m_score
FROM b, n ORDER BY user_id"""

LOAD_USERS_SQL = _with(LOADED_USERS_CTE) + " SELECT * FROM users ORDER BY user_id"

LOAD_SESSIONS_SQL = _with(LOADED_SESSIONS_CTE) + " SELECT * FROM sessions ORDER BY session_id"

LOAD_EVENTS_SQL = _with(LOADED_EVENTS_CTE) + " SELECT * FROM events ORDER BY event_id"

LOAD_ORDERS_SQL = _with(LOADED_ORDERS_CTE) + " SELECT * FROM orders ORDER BY order_id"

CLEAN_EVENT_CART_VALUES_SQL = f"""
SELECT event_id, session_id, user_id, event_type, event_timestamp, restaurant_id, item_id,
       {_AMOUNT} AS cart_value, city, device_type
FROM app_events"""

_PERIOD_ROWS = """
p AS (SELECT user_id, CAST(floor((order_date - DATE '2024-01-01') / 30) AS INTEGER) AS k, order_date,
             order_value
      FROM orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL)"""

LOAD_USER_SEGMENTS_SQL = _with(LOADED_ORDERS_CTE, _PERIOD_ROWS, f"""
g AS (SELECT user_id, k, count(*) AS n, {_mean_money('order_value')} AS v, max(order_date) AS last
      FROM p WHERE k BETWEEN 0 AND 5 GROUP BY user_id, k)""") + """
SELECT user_id, CAST(date_trunc('month', DATE '2024-01-01' + 30 * k) AS DATE) AS segment_month,
       CASE WHEN n >= 8 THEN 'power' WHEN n >= 4 THEN 'regular' ELSE 'casual' END AS segment,
       CAST(n AS INTEGER) AS orders_30d, v AS avg_order_value, last AS last_order_date
FROM g ORDER BY 1, 2"""

TABLE_ROW_COUNTS_SQL = _with(LOADED_USERS_CTE, LOADED_SESSIONS_CTE, LOADED_EVENTS_CTE, LOADED_ORDERS_CTE,
                             _PERIOD_ROWS) + """
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'events', count(*) FROM events
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'user_segments', count(*) FROM (SELECT DISTINCT user_id, k FROM p WHERE k BETWEEN 0 AND 5)"""

STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS activity_date, count(DISTINCT user_id) AS dau
FROM app_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""

STREAM_FUNNEL_SQL = f"""
SELECT {_clean('event_type')} AS event_type, count(DISTINCT user_id) AS total_users
FROM app_events WHERE user_id IS NOT NULL AND {_clean('event_type')} IN ({_STEP_LIST})
GROUP BY 1 ORDER BY list_position([{_STEP_LIST}], {_clean('event_type')})"""

STREAM_SESSION_ABANDONMENT_SQL = _with(LOADED_EVENTS_CTE, _FLAGS) + """
SELECT session_id, CAST(reached_cart AS INTEGER) AS reached_cart,
       CAST(completed_order AS INTEGER) AS completed_order, cart_value,
       CASE WHEN reached_cart = 1 AND completed_order = 0 THEN 1 ELSE 0 END AS abandoned
FROM flags ORDER BY session_id"""

STREAM_HOURLY_REVENUE_SQL = _with(LOADED_ORDERS_CTE) + f"""
SELECT date_trunc('hour', order_timestamp) AS window_start,
       date_trunc('hour', order_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_orders, {_money('sum(order_value)')} AS total_revenue
FROM orders WHERE order_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""

FUNNEL_BY_CITY_SQL = _with(LOADED_USERS_CTE, LOADED_EVENTS_CTE, f"""
r AS (SELECT u.city, e.event_type, {_STEP_POS.replace('event_type', 'e.event_type')} AS pos,
             count(DISTINCT e.user_id) AS total_users
      FROM events e JOIN users u USING (user_id)
      WHERE e.event_type IN ({_STEP_LIST}) GROUP BY 1, 2, 3)""") + f"""
SELECT city, event_type, total_users,
       {_pct('total_users', 'first_value(total_users) OVER (PARTITION BY city ORDER BY pos)')} AS conversion_rate_pct
FROM r ORDER BY city NULLS FIRST, pos"""

REPEAT_BUYER_RATE_SQL = _with(LOADED_ORDERS_CTE, """
b AS (SELECT user_id, count(*) AS n FROM orders WHERE user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM b)""") + f"""
SELECT buyers, repeat_buyers, {_pct('repeat_buyers', 'buyers')} AS repeat_buyer_rate_pct FROM c"""

OPEN_CARTS_SQL = _with(LOADED_EVENTS_CTE, """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_id DESC) AS back
  FROM events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN ('add_to_cart', 'order_completed'))""") + """
SELECT user_id, session_id, restaurant_id, cart_value, event_timestamp AS carted_at
FROM ranked WHERE back = 1 AND event_type = 'add_to_cart'"""

GROWTH_ACCOUNTING_SQL = _with(LOADED_EVENTS_CTE, """
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week
  FROM events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM active),
firsts AS (SELECT user_id, min(week) AS first_week FROM active GROUP BY user_id),
marked AS (
  SELECT a.week, a.week = f.first_week AS is_new, p.user_id IS NOT NULL AS was_active
  FROM active a JOIN firsts f USING (user_id) LEFT JOIN active p ON p.user_id = a.user_id AND p.week = a.week - 7),
gone AS (
  SELECT CAST(a.week + 7 AS DATE) AS week, count(*) AS n
  FROM active a LEFT JOIN active n ON n.user_id = a.user_id AND n.week = a.week + 7 WHERE n.user_id IS NULL GROUP BY 1)""") + """
SELECT w.week AS week_start, count(m.week) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (was_active) AS retained_users, count(*) FILTER (NOT is_new AND NOT was_active) AS returning_users,
       coalesce(max(g.n), 0) AS lost_users
FROM weeks w LEFT JOIN marked m ON m.week = w.week LEFT JOIN gone g ON g.week = w.week GROUP BY w.week"""

SESSION_PATHS_SQL = _with(LOADED_EVENTS_CTE, """
paths AS (
  SELECT session_id, string_agg(event_type, ' > ' ORDER BY event_timestamp, event_id) AS path
  FROM events WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IS NOT NULL GROUP BY session_id),
counts AS (SELECT path, count(*) AS sessions, (SELECT count(*) FROM paths) AS everyone FROM paths GROUP BY path)""") + f"""
SELECT path, sessions, {_pct('sessions', 'everyone')} AS sessions_pct FROM counts"""

_CONFLICTS = " UNION ".join(f"""
SELECT 'app_users', r.user_id, '{column}', CAST(r.{column} AS VARCHAR), 'conflict' FROM app_users r JOIN users u USING (user_id)
WHERE {_clean(f'CAST(r.{column} AS VARCHAR)')} IS DISTINCT FROM CAST(u.{column} AS VARCHAR)"""
    for column in ("signup_date", "city", "device_type", "channel", "age_bucket"))

QUARANTINE_REJECTED_VALUES_SQL = _with(LOADED_USERS_CTE) + f"""
SELECT DISTINCT 'app_events' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'cart_value' AS column_name, cart_value AS raw_value, 'unreadable' AS reason
FROM app_events WHERE cart_value IS NOT NULL AND ({_AMOUNT}) IS NULL
UNION SELECT 'food_orders', order_id, 'is_first_order', is_first_order, 'unreadable'
FROM food_orders WHERE is_first_order IS NOT NULL AND lower({_strip('is_first_order')}) NOT IN ('true', 'false')
UNION {_CONFLICTS}"""

DAILY_METRICS_SQL = _with(LOADED_USERS_CTE, LOADED_SESSIONS_CTE, LOADED_EVENTS_CTE, LOADED_ORDERS_CTE, """
figures AS (
  SELECT signup_date AS d, 1 AS u, 0 AS s, 0 AS a, 0 AS o, NULL AS v FROM users
  UNION ALL SELECT session_date, 0, 1, 0, 0, NULL FROM sessions
  UNION ALL SELECT CAST(event_timestamp AS DATE), 0, 0, count(DISTINCT user_id), 0, NULL FROM events GROUP BY 1
  UNION ALL SELECT order_date, 0, 0, 0, 1, order_value FROM orders)""") + f"""
SELECT d AS metric_date, CAST(sum(u) AS BIGINT) AS new_users, CAST(sum(s) AS BIGINT) AS sessions, CAST(sum(a) AS BIGINT) AS active_users,
       CAST(sum(o) AS BIGINT) AS orders, {_money('sum(v)')} AS revenue
FROM figures WHERE d IS NOT NULL GROUP BY d HAVING sum(u) + sum(s) + sum(a) + sum(o) > 0"""

LIVE_DASHBOARD_SQL = f"""
SELECT 'active_users' AS metric, strftime(activity_date, '%Y-%m-%d') AS bucket, {_money('dau')} AS value FROM ({STREAM_DAILY_ACTIVE_USERS_SQL})
UNION ALL SELECT 'funnel_users', event_type, {_money('total_users')} FROM ({STREAM_FUNNEL_SQL})
UNION ALL SELECT 'orders', strftime(window_start, '%Y-%m-%d %H:00'), {_money('total_orders')} FROM ({STREAM_HOURLY_REVENUE_SQL})
UNION ALL SELECT 'revenue', strftime(window_start, '%Y-%m-%d %H:00'), total_revenue FROM ({STREAM_HOURLY_REVENUE_SQL})"""

_VIEW_COLUMNS = {
    "vw_funnel_analysis": (FUNNEL_SQL, "event_type total_users conversion_rate_pct step_drop_off_pct"),
    "vw_dau_wau_mau": (ACTIVE_USERS_SQL, "activity_date DAU WAU MAU"),
    "vw_retention_analysis": (WEEKLY_RETENTION_SQL, "cohort_month week_number active_users retention_rate_pct"),
    "vw_cohort_analysis": (ORDER_COHORTS_SQL, "cohort_month order_month active_users retention_pct"),
    "vw_user_segmentation": (USER_SEGMENTATION_SQL, "user_id city device_type channel age_bucket total_orders avg_order_value total_revenue "
                                                    "last_order_date days_since_last_order user_segment"),
    "vw_cart_abandonment": (CART_ABANDONMENT_SQL, "total_sessions added_to_cart reached_checkout reached_payment completed_order "
                                                  "abandoned_sessions abandonment_rate_pct avg_abandoned_cart_value"),
}

PERSIST_METRIC_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, '{column}' AS column_name, {i} AS ordinal, count(*) AS view_rows, count({column}) AS filled_values FROM ({statement})"
    for view, (statement, columns) in _VIEW_COLUMNS.items() for i, column in enumerate(columns.split(), 1))

_PROFILE = "signup_date, city, device_type, channel, age_bucket"

USER_PROFILE_HISTORY_SQL = f"""
WITH typed AS (
  SELECT user_id, signup_date, {_clean('city')} AS city, {_clean('device_type')} AS device_type, {_clean('channel')} AS channel,
         {_clean('age_bucket')} AS age_bucket, row_number() OVER () AS rn
  FROM app_users),
compared AS (
  SELECT *, row({_PROFILE}) AS profile, lag(row({_PROFILE})) OVER w AS before, row_number() OVER w AS k
  FROM typed WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY rn))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rn) AS INTEGER) AS version, {_PROFILE},
       row_number() OVER (PARTITION BY user_id ORDER BY rn DESC) = 1 AS is_current
FROM compared WHERE k = 1 OR profile IS DISTINCT FROM before"""

RECOMMEND_RESTAURANTS_SQL = _with(LOADED_ORDERS_CTE, """
b AS (SELECT DISTINCT user_id, restaurant_id FROM orders WHERE user_id IS NOT NULL AND restaurant_id IS NOT NULL),
n AS (SELECT restaurant_id, count(*) AS buyers FROM b GROUP BY 1),
both_of AS (SELECT x.restaurant_id AS r, y.restaurant_id AS s, count(*) AS both_buyers
            FROM b x JOIN b y ON x.user_id = y.user_id AND x.restaurant_id <> y.restaurant_id GROUP BY 1, 2),
likeness AS (SELECT r, s, CAST(both_buyers AS DOUBLE) / (p.buyers + q.buyers - both_buyers) AS v
             FROM both_of JOIN n p ON p.restaurant_id = r JOIN n q ON q.restaurant_id = s),
reasons AS (SELECT user_id, s, r, v, row_number() OVER (PARTITION BY user_id, s ORDER BY v DESC, r) AS k
            FROM b JOIN likeness ON r = restaurant_id),
placed AS (SELECT user_id, s, r, v, row_number() OVER (PARTITION BY user_id ORDER BY v DESC, s) AS place
           FROM reasons WHERE k = 1 AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = reasons.user_id AND b.restaurant_id = s))""") + """
SELECT user_id, CAST(place AS INTEGER) AS rank, s AS restaurant_id, r AS because_of, v AS similarity FROM placed WHERE place <= 5"""

_TEST_ACCOUNT = "'U000000001'"

ERASE_USERS_SQL = f"""
WITH users AS ({LOAD_USERS_SQL}), sessions AS ({LOAD_SESSIONS_SQL}), events AS ({LOAD_EVENTS_SQL}), orders AS ({LOAD_ORDERS_SQL}),
segments AS ({LOAD_USER_SEGMENTS_SQL}),
theirs AS (SELECT session_id FROM sessions WHERE user_id = {_TEST_ACCOUNT} UNION SELECT session_id FROM events WHERE user_id = {_TEST_ACCOUNT}
           UNION SELECT session_id FROM orders WHERE user_id = {_TEST_ACCOUNT}),
marked AS (
  SELECT 'users' AS table_name, user_id = {_TEST_ACCOUNT} AS gone FROM users
  UNION ALL SELECT 'orders', user_id = {_TEST_ACCOUNT} FROM orders
  UNION ALL SELECT 'user_segments', user_id = {_TEST_ACCOUNT} FROM segments
  UNION ALL SELECT 'sessions', user_id = {_TEST_ACCOUNT} OR (user_id IS NULL AND session_id IN (SELECT session_id FROM theirs WHERE session_id IS NOT NULL)) FROM sessions
  UNION ALL SELECT 'events', user_id = {_TEST_ACCOUNT} OR (user_id IS NULL AND session_id IN (SELECT session_id FROM theirs WHERE session_id IS NOT NULL)) FROM events)
SELECT table_name, count(*) FILTER (gone) AS erased_rows, count(*) FILTER (gone IS NOT true) AS kept_rows FROM marked GROUP BY 1"""
