"""plateflow: product analytics for a food-delivery app, written as Spark DataFrame jobs.

The library turns raw exports of users, app sessions, app events and orders into typed tables and
then into the metrics a product team reads: step funnels, active users, retention, signup cohorts,
customer segments, churn, cart abandonment and revenue figures.

Layout:

- ``functions``: column expressions shared by every job (text clean-up, amount parsing, exact rates).
- ``sources``: readers and writers (Parquet, headed CSV bound by name, JDBC, the table catalog).
- ``operators``: ``DataFrame -> DataFrame`` functions, one per metric or derivation.
- ``plans``: jobs that wire raw tables to operators, the SQL views and the dashboard refresh.
- ``streaming``: Structured Streaming ingest and incrementally maintained metrics.
"""

__version__ = "0.1.0"
