"""starmart: a retail sales warehouse on Spark.

Reads order, activity, market-research and price feeds, stages and checks
them, and maintains a star schema on Parquet (item, city, customer and
calendar dimensions, a refund-aware sales fact and a customer-retention mart),
with history loads, daily loads, one-pass backfills, streaming loads and
reports. See ``starmart.jobs`` for the runnable jobs.
"""
