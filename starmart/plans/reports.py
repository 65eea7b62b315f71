"""Analytic reports over the fact table, the dimensions and the other feeds.

All are single-pass aggregations; where a report needs a per-customer or
per-item figure next to a finer one, the finer rows are aggregated first so a
hot customer or item is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C

# Accuracy of the approximate aggregates: sketches of 2**13 registers at most, about 1%
# relative error of distinct counts, and quantile ranks within n/1000 of the exact rank.
DISTINCT_LOG_REGISTERS = 13
QUANTILE_ACCURACY = 1000


def _fact_date(f_sales: DataFrame) -> DataFrame:
    return f_sales.withColumn("fact_date", C.date_of_id("date_id"))


def customer_first_purchase(f_sales: DataFrame) -> DataFrame:
    """Per customer: first fact date (refunds included), its week's Monday and facts on that date."""
    per_day = (_fact_date(f_sales).groupBy("customer_id", "fact_date")
               .agg(F.count(F.lit(1)).alias("n")))
    first = per_day.groupBy("customer_id").agg(F.min("fact_date").alias("first_date"),
                                               F.min_by("n", "fact_date").alias("facts_on_first_date"))
    return first.select("customer_id", "first_date", C.week_start("first_date").alias("first_week_start"),
                        F.col("facts_on_first_date").cast("long"))


def weekly_purchase_count(f_sales: DataFrame) -> DataFrame:
    """Fact rows and distinct items per customer and ISO week, refunds included."""
    return (_fact_date(f_sales).groupBy("customer_id", C.week_start("fact_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("item_id").alias("items")))


def weekly_item_net_revenue(f_sales: DataFrame) -> DataFrame:
    """Net sales per item and ISO week: amount, units, buyers and refund facts."""
    return (_fact_date(f_sales).groupBy("item_id", C.week_start("fact_date").alias("week_start"))
            .agg(F.sum("payment_amount").cast("decimal(20,2)").alias("net_amount"),
                 F.sum("quantity").alias("units"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count(F.when(F.col("payment_amount") < 0, 1)).alias("refund_facts")))


def top_items_by_week(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest net sales of each week (ties by item id).

    The rank filter is planned with a partial per-partition limit before the
    shuffle, so each week sends at most ``k`` rows per partition.
    """
    w = Window.partitionBy("week_start").orderBy(F.col("net_amount").desc(), F.col("item_id").asc())
    return (weekly.where(F.col("net_amount").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int"), "item_id", "net_amount"))


def bulk_buyer_share(f_sales: DataFrame) -> DataFrame:
    """Each customer's facts, net amount, units and share of the total net amount."""
    per_c = (f_sales.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("facts"),
                  F.sum("payment_amount").cast("decimal(20,2)").alias("net_amount"),
                  F.sum("quantity").alias("units")))
    total = f_sales.agg(F.sum("payment_amount").alias("t")).first()["t"]
    share = (F.col("net_amount").cast("double") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return per_c.withColumn("amount_share", share)


def daily_sales_by_city(f_sales: DataFrame, d_city: DataFrame) -> DataFrame:
    """Net sales per fact date and city, named from the city dimension (smallest name if two)."""
    names = d_city.groupBy("city_id").agg(F.min("city_name").alias("city_name"))
    per = (_fact_date(f_sales).groupBy(F.col("fact_date").alias("order_date"), "city_id")
           .agg(F.count(F.lit(1)).alias("facts"),
                F.sum("payment_amount").cast("decimal(20,2)").alias("net_amount"),
                F.count_distinct("customer_id").alias("customers")))
    return per.join(names, "city_id", "left").select("order_date", "city_id", "city_name", "facts",
                                                      "net_amount", "customers")


def approx_weekly_customers(f_sales: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Approximate distinct buyers per item and ISO week.

    The sketches grow with the number of buyers, so the many small groups stay small.
    """
    return (_fact_date(f_sales).groupBy("item_id", C.week_start("fact_date").alias("week_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)).alias("customers_estimate")))


def approx_amount_quantiles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per item, from mergeable sketches."""
    amounts = staged.where(F.col("payment_amount").isNotNull())
    q = F.percentile_approx("payment_amount", [0.5, 0.9], accuracy)
    return (amounts.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("item_id", "n", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def name_key(c: str):
    """Names compared ignoring case and surrounding white space."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def price_vs_paid(staged_history: DataFrame, prices: DataFrame) -> DataFrame:
    """List price range of each history item against the unit price paid for it."""
    lists = (prices.where(F.col("price").isNotNull())
             .groupBy(name_key("name").alias("k"))
             .agg(F.min("price").alias("list_min"), F.max("price").alias("list_max")))
    paid = F.col("payment_amount").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0)
    per_name = (staged_history.groupBy("item_id", name_key("item_name").alias("k"))
                .agg(F.sum(F.when(paid, F.col("payment_amount"))).alias("amt"),
                     F.sum(F.when(paid, F.col("quantity"))).alias("qty"),
                     F.count(F.when(paid, 1)).alias("lines")))
    matched = per_name.join(lists, "k", "left")
    per_item = (matched.groupBy("item_id")
                .agg(F.min("list_min").alias("list_min"), F.max("list_max").alias("list_max"),
                     F.sum("amt").alias("amt"), F.sum("qty").alias("qty"), F.sum("lines").alias("lines")))
    return (per_item.where(F.col("list_min").isNotNull())
            .select("item_id", "list_min", "list_max",
                    (F.col("amt") / F.col("qty")).cast("double").alias("avg_unit_paid"),
                    F.col("lines").cast("long")))


def activity_daily_summary(staged_activity: DataFrame) -> DataFrame:
    """Events, distinct customers, anonymous events and units per activity date and action."""
    return (staged_activity.where(F.col("date_time").isNotNull())
            .groupBy(F.to_date("date_time").alias("activity_date"), "action_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count(F.when(F.col("customer_id").isNull(), 1)).alias("anonymous"),
                 F.sum("quantity").alias("units")))


# The activity action that records a purchase.
PURCHASE_ACTION = 3


def activity_purchase_match(staged_activity: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per customer and day: purchase actions logged on the site against order lines."""
    acts = (staged_activity.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
            .groupBy("customer_id", F.to_date("date_time").alias("activity_date"))
            .agg(F.count(F.when(F.col("action_id") == PURCHASE_ACTION, 1)).alias("purchase_actions")))
    lines = (staged_orders.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
             .groupBy(F.col("customer_id").cast("long").alias("customer_id"),
                      F.to_date("date_time").alias("activity_date"))
             .agg(F.count(F.lit(1)).alias("order_lines")))
    return (acts.join(lines, ["customer_id", "activity_date"], "full_outer")
            .select("customer_id", "activity_date",
                    F.coalesce("purchase_actions", F.lit(0)).alias("purchase_actions"),
                    F.coalesce("order_lines", F.lit(0)).alias("order_lines")))


def research_latest_cells(research: DataFrame) -> DataFrame:
    """Latest reported figures per research cell (date, category, area) and how many batches reported it."""
    cell = [F.to_date("date_id").alias("research_date"), "category_id", "geo_id"]
    per_batch = (research.groupBy(*cell, "batch_id", "business_date")
                 .agg(F.sum("sales_qty").alias("sales_qty"), F.sum("sales_amt").alias("sales_amt")))
    order = F.struct(F.col("business_date").isNotNull(), "business_date", "batch_id")
    return (per_batch.groupBy("research_date", "category_id", "geo_id")
            .agg(F.max_by(F.struct("sales_qty", "sales_amt"), order).alias("v"),
                 F.count(F.lit(1)).alias("versions"))
            .select("research_date", "category_id", "geo_id",
                    F.col("v.sales_qty").cast("long").alias("sales_qty"),
                    F.col("v.sales_amt").cast("decimal(24,2)").alias("sales_amt"), "versions"))


def research_daily_totals(latest_cells: DataFrame) -> DataFrame:
    """Research sales per day and area over categories, after revisions are resolved."""
    return (latest_cells.groupBy("research_date", "geo_id")
            .agg(F.sum("sales_qty").alias("sales_qty"),
                 F.sum("sales_amt").cast("decimal(30,2)").alias("sales_amt"),
                 F.count_distinct("category_id").alias("categories")))


def daily_load_report(staged_increments: DataFrame) -> DataFrame:
    """What each daily load logs: staged lines, lines dated off its date, and rows it writes to f_sales."""
    on_date = F.to_date("date_time") == F.col("business_date")
    per_grain = (staged_increments.groupBy("business_date", on_date.alias("on_date"), "item_id", "customer_id", "city_id")
                 .agg(F.count(F.lit(1)).alias("lines")))
    return (per_grain.groupBy("business_date")
            .agg(F.sum("lines").alias("staged_lines"),
                 F.coalesce(F.sum(F.when(~F.col("on_date"), F.col("lines"))), F.lit(0)).alias("off_date_lines"),
                 F.count_if("on_date").alias("fact_lines")))


def monthly_cohorts(f_sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, followed month by month to the latest month sold.

    Facts are reduced to one row per customer and month before anything is joined, so a bulk buyer costs little.
    """
    per_month = (_fact_date(f_sales).groupBy("customer_id", F.trunc("fact_date", "month").alias("month"))
                 .agg(F.sum("payment_amount").alias("amount")))
    first = per_month.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int")
    active = (per_month.join(first, "customer_id").groupBy("cohort_month", months.alias("month_number"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("amount").cast("decimal(20,2)").alias("net_amount")))
    last = per_month.agg(F.max("month").alias("last"))
    # One row per month sold and one in all: the grid has a row for each pair of months.
    grid = (first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")).join(F.broadcast(last))
            .select("cohort_month", "cohort_customers", F.explode(F.sequence(
                F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("month_number")))
    n = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_customers", n.alias("active_customers"),
        (n / F.col("cohort_customers")).alias("active_share"), "net_amount")


def name_history(staged: DataFrame) -> DataFrame:
    """Every name that items, cities and customers had, with the loads from which and until which it held.

    A load's name of a key is that of its latest line; loads without the key change nothing.
    """
    entity = lambda kind, key, name, last: F.struct(F.lit(kind).alias("entity"), F.col(key).cast("int").alias("key_id"),
                                                    F.col(name).alias("name"), last.alias("last_name"))
    none = F.lit(None).cast("string")
    lines = staged.select("business_date", F.struct("date_time", "uniq_id", "batch_id").alias("at"), F.explode(F.array(
        entity("item", "item_id", "item_name", none), entity("city", "city_id", "city_name", none),
        entity("customer", "customer_id", "first_name", F.col("last_name")))).alias("e")).select("business_date", "at", "e.*")
    named = (lines.groupBy("entity", "key_id", "business_date")
             .agg(F.max_by(F.struct("name", "last_name"), "at").alias("n")))
    # At most one row per key and load reaches the windows.
    key = Window.partitionBy("entity", "key_id").orderBy(F.col("business_date").asc_nulls_first())
    changed = (named.withColumn("before", F.lag("n").over(key)).withColumn("nth", F.row_number().over(key))
               .where((F.col("nth") == 1) | ~F.col("n").eqNullSafe(F.col("before"))))
    return changed.select("entity", "key_id", "n.name", "n.last_name", F.col("business_date").alias("valid_from"),
                          F.lead("business_date").over(key).alias("valid_to"))
