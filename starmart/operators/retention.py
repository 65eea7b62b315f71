"""Customer retention per item and week.

The daily retention statement classifies the facts of one business
date: a buyer is "new" when the fact's date is the buyer's first date among
the rows considered (with one day of input, every buyer), "returning" when the
buyer has exactly two facts that day over all items, and "refunded" when a
fact's amount is negative. The segments overlap.

Instead of four distinct counts over the facts (one ``Expand`` copy of every
row per distinct aggregate) the facts are first reduced to one row per (day,
item, customer); the per-customer fact count is a second small aggregate that
is joined back to those rows. A customer holding a tenth of all facts then
costs one row per item it bought, not one row per fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import columns as C

RETENTION_COLUMNS = [
    "new_customers_count", "returning_customers_count", "refunded_customer_count",
    "period_name", "period_id", "item_id", "new_customers_revenue",
    "returning_customers_revenue", "customers_refunded",
]


def _pay():
    return C.line_revenue("payment_amount", "quantity")


def _labelled(per_item: DataFrame, first_day: str, last_day: str, week: Column) -> DataFrame:
    return per_item.select(
        F.col("new_customers_count").cast("int"),
        F.col("returning_customers_count").cast("int"),
        F.col("refunded_customer_count").cast("int"),
        C.period_name(first_day, last_day).alias("period_name"),
        week.cast("long").alias("period_id"),
        F.col("item_id").cast("long"),
        C.round_half_away("new_rev").alias("new_customers_revenue"),
        C.round_half_away("ret_rev").alias("returning_customers_revenue"),
        F.col("refunded_customer_count").cast("int").alias("customers_refunded"),
    )


def daily_retention(facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Retention rows of each fact date present in ``facts``, as the daily retention statement computes them.

    ``facts`` holds one row per fact grain with ``fact_date``, ``item_id``,
    ``customer_id``, ``quantity`` and the signed ``payment_amount``; restrict
    it to the business dates wanted (for the daily load, one Tuesday).

    Weeks are those of ``calendar``, and dates that it lacks give no rows; without one they are ISO weeks. If
    two dates fall in one week, the later one's figures stay.
    """
    per_ic = (facts.groupBy("fact_date", "item_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(_pay()).alias("pay"),
                   F.coalesce(F.max(F.col("payment_amount") < 0), F.lit(False)).alias("refunded")))
    per_c = per_ic.groupBy("fact_date", "customer_id").agg(F.sum("n").alias("pay_cnt"))
    rows = per_ic.join(per_c, ["fact_date", "customer_id"])
    returning = F.col("pay_cnt") == 2
    per_item = (rows.groupBy("fact_date", "item_id")
                .agg(F.count(F.lit(1)).alias("new_customers_count"),
                     F.count(F.when(returning, 1)).alias("returning_customers_count"),
                     F.count(F.when(F.col("refunded"), 1)).alias("refunded_customer_count"),
                     F.sum("pay").alias("new_rev"),
                     F.sum(F.when(returning, F.col("pay"))).alias("ret_rev")))
    if calendar is None:
        per_item = per_item.withColumn("_mon", C.week_start("fact_date")).withColumn("_sun", C.week_end("fact_date"))
        return _labelled(per_item, "_mon", "_sun", C.iso_week("fact_date"))
    week = ["week_of_year", "first_day_of_week", "last_day_of_week"]
    dated = per_item.join(calendar.select(F.col("date_actual").alias("fact_date"), *week), "fact_date")
    measures = [c for c in per_item.columns if c not in ("fact_date", "item_id")]
    latest = dated.groupBy("item_id", *week).agg(F.max_by(F.struct(*measures), "fact_date").alias("m"))
    return _labelled(latest.select("item_id", *week, "m.*"), "first_day_of_week", "last_day_of_week", F.col("week_of_year"))


def segment_flags(facts: DataFrame) -> DataFrame:
    """Each fact of a date with the segments the retention statement puts it in."""
    per_c = facts.groupBy("fact_date", "customer_id").agg(F.count(F.lit(1)).alias("pay_cnt"))
    return (facts.join(per_c, ["fact_date", "customer_id"])
            .select("item_id", "customer_id", "city_id", "pay_cnt",
                    F.lit(True).alias("is_new"),
                    (F.col("pay_cnt") == 2).alias("is_returning"),
                    (F.col("payment_amount") < 0).alias("is_refunded")))


def weekly_retention(facts: DataFrame, week_monday, first: DataFrame | None = None) -> DataFrame:
    """True weekly retention per item for the ISO week starting ``week_monday``.

    An optional mode, the weekly slice the mart is named for:
    first purchases are taken over all of ``facts``, "returning" means two or
    more facts in the week over all items, and the whole week is aggregated.
    With first purchases given in ``first`` (customer_id, first_date), the week's facts are enough.
    """
    mon = C.as_date(week_monday)
    if first is None:
        first = facts.groupBy("customer_id").agg(F.min("fact_date").alias("first_date"))
    week = (facts.where((F.col("fact_date") >= F.lit(mon))
                        & (F.col("fact_date") <= F.date_add(F.lit(mon), 6)))
            .join(first, "customer_id"))
    is_first = F.col("fact_date") == F.col("first_date")
    per_ic = (week.groupBy("item_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.max(is_first).alias("is_new"),
                   F.sum(F.when(is_first, _pay())).alias("pay_new"),
                   F.sum(_pay()).alias("pay"),
                   F.coalesce(F.max(F.col("payment_amount") < 0), F.lit(False)).alias("refunded")))
    per_c = per_ic.groupBy("customer_id").agg(F.sum("n").alias("week_cnt"))
    rows = per_ic.join(per_c, "customer_id")
    returning = F.col("week_cnt") >= 2
    per_item = (rows.groupBy("item_id")
                .agg(F.count(F.when(F.col("is_new"), 1)).alias("new_customers_count"),
                     F.count(F.when(returning, 1)).alias("returning_customers_count"),
                     F.count(F.when(F.col("refunded"), 1)).alias("refunded_customer_count"),
                     F.sum(F.when(F.col("is_new"), F.col("pay_new"))).alias("new_rev"),
                     F.sum(F.when(returning, F.col("pay"))).alias("ret_rev")))
    per_item = (per_item.withColumn("_mon", F.lit(mon))
                .withColumn("_sun", F.date_add(F.lit(mon), 6)))
    return _labelled(per_item, "_mon", "_sun", C.iso_week("_mon"))
