"""Audits of the loads: whether each may be written, and where the lines and money of the feeds ended up.

Both work on the staged lines of all loads at once, with the load as a column, and only aggregate;
the largest group is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import columns as C
from starmart.operators import checks, facts, staging
from starmart.operators.calendar import lookup_date_id

FAULTS = ["missing_values", "repeated_ids", "too_long", "undated", "name_conflicts"]


def _any(tests: list[Column]) -> Column:
    return F.coalesce(F.exists(F.array(*tests), lambda t: t), F.lit(False))


def _conflicts_of_new_keys(lines: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Per load, the keys that it is the first to hold and holds under several names."""
    name = F.struct(*names)
    per_load = lines.groupBy(key, "load_date").agg((~F.min(name).eqNullSafe(F.max(name))).alias("several"))
    first = per_load.groupBy(key).agg(F.min("load_date").alias("load_date"), F.min_by("several", "load_date").alias("several"))
    return first.where("several").groupBy("load_date").agg(F.count(F.lit(1)).alias("name_conflicts"))


def load_gate(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per load, its staged lines, what breaks the rules of the warehouse's tables, and whether it may be written.

    A load is the history reports together or one business date. It is accepted when no required value is missing,
    no order id comes from two of its files, no text is too long, every line that becomes a fact has a calendar
    row, and no new item or customer has two names.
    """
    lines = staged.withColumn("load_date", staging.load_date())
    missing = _any([F.col(c).isNull() for c in checks.REQUIRED_ORDER_COLUMNS])
    long = _any([F.coalesce(F.length(c) > limit, F.lit(False)) for c, limit in schemas.STRING_LIMITS.items()])
    counts = lines.groupBy("load_date").agg(F.count(F.lit(1)).alias("staged_lines"), F.count_if(missing).alias("missing_values"),
                                            F.count_if(long).alias("too_long"))
    repeated = (checks.check_unique(lines.where(F.col("uniq_id").isNotNull()), ["load_date", "uniq_id"])
                .groupBy("load_date").agg(F.count(F.lit(1)).alias("repeated_ids")))
    undated = (lookup_date_id(facts.on_load_date(lines), calendar).where(F.col("date_id").isNull())
               .groupBy("load_date").agg(F.count(F.lit(1)).alias("undated")))
    found = counts
    for part in (repeated, undated, _conflicts_of_new_keys(lines, "item_id", ["item_name"]),
                 _conflicts_of_new_keys(lines, "customer_id", ["first_name", "last_name"])):
        found = found.unionByName(part, allowMissingColumns=True)
    per_load = found.groupBy("load_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["staged_lines", *FAULTS]])
    label = F.when(F.col("load_date") == staging.HISTORY_LOAD, "history").otherwise(F.col("load_date").cast("string"))
    return per_load.select(label.alias("load"), "staged_lines", *FAULTS,
                           (sum(F.col(c) for c in FAULTS) == 0).alias("accepted"))


def sales_reconciliation(staged: DataFrame) -> DataFrame:
    """Per order date, the lines and money received, stored as facts, dated off their load, and overwritten.

    A fact holds the line of its latest load with the greatest (date_time, uniq_id); all other lines on it were
    overwritten. Refunds count as negative and missing amounts as 0.
    """
    on_date = F.col("business_date").isNull() | (C.order_date() == F.col("business_date"))
    lines = staged.select(C.order_date().alias("order_date"), "item_id", "customer_id", "city_id", on_date.alias("on_date"),
                          F.coalesce(C.signed_amount(), F.lit(0)).cast("decimal(10,2)").alias("amount"),
                          F.struct(staging.load_date().alias("load_date"), "date_time", "uniq_id").alias("place"))
    loaded = F.col("on_date")
    per_fact = (lines.groupBy("order_date", "item_id", "customer_id", "city_id")
                .agg(F.count_if(loaded).alias("loaded_lines"), F.sum(F.when(loaded, F.col("amount"))).alias("loaded_amount"),
                     F.max_by("amount", F.when(loaded, F.col("place"))).alias("stored_amount"),
                     F.count_if(~loaded).alias("off_date_lines"),
                     F.sum(F.when(~loaded, F.col("amount"))).alias("off_date_amount")))
    sums = ["loaded_lines", "loaded_amount", "stored_amount", "off_date_lines", "off_date_amount"]
    per_date = per_fact.groupBy("order_date").agg(F.count_if(F.col("loaded_lines") > 0).alias("stored_lines"),
                                                  *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])

    def money(amount: Column | str) -> Column:
        return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(20,2)")

    return per_date.select(
        "order_date",
        (F.col("loaded_lines") + F.col("off_date_lines")).alias("received_lines"),
        money(F.col("loaded_amount") + F.col("off_date_amount")).alias("received_amount"),
        "stored_lines", money("stored_amount").alias("stored_amount"),
        "off_date_lines", money("off_date_amount").alias("off_date_amount"),
        (F.col("loaded_lines") - F.col("stored_lines")).alias("overwritten_lines"),
        money(F.col("loaded_amount") - F.col("stored_amount")).alias("overwritten_amount"))
