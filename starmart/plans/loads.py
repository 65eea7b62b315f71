"""The warehouse loads: history load, daily load and their steps.

A load stages its batch, checks it together with the dimension rows and facts
it gives, and only then writes to the marts; a failed check leaves them as they were. Every
step is safe to repeat: dimensions append only unseen keys and facts and the
retention mart are upserts, so re-running a load, or restarting one that
stopped half way, leaves the same warehouse as one clean run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import columns as C
from starmart.operators import checks, dimensions, facts, merge, retention, staging
from starmart.operators.calendar import build_d_calendar
from starmart.plans import warehouse as W
from starmart.session import materialize
from starmart.sources.tables import Feeds

# Weekday number (Monday = 0) on which the daily load refreshes retention.
# Weekday number 1 is Tuesday; the retention mart is refreshed on Tuesdays.
RETENTION_WEEKDAY = 1


@dataclass
class LoadReport:
    """What a load logs: staged rows per feed and order lines that did not become facts."""

    staged_orders: int = 0
    staged_activity: int = 0
    staged_research: int = 0
    staged_prices: int = 0
    off_date_lines: int = 0
    retention_ran: bool = False


def new_calendar(wh: W.Warehouse, span) -> DataFrame | None:
    """Rows of the calendar for the span of dates given, or None if the warehouse has a calendar already.

    Other tables need no creation: a table never written reads as empty with
    its declared schema, and the first write creates it.
    """
    return build_d_calendar(wh.spark, *span) if wh.read(W.D_CALENDAR).limit(1).count() == 0 else None


def stage(wh: W.Warehouse, feeds: Feeds, history: bool) -> LoadReport:
    """Replace the four staging tables with the batch of ``feeds``.

    For a history load all four feeds are staged; for a daily load the price
    list is emptied and stays empty, since price lists only come with history reports.
    """
    if history:
        orders = staging.stage_order_history(feeds.order_history)
        activity = staging.stage_activity(feeds.history_activity())
        research = staging.stage_research(feeds.history_research())
        prices = staging.stage_prices(feeds.prices)
    else:
        orders = staging.stage_order_increments(feeds.order_increments)
        activity = staging.stage_activity(feeds.activity)
        research = staging.stage_research(feeds.research)
        prices = staging.stage_prices(feeds.prices.limit(0))
    counts = {}
    for table, rows in ((W.STAGING_ORDERS, orders), (W.STAGING_ACTIVITY, activity),
                        (W.STAGING_RESEARCH, research), (W.STAGING_PRICES, prices)):
        counts[table] = wh.replace(table, rows)
    return LoadReport(counts[W.STAGING_ORDERS], counts[W.STAGING_ACTIVITY],
                      counts[W.STAGING_RESEARCH], counts[W.STAGING_PRICES])


def check_staged_orders(staged: DataFrame, policy: str = "last") -> None:
    """Stop the load on values the warehouse cannot hold; ``error`` also forbids an order id in two files of it."""
    ids = ["batch_id", "row_index"]
    if policy == "error":
        checks.require_none(checks.check_unique(staged, ["business_date", "uniq_id"]),
                            "order ids staged from several files of one load")
    checks.require_none(checks.check_not_null(staged, checks.REQUIRED_ORDER_COLUMNS, ids),
                        "staged order lines with a NULL required value")
    checks.require_none(checks.check_domain(staged, ["batch_id", "uniq_id"]),
                        "staged order values out of the warehouse types")


def new_dimension_rows(wh: W.Warehouse) -> dict[str, DataFrame]:
    """Rows each dimension gains from the staged order lines, materialized and key-checked."""
    staged = wh.read(W.STAGING_ORDERS)
    rows = {
        W.D_ITEM: materialize(dimensions.load_d_item(staged, wh.read(W.D_ITEM))),
        W.D_CITY: materialize(dimensions.load_d_city(staged, wh.read(W.D_CITY))),
        W.D_CUSTOMER: materialize(dimensions.load_d_customer(staged, wh.read(W.D_CUSTOMER))),
    }
    dimensions.assert_unique_key(rows[W.D_ITEM], "item_id", "d_item")
    dimensions.assert_unique_key(rows[W.D_CUSTOMER], "customer_id", "d_customer")
    return rows


def load_dimension(wh: W.Warehouse, table: str) -> None:
    """Append the unseen keys of one dimension; items and customers must stay unique."""
    staged = wh.read(W.STAGING_ORDERS)
    loaders = {W.D_ITEM: (dimensions.load_d_item, "item_id"),
               W.D_CITY: (dimensions.load_d_city, None),
               W.D_CUSTOMER: (dimensions.load_d_customer, "customer_id")}
    load, key = loaders[table]
    rows = materialize(load(staged, wh.read(table)))
    if key:
        dimensions.assert_unique_key(rows, key, table.split("/")[-1])
    wh.append(table, rows)


def load_dimensions(wh: W.Warehouse) -> None:
    """Append the unseen items, cities and customers of the staged order lines.

    All three new-key sets are computed and checked before the first append,
    so a failing check leaves every dimension as it was.
    """
    for table, rows in new_dimension_rows(wh).items():
        wh.append(table, rows)


def upsert_facts(wh: W.Warehouse, new_facts: DataFrame) -> None:
    """Upsert facts (grain-unique) into f_sales, rewriting only the days they touch, and note first purchases."""
    # At most one value per calendar day; as literals they prune the partitions that are read.
    touched = [r[0] for r in new_facts.select("date_id").distinct().collect()]
    target = wh.read(W.F_SALES).where(F.col("date_id").isin(touched))
    merged = materialize(merge.upsert(target, new_facts.select(*schemas.GRAIN, "quantity", "payment_amount"),
                                      schemas.GRAIN, ["quantity", "payment_amount"]))
    wh.overwrite_partitions(W.F_SALES, merge.assign_fact_ids(merged, schemas.GRAIN))
    extend_first_purchases(wh, new_facts)


def first_purchases(wh: W.Warehouse) -> DataFrame:
    """The date of each customer's first fact, as the loads keep it."""
    return wh.read(W.FIRST_PURCHASES).groupBy("customer_id").agg(F.min("first_date").alias("first_date"))


def extend_first_purchases(wh: W.Warehouse, new_facts: DataFrame) -> None:
    """Add customers whose first fact is among the new ones."""
    new = new_facts.groupBy("customer_id").agg(C.date_of_id(F.min("date_id")).alias("first_date"))
    known = first_purchases(wh).withColumnRenamed("first_date", "_known")
    earlier = F.col("_known").isNull() | (F.col("first_date") < F.col("_known"))
    wh.append(W.FIRST_PURCHASES, materialize(new.join(known, "customer_id", "left").where(earlier)))


def correct_first_purchases(wh: W.Warehouse, customers: DataFrame) -> None:
    """Find the first facts of some customers again, after facts of theirs were withdrawn."""
    again = (wh.read(W.F_SALES).join(customers, "customer_id", "left_semi")
             .groupBy("customer_id").agg(C.date_of_id(F.min("date_id")).alias("first_date")))
    others = first_purchases(wh).join(customers, "customer_id", "left_anti")
    wh.replace(W.FIRST_PURCHASES, materialize(others.unionByName(again)))


def weekly_retention(wh: W.Warehouse, monday) -> DataFrame:
    """True weekly retention per item for the ISO week starting ``monday``, from that week's facts and the first purchases."""
    first = C.as_date(monday)
    days = [int((first + dt.timedelta(n)).strftime("%Y%m%d")) for n in range(7)]
    week = wh.read(W.F_SALES).where(F.col("date_id").isin(days)).withColumn("fact_date", C.date_of_id("date_id"))
    return retention.weekly_retention(week, first, first_purchases(wh))


def new_facts_of(wh: W.Warehouse, policy: str = "error", ds=None) -> tuple[DataFrame, int]:
    """Facts of the staged order lines, and how many lines were dated off ``ds``.

    A history load (``ds`` None) uses every staged line, a daily load only those dated ``ds``.
    """
    staged = wh.read(W.STAGING_ORDERS)
    off_date = 0
    if ds is not None:
        d = F.lit(C.as_date(ds))
        off_date = staged.where(C.order_date() != d).count()
        staged = staged.where(C.order_date() == d).withColumn("business_date", d)
    rows = materialize(facts.to_facts(staged, policy))
    checks.require_none(
        checks.check_not_null(rows, ["date_id", "item_id", "customer_id", "city_id"], schemas.GRAIN),
        "facts with a NULL key")
    return rows, off_date


def write_marts(wh: W.Warehouse, new_dimensions: dict[str, DataFrame], new_facts: DataFrame,
                calendar: DataFrame | None = None) -> None:
    """Write a load's calendar, dimension rows and facts once every fact has a date, an item and a customer."""
    after = {t: wh.read(t).unionByName(rows) for t, rows in new_dimensions.items()}
    missing = checks.facts_missing_parents(new_facts, after.get(W.D_ITEM, wh.read(W.D_ITEM)),
                                           after.get(W.D_CUSTOMER, wh.read(W.D_CUSTOMER)),
                                           wh.read(W.D_CALENDAR) if calendar is None else calendar)
    checks.require_none(missing, "facts without a dimension row")
    if calendar is not None:
        wh.replace(W.D_CALENDAR, calendar)
    for table, rows in new_dimensions.items():
        wh.append(table, rows)
    upsert_facts(wh, new_facts)


def upsert_retention(wh: W.Warehouse, rows: DataFrame) -> None:
    """Upsert retention rows on (period_name, period_id, item_id), replacing the six measures."""
    # ISO week numbers: at most 53 rows.
    touched = rows.select("period_id").distinct()
    target = wh.read(W.F_RETENTION).join(F.broadcast(touched), "period_id", "left_semi")
    merged = materialize(merge.upsert(target, rows, schemas.RETENTION_KEY, schemas.RETENTION_MEASURES))
    wh.overwrite_partitions(W.F_RETENTION, merged)


def _rows_of(wh: W.Warehouse, table: str, part: str, values: list) -> tuple[DataFrame, list]:
    """Rows of some partitions and which of these exist."""
    rows = wh.read(table).where(F.col(part).isin(values))
    return rows, [r[0] for r in rows.select(part).distinct().collect()]


def withdraw_facts(wh: W.Warehouse, dates: list, new_facts: DataFrame, before: DataFrame) -> None:
    """Take back what an earlier load of business dates wrote, before they are loaded again as ``new_facts``.

    ``before`` holds the facts of these days as they were before any load of the dates. Facts that are
    neither there nor among the new ones go; those only there get their old values back. Ids stay.
    """
    rows, days = _rows_of(wh, W.F_SALES, "date_id", [int(d.strftime("%Y%m%d")) for d in dates])
    if not days:
        return
    new = new_facts.select(*schemas.GRAIN, F.lit(True).alias("_new"))
    old = before.select(*schemas.GRAIN, F.struct("quantity", "payment_amount").alias("_old"))
    kept = (rows.join(new, schemas.GRAIN, "left").join(old, schemas.GRAIN, "left")
            .where(F.col("_new") | F.col("_old").isNotNull()))
    back = F.col("_new").isNull()
    values = {c: F.when(back, F.col(f"_old.{c}")).otherwise(F.col(c)) for c in ("quantity", "payment_amount")}
    kept = materialize(kept.withColumns(values).select(*rows.columns))
    gone = materialize(rows.join(kept, schemas.GRAIN, "left_anti").select("customer_id").distinct())
    wh.replace_partitions(W.F_SALES, kept, days)
    correct_first_purchases(wh, gone)


def clear_retention(wh: W.Warehouse, dates: list) -> None:
    """Remove the retention rows of the weeks of those dates that fall on the retention weekday."""
    days = [d for d in dates if d.weekday() == RETENTION_WEEKDAY]
    rows, weeks = _rows_of(wh, W.F_RETENTION, "period_id", [d.isocalendar().week for d in days])
    if not weeks:
        return
    bounds = [(d - dt.timedelta(d.weekday()), d + dt.timedelta(6 - d.weekday())) for d in days]
    names = [f"{a:%d.%m.%Y} - {b:%d.%m.%Y}" for a, b in bounds]
    wh.replace_partitions(W.F_RETENTION, materialize(rows.where(~F.col("period_name").isin(names))), weeks)


def facts_of_dates(f_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with their calendar date, the input of the retention statement."""
    cal = calendar.select("date_id", F.col("date_actual").alias("fact_date"))
    return f_sales.join(F.broadcast(cal), "date_id")


def load_retention(wh: W.Warehouse, ds) -> None:
    """Recompute and upsert the retention rows of business date ``ds``."""
    day = C.as_date(ds)
    f = wh.read(W.F_SALES).where(F.col("date_id") == F.lit(int(day.strftime("%Y%m%d"))))
    cal = wh.read(W.D_CALENDAR).where(F.col("date_actual") == F.lit(day))
    upsert_retention(wh, materialize(retention.daily_retention(facts_of_dates(f, cal), cal)))


def history_load(wh: W.Warehouse, feeds: Feeds, calendar_span, policy: str = "error") -> LoadReport:
    """Stage all history reports, add new dimension keys and upsert every line as a fact."""
    report = stage(wh, feeds, history=True)
    check_staged_orders(wh.read(W.STAGING_ORDERS), policy)
    new_facts, _ = new_facts_of(wh, policy)
    write_marts(wh, new_dimension_rows(wh), new_facts, new_calendar(wh, calendar_span))
    return report


def stage_daily(wh: W.Warehouse, feeds: Feeds, ds, policy: str = "last") -> LoadReport:
    """First step of a daily load: stage the day's increments and check them."""
    report = stage(wh, feeds.day(ds), history=False)
    check_staged_orders(wh.read(W.STAGING_ORDERS), policy)
    return report


def daily_load(wh: W.Warehouse, feeds: Feeds, ds, policy: str = "error",
               retention_weekday: int = RETENTION_WEEKDAY) -> LoadReport:
    """Load business date ``ds``: stage, dimensions, facts dated ``ds``, and retention on its weekday."""
    report = stage_daily(wh, feeds, ds, policy)
    new_dimensions = new_dimension_rows(wh)
    new_facts, report.off_date_lines = new_facts_of(wh, policy, ds)
    write_marts(wh, new_dimensions, new_facts)
    if C.as_date(ds).weekday() == retention_weekday:
        load_retention(wh, ds)
        report.retention_ran = True
    return report
