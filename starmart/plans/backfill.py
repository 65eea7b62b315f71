"""The warehouse after the history load and every daily load of a date range.

Running ninety daily loads one after another costs ninety rounds of small
jobs. The result is fully determined by the loads' rules, so it is computed in
one pass with the load (history, or the business date) as a column:

* a dimension key takes its rows from the earliest load holding it;
* each load turns its lines dated on it into one fact per grain, and a grain
  keeps the values of the latest load that touched it;
* retention of a Tuesday reads the facts dated that Tuesday, which no later
  load can touch, since daily loads only write facts of their own date.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import columns as C
from starmart.operators import dimensions, facts, merge, retention, staging
from starmart.operators.calendar import lookup_date_id, order_date_span
from starmart.plans import loads
from starmart.plans import warehouse as W
from starmart.session import materialize
from starmart.sources.tables import Feeds

log = logging.getLogger(__name__)

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-03-31"


@dataclass(frozen=True)
class MartFrames:
    """Lazily computed marts: the dimensions, the facts and the retention mart."""

    staged: DataFrame
    d_item: DataFrame
    d_city: DataFrame
    d_customer: DataFrame
    f_sales: DataFrame
    f_customer_retention: DataFrame


def increments_in_range(feeds: Feeds, start, end) -> DataFrame:
    bd = F.col("business_date")
    return feeds.order_increments.where((bd >= F.lit(C.as_date(start))) & (bd <= F.lit(C.as_date(end))))


def staged_lines(feeds: Feeds, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Staged lines of the history reports and of the increments of business dates in range."""
    return staging.stage_orders(feeds.order_history, increments_in_range(feeds, start, end))


def undated_loads(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Loads that a calendar stops: ``load_date`` and how many lines to be loaded have a date that it lacks."""
    lines = facts.on_load_date(staged).withColumn("load_date", staging.load_date())
    return (lookup_date_id(lines, calendar).where(F.col("date_id").isNull())
            .groupBy("load_date").agg(F.count(F.lit(1)).alias("undated_lines")))


def lines_of_dated_loads(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged lines without those of loads that the calendar stops."""
    stopped = undated_loads(staged, calendar).select("load_date")
    return staged.withColumn("load_date", staging.load_date()).join(stopped, "load_date", "left_anti").drop("load_date")


def with_calendar_ids(f_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with the date ids of a delivered calendar in place of the warehouse's own."""
    dated = f_sales.withColumn("_date", C.date_of_id("date_id")).drop("date_id")
    return lookup_date_id(dated, calendar, "_date").select(*f_sales.columns)


def facts_with_ids(latest: DataFrame) -> DataFrame:
    """Number a fact table built from scratch."""
    rows = latest.withColumn("id", F.lit(None).cast("long")).select(*schemas.names(schemas.F_SALES))
    return merge.assign_fact_ids(rows, schemas.GRAIN)


def tuesday_retention(f_sales: DataFrame, start, end, weekday: int = loads.RETENTION_WEEKDAY,
                      calendar: DataFrame | None = None) -> DataFrame:
    """Retention rows of every business date in range that falls on the retention weekday, by the calendar's weeks."""
    d = C.date_of_id("date_id")
    in_range = (d >= F.lit(C.as_date(start))) & (d <= F.lit(C.as_date(end))) & (C.weekday_number(d) == weekday)
    return retention.daily_retention(f_sales.where(in_range).withColumn("fact_date", d), calendar)


def marts_from_staged(staged: DataFrame, start=DEFAULT_START, end=DEFAULT_END, policy: str = "error",
                      with_ids: bool = True) -> MartFrames:
    """Every mart as the loads of the given staged lines leave it."""
    latest = facts.latest_facts(staged, policy)
    return MartFrames(
        staged=staged,
        d_item=dimensions.items_after_loads(staged),
        d_city=dimensions.cities_after_loads(staged),
        d_customer=dimensions.customers_after_loads(staged),
        f_sales=facts_with_ids(latest) if with_ids else latest,
        f_customer_retention=tuesday_retention(latest, start, end),
    )


def marts_after_loads(feeds: Feeds, start=DEFAULT_START, end=DEFAULT_END, policy: str = "error",
                      with_ids: bool = True) -> MartFrames:
    """Every mart as history plus daily loads from ``start`` to ``end`` leave it."""
    return marts_from_staged(staged_lines(feeds, start, end), start, end, policy, with_ids)


def check_dimension_keys(frames: MartFrames) -> None:
    """Fail when the first load of an item or customer holds it under two names."""
    dimensions.assert_unique_key(frames.d_item, "item_id", "d_item")
    dimensions.assert_unique_key(frames.d_customer, "customer_id", "d_customer")


def load_range(wh: W.Warehouse, staged: DataFrame, start, end, policy: str = "error",
               calendar_span=None, delivered: DataFrame | None = None) -> None:
    """Load staged lines of several loads at once into a warehouse that may hold earlier loads.

    ``staged`` holds the history lines (``business_date`` NULL) and/or the
    increments of business dates from ``start`` to ``end``. Dimensions only
    gain unseen keys, taken from the earliest load holding them; facts are
    upserted keeping existing ids; retention is recomputed for every retention
    weekday in range from the facts the upsert leaves.

    With a ``delivered`` calendar, a load that has a line to be loaded on a date missing there writes no facts
    and is logged; its dimension keys are added. The warehouse keeps the calendar's weeks, but keys
    days by its own ids, which fact ids are made from (see ``with_calendar_ids``).
    """
    staged = materialize(staged)
    loads.check_staged_orders(staged, policy)
    frames = marts_from_staged(staged, start, end, policy, with_ids=False)
    new_items = materialize(dimensions.new_keys(frames.d_item, wh.read(W.D_ITEM), "item_id"))
    new_cities = materialize(dimensions.new_keys(frames.d_city, wh.read(W.D_CITY), "city_id"))
    new_customers = materialize(dimensions.new_keys(frames.d_customer, wh.read(W.D_CUSTOMER), "customer_id"))
    dimensions.assert_unique_key(new_items, "item_id", "d_item")
    dimensions.assert_unique_key(new_customers, "customer_id", "d_customer")
    calendar = loads.new_calendar(wh, calendar_span) if calendar_span else None
    latest = frames.f_sales
    if delivered is not None:
        for load in undated_loads(staged, delivered).collect():  # at most one for each business date
            log.warning("load %s writes no facts: %d lines lack a calendar date", load["load_date"], load["undated_lines"])
        latest = facts.latest_facts(lines_of_dated_loads(staged, delivered), policy)
        calendar = delivered.withColumn("date_id", C.date_id("date_actual"))
    latest = materialize(latest)
    loads.write_marts(wh, {W.D_ITEM: new_items, W.D_CITY: new_cities, W.D_CUSTOMER: new_customers}, latest, calendar)
    loads.upsert_retention(wh, materialize(tuesday_retention(wh.read(W.F_SALES), start, end, calendar=delivered)))


def backfill(wh: W.Warehouse, feeds: Feeds, calendar_span, start=DEFAULT_START, end=DEFAULT_END,
             policy: str = "error") -> None:
    """Write the warehouse that the history load and each daily load of the range give.

    Works on an empty warehouse or on one that already holds earlier loads of
    the same feeds. Staging is left holding the last day's batch, as the last
    daily load would leave it.
    """
    load_range(wh, staged_lines(feeds, start, end), start, end, policy, calendar_span)
    loads.stage(wh, feeds.day(end), history=False)


def calendar_span(feeds: Feeds):
    """Span of the calendar a warehouse of these feeds needs: first to last order date."""
    return order_date_span(feeds.order_history, feeds.order_increments)
