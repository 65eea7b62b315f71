"""Runnable jobs: each takes a Spark session and the folder of feed tables.

Every job reads the whole feed tables it needs and returns a DataFrame. Jobs
that load the warehouse write it to a new folder below the session's
``spark.checkpoint.dir`` and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import columns as C
from starmart.operators import calendar, checks, dimensions, facts, retention, staging
from starmart.plans import backfill as B
from starmart.plans import audit, loads, reports
from starmart.plans.corrections import apply_late_corrections as correct
from starmart.plans.schema_change import add_status_column as add_status, create_staged_table
from starmart.plans import warehouse as W
from starmart.session import materialize, scratch_path
from starmart.sources.tables import CALENDAR, Feeds, first_batch_of_date, read_feeds, read_table, select_batch as pick_batch

DEFAULT_DS = "2024-01-09"
DEFAULT_WEEK = "2024-01-08"
CALENDAR_GAP_SPAN = ("2023-01-01", "2024-03-31")
GRAIN_POLICY = "last"


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return read_feeds(spark, folder)


def _history_staged(feeds: Feeds) -> DataFrame:
    return staging.stage_order_history(feeds.order_history)


def _all_staged(feeds: Feeds) -> DataFrame:
    return staging.stage_orders(feeds.order_history, feeds.order_increments)


def _increments_staged(feeds: Feeds) -> DataFrame:
    return staging.stage_order_increments(feeds.order_increments)


def _warehouse(spark: SparkSession, purpose: str) -> W.Warehouse:
    return W.Warehouse(spark, scratch_path(spark, purpose))


def _marts(feeds: Feeds) -> B.MartFrames:
    return B.marts_after_loads(feeds, B.DEFAULT_START, B.DEFAULT_END, GRAIN_POLICY)


# ---- staging -------------------------------------------------------------

def stage_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the history order files into a new warehouse and return the staged table."""
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "stage-order-log")
    wh.replace(W.STAGING_ORDERS, _history_staged(feeds))
    return (wh.read(W.STAGING_ORDERS).withColumnRenamed("batch_id", "report_id")
            .select("report_id", *schemas.names(schemas.ORDER_LINE)))


def stage_order_log_increment(spark: SparkSession, folder: str, ds=DEFAULT_DS) -> DataFrame:
    """Stage one business date's order increments and return the staged table."""
    feeds = _feeds(spark, folder).day(ds)
    wh = _warehouse(spark, "stage-order-increment")
    wh.replace(W.STAGING_ORDERS, staging.stage_order_increments(feeds.order_increments))
    return (wh.read(W.STAGING_ORDERS).withColumnRenamed("batch_id", "increment_id")
            .select("increment_id", *schemas.names(schemas.ORDER_LINE)))


def stage_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    return (staging.stage_activity(_feeds(spark, folder).activity)
            .select("batch_id", *schemas.names(schemas.ACTIVITY)))


def stage_customer_research(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_research(_feeds(spark, folder).research)


def stage_price_log(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_prices(_feeds(spark, folder).prices)


def select_batch(spark: SparkSession, folder: str, batch: str | None = None) -> DataFrame:
    """Every row of one delivered increment file; by default the first file of 2024-01-09."""
    inc = _feeds(spark, folder).order_increments
    if batch is None:
        batch = first_batch_of_date(inc, C.as_date(DEFAULT_DS)).first()["increment_id"]
    return pick_batch(inc, batch)


def staged_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return staging.staged_row_counts(f.order_history, f.order_increments, f.activity, f.research, f.prices)


def order_log_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return staging.order_log_dedup_report(f.order_history, f.order_increments)


def add_status_column(spark: SparkSession, folder: str) -> DataFrame:
    """Stage history lines into a table without status, then add the column twice."""
    staged = _history_staged(_feeds(spark, folder)).drop("status")
    table = create_staged_table(spark, staged, scratch_path(spark, "staged-without-status"))
    add_status(spark, table)
    add_status(spark, table)
    return spark.table(table).select("uniq_id", "status")


# ---- dimensions ----------------------------------------------------------

def _load_dimension_from_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "load-" + table.split("/")[-1])
    wh.create_missing()
    wh.replace(W.STAGING_ORDERS, _history_staged(feeds))
    loads.load_dimension(wh, table)
    return wh.read(table)


def load_d_item(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension_from_history(spark, folder, W.D_ITEM)


def load_d_city(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension_from_history(spark, folder, W.D_CITY)


def load_d_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension_from_history(spark, folder, W.D_CUSTOMER)


def d_item_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    frames = _marts(_feeds(spark, folder))
    dimensions.assert_unique_key(frames.d_item, "item_id", "d_item")
    return frames.d_item


def d_city_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return _marts(_feeds(spark, folder)).d_city


def d_customer_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    frames = _marts(_feeds(spark, folder))
    dimensions.assert_unique_key(frames.d_customer, "customer_id", "d_customer")
    return frames.d_customer


def build_d_calendar(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Calendar for the span of the order data unless a span is given."""
    if start is None or end is None:
        f = _feeds(spark, folder)
        lo, hi = calendar.order_date_span(f.order_history, f.order_increments)
        start, end = start or lo, end or hi
    return calendar.build_d_calendar(spark, start, end)


def new_items_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.new_items_by_day(_all_staged(_feeds(spark, folder)))


def dimension_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dimension_name_conflicts(_all_staged(_feeds(spark, folder)))


def customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.customer_cities(_all_staged(_feeds(spark, folder)))


def item_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.item_name_drift(_all_staged(_feeds(spark, folder)))


# ---- facts and checks ----------------------------------------------------

def fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_lines(_increments_staged(_feeds(spark, folder)))


def grain_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return facts.grain_collisions(_all_staged(_feeds(spark, folder)))


def dropped_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return facts.dropped_late_rows(_increments_staged(_feeds(spark, folder)))


def status_profile(spark: SparkSession, folder: str) -> DataFrame:
    return facts.status_profile(_increments_staged(_feeds(spark, folder)))


def refund_share_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return facts.refund_share_by_item(_increments_staged(_feeds(spark, folder)))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_all_staged(_feeds(spark, folder)), checks.REQUIRED_ORDER_COLUMNS,
                                 ["batch_id", "row_index"])


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_domain(_all_staged(_feeds(spark, folder)), ["batch_id", "uniq_id"])


def check_unique_uniq_id(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_uniq_id(_increments_staged(_feeds(spark, folder)))


def calendar_gaps(spark: SparkSession, folder: str, start=CALENDAR_GAP_SPAN[0],
                  end=CALENDAR_GAP_SPAN[1]) -> DataFrame:
    return calendar.calendar_gaps(_all_staged(_feeds(spark, folder)), start, end)


def load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each load keeps the rules of the warehouse's tables, before anything is written."""
    return audit.load_gate(_all_staged(_feeds(spark, folder)), read_table(spark, folder, CALENDAR))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and money received, stored and lost on the way, per order date."""
    return audit.sales_reconciliation(_all_staged(_feeds(spark, folder)))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Facts after the backfill without an item, customer or calendar row."""
    feeds = _feeds(spark, folder)
    frames = B.marts_from_staged(materialize(B.staged_lines(feeds)), policy=GRAIN_POLICY, with_ids=False)
    cal = calendar.build_calendar_for_orders(spark, feeds.order_history, feeds.order_increments)
    return checks.facts_missing_parents(materialize(frames.f_sales), frames.d_item, frames.d_customer, cal)


def retention_days(spark: SparkSession, folder: str, weekday: int = loads.RETENTION_WEEKDAY) -> DataFrame:
    return calendar.retention_days(_feeds(spark, folder).order_increments, weekday)


# ---- retention -----------------------------------------------------------

def _facts_of_day(feeds: Feeds, ds) -> DataFrame:
    """The facts a daily load of ``ds`` writes, from that day's increments alone."""
    day = C.as_date(ds)
    staged = staging.stage_order_increments(feeds.day(day).order_increments)
    return (facts.to_facts(staged.where(C.order_date() == F.lit(day)), GRAIN_POLICY)
            .withColumn("fact_date", F.lit(day)))


def customer_retention(spark: SparkSession, folder: str, ds=DEFAULT_DS) -> DataFrame:
    """Retention rows of one Tuesday, upserted into a new mart and read back."""
    day = C.as_date(ds)
    wh = _warehouse(spark, "customer-retention")
    wh.create_missing()
    if day.weekday() == loads.RETENTION_WEEKDAY:
        rows = retention.daily_retention(_facts_of_day(_feeds(spark, folder), day))
        loads.upsert_retention(wh, rows)
    return wh.read(W.F_RETENTION)


def segment_flags(spark: SparkSession, folder: str, ds=DEFAULT_DS) -> DataFrame:
    return retention.segment_flags(_facts_of_day(_feeds(spark, folder), ds))


def customer_retention_weekly(spark: SparkSession, folder: str, week=DEFAULT_WEEK) -> DataFrame:
    f = _marts(_feeds(spark, folder)).f_sales
    return retention.weekly_retention(f.withColumn("fact_date", C.date_of_id("date_id")), week)


def retention_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return _marts(_feeds(spark, folder)).f_customer_retention


def retention_on_delivered_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The retention mart after the backfill, with the weeks of the delivered calendar."""
    delivered = read_table(spark, folder, CALENDAR)
    lines = B.lines_of_dated_loads(B.staged_lines(_feeds(spark, folder)), delivered)
    return B.tuesday_retention(facts.latest_facts(lines, GRAIN_POLICY), B.DEFAULT_START, B.DEFAULT_END, calendar=delivered)


# ---- fact reports --------------------------------------------------------

def customer_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_first_purchase(_marts(_feeds(spark, folder)).f_sales)


def weekly_purchase_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_purchase_count(_marts(_feeds(spark, folder)).f_sales)


def weekly_item_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_item_net_revenue(_marts(_feeds(spark, folder)).f_sales)


def top_items_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_items_by_week(reports.weekly_item_net_revenue(_marts(_feeds(spark, folder)).f_sales))


def bulk_buyer_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bulk_buyer_share(_marts(_feeds(spark, folder)).f_sales)


def daily_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    frames = _marts(_feeds(spark, folder))
    return reports.daily_sales_by_city(frames.f_sales, frames.d_city)


def approx_weekly_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_weekly_customers(_marts(_feeds(spark, folder)).f_sales)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles(_history_staged(_feeds(spark, folder)))


def price_vs_paid(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return reports.price_vs_paid(_history_staged(feeds), staging.stage_prices(feeds.prices))


def activity_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.activity_daily_summary(staging.stage_activity(_feeds(spark, folder).activity))


def activity_purchase_match(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return reports.activity_purchase_match(staging.stage_activity(feeds.activity), _all_staged(feeds))


def research_latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    return reports.research_latest_cells(_feeds(spark, folder).research)


def research_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.research_daily_totals(reports.research_latest_cells(_feeds(spark, folder).research))


def daily_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_load_report(_increments_staged(_feeds(spark, folder)))


def monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cohorts(_marts(_feeds(spark, folder)).f_sales)


def name_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.name_history(_all_staged(_feeds(spark, folder)))


# ---- loads ---------------------------------------------------------------

def _span(feeds: Feeds):
    return B.calendar_span(feeds)


def history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all history reports into a new warehouse; returns f_sales."""
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "history-load")
    loads.history_load(wh, feeds, _span(feeds), GRAIN_POLICY)
    return wh.read(W.F_SALES)


def _warehouse_before(spark: SparkSession, feeds: Feeds, ds, purpose: str) -> W.Warehouse:
    """A new warehouse holding history and the daily loads of every business date before ``ds``."""
    wh = _warehouse(spark, purpose)
    before = C.as_date(ds) - dt.timedelta(days=1)
    B.backfill(wh, feeds, _span(feeds), B.DEFAULT_START, before, GRAIN_POLICY)
    return wh


def _facts_dated(wh: W.Warehouse, ds) -> DataFrame:
    return wh.read(W.F_SALES).where(F.col("date_id") == F.lit(int(C.as_date(ds).strftime("%Y%m%d"))))


def daily_load(spark: SparkSession, folder: str, ds=DEFAULT_DS) -> DataFrame:
    """Daily load of ``ds`` after history and the earlier days; returns the facts dated ``ds``."""
    feeds = _feeds(spark, folder)
    wh = _warehouse_before(spark, feeds, ds, "daily-load")
    loads.daily_load(wh, feeds, ds, GRAIN_POLICY)
    return _facts_dated(wh, ds)


def increment_rerun(spark: SparkSession, folder: str, ds=DEFAULT_DS) -> DataFrame:
    """The daily load of ``ds`` run twice; returns the facts dated ``ds`` after the second run."""
    feeds = _feeds(spark, folder)
    wh = _warehouse_before(spark, feeds, ds, "increment-rerun")
    loads.daily_load(wh, feeds, ds, GRAIN_POLICY)
    loads.daily_load(wh, feeds, ds, GRAIN_POLICY)
    return _facts_dated(wh, ds)


def resume_daily_load(spark: SparkSession, folder: str, ds=DEFAULT_DS) -> DataFrame:
    """A daily load that stopped after its dimension writes, then run again from the start."""
    feeds = _feeds(spark, folder)
    wh = _warehouse_before(spark, feeds, ds, "resume-daily-load")
    loads.stage_daily(wh, feeds, ds)
    loads.load_dimensions(wh)
    loads.daily_load(wh, feeds, ds, GRAIN_POLICY)
    return _facts_dated(wh, ds)


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill 2024-01-01 to 2024-03-31 into a new warehouse; returns f_sales."""
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "backfill")
    B.backfill(wh, feeds, _span(feeds), B.DEFAULT_START, B.DEFAULT_END, GRAIN_POLICY)
    return wh.read(W.F_SALES)


def backfill_on_delivered_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill with date ids looked up in the delivered calendar; loads with a missing date write no facts."""
    wh, delivered = _warehouse(spark, "backfill-delivered"), read_table(spark, folder, CALENDAR)
    B.load_range(wh, B.staged_lines(_feeds(spark, folder)), B.DEFAULT_START, B.DEFAULT_END, GRAIN_POLICY, delivered=delivered)
    return B.with_calendar_ids(wh.read(W.F_SALES), delivered)


def history_reload(spark: SparkSession, folder: str) -> DataFrame:
    """History loaded again into a backfilled warehouse; returns f_sales afterwards."""
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "history-reload")
    B.backfill(wh, feeds, _span(feeds), B.DEFAULT_START, B.DEFAULT_END, GRAIN_POLICY)
    loads.history_load(wh, feeds, _span(feeds), GRAIN_POLICY)
    return wh.read(W.F_SALES)


def apply_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """f_sales after the backfill with resent lines upserted onto their own dates."""
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "late-corrections")
    B.backfill(wh, feeds, _span(feeds), B.DEFAULT_START, B.DEFAULT_END, GRAIN_POLICY)
    correct(wh, feeds)
    return wh.read(W.F_SALES)


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fact ids before and after the late corrections, to show that ids never change."""
    feeds = _feeds(spark, folder)
    wh = _warehouse(spark, "surrogate-ids")
    B.backfill(wh, feeds, _span(feeds), B.DEFAULT_START, B.DEFAULT_END, GRAIN_POLICY)
    before = materialize(wh.read(W.F_SALES).select(*schemas.GRAIN, F.col("id").alias("id_before")))
    correct(wh, feeds)
    after = wh.read(W.F_SALES).select(*schemas.GRAIN, "id")
    return after.join(before, schemas.GRAIN, "left").select(*schemas.GRAIN, "id_before", "id")
