"""Staging: turn delivered feed files into staged rows.

Order and activity files are deduplicated per file on ``uniq_id``, keeping the
line that comes first in the file (lowest ``row_index``). All NULL ids of one
file count as one id. Research and price files are staged as they are.

Every staged order line carries ``batch_id`` (the file), ``business_date``
(NULL for history reports), ``row_index`` and the order columns, with
``status = 'shipped'`` for files that have no status column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.columns import DEFAULT_STATUS
from starmart.session import materialize

# Stands for the history load, which comes before every business date.
HISTORY_LOAD = "0001-01-01"
# Up to so many repeated keys are sent to every task, as a hash of 8 bytes each.
MOST_REPEATED = 5_000_000
STAGED_ORDER_COLUMNS = ["batch_id", "business_date", "row_index"] + schemas.names(schemas.ORDER_LINE)


def keep_first(rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keep the first row of each key group in file order.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a hot key (or the NULL id of a file) is cut to one row per
    input partition before it is exchanged.
    """
    order = order or ["row_index"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_first_of_repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """As :func:`keep_first`, for tables whose keys seldom repeat: only rows with a repeated key are shuffled.

    Repeated keys are found by their hashes. Keys that share a hash only by chance are still told apart, since
    their rows go through :func:`keep_first` too.
    """
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    repeated = materialize(hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("_key"))
    if repeated.count() > MOST_REPEATED:
        return keep_first(rows, keys)
    once = hashed.join(F.broadcast(repeated), "_key", "left_anti")
    again = hashed.join(F.broadcast(repeated), "_key", "left_semi")
    return once.unionByName(keep_first(again, keys)).drop("_key")


def default_status(orders: DataFrame) -> DataFrame:
    """Add ``status = 'shipped'`` only when the column is absent; existing NULLs stay NULL."""
    if "status" in orders.columns:
        return orders
    return orders.withColumn("status", F.lit(DEFAULT_STATUS))


def stage_order_history(history: DataFrame) -> DataFrame:
    """Staged lines of the history reports: first line per (report, uniq_id), status 'shipped'."""
    rows = (history.withColumnRenamed("report_id", "batch_id")
            .withColumn("business_date", F.lit(None).cast("date")))
    rows = default_status(rows)
    return keep_first_of_repeated(rows, ["batch_id", "uniq_id"]).select(*STAGED_ORDER_COLUMNS)


def stage_order_increments(increments: DataFrame) -> DataFrame:
    """Staged lines of daily increments: first line per (increment, uniq_id), status as sent."""
    rows = default_status(increments.withColumnRenamed("increment_id", "batch_id"))
    return keep_first_of_repeated(rows, ["batch_id", "uniq_id"]).select(*STAGED_ORDER_COLUMNS)


def stage_orders(history: DataFrame, increments: DataFrame) -> DataFrame:
    """Staged lines of every order file, history and increments together."""
    return stage_order_history(history).unionByName(stage_order_increments(increments))


def load_date(business_date: str = "business_date"):
    """Order of the loads: the history load first, then business dates ascending."""
    return F.coalesce(F.col(business_date), F.lit(HISTORY_LOAD).cast("date"))


def stage_activity(activity: DataFrame) -> DataFrame:
    """Staged activity: first row per (file, uniq_id); NULL ids of a file count as one id."""
    return keep_first(activity, ["batch_id", "uniq_id"])


def stage_research(research: DataFrame) -> DataFrame:
    """Research cells are staged whole: every row and column, no dedup."""
    return research.select("batch_id", *schemas.names(schemas.RESEARCH))


def stage_prices(prices: DataFrame) -> DataFrame:
    """Price lists are staged whole: names as sent, every row kept."""
    return prices.select("report_id", *schemas.names(schemas.PRICE))


def staged_row_counts(history: DataFrame, increments: DataFrame, activity: DataFrame,
                      research: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows read and rows staged per feed and file, as the loads log them.

    Deduplicated feeds stage one row per distinct ``uniq_id`` of the file, all
    NULL ids counting as one; research and price files stage every row.
    """
    def dedup_counts(rows: DataFrame, batch_col: str, feed: str) -> DataFrame:
        return (rows.groupBy(F.col(batch_col).alias("batch_id"))
                .agg(F.count(F.lit(1)).alias("rows_read"),
                     (F.count_distinct("uniq_id")
                      + F.max(F.col("uniq_id").isNull().cast("int"))).cast("long").alias("rows_staged"))
                .select(F.lit(feed).alias("feed"), "batch_id", "rows_read", "rows_staged"))

    def whole_counts(rows: DataFrame, batch_col: str, feed: str) -> DataFrame:
        return (rows.groupBy(F.col(batch_col).alias("batch_id"))
                .agg(F.count(F.lit(1)).alias("rows_read"))
                .select(F.lit(feed).alias("feed"), "batch_id", "rows_read",
                        F.col("rows_read").alias("rows_staged")))

    return (dedup_counts(history, "report_id", "user_order_log")
            .unionByName(dedup_counts(increments, "increment_id", "user_order_log"))
            .unionByName(dedup_counts(activity, "batch_id", "user_activity_log"))
            .unionByName(whole_counts(research, "batch_id", "customer_research"))
            .unionByName(whole_counts(prices, "report_id", "price_log")))


def order_log_dedup_report(history: DataFrame, increments: DataFrame) -> DataFrame:
    """Per file, the order ids staging finds more than once and whether the copies differ.

    One aggregation per (file, uniq_id): a column differs within the group when
    its min and max differ or when it is NULL on some copies only. Nothing is
    joined back, so a hot id costs no more than its partial aggregate.
    """
    h = history.withColumnRenamed("report_id", "batch_id")
    i = increments.withColumnRenamed("increment_id", "batch_id")
    out = []
    for rows in (h, i):
        cols = [c for c in rows.columns if c not in ("batch_id", "uniq_id", "row_index")]
        diffs = [F.coalesce(F.min(c) != F.max(c), F.lit(False))
                 | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))) for c in cols]
        differing = diffs[0]
        for d in diffs[1:]:
            differing = differing | d
        out.append(rows.groupBy("batch_id", "uniq_id")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.min("row_index").alias("kept_row_index"),
                        differing.alias("differing"))
                   .where(F.col("copies") > 1))
    return out[0].unionByName(out[1])
