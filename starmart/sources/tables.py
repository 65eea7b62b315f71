"""Readers of the raw feed tables and the batch selector.

Each feed is one Parquet table. A batch column names the delivered file a row
came from and ``row_index`` is that file's leading index column, so file order
is ``row_index``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_HISTORY = "user_order_log"
ORDER_INCREMENTS = "user_order_log_inc"
ACTIVITY = "user_activity_log"
RESEARCH = "customer_research"
PRICES = "price_log"
CALENDAR = "d_calendar"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The five raw feeds of the warehouse, as lazily read DataFrames."""

    order_history: DataFrame
    order_increments: DataFrame
    activity: DataFrame
    research: DataFrame
    prices: DataFrame

    def history_activity(self) -> DataFrame:
        return self.activity.where(F.col("business_date").isNull())

    def history_research(self) -> DataFrame:
        return self.research.where(F.col("business_date").isNull())

    def day(self, ds) -> "Feeds":
        """The increments of one business date (prices have no increments)."""
        d = F.lit(ds).cast("date")
        return Feeds(
            order_history=self.order_history.limit(0),
            order_increments=self.order_increments.where(F.col("business_date") == d),
            activity=self.activity.where(F.col("business_date") == d),
            research=self.research.where(F.col("business_date") == d),
            prices=self.prices.limit(0),
        )


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Open the five feed tables stored in ``folder``."""
    return Feeds(
        order_history=read_table(spark, folder, ORDER_HISTORY),
        order_increments=read_table(spark, folder, ORDER_INCREMENTS),
        activity=read_table(spark, folder, ACTIVITY),
        research=read_table(spark, folder, RESEARCH),
        prices=read_table(spark, folder, PRICES),
    )


def select_batch(rows: DataFrame, batch_id: str, batch_col: str = "increment_id") -> DataFrame:
    """All rows of one delivered file, unchanged; the id is compared exactly."""
    return rows.where(F.col(batch_col) == F.lit(batch_id))


def first_batch_of_date(rows: DataFrame, ds, batch_col: str = "increment_id") -> DataFrame:
    """One-row frame with the smallest batch id delivered for a business date."""
    return (rows.where(F.col("business_date") == F.lit(ds).cast("date"))
            .agg(F.min(batch_col).alias(batch_col)))
