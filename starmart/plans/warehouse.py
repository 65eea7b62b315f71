"""The star schema as Parquet tables below one root folder.

Staging tables are replaced by every load. Dimensions are append-only. The
fact table is partitioned by ``date_id`` and the retention mart by
``period_id``, so an upsert rewrites only the partitions its source touches
(dynamic partition overwrite) and reads of one day prune the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from starmart import schemas
from starmart.session import read_or_empty

STAGING_ORDERS = "staging/user_order_log"
STAGING_ACTIVITY = "staging/user_activity_log"
STAGING_RESEARCH = "staging/customer_research"
STAGING_PRICES = "staging/price_log"
D_ITEM = "mart/d_item"
D_CITY = "mart/d_city"
D_CUSTOMER = "mart/d_customer"
D_CALENDAR = "mart/d_calendar"
F_SALES = "mart/f_sales"
F_RETENTION = "mart/f_customer_retention"
# When each customer first bought; a customer may have several rows, of which the earliest holds.
FIRST_PURCHASES = "mart/first_purchases"

STAGED_ORDER_TABLE = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("business_date", T.DateType()),
     T.StructField("row_index", T.LongType())] + list(schemas.ORDER_LINE.fields))
STAGED_ACTIVITY_TABLE = schemas.STAGED_ACTIVITY
STAGED_RESEARCH_TABLE = schemas.STAGED_RESEARCH
STAGED_PRICE_TABLE = T.StructType([T.StructField("report_id", T.StringType())] + list(schemas.PRICE.fields))

TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    STAGING_ORDERS: (STAGED_ORDER_TABLE, []),
    STAGING_ACTIVITY: (STAGED_ACTIVITY_TABLE, []),
    STAGING_RESEARCH: (STAGED_RESEARCH_TABLE, []),
    STAGING_PRICES: (STAGED_PRICE_TABLE, []),
    D_ITEM: (schemas.D_ITEM, []),
    D_CITY: (schemas.D_CITY, []),
    D_CUSTOMER: (schemas.D_CUSTOMER, []),
    D_CALENDAR: (schemas.D_CALENDAR, []),
    F_SALES: (schemas.F_SALES, ["date_id"]),
    FIRST_PURCHASES: (schemas.FIRST_PURCHASES, []),
    F_RETENTION: (schemas.F_CUSTOMER_RETENTION, ["period_id"]),
}


@dataclass(frozen=True)
class Warehouse:
    """Table locations below ``root`` and the few write modes the loads use."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def schema(self, table: str) -> T.StructType:
        return TABLES[table][0]

    def read(self, table: str) -> DataFrame:
        """The table's rows in its declared column order; a table never written reads empty."""
        schema, _ = TABLES[table]
        return read_or_empty(self.spark, self.path(table), schema).select(*schemas.names(schema))

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        schema, _ = TABLES[table]
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the whole table (staging, calendar); the number of rows, counted while they are written."""
        _, parts = TABLES[table]
        written = Observation()
        w = self._conform(table, df).observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(self.path(table))
        return written.get["rows"]

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows (insert-only dimensions)."""
        self._conform(table, df).write.mode("append").parquet(self.path(table))

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; other partitions stay.

        ``df`` must hold the complete new content of each partition it touches.
        Rows are range-partitioned on the partition column and the key, so a
        day holding many rows is still written by several tasks.
        """
        _, parts = TABLES[table]
        rows = self._conform(table, df)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        order = parts + [c for c in rows.columns if c in schemas.GRAIN + schemas.RETENTION_KEY and c not in parts]
        (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(table)))

    def replace_partitions(self, table: str, df: DataFrame, values: list) -> None:
        """Replace the partitions with the given values, also those of which ``df`` has no rows."""
        schema, (part,) = TABLES[table]
        left = {r[0] for r in df.select(part).distinct().collect()}
        if left:
            self.overwrite_partitions(table, df)
        empty = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part]))
        for value in set(values) - left:
            empty.write.mode("overwrite").parquet(f"{self.path(table)}/{part}={value}")

    def create_missing(self) -> None:
        """Create every table that does not exist yet as an empty table."""
        for table, (schema, parts) in TABLES.items():
            try:
                self.spark.read.schema(schema).parquet(self.path(table))
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                w = self.spark.createDataFrame([], schema).write.mode("overwrite")
                if parts:
                    w = w.partitionBy(*parts)
                w.parquet(self.path(table))
