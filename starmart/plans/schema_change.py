"""Schema change of a stored staging table: adding the ``status`` column.

Older staged order tables were written before feeds carried a status. Adding
the column is a catalog change only; the stored files are not rewritten and
their rows read NULL for it. Running the change again does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_staged_table(spark: SparkSession, rows: DataFrame, location: str) -> str:
    """Write ``rows`` as a Parquet table at ``location`` and register it; returns the table name."""
    rows.write.mode("overwrite").parquet(location)
    name = f"staged_order_log_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return name


def add_status_column(spark: SparkSession, table: str) -> bool:
    """Add ``status STRING`` to ``table`` unless it has it; returns whether the column was added."""
    if "status" in spark.table(table).columns:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (status STRING)")
    return True
