"""Column functions, coercion, upsert and checks on rows built in the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators import merge
from starmart import schemas


def test_week_label_rounding_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 9), Decimal("10.50")), (dt.date(2024, 12, 31), Decimal("-6.50"))],
                               "d date, x decimal(12,2)")
    r = df.select(C.period_name(C.week_start("d"), C.week_end("d")).alias("p"), C.iso_week("d").alias("w"),
                  C.round_half_away("x").alias("r"), C.weekday_number("d").alias("wd"),
                  C.date_id("d").alias("id")).collect()
    assert [tuple(x) for x in r] == [("08.01.2024 - 14.01.2024", 2, 11, 1, 20240109),
                                     ("30.12.2024 - 05.01.2025", 1, -7, 1, 20241231)]


def test_refund_sign_only_for_exact_status(spark):
    df = spark.createDataFrame([("refunded", Decimal("2.00")), ("Refunded", Decimal("2.00")),
                                ("refunded ", Decimal("2.00")), (None, Decimal("2.00"))],
                               "status string, payment_amount decimal(10,2)")
    assert [r[0] for r in df.select(C.signed_amount()).collect()] == [Decimal("-2.00")] + [Decimal("2.00")] * 3


def test_upsert_replaces_with_null_and_keeps_ids(spark):
    target = spark.createDataFrame([(1, 20240109, 1, 1, 1, 1, Decimal("1.00")),
                                    (2, 20240109, 2, 1, 1, 1, Decimal("2.00"))], schemas.F_SALES)
    source = spark.createDataFrame([(20240109, 1, 1, 1, 3, None), (20240109, 3, 1, 1, 1, Decimal("5.00"))],
                                   "date_id int, item_id int, customer_id int, city_id int, quantity bigint, "
                                   "payment_amount decimal(10,2)")
    merged = merge.upsert(target, source, schemas.GRAIN, ["quantity", "payment_amount"])
    rows = {r.item_id: r for r in merge.assign_fact_ids(merged, schemas.GRAIN).collect()}
    assert rows[1].id == 1 and rows[1].quantity == 3 and rows[1].payment_amount is None
    assert rows[2].id == 2 and rows[2].payment_amount == Decimal("2.00")
    assert rows[3].id not in (1, 2) and rows[3].id is not None


def test_new_ids_are_unique_across_buckets(spark):
    rows = spark.range(5000).select(F.lit(None).cast("long").alias("id"), F.lit(20240109).alias("date_id"),
                                    F.col("id").cast("int").alias("item_id"), F.lit(1).alias("customer_id"),
                                    F.lit(1).alias("city_id"))
    ids = merge.assign_fact_ids(rows, schemas.GRAIN, buckets=16).select("id")
    assert ids.distinct().count() == 5000 and ids.where("id is null").count() == 0
