"""From staged order lines to sales facts.

A fact is one (date_id, item_id, customer_id, city_id) grain with its quantity
and signed amount: refunds (status exactly ``refunded``) are negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.schemas import GRAIN
from starmart.operators.staging import load_date


class GrainCollisionError(ValueError):
    """Several staged lines of one load map to the same fact grain."""


POLICIES = ("error", "last")


def fact_lines(staged_increments: DataFrame) -> DataFrame:
    """Each staged increment line in fact form: date id, on-date flag, signed amount, revenue."""
    d = C.order_date()
    amount = C.signed_amount()
    return staged_increments.select(
        F.col("batch_id").alias("increment_id"), "uniq_id",
        C.date_id(d).alias("date_id"),
        (d == F.col("business_date")).alias("on_business_date"),
        amount.alias("signed_amount"),
        C.line_revenue(amount, "quantity").alias("line_revenue"),
    )


def on_load_date(staged: DataFrame) -> DataFrame:
    """The lines a load turns into facts: all history lines, and increment lines dated on their business date."""
    return staged.where(F.col("business_date").isNull()
                        | (C.order_date() == F.col("business_date")))


def with_grain(staged: DataFrame) -> DataFrame:
    """Add the grain's ``date_id`` and the signed amount, and the load each line belongs to."""
    return staged.select(
        "*",
        load_date().alias("load_date"),
        C.date_id(C.order_date()).alias("date_id"),
        C.signed_amount().alias("signed_amount"),
    )


def grain_collisions(staged: DataFrame) -> DataFrame:
    """Fact grains that several lines of one load map to, with the line 'last' keeps.

    ``staged`` holds the staged lines of many loads; a load is the history
    reports together (``batch_date`` NULL) or one business date, restricted to
    lines dated on it.
    """
    g = with_grain(on_load_date(staged))
    return (g.groupBy(F.col("business_date").alias("batch_date"), *GRAIN)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.max_by("uniq_id", F.struct("date_time", "uniq_id")).alias("kept_uniq_id"))
            .where(F.col("lines") > 1))


def to_facts(staged: DataFrame, policy: str = "error") -> DataFrame:
    """One fact per load and grain from staged lines that the load turns into facts.

    ``policy='last'`` keeps the line with the greatest (date_time, uniq_id);
    ``policy='error'`` raises :class:`GrainCollisionError` before anything is
    written when any grain has several lines (the fact table's unique grain). The
    pick is a partial aggregate, so a hot grain or customer is combined on the
    map side before the shuffle.

    Returns ``load_date``, the grain, ``quantity``, ``payment_amount`` (signed)
    and ``date_time``/``uniq_id`` of the kept line.
    """
    kept = _checked_lines(staged, policy).groupBy("load_date", *GRAIN).agg(_last_line("date_time", "uniq_id"))
    return kept.select("load_date", *GRAIN, "k.quantity", "k.payment_amount", "k.date_time", "k.uniq_id")


def latest_facts(staged: DataFrame, policy: str = "error") -> DataFrame:
    """Per grain, the fact of the latest load that wrote it, with the line that :func:`to_facts` keeps of that load."""
    kept = _checked_lines(staged, policy).groupBy(*GRAIN).agg(_last_line("load_date", "date_time", "uniq_id"))
    return kept.select(*GRAIN, "k.quantity", "k.payment_amount")


def _checked_lines(staged: DataFrame, policy: str) -> DataFrame:
    """The lines that become facts with their grain, once the policy allows them."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    g = with_grain(on_load_date(staged))
    if policy == "error":
        clash = g.groupBy("load_date", *GRAIN).count().where(F.col("count") > 1)
        if clash.limit(1).count() > 0:
            raise GrainCollisionError("several staged lines share a fact grain in one load")
    return g


def _last_line(*order: str):
    """The line that is last in the given order, with its values."""
    return F.max(F.struct(*order, "quantity", F.col("signed_amount").alias("payment_amount"))).alias("k")


def dropped_late_rows(staged_increments: DataFrame) -> DataFrame:
    """Per business date: staged lines, those dated before or after it, and those kept as facts."""
    d = C.order_date()
    bd = F.col("business_date")
    return (staged_increments.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("staged"),
                 F.count(F.when(d < bd, 1)).alias("before"),
                 F.count(F.when(d > bd, 1)).alias("after"))
            .withColumn("kept", F.col("staged") - F.col("before") - F.col("after")))


def status_profile(staged_increments: DataFrame) -> DataFrame:
    """Staged increment lines per business date and exact status text."""
    return (staged_increments.groupBy("business_date", "status")
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("counts_as_refund", C.is_refund("status")))


def refund_share_by_item(staged_increments: DataFrame) -> DataFrame:
    """Per item: staged increment lines, exact refunds, their share and refunded money."""
    r = C.is_refund("status")
    return (staged_increments.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(r, 1)).alias("refunded_lines"),
                 F.sum(F.when(r, F.col("payment_amount"))).cast("decimal(20,2)").alias("refunded_amount"))
            .select("item_id", "lines", "refunded_lines",
                    (F.col("refunded_lines") / F.col("lines")).cast("double").alias("refund_share"),
                    "refunded_amount"))
