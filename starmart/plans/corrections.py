"""Late corrections: order lines sent again in a later increment.

About one line in a hundred is resent by a later business date, often as a
refund of an earlier sale. The daily load ignores such lines when they are
dated before its business date; this job upserts them onto the facts of their
own dates, keeping the ids of the grains they correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import checks, facts, staging
from starmart.plans import loads
from starmart.plans import warehouse as W
from starmart.session import materialize
from starmart.sources.tables import Feeds


def resent_lines(staged_increments: DataFrame) -> DataFrame:
    """For each uniq_id seen on two or more business dates, its line of the latest one.

    Ties on the business date go to the greatest increment id. One partial
    aggregate per uniq_id; nothing is joined back.
    """
    cols = [c for c in staged_increments.columns if c != "uniq_id"]
    per_id = (staged_increments.groupBy("uniq_id")
              .agg(F.min("business_date").alias("_first"),
                   F.max_by(F.struct(*cols), F.struct("business_date", "batch_id")).alias("_l")))
    return (per_id.where(F.col("_l.business_date") > F.col("_first"))
            .select("uniq_id", "_l.*").select(*staged_increments.columns))


def correction_facts(feeds: Feeds, policy: str = "last") -> DataFrame:
    """Facts of the resent lines, each on the grain of its own order date."""
    lines = resent_lines(staging.stage_order_increments(feeds.order_increments))
    return facts.to_facts(lines.withColumn("business_date", F.lit(None).cast("date")), policy)


def apply_late_corrections(wh: W.Warehouse, feeds: Feeds, policy: str = "last") -> None:
    """Upsert the resent lines into f_sales: matched grains take the new values and keep their id."""
    new_facts = materialize(correction_facts(feeds, policy))
    checks.require_none(checks.facts_missing_parents(new_facts, wh.read(W.D_ITEM), wh.read(W.D_CUSTOMER),
                                                     wh.read(W.D_CALENDAR)), "corrections without a dimension row")
    loads.upsert_facts(wh, new_facts)
