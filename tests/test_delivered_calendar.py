"""Loads against a calendar that came with the data: its ids, its week rule and its missing dates."""

import datetime as dt

import pytest

from starmart import schemas
from starmart.plans import audit
from starmart.plans import backfill as B
from starmart.plans import warehouse as W
from starmart.session import scratch_path
from tests.feeds import TUESDAY, make_feeds


def calendar(spark, missing=()):
    """January 2024 with running ids and weeks from Sunday to Saturday."""
    rows = []
    for n in range(31):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=n)
        sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        if str(day) not in missing:
            rows.append((7000 + n, day, 40 + (sunday - dt.date(2023, 12, 31)).days // 7, 2024, sunday,
                         sunday + dt.timedelta(days=6)))
    return spark.createDataFrame(rows, schemas.D_CALENDAR)


def load(spark, delivered):
    wh = W.Warehouse(spark, scratch_path(spark, "test"))
    B.load_range(wh, B.staged_lines(make_feeds(spark), TUESDAY, TUESDAY), TUESDAY, TUESDAY, delivered=delivered)
    return wh


def test_date_ids_and_weeks_come_from_the_calendar(spark):
    delivered = calendar(spark)
    wh = load(spark, delivered)
    rows = B.with_calendar_ids(wh.read(W.F_SALES), delivered).collect()
    assert sorted({r.date_id for r in rows}) == [7000, 7001, 7007, 7008]
    assert len({r.id for r in rows}) == len(rows) == 10
    assert {(r.period_name, r.period_id) for r in wh.read(W.F_RETENTION).collect()} == {("07.01.2024 - 13.01.2024", 41)}


@pytest.mark.parametrize("missing, stopped, left", [("2024-01-02", "0001-01-01", 7), (TUESDAY, TUESDAY, 3)])
def test_a_load_with_a_missing_date_writes_no_facts(spark, caplog, missing, stopped, left):
    delivered = calendar(spark, [missing])
    wh = load(spark, delivered)
    assert wh.read(W.F_SALES).count() == left
    assert wh.read(W.D_ITEM).count() == 4  # its items are added all the same
    assert f"load {stopped} writes no facts" in caplog.text


def test_load_gate_tells_which_loads_may_be_written(spark):
    gate = audit.load_gate(B.staged_lines(make_feeds(spark), TUESDAY, TUESDAY), calendar(spark, ["2024-01-02"]))
    rows = {r.load: r for r in gate.collect()}
    assert (rows["history"].undated, rows["history"].accepted) == (1, False)
    assert (rows[TUESDAY].staged_lines, rows[TUESDAY].accepted) == (8, True)


def test_reconciliation_of_an_empty_feed_is_empty(spark):
    lines = B.staged_lines(make_feeds(spark, [], []), TUESDAY, TUESDAY)
    assert audit.sales_reconciliation(lines).count() == 0
