"""The loads on a worked example: history, a Tuesday increment, reruns and failures."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.functions import columns as C
from starmart.operators import retention
from starmart.operators.dimensions import DuplicateKeyError
from starmart.operators.facts import GrainCollisionError
from starmart.plans import backfill as B
from starmart.plans import loads
from starmart.plans import warehouse as W
from starmart.plans.corrections import apply_late_corrections
from starmart.session import scratch_path
from tests.feeds import TUESDAY, inc, make_feeds, HISTORY_ROWS, INCREMENT_ROWS

SPAN = ("2024-01-01", "2024-01-31")


def fresh(spark):
    return W.Warehouse(spark, scratch_path(spark, "test"))


def facts(wh, with_id=False):
    rows = wh.read(W.F_SALES).collect()
    out = {(r.date_id, r.item_id, r.customer_id, r.city_id): (r.quantity, r.payment_amount) for r in rows}
    if with_id:
        return out, {(r.date_id, r.item_id, r.customer_id, r.city_id): r.id for r in rows}
    return out


def table(wh, name):
    return sorted(tuple(r) for r in wh.read(name).collect())


EXPECTED_FACTS = {
    (20240101, 100, 10, 1): (1, Decimal("10.00")),
    (20240102, 200, 10, 2): (2, Decimal("5.25")),
    (20240108, 100, 20, 1): (3, Decimal("10.00")),
    (20240109, 100, 10, 1): (1, Decimal("10.50")),
    (20240109, 100, 20, 1): (1, Decimal("7.00")),
    (20240109, 100, 30, 3): (2, Decimal("10.00")),
    (20240109, 200, 10, 1): (2, Decimal("-5.25")),
    (20240109, 200, 30, 3): (1, Decimal("4.00")),
    (20240109, 300, 30, 1): (1, Decimal("-2.50")),
    (20240109, 300, 30, 3): (2, Decimal("-2.50")),
}

EXPECTED_RETENTION = [
    (1, 0, 1, "08.01.2024 - 14.01.2024", 2, 300, -8, None, 1),
    (2, 1, 1, "08.01.2024 - 14.01.2024", 2, 200, -7, -11, 1),
    (3, 1, 0, "08.01.2024 - 14.01.2024", 2, 100, 38, 11, 0),
]


@pytest.fixture(scope="module")
def loaded(spark):
    feeds = make_feeds(spark)
    wh = fresh(spark)
    loads.history_load(wh, feeds, SPAN)
    report = loads.daily_load(wh, feeds, TUESDAY)
    return feeds, wh, report


def test_worked_example_facts(loaded):
    _, wh, report = loaded
    assert facts(wh) == EXPECTED_FACTS
    assert report.off_date_lines == 1 and report.retention_ran


def test_worked_example_dimensions(loaded):
    _, wh, _ = loaded
    assert table(wh, W.D_ITEM) == [(100, "Tea"), (200, "Jam"), (300, "Rye"), (400, "Oat")]
    assert table(wh, W.D_CITY) == [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")]
    assert table(wh, W.D_CUSTOMER) == [(10, "Ann", "Lee", 2), (20, "Bo", "Kim", 1), (30, "Cy", "Roe", 3),
                                       (40, "Di", "Fox", 4)]


def test_worked_example_retention(loaded):
    _, wh, _ = loaded
    got = sorted((tuple(r) for r in wh.read(W.F_RETENTION).collect()), key=lambda r: r[5], reverse=True)
    assert got == EXPECTED_RETENTION


def test_ids_unique_and_rerun_changes_nothing(spark, loaded):
    feeds, wh, _ = loaded
    before, ids = facts(wh, with_id=True)
    assert len(set(ids.values())) == len(ids) and None not in ids.values()
    dims = [table(wh, t) for t in (W.D_ITEM, W.D_CITY, W.D_CUSTOMER, W.F_RETENTION)]
    loads.daily_load(wh, feeds, TUESDAY)
    after, ids_after = facts(wh, with_id=True)
    assert after == before and ids_after == ids
    assert [table(wh, t) for t in (W.D_ITEM, W.D_CITY, W.D_CUSTOMER, W.F_RETENTION)] == dims


def test_reload_as_refund_keeps_id_and_other_facts(spark, loaded):
    feeds, wh, _ = loaded
    _, ids = facts(wh, with_id=True)
    resent = [inc(0, "i1", "2024-01-09 08:00:00", 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 1, "10.50", "refunded")]
    loads.daily_load(wh, make_feeds(spark, HISTORY_ROWS, resent), TUESDAY)
    now, ids_now = facts(wh, with_id=True)
    assert now[(20240109, 100, 10, 1)] == (1, Decimal("-10.50"))
    assert ids_now[(20240109, 100, 10, 1)] == ids[(20240109, 100, 10, 1)]
    assert len(now) == len(EXPECTED_FACTS)


def test_update_to_null_amount_is_kept(spark):
    feeds = make_feeds(spark)
    wh = fresh(spark)
    loads.history_load(wh, feeds, SPAN)
    loads.daily_load(wh, feeds, TUESDAY)
    resent = [inc(0, "i1", "2024-01-09 08:00:00", 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 1, None, "shipped")]
    loads.daily_load(wh, make_feeds(spark, HISTORY_ROWS, resent), TUESDAY)
    assert facts(wh)[(20240109, 100, 10, 1)] == (1, None)


def test_monday_skips_retention(spark):
    feeds = make_feeds(spark, HISTORY_ROWS, [r[:1] + (dt.date(2024, 1, 8),) + r[2:] for r in INCREMENT_ROWS])
    wh = fresh(spark)
    loads.history_load(wh, feeds, SPAN)
    report = loads.daily_load(wh, feeds, "2024-01-08")
    assert not report.retention_ran
    assert wh.read(W.F_RETENTION).count() == 0


def test_grain_collision_fails_under_error_policy(spark):
    rows = INCREMENT_ROWS + [inc(8, "i9", "2024-01-09 15:00:00", 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 5,
                                 "1.00", "shipped")]
    feeds = make_feeds(spark, HISTORY_ROWS, rows)
    wh = fresh(spark)
    loads.history_load(wh, feeds, SPAN)
    marts = (W.D_CALENDAR, W.D_ITEM, W.D_CITY, W.D_CUSTOMER, W.F_SALES)
    before = [table(wh, t) for t in marts]
    with pytest.raises(GrainCollisionError):
        loads.daily_load(wh, feeds, TUESDAY)
    assert [table(wh, t) for t in marts] == before
    empty = fresh(spark)
    with pytest.raises(GrainCollisionError):
        B.backfill(empty, feeds, SPAN, "2024-01-09", "2024-01-10")
    assert all(empty.read(t).count() == 0 for t in marts)
    wh2 = fresh(spark)
    loads.history_load(wh2, feeds, SPAN)
    loads.daily_load(wh2, feeds, TUESDAY, policy="last")
    assert facts(wh2)[(20240109, 100, 10, 1)] == (5, Decimal("1.00"))


def test_new_item_with_two_names_fails(spark):
    rows = INCREMENT_ROWS + [inc(8, "i9", "2024-01-09 15:00:00", 1, "Alpha", 50, "Ed", "Ray", 500, "Kale", 1,
                                 "1.00", "shipped"),
                             inc(9, "i10", "2024-01-09 16:00:00", 1, "Alpha", 50, "Ed", "Ray", 500, "Kale ", 1,
                                 "1.00", "shipped")]
    wh = fresh(spark)
    with pytest.raises(DuplicateKeyError):
        loads.daily_load(wh, make_feeds(spark, HISTORY_ROWS, rows), TUESDAY)
    assert wh.read(W.D_ITEM).count() == 0


def test_upsert_reads_only_the_days_it_touches(spark):
    wh = fresh(spark)
    loads.history_load(wh, make_feeds(spark), SPAN)
    plan = wh.read(W.F_SALES).where("date_id in (20240102, 20240108)")._jdf.queryExecution().toString()
    assert "PartitionFilters: [date_id" in plan


def two_day_feeds(spark):
    day2 = [inc(0, "j1", "2024-01-10 09:00:00", 5, "Echo", 40, "Di", "Fox", 100, "Tea two", 3, "3.00", "shipped",
                increment="inc-20240110", business_date="2024-01-10"),
            inc(1, "i2", "2024-01-09 09:00:00", 1, "Alpha", 10, "Ann", "Lee", 200, "Jam", 2, "5.25", "shipped",
                increment="inc-20240110", business_date="2024-01-10"),
            inc(2, "j2", "2024-01-10 23:00:00", 4, "Delta", 60, "Fay", "Ng", 600, "Rice", 1, "2.00", "refunded",
                increment="inc-20240110", business_date="2024-01-10")]
    return make_feeds(spark, HISTORY_ROWS, INCREMENT_ROWS + day2)


def test_backfill_equals_day_by_day(spark):
    feeds = two_day_feeds(spark)
    one = fresh(spark)
    B.backfill(one, feeds, SPAN, "2024-01-09", "2024-01-10")
    many = fresh(spark)
    loads.history_load(many, feeds, SPAN)
    loads.daily_load(many, feeds, "2024-01-09")
    loads.daily_load(many, feeds, "2024-01-10")
    assert facts(one) == facts(many)
    for t in (W.D_ITEM, W.D_CITY, W.D_CUSTOMER, W.F_RETENTION):
        assert table(one, t) == table(many, t), t
    _, ids = facts(one, with_id=True)
    assert len(set(ids.values())) == len(ids)


def test_backfill_twice_and_history_reload_change_nothing(spark):
    feeds = two_day_feeds(spark)
    wh = fresh(spark)
    B.backfill(wh, feeds, SPAN, "2024-01-09", "2024-01-10")
    state = facts(wh, with_id=True)
    dims = [table(wh, t) for t in (W.D_ITEM, W.D_CITY, W.D_CUSTOMER, W.F_RETENTION)]
    B.backfill(wh, feeds, SPAN, "2024-01-09", "2024-01-10")
    loads.history_load(wh, feeds, SPAN)
    assert facts(wh, with_id=True) == state
    assert [table(wh, t) for t in (W.D_ITEM, W.D_CITY, W.D_CUSTOMER, W.F_RETENTION)] == dims


def test_late_corrections_keep_ids(spark):
    feeds = two_day_feeds(spark)
    wh = fresh(spark)
    B.backfill(wh, feeds, SPAN, "2024-01-09", "2024-01-10")
    before, ids = facts(wh, with_id=True)
    apply_late_corrections(wh, feeds)
    after, ids_after = facts(wh, with_id=True)
    # i2 was resent on 2024-01-10 as shipped: its own date's fact turns positive and keeps its id.
    assert after[(20240109, 200, 10, 1)] == (2, Decimal("5.25"))
    assert ids_after[(20240109, 200, 10, 1)] == ids[(20240109, 200, 10, 1)]
    assert {k: v for k, v in after.items() if k != (20240109, 200, 10, 1)} == \
        {k: v for k, v in before.items() if k != (20240109, 200, 10, 1)}


def test_weekly_retention_reads_the_week_and_first_purchases(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    feeds = make_feeds(spark)
    loads.history_load(wh, feeds, ("2024-01-01", "2024-01-31"))
    for _ in range(2):
        loads.daily_load(wh, feeds, TUESDAY)
    dated = wh.read(W.F_SALES).withColumn("fact_date", C.date_of_id("date_id"))
    assert {(r.customer_id, str(r.first_date)) for r in loads.first_purchases(wh).collect()} == {
        (10, "2024-01-01"), (20, "2024-01-08"), (30, "2024-01-09")}
    got, want = (sorted(map(tuple, df.collect())) for df in (
        loads.weekly_retention(wh, "2024-01-08"), retention.weekly_retention(dated, "2024-01-08")))
    assert got == want and len(got) == 3
