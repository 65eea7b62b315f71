"""Files as they arrive: CSV headers, and streams whose files come late, split or in any order. All rows are made up."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from starmart.operators import staging
from starmart.plans import backfill as B
from starmart.plans import loads
from starmart.plans import warehouse as W
from starmart.streaming import activity, orders
from starmart.streaming.staging import read_arrivals
from tests.feeds import ACTIVITY, INCREMENT_ROWS, INCREMENTS, d, inc, m, make_feeds, ts


def deliver(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_facts_stream_loads_a_date_again_when_more_of_it_arrives(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path / "wh"))
    loads.history_load(wh, make_feeds(spark), ("2024-01-01", "2024-01-31"))
    source, paths = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state"))

    def run(ended):
        orders.stream_f_sales(spark, f"{source}/*", INCREMENTS, wh, paths, policy="last", ended=ended)
        return wh.read(W.F_SALES).where("date_id = 20240109").count()

    deliver(spark, source, "1", INCREMENT_ROWS[4:], INCREMENTS)  # the later half of the file comes first
    assert run(False) == 0
    deliver(spark, source, "2", [inc(0, "j1", "2024-01-10 09:00:00", 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 1, "1.00",
                                     "shipped", increment="inc-2", business_date="2024-01-10")], INCREMENTS)
    assert run(False) == 3
    deliver(spark, source, "3", INCREMENT_ROWS[:4], INCREMENTS)
    assert run(True) == 7
    assert wh.read(W.F_SALES).where("date_id = 20240110").count() == 1


def test_first_line_of_an_id_wins_whatever_arrives_first(spark, tmp_path):
    row = lambda n, amount: inc(n, "i1", "2024-01-09 08:00:00", 1, "A", 1, "B", "C", 1, "D", 1, amount, None)
    source, paths = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state"))
    for name, r in (("1", row(5, "5.00")), ("2", row(2, "2.00"))):
        deliver(spark, source, name, [r], INCREMENTS)
        orders.stage_increment_stream(spark, f"{source}/*", INCREMENTS, paths)
    arrived = orders.first_lines(orders.read_staged(spark, paths, INCREMENTS)).collect()
    assert [r.row_index for r in arrived] == [2]


def test_many_small_files_are_taken_together(spark, tmp_path):
    source, paths = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state"))
    rows = [inc(n, f"m{n}", "2024-01-09 08:00:00", 1, "A", 1, "B", "C", 1, "D", 1, "1.00", None, increment=f"inc-{n}") for n in range(40)]
    spark.createDataFrame(rows, INCREMENTS).repartitionByRange(40, "row_index").write.parquet(f"{source}/1")
    orders.stage_increment_stream(spark, f"{source}/*", INCREMENTS, paths)
    arrived = read_arrivals(spark, paths).collect()
    assert len(arrived) == 40 and {r["epoch"] for r in arrived} == {0}


def test_activity_without_id_or_action_counts_once_in_any_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day, at = dt.date(2024, 3, 10), ts("2024-03-10 02:30:00")  # an hour that New York skips
        values = {"uniq_id": None, "action_id": None, "customer_id": 1, "date_time": at, "quantity": None}
        row = lambda n: ("f1", day, n, *(values[f.name] for f in ACTIVITY.fields[3:]))
        source, paths, out = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state")), str(tmp_path / "out")
        for name, r in (("1", row(0)), ("2", row(1))):
            deliver(spark, source, name, [r], ACTIVITY)
            activity.stream_activity_counts(spark, f"{source}/*", ACTIVITY, paths, out)
        rows = [tuple(r) for r in activity.read_hourly(spark, out).collect()]
        assert rows == [(ts("2024-03-10 02:00:00"), None, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def late_half(spark, source, halves, run):
    """Deliver a later date between the two halves of a file, its later half first, running the job each time."""
    later = inc(0, "k1", "2024-01-16 09:00:00", 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 1, "1.00", "shipped",
                increment="inc-2", business_date="2024-01-16")
    for name, rows, ended in (("1", halves[1], False), ("2", [later], False), ("3", halves[0], True)):
        deliver(spark, source, name, rows, INCREMENTS)
        run(ended)
    return [*halves[0], *halves[1], later]


def sale(row_index, uid, item, when="2024-01-09 08:00:00", customer=10, amount="5.00"):
    return inc(row_index, uid, when, 1, "Alpha", customer, "Ann", "Lee", item, f"item {item}", 1, amount, "shipped")


# In the first half the same ids stand on another item, on another day, and with another amount.
HALVES = ([sale(0, "a", 902), sale(1, "b", 903, "2024-01-10 00:10:00"), sale(2, "c", 904, amount="7.00")],
          [sale(5, "a", 901), sale(6, "b", 903), sale(7, "c", 904), sale(8, "d", 905)])


def test_facts_of_replaced_lines_are_withdrawn(spark, tmp_path):
    # The day already has facts: one that the stream overwrites for good, and one that only the replaced line overwrites.
    held = [("rpt-1", i, f"h{i}", ts("2024-01-09 01:00:00"), 1, "Alpha", 10, "Ann", "Lee", item, f"item {item}", 9, m("1.00"))
            for i, item in enumerate((904, 901))]
    wh, direct = (W.Warehouse(spark, str(tmp_path / name)) for name in ("wh", "direct"))
    for w in (wh, direct):
        loads.history_load(w, make_feeds(spark, history=held), ("2024-01-01", "2024-01-31"))
    source, paths = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state"))
    ids = {}

    def run(ended):
        orders.stream_f_sales(spark, f"{source}/*", INCREMENTS, wh, paths, policy="last", ended=ended)
        for r in wh.read(W.F_SALES).collect():
            assert ids.setdefault((r.date_id, r.item_id), r.id) == r.id

    rows = late_half(spark, source, HALVES, run)
    B.load_range(direct, staging.stage_order_increments(spark.createDataFrame(rows, INCREMENTS)), d("2024-01-09"), d("2024-01-16"), "last")
    for table in (W.F_SALES, W.F_RETENTION):
        got, want = (sorted(map(tuple, w.read(table).drop("id").collect())) for w in (wh, direct))
        assert got == want and got
    assert {r.item_id: str(r.payment_amount) for r in wh.read(W.F_SALES).where("date_id = 20240109").collect()} == {
        901: "1.00", 902: "5.00", 904: "7.00", 905: "5.00"}


def test_a_day_left_by_all_its_lines_is_emptied(spark, tmp_path):
    wh, source, paths = W.Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state"))
    loads.history_load(wh, make_feeds(spark), ("2024-01-01", "2024-01-31"))
    late_half(spark, source, ([sale(0, "a", 901, "2024-01-10 00:10:00")], [sale(5, "a", 901)]), lambda ended: orders.stream_f_sales(
        spark, f"{source}/*", INCREMENTS, wh, paths, policy="last", ended=ended))
    assert wh.read(W.F_SALES).where("date_id = 20240109").count() == 0
    assert [r.item_id for r in wh.read(W.F_RETENTION).collect()] == [100]


def test_retention_of_replaced_lines_is_withdrawn(spark, tmp_path):
    wh, source, paths = W.Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state"))
    rows = late_half(spark, source, HALVES, lambda ended: orders.stream_retention(
        spark, f"{source}/*", INCREMENTS, wh, paths, policy="last", ended=ended))
    lines = staging.stage_order_increments(spark.createDataFrame(rows, INCREMENTS))
    want = orders.retention_of_dates(lines, [d("2024-01-09"), d("2024-01-16")])
    assert sorted(map(tuple, wh.read(W.F_RETENTION).collect())) == sorted(map(tuple, want.collect()))


def visit(file, date, row_index, uid, when, customer=1):
    values = {"uniq_id": uid, "action_id": 1, "customer_id": customer, "date_time": when and ts(when), "quantity": None}
    return (file, date and d(date), row_index, *(values[f.name] for f in ACTIVITY.fields[3:]))


def hours(rows):
    return sorted((f"{r.window_start:%d %H}", r.events, r.customers) for r in rows.collect())


def test_activity_moves_to_the_day_of_the_first_line(spark, tmp_path):
    source, paths, out = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state")), str(tmp_path / "out")
    for name, r in (("1", visit("f", "2024-01-09", 5, "a", "2024-01-09 08:00:00")), ("2", visit("f", "2024-01-09", 2, "a", "2024-01-08 07:00:00"))):
        deliver(spark, source, name, [r], ACTIVITY)
        activity.stream_activity_counts(spark, f"{source}/*", ACTIVITY, paths, out)
    assert hours(activity.read_hourly(spark, out)) == [("08 07", 1, 1)]


def test_counts_of_a_date_lie_in_few_files(spark, tmp_path):
    source, paths, out = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state")), tmp_path / "out"
    days = [f"2024-01-{n:02d}" for n in range(1, 21)]
    deliver(spark, source, "1", [visit(f"f{day}", day, n, f"{n}", f"{day} {n % 24:02d}:00:00", n) for day in days for n in range(40)], ACTIVITY)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # as with much data, when every task has its share
    try:
        activity.stream_activity_counts(spark, f"{source}/*", ACTIVITY, paths, str(out))
    finally:
        spark.conf.unset(coalesce)
    assert len(list(out.rglob("*.parquet"))) < len(days) + 8
    assert sum(n for _, n, _ in hours(activity.read_hourly(spark, str(out)))) == 800


@pytest.mark.parametrize("files_per_batch", [1, 3, 100])
def test_activity_later_than_the_bound_is_dropped(spark, tmp_path, files_per_batch):
    # The 9th is bounded by 10:00 on the 8th less six hours, the 10th by 12:30 on the 9th: an hour that ended at the bound is too late.
    rows = [visit("h", None, 0, "a", "2024-01-01 00:00:00"), visit("h", None, 1, "b", "2024-01-08 10:00:00", 2),
            visit("x", "2024-01-09", 0, "a", "2024-01-08 03:59:59"), visit("x", "2024-01-09", 1, "b", "2024-01-08 04:00:00"),
            visit("x", "2024-01-09", 2, "c", "2024-01-09 18:30:00"), visit("x", "2024-01-09", 3, "c", "2024-01-09 23:00:00"),
            visit("y", "2024-01-10", 0, "a", "2024-01-09 11:59:00"), visit("y", "2024-01-10", 1, "b", "2024-01-09 12:00:00"),
            visit("y", "2024-01-10", 2, None, None), visit("y", "2024-01-10", 3, "d", "2024-01-09 12:59:00", None)]
    source, paths, out = str(tmp_path / "in"), orders.StreamPaths(str(tmp_path / "state")), str(tmp_path / "out")
    # Every file comes in halves, the later one first, and the job is restarted in between.
    parts = [part for name in "hxy" for own in [[r for r in rows if r[0] == name]] for part in (own[1::2], own[::2])]
    for at in (0, 3):
        for n, part in enumerate(parts[at:at + 3], start=at):
            deliver(spark, source, str(n), part, ACTIVITY)
        activity.stream_activity_counts(spark, f"{source}/*", ACTIVITY, paths, out, files_per_batch)
    assert hours(activity.read_hourly(spark, out, dt.timedelta(hours=6))) == [
        ("01 00", 1, 1), ("08 04", 1, 1), ("08 10", 1, 1), ("09 12", 2, 1), ("09 18", 1, 1)]
    assert sum(n for _, n, _ in hours(activity.read_hourly(spark, out))) == 8
