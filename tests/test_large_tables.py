"""What keeps loads in proportion to their tables: few shuffles, and only of rows that need one."""

from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import dimensions, facts, staging
from starmart.session import materialize, read_or_empty, scratch_path
from tests.feeds import HISTORY, HISTORY_ROWS, make_feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_work_tables_are_read_by_column(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(f.endswith(".parquet") for f in files)


def test_first_lines_are_kept_whether_few_or_many_repeat(spark, monkeypatch):
    no_id = [(r[0], i, None, *r[3:]) for i, r in enumerate(HISTORY_ROWS, start=10)]
    lines = spark.createDataFrame(HISTORY_ROWS + no_id, HISTORY)
    keys = ["report_id", "uniq_id"]
    few = staging.keep_first_of_repeated(lines, keys)
    assert rows(few) == rows(staging.keep_first(lines, keys)) and few.count() == 4
    monkeypatch.setattr(staging, "MOST_REPEATED", 0)
    assert rows(staging.keep_first_of_repeated(lines, keys)) == rows(few)


def test_latest_facts_are_shuffled_once(spark):
    feeds = make_feeds(spark)
    lines = materialize(staging.stage_orders(feeds.order_history, feeds.order_increments))
    latest = facts.latest_facts(lines, "last")
    assert plan(latest).count("Exchange") == 1
    assert rows(latest) == rows(facts.to_facts(lines, "last").select(*latest.columns))


def test_staged_lines_are_reduced_before_they_meet_a_dimension(spark):
    lines = spark.createDataFrame(HISTORY_ROWS, HISTORY)
    held = spark.createDataFrame([(100, "Tea")], "item_id int, item_name string")
    new = dimensions.load_d_item(lines, held)
    assert rows(new) == [(200, "Jam")]
    tree = new._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("Join") < tree.index("Aggregate")


def test_a_table_never_written_costs_no_join(spark):
    empty = read_or_empty(spark, scratch_path(spark, "never"), schemas.D_ITEM)
    joined = empty.join(spark.range(3).select(F.col("id").alias("item_id")), "item_id", "full_outer")
    assert joined.count() == 3
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_customers_keep_the_largest_city_of_their_first_load(spark):
    lines = spark.createDataFrame(
        [("2024-01-02", 1, "Ann", "Lee", 5), ("2024-01-02", 1, "Ann", "Lee", 7), ("2024-01-03", 1, "Ann", "Lee", 9),
         ("2024-01-03", 1, "Anna", "Lee", 9), (None, 2, "Bo", "Kim", None), ("2024-01-02", 2, "Bo", "Kim", 3)],
        "business_date string, customer_id int, first_name string, last_name string, city_id int"
    ).withColumn("business_date", F.col("business_date").cast("date"))
    assert rows(dimensions.customers_after_loads(lines)) == [(1, "Ann", "Lee", 7), (2, "Bo", "Kim", None)]
