"""Insert-only dimensions: item, city and customer.

A load appends the keys its staged lines bring that the dimension does not
hold yet; known keys are never updated, so the first name seen for a key stays.
A new key arriving with two names in one load gives two rows; for items and
customers, whose key must be unique, the load then fails before writing.

Every distinct-pair step is a ``GROUP BY`` with map-side combining, so hot
items or customers are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.staging import load_date


class DuplicateKeyError(ValueError):
    """A dimension key would appear twice."""


def new_keys(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key the dimension does not hold; a NULL key is never held.

    Not an anti join, which Spark would run on the staged lines before they are reduced to ``rows``.
    """
    known = dim.select(key).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, key, "left").where(F.col("_known").isNull()).drop("_known")


def item_rows(staged: DataFrame) -> DataFrame:
    return staged.select("item_id", "item_name").distinct()


def city_rows(staged: DataFrame) -> DataFrame:
    return staged.select("city_id", "city_name").distinct()


def customer_rows(staged: DataFrame) -> DataFrame:
    """Each (customer, name pair) with the largest city id of its lines (not the latest city)."""
    return (staged.groupBy("customer_id", "first_name", "last_name")
            .agg(F.max("city_id").alias("city_id")))


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().where(F.col("count") > 1)


def assert_unique_key(rows: DataFrame, key: str, table: str) -> None:
    if duplicate_keys(rows, key).limit(1).count() > 0:
        raise DuplicateKeyError(f"{table}: a {key} would appear twice")


def load_d_item(staged: DataFrame, d_item: DataFrame) -> DataFrame:
    """Item rows to append: new (item_id, item_name) pairs of the staged lines."""
    return new_keys(item_rows(staged), d_item, "item_id").select("item_id", "item_name")


def load_d_city(staged: DataFrame, d_city: DataFrame) -> DataFrame:
    """City rows to append: new (city_id, city_name) pairs of the staged lines."""
    return new_keys(city_rows(staged), d_city, "city_id").select("city_id", "city_name")


def load_d_customer(staged: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Customer rows to append, each with the largest city id of its staged lines."""
    return (new_keys(customer_rows(staged), d_customer, "customer_id")
            .select("customer_id", "first_name", "last_name", "city_id"))


def _first_load_rows(staged: DataFrame, key: str, attrs: list[str], *aggs) -> DataFrame:
    """Rows of each key taken from the earliest load (history first, then business dates) holding it.

    A name is in a key's first load when its own first load is that one, so one row per name is compared, not
    one per load.
    """
    names = staged.groupBy(key, *attrs).agg(F.min(load_date()).alias("load_date"), *aggs)
    first = F.min("load_date").over(Window.partitionBy(key))
    return names.withColumn("_first", first).where(F.col("load_date") == F.col("_first"))


def items_after_loads(staged: DataFrame) -> DataFrame:
    """d_item as the history load and every daily load in order leave it."""
    return _first_load_rows(staged, "item_id", ["item_name"]).select("item_id", "item_name")


def cities_after_loads(staged: DataFrame) -> DataFrame:
    """d_city as the history load and every daily load in order leave it."""
    return _first_load_rows(staged, "city_id", ["city_name"]).select("city_id", "city_name")


def customers_after_loads(staged: DataFrame) -> DataFrame:
    """d_customer as the loads in order leave it: names and largest city of the first load."""
    # The earlier the load, the greater the first field, so the greatest pair is of the first load.
    city = F.max(F.struct((-F.unix_date(load_date())).alias("earlier"), "city_id")).alias("city")
    return (_first_load_rows(staged, "customer_id", ["first_name", "last_name"], city)
            .select("customer_id", "first_name", "last_name", "city.city_id"))


def new_items_by_day(staged: DataFrame) -> DataFrame:
    """Per business date, the items no earlier load (history or earlier date) had."""
    first = (staged.groupBy("item_id").agg(F.min(load_date()).alias("first_load"),
                                            F.max(F.col("business_date").isNull()).alias("in_history")))
    return (first.where(~F.col("in_history"))
            .select(F.col("first_load").alias("business_date"), "item_id"))


def dimension_name_conflicts(staged: DataFrame) -> DataFrame:
    """Keys that reach one dimension load with more than one name.

    A load is the history reports together ('history') or one business date.
    Names compare exactly and NULL is a name of its own.
    """
    batch = F.coalesce(F.date_format("business_date", "yyyy-MM-dd"), F.lit("history"))
    s = staged.withColumn("batch", batch)

    def conflicts(entity: str, key: str, name_cols: list[str]) -> DataFrame:
        distinct = s.select("batch", key, *name_cols).distinct()
        return (distinct.groupBy("batch", key).agg(F.count(F.lit(1)).alias("names"))
                .where(F.col("names") > 1)
                .select("batch", F.lit(entity).alias("entity"), F.col(key).alias("key_id"), "names"))

    return (conflicts("item", "item_id", ["item_name"])
            .unionByName(conflicts("city", "city_id", ["city_name"]))
            .unionByName(conflicts("customer", "customer_id", ["first_name", "last_name"])))


def customer_cities(staged: DataFrame) -> DataFrame:
    """Per customer: distinct cities, the dimension's largest city id and the latest city used."""
    return (staged.groupBy("customer_id")
            .agg(F.count_distinct("city_id").alias("cities"),
                 F.max("city_id").alias("max_city_id"),
                 F.max_by("city_id", F.struct("date_time", "uniq_id")).alias("latest_city_id")))


def item_name_drift(staged: DataFrame) -> DataFrame:
    """Items whose name in a later load differs from the name the dimension fixed first."""
    names = (staged.withColumn("load_date", load_date())
             .groupBy("load_date", "business_date", "item_id", "item_name")
             .agg(F.count(F.lit(1)).alias("lines")))
    first = names.groupBy("item_id").agg(F.min("load_date").alias("first_load"))
    dim = (names.join(first, "item_id")
           .where(F.col("load_date") == F.col("first_load"))
           .select("item_id", F.col("item_name").alias("dim_name")))
    later = names.join(first, "item_id").where(F.col("load_date") > F.col("first_load"))
    return (later.join(dim, "item_id")
            .where(~F.col("item_name").eqNullSafe(F.col("dim_name")))
            .groupBy("item_id", "dim_name", F.col("item_name").alias("other_name"))
            .agg(F.min("business_date").alias("first_seen"), F.sum("lines").alias("lines")))
