"""Prices in force at the time of a sale, and sales that are probably counted twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(points: DataFrame, asked: DataFrame, key: str, at: str, value: str, order: str) -> DataFrame:
    """For each asked (``key``, ``at``), the latest ``value`` of that key at or before it.

    Of several points with the same ``at`` the one with the greatest ``order`` counts. Points and
    questions are first reduced to one per key and ``at``. So even for a key with a third of all
    rows, a task gets no more rows than there are different times, not one per sale.
    """
    known = points.groupBy(key, at).agg(F.max(F.struct(order, value)).alias("_found"))
    wanted = asked.select(key, at).distinct()
    line = known.select(key, at, "_found").unionByName(wanted.select(key, at, F.lit(None).alias("_found")))
    so_far = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.withColumn("_carried", F.last("_found", ignorenulls=True).over(so_far)).where("_found IS NULL")
    return carried.select(key, at, f"_carried.{value}", f"_carried.{order}")


def fill_missing_prices(final: DataFrame) -> DataFrame:
    """Every final line with its price, or else the product's price in force on its order date.

    ``price_row_seq`` is the line that the price comes from. A filled price fills no other line, and
    prices from later dates don't count.
    """
    columns = ["row_seq", "order_id", "product_key"]
    priced = final.where("clean_unit_price IS NOT NULL")
    missing = final.where("clean_unit_price IS NULL").select(*columns, "clean_order_date")
    points = priced.where("product_key IS NOT NULL AND clean_order_date IS NOT NULL").select(
        "product_key", "clean_order_date", F.col("clean_unit_price").alias("unit_price"), F.col("row_seq").alias("price_row_seq")
    )
    asked = missing.where("product_key IS NOT NULL AND clean_order_date IS NOT NULL")
    found = as_of(points, asked, "product_key", "clean_order_date", "unit_price", "price_row_seq")
    filled = missing.join(found, ["product_key", "clean_order_date"], "left")
    own = priced.select(*columns, F.col("clean_unit_price").alias("unit_price"), F.col("row_seq").alias("price_row_seq"))
    return own.unionByName(filled.select(*own.columns))


def missed_copies(final: DataFrame) -> DataFrame:
    """Final lines that look like a copy of an earlier one which lost its email, phone or quantity.

    ``final`` has the staging columns and ``quantity_given``, null where the quantity was missing.
    Two lines match if product, date, price and name agree, and email, phone and quantity are equal
    or missing in one of them. Lines aren't compared in pairs: each files itself under its values
    with any of the three left open, and looks up what could match it. That is eight entries a
    line, however many lines a customer has. Most lines agree with no other one even in the four
    fields that must be equal; they leave before any entry is made.
    """
    same = ["product_key", "clean_order_date", "clean_unit_price", "name"]
    open_ended = ["clean_email", "clean_phone", "quantity_given"]
    lines = final.withColumn("name", F.lower("raw_name")).where("name <> '' AND product_key <> ''").dropna(subset=same)
    alike = Window.partitionBy(*same)
    lines = (
        lines.select("row_seq", *same, *open_ended)
        .withColumn("_others", F.min("row_seq").over(alike) < F.max("row_seq").over(alike))
        .where("_others")
    )

    def spread(choices: list) -> DataFrame:
        """One row per combination of a choice for each open field."""
        combined = [F.struct(*(choice.alias(name) for name, choice in zip(open_ended, picked))) for picked in _product(choices)]
        return lines.select("row_seq", *same, F.explode(F.array_distinct(F.array(*combined))).alias("_open"))

    given = [F.concat(F.lit("="), F.col(name).cast("string")) for name in open_ended]
    missing, anything = F.lit("missing"), F.lit("anything")
    files = spread([[F.coalesce(value, missing), anything] for value in given])
    first = files.groupBy(*same, "_open").agg(F.min("row_seq").alias("original"))
    # A line without a value matches anything; others match the same value or a missing one.
    asks = spread([[F.coalesce(value, anything), F.when(value.isNull(), anything).otherwise(missing)] for value in given])
    found = asks.join(first, [*same, "_open"]).groupBy("row_seq").agg(F.min("original").alias("original_row_seq"))
    value = (F.col("clean_quantity").cast("decimal(20,0)") * F.col("clean_unit_price")).cast("decimal(38,2)")
    return (
        found.where("original_row_seq < row_seq")
        .join(final, "row_seq")
        .select("row_seq", "order_id", "original_row_seq", value.alias("surplus_value"))
    )


def _product(choices: list[list]) -> list[list]:
    return reduce(lambda done, some: [[*x, y] for x in done for y in some], choices, [[]])
