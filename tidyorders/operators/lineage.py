"""Where every export line ended up: its surviving line, order, customer, product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.functions.standardize import match_key


def final_survivor(staged: DataFrame, lineage: DataFrame) -> DataFrame:
    """(row_seq, survivor_row_seq): follow pass 1, then pass 2, to a kept line.

    Two equi-joins on ``row_seq``; no recursion, since a pass-2 survivor is
    never removed again.
    """
    p1 = lineage.where("pass = 1").select(F.col("removed_row_seq").alias("row_seq"), F.col("kept_row_seq").alias("_s1"))
    p2 = lineage.where("pass = 2").select(F.col("removed_row_seq").alias("_s1"), F.col("kept_row_seq").alias("_s2"))
    step1 = staged.select("row_seq").join(p1, "row_seq", "left").withColumn(
        "_s1", F.coalesce("_s1", "row_seq")
    )
    return step1.join(p2, "_s1", "left").select(
        "row_seq", F.coalesce("_s2", "_s1").alias("survivor_row_seq")
    )


def row_lineage(staged: DataFrame, lineage: DataFrame, staged_with_identity: DataFrame,
                customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per export line: kept?, and the order, customer and product it ended in."""
    survivors = staged_with_identity.select(
        F.col("row_seq").alias("survivor_row_seq"), "order_id", "identity_key", "product_key"
    )
    mapped = final_survivor(staged, lineage).join(survivors, "survivor_row_seq", "left")
    return (
        mapped.join(customers.select("identity_key", "customer_id"), "identity_key", "left")
        .join(products.select("product_key", "product_id"), "product_key", "left")
        .select(
            "row_seq",
            (F.col("row_seq") == F.col("survivor_row_seq")).alias("kept"),
            F.col("order_id").cast("bigint"),
            F.col("customer_id").cast("bigint"),
            F.col("product_id").cast("bigint"),
        )
    )


def product_spelling_map(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Every exact raw product spelling with its match key, product id and frequency."""
    spellings = (
        raw.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .withColumn("product_key", match_key("product_name"))
    )
    return spellings.join(
        products.select("product_key", "product_id"), "product_key", "left"
    ).select("product_name", "product_key", F.col("product_id").cast("bigint"), "rows")


def price_deviation_from_master(staged: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per catalogue product: sold lines, priced lines, lines off the catalogue price."""
    master = product_master.select("product_key", F.col("unit_price").alias("_master_price"))
    lines = staged.select("product_key", "clean_unit_price").join(master, "product_key", "inner")
    priced = F.col("clean_unit_price").isNotNull()
    return lines.groupBy("product_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(priced).cast("bigint").alias("priced_lines"),
        F.count_if(priced & (F.col("clean_unit_price") != F.col("_master_price"))).cast("bigint")
        .alias("deviating_lines"),
        F.min("clean_unit_price").cast("decimal(18,2)").alias("min_price"),
        F.max("clean_unit_price").cast("decimal(18,2)").alias("max_price"),
    )
