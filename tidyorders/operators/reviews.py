"""Review lists and audits of what the normalization merges or stores only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.operators.dedup import BUSINESS_KEY, business_key_columns


def customer_merge_candidates(clusters: DataFrame, customers: DataFrame) -> DataFrame:
    """Identity clusters that hold two or more customers, with their ids in order.

    The id list of a cluster is as long as the customers in it, which is what the
    reviewer decides on.
    """
    keys = clusters.where("identity_key IS NOT NULL").select("cluster_id", "identity_key").distinct()
    return (
        keys.join(customers.select("identity_key", "customer_id"), "identity_key")
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where("customers > 1")
    )


def business_key_merges(staged: DataFrame) -> DataFrame:
    """Business keys whose lines carry several order ids: re-keyed copies, or real repeat purchases.

    ``merged_value`` is the revenue that keeping one line took out if every order was real.
    """
    keyed = staged.select("row_seq", "order_id", "clean_unit_price", *business_key_columns())
    # One row per key and order id first, so a key with very many lines is small when it meets in one task.
    per_order = keyed.groupBy(*BUSINESS_KEY, "order_id").agg(
        F.min(F.struct("row_seq", "clean_unit_price")).alias("first"), F.count(F.lit(1)).alias("lines")
    )
    merged = per_order.groupBy(*BUSINESS_KEY).agg(
        F.min("first").alias("kept"), F.sum("lines").alias("lines"), F.count("order_id").alias("orders")
    )
    value = F.try_multiply(
        ((F.col("orders") - 1) * F.col("clean_quantity").cast("decimal(20,0)")).cast("decimal(36,0)"), F.col("kept.clean_unit_price")
    )
    return merged.where("orders > 1").select(
        F.col("kept.row_seq").alias("kept_row_seq"), "lines", "orders", value.cast("decimal(38,2)").alias("merged_value")
    )


def _disagreements(rows: DataFrame, key: str, stored: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """Per attribute: keys, keys with several values, and rows that differ from the stored value."""

    def plain(df: DataFrame, column: str) -> Column:
        return F.lower(column) if df.schema[column].dataType.simpleString() == "string" else F.col(column)

    # Equal rows count once, so a key with very many lines stays small in the join.
    seen = rows.where(F.col(key).isNotNull()).groupBy(key, *(plain(rows, a).alias(a) for a in attributes)).agg(F.count(F.lit(1)).alias("_rows"))
    kept = stored.select(key, *(plain(stored, column).alias(f"_{a}") for a, column in attributes.items()))
    per_key = seen.join(kept, key, "left").groupBy(key).agg(
        *(
            F.struct(
                F.coalesce(F.min(a) != F.max(a), F.lit(False)).alias("conflicting"),
                F.sum(F.when(F.col(a).isNotNull() & ~F.col(a).eqNullSafe(F.col(f"_{a}")), F.col("_rows")).otherwise(0)).alias("differing"),
            ).alias(a)
            for a in attributes
        )
    )
    counts = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.array(
            *(
                F.struct(
                    F.lit(a).alias("attribute"), F.count_if(F.col(a)["conflicting"]).alias("conflicting_keys"),
                    F.coalesce(F.sum(F.col(a)["differing"]), F.lit(0)).alias("differing_rows"),
                )
                for a in attributes
            )
        ).alias("found"),
    )
    return counts.select("keys", F.inline("found")).select(
        "attribute", F.lit(key).alias("key_column"), "keys", "conflicting_keys", "differing_rows"
    )


def attribute_dependencies(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Where lines disagree on attributes that the tables store once per customer or product."""
    of_customers = {"raw_name": "full_name", "clean_phone": "phone", "clean_city": "city", "clean_state": "state"}
    of_products = {"clean_category": "category", "clean_unit_price": "unit_price"}
    return _disagreements(rows, "identity_key", customers, of_customers).unionByName(
        _disagreements(rows, "product_key", products, of_products)
    )
