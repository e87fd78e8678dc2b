"""Dimension and fact builders: customers, products, orders, order items."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.functions.standardize import sentence_case
from tidyorders.operators.dedup import keep_top
from tidyorders.operators.keys import assign_dense_ids

SENTINEL_DATE = datetime.date(1900, 1, 1)
PRODUCT_VARIANT = ["raw_product_name", "clean_category", "clean_unit_price"]


def latest_per_entity(df: DataFrame, key: str, version: str = "order_id") -> DataFrame:
    """The whole row with the highest ``version`` per non-null ``key`` (nulls included).

    Ties (and null versions, which sort last) fall to the larger ``row_seq``.
    """
    return keep_top(
        df.where(F.col(key).isNotNull()),
        [key],
        [F.col(version).desc_nulls_last(), F.col("row_seq").desc()],
    )


def most_frequent_variant(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per non-null ``key``, the most frequent combination of ``attrs`` as a whole.

    Combinations are counted with a partially aggregated ``groupBy``; ties go
    to the smallest attribute values in order, nulls last.
    """
    return most_counted_variant(df.where(F.col(key).isNotNull()).groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_n")), key, attrs)


def most_counted_variant(variants: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The combination of ``attrs`` with the greatest count ``_n`` per ``key``."""
    order = [F.col("_n").desc()] + [F.col(a).asc_nulls_last() for a in attrs]
    return keep_top(variants, [key], order).drop("_n")


def fill_sentinel(c: str, value: datetime.date = SENTINEL_DATE):
    """The date, or ``value`` when it is null (an unparsed date stays visible)."""
    return F.coalesce(F.col(c), F.lit(value))


def customer_rows(staged_with_identity: DataFrame) -> DataFrame:
    """The fields of each customer, with the ``row_seq`` of the line they come from."""
    return latest_per_entity(staged_with_identity, "identity_key").select(
        "row_seq",
        sentence_case("raw_name", trim=False).alias("full_name"),
        F.col("clean_email").alias("email"),
        F.col("clean_phone").alias("phone"),
        F.col("clean_city").alias("city"),
        F.col("clean_state").alias("state"),
        "identity_key",
    )


def product_rows(variants: DataFrame) -> DataFrame:
    """Products under the names of their table, from one variant of staged lines each."""
    return variants.select(
        F.col("raw_product_name").alias("product_name"),
        F.col("clean_category").alias("category"),
        F.col("clean_unit_price").alias("unit_price"),
        "product_key",
    )


def build_customers(staged_with_identity: DataFrame) -> DataFrame:
    """One customer per identity key, contact fields from its highest order id.

    The winning row's fields are copied as they are, nulls included.
    ``customer_id`` numbers the customers 1..n in ascending ``row_seq`` of the
    winning rows.
    """
    winners = customer_rows(staged_with_identity)
    return assign_dense_ids(winners, "customer_id", ["row_seq"]).drop("row_seq")


def build_products(final: DataFrame) -> DataFrame:
    """One product per match key with its most frequent (name, category, price).

    The combination is counted as a whole with a partially aggregated
    ``groupBy``; ties go to the smallest name, category, then price with nulls
    last. ``product_id`` numbers products 1..n in ``product_key`` order.
    """
    best = product_rows(most_frequent_variant(final, "product_key", PRODUCT_VARIANT))
    return assign_dense_ids(best, "product_id", ["product_key"]).select(
        "product_id", "product_name", "category", "unit_price", "product_key"
    )


def build_orders(staged_with_identity: DataFrame, customers: DataFrame) -> DataFrame:
    """Order headers linked to customers; an unparsed date gets the sentinel."""
    dim = customers.select("identity_key", "customer_id")
    return staged_with_identity.join(dim, "identity_key", "inner").select(
        "order_id",
        "customer_id",
        fill_sentinel("clean_order_date").alias("order_date"),
        F.col("clean_status").alias("status"),
    )


def build_order_items(final: DataFrame, products: DataFrame) -> DataFrame:
    """Line items linked to products by match key, keeping the sale's own price.

    ``order_item_id`` numbers the items 1..n in ascending ``row_seq``.
    """
    dim = products.select("product_key", "product_id")
    items = final.join(dim, "product_key", "inner").select(
        "row_seq",
        "order_id",
        "product_id",
        F.col("clean_quantity").alias("quantity"),
        F.col("clean_unit_price").alias("unit_price"),
    )
    return assign_dense_ids(items, "order_item_id", ["row_seq"]).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price"
    )
