"""One nested document per customer, for systems that take documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.operators.reports import revenue_sum

PROFILE = """customer_id long, identity_key string, full_name string, phones array<string>,
    statuses array<struct<status: string, orders: long>>,
    categories array<struct<category: string, lines: long, revenue: decimal(38,2)>>"""


def _listed(rows: DataFrame, key: str, entry: Column, name: str) -> DataFrame:
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias(name))


def customer_profiles(with_identity: DataFrame, customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every known phone, the orders by status and the revenue by category of each customer.

    All three are counted before they are put into lists, so a list has one entry per phone, status or
    category, however many orders a customer has.
    """
    phones = with_identity.where("clean_phone IS NOT NULL").select("identity_key", "clean_phone").distinct()
    statuses = orders.groupBy("customer_id", "status").agg(F.count("*").alias("orders"))
    lines = items.join(orders.select("order_id", "customer_id"), "order_id").join(products.select("product_id", "category"), "product_id")
    sums = lines.groupBy("customer_id", "category").agg(
        F.count("*").alias("lines"), revenue_sum().alias("revenue")
    )
    found = (
        customers.select("customer_id", "identity_key", "full_name")
        .join(_listed(phones, "identity_key", F.col("clean_phone"), "phones"), "identity_key", "left")
        .join(_listed(statuses, "customer_id", F.struct("status", "orders"), "statuses"), "customer_id", "left")
        .join(_listed(sums, "customer_id", F.struct("category", "lines", "revenue"), "categories"), "customer_id", "left")
    )
    empty = [F.coalesce(name, F.array()).alias(name) for name in ("phones", "statuses", "categories")]
    return found.select("customer_id", "identity_key", "full_name", *empty)


def write_documents(profiles: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row and read them back; fields added by others are left out."""
    profiles.write.option("ignoreNullFields", "false").json(path)
    return read_documents(profiles, path)


def read_documents(like: DataFrame, path: str) -> DataFrame:
    return like.sparkSession.read.schema(PROFILE).option("mode", "FAILFAST").json(path)
