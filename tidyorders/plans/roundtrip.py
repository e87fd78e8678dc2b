"""Flatten built tables back into an export and normalize them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.plans import pipeline
from tidyorders.sources.tables import TARGET_TABLES
from tidyorders.sources.workspace import Workspace


def flatten_tables(tables: pipeline.Tables) -> DataFrame:
    """One export row per order item, fields written as text, ``row_seq = order_item_id``."""
    joined = (
        tables.order_items.alias("i")
        .join(tables.orders.alias("o"), "order_id")
        .join(tables.customers.alias("c"), "customer_id")
        .join(tables.products.alias("p"), "product_id")
    )
    return joined.select(
        F.col("i.order_item_id").cast("bigint").alias("row_seq"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("c.full_name").alias("customer_name"),
        F.col("c.email").alias("email"),
        F.col("c.phone").alias("phone"),
        F.col("c.city").alias("city"),
        F.col("c.state").alias("state"),
        F.col("p.product_name").alias("product_name"),
        F.col("p.category").alias("category"),
        F.col("i.unit_price").cast("string").alias("unit_price"),
        F.col("i.quantity").cast("string").alias("quantity"),
        F.date_format("o.order_date", "yyyy-MM-dd").alias("order_date"),
        F.col("o.status").alias("status"),
    )


def round_trip(raw: DataFrame, ws: Workspace) -> DataFrame:
    """Rows before, after, and unchanged (ids included) per target table."""
    _s1, first = pipeline.tables_from_export(raw, ws.child("first"))
    flat = ws.save(flatten_tables(first), "flattened_export")
    _s2, second = pipeline.tables_from_export(flat, ws.child("second"))
    frames = []
    for name in TARGET_TABLES:
        before, after = getattr(first, name), getattr(second, name)
        frames.append(
            before.agg(F.count(F.lit(1)).alias("rows_before"))
            .unionByName(after.agg(F.count(F.lit(1)).alias("rows_after")), allowMissingColumns=True)
            .unionByName(before.intersect(after).agg(F.count(F.lit(1)).alias("rows_in_both")),
                         allowMissingColumns=True)
            .agg(*[F.max(c).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "rows_in_both")])
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_after", "rows_in_both")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
