"""Revenue and order reports over the four normalized tables.

Money stays exact: a line's value is ``quantity * unit_price`` in decimal, and
sums are DECIMAL(38,2). Only the small aggregated results reach the driver;
top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyorders.operators.dimensions import SENTINEL_DATE

REVENUE = "decimal(38,2)"


def line_value(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Exact value of one line; null when quantity or price is null."""
    return (F.col(quantity).cast("decimal(20,0)") * F.col(price)).cast(REVENUE)


def revenue_sum(value: Column | None = None) -> Column:
    """Sum of line values where nulls add nothing (an empty sum is 0)."""
    v = value if value is not None else line_value()
    return F.coalesce(F.sum(v), F.lit(0).cast(REVENUE)).cast(REVENUE)


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def real_date(c: str = "order_date") -> Column:
    """The date, or null when it is the unparsed-date sentinel."""
    return F.when(F.col(c) != F.lit(SENTINEL_DATE), F.col(c))


def items_with_products(items: DataFrame, products: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    dim = products.select("product_id", *cols)
    return items.join(dim, "product_id", "inner")


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and line count per category, highest revenue first, ties by name."""
    return (
        items_with_products(items, products, ("category",))
        .groupBy("category")
        .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("line_items"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc())
    )


def revenue_total(items: DataFrame) -> DataFrame:
    """Grand total revenue and item count."""
    return items.agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("line_items"))


def revenue_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per month of order date."""
    joined = items.join(orders.select("order_id", "order_date"), "order_id", "inner")
    return joined.groupBy(month_of("order_date").alias("month")).agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def revenue_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer state."""
    joined = items.join(orders.select("order_id", "customer_id"), "order_id", "inner").join(
        customers.select("customer_id", "state"), "customer_id", "inner"
    )
    return joined.groupBy("state").agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def customer_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per customer_id from its orders' lines."""
    return (
        items.join(orders.select("order_id", "customer_id"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(revenue_sum().alias("revenue"))
    )


def customer_order_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, first and last real order date, revenue (zeros kept)."""
    per_orders = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(real_date()).alias("first_order_date"),
        F.max(real_date()).alias("last_order_date"),
    )
    return (
        customers.select("customer_id", "identity_key")
        .join(per_orders, "customer_id", "left")
        .join(customer_revenue(items, orders), "customer_id", "left")
        .select(
            "customer_id",
            "identity_key",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "first_order_date",
            "last_order_date",
            F.coalesce("revenue", F.lit(0).cast(REVENUE)).cast(REVENUE).alias("revenue"),
        )
    )


def top_customers_by_revenue(customers: DataFrame, orders: DataFrame, items: DataFrame,
                             k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties by smaller id."""
    rev = customers.select("customer_id", "full_name").join(
        customer_revenue(items, orders), "customer_id", "left"
    ).select("customer_id", "full_name", F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue"))
    top = rev.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
        .cast("bigint").alias("rank"),
        "customer_id",
        "full_name",
        F.col("revenue").cast(REVENUE).alias("revenue"),
    )


def product_sales_summary(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: lines, units, revenue and distinct customers (zeros kept)."""
    lines = items.join(orders.select("order_id", "customer_id"), "order_id", "left")
    per = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        revenue_sum().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return products.select("product_id", "product_key").join(per, "product_id", "left").select(
        "product_id",
        "product_key",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE)).cast(REVENUE).alias("revenue"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def product_price_history(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each (product, sold price) with its line count and real first/last dates."""
    joined = items.where(F.col("unit_price").isNotNull()).join(
        orders.select("order_id", "order_date"), "order_id", "inner"
    )
    joined = items_with_products(joined, products, ("product_key",))
    return joined.groupBy("product_key", "unit_price").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min(real_date()).alias("first_order_date"),
        F.max(real_date()).alias("last_order_date"),
    )


def orders_by_status_month(orders: DataFrame) -> DataFrame:
    """Orders per month of order date and status."""
    return orders.groupBy(month_of("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def order_details(customers: DataFrame, products: DataFrame, orders: DataFrame,
                  items: DataFrame, k: int = 5) -> DataFrame:
    """Readable lines of the ``k`` smallest order ids surviving all joins."""
    joined = (
        items.join(orders.select("order_id", "customer_id", "order_date"), "order_id", "inner")
        .join(customers.select("customer_id", "full_name", "email"), "customer_id", "inner")
        .join(products.select("product_id", "product_name"), "product_id", "inner")
    )
    return joined.orderBy("order_id", "order_item_id").limit(k).select(
        "order_id", "full_name", "email", "order_date", "product_name", "quantity", "unit_price"
    )


def orders_per_customer_histogram(orders: DataFrame) -> DataFrame:
    """Number of customers with exactly n orders, for every n that occurs."""
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return per.groupBy(F.col("orders").cast("bigint").alias("orders")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def clean_flat_export(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      items: DataFrame) -> DataFrame:
    """Denormalized order lines joining all four tables, with the line value."""
    joined = (
        items.join(orders, "order_id", "inner")
        .join(customers.drop("identity_key"), "customer_id", "inner")
        .join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    )
    return joined.select(
        "order_item_id", "order_id", "order_date", "status", "customer_id", "full_name", "email",
        "phone", "city", "state", "product_id", "product_name", "category", "quantity",
        "unit_price", line_value().alias("line_value"),
    )


def sentinel_counts(orders: DataFrame) -> DataFrame:
    """Orders carrying the unparsed-date sentinel, beside all orders."""
    return orders.agg(
        F.count_if(F.col("order_date") == F.lit(SENTINEL_DATE)).cast("bigint").alias("sentinel_orders"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )



def approx_customers_per_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    return orders.groupBy(month_of("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_line_value_quantiles(items: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per category.

    ``percentile_approx`` keeps a bounded sketch per category (rank error at
    most 1/accuracy of the group's lines) and returns values from the data.
    """
    lines = items_with_products(items, products, ("category",)).select(
        "category", (F.col("quantity").cast("double") * F.col("unit_price").cast("double")).alias("_v")
    ).where(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(q.alias("_q")).select(
        "category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_products_by_lines(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most lines, ties by product id.

    Line counts per product are exact: a partially aggregated ``groupBy``
    reduces every map task to one row per product before the shuffle, which
    costs no more than a sketch and has no error.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    top = counts.orderBy(F.col("est_lines").desc(), F.col("product_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("est_lines").desc(), F.col("product_id").asc()))
        .cast("bigint").alias("rank"),
        F.col("product_id").cast("bigint"),
        F.col("est_lines").cast("bigint"),
    )
