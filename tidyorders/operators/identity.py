"""Customer identity reviews and transitive identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.operators.components import connected_components
from tidyorders.operators.keys import pin


def shared_phone_identities(customers: DataFrame) -> DataFrame:
    """Phones held by two or more customers, with the customer ids in order.

    The id list of one phone is as long as the customers sharing it, which is
    what the report shows.
    """
    return (
        customers.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sort_array(F.collect_list("customer_id")).cast("array<bigint>").alias("customer_ids"),
        )
        .where("customers > 1")
    )


def name_only_identity_review(customers: DataFrame, orders: DataFrame,
                              staged_with_identity: DataFrame) -> DataFrame:
    """Customers known by name alone, with their orders and distinct cities."""
    named = customers.where(F.col("email").isNull() & F.col("phone").isNull()).select(
        "customer_id", "identity_key"
    )
    n_orders = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    # Distinct pairs first: a common name may have very many lines.
    cities = (
        staged_with_identity.select("identity_key", "clean_city").distinct()
        .join(named.select("identity_key"), "identity_key", "left_semi")
        .groupBy("identity_key")
        .agg(F.count_distinct("clean_city").alias("cities"))
    )
    return named.join(n_orders, "customer_id", "left").join(cities, "identity_key", "left").select(
        "customer_id",
        "identity_key",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
    )


def _attribute_nodes() -> Column:
    """The identifying attributes of a row.

    Nodes are typed (``e:`` email, ``p:`` phone, ``n:`` name) so values of different kinds
    never collide. A name is a node only for rows with neither email nor phone.
    """
    email, phone = F.col("clean_email"), F.col("clean_phone")
    named = email.isNull() & phone.isNull() & F.col("identity_key").isNotNull()
    return F.array_compact(
        F.array(F.concat(F.lit("e:"), email), F.concat(F.lit("p:"), phone), F.when(named, F.concat(F.lit("n:"), "identity_key")))
    )


def transitive_clusters(rows: DataFrame) -> DataFrame:
    """Rows linked by a shared email, phone or name, directly or over other rows.

    The graph has one node per distinct attribute and one link per distinct pair of email
    and phone, so a wholesale account with a tenth of all rows is a single node. Rows meet
    the components once, at the end. A row without any attribute is a cluster of its own.
    """
    known = pin(rows.select("row_seq", "identity_key", _attribute_nodes().alias("nodes")))
    links = known.where(F.size("nodes") > 1).select(F.col("nodes")[0].alias("left"), F.col("nodes")[1].alias("right")).distinct()
    component = connected_components(links, "left", "right", lambda df, name: pin(df))
    labelled = known.join(component, F.get("nodes", F.lit(0)) == F.col("node"), "left").select(
        "row_seq", "identity_key",
        F.coalesce("component", F.get("nodes", F.lit(0)), F.concat(F.lit("r:"), F.col("row_seq"))).alias("component"),
    )
    clusters = labelled.groupBy("component").agg(
        F.min("row_seq").cast("bigint").alias("cluster_id"), F.count(F.lit(1)).cast("bigint").alias("cluster_size")
    )
    return labelled.join(clusters, "component").select("row_seq", "identity_key", "cluster_id", "cluster_size")


def orders_without_identity(staged_with_identity: DataFrame, items: DataFrame) -> DataFrame:
    """Final lines with no email, phone or name: their order is dropped, their item kept.

    These lines are why order items can point at orders that do not exist; the
    report lists them with the item they produced (if their product matched).
    """
    lost = staged_with_identity.where(F.col("identity_key").isNull()).select(
        "row_seq", "order_id", "raw_name", "clean_email", "clean_phone"
    )
    return lost.join(items.withColumnRenamed("order_id", "_item_order_id"),
                     lost["order_id"].eqNullSafe(F.col("_item_order_id")), "left").select(
        "row_seq", "order_id", "raw_name", "order_item_id", "product_id", "quantity", "unit_price"
    )
