"""Versioned contact history: runs of orders with the same phone, city and state.

A run ("island") is a maximal block of consecutive orders of one identity,
ordered by ``order_id``, whose (phone, city, state) are equal, null equal to
null. The classic way is ``lag`` over a window per identity, but a window
keeps a whole identity in one task, and one wholesale account can hold a large
share of all lines. Instead each row gets two global positions from the
skew-free dense numbering (``operators.keys``):

* ``a`` in (identity, order_id) order, and
* ``b`` in (identity, phone, city, state, order_id) order.

Inside one identity, ``a - first_a`` counts all its earlier orders and
``b - first_b(values)`` counts its earlier orders with the same values, so
their difference is constant exactly along a run. The runs are then plain
partially aggregated ``groupBy``s, and versions are numbered the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.operators.keys import assign_dense_ids

VALUES = ("clean_phone", "clean_city", "clean_state")


def _first_positions(df: DataFrame, keys: list[str], pos: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(pos).alias(out))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in keys])


def contact_history(staged_with_identity: DataFrame) -> DataFrame:
    """One row per (identity_key, version) with its values and order range."""
    rows = staged_with_identity.where(
        F.col("identity_key").isNotNull() & F.col("order_id").isNotNull()
    ).select("identity_key", "order_id", *VALUES)
    a = assign_dense_ids(rows, "_a", ["identity_key", "order_id"])
    b = assign_dense_ids(a, "_b", ["identity_key", *VALUES, "order_id"])
    first_a = _first_positions(b, ["identity_key"], "_a", "_a0")
    first_b = _first_positions(b, ["identity_key", *VALUES], "_b", "_b0")
    with_a0 = b.join(first_a, "identity_key")
    with_b0 = _null_safe_join(with_a0, first_b, ["identity_key", *VALUES])
    island = (F.col("_a") - F.col("_a0")) - (F.col("_b") - F.col("_b0"))
    runs = with_b0.groupBy("identity_key", *VALUES, island.alias("_island")).agg(
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        F.count(F.lit(1)).alias("orders"),
    )
    numbered = assign_dense_ids(runs, "_v", ["identity_key", "first_order_id"])
    per_key = numbered.groupBy("identity_key").agg(F.min("_v").alias("_v0"), F.max("_v").alias("_v1"))
    return numbered.join(per_key, "identity_key").select(
        "identity_key",
        (F.col("_v") - F.col("_v0") + 1).cast("bigint").alias("version"),
        F.col("clean_phone").alias("phone"),
        F.col("clean_city").alias("city"),
        F.col("clean_state").alias("state"),
        F.col("first_order_id").cast("bigint"),
        F.col("last_order_id").cast("bigint"),
        F.col("orders").cast("bigint"),
        (F.col("_v") == F.col("_v1")).alias("is_current"),
    )
