"""Merge a new load's dimensions into the tables of an earlier load.

Both merges are one full outer join on the natural key plus a dense numbering
of the inserted rows after the earlier load's largest id; existing ids never
change, so facts keyed on them stay valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.operators.keys import assign_dense_ids

CUSTOMER_FIELDS = ("full_name", "email", "phone", "city", "state")
PRODUCT_FIELDS = ("product_name", "category", "unit_price")


def _differs(fields: tuple[str, ...]) -> list[tuple[str, Column]]:
    return [(f, ~F.col(f"o.{f}").eqNullSafe(F.col(f"n.{f}"))) for f in fields]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def upsert_dimension(old: DataFrame, new: DataFrame, key: str, id_col: str,
                     fields: tuple[str, ...], new_order: list[str]) -> DataFrame:
    """Merged dimension with a ``change`` column: inserted, updated or unchanged.

    Matched rows keep the old id and take the new fields (nulls included).
    Rows only in ``old`` are kept as they are. Rows only in ``new`` get ids
    ``max(old id) + 1`` upward in ``new_order``.
    """
    joined = old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old, in_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    changed = _any([c for _f, c in _differs(fields)])
    kept = joined.where(in_old).select(
        F.col(f"o.{id_col}").alias(id_col),
        *[F.when(in_new, F.col(f"n.{f}")).otherwise(F.col(f"o.{f}")).alias(f) for f in fields],
        F.col(f"o.{key}").alias(key),
        F.when(in_new & changed, "updated").otherwise("unchanged").alias("change"),
    )
    base = old.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    inserted = joined.where(~in_old).select(
        *[F.col(f"n.{c}").alias(c) for c in (*fields, key, *[o for o in new_order if o not in (*fields, key)])]
    )
    inserted_out = assign_dense_ids(inserted, "_rank", new_order).select(
        (F.lit(base) + F.col("_rank")).cast("bigint").alias(id_col),
        *fields,
        key,
        F.lit("inserted").alias("change"),
    )
    return kept.unionByName(inserted_out)


def upsert_customers(master: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers merged on identity_key; new ones numbered in new customer_id order."""
    new = customers.select(*CUSTOMER_FIELDS, "identity_key", F.col("customer_id").alias("_new_id"))
    merged = upsert_dimension(
        master.select("customer_id", *CUSTOMER_FIELDS, "identity_key"), new,
        "identity_key", "customer_id", CUSTOMER_FIELDS, ["_new_id"],
    )
    return merged.select("customer_id", *CUSTOMER_FIELDS, "identity_key", "change")


def upsert_products(master: DataFrame, products: DataFrame) -> DataFrame:
    """Products merged on product_key; new ones numbered in product_key order."""
    merged = upsert_dimension(
        master.select("product_id", *PRODUCT_FIELDS, "product_key"),
        products.select(*PRODUCT_FIELDS, "product_key"),
        "product_key", "product_id", PRODUCT_FIELDS, ["product_key"],
    )
    return merged.select("product_id", *PRODUCT_FIELDS, "product_key", "change")


def dimension_changes(old: DataFrame, new: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """Keys that are new, absent, or changed, with the changed columns by name."""
    joined = old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old, in_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    diffs = sorted(_differs(fields), key=lambda d: d[0])
    changed_cols = F.array_compact(F.array(*[F.when(c, F.lit(f)) for f, c in diffs]))
    change = (
        F.when(~in_old, "new").when(~in_new, "absent").when(F.size(changed_cols) > 0, "changed")
    )
    return joined.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        change.alias("change"),
        F.when(in_old & in_new, changed_cols).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())
