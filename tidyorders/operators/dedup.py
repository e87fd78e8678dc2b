"""Deterministic deduplication passes.

Both passes keep the top row of a group under a total order, written as
``row_number() == 1`` over a window. Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so every map task already cuts each
group to one row: a hot key (one account holding a large share of the lines)
sends at most one row per map task through the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUSINESS_KEY = ("_who", "product_key", "clean_order_date", "clean_quantity")

#: A hash of the business key. Stages stored in buckets of this column bring copies together without a shuffle.
PURCHASE = "purchase_hash"


def business_key_columns() -> list[Column]:
    """(email, else case-sensitive name), product key, order date, quantity."""
    return [
        F.coalesce("clean_email", "raw_name").alias("_who"),
        F.col("product_key"),
        F.col("clean_order_date"),
        F.col("clean_quantity"),
    ]


def add_purchase_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(PURCHASE, F.hash(*business_key_columns()))


def _purchase_keys(df: DataFrame) -> list[str]:
    """The business key, led by its hash where the lines have one."""
    return [PURCHASE, *BUSINESS_KEY] if PURCHASE in df.columns else list(BUSINESS_KEY)


def keep_top(df: DataFrame, keys: list[Column | str], order: list[Column]) -> DataFrame:
    """Keep the first row of every group of ``keys`` under ``order``.

    Null key parts group together. ``order`` must be a total order (end it
    with a unique column) so the survivor never depends on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_keep_first(df: DataFrame, order: str = "row_seq") -> DataFrame:
    """Pass 1: the earliest line per business key (re-sends and re-keyed copies).

    Price, status, phone and order id play no part in the key.
    """
    cols = df.columns
    keyed = df.withColumn("_who", F.coalesce("clean_email", "raw_name"))
    return keep_top(keyed, _purchase_keys(df), [F.col(order).asc()]).select(*cols)


def most_complete_order() -> list[Column]:
    """Rows with an email first, then with a phone, then the latest."""
    return [
        F.col("clean_email").isNull().asc(),
        F.col("clean_phone").isNull().asc(),
        F.col("row_seq").desc(),
    ]


def dedup_keep_most_complete(df: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Pass 2: one row per ``keys`` (nulls together), most complete then latest.

    Lines of the first pass that have a purchase hash stay where they are: only what decides
    between them is shuffled, and the winners are looked up in the buckets of their purchases.
    """
    if PURCHASE not in df.columns:
        return keep_top(df, list(keys), most_complete_order())
    given = [F.when(F.col(c).isNotNull(), True).alias(c) for c in ("clean_email", "clean_phone")]
    winners = keep_top(df.select(*keys, "row_seq", PURCHASE, *given), list(keys), most_complete_order())
    winners = winners.select(F.col(PURCHASE).alias("_purchase"), F.col("row_seq").alias("_winner"))
    # As a range, row_seq is no join key, for which both sides would have to be shuffled.
    same = (F.col(PURCHASE) == F.col("_purchase")) & F.col("row_seq").between(F.col("_winner"), F.col("_winner"))
    return df.join(winners, same, "left_semi")


def dedup_lineage(staged: DataFrame, after_pass_1: DataFrame | None = None,
                  after_pass_2: DataFrame | None = None) -> DataFrame:
    """Every line a pass removed, with the pass and the line it was folded into.

    In the first pass a line looks up the earliest line of its own group, which needs no
    shuffle where ``staged`` is stored in buckets of that key. In the second pass removed
    lines are an anti-join on ``row_seq`` and then look up their group's survivor with an
    equi-join on the order id. The survivor side holds one row per group, so a hot group
    only skews the probe side, which adaptive execution splits.
    """
    kept1 = after_pass_1 if after_pass_1 is not None else dedup_keep_first(staged)
    kept2 = after_pass_2 if after_pass_2 is not None else dedup_keep_most_complete(kept1)

    keys = _purchase_keys(staged)
    lines = staged.select("row_seq", "order_id", *keys[: -len(BUSINESS_KEY)], *business_key_columns())
    earliest = F.first(F.struct("row_seq", "order_id")).over(Window.partitionBy(*keys).orderBy("row_seq"))
    pass1 = lines.withColumn("_kept", earliest).where("row_seq <> _kept.row_seq").select(
        F.col("row_seq").alias("removed_row_seq"),
        F.lit(1).cast("bigint").alias("pass"),
        F.col("_kept.row_seq").alias("kept_row_seq"),
        F.coalesce(F.col("order_id") == F.col("_kept.order_id"), F.lit(False)).alias("same_order_id"),
    )
    gone2 = kept1.select("row_seq", "order_id").join(kept2.select("row_seq"), "row_seq", "left_anti")
    pass2 = gone2.alias("r").join(
        kept2.select("row_seq", "order_id").alias("k"),
        F.col("r.order_id").eqNullSafe(F.col("k.order_id")),
        "inner",
    ).select(
        F.col("r.row_seq").alias("removed_row_seq"),
        F.lit(2).cast("bigint").alias("pass"),
        F.col("k.row_seq").alias("kept_row_seq"),
        F.col("r.order_id").isNotNull().alias("same_order_id"),
    )
    return pass1.unionByName(pass2)
