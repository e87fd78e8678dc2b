"""Prove the cleaning on an export that was dirtied on purpose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.functions.standardize import with_standard_date
from tidyorders.operators.noise import noisy_fields
from tidyorders.operators.staging import staging_columns
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS

#: Export fields with a known clean value, and the staging columns that they become.
KNOWN_FIELDS = {
    "customer_name": "raw_name",
    "city": "clean_city",
    "state": "clean_state",
    "product_name": "raw_product_name",
    "category": "clean_category",
    "unit_price": "clean_unit_price",
    "order_date": "clean_order_date",
}


def _cleaned(rows: DataFrame, name: str, other: str) -> DataFrame:
    """Clean the export line in the struct ``name``, beside the struct ``other``."""
    dated = with_standard_date(rows.select(other, f"{name}.*"), "order_date", "_order_date")
    return dated.select(other, F.struct(*staging_columns()).alias(name))


def cleaning_recovery(flat: DataFrame) -> DataFrame:
    """Per field, how many rows of a flat export clean back to their value after noise.

    Every row is written twice side by side, plainly and with format noise, and both are
    cleaned alike; no join is needed. Case doesn't count, and null equals null.
    """
    ids = [F.col("order_key").alias("row_seq"), F.lit(None).cast("bigint").alias("file_id")]
    plain = [
        (F.col(name) if name in KNOWN_FIELDS else F.lit(None)).cast("string").alias(name) for name in EXPORT_TEXT_COLUMNS
    ]
    once = flat.withColumns({"copy": F.lit(0).cast("bigint"), "order_id": F.col("order_key").cast("string")})
    written = once.select(F.struct(*ids, *plain).alias("plain"), F.struct(*ids, *noisy_fields()).alias("noisy"))
    both = _cleaned(_cleaned(written, "noisy", "plain"), "plain", "noisy")

    def text(struct: str, column: str):
        return F.lower(F.col(f"{struct}.{column}").cast("string"))

    same = [F.count_if(text("noisy", c).eqNullSafe(text("plain", c))).alias(name) for name, c in KNOWN_FIELDS.items()]
    counts = both.agg(F.count(F.lit(1)).alias("rows"), *same)
    return counts.unpivot("rows", list(KNOWN_FIELDS), "column_name", "recovered").select("column_name", "rows", "recovered")
