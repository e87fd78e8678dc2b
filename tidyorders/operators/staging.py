"""Standardize every field of an export line into typed staging columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.functions import standardize as S
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS

STAGING_COLUMNS = (
    "row_seq",
    "file_id",
    "order_id",
    "raw_name",
    "clean_email",
    "clean_phone",
    "clean_city",
    "clean_state",
    "raw_product_name",
    "product_key",
    "clean_category",
    "clean_unit_price",
    "clean_quantity",
    "clean_order_date",
    "clean_status",
)


def staging_columns() -> list[Column]:
    """The typed staging columns as expressions over the raw export columns.

    The order date is read from ``_order_date``, added beforehand by
    ``functions.standardize.with_standard_date``.
    """
    return [
        F.col("row_seq").cast("bigint").alias("row_seq"),
        F.col("file_id").cast("bigint").alias("file_id"),
        S.parse_order_id("order_id").alias("order_id"),
        S.trim_spaces("customer_name").alias("raw_name"),
        S.clean_email("email").alias("clean_email"),
        S.clean_phone("phone").alias("clean_phone"),
        S.trim_spaces("city").alias("clean_city"),
        S.upper_code("state").alias("clean_state"),
        S.halve_space_pairs("product_name").alias("raw_product_name"),
        S.match_key("product_name").alias("product_key"),
        S.sentence_case("category").alias("clean_category"),
        S.coerce_price("unit_price").alias("clean_unit_price"),
        S.impute_quantity("quantity").alias("clean_quantity"),
        F.col("_order_date").alias("clean_order_date"),
        S.map_status("status").alias("clean_status"),
    ]


def clean_staging(raw: DataFrame) -> DataFrame:
    """One typed staging row per export line; no row is dropped.

    A single projection of native expressions: no shuffle, fully pipelined, and
    only the twelve text columns plus ``row_seq`` and ``file_id`` are read.
    """
    return S.with_standard_date(raw, "order_date", "_order_date").select(*staging_columns())


def clean_staging_with_raw(raw: DataFrame) -> DataFrame:
    """Staging columns plus ``raw_<column>`` copies of the original text."""
    dated = S.with_standard_date(raw, "order_date", "_order_date")
    return dated.select(*staging_columns(), *[F.col(c).alias(f"raw_{c}") for c in EXPORT_TEXT_COLUMNS])


def add_identity_key(df: DataFrame, out: str = "identity_key") -> DataFrame:
    """Customer identity: email, else phone, else the lower-cased name.

    No transitive matching: a customer seen with and without an email gets two
    keys (see ``operators.identity.transitive_clusters`` for the linked view).
    """
    return df.withColumn(out, F.coalesce("clean_email", "clean_phone", F.lower("raw_name")))
