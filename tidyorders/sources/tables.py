"""Readers and declared schemas for the input and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve text columns of a flat order export, in file order.
EXPORT_TEXT_COLUMNS = (
    "order_id",
    "customer_name",
    "email",
    "phone",
    "city",
    "state",
    "product_name",
    "category",
    "unit_price",
    "quantity",
    "order_date",
    "status",
)

RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EXPORT_TEXT_COLUMNS]
)

EXPORT_ROWS_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType(), True), T.StructField("file_id", T.LongType(), True)]
    + list(RAW_EXPORT_SCHEMA.fields)
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("source_system", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

MONEY = T.DecimalType(18, 2)

# Declared schemas of the four target tables.
TARGET_SCHEMAS = {
    "customers": T.StructType(
        [
            T.StructField("customer_id", T.LongType(), True),
            T.StructField("full_name", T.StringType(), True),
            T.StructField("email", T.StringType(), True),
            T.StructField("phone", T.StringType(), True),
            T.StructField("city", T.StringType(), True),
            T.StructField("state", T.StringType(), True),
            T.StructField("identity_key", T.StringType(), True),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType(), True),
            T.StructField("product_name", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("unit_price", MONEY, True),
            T.StructField("product_key", T.StringType(), True),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("order_id", T.LongType(), True),
            T.StructField("customer_id", T.LongType(), True),
            T.StructField("order_date", T.DateType(), True),
            T.StructField("status", T.StringType(), True),
        ]
    ),
    "order_items": T.StructType(
        [
            T.StructField("order_item_id", T.LongType(), True),
            T.StructField("order_id", T.LongType(), True),
            T.StructField("product_id", T.LongType(), True),
            T.StructField("quantity", T.LongType(), True),
            T.StructField("unit_price", MONEY, True),
        ]
    ),
}

TARGET_TABLES = ("customers", "products", "orders", "order_items")


def table_path(folder: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def use_all_cores(scan: DataFrame) -> DataFrame:
    """Deal the rows anew if the scan has fewer splits than the cluster has cores.

    A Parquet file of one row group is one split, and cleaning its lines would keep one core busy.
    Only the number of tasks changes; a large table has enough splits and stays as it is.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The export lines with their declared all-text schema (no inference)."""
    return use_all_cores(spark.read.schema(EXPORT_ROWS_SCHEMA).parquet(table_path(folder, "export_rows")))


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered export files with their declared schema."""
    return spark.read.schema(EXPORT_FILES_SCHEMA).parquet(table_path(folder, "export_files"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
