"""Data-quality profiles of the raw export and the cleaned tables.

Most per-column figures are computed in one aggregate pass whose single result row
is then unpivoted, so the export is scanned once however many columns are profiled.
Exact distinct counts take each column on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.functions import standardize as S
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unpivot_metrics(row: DataFrame, key: str, names: list[str], metrics: list[str]) -> DataFrame:
    """Turn a one-row frame with ``<name>__<metric>`` columns into one row per name."""
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias(key),
                        *[F.col(f"{n}__{m}").alias(m) for m in metrics],
                    )
                    for n in names
                ]
            )
        ).alias("r")
    ).select("r.*")


def count_rows(frames: dict[str, DataFrame], key: str = "table_name") -> DataFrame:
    """Row count of each named frame, one row per name."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias(key), "row_count"
            )
            for name, df in frames.items()
        ]
    )


def dedup_funnel(raw: DataFrame, after_pass_1: DataFrame, after_pass_2: DataFrame) -> DataFrame:
    """Rows before and after each pass, with rows and percent removed."""
    counts = count_rows({"raw": raw, "after_pass_1": after_pass_1, "after_pass_2": after_pass_2}, "stage")
    c = counts.groupBy().pivot("stage", ["raw", "after_pass_1", "after_pass_2"]).agg(F.first("row_count"))

    def step(name: str, n: int, rows: Column, prev: Column | None) -> Column:
        removed = (prev - rows) if prev is not None else F.lit(0).cast("bigint")
        pct = F.coalesce(F.try_divide(F.lit(100.0) * removed, prev), F.lit(0.0)) if prev is not None else F.lit(0.0)
        return F.struct(
            F.lit(name).alias("stage"),
            F.lit(n).cast("bigint").alias("step"),
            rows.cast("bigint").alias("row_count"),
            removed.cast("bigint").alias("removed"),
            pct.cast("double").alias("removed_pct"),
        )

    raw_n, p1, p2 = F.col("raw"), F.col("after_pass_1"), F.col("after_pass_2")
    return c.select(
        F.explode(
            F.array(
                step("raw", 1, raw_n, None),
                step("after_pass_1", 2, p1, raw_n),
                step("after_pass_2", 3, p2, p1),
                step("total", 4, p2, raw_n),
            )
        ).alias("s")
    ).select("s.*")


def count_exact_duplicates(raw: DataFrame, columns: tuple[str, ...] = EXPORT_TEXT_COLUMNS) -> DataFrame:
    """Surplus copies over all text columns, and over all but ``order_id``."""

    def surplus(cols: list[str], name: str) -> DataFrame:
        groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return groups.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_copies"),
            F.count(F.lit(1)).cast("bigint").alias("groups"),
        ).select(F.lit(name).alias("column_set"), "surplus_copies", "groups")

    return surplus(list(columns), "all_fields").unionByName(
        surplus([c for c in columns if c != "order_id"], "all_but_order_id")
    )


def count_missing_values(raw: DataFrame, columns: tuple[str, ...] = EXPORT_TEXT_COLUMNS) -> DataFrame:
    """Rows per column that are null, blank, or N/A in any case."""
    row = raw.agg(*[F.count_if(S.is_missing(c)).cast("bigint").alias(f"{c}__missing_rows") for c in columns])
    return unpivot_metrics(row, "column_name", list(columns), ["missing_rows"])


def column_profile(raw: DataFrame, columns: tuple[str, ...] = EXPORT_TEXT_COLUMNS) -> DataFrame:
    """Nulls, blanks, distinct values and character lengths per text column.

    Each column is first reduced to its different values on its own. So a task holds the values of
    one column at a time, and reads only that column.
    """

    def profile(c: str) -> DataFrame:
        values = raw.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))

        def rows(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

        return values.agg(
            rows(F.col("value").isNull()).alias("nulls"),
            rows(S.trim_spaces("value") == "").alias("blanks"),
            F.count("value").cast("bigint").alias("distinct_values"),
            F.min(F.char_length("value")).cast("bigint").alias("min_length"),
            F.max(F.char_length("value")).cast("bigint").alias("max_length"),
        ).select(F.lit(c).alias("column_name"), "*")

    return _union([profile(c) for c in columns])


def approx_spelling_counts(raw: DataFrame, columns: tuple[str, ...] = EXPORT_TEXT_COLUMNS,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass."""
    row = raw.agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(f"{c}__approx_distinct") for c in columns]
    )
    return unpivot_metrics(row, "column_name", list(columns), ["approx_distinct"])


def count_spellings(raw: DataFrame, customers: DataFrame, products: DataFrame,
                    orders: DataFrame) -> DataFrame:
    """Distinct spellings before cleaning (raw export) and after (built tables)."""
    before = raw.agg(
        F.count_distinct("email").alias("email"),
        F.count_distinct("phone").alias("phone"),
        F.count_distinct(F.struct("product_name", "category")).alias("product"),
        F.count_distinct("status").alias("status"),
    )
    after = (
        customers.agg(F.count_distinct("email").alias("email"), F.count_distinct("phone").alias("phone"))
        .unionByName(
            products.agg(F.count_distinct(F.struct("product_name", "category")).alias("product")),
            allowMissingColumns=True,
        )
        .unionByName(orders.agg(F.count_distinct("status").alias("status")), allowMissingColumns=True)
        .agg(*[F.max(c).alias(c) for c in ("email", "phone", "product", "status")])
    )
    fields = ["email", "phone", "product", "status"]
    b = unpivot_metrics(before.select([F.col(f).alias(f"{f}__before_count") for f in fields]),
                        "field", fields, ["before_count"])
    a = unpivot_metrics(after.select([F.col(f).alias(f"{f}__after_count") for f in fields]),
                        "field", fields, ["after_count"])
    return b.join(a, "field").select(
        "field", F.col("before_count").cast("bigint"), F.coalesce("after_count", F.lit(0)).cast("bigint").alias("after_count")
    )


def value_counts(df: DataFrame, col: str, out: str = "rows") -> DataFrame:
    """Rows per exact value of ``col`` (null is one value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(out))


def status_spelling_map(raw: DataFrame) -> DataFrame:
    """Each exact raw status text with its mapped status and frequency."""
    return value_counts(raw, "status").select("status", S.map_status("status").alias("clean_status"), "rows")


def phone_format_breakdown(raw: DataFrame) -> DataFrame:
    """Rows per phone shape (digits as ``d``) and how many clean to ten digits."""
    return raw.groupBy(S.phone_pattern("phone").alias("pattern")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(S.clean_phone("phone")).cast("bigint").alias("valid_rows"),
    )


def date_format_breakdown(raw: DataFrame) -> DataFrame:
    """Rows per first matching date format, with how many were padded."""
    dated = S.with_standard_date(raw.select("order_date"), "order_date", "_date", "date_format")
    return dated.groupBy("date_format").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(S.is_padded("order_date")).cast("bigint").alias("padded_rows"),
    )


def identity_breakdown(customers: DataFrame) -> DataFrame:
    """Customers identified by email, by phone, and by name only."""
    kind = (
        F.when(F.col("email").isNotNull(), "email")
        .when(F.col("phone").isNotNull(), "phone")
        .otherwise("name")
    )
    return customers.groupBy(kind.alias("identity_kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def cell_footprint(raw: DataFrame, tables: dict[str, DataFrame],
                   raw_columns: int = len(EXPORT_TEXT_COLUMNS)) -> DataFrame:
    """Stored cells before (raw rows x text columns) and after (tables), percent saved."""
    raw_cells = raw.agg((F.count(F.lit(1)) * raw_columns).alias("raw_cells"))
    table_cells = _union(
        [df.agg((F.count(F.lit(1)) * len(df.columns)).alias("cells")) for df in tables.values()]
    ).agg(F.sum("cells").alias("table_cells"))
    both = raw_cells.unionByName(table_cells, allowMissingColumns=True).agg(
        F.max("raw_cells").cast("bigint").alias("raw_cells"),
        F.max("table_cells").cast("bigint").alias("table_cells"),
    )
    return both.select(
        "raw_cells",
        "table_cells",
        F.try_divide(F.lit(100.0) * (F.col("raw_cells") - F.col("table_cells")), F.col("raw_cells"))
        .cast("double").alias("saved_pct"),
    )


# clean_staging columns compared between copies of one order id, in name order.
CONFLICT_COLUMNS = tuple(
    sorted(
        (
            "order_id", "raw_name", "clean_email", "clean_phone", "clean_city", "clean_state",
            "raw_product_name", "product_key", "clean_category", "clean_unit_price",
            "clean_quantity", "clean_order_date", "clean_status",
        )
    )
)


def find_key_conflicts(after_pass_1: DataFrame) -> DataFrame:
    """Order ids held by several rows after pass 1, with the columns that differ.

    A column differs when its non-null values are not all equal (min differs
    from max) or when some rows have a value and others null. min/max need no
    per-column distinct, so this is one partially aggregated ``groupBy``.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in CONFLICT_COLUMNS:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__cnt")]
    g = after_pass_1.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs).where("_n > 1")
    flags = [
        F.when(
            (F.col(f"{c}__min") != F.col(f"{c}__max"))
            | ((F.col(f"{c}__cnt") > 0) & (F.col(f"{c}__cnt") < F.col("_n"))),
            F.lit(c),
        )
        for c in CONFLICT_COLUMNS
    ]
    return g.select(
        "order_id",
        F.col("_n").cast("bigint").alias("copies"),
        F.array_compact(F.array(*flags)).alias("differing_columns"),
    )


def data_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Missing, invalid and valid share per cleanable field.

    Computed from the raw text and the same standardizers the staging step
    uses, in one aggregate pass.
    """
    checks = {
        "order_id": S.parse_order_id("order_id").isNull(),
        "phone": S.clean_phone("phone").isNull(),
        "unit_price": S.coerce_price("unit_price").isNull(),
        "quantity": F.coalesce(S.impute_quantity("quantity") <= 0, F.lit(True)),
        "order_date": F.col("_date").isNull(),
        "status": ~S.status_in_vocabulary("status"),
    }
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, bad in checks.items():
        miss = S.is_missing(c)
        aggs += [
            F.count_if(miss).alias(f"{c}__missing"),
            F.count_if(~miss & bad).alias(f"{c}__invalid"),
        ]
    row = S.with_standard_date(raw, "order_date", "_date").agg(*aggs)
    row = row.select(
        "*", *[F.col("_rows").alias(f"{c}__rows") for c in checks]
    )
    out = unpivot_metrics(row, "column_name", list(checks), ["rows", "missing", "invalid"])
    return out.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("missing").cast("bigint"),
        F.col("invalid").cast("bigint"),
        F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("missing") - F.col("invalid")), F.col("rows"))
        .cast("double").alias("valid_pct"),
    )
