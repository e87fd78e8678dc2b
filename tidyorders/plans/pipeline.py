"""The normalization flow: flat export -> staging stages -> four target tables.

    export_rows
      | clean_staging                     (one projection, no shuffle)
    staging_orders
      | dedup pass 1: first line per business key     (shuffle on the key)
    staging_orders_deduped
      | dedup pass 2: most complete line per order id (shuffle on order_id)
    staging_final
      | identity key                      (projection)
    staging_with_identity      <- materialized once; feeds all four builders
      |-> customers  (top row per identity, dense ids)  -> orders      (join on identity_key)
      '-> products   (most frequent variant, dense ids) -> order_items (join on product_key)
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyorders.functions.standardize import with_standard_date
from tidyorders.operators import dedup, dimensions
from tidyorders.operators.keys import pin
from tidyorders.operators.quality import keep_unusable_originals, unusable_reasons
from tidyorders.operators.staging import add_identity_key, clean_staging, staging_columns
from tidyorders.operators.validate import validation_report
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS, TARGET_SCHEMAS, TARGET_TABLES, conform
from tidyorders.sources.workspace import Workspace, read_text, write_text


@dataclass
class Stages:
    staged: DataFrame
    after_pass_1: DataFrame
    after_pass_2: DataFrame
    with_identity: DataFrame


class Tables:
    """The four target tables of one export, each built on first use.

    Each table is written once when first used (dense ids pin their rows;
    orders are pinned as they are), and a job that needs only products and
    items never builds customers.
    """

    def __init__(self, with_identity: DataFrame):
        self._ident = with_identity

    @cached_property
    def customers(self) -> DataFrame:
        return conform(dimensions.build_customers(self._ident), TARGET_SCHEMAS["customers"])

    @cached_property
    def products(self) -> DataFrame:
        return conform(dimensions.build_products(self._ident), TARGET_SCHEMAS["products"])

    @cached_property
    def orders(self) -> DataFrame:
        # Written once: validation, reports and the load all read it several times.
        return pin(conform(dimensions.build_orders(self._ident, self.customers), TARGET_SCHEMAS["orders"]))

    @cached_property
    def order_items(self) -> DataFrame:
        return conform(dimensions.build_order_items(self._ident, self.products), TARGET_SCHEMAS["order_items"])

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TARGET_TABLES}


def run_stages(raw: DataFrame, ws: Workspace, write_all: bool = True) -> Stages:
    """Clean and deduplicate an export, writing each named stage.

    With ``write_all`` every stage replaces its earlier version in the
    workspace; otherwise only ``staging_orders`` and ``staging_with_identity``
    are written (the ones that several steps read) and the others stay lazy.
    """
    return run_passes(clean_staging(raw), ws, write_all)


def run_passes(staged: DataFrame, ws: Workspace, write_all: bool = True) -> Stages:
    """Deduplicate staged lines and add their identity, as ``run_stages`` does."""
    # Copies of a purchase have one hash, so the first pass finds them in one bucket.
    staged = ws.save_grouped(dedup.add_purchase_hash(staged), "staging_orders", [dedup.PURCHASE])
    p1 = dedup.dedup_keep_first(staged)
    if write_all:
        p1 = ws.save_grouped(p1, "staging_orders_deduped", [dedup.PURCHASE])
    # In the order of their ids, lines take less space.
    p2 = dedup.dedup_keep_most_complete(p1).drop(dedup.PURCHASE).sortWithinPartitions("order_id")
    if write_all:
        p2 = ws.save(p2, "staging_final")
    ident = ws.save(add_identity_key(p2), "staging_with_identity")
    if not write_all:
        p2 = ident.drop("identity_key")
    return Stages(staged, p1, p2, ident)


def build_tables(stages: Stages) -> Tables:
    """Customers, products, orders and order items from the final stage."""
    return Tables(stages.with_identity)


def tables_from_export(raw: DataFrame, ws: Workspace, write_all: bool = False) -> tuple[Stages, Tables]:
    stages = run_stages(raw, ws, write_all=write_all)
    return stages, build_tables(stages)


def current_tables(ws: Workspace) -> dict[str, DataFrame] | None:
    """The last committed load of the four tables in ``ws``, if any."""
    load = read_text(ws.spark, ws.path("tables/CURRENT"))
    if load is None:
        return None
    return {t: ws.load(f"tables/{load}/{t}") for t in TARGET_TABLES}


def load_tables(tables: Tables, ws: Workspace) -> tuple[DataFrame, bool]:
    """Validate all four tables, then write them as one load if nothing fails.

    The tables go to a new load folder and become current only when a small
    pointer file is replaced after all four writes succeed, so readers see
    either the earlier load or the new one, never a mix. Returns the
    validation report (collected, tiny) and whether the load was committed.
    """
    spark = ws.spark
    report = validation_report(tables.as_dict(), with_row_counts=True)
    rows = report.collect()
    checks = [r for r in rows if r["rule"] != "rows"]
    report_df = spark.createDataFrame(rows, report.schema)
    if any(r["violations"] for r in checks):
        return report_df, False
    load = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    for name in TARGET_TABLES:
        getattr(tables, name).write.mode("errorifexists").parquet(ws.path(f"tables/{load}/{name}"))
    write_text(spark, ws.path("tables/CURRENT"), load)
    return report_df, True


def load_with_quarantine(raw: DataFrame, ws: Workspace) -> DataFrame:
    """Load the tables from all usable lines and set the others aside with their reasons.

    Unusable lines leave before any duplicate is dropped, so they never displace a
    good copy. Returns the rows of each table and of the quarantine.
    """
    dated = with_standard_date(raw, "order_date", "_order_date")
    staged = dated.select(*staging_columns(), F.struct(*EXPORT_TEXT_COLUMNS).alias("original"))
    marked = ws.save(keep_unusable_originals(staged.withColumn("reasons", unusable_reasons())), "marked_lines")
    dead = ws.save(marked.where(F.size("reasons") > 0).select("row_seq", "file_id", "original.*", "reasons"), "dead_letters")
    tables = build_tables(run_passes(marked.where(F.size("reasons") == 0).drop("original", "reasons"), ws))
    report, committed = load_tables(tables, ws)
    if not committed:
        raise ValueError(f"usable lines break a rule: {report.where('violations > 0 AND rule <> \'rows\'').collect()}")
    counts = report.where("rule = 'rows'").select("table_name", F.col("violations").alias("row_count"))
    return counts.unionByName(dead.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit("quarantine")))


def normalize_export(raw: DataFrame, ws: Workspace) -> DataFrame:
    """The whole job; returns one summary row per target table.

    ``row_count`` is the built table's row count and ``violations`` the sum of
    its rule violations. The tables are written only when every table has zero
    violations.
    """
    _stages, tables = tables_from_export(raw, ws, write_all=True)
    report, _committed = load_tables(tables, ws)
    per_table = {r["table_name"]: r for r in report.where("rule = 'rows'").collect()}
    totals: dict[str, int] = {}
    for r in report.where("rule <> 'rows'").collect():
        totals[r["table_name"]] = totals.get(r["table_name"], 0) + r["violations"]
    rows = [(t, per_table[t]["violations"], totals.get(t, 0)) for t in TARGET_TABLES]
    return ws.spark.createDataFrame(rows, "table_name string, row_count bigint, violations bigint")
