"""Named jobs: each takes a session and a folder of input tables.

Every job reads ``export_rows`` (and, where it says so, ``export_files`` or the
earlier load's master tables) from ``tables_dir`` and returns a DataFrame. Jobs
that write stages or tables do so in their own workspace inside the session's
shared checkpoint folder (see ``sources.workspace``). A stage's name leads to the
latest version there; DataFrames of an earlier run keep reading theirs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyorders.functions import standardize as S
from tidyorders.functions.sql import register_normalize_functions
from tidyorders.operators import (
    dedup,
    dimensions,
    files,
    history,
    identity,
    levels,
    lineage,
    master,
    misspelt,
    noise,
    profile,
    profiles,
    purchases,
    quality,
    recovery,
    reports,
    reviews,
    validate,
)
from tidyorders.operators.keys import pin
from tidyorders.operators.staging import clean_staging as _clean
from tidyorders.operators.staging import clean_staging_with_raw, staging_columns
from tidyorders.plans import deliveries, pipeline, summaries
from tidyorders.plans.incremental import incremental_file_load as _incremental_load
from tidyorders.plans.roundtrip import round_trip
from tidyorders.sources import inbox
from tidyorders.sources import raw as raw_layer
from tidyorders.sources.buckets import BucketedTables
from tidyorders.sources.csv_export import read_csv, write_csv
from tidyorders.sources.tables import TARGET_SCHEMAS, read_export_files, read_export_rows, read_table, table_path
from tidyorders.sources.workspace import Workspace
from tidyorders.streaming import closing
from tidyorders.streaming import jobs as streams


def _ws(spark: SparkSession, tables_dir: str, job: str) -> Workspace:
    """The lasting workspace of a job on this input; stages of the same name replace each other there."""
    return Workspace.for_job(spark, job, tables_dir)


def _run_ws(spark: SparkSession, tables_dir: str, job: str) -> Workspace:
    """A workspace for one run alone, for output without versions."""
    return _ws(spark, tables_dir, job).child(f"run-{uuid.uuid4().hex}")


def _tables(spark: SparkSession, tables_dir: str, job: str, write_all: bool = False):
    raw = read_export_rows(spark, tables_dir)
    return pipeline.tables_from_export(raw, _ws(spark, tables_dir, job), write_all=write_all)


# ---------------------------------------------------------------- staging


def clean_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging row per export line, written as the staging_orders stage."""
    ws = _ws(spark, tables_dir, "clean_staging")
    return ws.save(_clean(read_export_rows(spark, tables_dir)), "staging_orders")


def dedup_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First pass: earliest line per business key (staging_orders_deduped stage)."""
    ws = _ws(spark, tables_dir, "dedup_business_key")
    staged = ws.save(_clean(read_export_rows(spark, tables_dir)), "staging_orders")
    kept = ws.save(dedup.dedup_keep_first(staged), "staging_orders_deduped")
    return kept.select(
        "row_seq", "order_id", "raw_name", "clean_email", "clean_phone", "product_key",
        "clean_order_date", "clean_quantity", "clean_status",
    )


def dedup_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second pass: most complete, then latest, line per order id (staging_final)."""
    ws = _ws(spark, tables_dir, "dedup_order_id")
    stages = pipeline.run_stages(read_export_rows(spark, tables_dir), ws, write_all=True)
    return stages.after_pass_2.select(
        "row_seq", "order_id", "clean_email", "clean_phone", "clean_status", "clean_quantity"
    )


def stage_identity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final staged rows with their customer identity key (staging_with_identity)."""
    ws = _ws(spark, tables_dir, "stage_identity_keys")
    ident = pipeline.run_stages(read_export_rows(spark, tables_dir), ws, write_all=True).with_identity
    return ident.select("row_seq", "order_id", "clean_email", "clean_phone", "raw_name", "identity_key")


def dedup_order_line_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second pass keyed by (order_id, product_key), for multi-line exports."""
    staged = _clean(read_export_rows(spark, tables_dir))
    kept = dedup.dedup_keep_most_complete(dedup.dedup_keep_first(staged), ("order_id", "product_key"))
    return kept.select("order_id", "product_key", "row_seq", "clean_email", "clean_phone", "clean_quantity")


# ---------------------------------------------------------------- builders


def _built_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ws = _ws(spark, tables_dir, f"build_{name}")
    _stages, tables = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    return ws.save(getattr(tables, name), name)


def build_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers dimension, written as the customers table."""
    return _built_table(spark, tables_dir, "customers")


def build_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products dimension, written as the products table."""
    return _built_table(spark, tables_dir, "products")


def build_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers, written as the orders table."""
    return _built_table(spark, tables_dir, "orders")


def build_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items, written as the order_items table."""
    return _built_table(spark, tables_dir, "order_items")


def normalize_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job with validated load; one summary row per target table."""
    return pipeline.normalize_export(read_export_rows(spark, tables_dir), _ws(spark, tables_dir, "normalize_export"))


def load_validated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per declared rule; the tables are loaded only when all are 0."""
    ws = _ws(spark, tables_dir, "load_validated_tables")
    _stages, tables = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    report, _committed = pipeline.load_tables(tables, ws)
    return report.where("rule <> 'rows'")


# ---------------------------------------------------------------- validation


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "check_not_null")
    return validate.check_not_null(t.as_dict())


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "check_unique")
    return validate.check_unique(t.as_dict())


def check_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "check_predicates")
    return validate.check_predicates(t.as_dict())


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "check_foreign_keys")
    return validate.check_foreign_keys(t.as_dict())


def audit_join_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows naive join keys would drop, beside the normalized keys."""
    s, t = _tables(spark, tables_dir, "audit_join_loss")
    fact = s.with_identity
    audits = [
        ("products", "raw_product_name", t.products, "product_name"),
        ("products", "product_key", t.products, "product_key"),
        ("customers", "clean_email", t.customers, "email"),
        ("customers", "identity_key", t.customers, "identity_key"),
    ]
    frames = [
        validate.join_loss(fact, fk, dim, dk).select(
            F.lit(name).alias("dimension"), F.lit(fk).alias("join_key"), "input_rows", "dropped_rows"
        )
        for name, fk, dim, dk in audits
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- reports


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "revenue_by_category")
    return reports.revenue_by_category(t.order_items, t.products)


def revenue_by_category_from_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by category from the dirty export; customers are never built."""
    ws = _ws(spark, tables_dir, "revenue_by_category_from_export")
    raw = read_export_rows(spark, tables_dir)
    final = ws.save(
        dedup.dedup_keep_most_complete(dedup.dedup_keep_first(_clean(raw))), "staging_final"
    )
    products = dimensions.build_products(final)
    items = dimensions.build_order_items(final, products)
    return reports.revenue_by_category(items, products)


def revenue_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "revenue_total")
    return reports.revenue_total(t.order_items)


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "revenue_by_month")
    return reports.revenue_by_month(t.order_items, t.orders)


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "revenue_by_state")
    return reports.revenue_by_state(t.order_items, t.orders, t.customers)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "customer_order_summary")
    return reports.customer_order_summary(t.customers, t.orders, t.order_items)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "top_customers_by_revenue")
    return reports.top_customers_by_revenue(t.customers, t.orders, t.order_items)


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "product_sales_summary")
    return reports.product_sales_summary(t.products, t.orders, t.order_items)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "product_price_history")
    return reports.product_price_history(t.products, t.orders, t.order_items)


def orders_by_status_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "orders_by_status_month")
    return reports.orders_by_status_month(t.orders)


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "order_details")
    return reports.order_details(t.customers, t.products, t.orders, t.order_items)


def orders_per_customer_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "orders_per_customer_histogram")
    return reports.orders_per_customer_histogram(t.orders)


def clean_flat_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalized order lines, written as a table partitioned by order month."""
    ws = _ws(spark, tables_dir, "clean_flat_export")
    _s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    flat = reports.clean_flat_export(t.customers, t.products, t.orders, t.order_items)
    written = ws.save(flat.withColumn("order_month", F.trunc("order_date", "month")),
                      "clean_flat_export", partition_by=["order_month"])
    return written.select(*flat.columns)


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and customers at every level of category, state and month."""
    _s, t = _tables(spark, tables_dir, "revenue_cube")
    return levels.revenue_cube(t.customers, t.products, t.orders, t.order_items)


def active_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active in the last 28 days, for each day."""
    _s, t = _tables(spark, tables_dir, "active_customers_by_day")
    return levels.active_customers_by_day(t.orders)


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per customer, written as JSON and read back."""
    ws = _run_ws(spark, tables_dir, "customer_profiles")
    s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    found = profiles.customer_profiles(s.with_identity, t.customers, t.products, t.orders, t.order_items)
    return profiles.write_documents(found, ws.path("documents"))


def distinct_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "distinct_statuses")
    return profile.value_counts(t.orders, "status", "orders")


def count_sentinel_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "count_sentinel_dates")
    return reports.sentinel_counts(t.orders)


def identity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "identity_breakdown")
    return profile.identity_breakdown(t.customers)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "table_counts")
    return profile.count_rows(t.as_dict())


def cell_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    _s, t = pipeline.tables_from_export(raw, _ws(spark, tables_dir, "cell_footprint"))
    return profile.cell_footprint(raw, t.as_dict())


def count_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    _s, t = pipeline.tables_from_export(raw, _ws(spark, tables_dir, "count_spellings"))
    return profile.count_spellings(raw, t.customers, t.products, t.orders)


# ---------------------------------------------------------------- profiles


def dedup_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    s = pipeline.run_stages(raw, _ws(spark, tables_dir, "dedup_funnel"), write_all=True)
    return profile.dedup_funnel(raw, s.after_pass_1, s.after_pass_2)


def count_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.count_exact_duplicates(read_export_rows(spark, tables_dir))


def count_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.count_missing_values(read_export_rows(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(read_export_rows(spark, tables_dir))


def approx_spelling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_spelling_counts(read_export_rows(spark, tables_dir))


def find_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _clean(read_export_rows(spark, tables_dir))
    return profile.find_key_conflicts(dedup.dedup_keep_first(staged))


def status_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.status_spelling_map(read_export_rows(spark, tables_dir))


def phone_format_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.phone_format_breakdown(read_export_rows(spark, tables_dir))


def date_format_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.date_format_breakdown(read_export_rows(spark, tables_dir))


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.data_quality_scorecard(read_export_rows(spark, tables_dir))


# ---------------------------------------------------------------- standardizers


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    return raw.select("row_seq", "order_date", S.standardize_date("order_date").alias("clean_order_date"))


def standardize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    return raw.select("row_seq", "phone", S.clean_phone("phone").alias("clean_phone"))


def standardize_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    return raw.select("row_seq", "email", S.clean_email("email").alias("clean_email"))


def map_status_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    return raw.select("row_seq", "status", S.map_status("status").alias("clean_status"))



# ---------------------------------------------------------------- raw layer, quarantine, sinks


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land export lines with file metadata; unknown files go to quarantine."""
    ws = _ws(spark, tables_dir, "ingest_export_files")
    return raw_layer.ingest_export_files(
        read_export_rows(spark, tables_dir), read_export_files(spark, tables_dir), ws
    )


def land_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land delivered CSV files (``inbox_files``) as raw order lines; malformed records go to quarantine."""
    return inbox.land_csv_exports(read_table(spark, tables_dir, "inbox_files"), _ws(spark, tables_dir, "land_csv_exports"))


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four tables from all usable lines; the others become dead letters."""
    return pipeline.load_with_quarantine(read_export_rows(spark, tables_dir), _ws(spark, tables_dir, "load_with_quarantine"))


def merge_new_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the tables from the export, merge the delivered files (``inbox_files``) and list the changed rows."""
    tables = BucketedTables(_run_ws(spark, tables_dir, "merge_new_deliveries"))
    deliveries.load_export(tables, read_export_rows(spark, tables_dir))
    return deliveries.merge_deliveries(tables, read_table(spark, tables_dir, "inbox_files"))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter table: one row per export line and failed reason."""
    ws = _ws(spark, tables_dir, "quarantine_bad_rows")
    dead = quality.quarantine_rows(clean_staging_with_raw(read_export_rows(spark, tables_dir)))
    return ws.save(dead, "dead_letters")


def review_sample_per_defect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable review sample of at most 50 bad lines per reason."""
    ws = _ws(spark, tables_dir, "review_sample_per_defect")
    dead = quality.quarantine_rows(clean_staging_with_raw(read_export_rows(spark, tables_dir)))
    return ws.save(quality.review_sample(dead), "review_sample")


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four tables as headered CSV and count the rows read back."""
    ws = _run_ws(spark, tables_dir, "export_tables_csv")
    _s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    frames = []
    for name, df in t.as_dict().items():
        path = ws.path(f"csv/{name}")
        write_csv(df, path)
        back = read_csv(spark, path, TARGET_SCHEMAS[name])
        frames.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger of files loaded batch by batch in arrival order."""
    ws = _ws(spark, tables_dir, "incremental_file_load")
    return _incremental_load(read_export_rows(spark, tables_dir), read_export_files(spark, tables_dir), ws)


def round_trip_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving a flatten-and-normalize round trip unchanged, per table."""
    return round_trip(read_export_rows(spark, tables_dir), _ws(spark, tables_dir, "round_trip_tables"))


# ---------------------------------------------------------------- lineage


def dedup_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir, "dedup_lineage")
    s = pipeline.run_stages(read_export_rows(spark, tables_dir), ws, write_all=True)
    return dedup.dedup_lineage(s.staged, s.after_pass_1, s.after_pass_2)


def row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir, "row_lineage")
    s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws, write_all=True)
    moves = ws.save(dedup.dedup_lineage(s.staged, s.after_pass_1, s.after_pass_2), "dedup_lineage")
    return lineage.row_lineage(s.staged, moves, s.with_identity, t.customers, t.products)


def product_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    _s, t = pipeline.tables_from_export(raw, _ws(spark, tables_dir, "product_spelling_map"))
    return lineage.product_spelling_map(raw, t.products)


def price_deviation_from_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _clean(read_export_rows(spark, tables_dir))
    return lineage.price_deviation_from_master(staged, read_table(spark, tables_dir, "product_master"))


# ---------------------------------------------------------------- files


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_export_rows(spark, tables_dir)
    s = pipeline.run_stages(raw, _ws(spark, tables_dir, "file_reconciliation"), write_all=False)
    return files.file_reconciliation(read_export_files(spark, tables_dir), raw, s.after_pass_2)


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.duplicate_file_deliveries(read_export_files(spark, tables_dir), read_export_rows(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.late_arrival_report(read_export_files(spark, tables_dir), read_export_rows(spark, tables_dir))


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods without any file of a source system, and whether their orders came later."""
    return levels.delivery_gaps(_clean(read_export_rows(spark, tables_dir)), read_export_files(spark, tables_dir))


def order_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status as known at the end of each delivery day."""
    return levels.order_status_by_day(_clean(read_export_rows(spark, tables_dir)), read_export_files(spark, tables_dir))


def figures_from_file_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per month, year and in all, from summaries of which each file gets one."""
    ws = _ws(spark, tables_dir, "figures_from_file_summaries")
    found = summaries.summarize_new_files(read_export_rows(spark, tables_dir), read_export_files(spark, tables_dir), ws)
    return summaries.figures_by_period(found)


def resend_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir, "resend_delay_distribution")
    s = pipeline.run_stages(read_export_rows(spark, tables_dir), ws, write_all=True)
    moves = dedup.dedup_lineage(s.staged, s.after_pass_1, s.after_pass_2)
    return files.resend_delay_distribution(moves, s.staged, read_export_files(spark, tables_dir))


# ---------------------------------------------------------------- SQL functions


def sql_normalize_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register normalize_phone and normalize_date and use them from plain SQL."""
    register_normalize_functions(spark)
    read_export_rows(spark, tables_dir).createOrReplaceTempView("export_rows")
    return spark.sql(
        "SELECT row_seq, normalize_phone(phone) AS phone_norm, normalize_date(order_date) AS date_norm "
        "FROM export_rows"
    )


# ---------------------------------------------------------------- masters and history


def _read_master(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def upsert_customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this load's customers into the earlier customers table, keeping ids.

    The merged table is stored as ``customer_master`` with the master's own columns. A row
    keeps its ``loaded_at`` as long as its values stay the same, also when the job runs again.
    """
    _s, t = _tables(spark, tables_dir, "upsert_customer_master")
    old = _read_master(spark, tables_dir, "customer_master")
    merged = pin(master.upsert_customers(old, t.customers))
    state = _ws(spark, tables_dir, "upsert_customer_master")
    values = [c for c in old.columns if c != "loaded_at"]
    written = old
    if state.exists("customer_master"):
        written = old.unionByName(pin(state.load("customer_master"))).groupBy(*values).agg(F.max("loaded_at").alias("loaded_at"))
    same = [merged[c].eqNullSafe(written[c]) for c in values]
    stamped = merged.join(written, same, "left").select(
        *(merged[c] for c in values), F.coalesce(written["loaded_at"], F.localtimestamp()).alias("loaded_at")
    )
    state.save(stamped.select(*old.columns), "customer_master")
    return merged


def upsert_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this load's products into the earlier products table, keeping ids.

    The merged table is stored as ``product_master`` with the master's own columns.
    """
    _s, t = _tables(spark, tables_dir, "upsert_product_master")
    merged = pin(master.upsert_products(_read_master(spark, tables_dir, "product_master"), t.products))
    _ws(spark, tables_dir, "upsert_product_master").save(merged.drop("change"), "product_master")
    return merged


def customer_changes_since_last_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "customer_changes_since_last_load")
    return master.dimension_changes(
        _read_master(spark, tables_dir, "customer_master"), t.customers, "identity_key", master.CUSTOMER_FIELDS
    )


def product_changes_since_last_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "product_changes_since_last_load")
    return master.dimension_changes(
        _read_master(spark, tables_dir, "product_master"), t.products, "product_key", master.PRODUCT_FIELDS
    )


def customer_contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir, "customer_contact_history")
    s = pipeline.run_stages(read_export_rows(spark, tables_dir), ws, write_all=False)
    return history.contact_history(s.with_identity)


# ---------------------------------------------------------------- identity


def name_only_identity_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir, "name_only_identity_review")
    s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    return ws.save(identity.name_only_identity_review(t.customers, t.orders, s.with_identity), "review_list")


def shared_phone_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "shared_phone_identities")
    return identity.shared_phone_identities(t.customers)


def transitive_customer_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir, "transitive_customer_identity")
    s = pipeline.run_stages(read_export_rows(spark, tables_dir), ws, write_all=False)
    return identity.transitive_clusters(s.with_identity)


def customer_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that transitive identity matching would merge, written as a review list."""
    ws = _ws(spark, tables_dir, "customer_merge_candidates")
    s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    found = reviews.customer_merge_candidates(identity.transitive_clusters(s.with_identity), t.customers)
    return ws.save(found, "review_list")


def business_key_merge_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass merges across different order ids, written as a review list."""
    merges = reviews.business_key_merges(_clean(read_export_rows(spark, tables_dir)))
    return _ws(spark, tables_dir, "business_key_merge_review").save(merges, "review_list")


def audit_attribute_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where lines disagree on what the tables store once per customer or product."""
    s, t = _tables(spark, tables_dir, "audit_attribute_dependencies")
    return reviews.attribute_dependencies(s.with_identity, t.customers, t.products)


def misspelt_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose emails are one or two typing errors apart, written as a review list."""
    ws = _ws(spark, tables_dir, "misspelt_customer_emails")
    _s, t = pipeline.tables_from_export(read_export_rows(spark, tables_dir), ws)
    return ws.save(misspelt.misspelt_emails(t.customers), "review_list")


# ---------------------------------------------------------------- prices and copies


def fill_missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every final line with its own price or the one in force on its order date."""
    ws = _ws(spark, tables_dir, "fill_missing_prices")
    return purchases.fill_missing_prices(pipeline.run_stages(read_export_rows(spark, tables_dir), ws).after_pass_2)


def missed_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that both dedup passes probably missed, written as a review list."""
    ws = _ws(spark, tables_dir, "missed_duplicate_sales")
    raw = read_export_rows(spark, tables_dir)
    given = F.when(F.trim("quantity") != "", S.impute_quantity("quantity")).alias("quantity_given")
    staged = S.with_standard_date(raw, "order_date", "_order_date").select(*staging_columns(), given)
    final = pipeline.run_passes(staged, ws, write_all=False).after_pass_2
    return ws.save(purchases.missed_copies(final), "review_list")


# ---------------------------------------------------------------- approximate


def approx_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "approx_customers_per_month")
    return reports.approx_customers_per_month(t.orders)


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "approx_line_value_quantiles")
    return reports.approx_line_value_quantiles(t.order_items, t.products)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    _s, t = _tables(spark, tables_dir, "approx_top_products")
    return reports.top_products_by_lines(t.order_items)


# ---------------------------------------------------------------- dirty export fixture


def _star(spark: SparkSession, tables_dir: str):
    return [read_table(spark, tables_dir, n) for n in ("orders", "customer", "nation", "region", "part")]


def flatten_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return noise.flatten_export(*_star(spark, tables_dir))


def inject_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return noise.inject_duplicates(noise.flatten_export(*_star(spark, tables_dir))).select(
        "order_key", "copy", "seq", "order_id"
    )


def inject_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    copied = noise.inject_duplicates(noise.flatten_export(*_star(spark, tables_dir)))
    return noise.inject_missing(copied).select("order_key", "copy", "email_na", "phone_empty", "quantity_empty")


def inject_format_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return noise.inject_format_noise(noise.inject_duplicates(noise.flatten_export(*_star(spark, tables_dir))))


def dirty_export_fixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return noise.dirty_export(*_star(spark, tables_dir))


def measure_cleaning_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, how many lines of an export dirtied on purpose clean back to their known value."""
    return recovery.cleaning_recovery(noise.flatten_export(*_star(spark, tables_dir)))


# ---------------------------------------------------------------- streaming


def _export_source(tables_dir: str) -> str:
    """What a stream of export lines reads: the table's one file, or the files in its folder."""
    return f"{table_path(tables_dir, 'export_rows')}*"


def _stream_paths(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    ws = _ws(spark, tables_dir, job)
    return ws.path("sink"), ws.path("checkpoint")


def stream_clean_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, tables_dir, "stream_clean_export")
    return streams.stream_clean_export(spark, _export_source(tables_dir), sink, ckpt)


def stream_dedup_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, tables_dir, "stream_dedup_first_arrival")
    return streams.stream_dedup_first_arrival(spark, _export_source(tables_dir), sink, ckpt)


def stream_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, tables_dir, "stream_arrivals_by_day")
    return streams.stream_arrivals_by_day(
        spark, _export_source(tables_dir), read_export_files(spark, tables_dir), sink, ckpt
    )


def stream_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _stream_paths(spark, tables_dir, "stream_latest_status")
    return streams.stream_latest_status(spark, _export_source(tables_dir), sink, ckpt)


def stream_close_order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per order day, final a week later; later lines are set aside."""
    sink, ckpt = _stream_paths(spark, tables_dir, "stream_close_order_days")
    return closing.stream_close_order_days(spark, _export_source(tables_dir), read_export_files(spark, tables_dir), sink, ckpt)


def stream_release_complete_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of files that arrived with their record and all declared lines."""
    sink, ckpt = _stream_paths(spark, tables_dir, "stream_release_complete_files")
    files = f"{table_path(tables_dir, 'export_files')}*"
    return closing.stream_release_complete_files(spark, _export_source(tables_dir), files, sink, ckpt)


def orders_without_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final lines whose order is dropped for lack of any identity, with their items."""
    s, t = _tables(spark, tables_dir, "orders_without_identity")
    return identity.orders_without_identity(s.with_identity, t.order_items)
