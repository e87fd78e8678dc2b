"""Approximate jobs stay within their stated error; the round trip keeps its invariants."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidyorders.operators import profile, reports
from tidyorders.plans import jobs


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    import tempfile

    from tidyorders.plans import pipeline
    from tidyorders.sources.tables import read_export_rows
    from tidyorders.sources.workspace import Workspace

    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return pipeline.tables_from_export(read_export_rows(spark, small_dir), ws)[1]


def test_spelling_counts_within_five_percent(spark, small_dir):
    approx = {r.column_name: r.approx_distinct for r in jobs.approx_spelling_counts(spark, small_dir).collect()}
    exact = {r.column_name: r.distinct_values for r in jobs.column_profile(spark, small_dir).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, c


def test_customers_per_month_within_five_percent(tables):
    approx = {r.month: r.approx_customers for r in reports.approx_customers_per_month(tables.orders).collect()}
    exact = tables.orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()
    for r in exact:
        assert abs(approx[r.month] - r.n) <= 0.05 * r.n


def test_quantiles_follow_rank_rule(tables):
    got = reports.approx_line_value_quantiles(tables.order_items, tables.products).collect()
    lines = tables.order_items.join(tables.products.select("product_id", "category"), "product_id").select(
        "category", (F.col("quantity").cast("double") * F.col("unit_price").cast("double")).alias("v")
    ).where("v IS NOT NULL").collect()
    values = defaultdict(list)
    for r in lines:
        values[r.category].append(r.v)
    for r in got:
        vs = sorted(values[r.category])
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.category, q)


def test_top_products_bound(tables):
    got = reports.top_products_by_lines(tables.order_items).collect()
    counts = {r.product_id: r.n for r in tables.order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert counts[r.product_id] >= twentieth - 0.001 * total
        assert abs(r.est_lines - counts[r.product_id]) <= 0.001 * total


def test_round_trip_invariants(spark, tiny_dir):
    rows = {r.table_name: r for r in jobs.round_trip_tables(spark, tiny_dir).collect()}
    assert set(rows) == {"customers", "products", "orders", "order_items"}
    counts = {r.table_name: r.row_count for r in jobs.table_counts(spark, tiny_dir).collect()}
    for name, r in rows.items():
        assert r.rows_before == counts[name]
        assert r.rows_in_both <= min(r.rows_before, r.rows_after)
    # Only items whose order and customer survive are written back, so nothing grows.
    assert rows["order_items"].rows_after <= rows["order_items"].rows_before
    assert rows["products"].rows_after <= rows["products"].rows_before


def test_profiles_are_single_pass(spark, small_dir):
    from tidyorders.sources.tables import read_export_rows

    plan = profile.count_missing_values(read_export_rows(spark, small_dir))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("FileScan") == 1
