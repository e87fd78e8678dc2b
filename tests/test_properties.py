"""Properties of the whole flow on the shared test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidyorders.operators import dedup, reports
from tidyorders.operators.staging import clean_staging
from tidyorders.plans import pipeline
from tidyorders.sources.tables import read_export_rows
from tidyorders.sources.workspace import Workspace


def ws(spark):
    return Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    return pipeline.tables_from_export(read_export_rows(spark, odd_dir), ws(spark))


def test_dedup_is_idempotent(spark, odd_dir):
    staged = clean_staging(read_export_rows(spark, odd_dir))
    once = dedup.dedup_keep_first(staged)
    twice = dedup.dedup_keep_first(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    p2 = dedup.dedup_keep_most_complete(once)
    assert p2.exceptAll(dedup.dedup_keep_most_complete(p2)).count() == 0


def test_same_result_under_any_partitioning(spark, odd_dir):
    raw = read_export_rows(spark, odd_dir)
    a = pipeline.tables_from_export(raw.repartition(3), ws(spark))[1]
    b = pipeline.tables_from_export(raw.repartition(17, "email"), ws(spark))[1]
    for name in ("customers", "products", "orders", "order_items"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_counts(built):
    stages, t = built
    final = stages.after_pass_2.count()
    assert t.order_items.count() == final - stages.after_pass_2.where(F.col("product_key").isNull()).count()
    assert t.orders.count() <= final


def test_category_revenue_sums_to_total(built):
    _, t = built
    by_cat = reports.revenue_by_category(t.order_items, t.products).agg(
        F.sum("revenue"), F.sum("line_items")).first()
    total = reports.revenue_total(t.order_items).first()
    assert tuple(by_cat) == tuple(total)


def test_ids_are_dense(built):
    _, t = built
    for name, col in (("customers", "customer_id"), ("products", "product_id"), ("order_items", "order_item_id")):
        df = getattr(t, name)
        r = df.agg(F.min(col), F.max(col), F.count(F.lit(1)), F.count_distinct(col)).first()
        assert (r[0], r[1]) == (1, r[2]) and r[3] == r[2], name
