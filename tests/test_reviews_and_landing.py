"""Landing of CSV text, the quarantining load, review lists, audits and the recovery proof."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidyorders.operators import reviews
from tidyorders.operators.staging import clean_staging
from tidyorders.plans import jobs, pipeline
from tidyorders.sources.tables import EXPORT_ROWS_SCHEMA, EXPORT_TEXT_COLUMNS, TARGET_TABLES
from tidyorders.sources.workspace import Workspace

HEADER = ",".join(EXPORT_TEXT_COLUMNS)


def _lines(spark, *lines):
    """Made-up export lines: order id, name, email, phone, quantity, price."""
    rows = [
        (seq, 1, order, name, email, phone, "Reno", "NV", "Tea Tin", "Kitchen", price, quantity, "2024-01-05", "shipped")
        for seq, (order, name, email, phone, quantity, price) in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA)


def test_bad_lines_never_displace_good_ones(spark, scratch):
    good = [("1", "Ana", "a@x.test", None, "2", "4.50"), ("2", "Bo", None, "2025550101", "1", "3.00")]
    ws = Workspace(spark, scratch)
    bad = [("1", "Ana", "a@x.test", "2025550102", "2", "free"), (None, None, None, None, "0", None)]
    counts = dict(map(tuple, pipeline.load_with_quarantine(_lines(spark, *bad, *good), ws).collect()))
    assert counts == {"customers": 2, "products": 1, "orders": 2, "order_items": 2, "quarantine": 2}
    first = pipeline.current_tables(ws)
    assert first["order_items"].agg(F.sum("unit_price")).first()[0] == Decimal("7.50")
    assert len(ws.load("dead_letters").where("row_seq = 2").first().reasons) == 5
    # A second load replaces the pointer to the first one.
    pipeline.load_with_quarantine(_lines(spark, *good[:1]), ws)
    assert pipeline.current_tables(ws)["orders"].count() == 1 and first["orders"].count() == 2
    empty = pipeline.load_with_quarantine(_lines(spark, *good).limit(0), ws).collect()
    assert {tuple(r) for r in empty} == {(name, 0) for name in (*TARGET_TABLES, "quarantine")}


def test_merges_across_order_ids(spark):
    rows = _lines(
        spark, ("1", "Ana", "a@x.test", None, "2", "4.50"), ("1", "Ana", "a@x.test", None, "2", "9.00"),
        ("7", "Ana", "a@x.test", None, "2", "4.50"), ("8", "Bo", "b@x.test", None, "1", "1.00"), (None, "Bo", "b@x.test", None, "1", "1.00"),
    )
    assert [tuple(r) for r in reviews.business_key_merges(clean_staging(rows)).collect()] == [(1, 3, 2, Decimal("9.00"))]


def test_customers_that_share_a_phone_are_merge_candidates(spark):
    clusters = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (4, "c"), (5, None)], "cluster_id long, identity_key string")
    customers = spark.createDataFrame([(9, "a"), (2, "b"), (3, "c")], "customer_id long, identity_key string")
    assert [tuple(r) for r in reviews.customer_merge_candidates(clusters, customers).collect()] == [(1, 2, [2, 9])]


def test_attributes_that_differ_from_the_stored_value(spark):
    rows = spark.createDataFrame(
        [("k", "Ana", "1", "Reno", "NV", "p", "Tea", 1), ("k", "ANA", None, "Salem", "NV", "p", "Tea", 2), (None, "X", "1", "X", "X", None, "X", 3)],
        "identity_key string, raw_name string, clean_phone string, clean_city string, clean_state string, "
        "product_key string, clean_category string, clean_unit_price int",
    )
    customers = spark.createDataFrame([("k", "Ana", None, "Salem", "NV")], "identity_key string, full_name string, phone string, city string, state string")
    products = spark.createDataFrame([("p", "Tea", 2)], "product_key string, category string, unit_price int")
    found = {r.attribute: tuple(r)[2:] for r in reviews.attribute_dependencies(rows, customers, products).collect()}
    assert found == {
        "raw_name": (1, 0, 0), "clean_phone": (1, 0, 1), "clean_city": (1, 1, 1), "clean_state": (1, 0, 0),
        "clean_category": (1, 0, 0), "clean_unit_price": (1, 1, 1),
    }


def test_every_known_value_comes_back(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = jobs.measure_cleaning_recovery(spark, folder).collect()
        assert len(rows) == 7 and all(r.recovered == r.rows for r in rows), rows
