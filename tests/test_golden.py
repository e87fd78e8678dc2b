"""A nine-row export that reaches both dedup passes and all three identity kinds."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from tidyorders.operators import reports
from tidyorders.plans import pipeline
from tidyorders.sources.tables import EXPORT_ROWS_SCHEMA
from tidyorders.sources.workspace import Workspace

# Made-up order lines for this test; names and contacts are invented.
ROWS = [
    (1, 1, "1", " Ana Ruiz ", "ANA@EXAMPLE.COM ", "(202) 555-0101", "Reno ", "nv", "Trail  Map", "outdoor GEAR",
     "10.00", "2", "2022-03-04", "SHIPPED"),
    (2, 1, "1", " Ana Ruiz ", "ANA@EXAMPLE.COM ", "(202) 555-0101", "Reno ", "nv", "Trail  Map", "outdoor GEAR",
     "10.00", "2", "2022-03-04", "SHIPPED"),
    (3, 1, "2", "Ana Ruiz", "ana@example.com", "2025550101", "Reno", "NV", "Trail Map", "Outdoor gear",
     "10.00", "2", "3/4/22", "Shipped"),
    (4, 1, "3", "ana ruiz", "ana@example.com", "", "Boise", "ID", "Trail Map", "Outdoor gear",
     "10.00", "1", "05-01-2022", "delivered"),
    (5, 1, "4", "Bo Li", "bo@example.com", "+12025550102", "Salem", "OR", "trail map", "outdoor gear",
     "12.00", "3", "3/6/2022", "cancelled"),
    (6, 1, "4", "Bo Li", "N/A", "+12025550102", "Salem", "OR", "trail map", "outdoor gear",
     "12.00", "3", "3/6/2022", "cancelled"),
    (7, 1, "5", "Bo Li", "N/A", "202.555.0102", "Salem", "OR", "Tea Tin", "kitchen",
     "4.50", "4", "3/7/99", "Pending"),
    (8, 1, "5", "Bo Li", "N/A", "202.555.0102", "Salem", "OR", "Tea Tin", "kitchen",
     "4.50", "", "3/7/99", "Pending"),
    (9, 1, "6", "CY OH", "", "555-0103", "Provo", "ut", "Tea Tin", "Kitchen",
     "4.50", "2", "2/30/2022", "canceled"),
]

D = datetime.date


@pytest.fixture(scope="module")
def built(spark):
    import tempfile

    raw = spark.createDataFrame(ROWS, EXPORT_ROWS_SCHEMA)
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return pipeline.tables_from_export(raw, ws, write_all=True)


def test_passes(built):
    stages, _ = built
    assert sorted(r.row_seq for r in stages.after_pass_1.collect()) == [1, 4, 5, 6, 7, 8, 9]
    assert sorted(r.row_seq for r in stages.after_pass_2.collect()) == [1, 4, 5, 8, 9]


def test_customers(built):
    _, t = built
    got = sorted(tuple(r) for r in t.customers.collect())
    assert got == [
        (1, "Ana ruiz", "ana@example.com", None, "Boise", "ID", "ana@example.com"),
        (2, "Bo li", "bo@example.com", "2025550102", "Salem", "OR", "bo@example.com"),
        (3, "Bo li", None, "2025550102", "Salem", "OR", "2025550102"),
        (4, "Cy oh", None, None, "Provo", "UT", "cy oh"),
    ]


def test_products(built):
    _, t = built
    assert sorted(tuple(r) for r in t.products.collect()) == [
        (1, "Tea Tin", "Kitchen", Decimal("4.50"), "tea tin"),
        (2, "Trail Map", "Outdoor gear", Decimal("10.00"), "trail map"),
    ]


def test_orders(built):
    _, t = built
    assert sorted(tuple(r) for r in t.orders.collect()) == [
        (1, 1, D(2022, 3, 4), "Shipped"),
        (3, 1, D(2022, 1, 5), "Delivered"),
        (4, 2, D(2022, 3, 6), "Cancelled"),
        (5, 3, D(1999, 3, 7), "Pending"),
        (6, 4, D(1900, 1, 1), "Pending"),
    ]


def test_items(built):
    _, t = built
    assert sorted(tuple(r) for r in t.order_items.collect()) == [
        (1, 1, 2, 2, Decimal("10.00")),
        (2, 3, 2, 1, Decimal("10.00")),
        (3, 4, 2, 3, Decimal("12.00")),
        (4, 5, 1, 1, Decimal("4.50")),
        (5, 6, 1, 2, Decimal("4.50")),
    ]


def test_revenue(built):
    _, t = built
    by_cat = [tuple(r) for r in reports.revenue_by_category(t.order_items, t.products).collect()]
    assert by_cat == [("Outdoor gear", Decimal("66.00"), 3), ("Kitchen", Decimal("13.50"), 2)]
    assert tuple(reports.revenue_total(t.order_items).first()) == (Decimal("79.50"), 5)
