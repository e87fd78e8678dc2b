"""Edge cases of every field standardizer."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyorders.functions import standardize as S

D = datetime.date


def run(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def test_trim_keeps_case(spark):
    assert run(spark, S.trim_spaces, [" reno ", "houston", "Houston"]) == ["reno", "houston", "Houston"]


def test_emails(spark):
    assert run(spark, S.clean_email, [" ANA@Example.com "]) == ["ana@example.com"]
    assert run(spark, S.clean_email, ["", "  ", "N/A", " n/a ", None]) == [None] * 5
    # Only ASCII spaces are trimmed; a tab is kept as text.
    assert run(spark, S.clean_email, ["\tX@Y"]) == ["\tx@y"]


def test_phones(spark):
    good = ["(202) 555-0101", "202-555-0101", "202.555.0101", "2025550101", "+12025550101", "1 202 555 0101"]
    assert run(spark, S.clean_phone, good) == ["2025550101"] * len(good)
    assert run(spark, S.clean_phone, ["1202555010"]) == ["1202555010"]
    bad = ["555-0101", "22025550101", "202-555-0101 x12", "", None, "２０２５５５０１０１"]
    assert run(spark, S.clean_phone, bad) == [None] * len(bad)


def test_codes_names_categories(spark):
    assert run(spark, S.upper_code, [" nv"]) == ["NV"]
    assert run(spark, S.halve_space_pairs, [" Trail  Map", "Trail   Map"]) == ["Trail Map", "Trail  Map"]
    assert run(spark, S.match_key, ["TRAIL  Map "]) == ["trail map"]
    assert run(spark, S.sentence_case, [" outdoor GEAR", "", None]) == ["Outdoor gear", "", None]


def test_prices(spark):
    got = run(spark, S.coerce_price, ["4.5", " 19.99", "45", "22.3", "1.005", "$5", "", None, "$1,299.00"])
    assert got == [Decimal("4.50"), Decimal("19.99"), Decimal("45.00"), Decimal("22.30"), Decimal("1.01"),
                   None, None, None, None]


def test_quantities(spark):
    got = run(spark, S.impute_quantity, ["", "  ", None, " 4 ", "0", "-2", "2.7", "3x", "１", "+3"])
    assert got == [1, 1, 1, 4, 0, -2, None, None, None, 3]


@pytest.mark.parametrize("text", ["2022-03-04", "2022-3-4", "3/4/2022", "04-03-2022", "3/4/22", " 3/4/22 ",
                                  "\t3/4/22\n"])
def test_dates_all_formats(spark, text):
    assert run(spark, S.standardize_date, [text]) == [D(2022, 3, 4)]


def test_date_pivot_and_invalid(spark):
    assert run(spark, S.standardize_date, ["3/4/68", "3/4/69", "2/29/00", "2/29/96"]) == [
        D(2068, 3, 4), D(1969, 3, 4), D(2000, 2, 29), D(1996, 2, 29)]
    bad = ["2/30/2022", "13/4/2022", "04-03-22", "2022-03-04 10:00", "0000-01-01", "", None, "2023/07/01",
           "unknown", "N/A", "13/45/2023", "2/29/2023", "1/2", "1-2-3-4"]
    assert run(spark, S.standardize_date, bad) == [None] * len(bad)


def test_date_format_names(spark):
    got = run(spark, S.date_format_name, ["2022-3-4", "3/4/2022", "04-03-2022", "3/4/22", "2/30/2022", None])
    assert got == ["yyyy-M-d", "M/d/yyyy", "d-M-yyyy", "M/d/yy", "none", "none"]


def test_dates_match_staged_form(spark):
    values = ["2022-3-4", "3/4/22", "2/30/2022", None, " 1/1/1999 ", "29-02-2024", "29-02-2023"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    staged = S.with_standard_date(df, "v", "d", "f").collect()
    single = df.select(S.standardize_date("v").alias("d"), S.date_format_name("v").alias("f")).collect()
    assert [(r["d"], r["f"]) for r in staged] == [(r["d"], r["f"]) for r in single]


def test_statuses(spark):
    assert run(spark, S.map_status, [" SHIPPED ", "delivered", "Cancelled", "pending"]) == [
        "Shipped", "Delivered", "Cancelled", "Pending"]
    assert run(spark, S.map_status, ["canceled", "on hold", "", None, "Returned", "Shipped "]) == ["Pending"] * 6


def test_order_ids(spark):
    assert run(spark, S.parse_order_id, [" 1001 ", "+7", "12.0", "x1", None]) == [1001, 7, None, None, None]


def test_no_python_in_plans(spark):
    df = spark.createDataFrame([("a", "3/4/22")], "p string, d string")
    plan = df.select(S.clean_phone("p"), S.standardize_date("d"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
