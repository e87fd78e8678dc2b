"""Number and date parsing at the edges, alike in DataFrame expressions and SQL functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyorders.functions import standardize as S
from tidyorders.functions.sql import register_normalize_functions
from tidyorders.operators import noise
from tidyorders.plans import jobs


@pytest.mark.parametrize(
    ("text", "price"),
    [("0.00499999999999", "0.00"), ("0.005", "0.01"), ("19.994999", "19.99"), (" 45 ", "45.00"), (".5", "0.50"), ("5\n", None), ("$5", None)],
)
def test_prices_round_once(spark, text, price):
    got = spark.createDataFrame([(text,)], "t string").select(S.coerce_price("t")).first()[0]
    assert got == (None if price is None else Decimal(price))


def test_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("5\n", " 5 ")], "a string, b string").select(
        S.impute_quantity("a"), S.parse_order_id("a"), S.impute_quantity("b")
    ).first()
    assert tuple(row) == (None, None, 5)


def test_sql_functions_equal_the_standardizers(spark):
    register_normalize_functions(spark)
    texts = ["2024-01-05", "\f2024-01-05", "f2024-01-05", "2024-01-05 ", "\t1/5/24\r\n", "05-01-2024\v", "2/30/2023", "(201) 555-0123", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = table.select(
        "t", F.expr("normalize_date(t)"), S.standardize_date("t"), F.expr("normalize_phone(t)"), S.clean_phone("t")
    ).collect()
    assert [r[1] for r in rows] == [r[2] for r in rows]
    assert [r[3] for r in rows] == [r[4] for r in rows]
    assert [r[1] is None for r in rows] == [False, False, True, True, False, False, True, True, True]


def test_dirty_export_cleans_back_to_what_it_came_from(spark, tiny_dir):
    tables = [spark.read.parquet(f"{tiny_dir}/{n}.parquet") for n in ("orders", "customer", "nation", "region", "part")]
    copied = noise.inject_duplicates(noise.flatten_export(*tables))
    dirty = noise.dirty_export(*tables)
    assert dirty.count() == copied.count()
    assert dirty.exceptAll(noise.dirty_export(*(t.repartition(3) for t in tables))).count() == 0
    known = copied.select("seq", "order_date", "customer_name", "customer_key", "order_key")
    joined = dirty.withColumnRenamed("order_date", "written").withColumnRenamed("customer_name", "name").join(known, F.col("_seq") == F.col("seq"))
    wrong = joined.where(F.col("written") != "unknown").where(~S.standardize_date("written").eqNullSafe(F.col("order_date")))
    assert wrong.where("order_date >= '1970-01-01'").count() == 0
    assert joined.where(F.lower(F.trim("name")) != F.lower("customer_name")).count() == 0
    phones = joined.where(F.length("phone") > 7).where(S.clean_phone("phone") != (2000000000 + 7919 * F.col("customer_key")).cast("string"))
    assert phones.count() == 0
    assert joined.where("phone <> ''").select(F.regexp_replace("phone", "[0-9]", "9")).distinct().count() > 20


def test_streams_read_a_folder_of_part_files(spark, tiny_dir, scratch):
    spark.read.parquet(f"{tiny_dir}/export_rows.parquet").repartition(3).write.parquet(f"{scratch}/export_rows.parquet")
    spark.read.parquet(f"{tiny_dir}/export_files.parquet").write.parquet(f"{scratch}/export_files.parquet")
    for job in (jobs.stream_arrivals_by_day, jobs.stream_latest_status):
        whole, parts = job(spark, tiny_dir), job(spark, scratch)
        assert whole.count() > 0
        assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_merging_again_changes_nothing(spark, tiny_dir):
    from tidyorders.sources.workspace import Workspace

    state = Workspace.for_job(spark, "upsert_customer_master", tiny_dir)
    jobs.upsert_customer_master(spark, tiny_dir)
    first = {tuple(r) for r in state.load("customer_master").collect()}
    jobs.upsert_customer_master(spark, tiny_dir)
    again = state.load("customer_master")
    assert {tuple(r) for r in again.collect()} == first
    assert again.columns == spark.read.parquet(f"{tiny_dir}/customer_master.parquet").columns


def test_an_earlier_result_stays_readable(spark, tiny_dir):
    first = jobs.clean_staging(spark, tiny_dir)
    jobs.clean_staging(spark, tiny_dir)
    assert first.select(F.max("row_seq")).first()[0] is not None
