"""Jobs whose work must not outgrow the export: results on made-up rows, and the plans behind them."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from tidyorders.operators import dedup, levels, profile, purchases
from tidyorders.plans import pipeline
from tidyorders.plans.incremental import MOST_BATCHES, incremental_file_load
from tidyorders.sources.tables import EXPORT_ROWS_SCHEMA
from tidyorders.sources.workspace import Workspace


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_long_backlog_is_loaded_in_few_batches(spark):
    count = 100 * MOST_BATCHES + 1
    at = F.timestamp_seconds(F.lit(1_700_000_000) - F.col("id")).cast("timestamp_ntz")  # later ids arrived earlier
    files = spark.range(1, count + 1).select(F.col("id").alias("file_id"), at.alias("received_at"))
    # Invented order lines.
    line = ("1001", "Ann Example", "ann@shop.test", "2025550101", "Reno", "NV", "Desk Lamp", "Home", "5.00", "1", "2023-01-02", "Shipped")
    rows = spark.createDataFrame([(1, 1, *line), (2, 1, *line), (3, count, *line)], EXPORT_ROWS_SCHEMA)
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ledger = incremental_file_load(rows, files, ws)
    assert {r.file_id: r.rows_read for r in ledger.where("rows_read > 0").collect()} == {1: 2, count: 1}
    assert ledger.count() == ledger.select("file_id").distinct().count() == count
    batches = ws.load("ledger").groupBy("batch").agg(F.min("file_id").alias("a"), F.max("file_id").alias("b")).orderBy("batch").collect()
    assert len(batches) <= MOST_BATCHES
    assert all(earlier.a > later.b for earlier, later in zip(batches, batches[1:]))


def test_cube_counts_customers_without_grouping_by_them_at_each_level(spark):
    # Invented sales: (customer, product, month, price).
    sales = [(1, 1, 1, 5), (1, 1, 2, 7), (1, 2, 2, 1), (2, 1, 1, 2), (2, 3, 1, 3), (3, 3, 2, 4), (3, 3, 2, 4)]
    category, state = {1: "Home", 2: "Bath", 3: None}, {1: "NV", 2: "NV", 3: None}
    customers = spark.createDataFrame(list(state.items()), "customer_id long, state string")
    products = spark.createDataFrame(list(category.items()), "product_id long, category string")
    orders = spark.createDataFrame([(n, c, datetime.date(2023, m, 9)) for n, (c, _, m, _) in enumerate(sales)], "order_id long, customer_id long, order_date date")
    items = spark.createDataFrame([(n, p, 1, v) for n, (_, p, _, v) in enumerate(sales)], "order_id long, product_id long, quantity long, unit_price int")
    cube = levels.revenue_cube(customers, products, orders, items.withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)")))
    expected: dict[tuple, list] = {}
    for c, p, m, value in sales:
        cell = {"category": category[p], "state": state[c], "month": datetime.date(2023, m, 1)}
        for kept in range(8):
            level = [d for n, d in enumerate(cell) if kept >> n & 1]
            row = expected.setdefault((",".join(level) or "total", *(cell[d] if d in level else None for d in cell)), [0, 0, set()])
            row[0], row[1] = row[0] + value, row[1] + 1
            row[2].add(c)
    found = {(r.level, r.category, r.state, r.month): (int(r.revenue), r.lines, r.customers) for r in cube.collect()}
    assert found == {at: (value, lines, len(who)) for at, (value, lines, who) in expected.items()}
    above = plan_of(cube).split("Generate")[0]
    assert "customer_id" not in above


def test_column_profile_takes_one_column_at_a_time(spark):
    raw = spark.createDataFrame([("a", None), ("a", " "), ("bcd", None), (None, "")], "x string, y string")
    found = profile.column_profile(raw, ("x", "y"))
    assert sorted(map(tuple, found.collect())) == [("x", 1, 0, 2, 1, 3), ("y", 2, 2, 2, 0, 1)]
    assert "Expand" not in plan_of(found)
    none = profile.column_profile(raw.limit(0), ("x",)).first()
    assert tuple(none) == ("x", 0, 0, 0, None, None)


def test_only_lines_that_agree_with_another_are_looked_up(spark):
    # Invented order lines: 2 lost the email of 1, 3 has another email, 4 is alone.
    day = datetime.date(2023, 1, 2)
    lines = [(1, "Ann", "a@shop.test", "lamp"), (2, "ANN", None, "lamp"), (3, "ann", "b@shop.test", "lamp"), (4, "Ann", None, "desk")]
    final = spark.createDataFrame(
        [(n, 100 + n, name, email, None, product, 5, 2, 2, day) for n, name, email, product in lines],
        "row_seq long, order_id long, raw_name string, clean_email string, clean_phone string, product_key string, "
        "clean_unit_price int, clean_quantity long, quantity_given long, clean_order_date date",
    ).withColumn("clean_unit_price", F.col("clean_unit_price").cast("decimal(18,2)"))
    found = purchases.missed_copies(final)
    assert sorted((r.row_seq, r.original_row_seq, int(r.surplus_value)) for r in found.collect()) == [(2, 1, 10), (3, 2, 10)]
    plan = plan_of(found)
    assert "Window" in plan and plan.index("Generate") < plan.index("Window")


def test_first_pass_finds_copies_without_moving_lines(spark):
    # Invented order lines: two copies of one purchase and another purchase.
    line = ("1001", "Ann Example", "ann@shop.test", "2025550101", "Reno", "NV", "Desk Lamp", "Home", "5.00", "1", "2023-01-02", "Shipped")
    rows = spark.createDataFrame([(1, 1, *line), (2, 1, "1002", *line[1:]), (3, 1, "1003", "Bo Example", None, *line[3:])], EXPORT_ROWS_SCHEMA)
    stages = pipeline.run_stages(rows, Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), write_all=False)
    assert "Exchange" not in stages.after_pass_1._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.row_seq for r in stages.after_pass_1.collect()) == [1, 3]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("tidyorders_")]


def test_lineage_of_the_first_pass_moves_no_lines(spark):
    # Invented order lines: a purchase that came three times.
    line = ("Ann Example", "ann@shop.test", "2025550101", "Reno", "NV", "Desk Lamp", "Home", "5.00", "1", "2023-01-02", "Shipped")
    rows = spark.createDataFrame([(1, 1, "1001", *line), (2, 1, "1001", *line), (3, 2, "1002", *line)], EXPORT_ROWS_SCHEMA)
    stages = pipeline.run_stages(rows, Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    moves = dedup.dedup_lineage(stages.staged, stages.after_pass_1, stages.after_pass_2)
    assert sorted(map(tuple, moves.collect())) == [(2, 1, 1, True), (3, 1, 1, False)]
    first = moves.where("pass = 1")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in first


def test_second_pass_finds_final_lines_without_moving_whole_lines(spark):
    # Invented order lines: order 1001 came again with another product, then without its email.
    line = ("1001", "Ann Example", "ann@shop.test", "2025550101", "Reno", "NV", "Desk Lamp", "Home", "5.00", "1", "2023-01-02", "Shipped")
    later, poorer = (*line[:6], "Floor Lamp", *line[7:]), (*line[:2], None, *line[3:])
    other, unnumbered = ("1002", *line[1:6], "Shelf", *line[7:]), (None, *line[1:6], "Chair", *line[7:])
    rows = [(n, 1, *text) for n, text in enumerate((line, later, poorer, line, other, unnumbered), start=1)]
    raw = spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA)
    stages = pipeline.run_stages(raw, Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert sorted(r.row_seq for r in stages.after_pass_1.collect()) == [1, 2, 3, 5, 6]
    assert sorted(r.row_seq for r in stages.after_pass_2.collect()) == [2, 5, 6]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = dedup.dedup_keep_most_complete(stages.after_pass_1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines, moved = plan.split("Exchange", 1)
    assert "clean_city" in lines and "clean_city" not in moved


def test_usable_lines_are_stored_without_their_original_text(spark):
    # Invented order lines: the second has no readable date.
    line = ("1001", "Ann Example", "ann@shop.test", "2025550101", "Reno", "NV", "Desk Lamp", "Home", "5.00", "1", "2023-01-02", "Shipped")
    bad = ("1002", *line[1:10], "someday", line[11])
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = pipeline.load_with_quarantine(spark.createDataFrame([(1, 1, *line), (2, 1, *bad)], EXPORT_ROWS_SCHEMA), ws)
    assert {r.table_name: r.row_count for r in found.collect()} == {"customers": 1, "products": 1, "orders": 1, "order_items": 1, "quarantine": 1}
    assert [(r.row_seq, r.order_id, r.order_date) for r in ws.load("dead_letters").collect()] == [(2, "1002", "someday")]
    assert [r.row_seq for r in ws.load("marked_lines").where("original IS NOT NULL").collect()] == [2]
