"""Nested documents, file summaries and similar texts against plain versions."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidyorders.operators import profiles
from tidyorders.operators.staging import clean_staging
from tidyorders.plans import jobs, pipeline, summaries
from tidyorders.sources.tables import read_export_files, read_export_rows
from tidyorders.sources.workspace import Workspace


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_customer_profiles(spark, tiny_dir, scratch):
    stages, tables = pipeline.tables_from_export(read_export_rows(spark, tiny_dir), Workspace(spark, scratch))
    phones, statuses, categories = defaultdict(set), defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for row in stages.with_identity.where("clean_phone IS NOT NULL").collect():
        phones[row.identity_key].add(row.clean_phone)
    owner = {}
    for row in tables.orders.collect():
        statuses[row.customer_id][row.status] += 1
        owner[row.order_id] = row.customer_id
    category = {row.product_id: row.category for row in tables.products.collect()}
    for row in tables.order_items.where("order_id IS NOT NULL").collect():
        if row.order_id in owner:
            entry = categories[owner[row.order_id]][category[row.product_id]]
            entry[0] += 1
            entry[1] += 0 if None in (row.quantity, row.unit_price) else row.quantity * row.unit_price
    found = profiles.customer_profiles(stages.with_identity, tables.customers, tables.products, tables.orders, tables.order_items)
    back = profiles.write_documents(found, f"{scratch}/documents")
    rows = back.collect()
    assert sorted(map(str, rows)) == sorted(map(str, found.collect())) and len(rows) == tables.customers.count()
    for row in rows:
        assert row.phones == sorted(phones[row.identity_key])
        assert [tuple(x) for x in row.statuses] == sorted(statuses[row.customer_id].items())
        listed = sorted(((name, *sums) for name, sums in categories[row.customer_id].items()), key=lambda x: (x[0] is not None, x[0]))
        assert [tuple(x) for x in row.categories] == listed
    # Documents with a field that this library doesn't know still read back.
    document = json.loads(spark.read.text(f"{scratch}/documents").first()[0]) | {"loyalty": {"points": 3}}
    spark.createDataFrame([(json.dumps(document),)], "value string").write.text(f"{scratch}/more")
    assert profiles.read_documents(back, f"{scratch}/more").first().customer_id == document["customer_id"]


def test_figures_from_summaries(spark, small_dir, scratch):
    rows, files = read_export_rows(spark, small_dir), read_export_files(spark, small_dir)
    ws = Workspace(spark, scratch)
    summaries.summarize_new_files(rows, files.where("file_id % 2 = 0"), ws)
    first = {row.file_id for row in ws.load("file_summaries").collect()}
    # The second run may not need the lines of summarized files.
    later = rows.join(spark.createDataFrame([(n,) for n in first], "file_id long"), "file_id", "left_anti")
    found = {row.period: row for row in summaries.figures_by_period(summaries.summarize_new_files(later, files, ws)).collect()}
    periods = F.explode(F.array(F.date_format("received_at", "yyyy-MM"), F.date_format("received_at", "yyyy"), F.lit("all")))
    value = F.expr("double(clean_quantity * clean_unit_price)")
    lines = clean_staging(rows).join(files.select("file_id", "received_at"), "file_id").select(periods.alias("period"), "clean_email", value.alias("v"))
    exact = lines.groupBy("period").agg(F.count("*").alias("lines"), F.countDistinct("clean_email").alias("customers"), F.sort_array(F.collect_list("v")).alias("values"))
    for row in exact.collect():
        got, n = found.pop(row.period), len(row["values"])
        assert got.lines == row.lines
        assert abs(got.approx_customers - row.customers) <= 0.05 * row.customers + 0.5
        ranks = [i for i, v in enumerate(row["values"], 1) if v == got.median_value]
        assert min(abs(rank - n / 2) for rank in ranks) <= 0.01 * n + 1
    assert not found


def test_summaries_are_written_once(spark, tiny_dir):
    first, second = (sorted((r.period, r.lines, r.approx_customers) for r in jobs.figures_from_file_summaries(spark, tiny_dir).collect()) for _ in range(2))
    assert first == second and first[-1][0] == "all"
