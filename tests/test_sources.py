"""CSV landing keeps text and arrival order; CSV export reads back the same tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidyorders.plans import pipeline
from tidyorders.sources import csv_export
from tidyorders.sources.raw import add_arrival_order, read_raw_export
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS, TARGET_SCHEMAS, read_export_rows
from tidyorders.sources.workspace import Workspace

HEADER = ",".join(EXPORT_TEXT_COLUMNS)


def write_export(folder: str, name: str, lines: list[str]) -> None:
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_csv_lines_keep_text_and_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export lines: padded fields, an empty phone, a quoted comma and doubled quotes.
    first = [f"{1000 + i}, Ana {i} ,a{i}@x.test,,Reno ,nv,Trail  Map,Gear,10.00,{i % 5},3/4/22,SHIPPED"
             for i in range(300)]
    second = ['2000,"Li, Bo","b@x.test","(202) 555-0101",Salem,OR,"Tea ""Tin""",Kitchen,4.50,,2022-03-04,on hold']
    write_export(folder, "orders_1.csv", first)
    write_export(folder, "orders_2.csv", second)
    lines = add_arrival_order(read_raw_export(spark, folder)).orderBy("row_seq").collect()
    assert [r.row_seq for r in lines] == list(range(1, 302))
    assert [r.order_id for r in lines[:300]] == [str(1000 + i) for i in range(300)]
    # An unquoted empty field has no text in CSV and reads as null.
    assert lines[0].customer_name == " Ana 0 " and lines[0].phone is None and lines[0].city == "Reno "
    last = lines[-1]
    assert (last.customer_name, last.product_name, last.quantity) == ("Li, Bo", 'Tea "Tin"', None)


def test_csv_export_round_trip(spark, tiny_dir):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    _, tables = pipeline.tables_from_export(read_export_rows(spark, tiny_dir), ws)
    for name, df in tables.as_dict().items():
        path = ws.path(f"csv/{name}")
        csv_export.write_csv(df, path)
        back = csv_export.read_csv(spark, path, TARGET_SCHEMAS[name])
        # Empty strings and nulls are not told apart after the trip.
        norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t.simpleString() == "string"
                else F.col(c) for c, t in ((f.name, f.dataType) for f in df.schema.fields)]
        a, b = df.select(norm), back.select(norm)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_unknown_files_are_quarantined(spark, tiny_dir):
    from tidyorders.sources.raw import ingest_export_files
    from tidyorders.sources.tables import read_export_files

    rows = read_export_rows(spark, tiny_dir)
    # A made-up line from a file id that no delivered file has.
    stray = rows.limit(1).withColumn("file_id", F.lit(-7).cast("bigint")).withColumn(
        "row_seq", F.lit(10**12).cast("bigint"))
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    landed = ingest_export_files(rows.unionByName(stray), read_export_files(spark, tiny_dir), ws)
    assert landed.where("file_id = -7").count() == 0
    quarantined = ws.load("raw_quarantine_unknown_file")
    assert [r.row_seq for r in quarantined.collect()] == [10**12]
    ledger = ws.load("raw_loaded_files")
    assert ledger.agg(F.sum("rows_loaded")).first()[0] == landed.count()
    assert landed.select("received_at").where("received_at IS NULL").count() == 0


def test_a_stage_name_leads_to_the_latest_table(spark, tiny_dir, scratch):
    """Results of an earlier run stay readable when the job runs again, and its stage is replaced."""
    from tidyorders.plans import jobs
    from tidyorders.sources.workspace import Workspace

    first = jobs.build_customers(spark, tiny_dir)
    rows = sorted(map(str, first.collect()))
    second = jobs.build_customers(spark, tiny_dir)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect())) == rows
    lasting = Workspace.for_job(spark, "build_customers", tiny_dir)
    assert lasting.load("customers").inputFiles() == second.inputFiles() != first.inputFiles()
    ws = Workspace(spark, scratch)
    older = ws.save(spark.range(3), "numbers")
    ws.save(older.selectExpr("id + 10 AS id"), "numbers")
    assert (older.count(), ws.load("numbers").agg({"id": "max"}).first()[0]) == (3, 12)
