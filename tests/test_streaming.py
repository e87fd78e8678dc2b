"""Streaming jobs give the batch result across restarts and any arrival order."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidyorders.operators import dedup
from tidyorders.operators.staging import clean_staging
from tidyorders.sources.tables import read_export_files, read_export_rows
from tidyorders.streaming import closing
from tidyorders.streaming import jobs as streams
from tidyorders.plans.oracles import ORACLE_SQL


def split_source(spark, folder, parts=4):
    """Write the export lines as several files; return (source dir, ordered file groups)."""
    rows = read_export_rows(spark, folder).withColumn("_g", F.pmod(F.col("file_id"), F.lit(parts)))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    groups = []
    # Later groups first, so copies with a smaller row_seq often arrive later.
    for g in reversed(range(parts)):
        part = rows.where(F.col("_g") == g).drop("_g")
        groups.append((f"{src}/part_{g}", part))
    return src, groups


def run_twice(spark, folder, fn, *extra):
    """Land half the files, run, land the rest, run again with the same checkpoint."""
    src, groups = split_source(spark, folder)
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = len(groups) // 2
    for path, df in groups[:half]:
        df.coalesce(1).write.parquet(path)
    sink, ckpt = f"{stage}/sink", f"{stage}/checkpoint"
    fn(spark, f"{src}/*", *extra, sink, ckpt, max_files_per_trigger=1)
    for path, df in groups[half:]:
        df.coalesce(1).write.parquet(path)
    return fn(spark, f"{src}/*", *extra, sink, ckpt, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return str(data_root() / "odd")


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean(spark, folder):
    got = run_twice(spark, folder, streams.stream_clean_export)
    want = clean_staging(read_export_rows(spark, folder)).select(*streams.CLEAN_STREAM_COLUMNS)
    same(got, want)


def test_dedup_first_arrival(spark, folder):
    got = run_twice(spark, folder, streams.stream_dedup_first_arrival)
    want = dedup.dedup_keep_first(clean_staging(read_export_rows(spark, folder))).select(
        *streams.DEDUP_STREAM_COLUMNS)
    same(got, want)


def test_latest_status(spark, folder):
    got = run_twice(spark, folder, streams.stream_latest_status)
    staged = clean_staging(read_export_rows(spark, folder)).where(F.col("order_id").isNotNull())
    w = Window.partitionBy("order_id")
    want = (
        staged.withColumn("updates", F.count(F.lit(1)).over(w))
        .withColumn("_last", F.max("row_seq").over(w))
        .where(F.col("row_seq") == F.col("_last"))
        .select("order_id", "clean_status", "row_seq", F.col("updates").cast("bigint"))
    )
    same(got, want)


def test_arrivals_by_day(spark, folder):
    files = read_export_files(spark, folder)
    got = run_twice(spark, folder, streams.stream_arrivals_by_day, files)
    lines = clean_staging(read_export_rows(spark, folder)).join(
        files.select("file_id", "source_system", F.to_date("received_at").alias("received_date")), "file_id")
    earlier = lines.select("order_id", F.col("row_seq").alias("_s"))
    first = lines.where(F.col("order_id").isNotNull()).join(earlier, "order_id").groupBy(
        "row_seq", "order_id", "received_date", "source_system"
    ).agg(F.min("_s").alias("_min")).where(F.col("_min") == F.col("row_seq"))
    new = first.groupBy("received_date", "source_system").agg(F.count(F.lit(1)).alias("new_orders"))
    want = lines.groupBy("received_date", "source_system").agg(F.count(F.lit(1)).alias("lines")).join(
        new, ["received_date", "source_system"], "left"
    ).select("received_date", "source_system", F.col("lines").cast("bigint"),
             F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"))
    same(got, want)


def test_days_close_in_order_of_receipt(spark, folder):
    """Four deliveries in order of receipt, with a restart after two: closed days never change again."""
    files = read_export_files(spark, folder)
    place = files.select("file_id", F.ntile(4).over(Window.orderBy("received_at", "file_id")).alias("g"))
    rows = read_export_rows(spark, folder).join(place, "file_id", "left")
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    closed = {}
    for group in (1, 2, 3, 4):
        rows.where(F.col("g") == group).drop("g").coalesce(1).write.parquet(f"{stage}/in/part_{group}")
        if group == 1:
            continue  # the first run gets two deliveries at once, in two batches
        got = closing.stream_close_order_days(
            spark, f"{stage}/in/*", files, f"{stage}/out", f"{stage}/checkpoint", parts=2, max_files_per_trigger=1)
        published = spark.read.parquet(f"{stage}/out/days").where("closed = 'true'")
        assert published.count() == published.select("order_date", "part").distinct().count()
        now = {(r.order_date, r.part): (r.lines, r.orders) for r in published.collect()}
        assert closed.items() <= now.items() and len(now) > len(closed)
        closed = now
    assert_same_rows(got.collect(), duck(folder).execute(ORACLE_SQL["stream_close_order_days"]).fetchall())


def test_files_are_released_when_complete(spark, folder):
    """Lines and records in either order, over a restart; what is held is listed."""
    rows, files = read_export_rows(spark, folder), read_export_files(spark, folder)
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for group in (0, 1):
        rows.where(F.pmod("row_seq", F.lit(2)) == group).coalesce(1).write.parquet(f"{stage}/rows/part_{group}")
        files.where(F.pmod("file_id", F.lit(2)) == group).coalesce(1).write.parquet(f"{stage}/files/part_{group}")
        got = closing.stream_release_complete_files(
            spark, f"{stage}/rows/*", f"{stage}/files/*", f"{stage}/out", f"{stage}/checkpoint", max_files_per_trigger=1)
    found = got.collect()
    assert_same_rows(found, duck(folder).execute(ORACLE_SQL["stream_release_complete_files"]).fetchall())
    held = {row.file_id: (row.lines, row.declared_rows) for row in closing.held_files(spark, f"{stage}/out").collect()}
    released = {row.file_id for row in found}
    counts = {row.file_id: row["count"] for row in rows.groupBy("file_id").count().collect()}
    assert set(held) & released == set() and set(counts) <= set(held) | released
    assert all(lines == counts.get(file_id, 0) and (declared is None or declared > lines or lines >= declared) for file_id, (lines, declared) in held.items())
