"""Incremental file loading resumes after a stop and loads each file once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tidyorders.plans import pipeline
from tidyorders.plans.incremental import incremental_file_load
from tidyorders.sources.tables import read_export_files, read_export_rows
from tidyorders.sources.workspace import Workspace


def test_stop_and_resume(spark, small_dir):
    rows, files = read_export_rows(spark, small_dir), read_export_files(spark, small_dir)
    ws = Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = incremental_file_load(rows, files, ws, files_per_batch=3, max_batches=2)
    assert first.count() == 6
    ledger = incremental_file_load(rows, files, ws, files_per_batch=3)
    assert ledger.count() == files.count()
    assert ledger.select("file_id").distinct().count() == files.count()
    per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    check = ledger.join(per_file, "file_id", "left").where(F.coalesce("n", F.lit(0)) != F.col("rows_read"))
    assert check.count() == 0
    landed = ws.load("landed")
    assert landed.count() == rows.join(files.select("file_id"), "file_id", "left_semi").count()
    assert landed.select("row_seq").distinct().count() == landed.count()
    full = pipeline.run_stages(rows, Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), write_all=False)
    mine = ws.load("staging_with_identity")
    cols = full.with_identity.columns
    assert mine.select(cols).exceptAll(full.with_identity).count() == 0
    assert full.with_identity.exceptAll(mine.select(cols)).count() == 0
