"""Incremental, restartable loading of export files in arrival order.

Files are taken in ``received_at`` order (ties by ``file_id``), batch by batch. A
batch reads the export once, so a backlog is cut into a few large batches rather
than many small ones. Batch ``n`` lands the cleaned lines of its files under
``landed/batch=<n>`` and then commits one ledger entry per file under
``ledger/batch=<n>``, both with ``overwrite``. A batch is committed once its
ledger part exists; after a stop, the job recomputes the first uncommitted
batch from the same files, so a half-written batch is simply replaced and every
file is loaded exactly once.

Cleaning is per line and runs once per file. Dedup and the dimensions depend
on all lines seen so far, so the four tables are rebuilt from the landed
stage after the last batch; they equal a full rebuild over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.operators import dedup
from tidyorders.operators.keys import assign_dense_ids
from tidyorders.operators.staging import add_identity_key, clean_staging
from tidyorders.plans import pipeline
from tidyorders.sources.workspace import Workspace

LEDGER_SCHEMA = "file_id bigint, received_at timestamp_ntz, rows_read bigint"

#: Files that are always worth one batch, and the most batches into which a longer backlog is cut.
SMALL_BATCH = 100
MOST_BATCHES = 8


def _committed(ws: Workspace) -> DataFrame:
    if ws.exists("ledger"):
        # A stop during the first write leaves a folder without any file to infer a schema from.
        return ws.spark.read.schema(f"{LEDGER_SCHEMA}, batch int").parquet(ws.path("ledger"))
    return ws.spark.createDataFrame([], f"{LEDGER_SCHEMA}, batch int")


def load_batch(rows: DataFrame, files: DataFrame, ws: Workspace, batch: int) -> None:
    """Land the lines of these files as batch ``batch``, then commit their ledger entries."""
    lines = clean_staging(rows.join(files.select("file_id"), "file_id", "left_semi").select(*rows.columns))
    lines.write.mode("overwrite").parquet(ws.path(f"landed/batch={batch}"))
    landed = ws.spark.read.schema(lines.schema).parquet(ws.path(f"landed/batch={batch}"))
    counts = landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    entries = files.join(counts, "file_id", "left").select(
        "file_id", "received_at", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read")
    )
    # All entries are one file, which appears whole or not at all.
    entries.repartition(1).write.mode("overwrite").parquet(ws.path(f"ledger/batch={batch}"))


def incremental_file_load(rows: DataFrame, files: DataFrame, ws: Workspace,
                          files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Load all pending files batch by batch, then rebuild the four tables.

    Without ``files_per_batch`` the batches grow with the number of pending files, so
    that a run reads the export at most ``MOST_BATCHES`` times.
    ``max_batches`` stops early (as a crash would); calling again resumes.
    Returns the ledger: one row per loaded file with ``rows_read``.
    """
    ledger = _committed(ws)
    first = ledger.agg(F.countDistinct("batch")).first()[0]
    waiting = files.select("file_id", "received_at").join(ledger.select("file_id"), "file_id", "left_anti")
    pending = assign_dense_ids(waiting, "_place", ["received_at", "file_id"])
    count = pending.count()
    size = files_per_batch or max(SMALL_BATCH, -(-count // MOST_BATCHES))
    batches = -(-count // size)
    for n in range(batches if max_batches is None else min(batches, max_batches)):
        chosen = pending.where(F.col("_place").between(n * size + 1, (n + 1) * size)).drop("_place")
        load_batch(rows, chosen, ws, first + n)
    ledger = _committed(ws)
    remaining = files.join(ledger.select("file_id"), "file_id", "left_anti").limit(1).count()
    if remaining == 0 and ws.exists("landed"):
        staged = ws.load("landed").drop("batch")
        p2 = dedup.dedup_keep_most_complete(dedup.dedup_keep_first(staged))
        ident = ws.save(add_identity_key(p2), "staging_with_identity")
        tables = pipeline.build_tables(pipeline.Stages(staged, p2, p2, ident))
        pipeline.load_tables(tables, ws)
    return ledger.select("file_id", "received_at", "rows_read")
