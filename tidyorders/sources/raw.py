"""The raw landing layer: export lines kept byte for byte with file metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyorders.operators.keys import assign_dense_ids
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS, RAW_EXPORT_SCHEMA
from tidyorders.sources.workspace import Workspace

RAW_COLUMNS = ("row_seq", "file_id", "file_name", "source_system", "received_at", *EXPORT_TEXT_COLUMNS)


def read_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV export files with every field as untouched text.

    The schema is declared, never inferred, and nothing is trimmed. A plain
    CSV file cannot tell an empty field from a missing one: an unquoted empty
    field reads as null, a quoted one (``""``) as the empty string; the
    standardizers treat both as blank. A quoted field may hold line breaks, so
    a file is read by one task. Each line keeps where it came from: the
    file, the byte offset of its split and its place inside the split, all
    taken on the scan before any shuffle (see ``add_arrival_order``).
    """
    df = (
        spark.read.schema(RAW_EXPORT_SCHEMA)
        .options(header=True, quote='"', escape='"', multiLine=True, emptyValue="",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE")
        .csv(path)
    )
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_in_split"),
    )


def add_arrival_order(lines: DataFrame, out: str = "row_seq") -> DataFrame:
    """Number lines 1..n in arrival order: file path, split offset, place in split.

    The position inside a split comes from ``monotonically_increasing_id``
    taken on the scan, so it follows the file's line order; the three-part key
    is unique and the numbering is dense (``operators.keys``). A caller's own
    ``out`` column is kept as it is.
    """
    helpers = ["_file", "_block", "_in_split"]
    if out in lines.columns:
        return lines.drop(*helpers)
    numbered = assign_dense_ids(lines, out, helpers)
    return numbered.drop(*helpers)


def land_raw_layer(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (landed, quarantined) by whether their file is known.

    Landed lines carry the file's name, source system and receipt time; the
    twelve text fields pass through unchanged.
    """
    meta = files.select("file_id", "file_name", "source_system", "received_at")
    landed = rows.join(meta, "file_id", "inner").select(*RAW_COLUMNS)
    unknown = rows.join(meta.select("file_id"), "file_id", "left_anti")
    return landed, unknown


def ingest_export_files(rows: DataFrame, files: DataFrame, ws: Workspace) -> DataFrame:
    """Write the raw layer partitioned by received date, the quarantine and a file ledger.

    Returns the landed lines read back from the written raw layer.
    """
    landed, unknown = land_raw_layer(rows, files)
    ws.save(unknown, "raw_quarantine_unknown_file")
    written = ws.save(landed.withColumn("received_date", F.to_date("received_at")), "raw_export_lines",
                      partition_by=["received_date"])
    ledger = written.groupBy("file_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
    ws.save(ledger, "raw_loaded_files")
    return written.select(*RAW_COLUMNS)
