"""File-level reports: delivered files against the lines they carried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.functions import standardize as S
from tidyorders.sources.tables import EXPORT_TEXT_COLUMNS


def file_reconciliation(files: DataFrame, raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Declared lines versus lines received and lines kept after both passes."""
    received = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_received"))
    kept_n = kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_kept"))
    out = files.join(received, "file_id", "left").join(kept_n, "file_id", "left")
    rows_received = F.coalesce("rows_received", F.lit(0)).cast("bigint")
    return out.select(
        "file_id",
        "file_name",
        "declared_rows",
        rows_received.alias("rows_received"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") != rows_received).alias("mismatch"),
    )


def duplicate_file_deliveries(files: DataFrame, raw: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether all copies hold the same lines.

    Two deliveries hold the same multiset of lines when, for every distinct
    line (the twelve text columns, null equal to null), each delivery holds it
    equally often. That is checked with aggregates only: count each line per
    file, then per (name, line) require every delivery to be present with the
    same count.
    """
    repeated = (
        files.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sort_array(F.collect_list("file_id")).alias("file_ids"))
        .where("deliveries > 1")
    )
    # Only files sharing a name take part; their ids are few per name.
    members = files.join(repeated.select("file_name", "deliveries"), "file_name", "inner").select(
        "file_id", "file_name", "deliveries"
    )
    lines = raw.join(members, "file_id", "inner")
    per_file_line = lines.groupBy("file_name", "deliveries", "file_id", *EXPORT_TEXT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_line = per_file_line.groupBy("file_name", "deliveries", *EXPORT_TEXT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_files"), F.min("_n").alias("_lo"), F.max("_n").alias("_hi")
    )
    verdict = per_line.groupBy("file_name").agg(
        F.bool_and((F.col("_files") == F.col("deliveries")) & (F.col("_lo") == F.col("_hi"))).alias("same_lines")
    )
    return repeated.join(verdict, "file_name", "left").select(
        "file_name",
        F.col("deliveries").cast("bigint"),
        F.col("file_ids").cast("array<bigint>"),
        F.coalesce("same_lines", F.lit(True)).alias("same_lines"),
    )


def late_arrival_report(files: DataFrame, raw: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per month of receipt: lines, dated lines, lines later than ``lag_days``."""
    joined = raw.select("file_id", "order_date").join(
        files.select("file_id", "received_at"), "file_id", "inner"
    )
    lines = S.with_standard_date(joined, "order_date", "_date").select(
        F.to_date("received_at").alias("_recv"), "_date"
    )
    lag = F.datediff("_recv", "_date")
    return lines.groupBy(F.trunc("_recv", "month").alias("received_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("_date").cast("bigint").alias("dated_rows"),
        F.count_if(lag > lag_days).cast("bigint").alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_days"),
    )


def resend_delay_distribution(lineage: DataFrame, staged: DataFrame, files: DataFrame) -> DataFrame:
    """Whole days between a kept line's file and its re-sent copy's file."""
    received = staged.select("row_seq", "file_id").join(
        files.select("file_id", "received_at"), "file_id", "inner"
    )
    resends = lineage.where((F.col("pass") == 1) & F.col("same_order_id"))
    pairs = resends.join(
        received.select(F.col("row_seq").alias("removed_row_seq"), F.col("received_at").alias("_removed_at")),
        "removed_row_seq",
        "inner",
    ).join(
        received.select(F.col("row_seq").alias("kept_row_seq"), F.col("received_at").alias("_kept_at")),
        "kept_row_seq",
        "inner",
    )
    micros = F.expr("timestampdiff(MICROSECOND, _kept_at, _removed_at)")
    delay = F.floor(micros / F.lit(86_400_000_000))
    return pairs.groupBy(delay.cast("bigint").alias("delay_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies")
    )
