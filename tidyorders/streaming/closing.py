"""Streams that wait: for the end of an order day, and for the rest of a delivered file."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidyorders.operators.staging import clean_staging
from tidyorders.sources.tables import EXPORT_FILES_SCHEMA
from tidyorders.streaming.jobs import _read_batches, _run, read_export_stream

DAYS = "order_date date, part int, lines long, orders long, closed boolean"


def _count_day(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lines and distinct orders of one part of a day so far; a last time when the day closes."""
    lines, orders = state.get if state.exists else (0, [])
    if state.hasTimedOut:
        state.remove()
    else:
        seen = set(orders)
        closes = 0
        for frame in frames:
            lines += len(frame)
            seen.update(frame["order_id"].dropna().astype("int64").tolist())
            closes = int(frame["closes_ms"].iloc[0])
        orders = list(seen)
        state.update((lines, orders))
        state.setTimeoutTimestamp(closes)
    yield pd.DataFrame({"order_date": [key[0]], "part": [key[1]], "lines": [lines], "orders": [len(orders)], "closed": [not state.exists]})


def stream_close_order_days(spark: SparkSession, source: str, files: DataFrame, sink: str, checkpoint: str,
                            grace_days: int = 7, parts: int = 16, max_files_per_trigger: int | None = None) -> DataFrame:
    """Totals per order day, published once no further line can be in time.

    A line is late if its file was received more than ``grace_days`` after its order date. Late lines
    go to ``<sink>/late`` and change no total. The other lines of a day are counted in Spark's state
    store, dealt by order id over ``parts`` so that a busy day isn't one task. Once files of a later
    time than the day's end of grace have arrived (plus one day, for files that overlap), its state
    is dropped and its totals appear in ``<sink>/days/*/closed=true``, each part once.

    Returns ``order_date``, ``lines``, ``orders`` and ``late_lines`` of all days, open ones included.
    """
    staged = clean_staging(read_export_stream(spark, source, max_files_per_trigger))
    meta = files.select("file_id", F.col("received_at").cast("timestamp").alias("received_at"))
    lines = (
        staged.select("row_seq", "file_id", "order_id", F.col("clean_order_date").alias("order_date"))
        .join(meta, "file_id")
        .where("order_date IS NOT NULL")
    )
    late = F.datediff(F.to_date("received_at"), "order_date") > grace_days
    _run(
        lines.where(late).writeStream.format("parquet").option("path", f"{sink}/late")
        .option("checkpointLocation", f"{checkpoint}/late").trigger(availableNow=True).start()
    )
    counted = (
        lines.where(~late)
        .withWatermark("received_at", "1 day")
        .withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int"))
        .withColumn("closes_ms", F.unix_millis(F.date_add("order_date", grace_days + 1).cast("timestamp")))
        .groupBy("order_date", "part")
        .applyInPandasWithState(_count_day, DAYS, "lines long, orders array<long>", "update", GroupStateTimeout.EventTimeTimeout)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("closed").parquet(f"{sink}/days/batch_id={batch_id}")

    _run(
        counted.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/days")
        .outputMode("update").trigger(availableNow=True).start()
    )
    versions = _read_batches(spark, f"{sink}/days", DAYS)
    newest = versions.groupBy("order_date", "part").agg(F.max(F.struct("batch_id", "lines", "orders")).alias("last"))
    in_time = newest.groupBy("order_date").agg(F.sum("last.lines").alias("lines"), F.sum("last.orders").alias("orders"))
    late_lines = spark.read.schema("order_date date").parquet(f"{sink}/late").groupBy("order_date").agg(F.count("*").alias("late_lines"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("lines", "orders", "late_lines")]
    return in_time.join(late_lines, "order_date", "full_outer").select("order_date", *counts)


FILE_STATE = "file_id long, lines long, recorded boolean, source_system string, received_at timestamp_ntz, declared_rows long"
HELD = "row_seq long, file_id long"


def stream_release_complete_files(spark: SparkSession, source: str, files_source: str, sink: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Release a file's lines once its record and all lines that it declares have arrived.

    Lines and file records come in any order. Each batch takes the lines held so far and its own,
    releases those of complete files and holds the rest (``<sink>/held``); ``<sink>/files`` tells for
    each file how many lines came and how many are declared. All three are written under the batch's
    number from the state of the batch before, so a batch that runs again after a stop writes the same.
    """
    line = read_export_stream(spark, source, max_files_per_trigger).select("row_seq", "file_id")
    reader = spark.readStream.schema(EXPORT_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    record = reader.parquet(files_source).select("file_id", "source_system", "received_at", "declared_rows", F.lit(True).alias("recorded"))

    def write(batch: DataFrame, batch_id: int) -> None:
        def before(name: str, schema: str) -> DataFrame:
            if batch_id == 0:
                return batch.sparkSession.createDataFrame([], schema)
            return batch.sparkSession.read.schema(schema).parquet(f"{sink}/{name}/batch_id={batch_id - 1}")

        def save(name: str, rows: DataFrame) -> DataFrame:
            path = f"{sink}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return batch.sparkSession.read.schema(rows.schema).parquet(path)

        columns = ["file_id", "lines", "recorded", "source_system", "received_at", "declared_rows"]
        arrived = batch.select(F.col("row_seq").isNotNull().cast("long").alias("lines"), *(c for c in columns if c != "lines"))
        merged = before("files", FILE_STATE).unionByName(arrived).groupBy("file_id").agg(
            F.sum("lines").alias("lines"), *(F.max(name).alias(name) for name in columns[2:])
        )
        files = save("files", merged)
        complete = files.where("recorded AND (declared_rows IS NULL OR lines >= declared_rows)")
        waiting = before("held", HELD).unionByName(batch.where("row_seq IS NOT NULL").select("row_seq", "file_id"))
        save("released", waiting.join(complete.select("file_id", "source_system", "received_at"), "file_id"))
        save("held", waiting.join(complete, "file_id", "left_anti").select("row_seq", "file_id"))

    _run(
        line.unionByName(record, allowMissingColumns=True).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    released = _read_batches(spark, f"{sink}/released", f"{HELD}, source_system string, received_at timestamp_ntz")
    return released.select("row_seq", "file_id", "source_system", "received_at")


def held_files(spark: SparkSession, sink: str) -> DataFrame:
    """Files that wait for lines or for their record, with the lines received and declared."""
    files = _read_batches(spark, f"{sink}/files", FILE_STATE)
    last = files.agg(F.max("batch_id")).first()[0]
    held = files.where(F.col("batch_id") == last).where("NOT coalesce(recorded AND (declared_rows IS NULL OR lines >= declared_rows), false)")
    return held.select("file_id", "lines", "declared_rows")
