"""Structured Streaming jobs over export lines arriving as Parquet files.

All jobs read a folder (or glob) of export-line files as a stream, keep their
progress in a checkpoint folder, and write to sinks that are exactly-once
under restarts:

* the built-in Parquet file sink (its commit log drops replayed batches), or
* ``foreachBatch`` writing each micro-batch to ``<sink>/batch_id=<id>`` with
  ``overwrite``, so a batch replayed after a failure replaces its own output.

Keyed results that change as copies arrive (first arrival, latest status) are
kept in Spark's state store by a streaming aggregation in ``update`` mode; each
batch appends the keys it changed, and readers take the newest version per key.
Lines may arrive in any order: the aggregates are ``min``/``max`` over
``row_seq``, which do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyorders.operators.dedup import keep_top
from tidyorders.operators.staging import clean_staging
from tidyorders.sources.tables import EXPORT_ROWS_SCHEMA


def read_export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Export lines as a stream from the files of folder ``source``, declared schema.

    ``file_glob`` keeps only matching file names (for a folder that holds other
    tables too).
    """
    reader = spark.readStream.schema(EXPORT_ROWS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch written by ``_batch_writer`` (empty if none ran yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        raise


CLEAN_STREAM_COLUMNS = (
    "row_seq", "order_id", "clean_email", "clean_phone", "product_key", "clean_order_date", "clean_status",
)


def stream_clean_export(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Standardize lines as files arrive; append to a Parquet staging sink once each.

    Runs until all available input is processed (``availableNow``), then
    returns the sink's contents. Restarting with the same checkpoint resumes
    after the last committed batch.
    """
    staged = clean_staging(read_export_stream(spark, source, max_files_per_trigger, file_glob))
    query = (
        staged.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(sink).select(*CLEAN_STREAM_COLUMNS)


DEDUP_STREAM_COLUMNS = (
    "row_seq", "order_id", "clean_email", "product_key", "clean_order_date", "clean_quantity",
)


def stream_dedup_first_arrival(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Keep the smallest ``row_seq`` per business key, across batches and restarts.

    The state store holds, for every business key ever seen, the line with the
    smallest ``row_seq``; a copy arriving later with a smaller ``row_seq``
    replaces it. Readers take each key's row with the smallest ``row_seq``
    over all batches, which retracts superseded survivors.
    """
    staged = clean_staging(read_export_stream(spark, source, max_files_per_trigger, file_glob))
    keyed = staged.withColumn("_who", F.coalesce("clean_email", "raw_name"))
    first = keyed.groupBy("_who", "product_key", "clean_order_date", "clean_quantity").agg(
        F.min(F.struct("row_seq", "order_id", "clean_email")).alias("_first")
    ).select(
        "_first.row_seq", "_first.order_id", "_first.clean_email",
        "product_key", "clean_order_date", "clean_quantity", "_who",
    )
    query = (
        first.writeStream.foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    versions = spark.read.parquet(sink)
    return keep_top(
        versions, ["_who", "product_key", "clean_order_date", "clean_quantity"], [F.col("row_seq").asc()]
    ).select(*DEDUP_STREAM_COLUMNS)


def stream_latest_status(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Latest status per order id (largest ``row_seq``) with its number of lines."""
    staged = clean_staging(read_export_stream(spark, source, max_files_per_trigger, file_glob))
    latest = (
        staged.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("row_seq", "clean_status")).alias("_last"), F.count(F.lit(1)).alias("updates"))
        .select("order_id", "_last.clean_status", "_last.row_seq", F.col("updates").cast("bigint"))
    )
    query = (
        latest.writeStream.foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    versions = spark.read.parquet(sink)
    return keep_top(versions, ["order_id"], [F.col("batch_id").desc()]).select(
        "order_id", "clean_status", "row_seq", "updates"
    )


def stream_arrivals_by_day(spark: SparkSession, source: str, files: DataFrame, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Lines and new orders per day of receipt and source system.

    Each micro-batch joins its lines to the (static) file table and appends
    two small partial results: line counts per (day, system), and per order id
    the earliest line of the batch with its (day, system). Readers add the
    counts and keep each order's globally earliest line, so an order first
    seen in an earlier-numbered line of a later batch moves to the right day.
    """
    staged = clean_staging(read_export_stream(spark, source, max_files_per_trigger, file_glob))
    meta = files.select("file_id", "source_system", F.to_date("received_at").alias("received_date"))
    lines = staged.select("row_seq", "file_id", "order_id").join(meta, "file_id", "inner")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("received_date", "source_system").agg(F.count(F.lit(1)).alias("lines")).write.mode(
            "overwrite"
        ).parquet(f"{sink}/lines/batch_id={batch_id}")
        batch.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
            F.min(F.struct("row_seq", "received_date", "source_system")).alias("_first")
        ).select("order_id", "_first.*").write.mode("overwrite").parquet(f"{sink}/firsts/batch_id={batch_id}")

    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    counts = _read_batches(spark, f"{sink}/lines", "received_date date, source_system string, lines bigint")
    firsts = _read_batches(
        spark, f"{sink}/firsts", "order_id bigint, row_seq bigint, received_date date, source_system string"
    )
    per_day = counts.groupBy("received_date", "source_system").agg(F.sum("lines").alias("lines"))
    first_line = keep_top(firsts, ["order_id"], [F.col("row_seq").asc()])
    new = first_line.groupBy("received_date", "source_system").agg(F.count(F.lit(1)).alias("new_orders"))
    return per_day.join(new, ["received_date", "source_system"], "left").select(
        "received_date",
        "source_system",
        F.col("lines").cast("bigint"),
        F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"),
    )
