"""Dense surrogate keys 1..n in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task. This
operator instead range-partitions on the order columns, sorts each partition,
and records each row's (partition, place) in one pass that writes the rows to
Parquet in the session's shared folder. Range bounds are sampled, so the
positions are pinned as data before anything else reads them: a lost executor
later re-reads the written files instead of re-partitioning. A row's id is its
partition's running offset plus its place inside the partition; the offsets
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyorders.sources.workspace import shared_folder

_POS_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def pin(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` once to Parquet (by default in the shared checkpoint folder) and read it back.

    Cuts the lineage with a single computation of ``df``; ``checkpoint()``
    would compute it twice (once to count, once to write).
    """
    spark = df.sparkSession
    target = path or f"{shared_folder(spark)}/tidyorders/_pinned/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def assign_dense_ids(df: DataFrame, id_col: str, order_by: list[str | Column],
                     num_partitions: int | None = None, pin_path: str | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ``order_by`` order.

    ``order_by`` should be unique so that ids are repeatable for the same
    input. The rows are written once (to ``pin_path``, by default a new folder
    in the shared checkpoint folder), so ids never change between actions or
    after an executor loss.
    """
    spark = df.sparkSession
    cols = df.columns
    path = pin_path or f"{shared_folder(spark)}/tidyorders/_pinned/{uuid.uuid4().hex}"
    # Without a fixed count, adaptive execution merges adjacent range partitions
    # of a small input (order is kept), so a small dimension is not pinned as
    # thousands of tiny files on a large cluster.
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.option("compression", "zstd").mode("overwrite")
        .parquet(path)
    )
    pinned = spark.read.parquet(path)
    part = F.shiftright("_pos", _POS_BITS)
    sizes = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = pinned.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _POS_BITS)
    return numbered.select(
        (F.col("_offset") + local + 1).cast("bigint").alias(id_col), *cols
    )
