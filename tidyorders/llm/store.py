"""Intermediate tables of the text operators.

Every run writes into a new folder below the session's shared checkpoint
folder, so runs never disturb each other's results and a lost executor costs
only the tasks it was running.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidyorders.sources.workspace import shared_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Writes the steps of one run and reads them back, which cuts the lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/tidyorders/{job}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a step and read it back; its shuffle files go as soon as it is written."""
        path = f"{self.folder}/{name}"
        before = self.spark.conf.get(CLEAN_UP)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with some ``most`` bytes in a text or binary column; a longer row comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
