"""Small summaries per delivered file that answer questions about any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.operators.reports import line_value
from tidyorders.operators.staging import clean_staging
from tidyorders.sources.workspace import Workspace

SUMMARY = "file_id long, received_at timestamp_ntz, lines long, customers binary, line_values binary"
#: Precision of the sketches: some 1% for distinct emails, 0.3% of the rank for line values.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000


def summarize_new_files(rows: DataFrame, files: DataFrame, ws: Workspace) -> DataFrame:
    """Summarize the files that have no summary yet; returns the summaries of all files with lines.

    A summary has the number of lines, a sketch of the distinct emails and one of the line values.
    """
    done = ws.spark.read.schema(SUMMARY).parquet(ws.path("file_summaries")) if ws.exists("file_summaries") else ws.spark.createDataFrame([], SUMMARY)
    new = files.select("file_id", "received_at").join(done.select("file_id"), "file_id", "left_anti")
    staged = clean_staging(rows.join(new, "file_id", "left_semi")).select("file_id", "clean_email", "clean_quantity", "clean_unit_price")
    value = line_value("clean_quantity", "clean_unit_price").cast("double")
    sketches = staged.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("clean_email", DISTINCT_BITS).alias("customers"),
        F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("line_values"),
    )
    sketches.join(new, "file_id").select("file_id", "received_at", "lines", "customers", "line_values").write.mode("append").parquet(ws.path("file_summaries"))
    return ws.spark.read.schema(SUMMARY).parquet(ws.path("file_summaries"))


def figures_by_period(summaries: DataFrame) -> DataFrame:
    """Lines, distinct customers and median line value per month, per year and in all, from summaries alone."""
    periods = F.array(F.date_format("received_at", "yyyy-MM"), F.date_format("received_at", "yyyy"), F.lit("all"))
    merged = summaries.select("*", F.explode(periods).alias("period")).groupBy("period").agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"),
        F.kll_merge_agg_double("line_values", QUANTILE_SIZE).alias("line_values"),
    )
    valued = F.kll_sketch_get_n_double("line_values") > 0
    median = F.when(valued, F.kll_sketch_get_quantile_double("line_values", F.lit(0.5)))
    return merged.select("period", "lines", "approx_customers", median.alias("median_value"))
