"""tidyorders: turn messy flat order exports into clean relational tables on Spark.

The library is a set of DataFrame-to-DataFrame jobs built from Spark's own
expressions: standardize every field of an export line, remove re-sent and
re-keyed copies deterministically, derive customer and product dimensions with
dense surrogate keys, validate the target constraints before a load, and report
on data quality and revenue.

Subpackages
-----------
functions  column expressions (standardizers, SQL-callable functions)
sources    table readers, the raw landing layer, stage and table sinks, CSV export
operators  dedup, identity, keys, dimensions, validation, profiling, reports
plans      whole jobs composed from operators, one per named query
streaming  Structured Streaming versions of cleaning, dedup and counters
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
