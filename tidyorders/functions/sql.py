"""Phone and date normalization as SQL functions for analysts.

The functions are SQL-bodied temporary functions (``CREATE TEMPORARY
FUNCTION ... RETURN``): their bodies are ordinary Spark SQL expressions that
Catalyst inlines into the calling query, so they run in the JVM with whole-stage
codegen and never start a Python worker. They compute exactly what the
DataFrame standardizers in ``functions.standardize`` compute.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

NORMALIZE_PHONE_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION normalize_phone(phone STRING)
RETURNS STRING
RETURN nullif(regexp_extract(regexp_replace(phone, '[^0-9]', ''), '^1?([0-9]{10})\\z', 1), '')
"""

# One branch per accepted format, first match wins; see DATE_FORMATS.
NORMALIZE_DATE_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION normalize_date(d STRING)
RETURNS DATE
RETURN normalize_stripped_date(trim(BOTH ' \t\n\r\u000C\u000B' FROM d))
"""

NORMALIZE_STRIPPED_DATE_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION normalize_stripped_date(s STRING)
RETURNS DATE
RETURN coalesce(
    CASE WHEN s RLIKE '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\\z'
              AND int(regexp_extract(s, '^([0-9]{4})-', 1)) > 0
         THEN try_to_date(format_string('%04d-%02d-%02d',
                int(regexp_extract(s, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\\z', 1)),
                int(regexp_extract(s, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\\z', 2)),
                int(regexp_extract(s, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\\z', 3))), 'yyyy-MM-dd') END,
    CASE WHEN s RLIKE '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\\z'
              AND int(regexp_extract(s, '/([0-9]{4})\\z', 1)) > 0
         THEN try_to_date(format_string('%04d-%02d-%02d',
                int(regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\\z', 3)),
                int(regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\\z', 1)),
                int(regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\\z', 2))), 'yyyy-MM-dd') END,
    CASE WHEN s RLIKE '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\\z'
              AND int(regexp_extract(s, '-([0-9]{4})\\z', 1)) > 0
         THEN try_to_date(format_string('%04d-%02d-%02d',
                int(regexp_extract(s, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\\z', 3)),
                int(regexp_extract(s, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\\z', 2)),
                int(regexp_extract(s, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\\z', 1))), 'yyyy-MM-dd') END,
    CASE WHEN s RLIKE '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\\z'
         THEN try_to_date(format_string('%04d-%02d-%02d',
                int(regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\\z', 3))
                  + CASE WHEN int(regexp_extract(s, '/([0-9]{2})\\z', 1)) >= 69 THEN 1900 ELSE 2000 END,
                int(regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\\z', 1)),
                int(regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\\z', 2))), 'yyyy-MM-dd') END
)
"""


def register_normalize_functions(spark: SparkSession) -> None:
    """Register ``normalize_phone(text)`` and ``normalize_date(text)`` in the session."""
    spark.sql(NORMALIZE_PHONE_SQL)
    spark.sql(NORMALIZE_STRIPPED_DATE_SQL)
    spark.sql(NORMALIZE_DATE_SQL)
