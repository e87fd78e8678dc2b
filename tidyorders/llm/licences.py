"""Find documents that are, or carry, a known licence text.

Two copies of a licence rarely have the same bytes: the holder's name, case,
quotes, line breaks and spelling differ. So a text is brought to a canonical
form first and looked up by the digest of that form. Everything runs as Spark
expressions.

Whole texts are looked up, and so are single lines that mention a licence,
because many documents end in a one-line notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyorders.llm.licence_texts import LICENCES

#: Spellings that don't change a licence's meaning; single words, in canonical form.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "noninfringement": "non infringement",
    "https": "http",
}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$|(?m)^[^\p{L}\n]*all rights reserved[^\n]*$"


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, one space between words, one spelling."""
    text = F.lower(text)
    # Cheap searches decide whether the expensive expression has anything to remove.
    owned = text.contains("copyright") | text.contains("(c)") | text.contains("©") | text.contains("all rights reserved")
    text = F.when(owned, F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    text = F.concat(F.lit(" "), F.regexp_replace(F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence_digest`` and ``licence`` of every known text, one row per digest."""
    texts = spark.createDataFrame(list(LICENCES), "licence string, known string")
    return texts.groupBy(digest(F.col("known")).alias("licence_digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licence that each document (``doc_id``, ``text``) is or carries.

    Returns one row per document: ``text_digest`` of its canonical form,
    ``licence`` when the whole text is a known licence (else null), and ``notices``,
    the licences of its lines that are known notices, sorted, each once. Null and
    empty texts match nothing. Repeated rows give repeated results; other columns are
    ignored. ``known`` (``licence_digest``, ``licence``) defaults to the built-in
    texts; its digests must be distinct, and it has to fit a broadcast.
    """
    known = known if known is not None else known_licences(docs.sparkSession)
    names = known.agg(F.map_from_entries(F.collect_list(F.struct("licence_digest", "licence"))).alias("names"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.when(
        F.lower(text).rlike("licen[cs]"), F.filter(F.split(text, "\n"), lambda line: F.lower(line).rlike("licen[cs]"))
    ).otherwise(F.array().cast("array<string>"))
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(text).alias("text_digest"),
        F.transform(lines, digest).alias("line_digests"),
        names.scalar().alias("names"),
    )
    return digests.join(F.broadcast(known), F.col("text_digest") == F.col("licence_digest"), "left").select(
        "doc_id",
        "text_digest",
        "licence",
        F.array_sort(
            F.array_distinct(
                F.filter(F.transform("line_digests", lambda d: F.element_at("names", d)), lambda x: x.isNotNull())
            )
        ).alias("notices"),
    )
