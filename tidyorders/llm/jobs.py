"""One function per corpus job: takes the session and the folder of the input tables.

Tables are Parquet files or folders named ``<table>.parquet``: ``documents`` (``doc_id``,
``text``, ``source``), ``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``, ``text``),
``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyorders.llm.decontamination import find_contaminated
from tidyorders.llm.fill_in_middle import digest_fill_in_middle
from tidyorders.llm.licences import scan_licences
from tidyorders.llm.mixing import mix_sources
from tidyorders.llm.near_duplicates import near_duplicate_groups
from tidyorders.llm.nearest_vectors import nearest_vectors
from tidyorders.llm.ngram_model import score_held_out_documents
from tidyorders.llm.packing import pack_documents
from tidyorders.llm.repeated_text import digest_without_repeats
from tidyorders.llm.store import Steps
from tidyorders.llm.token_counts import count_section_tokens
from tidyorders.llm.toxicity import detect_toxic_documents
from tidyorders.llm.warc import read_warc, write_warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    return digest_without_repeats(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix takes from each document."""
    return mix_sources(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is or carries."""
    return scan_licences(_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus."""
    return score_held_out_documents(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    archive = f"{Steps(spark, 'warc').folder}/archive"
    write_warc(_table(spark, folder, "pages"), archive, file_bytes=1 << 26, range_bytes=1 << 26)
    return read_warc(spark, archive)


def paragraph_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per paragraph of each document."""
    return count_section_tokens(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    return detect_toxic_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return find_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the documents rearranged for learning to fill in the middle."""
    return digest_fill_in_middle(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document stand in the training sequences."""
    return pack_documents(_table(spark, folder, "documents"))
