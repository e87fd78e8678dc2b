"""Clean a document corpus for training, stage by stage.

Every stage takes the documents that its predecessor left. ``run`` writes each result as
Parquet below the session's checkpoint folder and reads it back, so a lost executor never
repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyorders.llm.decontamination import find_contaminated
from tidyorders.llm.mixing import mix_sources
from tidyorders.llm.near_duplicates import near_duplicate_groups
from tidyorders.llm.repeated_text import remove_repeated_text
from tidyorders.llm.store import Steps
from tidyorders.llm.toxicity import drop_toxic, train_toxicity


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id belong to no group; of their exact copies one stays.
    """
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat anywhere in the corpus out of the documents."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    # A cut may leave single bytes of a character behind; they go as well.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\uFFFD"), F.lit(""))
    cut = remove_repeated_text(docs, keep=others).select("doc_id", text.alias("text"), "others.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the weighted mix, with the words (``taken``) that it takes from each.

    The mix's columns take the place of those with the same names. Documents without an id are in no mix.
    """
    mix = mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id"])
    return docs.drop(*(name for name in mix.columns if name != "doc_id")).join(mix, "doc_id")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    steps = Steps(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = steps.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
