"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one from toxic and one from ordinary
text. A window of text is compressed with both; the more bytes the toxic
dictionary saves against the ordinary one, the more the window resembles toxic
text. The saving at which a text counts as toxic is calibrated on labelled
texts that trained neither dictionary.

Plain letters make this noisy: short windows share many chance letter runs with
any dictionary. So a text is first rewritten as one random-looking eight-byte
code per word. A shared word then saves the same number of bytes everywhere, and
chance matches do not occur.

All words of the training texts compete for a place by how strongly they tell the
classes apart. How many of them the dictionaries hold is calibrated as well: few
documents can vouch for few words only, and words that differ by chance add noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.store import Steps

WORD = re.compile(r"\w+")
# 32 words: zstandard starts to skip positions after 256 bytes without a match.
WINDOW_BYTES = 256
# Compressible tail: zstandard stores a block as it is unless it saves a few bytes anyway.
TAIL = bytes(32)
KNOWN_CODES = 1 << 18
CODE_BYTES = 8


class Codes(dict):
    """The eight-byte code of each word, remembered while there are few."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_CODES:
            self.clear()
        self[word] = code = xxhash.xxh64_digest(word.encode("utf-8", "replace"))
        return code


def windows(text: str, codes: Codes) -> list[bytes]:
    """The coded text in windows; one at least, also for an empty text."""
    coded = b"".join([codes[x] for x in WORD.findall(text.lower())])
    return [
        coded[at : at + WINDOW_BYTES] + TAIL
        for at in range(0, max(1, len(coded)), WINDOW_BYTES)
    ]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    threshold: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One for the toxic and one for the ordinary dictionary, with equal settings."""
        size = max(len(self.toxic), len(self.ordinary), 1024)
        found = []
        for content in (self.toxic, self.ordinary):
            # Equal sizes make offsets, and so the cost of a match, alike.
            # zstandard doesn't index the last bytes; without a tail the last word would never match.
            padded = content.rjust(size, b"\0") + b"\xff" * 16
            dictionary = zstandard.ZstdCompressionDict(padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_FAST, min_match=5, window_log=15, hash_log=13,
                chain_log=13, search_log=4, write_content_size=0,
            )
            dictionary.precompute_compress(compression_params=settings)
            found.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return found

    def savings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Each batch with the largest saving in a window, in bytes, of each ``text``."""
        for batch, most in _savings([self], batches):
            yield batch, most[0]


def _savings(models: list[ToxicityModel], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the largest saving in a window of each ``text``, one row per model."""
    compressors = [model.compressors() for model in models]
    codes = Codes()
    for batch in batches:
        most = np.zeros((len(models), batch.num_rows))
        parts, owners, held = [], [], 0
        for row, text in enumerate(batch.column("text")):
            for window in windows(text.as_py() or "", codes):
                parts.append(window)
                owners.append(row)
                held += len(window)
            if held > 4_000_000 or row == batch.num_rows - 1:
                for best, pair in zip(most, compressors):
                    toxic, ordinary = (np.array([len(x) for x in by.multi_compress_to_buffer(parts, threads=1)]) for by in pair)
                    np.maximum.at(best, np.array(owners), (ordinary - toxic).astype(float))
                parts, owners, held = [], [], 0
        yield batch, most


def _texts(docs: DataFrame, labels: DataFrame, fold: str, sample_docs: int) -> DataFrame:
    """``toxic`` and ``text`` of at most ``sample_docs`` labelled documents of a fold, chosen by a hash."""
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .where(fold)
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample_docs)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("toxic", "text")


def _evidence(totals: dict[int, int]) -> Column:
    """How strongly a word tells the classes apart: the log-likelihood ratio, negative for ordinary words."""
    docs = sum(totals.values())
    having = F.col("ordinary") + F.col("toxic")
    cells = []
    for name, total in (("ordinary", totals[0]), ("toxic", totals[1])):
        for seen, expected in ((F.col(name), having * total / docs), (total - F.col(name), (docs - having) * total / docs)):
            cells.append(F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0))
    return F.when(F.col("toxic") * totals[0] > F.col("ordinary") * totals[1], 1).otherwise(-1) * sum(cells[1:], cells[0])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fold: str = "true",
    sample_docs: int = 20_000,
    dictionary_bytes: int = 4096,
) -> ToxicityModel:
    """Learn from labelled documents (``doc_id``, ``toxic`` 0 or 1) for which ``fold`` holds.

    At most ``sample_docs`` documents train the dictionaries and as many others
    calibrate the threshold and the number of words in the dictionaries, which have at most
    ``dictionary_bytes``. Without labelled documents of both classes nothing is toxic.
    """
    parity = "pmod(crc32(cast(concat('half', doc_id) as binary)), 4)"

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = sorted(set(WORD.findall((text.as_py() or "").lower())))
                yield pa.record_batch([pa.array([toxic] * len(found), pa.int32()), pa.array(found, pa.string())], ["toxic", "word"])

    training = _texts(docs, labels, f"({fold}) and {parity} <> 0", sample_docs)
    totals = {row["toxic"]: row["count"] for row in training.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(b"", b"", float("inf"))
    counts = training.mapInArrow(words, "toxic int, word string").groupBy("word").agg(
        F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    telling = Steps(docs.sparkSession, "toxicity").save(counts.select("word", _evidence(totals).alias("evidence")), "words")
    most = dictionary_bytes // CODE_BYTES
    codes = Codes()
    ranked = telling.orderBy(F.desc(F.abs("evidence")), "word").limit(most).collect()

    def dictionary(size: int, side: int) -> bytes:
        """Codes of one class's words among the ``size`` most telling ones; the best come last, where matches are cheapest."""
        return b"".join(codes[row["word"]] for row in reversed(ranked[:size]) if row["evidence"] * side > 0)

    sizes = sorted({size for k in range(most.bit_length()) for size in (1 << k, 3 << k) if size <= most})
    models = [ToxicityModel(dictionary(size, 1), dictionary(size, -1)) for size in sizes]

    def saving(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, savings in _savings(models, batches):
            for k, most in enumerate(savings):
                yield pa.record_batch([pa.array([k] * len(most), pa.int32()), batch.column(0), pa.array(most)], ["model", "toxic", "saving"])

    seen = (
        _texts(docs, labels, f"({fold}) and {parity} = 0", sample_docs)
        .mapInArrow(saving, "model int, toxic int, saving double")
        .groupBy("model", "saving")
        .agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))
        .orderBy("saving")
        .collect()
    )
    limits = [_threshold([row for row in seen if row["model"] == k]) for k in range(len(models))]
    best = min(range(len(models)), key=lambda k: limits[k][1])
    return replace(models[best], threshold=limits[best][0])


def _threshold(seen: list) -> tuple[float, float]:
    """The positive saving with the fewest errors, halfway to the next lower one seen, and these errors."""
    best, fewest = 1.0, float("inf")
    below = 0.0
    missed = 0
    flagged = sum(row["ordinary"] for row in seen)
    for row in seen:
        if row["saving"] > 0 and missed + flagged < fewest:
            best, fewest = (max(below, 0.0) + row["saving"]) / 2, missed + flagged
        missed += row["toxic"]
        flagged -= row["ordinary"]
        below = row["saving"]
    return best, fewest


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document.

    The score is 0.5 at the calibrated threshold, rises with the bytes saved and
    stays between 0 and 1. Null, empty and blank texts save nothing and score
    as ordinary. Every window of a text counts, however long it is. Repeated rows
    give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, most in model.savings(batches):
            score = 1 / (1 + np.exp(np.clip(model.threshold - most, -500, 500) / 4))
            yield pa.record_batch(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, predicted int"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, that ``score_toxicity`` doesn't predict to be toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, most in model.savings(batches):
            yield batch.filter(pa.array(most < model.threshold))

    return docs.mapInArrow(run, docs.schema)


def detect_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on four fifths of the labelled documents and score all documents.

    ``held_out`` marks the fifth, by a hash of ``doc_id``, that no part of the
    model has seen.
    """
    fold = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5)"
    model = train_toxicity(docs, labels, f"{fold} <> 0")
    return score_toxicity(docs, model).select("doc_id", F.expr(f"{fold} = 0").alias("held_out"), "score", "predicted")
