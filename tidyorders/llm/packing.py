"""Pack documents into token sequences of one length, each with documents on the same subject.

A sequence is filled like this: it begins with a seed document, asks a lexical index (BM25) for
the unused documents that are most like it, and takes them in turn until it is full. The last
one is cut; what is left of it seeds the next sequence. So nothing is padded, and a model sees
related texts side by side.

The index comes in shards, so that neither memory nor work grows faster than the corpus:

* Documents are sorted by their most telling token, the one with the greatest BM25 weight, and
  dealt in that order. So documents on one subject meet in one shard, and a subject of any size
  spreads over as many shards as it needs.
* Terms are token ids. How many documents hold a term is counted over the whole corpus; that
  table has at most one row per entry of the vocabulary, so every task can hold it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.flat_texts import pieces, spread
from tidyorders.llm.store import Steps, small_batches
from tidyorders.llm.token_ids import WordTokens

SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual k1 and b of BM25
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Bm25:
    """BM25 weights of terms in documents, from counts over the whole corpus."""

    def __init__(self, holding: np.ndarray, docs: int, mean_length: float):
        # Terms of half the documents and more tell nothing.
        self.rarity = np.maximum(np.log((docs - holding + 0.5) / (holding + 0.5)), 0)
        self.mean_length = mean_length
        self._place = np.zeros(len(holding), np.int64)

    def terms(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct terms of a document and their weights, in linear time."""
        # The last place written is the term's; all its occurrences count there.
        self._place[ids] = np.arange(len(ids))
        at = self._place[ids]
        counts = np.bincount(at, minlength=len(ids))
        first = np.flatnonzero(counts)
        often = counts[first]
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * len(ids) / self.mean_length)
        return ids[first], self.rarity[ids[first]] * often * (SATURATION + 1) / (often + norm)


class Shard:
    """An inverted index over some documents, which hands out each of them once."""

    def __init__(self, docs: list[np.ndarray], weigh: Bm25):
        found = [(terms[weights > 0], weights[weights > 0]) for terms, weights in map(weigh.terms, docs)]
        self.terms = [terms for terms, _ in found]
        terms = np.concatenate(self.terms)
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(docs)), list(map(len, self.terms)))[order]
        self.weights = np.concatenate([weights for _, weights in found])[order]
        self.begin = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(weigh.rarity)))))
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, doc: int) -> Iterator[int]:
        """Unused documents, the most similar to ``doc`` first, marked as used when taken."""
        starts = self.begin[self.terms[doc]]
        at = spread(starts, self.begin[self.terms[doc] + 1] - starts)
        scores = np.bincount(self.docs[at], self.weights[at], len(self.unused))
        scores[~self.unused] = -1
        while True:
            best = int(scores.argmax())
            if scores[best] < 0:
                return
            scores[best] = -1
            self.unused[best] = False
            yield best


def pack_shard(docs: list[np.ndarray], weigh: Bm25, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences of ``window`` ids.

    What is left at the end goes into sequences whose lengths are powers of two.
    """
    shard = Shard(docs, weigh)
    sequence, offset, room = 0, 0, window
    left = sum(map(len, docs))
    line: Iterator[int] = iter(())
    seeds = iter(range(len(docs)))
    while left:
        doc = next(line, None)
        if doc is None:
            doc = next(seed for seed in seeds if shard.unused[seed])
            shard.unused[doc] = False
            line = shard.neighbours(doc)
        start = 0
        while start < len(docs[doc]):
            if offset == 0:
                room = window if left >= window else 1 << (left.bit_length() - 1)
            length = min(room - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == room:
                sequence, offset = sequence + 1, 0
                # What is left of the document seeds the next sequence.
                line = shard.neighbours(doc) if start < len(docs[doc]) else iter(())


def tokenize(docs: DataFrame, ranks: bytes, end_id: int, kind: np.dtype) -> DataFrame:
    """``doc_id`` and the token ids of each text with ``end_id`` behind them, as numbers of a ``kind``."""
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(ranks.value)
        for batch in small_batches(batches, "text"):
            ids, offsets = tokens.encode(batch.column(1))
            closed = np.insert(ids, offsets[1:], end_id).astype(kind)
            yield pa.record_batch([batch.column(0), pieces(closed.view(np.uint8), kind.itemsize * (offsets + np.arange(len(offsets))))], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary")


def count_terms(tokenized: DataFrame, kind: np.dtype, entries: int) -> Bm25:
    """BM25 statistics over all documents; the driver gets one row per term at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, place = np.zeros((2, entries), np.int64)
        for batch in batches:
            for value in batch.column(0):
                ids = np.frombuffer(value.as_py(), kind)
                at = np.arange(len(ids))
                place[ids] = at
                holding[ids[place[ids] == at]] += 1
        terms = np.flatnonzero(holding)
        yield pa.record_batch([pa.array(terms), pa.array(holding[terms])], ["term", "docs"])

    counts = tokenized.select("ids").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    docs, mean = tokenized.agg(F.count("*"), F.coalesce(F.avg(F.octet_length("ids") / kind.itemsize), F.lit(1.0))).first()
    holding = np.zeros(entries)
    holding[counts["term"]] = counts["docs"]
    return Bm25(holding, docs, mean)


def pack_documents(
    docs: DataFrame, window: int = 2048, vocabulary: str | None = None, end_id: int = 1, shard_tokens: int = 2_000_000
) -> DataFrame:
    """Pack the tokens of all documents (``doc_id``, ``text``) into sequences of ``window`` ids.

    ``vocabulary`` is a file of byte-pair ranks; by default the 50k vocabulary in the folder that
    the environment variable ``TOKENIZER_DIR`` names. ``end_id`` closes each document. The last
    sequences of a task may be shorter, but then as long as a power of two.

    Returns one row per piece of a document: ``doc_id``, ``start`` and ``length`` in its ids, their
    ``ids_crc32``, the ``doc_tokens`` of the document, and where the piece stands (``sequence_id``,
    ``offset``). Every id is in exactly one piece. A null or empty text is an end id alone.
    Repeated rows are packed each; other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "packing")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = lines.read()
    # Two bytes hold every id of a usual vocabulary, so half as much travels.
    entries = max(int(line.split()[1]) for line in ranks.splitlines()) + 1
    entries = max(entries, end_id + 1)
    kind = np.min_scalar_type(entries - 1)
    tokenized = steps.save(tokenize(docs, ranks, end_id, kind), "tokens")
    weigh = docs.sparkSession.sparkContext.broadcast(count_terms(tokenized, kind, entries))

    def most_telling(values: pd.Series) -> pd.Series:
        found = (weigh.value.terms(np.frombuffer(value, kind)) for value in values)
        return pd.Series([int(terms[weights.argmax()]) for terms, weights in found], dtype="int32")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequences
            rows = []
            for doc, start, length, sequence, offset in pack_shard([ids for _, ids in held], weigh.value, window):
                doc_id, ids = held[doc]
                check = zlib.crc32(ids[start : start + length].astype("<u4"))
                rows.append((doc_id, start, length, check, len(ids), sequences + sequence, offset))
            sequences += sequence + 1
            return pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names)

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, np.frombuffer(value.as_py(), kind)))
                size += len(held[-1][1])
                if size >= shard_tokens:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    names = [column.split()[0] for column in PIECES.split(", ")]
    dealt = tokenized.withColumn("subject", F.pandas_udf(most_telling, "int")("ids")).withColumn("deal", F.xxhash64("doc_id", "ids"))
    order = ["subject", "deal", "doc_id"]
    packed = dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(pack, PIECES)
    return steps.save(packed, "pieces")
