"""Remove text that occurs more than once anywhere in the corpus.

Every byte covered by a string of ``length`` bytes that also starts somewhere else
goes. A suffix array would show such strings as neighbours with a long common
prefix. Sorting all suffixes of a large corpus is not affordable, but the
difference-cover idea behind distributed suffix arrays is, applied to prefixes of
``length`` bytes:

1. **Sorted samples.** A difference cover D of v has, for any two offsets i and j,
   a shift k < v that takes both into D. So only offsets in D (modulo v) are
   sampled, one in nine. Each gets the *name* of the tuple of
   ``length - v + 1`` bytes that starts there. Two equal strings of ``length`` bytes
   always share a name at some common shift, so text whose names are all unique is
   done.
2. **Refined names.** Equal names are told apart by the name of a longer tuple, which
   holds every string of ``length`` bytes around the sample. Where it is equal too,
   all its bytes are repeated.
3. **The other suffixes.** Where a name is shared but the longer tuple isn't, as at
   the edges of a shared passage, the suffixes that reach the sample are named by
   their first ``length`` bytes, sorted and compared with their neighbours.

Names are 64-bit polynomial hashes, confirmed by 48 bits more. They travel packed by the
thousand; a task first settles what it can among its own documents, so a passage
that a third of all documents share arrives once per batch, not once per document.
The answers travel back packed by bucket of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.store import Steps, small_batches
from tidyorders.llm.window_names import window_names

#: A perfect difference set: every non-zero difference modulo 91 occurs exactly once.
PERIOD = 91
COVER = (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)
REPEATED, UNSURE = 1, 2
NAMES = "part int, docs binary, names binary, tuples binary, known boolean"
ANSWERS = "bucket int, unsure boolean, docs binary, names binary, marks binary"
QUESTIONS = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("names", pa.binary()), ("tuples", pa.binary()), ("known", pa.bool_())])


@lru_cache(maxsize=1)
def _cover(periods: int) -> np.ndarray:
    return (np.arange(periods)[:, None] * PERIOD + np.array(COVER)).ravel()


def samples(size: int, length: int) -> np.ndarray:
    """The sampled offsets of a text whose tuple lies within it."""
    periods = max(1 << 12, 1 << (size // PERIOD + 1).bit_length())
    offsets = _cover(periods)
    return offsets[: np.searchsorted(offsets, size - (length - PERIOD + 1), side="right")]


def around(offsets: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The longer tuple of a sample: all strings of ``length`` bytes that reach it within a period."""
    return np.maximum(offsets - PERIOD + 1, 0), np.minimum(offsets + length, size)


def settle(names: np.ndarray, tuples: np.ndarray) -> np.ndarray:
    """Mark what equal names tell: REPEATED where the longer tuple is equal as well.

    Where a name has several longer tuples, one of each is UNSURE: strings between
    the two lengths may still be equal.
    """
    marks = np.zeros(len(names), np.uint8)
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(names) else order
    if not len(order):
        return marks
    order = order[np.lexsort((tuples[order], names[order]))]
    name, tup = names[order], tuples[order]
    new_name = np.concatenate(([True], name[1:] != name[:-1]))
    new_tuple = new_name | np.concatenate(([True], tup[1:] != tup[:-1]))
    first = np.nonzero(new_tuple)[0]
    copies = np.diff(np.append(first, len(name)))
    kinds = np.add.reduceat(new_tuple.astype(np.int64), np.nonzero(new_name)[0])
    found = np.where(np.repeat(copies, copies) > 1, REPEATED, 0).astype(np.uint8)
    found[first[np.repeat(kinds, kinds) > 1]] |= UNSURE
    marks[order] = found
    return marks


def _short(names: np.ndarray) -> np.ndarray:
    """48 bits of a name, never zero."""
    return np.maximum(names >> np.uint64(16), np.uint64(1))


def _sampled(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    names, tuples = window_names(text, (offsets, offsets + length - PERIOD + 1), around(offsets, len(text), length))
    return names, _short(tuples)


def _suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the first ``length`` bytes from each start; naming their first half as well makes chance equality hopeless."""
    names, halves = window_names(text, (starts, starts + length), (starts, starts + length // 2))
    return names, _short(halves)


def _pack(docs: np.ndarray, names: np.ndarray, tuples: np.ndarray) -> tuple[bytes, bytes, bytes]:
    return docs.astype("<i8").tobytes(), names.astype("<u8").tobytes(), tuples.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_bucket(docs: np.ndarray, names: np.ndarray, marks: np.ndarray, buckets: int) -> pa.Table:
    """Answers packed by bucket of documents, those with an unsure mark apart from the others."""
    unsure, bucket = (marks & UNSURE) > 0, bucket_of(docs, buckets)
    order = np.lexsort((docs, bucket, unsure))
    docs, names, marks, unsure, bucket = docs[order], names[order].astype("<u8"), marks[order], unsure[order], bucket[order]
    first = np.nonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (unsure[1:] != unsure[:-1]))))[0] if len(docs) else np.zeros(0, np.int64)
    cuts = list(zip(first.tolist(), np.append(first[1:], len(docs)).tolist()))
    return pa.table(
        {
            "bucket": pa.array(bucket[first], pa.int32()),
            "unsure": pa.array(unsure[first], pa.bool_()),
            **{
                name: pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())
                for name, values in (("docs", docs.astype("<i8")), ("names", names), ("marks", marks))
            },
        }
    )


def bucket_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of documents that each row belongs to, as ``pmod`` gives it."""
    return docs % buckets


def told_by_document(answers: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The names and marks that packed answers hold for each document."""
    docs, names, marks = _unpack(answers["docs"], "<i8"), _unpack(answers["names"], "<u8"), _unpack(answers["marks"], np.uint8)
    if not len(docs):
        return {}
    order = np.argsort(docs, kind="stable")
    docs, names, marks = docs[order], names[order], marks[order]
    first = np.nonzero(np.concatenate(([True], docs[1:] != docs[:-1])))[0]
    return {doc: (names[a:b], marks[a:b]) for doc, a, b in zip(docs[first].tolist(), first.tolist(), np.append(first[1:], len(docs)).tolist())}


REMOVED = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


def questions(held: list[tuple[int, np.ndarray, np.ndarray]], parts: int) -> pa.Table:
    """What some documents (``row``, names, longer tuples) have to ask each part of all names, and what they know already."""
    held = [x for x in held if len(x[1])]
    if not held:
        return QUESTIONS.empty_table()
    docs = np.repeat(np.array([x[0] for x in held]), [len(x[1]) for x in held])
    names, tuples = (np.concatenate([x[k] for x in held]) for k in (1, 2))
    marks = settle(names, tuples)
    rows = []
    # What is known already only has to reach its documents, by any way.
    known = marks > 0
    if known.any():
        table = _pack(docs[known], names[known] + tuples[known], marks[known].astype(np.uint64))
        rows.append((int(names[known][0] % np.uint64(parts)), *table, True))
    # One of each name asks on behalf of all; with several tuples, all are settled
    # as far as they can be here, and a tuple of zero tells the others to look closer.
    one = np.unique(names, return_index=True)[1]
    mixed = (marks[one] & UNSURE) > 0
    asked = np.where(mixed, 0, tuples[one])
    to = (names[one] >> np.uint64(40)) % np.uint64(parts)
    order = np.lexsort((docs[one], to))
    cuts = np.searchsorted(to[order], np.arange(parts + 1))
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            at = order[a:b]
            rows.append((part, *_pack(docs[one][at], names[one][at], asked[at]), False))
    return pa.table(list(map(pa.array, zip(*rows), QUESTIONS.types)), schema=QUESTIONS)


def answered(asked: DataFrame, buckets: int) -> DataFrame:
    """Which names of which documents occur more than once, packed by bucket of documents."""

    def answer(table: pa.Table) -> pa.Table:
        known = table["known"].to_numpy()
        found = []
        for kind in (True, False):
            rows = table.filter(pa.array(known == kind))
            docs, names = _unpack(rows["docs"], "<i8"), _unpack(rows["names"], "<u8")
            tuples = np.zeros((len(names), 8), np.uint8)
            tuples[:, :6] = _unpack(rows["tuples"], np.uint8).reshape(-1, 6)
            tuples = tuples.view("<u8").ravel()
            marks = tuples.astype(np.uint8) if kind else np.where(tuples == 0, 0, settle(names, tuples)).astype(np.uint8)
            told = marks > 0
            # Answers name both tuples: a document may have one name with several longer tuples.
            found.append((docs[told], names[told] if kind else names[told] + tuples[told], marks[told]))
        return _by_bucket(*map(np.concatenate, zip(*found)), buckets)

    return asked.groupBy("part").applyInArrow(answer, ANSWERS)


def _marks(text: np.ndarray, length: int, told: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sampled offsets of a text that were marked, and their marks."""
    offsets = samples(len(text), length)
    own, tuples = _sampled(text, offsets, length)
    own += tuples
    order = np.argsort(told, kind="stable")
    told, kinds = told[order], kinds[order]
    distinct, first = np.unique(told, return_index=True)
    joint = np.bitwise_or.reduceat(kinds, first)
    at = np.minimum(np.searchsorted(distinct, own), len(distinct) - 1)
    hit = distinct[at] == own
    return offsets[hit], joint[at[hit]]


def _starts(text: np.ndarray, length: int, told: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """All starts of strings that reach an unsure sample within a period."""
    offsets, kinds = _marks(text, length, told, marks)
    unsure = offsets[(kinds & UNSURE) > 0]
    change = np.zeros(len(text) + 2, np.int32)
    np.add.at(change, np.maximum(unsure - PERIOD + 1, 0), 1)
    np.add.at(change, unsure + 1, -1)
    return np.nonzero(np.cumsum(change)[: max(0, len(text) - length + 1)])[0]


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8)


def covered_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The maximal runs that the given spans cover, as rows of start and end."""
    change = np.zeros(size + 2, np.int32)
    np.add.at(change, starts + 1, 1)
    np.add.at(change, ends + 1, -1)
    return np.nonzero(np.diff((np.cumsum(change) > 0).astype(np.int8)))[0].reshape(-1, 2)


def _removed(
    data: np.ndarray, length: int, first: tuple[np.ndarray, np.ndarray] | None, second: tuple[np.ndarray, np.ndarray] | None
) -> np.ndarray:
    """The spans of a text that its answers prove to be repeated."""
    if first is None:
        return np.zeros((0, 2), np.int64)
    offsets, kinds = _marks(data, length, *first)
    low, high = around(offsets[(kinds & REPEATED) > 0], len(data), length)
    if second is not None:
        starts = _starts(data, length, *first)
        names, tuples = _suffixes(data, starts, length)
        repeated = np.isin(names + tuples, second[0])
        low = np.concatenate((low, starts[repeated]))
        high = np.concatenate((high, starts[repeated] + length))
    return covered_spans(len(data), low, high)


def remove_repeated_text(
    docs: DataFrame, length: int = 200, keep: tuple[str, ...] = (), part_names: int = 600_000, bucket_bytes: int = 4_000_000
) -> DataFrame:
    """Each document (``doc_id``, ``text`` as UTF-8) without its repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans of ``start`` and ``end``
    in bytes) and ``kept``, the other bytes in order. Strings are judged on the input,
    may overlap, and never cross documents; all their occurrences go. A null text
    counts as empty, and texts shorter than ``length`` stay whole. Repeated rows are
    copies of each other, so what is long enough in them goes. The columns in ``keep`` come
    along in the struct ``others``; the rest is dropped.
    """
    if not PERIOD + 50 < length <= 300:
        raise ValueError(f"length must lie between {PERIOD + 51} and 300")
    steps = Steps(docs.sparkSession, "repeated-text")
    others = F.struct(*(F.col(name) for name in keep)) if keep else F.struct(F.lit(None).cast("int").alias("none"))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        others.alias("others"),
    ).select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text", "others")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = max(1, size * len(COVER) // PERIOD // part_names), max(1, size // bucket_bytes)

    def ask_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4_000_000):
            held = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                data = _bytes(text)
                if len(data) >= length:
                    held.append((row, *_sampled(data, samples(len(data), length), length)))
            yield from questions(held, parts).to_batches()

    def ask_suffixes(docs: pa.Table, answers: pa.Table) -> pa.Table:
        told, held = told_by_document(answers), []
        for row, text in zip(docs["row"].to_pylist(), docs["text"]):
            if row in told:
                data = _bytes(text)
                held.append((row, *_suffixes(data, _starts(data, length, *told[row]), length)))
        return questions(held, parts)

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        first, second = (told_by_document(answers.filter(pc.equal(answers["suffix"], kind))) for kind in (False, True))
        sizes, spans, kept = [], [], []
        for row, text in zip(docs["row"].to_pylist(), docs["text"]):
            data = _bytes(text)
            found = _removed(data, length, first.get(row), second.get(row))
            edges = [0, *found.ravel().tolist(), len(data)]
            sizes.append(len(data))
            spans.append([{"start": a, "end": b} for a, b in found.tolist()])
            kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()),
                "others": docs["others"],
            }
        )

    sampled = steps.save(answered(texts.select("row", "text").mapInArrow(ask_samples, NAMES), buckets), "samples")
    # Documents and the answers for them meet in buckets of bounded size.
    dealt = texts.withColumn("bucket", F.pmod("row", F.lit(buckets)).cast("int"))
    asked = (
        dealt.select("bucket", "row", "text").groupBy("bucket")
        .cogroup(sampled.where("unsure").groupBy("bucket")).applyInArrow(ask_suffixes, NAMES)
    )
    suffixes = steps.save(answered(asked, buckets), "suffixes")
    answers = sampled.withColumn("suffix", F.lit(False)).unionByName(suffixes.withColumn("suffix", F.lit(True)))
    return (
        dealt.groupBy("bucket").cogroup(answers.groupBy("bucket"))
        .applyInArrow(cut, f"{REMOVED}, others {texts.schema['others'].dataType.simpleString()}")
    )


def digest_without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Sizes, removed bytes and the SHA-256 of what ``remove_repeated_text`` keeps of each document."""
    return remove_repeated_text(docs, length).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
