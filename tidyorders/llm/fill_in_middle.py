"""Rearrange documents so that a language model learns to fill in the middle.

A text is cut into prefix, middle and suffix at two random characters, and the middle goes
to the end, behind marks that tell the parts. To find the byte of the n-th character, the
characters before it must be counted. Corpora repeat themselves, so the counts are kept:

* A rolling hash of the last bytes cuts texts into chunks wherever it ends in zeros. So the
  same passage falls into the same chunks, whatever stands around it.
* A chunk's summary is the number of characters that begin in it. It is counted once per
  task and looked up by the whole content of the chunk, so two chunks never get mixed up.
  A character that a chunk border cuts belongs to the chunk in which it begins.
* Adding up the summaries tells in which chunk a cut lies; only that chunk is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.flat_texts import flat_bytes, pieces
from tidyorders.llm.store import small_batches

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
WINDOW = 32
LONGEST_CHUNK = 1 << 14
GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)


def chunk_borders(data: np.ndarray, offsets: np.ndarray, bits: int = 9) -> np.ndarray:
    """Where chunks of some ``2 ** bits`` bytes begin, by content, and where the last one ends.

    ``offsets`` are the borders of the texts; every text begins a chunk.
    """
    # Doubling: after each step the hash covers twice as many bytes, the older ones shifted further.
    rolling = GEAR[data]
    reach = 1
    while reach < WINDOW:
        rolling[reach:] += rolling[:-reach] << np.uint32(reach)
        reach *= 2
    found = np.flatnonzero(rolling >> np.uint32(32 - bits) == 0) + 1
    begun = offsets[np.searchsorted(offsets, found, side="right") - 1]
    found = found[found - begun >= WINDOW]  # a window may not reach into the text before
    borders = np.union1d(found, offsets)
    long = np.flatnonzero(np.diff(borders) > LONGEST_CHUNK)
    more = [np.arange(borders[i] + LONGEST_CHUNK, borders[i + 1], LONGEST_CHUNK) for i in long]
    return np.union1d(borders, np.concatenate(more)) if more else borders


class ChunkCounts:
    """How many characters begin in a chunk, remembered by the chunk's content."""

    def __init__(self, most_bytes: int = 64_000_000):
        self.most_bytes, self.size, self.seen = most_bytes, 0, {}

    def of(self, chunks: pa.Array) -> np.ndarray:
        coded = chunks.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if self.size > self.most_bytes:
            self.size, self.seen = 0, {}  # forgotten chunks are counted again
        counts = np.fromiter((self.seen.get(chunk, -1) for chunk in different), np.int64, len(different))
        for i in np.flatnonzero(counts < 0).tolist():
            chunk = different[i]
            # Bytes 0x80 to 0xBF continue a character.
            counts[i] = self.seen[chunk] = np.count_nonzero(np.frombuffer(chunk, np.int8) >= -64)
            self.size += len(chunk) + 100
        return counts[coded.indices.to_numpy()] if len(different) else np.zeros(0, np.int64)


def cut_batch(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], whole: np.ndarray, memo: ChunkCounts) -> list[pa.Array]:
    """Characters of each text, those before and between its cuts, and the three parts.

    The cuts come after ``draw % (characters + 1)`` characters; a ``whole`` text is all prefix.
    """
    data, offsets = flat_bytes(texts)
    borders = chunk_borders(data, offsets)
    until = np.concatenate(([0], np.cumsum(memo.of(pieces(data, borders)))))
    chunk_of = np.searchsorted(borders, offsets)
    begin = until[chunk_of]
    n = np.diff(begin)
    cuts = np.sort([np.where(whole, n, draw % (n + 1)) for draw in draws], axis=0)
    places = np.empty((2, len(n)), np.int64)
    for side, cut in enumerate(cuts):
        # The chunk in which the first character behind the cut begins; none behind the last one.
        chunks = np.searchsorted(until, begin[:-1] + cut, side="right") - 1
        for text in range(len(n)):
            if cut[text] == n[text]:
                places[side, text] = offsets[text + 1]
                continue
            chunk = chunks[text]
            starts = np.flatnonzero(data[borders[chunk] : borders[chunk + 1]].view(np.int8) >= -64)
            places[side, text] = borders[chunk] + starts[begin[text] + cut[text] - until[chunk]]
    parts = pieces(data, np.append(np.stack([offsets[:-1], *places], axis=1).ravel(), offsets[-1]))
    return [pa.array(x) for x in (n, cuts[0], cuts[1] - cuts[0])] + [parts.take(pa.array(np.arange(k, 3 * len(n), 3))) for k in range(3)]


def arrange(form: Column, prefix: Column, middle: Column, suffix: Column) -> Column:
    """The rearranged text; ``plain`` texts stay as they are."""
    p, s, m = (F.lit(mark) for mark in MARKS)
    return (
        F.when(form == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(form == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(F.concat(prefix, middle, suffix))
    )


def restore(form: Column, text: Column) -> Column:
    """The original text from the rearranged one; its parts hold no marks, so the marks part them."""
    middle = F.substring_index(text, MIDDLE, -1)
    front = F.substring_index(text, MIDDLE, 1)
    first, second = (F.substring_index(front, mark, -1) for mark in (PREFIX, SUFFIX))
    prefix = F.when(form == "psm", F.substring_index(first, SUFFIX, 1)).otherwise(first)
    suffix = F.when(form == "psm", second).otherwise(F.substring_index(second, PREFIX, 1))
    return F.when(form == "plain", text).otherwise(F.concat(prefix, middle, suffix))


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``rearranged`` of 100 documents (``doc_id``, ``text``), chosen by a hash of ``seed`` and ``doc_id``.

    Of these, ``suffix_first`` of 100 get the form ``spm`` (suffix, prefix, middle) and the
    others ``psm``. Empty texts and texts that hold a mark stay ``plain``.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` (null if
    plain) and the new ``text``. A null text counts as empty, and a null ``doc_id`` draws like an
    empty one. Repeated rows give repeated results; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | marked | (draws[2] % 100 >= rearranged), "plain")
        .when(draws[3] % 100 < suffix_first, "spm")
        .otherwise("psm")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = ChunkCounts()
        for batch in small_batches(batches, "text"):
            doc_id, text, forms, one, two = batch.columns
            whole = np.array(forms.to_pylist(), object) == "plain"
            found = cut_batch(text, (one.to_numpy(), two.to_numpy()), whole, memo)
            yield pa.record_batch([doc_id, forms, *found], ["doc_id", "form", "n", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chosen = texts.select("doc_id", F.col("text").cast("binary").alias("text"), form.alias("form"), draws[0].alias("one"), draws[1].alias("two"))
    cut = chosen.mapInArrow(
        run, "doc_id long, form string, n long, prefix_chars long, middle_chars long, prefix binary, middle binary, suffix binary"
    )
    parts = [F.col(name).cast("string") for name in ("prefix", "middle", "suffix")]
    chars = [F.when(F.col("form") != "plain", F.col(name)).alias(name) for name in ("prefix_chars", "middle_chars")]
    return cut.select("doc_id", "n", "form", *chars, arrange(F.col("form"), *parts).alias("text"))


def digest_fill_in_middle(docs: DataFrame) -> DataFrame:
    """``fill_in_middle`` with digests of the new texts and of the originals restored from them, for checking."""
    found = fill_in_middle(docs)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("form"), F.col("text")), 256).alias("restored_sha256"),
    )
