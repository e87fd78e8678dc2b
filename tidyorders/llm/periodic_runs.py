"""Find and collapse passages that repeat the same words over and over.

A run is a stretch of words that repeats with a period of ``q`` words at least four times
(and has six words at least), as long as it can be. Loops such as a menu scraped again and
again, or a model that got stuck, are runs.

How they are found without comparing every word with every other:

* *Frequency splitting.* Each word of a run occurs in it four times or more. So a word that
  occurs more rarely in its segment is in no run, and splits the segment there. In the
  smaller segments other words become rare; this is repeated until nothing changes. Ordinary
  prose falls apart into nothing.
* *Lag scan.* What survives is scanned by lag, the distance at which words come again. For
  lags from ``p`` to below ``2 p``, stretches of ``2 p`` words are numbered, equal ones alike.
  Inside a run of such a period, the same stretch comes next exactly one period later. So only
  lags that occur are looked at, and the work grows with the length of a text, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.flat_texts import SPACE, flat_bytes, pieces, spread
from tidyorders.llm.store import small_batches

REPEATS = 4
SHORTEST = 6
RUN = "struct<start: long, length: long, period: long>"


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the keys, whether each sorted key is new, and its number from 1."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(keys) else np.zeros(0, bool)
    return order, new, np.cumsum(new)


def split_by_frequency(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that survive, and the segment of each.

    ``words`` numbers the words from 1; a 0 stands between two texts. Only segments that the
    last round split are counted again.
    """
    todo = np.flatnonzero(words)
    kept: list[np.ndarray] = []
    while len(todo):
        segment = np.cumsum(np.diff(todo, prepend=-2) != 1) - 1
        order, new, number = _numbered(segment * (int(words.max()) + 1) + words[todo])
        rare = np.empty(len(todo), bool)
        rare[order] = (np.bincount(number) < REPEATS)[number]
        rare |= (np.bincount(segment) < SHORTEST)[segment]
        split = np.bincount(segment, rare) > 0
        kept.append(todo[~split[segment]])
        todo = todo[split[segment] & ~rare]
    places = np.sort(np.concatenate(kept)) if kept else todo
    return places, np.cumsum(np.diff(places, prepend=-2) != 1)


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period; ``words`` as in ``split_by_frequency``."""
    places, segment = split_by_frequency(words)
    found = [np.zeros((0, 3), np.int64)]
    longest = int(np.bincount(segment).max()) if len(places) else 0
    names = np.zeros(len(words) + 1, np.int64)
    # Equal words of different segments get different names.
    order, _, number = _numbered(segment * (int(words.max(initial=0)) + 1) + words[places])
    names[places[order]] = number
    period = 1
    while len(places) and REPEATS * period <= longest:
        # From names of stretches of ``period`` words to names of stretches twice as long; 0 is no stretch.
        after = names[np.minimum(places + period, len(words))]
        places, after = places[after > 0], after[after > 0]
        order, new, number = _numbered(names[places] * (len(words) + 1) + after)
        ranked = places[order]
        lag = np.zeros(len(places), np.int64)
        lag[order[:-1]] = np.where(new[1:], 0, ranked[1:] - ranked[:-1])
        at = np.flatnonzero((lag >= period) & (lag < 2 * period))
        starts, lags = places[at], lag[at]
        first = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(lags, prepend=-1) != 0))
        last = np.append(first[1:], len(starts)) - 1 if len(first) else first
        length = starts[last] - starts[first] + 2 * period + lags[first]
        runs = np.stack([starts[first], length, lags[first]], axis=1)
        found.append(runs[length >= np.maximum(SHORTEST, REPEATS * lags[first])])
        # A stretch that occurs once in its segment is in no run of a longer period.
        again = np.bincount(number, minlength=1)[number] > 1
        names = np.zeros(len(words) + 1, np.int64)
        names[ranked[again]] = number[again]
        places = np.sort(ranked[again])
        period *= 2
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def collapse_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Runs and collapsed text of each document."""
    data, offsets = flat_bytes(texts)
    apart = SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(~apart & (begins[:-1] | np.concatenate(([True], apart[:-1]))[: len(data)]))
    ends = np.flatnonzero(~apart & (begins[1:] | np.concatenate((apart[1:], [True]))[: len(data)])) + 1
    lengths = ends - starts
    letters = data[~apart]
    edges = np.concatenate(([0], np.cumsum(lengths)))
    codes = pieces(letters, edges).dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    first = np.searchsorted(starts, offsets)  # each document's first word
    of = np.repeat(np.arange(len(doc_ids)), np.diff(first))
    words = np.zeros(len(codes) + len(doc_ids), np.int64)
    words[np.arange(len(codes)) + of] = codes

    start, length, period = find_runs(words)
    run_of = np.searchsorted(first[:-1] + np.arange(len(doc_ids)), start, side="right") - 1
    start -= run_of  # word number in the batch
    # Words covered by a run after its first period go.
    covers = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(start + length, minlength=len(codes) + 1)
    kept = np.flatnonzero(np.cumsum(covers)[: len(codes)] == 0)

    # Each kept word stands where its letters begin, plus one space per earlier word of its document.
    size, text_of = lengths[kept], of[kept]
    new_text = np.diff(text_of, prepend=-1) != 0
    place = np.cumsum(size) - size + np.arange(len(kept)) - np.cumsum(new_text) + 1
    out = np.full(int(size.sum()) + len(kept) - int(new_text.sum()), 0x20, np.uint8)
    out[spread(place, size)] = letters[spread(edges[:-1][kept], size)]
    per_text = np.bincount(text_of, size + 1, len(doc_ids)).astype(np.int64)
    borders = np.concatenate(([0], np.cumsum(np.maximum(per_text - 1, 0))))

    runs = pa.StructArray.from_arrays(
        [pa.array(start - first[run_of]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    runs_until = np.searchsorted(run_of, np.arange(len(doc_ids) + 1)).astype(np.int32)
    return pa.record_batch(
        [doc_ids, pieces(out, borders), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(runs_until), runs)],
        ["doc_id", "text", "n_words", "runs"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Keep one period of every run of repeated words in the documents (``doc_id``, ``text``).

    Words are parted by ASCII white space and compared byte by byte. Returns ``doc_id``, the
    collapsed ``text`` (its words joined by one space), ``n_words`` before, and ``runs``, a
    list of ``start`` (word number from 0), ``length`` and ``period`` by start and period. A
    word goes if any run covers it after that run's first period.

    Null and empty texts have no words and no runs. Repeated rows give repeated results;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield collapse_batch(*batch.columns)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = found.mapInArrow(run, f"doc_id long, text binary, n_words long, runs array<{RUN}>")
    return found.withColumn("text", F.col("text").cast("string"))


def digest_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most repeats, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ratio of length to period; of equal ones the first,
    then the one of the shortest period.
    """

    def more(best, run):
        ahead = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(ahead, run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast(RUN), more)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
