"""Find documents that contain benchmark items, also reworded, by latent semantic retrieval.

1. Documents are rewritten as sequences of benchmark words; other words can't match and
   become a zero. All later passes read only this small table.
2. Passages of fixed length are TF-IDF vectors over the benchmark's words. A distributed
   randomised SVD finds their main directions: tasks multiply their passages with a
   thin matrix and add up what comes back per word.
3. Passages whose latent vector has a high cosine with a piece of a benchmark item are
   candidates for it.
4. A candidate counts if the longest common subsequence of words covers enough of the
   item, or somewhat less of it and the item's answer (its last sentence) stands there
   word by word. Items of a few words are looked up as they are.

The benchmark is the query set: it and what derives from its words fit in memory. No
table over the documents does, and none is gathered anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.flat_texts import pieces as pieces_of
from tidyorders.llm.near_duplicates import LOWER
from tidyorders.llm.store import Steps, small_batches
from tidyorders.llm.window_names import word_names

PASSAGE = 32
STEP = PASSAGE // 2
COLUMNS = 16
PIECE = 8_192
BLOCK = 512
TEXT_BYTES = 1 << 18
LOWER_BYTES = np.frombuffer(LOWER, np.uint8)
# ASCII characters other than letters and digits part words.
SEPARATOR = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
FOUND = "doc_id long, contaminated boolean, item_ids array<long>, overlap double"


def _words(text: str | bytes) -> np.ndarray:
    data = text.encode("utf-8") if isinstance(text, str) else text
    return word_names(LOWER_BYTES[np.frombuffer(data, np.uint8)], SEPARATOR)[1]


@dataclass(frozen=True)
class Benchmark:
    """Items as numbers of their words in ``vocabulary``, from 1, and the words of their answers.

    ``short`` has the items with too few words for a passage, by their words.
    """

    ids: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    short: dict[tuple[int, ...], list[int]]

    @classmethod
    def of(cls, rows: list[tuple[int, str]], least_words: int) -> "Benchmark":
        named = [(item_id, text, _words(text)) for item_id, text in rows]
        vocabulary = np.unique(np.concatenate([x[2] for x in named] + [np.zeros(0, np.uint64)]))
        number = lambda words: np.searchsorted(vocabulary, words) + 1
        short: dict[tuple[int, ...], list[int]] = {}
        for item_id, _, words in named:
            if 0 < len(words) < least_words:
                short.setdefault(tuple(number(words).tolist()), []).append(item_id)
        named = [x for x in named if len(x[2]) >= max(least_words, 1)]
        last = [_words(re.split(r"(?<=[.?!])\s+", text.strip())[-1]) for _, text, _ in named]
        return cls([x[0] for x in named], [number(x[2]) for x in named], [number(x) for x in last], vocabulary, short)

    def short_items(self, words: np.ndarray, borders: np.ndarray) -> dict[int, set[int]]:
        """The short items whose words stand in a document one after the other, by its place."""
        found: dict[int, set[int]] = {}
        for size in {len(x) for x in self.short}:
            at = np.arange(len(words) - size + 1)
            for k, some in enumerate(zip(*(x for x in self.short if len(x) == size))):
                at = at[np.isin(words[at + k], some)]
            doc = np.searchsorted(borders, at, side="right") - 1
            inside = at + size <= borders[doc + 1]
            for place, start in zip(doc[inside].tolist(), at[inside].tolist()):
                ids = self.short.get(tuple(words[start : start + size].tolist()))
                if ids:
                    found.setdefault(place, set()).update(ids)
        return found

    def numbers(self, names: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(names), np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, names), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == names, at + 1, 0).astype(np.int32)

    def pieces(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each item whole and in passages, with the number of the item."""
        owners, pieces = [], []
        for owner, words in enumerate(self.items):
            for piece in [words, *(words[a : a + PASSAGE] for a in range(0, len(words) - PASSAGE + 1, STEP // 2) if len(words) > PASSAGE)]:
                owners.append(owner)
                pieces.append(piece)
        return np.array(owners, np.int64), pieces


def word_places(item: np.ndarray) -> dict[int, int]:
    """The places of each word in an item, one bit each."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    return places


def common_words(places: dict[int, int], size: int, text: np.ndarray) -> int:
    """Length of the longest common subsequence of a text and an item of ``size`` words."""
    full = (1 << size) - 1
    state = full
    for word in text.tolist():
        if word in places:
            match = state & places[word]
            state = ((state + match) | (state - match)) & full
    return size - state.bit_count()


def _stands_in(words: np.ndarray, text: np.ndarray) -> bool:
    if not len(words) or len(words) > len(text):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(text, len(words)) == words).all(axis=1).any())


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of coded documents with all their words in a row and where each document begins."""
    for batch in batches:
        words = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4")
        yield batch, words, np.cumsum([0] + [len(x.as_buffer()) // 4 for x in batch.column(1)])


def _passages(borders: np.ndarray) -> np.ndarray:
    """The number of the passage that each word belongs to; passages don't cross documents."""
    sizes = np.diff(borders)
    counts = -(-sizes // PASSAGE)
    first = np.cumsum(counts) - counts
    return np.repeat(first, sizes) + (np.arange(borders[-1]) - np.repeat(borders[:-1], sizes)) // PASSAGE


def _known_words(numbers: np.ndarray, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The benchmark words of some documents and their passages, in pieces that fit the processor's cache, or of one document."""
    cuts = np.unique(np.searchsorted(borders, np.arange(0, borders[-1] + PIECE, PIECE)).clip(0, len(borders) - 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = numbers[borders[a] : borders[b]]
        known = part > 0
        if known.any():
            yield part[known], _passages(borders[a : b + 1] - borders[a])[known]


def _sum_by_word(coded: DataFrame, words: int, width: int, add: Callable[..., None]) -> np.ndarray:
    """Add up a row of ``width`` numbers per benchmark word over all documents; ``add`` adds those of some documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((words + 1, width))
        for _, numbers, borders in _coded(batches):
            add(total, numbers, borders)
        for at in range(0, width, COLUMNS):
            part = total[:, at : at + COLUMNS]
            some = np.nonzero(part.any(axis=1))[0]
            rows = np.zeros((len(some), COLUMNS))
            rows[:, : part.shape[1]] = part[some]
            yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(np.full(len(some), at, np.int32)), *map(pa.array, rows.T.copy())], names)

    names = ["word", "at", *(f"s{k}" for k in range(COLUMNS))]
    summed = coded.mapInArrow(run, ", ".join([f"{x} int" for x in names[:2]] + [f"{x} double" for x in names[2:]]))
    found = np.zeros((words + 1, width + COLUMNS))
    # Some rows per benchmark word, however many documents there are.
    for row in summed.groupBy("word", "at").agg(*(F.sum(x) for x in names[2:])).toPandas().to_numpy():
        found[int(row[0]), int(row[1]) : int(row[1]) + COLUMNS] = row[2:]
    return found[:, :width]


def word_weights(having: np.ndarray, passages: int) -> np.ndarray:
    """Smoothed inverse document frequencies, 1 at least: an item stays findable however often it was copied."""
    weights = 1 + np.log((passages + 1) / (having + 0.5)).clip(0)
    weights[0] = 0
    return weights.astype(np.float32)


def add_products(total: np.ndarray, numbers: np.ndarray, borders: np.ndarray, weighted: np.ndarray, most_pairs: int = 1 << 25) -> None:
    """Multiply passages with ``weighted``, a row per word, and what comes out with the passages again.

    Both products together are one with the table of how often two words share a passage. That
    table is made if it is small, for the number of words and at all; else the products are
    made one after the other.
    """
    size = len(weighted)
    if size**2 <= min(most_pairs, 256 * len(numbers)):
        pairs, one = np.zeros(size**2, np.uint32), np.uint32(1)
        for words, passages in _known_words(numbers, borders):
            total += np.bincount(words, minlength=size)[:, None] * weighted
            for lag in range(1, PASSAGE):
                same = np.nonzero(passages[lag:] == passages[:-lag])[0]
                if not len(same):
                    break
                np.add.at(pairs, words[same].astype(np.int64) * size + words[same + lag], one)
        table = pairs.reshape(size, size).astype(np.float32)
        total += table @ weighted + table.T @ weighted
        return
    for words, passages in _known_words(numbers, borders):
        first = np.nonzero(np.diff(passages, prepend=-1))[0]
        latent = np.add.reduceat(weighted[words], first, axis=0)
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(passages))))
        order = np.argsort(words, kind="stable")
        first = np.nonzero(np.diff(words[order], prepend=-1))[0]
        total[words[order][first]] += np.add.reduceat(latent[of[order]], first, axis=0)


def latent_directions(coded: DataFrame, weights: np.ndarray, pieces: list[np.ndarray], rank: int, seed: int = 11) -> np.ndarray:
    """Main right singular vectors of the TF-IDF matrix of all passages, by randomised SVD.

    The benchmark's own passages are folded in with a high weight and give the random
    start, so that items without a trace in the documents keep a direction as well.
    """
    own = np.zeros((len(pieces), len(weights)), np.float32)
    for row, piece in zip(own, pieces):
        np.add.at(row, piece, 1)
    own *= weights
    width = min(rank, len(pieces), len(weights))
    random = np.random.default_rng(seed).standard_normal((width, len(pieces))).astype(np.float32)
    start, _ = np.linalg.qr((random @ own).T)
    weighted = start * weights[:, None]

    def back(total: np.ndarray, numbers: np.ndarray, borders: np.ndarray) -> None:
        add_products(total, numbers, borders, weighted)

    product = _sum_by_word(coded, len(weights) - 1, width, back) * weights[:, None]
    scale = np.abs(product).max() + 1.0
    directions, _ = np.linalg.qr(product / scale + own.T @ (own @ start))
    return directions


@dataclass(frozen=True)
class Retrieval:
    """Latent vectors of the benchmark's pieces (``targets``, of item ``owners``) and of its words."""

    known: Benchmark
    directions: np.ndarray
    targets: np.ndarray
    owners: np.ndarray
    shortest: float
    places: list[dict[int, int]]

    def candidates(self, words: np.ndarray, borders: np.ndarray, cosine: float) -> np.ndarray:
        """Which items passages resemble: a row of document, start and item for each, in order."""
        sizes = np.diff(borders)
        # A passage is two halves in a row. An empty half parts documents, so passages reach a half beyond their ends.
        counts = -(-sizes // STEP) + 1
        first = np.cumsum(counts) - counts + 1
        halves = np.zeros((counts.sum() + 1, STEP), np.int32)
        halves.ravel()[np.arange(len(words)) + np.repeat(first * STEP - borders[:-1], sizes)] = words
        found = [np.zeros(0, np.int64)]
        one = np.empty((BLOCK + 1, self.directions.shape[1]), np.float32)
        for at in range(0, len(halves) - 1, BLOCK):
            some = np.ascontiguousarray(halves[at : at + BLOCK + 1].T)
            summed = self.directions[some[0]]
            for column in some[1:]:
                summed += np.take(self.directions, column, axis=0, out=one[: len(column)], mode="clip")
            latent = summed[:-1] + summed[1:]
            length = np.sqrt(np.einsum("ij,ij->i", latent, latent))
            least = np.where(length >= self.shortest, cosine * length, np.inf).astype(np.float32)
            near, piece = np.divmod(np.flatnonzero(latent @ self.targets.T >= least[:, None]), len(self.targets))
            found.append((near + at) * len(self.known.items) + self.owners[piece])
        half, item = np.divmod(np.unique(np.concatenate(found)), len(self.known.items))
        doc = np.searchsorted(first - 1, half, side="right") - 1
        return np.stack([doc, (half - first[doc]) * STEP, item], axis=1)

    def search(self, words: np.ndarray, candidates: list[list[int]], overlap: float, overlap_with_answer: float) -> tuple[list[int], float]:
        """Which of the candidates (start and item) a document contains, and the largest overlap with any."""
        present = np.zeros(len(self.directions), bool)
        hopes = []
        for start, item in candidates:
            own = self.known.items[item]
            around = words[max(0, start - len(own)) : start + PASSAGE + len(own)]
            # No more words can be in order than are there at all.
            present[around] = True
            hopes.append((np.count_nonzero(present[own]) / len(own), item, around))
            present[around] = False
        ids: set[int] = set()
        most = 0.0
        for hope, item, around in sorted(hopes, key=lambda x: -x[0]):
            if hope < min(overlap, overlap_with_answer) and hope <= most:
                break
            if self.known.ids[item] in ids:
                continue
            size = len(self.known.items[item])
            share = common_words(self.places[item], size, around) / size
            most = max(most, share)
            if share >= overlap or share >= overlap_with_answer and _stands_in(self.known.answers[item], around):
                ids.add(self.known.ids[item])
        return sorted(ids), most


def _fit(coded: DataFrame, known: Benchmark, rank: int) -> Retrieval:
    """Learn the latent directions of all documents' passages and place the benchmark's pieces among them."""
    size = len(known.vocabulary)

    def passages_with(total: np.ndarray, numbers: np.ndarray, borders: np.ndarray) -> None:
        for words, passages in _known_words(numbers, borders):
            pairs = np.unique(passages.astype(np.int64) * (size + 1) + words)
            total[:, 0] += np.bincount(pairs % (size + 1), minlength=size + 1)

    having = _sum_by_word(coded, size, 1, passages_with)[:, 0]
    passages = coded.agg(F.sum(F.ceil(F.octet_length("words") / (4 * PASSAGE)))).first()[0] or 0
    weights = word_weights(having, passages)
    owners, pieces = known.pieces()
    directions = (latent_directions(coded, weights, pieces, rank) * weights[:, None]).astype(np.float32)
    targets = np.stack([directions[piece].sum(axis=0) for piece in pieces])
    lengths = np.linalg.norm(targets, axis=1)
    targets /= np.maximum(lengths, 1e-9)[:, None]
    return Retrieval(known, directions, targets, owners, float(lengths.min()) / 4, [word_places(item) for item in known.items])


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.8,
    overlap_with_answer: float = 0.6,
    cosine: float = 0.5,
    rank: int = 256,
    least_words: int = 8,
) -> DataFrame:
    """Which documents (``doc_id``, ``text``) contain which benchmark items (``item_id``, ``text``).

    Returns one row per document: ``contaminated``, the ``item_ids`` found, and the largest
    ``overlap`` (share of an item's words found in order; 0 without a candidate). Null and
    empty texts contain nothing. Items of fewer than ``least_words`` words have too little to
    compare: they are found where their words stand one after the other. Case, punctuation and spacing don't matter. Repeated
    rows give repeated results; other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "decontamination")
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().collect()
    known = Benchmark.of(sorted(map(tuple, rows)), least_words)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", TEXT_BYTES):
            # White space between the texts keeps their words apart.
            data = np.frombuffer(b"\n".join([*batch.column(1).to_pylist(), b""]), np.uint8)
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64) + 1)
            starts, names = word_names(LOWER_BYTES[data], SEPARATOR)
            borders = np.concatenate(([0], np.searchsorted(starts, ends))) * 4
            yield pa.record_batch([batch.column(0), pieces_of(known.numbers(names).view(np.uint8), borders)], ["doc_id", "words"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    coded = steps.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(code, "doc_id long, words binary"), "coded")
    if not known.items and not known.short:
        return coded.select("doc_id", F.lit(False).alias("contaminated"), F.array().cast("array<long>").alias("item_ids"), F.lit(0.0).alias("overlap"))

    retrieval = _fit(coded, known, rank) if known.items else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, numbers, borders in _coded(batches):
            near = retrieval.candidates(numbers, borders, cosine) if retrieval else np.zeros((0, 3), np.int64)
            cuts = np.searchsorted(near[:, 0], np.arange(batch.num_rows + 1))
            found = [
                retrieval.search(numbers[a:b], near[c:d, 1:].tolist(), overlap, overlap_with_answer) if c < d else ([], 0.0)
                for a, b, c, d in zip(borders[:-1], borders[1:], cuts[:-1], cuts[1:])
            ]
            for place, ids in known.short_items(numbers, borders).items():
                found[place] = sorted(ids.union(found[place][0])), 1.0
            yield pa.record_batch(
                [
                    batch.column(0), pa.array([bool(ids) for ids, _ in found], pa.bool_()),
                    pa.array([ids for ids, _ in found], pa.list_(pa.int64())), pa.array([share for _, share in found], pa.float64()),
                ],
                ["doc_id", "contaminated", "item_ids", "overlap"],
            )

    return coded.mapInArrow(search, FOUND)
