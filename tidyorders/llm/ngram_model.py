"""Score documents with an n-gram model smoothed by deleted interpolation.

The probability of a word after its predecessor mixes three estimates: how often the
pair occurs after that predecessor, how often the word occurs at all, and the same
share for every word. How much each estimate is trusted depends on how often the
predecessor was seen, so there is one set of mixture weights per frequency bucket. The
weights are learned by expectation-maximisation on blocks of training documents, with
counts from which the block's own words are deleted.

How the counts of a large corpus reach its documents: documents are dealt into blocks
by a hash. A block asks once for each distinct word and pair it holds; the questions
travel packed by hash range, where the counts of all blocks are added up, and the sums
go back to the blocks that asked. No table of words is ever broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.near_duplicates import LOWER
from tidyorders.llm.store import Steps
from tidyorders.llm.window_names import word_names

WORD, PAIR = 0, 1
END = np.uint64(1)
LOWER_BYTES = np.frombuffer(LOWER, np.uint8)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BUCKETS = 32
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass
class Tokens:
    """The tokens of a block of documents: a name each, and the document it belongs to."""

    names: np.ndarray
    docs: np.ndarray
    trained: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Tokens":
        texts = [value.as_py() or b"" for value in table["text"]]
        data = LOWER_BYTES[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        starts, words = word_names(data, SPACE)
        last = np.cumsum([len(x) + 1 for x in texts]) - 1
        of = np.searchsorted(last, starts)
        # Every document's words are followed by one end token.
        names = np.full(len(words) + len(texts), END)
        names[np.arange(len(words)) + of] = np.maximum(words, np.uint64(2))
        docs = np.zeros(len(names), np.int64)
        docs[np.arange(len(words)) + of] = of
        docs[np.cumsum(np.bincount(of, minlength=len(texts))) + np.arange(len(texts))] = np.arange(len(texts))
        return cls(names, docs, table["trained"].to_numpy()[docs])

    def pairs(self) -> np.ndarray:
        """Each token with its predecessor; the first one of a document follows an end."""
        before = np.concatenate(([END], self.names[:-1]))
        mixed = before * np.uint64(0x9E3779B97F4A7C15) ^ (before >> np.uint64(31))
        pair = (mixed + self.names) * np.uint64(0xD6E8FEB86659FD93)
        return pair ^ (pair >> np.uint64(32))


@dataclass
class Distinct:
    """Distinct names in order, which tokens have them, and how often training tokens do."""

    names: np.ndarray
    index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, names: np.ndarray, trained: np.ndarray) -> "Distinct":
        distinct, index = np.unique(names, return_inverse=True)
        return cls(distinct, index, np.bincount(index, trained, len(distinct)).astype(np.uint32))

    def ranges(self, parts: int) -> list[tuple[int, int, int]]:
        """The hash ranges that hold names, of ``parts`` equal ones, and where each begins and ends among the names."""
        part = (self.names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.nonzero(np.diff(part, prepend=np.uint64(parts)))[0]
        return list(zip(part[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(part)]))


def _blocks(docs: DataFrame, trained: str, blocks: int) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(F.expr(trained), F.lit(False)).alias("trained")
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))


def add_counts(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each name the sum of the counts of all equal ones, and the sums of the distinct names that have any."""
    order = np.argsort(names)
    first = np.concatenate(([True], names[order][1:] != names[order][:-1]))
    sums = np.add.reduceat(counts[order].astype(np.uint64), np.nonzero(first)[0])
    found = np.empty(len(names), np.uint64)
    found[order] = sums[np.cumsum(first) - 1]
    return found, sums[sums > 0]


def count_ngrams(blocks: DataFrame, parts: dict[int, int]) -> DataFrame:
    """Training counts of all words and pairs, per block in the order of its distinct names."""

    def ask(table: pa.Table) -> pa.Table:
        tokens = Tokens.of(table)
        rows = []
        for kind, names in ((WORD, tokens.names), (PAIR, tokens.pairs())):
            distinct = Distinct.of(names, tokens.trained)
            for part, a, b in distinct.ranges(parts[kind]):
                rows.append((table["block"][0].as_py(), kind, part, distinct.names[a:b].tobytes(), distinct.counts[a:b].tobytes()))
        return pa.table(list(map(pa.array, zip(*rows), asked.types)), schema=asked)

    def add(table: pa.Table) -> pa.Table:
        names = np.frombuffer(b"".join(table["names"].to_pylist()), np.uint64)
        sums, distinct = add_counts(names, np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32))
        # As many bytes per count as the largest one needs.
        sums = sums.astype(np.min_scalar_type(sums.max()))
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["names"]])
        return pa.table(
            {
                "block": table["block"], "kind": table["kind"], "part": table["part"],
                "sums": pa.array([x.tobytes() for x in np.split(sums, ends[:-1])], pa.binary()),
                "width": pa.array(np.full(len(table), sums.itemsize), pa.int32()),
                "distinct": pa.array(np.full(len(table), len(distinct)), pa.int64()),
                "total": pa.array(np.full(len(table), distinct.sum()), pa.int64()),
            }
        )

    asked = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("part", pa.int32()), ("names", pa.binary()), ("counts", pa.binary())])
    return (
        blocks.groupBy("block")
        .applyInArrow(ask, "block int, kind int, part int, names binary, counts binary")
        .groupBy("kind", "part")
        .applyInArrow(add, "block int, kind int, part int, sums binary, width int, distinct long, total long")
    )


@dataclass
class Counted:
    """The tokens of a block with the corpus counts of the word, the pair and the predecessor."""

    tokens: Tokens
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, answers: pa.Table, deleted: bool) -> "Counted":
        """With ``deleted``, the block's own training tokens don't count."""
        tokens = Tokens.of(table)
        answers = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
        kinds = answers["kind"].to_numpy()
        found = []
        for kind, names in ((WORD, tokens.names), (PAIR, tokens.pairs())):
            distinct = Distinct.of(names, tokens.trained)
            some = answers.filter(pa.array(kinds == kind))
            sums = np.concatenate([np.frombuffer(x, f"<u{n}") for x, n in zip(some["sums"].to_pylist(), some["width"].to_pylist())]).astype(np.float64)
            found.append((sums - distinct.counts * deleted)[distinct.index])
            if kind == WORD:
                end = (sums - distinct.counts * deleted)[np.searchsorted(distinct.names, END)]
        word, pair = found
        return cls(tokens, word, pair, np.concatenate(([end], word[:-1])))

    def estimates(self, words: float, distinct: int) -> np.ndarray:
        """Per token: the share of its pair, of its word, and of any word."""
        pair = np.divide(self.pair, self.before, out=np.zeros(len(self.pair)), where=self.before > 0)
        return np.stack([pair, self.word / max(words, 1), np.full(len(pair), 1 / (distinct + 1))])

    def buckets(self) -> np.ndarray:
        return np.minimum(np.log2(self.before + 1), BUCKETS - 1).astype(np.int64)


def learn_weights(seen: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket that make the held-out tokens likeliest.

    ``seen`` counts tokens ``n`` by ``bucket`` and by how many half powers of two their
    ``pair`` and ``word`` estimates lie above the share of any word (null: an estimate of 0).
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not len(seen):
        return weights
    bucket, n = seen["bucket"].to_numpy(), seen["n"].to_numpy(float)
    odds = np.stack([np.exp2(seen[x].astype(float) / 2).fillna(0.0) for x in ("pair", "word")] + [np.ones(len(seen))], axis=1)
    for _ in range(rounds):
        part = weights[bucket] * odds
        part *= (n / part.sum(axis=1))[:, None]
        # A few tokens' worth of the start keeps weights positive and rare buckets sane.
        sums = np.stack([np.bincount(bucket, part[:, k], BUCKETS) for k in range(3)], axis=1) + 1.0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_documents(
    docs: DataFrame, trained: str = "true", block_bytes: int = 4_000_000, part_names: int = 800_000
) -> DataFrame:
    """The log10 probability of every document (``doc_id``, ``text``) under a model of some of them.

    The model learns from documents for which ``trained`` holds (null: it doesn't). Every
    block of them also teaches the mixture weights, with its own words deleted from the
    counts. Tokens are words in lower case (A-Z) and one end per document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``score``, and as a yardstick ``base_score``, that of single words with
    one added to each count. Null and empty texts are an end token alone. Without training
    documents every token is equally unlikely. Repeated rows count repeatedly; other
    columns may serve in ``trained`` and are dropped.
    """
    steps = Steps(docs.sparkSession, "ngram-model")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("binary")))).first()[0] or 0
    number = max(8, size // block_bytes)
    blocks = _blocks(docs, trained, number)
    # About one word in seven bytes; most pairs of a block are distinct.
    parts = {WORD: max(1, size // 28 // part_names), PAIR: max(1, size // 8 // part_names)}
    counts = steps.save(count_ngrams(blocks, parts), "counts")
    totals = counts.where(f"kind = {WORD}").groupBy("part").agg(F.max("distinct").alias("distinct"), F.max("total").alias("total"))
    distinct, total = totals.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def held(table: pa.Table, answers: pa.Table) -> pa.Table:
        counted = Counted.of(table, answers, deleted=True)
        taught = counted.tokens.trained
        pair, word, _ = counted.estimates(total - taught.sum(), distinct)[:, taught] * (distinct + 1)
        with np.errstate(divide="ignore"):
            frame = pd.DataFrame(
                {"bucket": counted.buckets()[taught], "pair": np.round(2 * np.log2(pair)), "word": np.round(2 * np.log2(word))}
            )
        found = frame.replace(-np.inf, np.nan).value_counts(dropna=False).reset_index(name="n")
        return pa.Table.from_pandas(found.astype({"bucket": "int32", "pair": "Int32", "word": "Int32", "n": "int64"}), schema=taught_schema, preserve_index=False)

    taught_schema = pa.schema([("bucket", pa.int32()), ("pair", pa.int32()), ("word", pa.int32()), ("n", pa.int64())])
    seen = (
        blocks.groupBy("block").cogroup(counts.groupBy("block"))
        .applyInArrow(held, "bucket int, pair int, word int, n long")
        .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
    )
    # Rounded estimates: at most some thousand rows, however large the corpus.
    weights = learn_weights(steps.save(seen, "held").toPandas())

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        counted = Counted.of(table, answers, deleted=False)
        of, n = counted.tokens.docs, len(table)
        likely = (weights[counted.buckets()].T * counted.estimates(total, distinct)).sum(axis=0)
        base = np.log10((counted.word + 1) / (total + distinct + 1))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": pa.array(~table["trained"].to_numpy()),
                "n_tokens": np.bincount(of, minlength=n),
                "n_known": np.bincount(of, counted.word > 0, n).astype(np.int64),
                "train_tokens": np.full(n, total, np.int64),
                "base_score": np.bincount(of, base, n),
                "score": np.bincount(of, np.log10(likely), n),
            }
        )

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, SCORES)


def score_held_out_documents(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents, chosen by a hash of ``doc_id``, and score all."""
    return score_documents(docs, "pmod(crc32(cast(cast(doc_id as string) as binary)), 7) <> 2")
