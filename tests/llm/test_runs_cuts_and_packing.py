"""Periodic runs, fill-in-the-middle and packing on small made-up texts, against plain versions.

All texts here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidyorders.llm import fill_in_middle, packing, periodic_runs
from tidyorders.llm.token_ids import ByteTokens, WordTokens

SCHEMA = "doc_id long, text string, form int, ids string, runs string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    rows = [(n, text, 1, "x", "y") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + [(0, texts[0], 2, "x", None), (None, "no id", 1, "x", "y")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def looped_text(pick: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < pick.randint(0, 90):
        part = [pick.choice(["a", "b", "c", "d", "é"]) for _ in range(pick.randint(1, 9))]
        again = part * pick.randint(1, 7)
        words += again[: len(again) - pick.randint(0, len(part) - 1)]
    return words


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start : i + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if i > start and len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_runs_equal_those_of_a_plain_search(spark):
    pick = random.Random(3)
    texts = [looped_text(pick) for _ in range(600)]
    texts += [["long"] * 50_000, "the same seven words once more again".split() * 3_000, [str(n) for n in range(40_000)]]
    spaced = [None, "", " \n\t "] + [pick.choice(["", "\n"]) + pick.choice([" ", " \t"]).join(words) + " " for words in texts]
    rows = {row.doc_id: row for row in periodic_runs.collapse_runs(frame(spark, spaced)).collect()}
    digests = {row.doc_id: row for row in periodic_runs.digest_runs(frame(spark, spaced)).collect()}
    for doc_id, words in enumerate([[], [], []] + texts[:600]):
        runs = plain_runs(words)
        row, digest = rows[doc_id], digests[doc_id]
        assert [tuple(run) for run in row.runs] == runs
        assert (row.n_words, row.text) == (len(words), collapsed(words, runs))
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert (digest.n_runs, digest.runs_sha256) == (len(runs), hashlib.sha256(listed.encode()).hexdigest())
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert (digest.start, digest.length, digest.period) == best
        assert digest.exponent_milli == (best[1] and best[1] * 1000 // best[2])
    assert [[tuple(run) for run in rows[603 + n].runs] for n in range(3)] == [[(0, 50_000, 1)], [(0, 21_000, 7)], []]


def test_middle_goes_last_and_comes_back(spark):
    pick = random.Random(5)
    parts = ["".join(pick.choices(["a", "é", "\U0001f600", "<", "P>", "\n", "中"], k=size)) for size in (0, 1, 3, 60, 700, 3000) * 6]
    texts = [None, "", "<P>", "a<S>b", "<", "é" * 40_000, "x" * 50_000]
    texts += ["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(300)]
    rows = {row.doc_id: row for row in fill_in_middle.fill_in_middle(frame(spark, texts)).collect()}
    digests = {row.doc_id: row for row in fill_in_middle.digest_fill_in_middle(frame(spark, texts)).collect()}
    for doc_id, value in enumerate(texts):
        text = value or ""
        digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
        one, two, three, four = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        plain = not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 90
        form = "plain" if plain else "spm" if four % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        row = rows[doc_id]
        assert (row.n, row.form, row.text) == (len(text), form, output)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (a, b - a))
        assert digests[doc_id].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert digests[doc_id].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_follow_the_content():
    """The same passage falls into the same chunks, except near its edges, and lookups of known chunks count the same."""
    passage = np.random.default_rng(2).integers(0, 256, 50_000, np.uint8)
    around = np.concatenate((passage[:777] ^ 1, passage))
    alone = fill_in_middle.chunk_borders(passage, np.array([0, len(passage)]))
    moved = fill_in_middle.chunk_borders(around, np.array([0, len(around)]))
    assert len(set(alone + 777) & set(moved)) >= len(alone) - 2
    memo = fill_in_middle.ChunkCounts(most_bytes=1000)
    chunks = pa.array([b"ab", "é".encode(), b"\xa9b", b"ab"], pa.binary())
    assert memo.of(chunks).tolist() == memo.of(chunks).tolist() == [2, 1, 1, 2]


def test_ids_are_those_of_the_tokenizers_library():
    pick = random.Random(7)
    parts = ["a", "don't", "é", " ", "　", "\x85", "\x1c", "  ", "\n", "\t", "\r\n", "\U0001f600", "中", "’", "123", "...", "<|endoftext|>", "\xa0", "\0"]
    texts = ["", *("".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(2_000))]
    texts += ["a" + " " * 30_000, "b" + " " * 25_000 + "c d", "\n \t" * 10_000 + "x", "y" + "\n" * 30_000 + "z"]
    theirs = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    theirs.encode_special_tokens = True
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        data = file.read()
    ours, by_word = ByteTokens(data), WordTokens(data, most_words=100)
    for part in (texts[:900], texts[900:]):
        ids, offsets = by_word.encode(pa.array([text.encode() for text in part] + [None], pa.binary()))
        assert offsets[-1] == offsets[-2] == len(ids)
        for text, start, end in zip(part, offsets, offsets[1:]):
            expected = theirs.encode(text, add_special_tokens=False).ids
            assert ours.encode(text).tolist() == expected == ids[start:end].tolist()


def test_packing_places_every_id_once(spark):
    pick = random.Random(9)
    subjects = [[f"{a}{n}" for n in range(60)] for a in ("sea", "tax", "jazz")]
    texts = [None, "", "one", "loop " * 9_000]
    texts += [" ".join(pick.choices(subjects[n % 3], k=pick.randint(1, 300))) for n in range(300)] + ["the same line"] * 200
    tokens = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    docs = frame(spark, texts).where("doc_id IS NOT NULL AND form = 1")
    rows = packing.pack_documents(docs, window=512, shard_tokens=20_000).collect()
    sequences: dict[int, list] = {}
    places: dict[int, list] = {}
    for row in rows:
        ids = tokens.encode(texts[row.doc_id] or "").ids + [1]
        part = np.array(ids[row.start : row.start + row.length], "<u4")
        assert len(part) == row.length > 0 and row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(part)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length, row.doc_id))
        places.setdefault(row.doc_id, []).append((row.start, row.length, row.doc_tokens))
    for found, total in [(x, x[-1][2]) for x in map(sorted, places.values())]:
        assert [start for start, _, _ in found] == [sum(x[1] for x in found[:n]) for n in range(len(found))]
        assert sum(length for _, length, _ in found) == total
    assert set(places) == set(range(len(texts)))
    for found in map(sorted, sequences.values()):
        size = sum(length for _, length, _ in found)
        assert [offset for offset, _, _ in found] == [sum(x[1] for x in found[:n]) for n in range(len(found))]
        assert size == 512 or size & (size - 1) == 0
    # Documents of one subject stand together: far more neighbours share a subject than a third.
    together = [
        (a[2] - b[2]) % 3 == 0
        for found in map(sorted, sequences.values()) for a, b in zip(found, found[1:]) if 4 <= min(a[2], b[2]) and max(a[2], b[2]) < 304
    ]
    assert sum(together) > 0.8 * len(together) > 50


def test_neighbours_follow_the_bm25_order():
    """The index ranks documents as the formula does, and hands out each one once."""
    pick = np.random.default_rng(4)
    docs = [pick.integers(0, 30, pick.integers(1, 60)).astype(np.uint32) for _ in range(40)]
    holding = np.bincount(np.concatenate([np.unique(ids) for ids in docs]), minlength=30)
    mean = float(np.mean([len(ids) for ids in docs]))

    def score(query: np.ndarray, ids: np.ndarray) -> float:
        total = 0.0
        for term in set(query.tolist()):
            often = int((ids == term).sum())
            rarity = max(0, np.log((40 - holding[term] + 0.5) / (holding[term] + 0.5)))
            total += rarity * often * 2.2 / (often + 1.2 * (0.25 + 0.75 * len(ids) / mean))
        return total

    shard = packing.Shard(docs, packing.Bm25(holding, 40, mean))
    shard.unused[[3, 8]] = False
    found = list(shard.neighbours(3))
    assert sorted(found) == [n for n in range(40) if n not in (3, 8)] and not shard.unused.any()
    assert np.all(np.diff([score(docs[3], docs[n]) for n in found]) <= 1e-9)


def test_empty_tables(empty):
    assert periodic_runs.digest_runs(empty).count() == 0
    assert fill_in_middle.digest_fill_in_middle(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
