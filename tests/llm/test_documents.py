"""Document operators on small made-up texts, against plain versions of what they compute.

All texts here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidyorders.llm import decontamination, licences, mixing, near_duplicates, ngram_model, repeated_text, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, row long, fingerprint string, names string"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(words))


def odd_texts() -> list[str | None]:
    passage = sentence(1, 60)
    return [
        None, "", " \n\t", "one", "One ONE one", "héé \U0001f600 wörld", passage, passage, passage.upper(),
        f"{sentence(2, 50)} {passage} {sentence(3, 50)}", f"{sentence(4, 9)}{passage}", "ab" * 400, "x" * 2_000,
        sentence(5, 3_000), f"{passage[:-40]} {sentence(6, 40)}", sentence(7, 30),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, [None, "b", "a"][n % 3]) for n, text in enumerate(odd_texts())]
    rows += [(6, odd_texts()[6], "a"), (None, "no id", None)]
    return spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_repeats(texts: list[bytes], length: int) -> list[tuple]:
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(b and not a for a, b in zip([False, *gone], gone))
        kept = bytes(c for c, out in zip(text, gone) if not out)
        found.append((len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def test_repeated_text_equals_brute_force(docs):
    texts = [(row.text or "").encode() for row in docs.select("text").collect()]
    rows = repeated_text.digest_without_repeats(docs).drop("doc_id").collect()
    assert sorted(map(tuple, rows)) == brute_repeats(texts, 200)


def test_repeated_text_is_the_same_with_many_parts_and_buckets(docs):
    few = repeated_text.digest_without_repeats(docs).collect()
    many = repeated_text.remove_repeated_text(docs, part_names=100, bucket_bytes=4_000).collect()
    assert sorted((row.n_bytes, hashlib.sha256(row.kept).hexdigest()) for row in many) == sorted((row.n_bytes, row.kept_sha256) for row in few)


def test_answers_on_repeated_text_travel_by_bucket_not_by_document(spark):
    docs = np.arange(5_000)
    asked = repeated_text.questions([(int(doc), np.arange(8, dtype=np.uint64) << np.uint64(40), np.ones(8, np.uint64)) for doc in docs], 4)
    found = repeated_text.answered(spark.createDataFrame(asked.to_pandas(), repeated_text.NAMES), 3).toArrow()
    assert found.num_rows <= 4 * 3 * 2
    assert sum(len(told) for told, _ in repeated_text.told_by_document(found).values()) >= 8 * len(docs)


def test_repeated_text_keeps_columns_and_bytes(docs):
    kept = repeated_text.remove_repeated_text(docs, keep=("source", "row")).collect()
    assert {row.others.row for row in kept} == {1}
    for row in kept:
        assert len(row.kept) == row.n_bytes - sum(span.end - span.start for span in row.removed)


def test_every_operator_accepts_an_empty_table(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeated_text.digest_without_repeats(empty), mixing.mix_sources(empty), licences.scan_licences(empty),
        ngram_model.score_held_out_documents(empty), near_duplicates.near_duplicate_groups(empty),
        toxicity.detect_toxic_documents(empty, labels), decontamination.find_contaminated(empty, items),
    ):
        assert result.collect() == []


def plain_simhash(text: str | None) -> int:
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile_rows", [4096, 2])
def test_near_duplicates_equal_brute_force(docs, tile_rows):
    rows = near_duplicates.near_duplicate_groups(docs, tile_rows=tile_rows).collect()
    texts = {(row.doc_id, plain_simhash(row.text)) for row in docs.collect()}
    assert {(row.doc_id, int(row.fingerprint, 16)) for row in rows} == texts
    group = {n: n for n, _ in texts if n is not None}
    for _ in group:
        for a, x in texts:
            for b, y in texts:
                if a is not None and b is not None and (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert all(row.component_id == group.get(row.doc_id) for row in rows)


def test_base_score_is_the_plain_count(docs):
    words = lambda text: bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split() + [None]
    held = lambda n: n is None or zlib.crc32(str(n).encode()) % 7 == 2
    texts = [(row.doc_id, words(row.text)) for row in docs.collect()]
    seen = Counter(word for n, text in texts if not held(n) for word in text)
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter(
        (n, len(text), sum(seen[w] > 0 for w in text), total, round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in text), 6))
        for n, text in texts
    )
    rows = ngram_model.score_held_out_documents(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(math.isfinite(row.score) and row.score <= 0 for row in rows)


def test_score_is_the_plain_mixture(docs, monkeypatch):
    weights = np.array([[0.1 + k / 100, 0.6 - k / 100, 0.3] for k in range(ngram_model.BUCKETS)])
    monkeypatch.setattr(ngram_model, "learn_weights", lambda seen: weights)
    texts = [(row.doc_id, bytes(c + 32 if 65 <= c <= 90 else c for c in (row.text or "").encode()).split() + [None]) for row in docs.collect()]
    # The last seven rows teach nothing.
    taught = [text for n, text in texts if n is not None and n < 9]
    words, pairs = Counter(w for text in taught for w in text), Counter(p for text in taught for p in zip([None, *text], text))
    total = sum(words.values())

    def chance(before, word):
        pair = pairs[before, word] / words[before] if words[before] else 0
        return weights[int(math.log2(words[before] + 1))] @ [pair, words[word] / total, 1 / (len(words) + 1)]

    expected = Counter((n, round(sum(math.log10(chance(*p)) for p in zip([None, *text], text)), 6)) for n, text in texts)
    found = ngram_model.score_documents(docs, "doc_id < 9", part_names=50)
    assert Counter((row.doc_id, round(row.score, 6)) for row in found.collect()) == expected


def test_counts_pass_four_billion():
    names, counts = np.array([5, 3, 5, 7], np.uint64), np.array([2**32 - 1, 1, 2**32 - 1, 0], np.uint32)
    sums, distinct = ngram_model.add_counts(names, counts)
    assert sums.tolist() == [2**33 - 2, 1, 2**33 - 2, 0] and distinct.tolist() == [1, 2**33 - 2]


def test_model_beats_single_words_on_held_out_texts(spark):
    pick = random.Random(3)
    phrases = [sentence(n, 4) for n in range(40)]
    rows = [(n, " ".join(pick.choices(phrases, k=30))) for n in range(300)]
    scored = ngram_model.score_held_out_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out")
    score, base = scored.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base / 2


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    words = sum(len((text or "").encode().split()) for text in [row.text for row in docs.collect()])
    assert sum({row.source_size: row.target for row in rows}.values()) == pytest.approx(1.5 * words)
    assert all(0 <= row.taken <= 2 * row["size"] for row in rows)
    assert mixing.mix_sources(docs.repartition(5)).subtract(mixing.mix_sources(docs)).count() == 0


def test_lengths_fit_a_budget_exactly():
    import numpy as np

    lengths, counts = np.array([3, 7, 11]), np.array([4, 3, 2])
    sums = {3 * a + 7 * b + 11 * c for a in range(5) for b in range(4) for c in range(3)}
    for budget in range(1, 56):
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all()
        assert abs((taken * lengths).sum() - budget) <= min(abs(x - budget) for x in sums) + 2


def test_a_mix_takes_short_and_long_documents_alike():
    import numpy as np

    assert mixing.fit_lengths(np.array([10, 7, 6]), np.array([1, 1, 1]), 13).tolist() == [0, 1, 1]
    lengths, once = np.arange(1, 2001), np.ones(2000, np.int64)
    taken = mixing.fit_lengths(lengths, once, 1_000_500)
    assert (taken * lengths).sum() == 1_000_500
    assert abs(taken[:1000].mean() - taken[1000:].mean()) < 0.05


def test_licences(spark):
    mit = licences.LICENCES[1][1]
    rows = [
        (1, "Copyright (c) 2021 Someone Invented\n\n" + mit.lower().replace(", ", " ,\n")), (2, mit + " more"), (3, None), (4, ""),
        (5, "text\nReleased under the MIT Licence\n"),
    ]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, ["MIT"])}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_every_token_counts_once(docs):
    rows = token_counts.count_section_tokens(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    for doc_id in {row.doc_id for row in rows}:
        own = [row for row in rows if row.doc_id == doc_id]
        assert sum(row.tokens for row in own) == own[0].doc_tokens


def test_a_token_belongs_where_it_starts():
    import numpy as np

    ends = np.array([2, 5, 7, 9])  # tokens 0-2, 2-5, 5-7, 7-9
    assert token_counts.token_sections(ends, np.array([0, 6]), np.array([3, 7])).tolist() == [0, 0, 1, -1]


def test_toxic_words_are_learned(spark):
    # The insults are made up for this test.
    pick = random.Random(5)
    plain = [sentence(n, 1) for n in range(200)]
    rows = []
    for n in range(600):
        words = pick.choices(plain, k=40)
        if n % 5 == 0:
            words[7] = words[20] = pick.choice(["zurgle", "quambit"])
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    table = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.detect_toxic_documents(table.drop("toxic"), table.select("doc_id", "toxic"))
    wrong = scored.where("held_out").join(table, "doc_id").where("predicted <> toxic").count()
    assert wrong == 0
    assert scored.where("doc_id >= 900 and predicted = 1").count() == 0


def test_few_documents_teach_toxic_words_of_every_language(spark):
    # The insults are made up for this test. They begin like ordinary words, and each language has its own.
    pick = random.Random(8)
    plain = [f"{start}{sentence(n, 1)}" for n, start in enumerate(["zurg", "quam", "blor"] * 60)]
    rows = []
    for n in range(240):
        words = pick.choices(plain, k=40)
        if n % 4 == 0:
            words[7] = words[20] = ["zurgle", "quambit", "blorfen"][n // 4 % 3]
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.detect_toxic_documents(table.drop("toxic"), table.select("doc_id", "toxic"))
    held_out = scored.where("held_out").join(table, "doc_id").collect()
    for insult in ("zurgle", "quambit", "blorfen"):
        assert {row.predicted for row in held_out if insult in row.text.split()} == {1}
    assert sum(row.predicted > row.toxic for row in held_out) <= len(held_out) / 10


def test_benchmark_items_are_found(spark):
    items = [(n, sentence(100 + n, 30) + ". " + sentence(200 + n, 5) + ".") for n in range(6)] + [(9, None), (10, "too short")]
    filler = [sentence(300 + n, 80) for n in range(40)]
    reworded = items[1][1].split()
    reworded[3] = reworded[9] = reworded[15] = "other"
    rows = [(n, text) for n, text in enumerate(filler)] + [
        (100, f"{filler[0]} {items[0][1].upper()} {filler[1]}"), (101, " ".join(reworded)), (102, None), (103, ""), (104, "far TOO, short!"), (105, "too"), (106, "short too"), (107, "short"),
    ]
    found = decontamination.find_contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {row.doc_id: row.item_ids for row in found.where("contaminated").collect()} == {100: [0], 101: [1], 104: [10]}
    assert found.count() == len(rows)


def test_products_are_those_of_the_whole_matrix():
    pick = np.random.default_rng(5)
    borders = np.array([0, 100, 100, 133, 5000])
    numbers = pick.integers(0, 40, 5000).astype(np.int32)
    weighted = pick.standard_normal((40, 6)).astype(np.float32)
    weighted[0] = 0
    passages = np.zeros((len(numbers), 40))
    np.add.at(passages, (decontamination._passages(borders), numbers), 1)
    expected = (passages.T @ (passages @ weighted))[1:]
    for most_pairs in (0, 1 << 25):
        total = np.zeros((40, 6))
        decontamination.add_products(total, numbers, borders, weighted, most_pairs)
        np.testing.assert_allclose(total[1:], expected, rtol=1e-3, atol=0.05)


def test_short_items_alone(spark):
    docs = spark.createDataFrame([(1, "say yes please"), (2, "yes"), (3, None)], "doc_id long, text string")
    found = decontamination.find_contaminated(docs, spark.createDataFrame([(7, "Yes, please."), (8, "?"), (9, "")], "item_id long, text string"))
    assert sorted((row.doc_id, row.item_ids) for row in found.collect()) == [(1, [7]), (2, []), (3, [])]


def test_a_leak_is_found_however_often_it_was_copied(spark):
    items = [(n, sentence(400 + n, 30)) for n in range(4)]
    rows = [(n, f"{items[0][1]} {sentence(500, 20)}") for n in range(150)]
    rows += [(1000 + n, sentence(600 + n, 30)) for n in range(150)]
    found = decontamination.find_contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {row.doc_id: row.item_ids for row in found.where("contaminated").collect()} == {n: [0] for n in range(150)}
