"""Vector search against brute force, and WARC archives against the pages they came from."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np

from tidyorders.llm.nearest_vectors import nearest_vectors
from tidyorders.llm.warc import read_warc, write_warc


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(1)
    centers = random.normal(size=(30, 16))
    rows = (centers[random.integers(0, 30, 3000)] + random.normal(size=(3000, 16)) * 0.6).astype(np.float32)
    rows[100:400] = rows[100]  # copies
    table = [(n, row.tolist()) for n, row in enumerate(rows)]
    table += [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] + [1.0] * 15)]
    found = nearest_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).toPandas()
    assert found["query_id"].nunique() == 150 and (found.groupby("query_id").size() == 20).all()
    exact = rows.astype(np.float64)
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = exact @ exact[query]
        np.testing.assert_allclose(near["score"], scores[near["vec_id"]], rtol=1e-12)
        order = [n for n in np.lexsort((np.arange(3000), -scores.round(9))) if n != query][:20]
        hits += len(set(order) & set(near["vec_id"]))
    assert hits / (150 * 20) >= 0.9


def test_recall_with_very_uneven_lengths(spark):
    rows = np.random.default_rng(2).standard_t(2, size=(4000, 16)).astype(np.float32)
    table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = nearest_vectors(table).toPandas()
    scores = rows[::20].astype(np.float64) @ rows.T.astype(np.float64)
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len(set(best[query // 20]) & set(near["vec_id"])) for query, near in found.groupby("query_id"))
    assert hits / (200 * 20) >= 0.9


def test_recall_without_clusters(spark):
    rows = np.random.default_rng(3).normal(size=(6000, 64)).astype(np.float32)
    table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "vec_id long, embedding array<float>")
    # Many short lists, as a large table has; no few of them hold most neighbours.
    found = nearest_vectors(table, list_sample=4).toPandas()
    scores = rows[::20].astype(np.float64) @ rows.T.astype(np.float64)
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len(set(best[query // 20]) & set(near["vec_id"])) for query, near in found.groupby("query_id"))
    assert hits / (300 * 20) >= 0.9


def test_equal_scores_go_by_the_smaller_id(spark):
    # A hundred different vectors that are all equally near to the first one.
    rows = [(0, [1.0, 0.0, 0.0])] + [(n, [0.5, float(n % 10), float(n // 10)]) for n in range(100, 0, -1)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0").orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(1, 21))


def test_few_vectors_return_all_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    found = nearest_vectors(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 1.0])], schema)).collect()
    assert [(row.query_id, row["rank"], row.vec_id, row.score) for row in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_vectors(spark.createDataFrame([], schema)).collect() == []


def test_archives_round_trip(spark, scratch):
    # Invented pages: copies, short copies, nulls, and a page without an id.
    long = "<p>ü</p>" * 40
    pages = [(3, "http://a.example/ä b", long), (1, "http://b.example", long), (2, None, "short"), (4, "x", "short"), (5, "y", None), (None, "z", "q")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_warc(table, f"{scratch}/archive", file_bytes=300)
    found = {row.page_id: row for row in read_warc(spark, f"{scratch}/archive").collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {n: row.refers_to for n, row in found.items() if row.record_type == "revisit"} == {3: 1}
    write_warc(table.limit(0), f"{scratch}/empty")
    assert read_warc(spark, f"{scratch}/empty").count() == 0


def test_equal_pages_give_equal_archives(spark, scratch):
    # Invented pages of uneven length, a third of them copies.
    pages = [(n, f"http://a.example/{n}", f"<p>{n if n % 3 else 'copy'}</p>" * (20 + n % 50)) for n in range(3000)]
    pages += [(None, "http://b.example", "<p>no id</p>"), (7, "http://a.example/again", "<p>same id</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    digests = []
    for name, rows in (("one", table.coalesce(1)), ("two", table.repartition(7))):
        write_warc(rows, f"{scratch}/{name}", file_bytes=20_000, range_bytes=200_000)
        files = sorted(Path(f"{scratch}/{name}").iterdir())
        digests.append([(file.name, hashlib.sha256(file.read_bytes()).hexdigest()) for file in files if file.suffix in (".gz", ".json")])
    assert digests[0] == digests[1] and len(digests[0]) > 8
    found = read_warc(spark, f"{scratch}/two").toPandas()
    assert len(found) == len(pages)
    stored = found[found.record_type == "response"].set_index("payload_digest")["page_id"]
    again = found[found.record_type == "revisit"]
    # Copies come in 50 lengths, and one page of each is stored.
    assert len(again) == 1000 - 50
    assert (stored[again.payload_digest].to_numpy() == again.refers_to.to_numpy()).all()
