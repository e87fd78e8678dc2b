"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

* **Lists.** A bounded sample is split again and again until no cluster holds more
  than a fixed number of sampled vectors, so the lists of similar vectors come out
  about equally long. Every vector then joins the list of its nearest centroid, and
  vectors near a border also join the lists next to it.
* **Choice of lists.** The centroids form a neighbourhood graph in memory. A query walks
  it greedily and keeps the lists whose centroids are not much farther than the
  nearest one. How many lists are enough depends on the vectors: some queries are first
  compared with all vectors, and the search is widened until it finds what they found.
* **Search.** Short neighbouring lists stand on one shelf and are searched together.
  Queries meet the vectors of their shelves in tasks of bounded size; a shelf or
  a set of queries that is too long is cut and every piece meets every piece. Scores are
  exact.

The largest inner product becomes the smallest distance when every vector gets one more
component that gives all of them the same length. Among much longer vectors that component
would make short ones look alike, so each band of similar lengths has lists of its own, and
queries search all bands. Equal vectors are searched as one, so copies never crowd a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyorders.llm.store import Steps


BANDS = 40


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centroid."""
    found = (rows**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * rows @ centroids.T
    return np.maximum(found, 0)


def split_balanced(rows: np.ndarray, most: int, seed: int, branches: int = 8) -> np.ndarray:
    """Centroids of clusters of at most ``most`` rows each, by repeated k-means."""
    random = np.random.default_rng(seed)
    open_, centroids = [rows], []
    while open_:
        part = open_.pop()
        if len(part) <= most or (part == part[0]).all():
            centroids.append(part.mean(axis=0))
            continue
        center = part[random.choice(len(part), min(branches, -(-len(part) // most)), replace=False)]
        for _ in range(8):
            near = distances(part, center).argmin(axis=1)
            center = np.stack([part[near == k].mean(axis=0) if (near == k).any() else center[k] for k in range(len(center))])
        near = distances(part, center).argmin(axis=1)
        pieces = [part[near == k] for k in range(len(center)) if (near == k).any()]
        if len(pieces) == 1:  # k-means found no border; any halves do
            pieces = [part[::2], part[1::2]]
        open_ += pieces
    return np.stack(centroids)


@dataclass(frozen=True)
class ListIndex:
    """Centroids of the posting lists, their neighbourhood graph, and the longest vector's length."""

    centroids: np.ndarray
    neighbours: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, most: int, links: int = 24, seed: int = 7) -> "ListIndex":
        centroids = split_balanced(lengthened(sample, longest), most, seed)
        near = [distances(centroids[a : a + 1024], centroids).argsort(axis=1)[:, 1 : links + 1] for a in range(0, len(centroids), 1024)]
        return cls(centroids, np.concatenate(near), longest)

    def lists(self, rows: np.ndarray, ratio: float, most: int) -> list[np.ndarray]:
        """Each vector's own list and those whose centroids are at most ``ratio`` times as far."""
        far = distances(rows, self.centroids)
        order = np.argpartition(far, min(most, far.shape[1]) - 1, axis=1)[:, :most]
        near = np.take_along_axis(far, order, axis=1)
        kept = near <= ratio**2 * near.min(axis=1)[:, None]
        return [lists[keep] for lists, keep in zip(order, kept)]

    def walk(self, query: np.ndarray, ratio: float, least: int, width: int) -> np.ndarray:
        """Lists for a query: walk the graph towards it, then drop those beyond the distance ratio."""
        count = len(self.centroids)
        if least >= count:
            return np.arange(count)
        seen = np.zeros(count, bool)
        front = np.unique(np.linspace(0, count - 1, min(count, 32)).astype(np.int64))
        seen[front] = True
        found, far = front, distances(query[None], self.centroids[front])[0]
        done = np.zeros(count, bool)
        while True:
            best = found[np.argsort(far, kind="stable")[:width]]
            front = best[~done[best]][:8]
            if not len(front):
                break
            done[front] = True
            fresh = np.unique(self.neighbours[front])
            fresh = fresh[~seen[fresh]]
            seen[fresh] = True
            found = np.concatenate((found, fresh))
            far = np.concatenate((far, distances(query[None], self.centroids[fresh])[0]))
        order = np.argsort(far, kind="stable")[:width]
        keep = far[order] <= ratio**2 * far[order[0]]
        keep[:least] = True
        return found[order[keep]]


def lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, so that all are ``longest`` long."""
    rest = np.maximum(longest**2 - (rows**2).sum(axis=1), 0)
    return np.column_stack([rows, np.sqrt(rest)])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows**2).sum(axis=1)), 1e-300)[:, None]


def _true_neighbours(assigned: DataFrame, queries: np.ndarray, k: int) -> DataFrame:
    """The lists of the ``k`` vectors nearest to each of a few queries (``query``, its number), found by comparing all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(0))
            scores = queries @ rows.T
            # Its own vector is no find.
            scores[(scores >= np.sqrt((rows**2).sum(axis=1)) * (1 - 1e-12))] = -np.inf
            best = np.argpartition(-scores, min(k, len(rows)) - 1, axis=1)[:, :k]
            query = np.repeat(np.arange(len(queries)), best.shape[1])
            score = np.take_along_axis(scores, best, axis=1).ravel()
            yield pa.record_batch([pa.array(query, pa.int32()), pa.array(score), batch.column(2).take(pa.array(best.ravel()))], ["query", "score", "lists"])

    found = assigned.mapInArrow(compare, "query int, score double, lists array<int>").where(F.col("score") > float("-inf"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "lists")


def nearest_vectors(
    vectors: DataFrame,
    is_query: str = "vec_id % 20 = 0",
    k: int = 20,
    sample_rows: int = 40_000,
    list_sample: int = 40,
    border_ratio: float = 1.06,
    search_ratio: float = 1.25,
    width: int = 128,
    piece_rows: int = 8192,
    shelf_rows: int = 2048,
    least_recall: float = 0.95,
    measured: int = 64,
) -> DataFrame:
    """The ``k`` nearest vectors of every query (``vec_id``, ``embedding``, all equally long).

    Queries are the rows for which ``is_query`` holds; all other rows are their candidates,
    and so are other queries. At most ``sample_rows`` vectors shape the lists, with
    ``list_sample`` of them each at most; all vectors are searched. Of ``measured`` queries'
    true neighbours the search finds ``least_recall`` at least. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision. Equal
    scores go by the smaller id. Vectors that are null, empty, zero, or hold nulls or
    values that aren't finite take no part. An empty input gives an empty result.
    """
    steps = Steps(vectors.sparkSession, "nearest-vectors")
    usable = vectors.where("vec_id is not null").where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("vector"),
        F.expr(is_query).alias("query"),
    )
    # Of equal vectors, the k + 1 smallest ids can be among anyone's nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = usable.withColumn("place", place).where(F.col("place") <= k + 1)
    points = steps.save(
        few.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).withColumn("point", F.col("ids")[0]), "points"
    )
    asked = usable.where("query").select("vec_id", "vector").distinct()
    targets = steps.save(
        asked.groupBy("vector").agg(F.min("vec_id").alias("target")), "targets"
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") ** 2))
    longest = points.agg(F.max(length)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Lengths in a band differ by the square root of 2 at most; the last one has all that are shorter still.
    points = points.withColumn("band", F.least(F.floor(-2 * F.log2(length / longest)), F.lit(BANDS - 1)).cast("int"))
    sample = points.select("vector", "band", F.xxhash64("point").alias("pick")).orderBy("pick").limit(sample_rows).toArrow()
    sampled, band_of = _matrix(sample["vector"]), sample["band"].to_numpy()
    indexes, first_list = {}, {}
    for band in sorted(row.band for row in points.select("band").distinct().collect()):
        first_list[band] = sum(len(index.centroids) for index in indexes.values())
        some = sampled[band_of == band]
        # A band too rare for the sample is one list.
        indexes[band] = ListIndex.fit(some if len(some) else np.zeros((1, sampled.shape[1])), longest * 2 ** (-band / 2), list_sample)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows, band_of = _matrix(part.column(0)), part.column(2).to_numpy()
                lists = [np.zeros(0, np.int64)] * len(rows)
                for band in np.unique(band_of).tolist():
                    own = np.nonzero(band_of == band)[0]
                    for row, found in zip(own, indexes[band].lists(lengthened(rows[own], indexes[band].longest), border_ratio, 8)):
                        lists[row] = found + first_list[band]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(lists, pa.list_(pa.int32()))], ["vector", "ids", "lists"])

    kind = f"array<{usable.schema['vector'].dataType.elementType.simpleString()}>"
    assigned = steps.save(
        points.select("vector", "ids", "band").mapInArrow(assign, f"vector {kind}, ids array<long>, lists array<int>"), "lists"
    )
    # There are no more lists than sampled vectors.
    rows_of = np.zeros(sum(len(index.centroids) for index in indexes.values()), np.int64)
    for row in assigned.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        rows_of[row["list"]] = row["count"]
    shelf_of = (np.cumsum(rows_of) - rows_of) // shelf_rows

    def searched(row: np.ndarray, wider: int) -> np.ndarray:
        """The shelves for a query of length 1; at a band's length it is comparable with the centroids."""
        found = [
            index.walk(np.append(row, 0) * index.longest, search_ratio, 8 * wider, width * wider) + first_list[band]
            for band, index in indexes.items()
        ]
        return np.unique(shelf_of[np.concatenate(found)])

    some = _directions(_matrix(targets.orderBy(F.xxhash64("target")).limit(measured).select("vector").toArrow()["vector"]))
    wider = 1
    if len(some):
        true = [(row["query"], np.unique(shelf_of[row["lists"]])) for row in _true_neighbours(assigned, some, k).collect()]
        while wider * 8 < len(rows_of):
            shelves = [searched(row, wider) for row in some]
            if sum(np.isin(own, shelves[query]).any() for query, own in true) >= least_recall * len(true):
                break
            wider *= 2

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shelves = [np.unique(shelf_of[lists]) for lists in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(shelves, pa.list_(pa.int32()))], ["vector", "ids", "lists"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A longer query has the same neighbours.
            shelves = [searched(row, wider) for row in _directions(_matrix(batch.column(0)))] if batch.num_rows else []
            yield pa.record_batch([*batch.columns, pa.array(shelves, pa.list_(pa.int32()))], ["vector", "target", "lists"])

    posted = steps.save(
        assigned.mapInArrow(shelve, assigned.schema).select("vector", "ids", F.explode("lists").alias("list")), "postings"
    )
    wanted = steps.save(
        targets.select("vector", "target").mapInArrow(choose, f"vector {kind}, target long, lists array<int>")
        .select("vector", "target", F.explode("lists").alias("list")), "searches",
    )

    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / piece_rows).cast("int").alias(name))

    # One row per shelf.
    cuts = F.broadcast(pieces(posted, "post_pieces").join(pieces(wanted, "ask_pieces"), "list"))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return rows.join(cuts, "list").select(
            *rows.columns, F.pmod(F.xxhash64(key), F.col(f"{own}_pieces")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_pieces") - 1)).alias(other),
        )

    def search(posts: pa.Table, asks: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(posts) and len(asks):
            posts = posts.take(pa.array(np.argsort([ids[0].as_py() for ids in posts["ids"]], kind="stable")))
            rows, ids = _matrix(posts["vector"]), posts["ids"].to_pylist()
            targets, queries = asks["target"].to_numpy(), _matrix(asks["vector"])
            # The product's last bits depend on how it is summed.
            unsure = 1e-12 * np.sqrt((rows**2).sum(axis=1).max() * (queries**2).sum(axis=1))
            for at in range(0, len(queries), 256):
                near = queries[at : at + 256] @ rows.T
                place = max(len(rows) - k - 1, 0)
                least = np.partition(near, place, axis=1)[:, place] - unsure[at : at + 256]
                for target, query, score, enough in zip(targets[at:], queries[at:], near, least):
                    best = np.nonzero(score >= enough)[0]
                    exact = (rows[best] * query).sum(axis=1)
                    pairs = sorted((-x, vec_id) for x, row in zip(exact, best) for vec_id in ids[row])[: k + 1]
                    found.append((np.full(len(pairs), target), np.array([x[1] for x in pairs]), -np.array([x[0] for x in pairs])))
        return pa.table(dict(zip(("target", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ("list", "post", "ask")
    partial = (
        dealt(posted, "ids", "post", "ask").groupBy(*keys)
        .cogroup(dealt(wanted, "target", "ask", "post").groupBy(*keys))
        .applyInArrow(search, "target long, vec_id long, score double")
        .dropDuplicates(["target", "vec_id"])
    )
    best = F.row_number().over(Window.partitionBy("target").orderBy(F.desc("score"), "vec_id"))
    nearest = (
        partial.withColumn("place", best).where(F.col("place") <= k + 1)
        .groupBy("target").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    return (
        asked.join(targets, "vector").join(nearest, "target")
        .select(
            F.col("vec_id").alias("query_id"),
            F.posexplode(F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)).alias("place", "found"),
        )
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")
    )
