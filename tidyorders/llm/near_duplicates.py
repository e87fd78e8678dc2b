"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits: each is the majority vote of that bit over
the XXH64 hashes of the document's word shingles. Two documents are linked when
their fingerprints differ in at most ``radius`` bits, and a group is everything
reachable over links.

How the comparison stays exact without comparing everything with everything:

* Equal fingerprints are one node, found by a partially aggregated ``groupBy``,
  so thousands of copies cost one comparison.
* The fingerprint is cut into ``radius + 1`` bands. Two fingerprints within the
  radius agree on one whole band at least, so only fingerprints with an equal
  band value meet.
* Within a band value, tiles are ordered by population count (the number of one
  bits). Counts further apart than the radius rule a pair out, so tile pairs and
  runs of rows beyond it are skipped. The rest is compared with numpy's
  exclusive-or and bit counts.
* A task returns a spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.store import Steps
from tidyorders.operators.components import connected_components

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
VOTES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit majority fingerprint of one text; 0 for a text without words.

    A text shorter than a shingle counts as one shingle.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())),
        np.uint64,
        len(words) - size + 1,
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[at : at + VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, seed: int) -> DataFrame:
    """One row per document: ``id`` and ``fingerprint`` (a long holding the 64 bits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words, seed) for text in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"]
            )

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInArrow(
        run, "id long, fingerprint long"
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked rows a common label, the smallest of theirs; labels are row numbers."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
        labels = root[labels]


def link_tile(prints: np.ndarray, band: np.ndarray, radius: int) -> np.ndarray:
    """Label the rows of one tile so that linked rows with an equal band value share a label."""
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.lexsort((ones, band))
    prints, band, ones = prints[order], band[order], ones[order]
    labels = np.arange(len(prints))
    left = labels
    for step in range(1, len(prints)):
        left = left[left + step < len(prints)]
        right = left + step
        near = (band[left] == band[right]) & (ones[right] - ones[left] <= radius)
        left = left[near]  # rows further on are further apart still
        if not len(left):
            break
        right = left + step
        linked = np.bitwise_count(prints[left] ^ prints[right]) <= radius
        labels = merge_labels(labels, left[linked], right[linked])
    found = np.empty(len(prints), np.int64)
    found[order] = order[labels]
    return found


def fingerprint_links(classes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Links between the nodes of different fingerprints, as a spanning forest per tile.

    ``classes`` has one row per distinct ``fingerprint`` with its ``node``.
    """
    rows = classes.count()
    bands = radius + 1
    edges = [64 * i // bands for i in range(bands + 1)]
    value = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ]
    banded = classes.select(
        "node", "fingerprint", F.posexplode(F.array(*value)).alias("band", "value")
    )
    # A band value with more rows than a tile is cut by population count, and further by salt.
    crowded = (
        banded.groupBy("band", "value")
        .count()
        .where(F.col("count") > tile_rows)
        .select("band", "value", F.ceil(F.col("count") / (4 * tile_rows)).cast("int").alias("salts"))
    )
    ones = F.bit_count("fingerprint")
    own = ones * F.col("salts") + F.pmod(F.xxhash64("fingerprint"), F.col("salts")).cast("int")
    partners = F.sequence(
        F.greatest(ones - radius, F.lit(0)) * F.col("salts"),
        (F.least(ones + radius, F.lit(64)) + 1) * F.col("salts") - 1,
    )
    groups = max(1, bands * rows // (8 * tile_rows))
    tiled = (
        banded.join(crowded, ["band", "value"], "left")
        .withColumn("own", own)
        .withColumn("partner", F.explode(F.when(F.col("salts").isNull(), F.array(F.lit(-1))).otherwise(partners)))
        .select(
            "node",
            "fingerprint",
            "value",
            "band",
            F.when(F.col("partner") < 0, F.pmod(F.xxhash64("value"), F.lit(groups))).otherwise(F.col("value")).alias("tile"),
            F.when(F.col("partner") < 0, -1).otherwise(F.least("own", "partner")).alias("first"),
            F.when(F.col("partner") < 0, -1).otherwise(F.greatest("own", "partner")).alias("second"),
        )
    )

    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        labels = link_tile(prints, table["value"].to_numpy(), radius)
        other = labels != np.arange(len(labels))
        return pa.table({"node": nodes[other], "other": nodes[labels[other]]})

    return tiled.groupBy("band", "tile", "first", "second").applyInArrow(run, "node long, other long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    seed: int = 42,
    tile_rows: int = 4096,
) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over fingerprints that differ in ``radius`` bits at most.
    Null, empty and blank texts have fingerprint 0 and are linked like any other.
    A row without an id keeps its fingerprint and belongs to no group (null).
    Repeated ids give repeated rows. An empty input gives an empty result. Other
    columns of the input are ignored, whatever their names.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    prints = steps.save(fingerprints(docs, id_col, text_col, shingle_words, seed), "fingerprints")
    classes = steps.save(
        prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")), "classes"
    )
    links = fingerprint_links(classes, radius, tile_rows)
    component = connected_components(links, "node", "other", steps.save)
    grouped = classes.join(component, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(grouped, "fingerprint", "left").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
