"""Mix document sources to target weights by fitting subset sums.

Every source gets a budget of words. Whole passes over the source fill as much
of it as they can; the rest is filled by documents chosen so that their lengths
add up to it:

1. Documents are counted by source and exact length.
2. Per source, the budget is spread over the lengths in proportion, which keeps
   the source's own mix of short and long texts. A gap of several documents is
   left, and bounded-knapsack dynamic programming over the lengths left fills it.
3. A seeded hash picks the documents of each length.

Only counts by length ever meet in one task; no group of documents does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyorders.llm.store import Steps

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one length are dealt into as many hash ranges, so that a length
#: that very many documents share is still chosen from in parallel.
RANGES = 256
#: The proportional step leaves a gap of about so many average documents.
GAP_DOCS = 8


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: float, seed: int = 42) -> np.ndarray:
    """How many documents of each length to take so that the taken words come nearest the budget.

    ``lengths`` are distinct and positive. The result is exact whenever some choice
    of the documents left after the proportional step adds up to the gap.
    """
    total = int((lengths * counts).sum())
    if total == 0 or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    random = np.random.default_rng(seed)
    order = np.argsort(lengths, kind="stable")
    share = max(0.0, budget - GAP_DOCS * total / counts.sum()) / total
    # Rounding the running sum, not each length, gives rare lengths their share as well.
    taken = np.zeros(len(lengths), np.int64)
    taken[order] = np.diff(np.floor(np.cumsum(counts[order]) * share + random.random()), prepend=0).astype(np.int64)
    taken = np.minimum(taken, counts)
    gap = int(round(budget)) - int((lengths * taken).sum())
    while gap < 0:
        k = random.choice(np.nonzero(taken)[0])
        taken[k] -= 1
        gap += int(lengths[k])
    return taken + _knapsack(lengths, counts - taken, gap, random.permutation(order))


def _knapsack(lengths: np.ndarray, spare: np.ndarray, gap: int, order: np.ndarray) -> np.ndarray:
    """Spare documents, tried in ``order``, whose lengths add up nearest to the gap; sums over twice the gap are worse than none."""
    chosen = np.zeros(len(lengths), np.int64)
    if gap <= 0:
        return chosen
    reached_by = np.full(2 * gap + 1, -1)
    reached = np.zeros(2 * gap + 1, bool)
    reached[0] = True
    pieces = []
    for k in order:
        left, size = int(min(spare[k], 2 * gap // lengths[k])), 1
        while left and not reached[gap]:
            size = min(size, left)
            words = size * int(lengths[k])
            if words <= 2 * gap:
                new = np.zeros_like(reached)
                new[words:] = reached[: len(reached) - words]
                new &= ~reached
                reached |= new
                reached_by[new] = len(pieces)
                pieces.append((k, size, words))
            left -= size
            size *= 2
    sums = np.nonzero(reached)[0]
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        k, size, words = pieces[reached_by[at]]
        chosen[k] += size
        at -= words
    return chosen


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to ``source`` and ``source_size``, one row per source.

    Sources in order weigh ``weights``, repeating. ``share`` times all words are dealt
    by weight; no source gets more than ``most`` times its own words, and what it
    can't use goes to the others by weight. That is the level at which the capped
    shares add up to the total: sources are capped in the order of their words per
    weight, so a running sum over the sources finds it.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_need = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
        .withColumn("capped", F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("capped")) / F.col("open"))
        # The first source that stays under its cap has the level of all that follow.
        .withColumn("free", F.col("level") * F.col("weight") < F.col("source_size") * most)
        .withColumn("level", F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(everything))
        .withColumn(
            "target",
            F.least(F.col("source_size") * most, F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))),
        )
        .select("source", "source_size", "target")
    )



def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How many words the mix takes from each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target`` (both
    of its source) and ``taken``: the document's size times the number of its copies
    in the mix. Null and empty texts have size 0 and take nothing; a null source is a
    source of its own and the last one. A repeated ``doc_id`` is a document of its own
    each time. The same input, seed and parameters give the same mix.
    """
    steps = Steps(docs.sparkSession, "mixing")
    sized = steps.save(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("pick", F.xxhash64("doc_id", F.lit(seed))),
        "sizes",
    ).withColumn("range", F.shiftrightunsigned("pick", 64 - (RANGES.bit_length() - 1)).cast("int"))
    counted = steps.save(sized.groupBy("source", "size", "range").agg(F.count("*").alias("docs")), "counts")
    lengths = counted.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    targets = steps.save(
        source_targets(
            counted.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, share, most
        ),
        "targets",
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        size, target = group["source_size"].iloc[0], group["target"].iloc[0]
        whole = int(target // size)
        group = group.sort_values("size")
        take = fit_lengths(group["size"].to_numpy(), group["docs"].to_numpy(), target - whole * size, seed)
        return pd.DataFrame({"source": group["source"], "size": group["size"], "whole": whole, "take": take})

    fitted = (
        lengths.where("size > 0")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source")
        .applyInPandas(fit, "source string, size long, whole int, take long")
    )
    # Whole hash ranges are taken until the next one would be too much; that one is ranked.
    ordered = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        counted.withColumn("before", F.coalesce(F.sum("docs").over(ordered), F.lit(0)))
        .alias("c")
        .join(fitted.alias("f"), F.expr("c.source <=> f.source and c.size = f.size"))
        .select(
            "c.source", "c.size", "c.range", "whole",
            F.greatest(F.least(F.col("take") - F.col("before"), F.col("docs")), F.lit(0)).alias("quota"),
        )
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "range").orderBy("pick", "doc_id"))
    taken = (
        sized.withColumn("place", place)
        .alias("d")
        .join(quotas.alias("q"), F.expr("d.source <=> q.source and d.size = q.size and d.range = q.range"), "left")
        .select(
            "doc_id", "d.source", "d.size",
            (F.col("d.size") * F.coalesce(F.col("whole") + (F.col("place") <= F.col("quota")).cast("int"), F.lit(0))).alias("taken"),
        )
    )
    return (
        taken.alias("d")
        .join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
