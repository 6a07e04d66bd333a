"""Mixing sources to target weights by fitting a budget of words.

Each source gets a share of the mix by its weight.  Whole copies of a source
fill most of its target; the rest is a subset-sum problem over the number of
documents of each exact length.  Lengths are first taken in proportion, then a
bounded-knapsack program over the small budget that is left picks how many
more of each length fit best.  Which documents of a length are taken follows
from a seeded hash, so reruns agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.documents import any_columns, broadcast_if_small, whole_text
from ledgerflow.operators.ordering import global_rank, materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
COPIES = 2
#: The knapsack program runs over at most this many words.
PROGRAM_BUDGET = 100_000


def word_count(text: str = "text") -> Column:
    """Words between white space: places where one starts."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many items of each length to take so that their lengths sum as
    close to ``budget`` as possible without passing it.

    Taking every length in proportion leaves less than one item of each
    length open; long ones are then filled in until the program's budget is
    reached, and the program fits what is left."""
    total = sum(length * count for length, count in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {length: count * budget // total for length, count in counts.items()}
    left = budget - sum(length * count for length, count in taken.items())
    for length in sorted(counts, reverse=True):
        if left <= PROGRAM_BUDGET:
            break
        more = min(counts[length] - taken[length], (left - PROGRAM_BUDGET) // length + 1 if length else 0)
        more = min(more, left // length if length else 0)
        taken[length] += more
        left -= more * length
    # Reachable sums as bits of one number; each step offers a power of two
    # of one length, so that any count up to the bound can be made.
    steps, reach, within = [], 1, (1 << left + 1) - 1
    for length in sorted(counts):
        free = min(counts[length] - taken[length], left // length if length else 0)
        lot = 1
        while free > 0 and not reach >> left & 1:
            lot = min(lot, free)
            steps.append((length, lot, reach))
            reach |= reach << length * lot & within
            free -= lot
            lot *= 2
    at = reach.bit_length() - 1
    for length, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += lot
            at -= length * lot
    return taken


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: sources by code point, null
    last, weigh 3, 1, 2, repeating, and share 150% of all words.  A target
    stops at twice its source's size, and the excess is shared again."""
    ranked = materialize(global_rank(sizes, [F.col("source").asc_nulls_last()], "place"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", weight.alias("weight"))
    most = F.col("source_size") * COPIES
    budget = SHARE * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Sources above the level of words for each unit of weight are open.
        capped = most <= F.col("weight") * level
        now = weighed.agg(F.sum(F.when(capped, most).otherwise(0)), F.sum(F.when(~capped, F.col("weight"))),
                          F.sum(capped.cast("int"))).first()
        if now[2] == full or not now[1]:
            break
        full, level = now[2], (budget - now[0]) / now[1]
    return weighed.select("source", "source_size",
                          F.least(most.cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Every document with its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``, how often the mix takes
    it (0 to 2).  Documents without words are never taken.  Rows without a
    source form one source; repeated rows count as often as they occur."""
    rows = docs.select("doc_id", "source", word_count().alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    ranked = materialize(global_rank(rows, order))
    # Documents of one source and length lie side by side in the ranking.
    lengths = ranked.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"), F.min("rank").alias("first"))
    lengths = materialize(lengths)
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = materialize(source_targets(sizes))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
        whole = min(COPIES, int(target // total)) if total else 0
        counts = {int(n): int(c) for n, c in zip(group["size"], group.documents) if n > 0}
        more = fit_budget(counts, round(target - whole * total)) if total and whole < COPIES else {}
        return group.assign(whole=whole, more=[more.get(int(n), 0) for n in group["size"]])

    plan = (lengths.join(targets, lengths["source"].eqNullSafe(targets["source"]))
            .select(lengths["source"], "size", "documents", "first", "source_size", "target")
            .groupBy("source").applyInPandas(
                fit, "source string, size bigint, documents bigint, first bigint, source_size bigint, "
                     "target double, whole int, more bigint"))
    plan = materialize(plan).select(F.col("source").alias("_source"), F.col("size").alias("_size"),
                                    "first", "source_size", "target", "whole", "more")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    extra = (F.col("rank") - F.col("first") < F.col("more")).cast("int")
    return (ranked.join(broadcast_if_small(plan, 200_000), same)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).alias("copies")))


@any_columns
def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: the documents, all columns, each as often as taken."""
    # Rows that repeat an id are taken alike.
    taken = materialize(mix_sources(docs, seed).groupBy(F.col("doc_id").alias("_id"))
                        .agg(F.max("copies").alias("_copies")).filter("_copies != 1"))
    found = docs.join(broadcast_if_small(taken), docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    times = F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return found.withColumn("_time", F.explode(times)).select(*[docs[c] for c in docs.columns])
