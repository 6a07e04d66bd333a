"""Uniform shuffle into shards of exact size.

A random permutation of all rows sends a random number of rows from each
partition to each shard.  Those counts follow a multivariate hypergeometric
law, so they can be drawn first, without looking at the rows: one small matrix
of partitions by shards.  Each partition then permutes its rows, deals them
out by its row of the matrix, and each shard permutes what it has received.
Every assignment of rows to shards of the given sizes is equally likely.

Texts never move: only ids, sizes and checksums are shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.documents import whole_text
from ledgerflow.operators.ordering import global_rank, materialize

_LOCAL_BITS = 33
#: Beside the most likely value, rarer ones do not change a draw.
NEGLIGIBLE = 1e-18


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good.

    Values are weighed from the most likely one outwards, each by its ratio to the
    last, until the weights no longer count.  So nothing is rounded away however
    many items there are, and the cost follows the standard deviation."""
    low, high = max(0, draws - bad), min(good, draws)
    peak = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    values, weights = [peak], [1.0]
    at, weight = peak, 1.0
    while at < high and weight > NEGLIGIBLE:
        weight *= (good - at) * (draws - at) / ((at + 1) * (bad - draws + at + 1))
        at += 1
        values.append(at)
        weights.append(weight)
    at, weight = peak, 1.0
    while at > low and weight > NEGLIGIBLE:
        weight *= at * (bad - draws + at) / ((good - at + 1) * (draws - at + 1))
        at -= 1
        values.append(at)
        weights.append(weight)
    return rng.choices(values, weights)[0]


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each partition, how many of its rows go to each shard.  Columns
    sum to shard sizes that differ by one row at most."""
    rng, total = random.Random(seed), sum(rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for count in rows:
        dealt, open_rows = [], sum(room)
        for k in range(shards):
            open_rows -= room[k]
            taken = hypergeometric(rng, room[k], open_rows, count)
            count -= taken
            dealt.append(taken)
        room = [have - taken for have, taken in zip(room, dealt)]
        matrix.append(dealt)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Every document with its ``size`` (bytes of text plus one),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.
    Null text is empty; repeated rows and rows without an id are rows like
    any other."""
    content = whole_text().cast("binary")
    rows = docs.select("doc_id", (F.octet_length(content) + 1).cast("bigint").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    # A stored random order within each partition; its position is in the id.
    local = materialize(rows.withColumn("_key", F.rand(seed)).sortWithinPartitions("_key")
                        .withColumn("_id", F.monotonically_increasing_id()))
    local = (local.withColumn("_part", F.shiftrightunsigned("_id", _LOCAL_BITS))
             .withColumn("_place", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # One number for each partition of the input.
    counts = sorted(local.groupBy("_part").count().collect())
    if not counts:
        return local.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"),
                            F.lit(0).cast("bigint").alias("slot"))
    matrix = communication_matrix([row[1] for row in counts], shards, seed)
    ends = []
    for (part, _), dealt in zip(counts, matrix):
        ends.append(f"{part}:" + ",".join(str(sum(dealt[:k + 1])) for k in range(shards)))
    deal = (docs.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(ends)), " ")).alias("line"))
            .select(F.split_part("line", F.lit(":"), F.lit(1)).cast("bigint").alias("_part"),
                    F.split(F.split_part("line", F.lit(":"), F.lit(2)), ",").cast("array<bigint>").alias("_ends")))
    sent = (local.join(F.broadcast(deal), "_part")
            .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place"))))
            .select("doc_id", "size", "text_crc32", "shard", F.xxhash64("_id", F.lit(seed)).alias("_again"), "_id"))
    # Ranges of (shard, random key) permute each shard without one task holding it.
    placed = global_rank(sent, [F.col("shard"), F.col("_again"), F.col("_id")], "_rank")
    total = sum(row[1] for row in counts)
    size, longer = divmod(total, shards)
    start = F.col("shard") * size + F.least("shard", F.lit(longer))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("_rank") - 1 - start).cast("bigint").alias("slot"))
