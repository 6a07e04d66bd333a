"""Exact top-k search over vectors by distributed histogram selection.

Queries and candidates are packed in blocks, and each pair of blocks is scored
by one matrix product.  The scores are never stored.  Instead, every pass counts
them in a histogram for each query, finds the bin that holds the k-th highest
score of the whole table, and the next pass divides that bin.  After two or
three passes the k-th value itself is known; the last pass keeps what lies above
it and the ties with the smallest ids.

A task sends at most k counts for each query and pass, because lower bins cannot
hold the k-th value once the task has seen k scores above them.  No partition
therefore depends on how scores are spread, however many vectors are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import as_matrix
from ledgerflow.operators.ordering import materialize

BINS = 2048
QUERIES = 1024
ROWS = 4096
BROADCAST_BYTES = 64 << 20
#: Below every score, and below that, for pairs that do not count.
LOWEST, EXCLUDED = -2 ** 62, -2 ** 63
BLOCK = "ids binary, x binary, largest double"


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    candidates with the highest inner product for each query, ties to the
    smaller id; of all candidates if there are fewer.

    Both tables have ``vec_id`` and ``x``, an array of whole numbers; further
    columns are ignored.  Rows without an id or a vector, or with a null
    component, take no part, and a query never finds rows with its own id.
    Repeated query rows are each answered, and repeated candidates each count.
    Missing components of shorter vectors are zero.  Components so large that a
    score would not fit 64 bits are held at the largest that does.  Without
    queries or candidates the result is empty."""
    spark = queries.sparkSession
    queries, candidates = (
        rows.filter(F.col("vec_id").isNotNull() & F.forall("x", lambda c: c.isNotNull()))
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("x").cast("array<bigint>").alias("x"))
        for rows in (queries, candidates))
    blocks = -(-queries.count() // QUERIES)
    stored = materialize(candidates.mapInArrow(_pack(ROWS), BLOCK))
    # Each partition is one block, so blocks are numbered without gaps.
    asked = materialize(queries.repartition(max(blocks, 1)).mapInArrow(_pack(None), BLOCK)
                        .withColumn("block", F.spark_partition_id()))
    size, reach = asked.agg(F.sum(F.octet_length("x")), F.max("largest")).first()
    largest = stored.agg(F.max("largest")).first()[0]
    # Whole powers of two, so that every pass ends on a whole width.
    bits = max(int(reach or 1), 1).bit_length() + max(int(largest or 1), 1).bit_length() + 1
    small = (size or 0) <= BROADCAST_BYTES
    slices = 1 if small else int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = stored.select(
        F.col("ids").alias("c_ids"), F.col("x").alias("c_x"),
        F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"),
        F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int").alias("slice"))

    def cells(state: DataFrame | None) -> DataFrame:
        """Every block of candidates beside every block of queries."""
        known = (asked.join(state, "block", "left") if state else
                 asked.select("*", *[F.lit(None).cast("array<bigint>").alias(c) for c in ("place", "low", "need")]))
        sides = known.select("block", "ids", "x", "place", "low", "need",
                             F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        return (stored.join(F.broadcast(sides) if small else sides, ["block", "slice"])
                .select("block", "ids", "x", "place", "low", "need", "c_ids", "c_x"))

    state, width = None, bits
    while width:
        step = min(width, BINS.bit_length() - 1)
        width -= step
        start = -(1 << (bits - 1)) if state is None else None
        counts = cells(state).mapInArrow(_count(k, start, width, 1 << step),
                                         "block int, place int, low long, need long, bin long, n long")
        state = materialize(_narrow(counts, width))
    found = cells(state).mapInArrow(_select(k), "block int, place int, query_id long, vec_id long, score long")
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _narrow(counts: DataFrame, width: int) -> DataFrame:
    """For each block of queries, the bin that holds the wanted score of each
    query, and how many scores are wanted from it.  Queries with fewer scores
    than wanted are left out."""
    keys = ["block", "place", "low", "need"]
    above = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc("bin")))
    bins = counts.groupBy(*keys, "bin").agg(F.sum("n").alias("n")).withColumn("above", above)
    holding = bins.filter("above >= need and above - n < need").select(
        "block", F.struct(F.col("place").cast("bigint").alias("place"),
                          (F.col("low") + F.col("bin") * F.lit(1 << width)).alias("low"),
                          (F.col("need") - F.col("above") + F.col("n")).alias("need")).alias("one"))
    # One entry for each query of a block at most.
    return (holding.groupBy("block").agg(F.collect_list("one").alias("all"))
            .select("block", *[F.col(f"all.{c}").alias(c) for c in ("place", "low", "need")]))


def _pack(most: int | None) -> Callable:
    """Packs rows in blocks of ``most``, or each partition in one."""
    def block(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        held = int((2 ** 62 / max(x.shape[1], 1)) ** 0.5) - 1
        x = np.clip(x[order], -held, held)
        largest = np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0))
        return pa.RecordBatch.from_pydict({"ids": [ids[order].tobytes()], "x": [x.tobytes()], "largest": [largest]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in batches:
            ids, x = batch.column(0).to_numpy(), batch.column(1)
            if most is None and len(ids):
                kept.append((ids, x))
            for at in range(0, len(ids) if most else 0, most or 1):
                yield block(ids[at:at + most], as_matrix(x.slice(at, most)))
        if kept:
            yield block(np.concatenate([ids for ids, _ in kept]), as_matrix(pa.concat_arrays([x for _, x in kept])))
    return run


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``, in the
    fastest type that holds every partial sum."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    reach = np.prod([np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0)) + 1 for m in (a, b)])
    kind = np.float32 if reach < 2 ** 24 else np.float64 if reach < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _scored(batches: Iterable[pa.RecordBatch], k: int, start: int | None):
    """For each cell: the block's number, both id lists, the range in which each
    query's wanted score lies and how many it wants from there, and all scores,
    candidates by queries."""
    for batch in batches:
        for row in range(batch.num_rows):
            number, ids, x, place, low, need, c_ids, c_x = (column[row] for column in batch.columns)
            ids, c_ids = (np.frombuffer(v.as_buffer(), np.int64) for v in (ids, c_ids))
            x, c_x = (np.frombuffer(v.as_buffer(), np.int64).reshape(len(i), -1) for v, i in ((x, ids), (c_x, c_ids)))
            lows = np.full(len(ids), LOWEST if start is None else start)
            needs = np.full(len(ids), k)
            if place.is_valid:
                at = place.values.to_numpy()
                lows[at], needs[at] = low.values.to_numpy(), need.values.to_numpy()
            scores = _inner(c_x, x)
            first, last = np.searchsorted(ids, c_ids, "left"), np.searchsorted(ids, c_ids, "right")
            for own in np.nonzero(last > first)[0]:
                scores[own, first[own]:last[own]] = EXCLUDED
            yield number.as_py(), ids, c_ids, lows, needs, scores


def _count(k: int, start: int | None, width: int, bins: int) -> Callable:
    """Counts scores in bins of 2 ** ``width`` from each query's ``low`` on."""
    def counted(number, lows, needs, counts) -> pa.RecordBatch:
        above = counts[:, ::-1].cumsum(1)[:, ::-1]
        place, at = np.nonzero((counts > 0) & (above - counts < needs[:, None]))
        columns = [np.full(len(place), number, np.int32), place.astype(np.int32), lows[place], needs[place], at,
                   counts[place, at].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          names=["block", "place", "low", "need", "bin", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple] = {}
        for number, ids, _, lows, needs, scores in _scored(batches, k, start):
            if number not in open_blocks:
                if len(open_blocks) == 16:
                    oldest = next(iter(open_blocks))
                    yield counted(oldest, *open_blocks.pop(oldest))
                open_blocks[number] = (lows, needs, np.zeros((len(ids), bins), np.int32))
            at = np.where(scores >= lows, (scores - lows) >> width, bins)
            row, query = np.nonzero(at < bins)
            counts = open_blocks[number][2]
            counts += np.bincount(query * bins + at[row, query], minlength=counts.size).reshape(counts.shape)
        for number, block in open_blocks.items():
            yield counted(number, *block)
    return run


def _select(k: int) -> Callable:
    """The scores above each query's k-th value, and of those equal to it the
    wanted number with the smallest ids."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, c_ids, lows, needs, scores in _scored(batches, k, None):
            ties = scores == lows  # the rows of a block are sorted by id
            row, place = np.nonzero((scores > lows) | ties & (ties.cumsum(0) <= needs))
            columns = [np.full(len(row), number, np.int32), place.astype(np.int32), ids[place], c_ids[row],
                       scores[row, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             names=["block", "place", "query_id", "vec_id", "score"])
    return run
