"""Whitening of embeddings: decorrelated components of variance one.

Equal vectors are grouped first, so each distinct one is fitted and whitened
once, however often it occurs.  The covariance is a sum of matrix products of
centred vectors, one for each task; only sums of the size of the covariance
reach Spark's driver, which finds the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import as_matrix
from ledgerflow.operators.ordering import materialize

LARGEST = 2 ** 31


def whiten(vectors: DataFrame, components: int = 4, by_count: bool = False) -> DataFrame:
    """For every row its ``vec_id``, ``deviation`` (the exact squared distance
    of n * x from the sum of the fitted vectors) and ``whitened`` (its values on
    the leading ``components``), and for the whole fit ``n``, ``explained`` (each
    component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened values is from the identity).

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers.  The fit
    counts each distinct vector once or, with ``by_count``, as often as it occurs.
    Rows without a vector, or with a null component, are left out; rows without
    an id stay.  Repeated rows stay and get equal values.  Shorter vectors are
    filled up with zeros, and components beyond 2 ** 31 are held there.
    Components without variance do not exist, so a table of equal vectors has
    none.  An empty table gives no rows."""
    rows = (vectors.filter(F.forall("x", lambda c: c.isNotNull()))
            .select("vec_id", F.transform("x", lambda c: F.greatest(
                F.least(c.cast("bigint"), F.lit(LARGEST)), F.lit(-LARGEST))).alias("x")))
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("bigint")
    distinct = materialize(rows.groupBy("x").agg(weight.alias("weight")))
    n, total = _totals(distinct)
    variance, directions = np.linalg.eigh(_covariance(distinct, n, np.array([t / n for t in total])))
    kept = [c for c in reversed(range(len(total))) if variance[c] > variance[-1] * len(total) * 1e-15][:components]
    scaled = directions[:, kept] / np.sqrt(variance[kept])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(0), len(total))
            values = (x - np.array([t / n for t in total])) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _deviation(x, n, total), pa.ListArray.from_arrays(ends, values.ravel())],
                names=["x", "weight", "deviation", "whitened"])

    done = materialize(distinct.mapInArrow(
        project, "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"))
    values = done.select(F.col("whitened").alias("x"), "weight")
    error = np.abs(_covariance(values, n, np.array(_totals(values)[1]) / n) - np.eye(len(kept))).max(initial=0)
    # One row for each distinct vector, so only its own rows can be many; adaptive
    # execution splits those.
    return rows.join(done, "x").select(
        "vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(variance[c] / variance.sum())) for c in kept]).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def _totals(weighted: DataFrame) -> tuple[int, list]:
    """The sum of weights, 1 at least, and the weighted sum of each component."""
    whole = weighted.schema["x"].dataType.elementType.typeName() == "long"

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch.column(1).to_numpy()
            sums = weight @ as_matrix(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(sums), dtype=np.int32)),
                                              pa.array([weight.sum().astype(sums.dtype), *sums])], names=["place", "total"])

    parts = weighted.select("x", "weight").mapInArrow(add, "place int, total " + ("long" if whole else "double"))
    total = F.sum(F.col("total").cast("decimal(38,0)" if whole else "double"))
    sums = dict(parts.groupBy("place").agg(total).collect())  # one for each component
    kind = int if whole else float
    return max(int(sums.pop(-1, 0)), 1), [kind(sums[place]) for place in sorted(sums)]


def _covariance(weighted: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The weighted covariance with divisor ``n``: each task multiplies its
    centred vectors and sends one triangle of sums."""
    lower = np.tril_indices(len(mean))

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = as_matrix(batch.column(0), len(mean)) - mean
            sums += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(lower[0]))), pa.array(sums[lower])],
                                         names=["place", "total"])

    parts = weighted.select("x", "weight").mapInArrow(multiply, "place long, total double")
    result = np.zeros((len(mean), len(mean)))
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():  # the size of the covariance
        i, j = lower[0][place], lower[1][place]
        result[i, j] = result[j, i] = total / n
    return result


def _deviation(x: np.ndarray, n: int, total: list[int]) -> pa.Array:
    """The sum over components of (n * x - total) squared, exact."""
    reach = (n * int(np.abs(x).max(initial=0)) + max(map(abs, total), default=0)) ** 2 * max(len(total), 1)
    kind = np.int64 if reach < 2 ** 63 else object
    apart = x.astype(kind) * n - np.array(total, kind)
    return pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0)) if kind is np.int64 else pa.array(
        (apart * apart).sum(1).tolist(), pa.decimal128(38, 0))
