"""Ordering helpers that stay distributed.

* :func:`last_n` keeps the N latest rows with a top-k: each task keeps its
  own N best and one task merges them, so at most N rows per input partition
  ever move.
* :func:`first_n_per_group` filters ``row_number() <= n``; Spark plans it
  with a partial window group limit before the shuffle, so a huge group sends
  only its n best rows per input partition.
* :func:`global_rank` numbers a whole table in sort order without moving it
  into one task: the table is range-partitioned and sorted, each row's
  position inside its partition comes from ``monotonically_increasing_id``,
  and the partition sizes (one row per partition) give each partition its
  starting rank.

Range partitioning samples its input to pick boundaries, and two plans over
the same data can sample differently.  Where one range-partitioned result
feeds two branches (row positions and partition sizes), it is checkpointed
once to the shared checkpoint folder so both branches see the same
partitions, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import ARRIVAL
from ledgerflow.session import work_dir

_LOCAL_BITS = 33


def last_n(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The ``n`` rows latest in ``order_by`` (default ARRIVAL), all if fewer,
    with ``position`` 1..n from oldest to newest."""
    if n is None or n < 0:
        raise ValueError("last_n needs a non-negative row count")
    cols = order_by or ARRIVAL
    latest = df.orderBy(*[F.col(c).desc() for c in cols]).limit(n)
    # At most n rows remain, so one window over them is bounded.
    order = Window.orderBy(*[F.col(c).asc() for c in cols])
    return latest.withColumn("position", F.row_number().over(order).cast("int"))


def first_n_per_group(df: DataFrame, group: list[str], n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by``, with ``position``."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return (df.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= n))


def global_rank(df: DataFrame, order_by: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... in ``order_by`` (a total order) without
    gathering the table in one task."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *order_by)
                         .sortWithinPartitions(*order_by)
                         .withColumn("_id", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("_part", F.shiftrightunsigned(F.col("_id"), _LOCAL_BITS))
              .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is tiny and broadcasting it is safe.
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_part")
            .withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("bigint"))
            .drop("_part", "_local", "_start", "_id"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared
    checkpoint folder and read it from there, so every later use sees exactly
    the same rows and a lost executor never recomputes them.  (An RDD
    checkpoint would compute its input twice, once for the action and once
    for the write, unless it is also cached.)"""
    spark = df.sparkSession
    path = work_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
