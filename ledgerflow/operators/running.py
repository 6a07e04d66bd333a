"""Running totals and previous rows per key, safe for hot keys.

A window partitioned by user would move each user's whole history into one
task; one user may send a third of all traffic.  Instead the rows are
range-partitioned on (key, order), which cuts a hot key into contiguous
chunks spread over many tasks.  Each chunk computes its local running sums,
the chunk totals (one row per key and chunk) are prefix-summed per key, and
each row adds the total of the key's earlier chunks.  The chunked rows are
checkpointed once so the local sums and the chunk totals use the same chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import PARTS, amount_parts, money_sum
from ledgerflow.operators.ordering import materialize
from ledgerflow.schemas import ARRIVAL


def running_sum(df: DataFrame, key: str, order_by: list[str], values: list[str],
                partitions: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to and
    including this one in ``order_by`` (ties in order broken arbitrarily);
    NULL until there is a value."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key)] + [F.col(c) for c in order_by]
    # Chunks are assigned once: both branches below must agree on them.
    chunked = materialize(df.repartitionByRange(n_parts, *order)
                          .withColumn("_chunk", F.spark_partition_id()))
    local_w = (Window.partitionBy(key, "_chunk").orderBy(*[F.col(c) for c in order_by])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumns({v: F.sum(v).over(local_w) for v in values})
    chunk_totals = chunked.groupBy(key, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
    # One row per key and chunk: a key spans at most the partition count.
    before_w = (Window.partitionBy(key).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = chunk_totals.select(key, "_chunk", *[F.sum(v).over(before_w).alias(f"_{v}") for v in values])
    both = {v: F.coalesce(F.col(v) + F.col(f"_{v}"), F.col(v), F.col(f"_{v}")) for v in values}
    return local.join(carried, [key, "_chunk"]).withColumns(both).drop("_chunk", *[f"_{v}" for v in values])


def with_previous(df: DataFrame, key: str, order_by: list[str], values: list[str],
                  name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``name``: a struct of the ``values`` of the key's row before this one in
    ``order_by``; NULL for the first.  Rows equal in key and order stand in any order.

    A chunk's first row continues the key of the chunk before it, so it takes the
    last row of that chunk if it has the same key."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [key, *order_by]
    chunked = materialize(df.repartitionByRange(n_parts, *order).withColumn("_chunk", F.spark_partition_id()))
    local = F.lag(F.struct(*values)).over(Window.partitionBy(key, "_chunk").orderBy(*order_by))
    # One row per chunk, so the window is small and the broadcast is safe.
    ends = chunked.groupBy("_chunk").agg(F.max(F.struct(
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], F.struct(*values).alias("values"))).alias("_end"))
    before = ends.select("_chunk", F.lag("_end").over(Window.orderBy("_chunk")).alias("_carry"))
    carried = F.when(F.col("_carry.k0").eqNullSafe(F.col(key)), F.col("_carry.values"))
    return (chunked.withColumn(name, local).join(F.broadcast(before), "_chunk")
            .withColumn(name, F.coalesce(F.col(name), carried)).drop("_chunk", "_carry"))


def running_user_total(transactions: DataFrame) -> DataFrame:
    """For each transaction with a user and a valid amount: the user's exact
    cumulative spend up to and including it, in arrival order."""
    rows = (transactions.filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
            .select("partition", "offset", "kafka_timestamp", "user_id", "amount")
            .withColumns(amount_parts(F.col("amount"))))
    summed = running_sum(rows, "user_id", ARRIVAL, PARTS)
    return summed.select("partition", "offset", "user_id", "amount",
                         money_sum(F.struct(*PARTS)).alias("running_total"))
