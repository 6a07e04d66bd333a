"""Statistics as they stood after each committed micro-batch.

Rows are assigned to the statistics query's committed batches from the
offset log, aggregated per batch and user (partial aggregation absorbs hot
users), and accumulated across batches per user.  The accumulation runs over
one row per user and batch, so its size follows the number of batches, not
the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import PARTS, amount_parts, money_sum
from ledgerflow.operators.batches import USER_STATS_QUERY, committed_ranges, rows_of_query
from ledgerflow.operators.stats import finish_stats, stats_parts

_PART_COLS = ["transaction_count", "amount_count"]


def running_user_parts(transactions: DataFrame, offset_log: DataFrame,
                       query_name: str = USER_STATS_QUERY) -> DataFrame:
    """Per batch and user with rows in that batch: the user's partial sums
    over all rows the query read through that batch."""
    return accumulate(stats_parts(rows_of_query(transactions, offset_log, query_name),
                                  ["batch_id", "user_id"]))


def accumulate(per_batch: DataFrame) -> DataFrame:
    """Partial sums of each user over all batches up to each one, from those of
    single batches."""
    w = (Window.partitionBy("user_id").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    amounts = F.struct(*[F.sum(F.col("amount_total")[part]).over(w).alias(part) for part in PARTS])
    return per_batch.select("batch_id", "user_id", *[F.sum(c).over(w).alias(c) for c in _PART_COLS],
                            amounts.alias("amount_total"))


def user_stats_updates(transactions: DataFrame, offset_log: DataFrame,
                       query_name: str = USER_STATS_QUERY) -> DataFrame:
    """What an update-mode statistics query emits: per batch, the users it
    changed with their running statistics."""
    return finish_stats(running_user_parts(transactions, offset_log, query_name),
                        ["batch_id", "user_id"])


def dashboard_refreshes(transactions: DataFrame, offset_log: DataFrame,
                        query_name: str = USER_STATS_QUERY) -> DataFrame:
    """One dashboard refresh per committed batch of the statistics query:
    active users (NULL is a group), transactions with an id, and the sum of
    the users' rounded totals (NULL while no user has a total)."""
    updates = user_stats_updates(transactions, offset_log, query_name)
    w = Window.partitionBy("user_id").orderBy("batch_id")
    prev_total = F.lag("total_amount").over(w)
    prev_count = F.lag("transaction_count").over(w)
    first_seen = F.lag("batch_id").over(w).isNull()
    now, before = amount_parts(F.col("total_amount")), amount_parts(prev_total)
    deltas = updates.select(
        "batch_id",
        F.when(first_seen, 1).otherwise(0).alias("_new_user"),
        (F.col("transaction_count") - F.coalesce(prev_count, F.lit(0))).alias("_tx"),
        *[(F.coalesce(now[part], F.lit(0)) - F.coalesce(before[part], F.lit(0))).alias(part) for part in PARTS],
        F.when(F.col("total_amount").isNotNull() & prev_total.isNull(), 1).otherwise(0)
        .alias("_with_total"),
    )
    per_batch = deltas.groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in
                                                 ["_new_user", "_tx", "_with_total", *PARTS]])
    batches = (committed_ranges_all(offset_log)
               .filter(F.col("query_name") == F.lit(query_name))
               .select("batch_id").distinct())
    # One row per committed batch: the running sums are over a small table.
    run = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = batches.join(per_batch, "batch_id", "left").na.fill(0)
    totals = filled.select(
        "batch_id",
        F.sum("_new_user").over(run).cast("bigint").alias("active_users"),
        F.sum("_tx").over(run).cast("bigint").alias("total_transactions"),
        F.struct(*[F.sum(part).over(run).alias(part) for part in PARTS[:2]],
                 F.nullif(F.sum("large").over(run), F.lit(0.0)).alias("large")).alias("_total"),
        F.sum("_with_total").over(run).alias("_with_total"),
    )
    return totals.select("batch_id", "active_users", "total_transactions",
                         F.when(F.col("_with_total") > 0, money_sum(F.col("_total")))
                         .alias("total_amount"))


def committed_ranges_all(offset_log: DataFrame) -> DataFrame:
    """Committed batches, including empty ones."""
    return offset_log.filter(F.col("committed_at").isNotNull()).select("query_name", "batch_id")


__all__ = ["running_user_parts", "user_stats_updates", "dashboard_refreshes",
           "committed_ranges", "committed_ranges_all"]
