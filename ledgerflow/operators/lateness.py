"""What a watermark would cost: rows that a windowed stream drops as too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import merged, money_sum, total
from ledgerflow.functions.times import MICROS_PER_SECOND, ntz_micros, window_start_ntz
from ledgerflow.operators.batches import USER_STATS_QUERY, rows_of_query
from ledgerflow.operators.ordering import materialize

DELAYS = (0, 10, 60, 360, 1440, 2880)
WINDOW_SECONDS = 600


def watermark_losses(transactions: DataFrame, offset_log: DataFrame, delays: tuple[int, ...] = DELAYS,
                     query_name: str = USER_STATS_QUERY) -> DataFrame:
    """For each possible delay in minutes: the rows that windows of ten minutes would
    have lost in the logged batches, their money, and the windows that lose a row.

    Before a batch, the watermark is the latest transaction time of the batches before
    it, minus the delay.  A row is lost if its window had ended by then.  So each row
    has a longest delay that still loses it, and all delays are judged in one pass.

    The rows are stored with their batches, since the watermarks need all of them
    before the first can be judged; so messages are parsed once."""
    timed = transactions.filter(F.col("transaction_timestamp").isNotNull())
    rows = materialize(rows_of_query(
        timed.select("topic", "partition", "offset", "user_id", "amount", "transaction_timestamp"),
        offset_log, query_name).select("batch_id", "user_id", "amount", "transaction_timestamp"))
    latest = rows.groupBy("batch_id").agg(F.max("transaction_timestamp").alias("latest"))
    # One row for each batch of the log, so a single window can hold them.
    before = latest.select("batch_id", F.max("latest").over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    start = window_start_ntz(F.col("transaction_timestamp"), WINDOW_SECONDS)
    ended = ntz_micros(start) + WINDOW_SECONDS * MICROS_PER_SECOND
    minute = 60 * MICROS_PER_SECOND
    lost = (rows.join(before, "batch_id").withColumn("start", start)
            .withColumn("longest", ntz_micros(F.col("before")) - ended)
            .withColumn("delay_minutes", F.explode(F.filter(
                F.array(*[F.lit(d) for d in delays]), lambda d: d.cast("bigint") * minute <= F.col("longest")))))
    windows = lost.groupBy("delay_minutes", "user_id", "start").agg(
        F.count(F.lit(1)).alias("dropped"), total(F.col("amount")).alias("amounts"))
    losses = windows.groupBy("delay_minutes").agg(
        F.sum("dropped").alias("dropped"), merged(F.col("amounts")).alias("amounts"),
        F.count(F.lit(1)).alias("damaged_windows"))
    every = transactions.sparkSession.createDataFrame([(d,) for d in sorted(set(delays))], "delay_minutes int")
    return every.join(losses, "delay_minutes", "left").select(
        "delay_minutes", F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce(money_sum(F.col("amounts")), F.lit(0.0)).alias("dropped_amount"),
        F.coalesce("damaged_windows", F.lit(0)).cast("bigint").alias("damaged_windows"))
