"""Per-user statistics and summaries built on them.

Aggregations group by the user id as received (exact text, NULL is a group
of its own).  Spark aggregates partially before the shuffle, so a user with a
large share of the traffic is combined on the map side and never lands whole
in one task.  Totals and means are exact and rounded once, half away from zero
to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import PARTS, amount_parts, money_mean, money_sum, total
from ledgerflow.functions.times import hour_of_instant
from ledgerflow.operators.ordering import materialize

STATS_COLUMNS = ["user_id", "transaction_count", "total_amount", "avg_amount"]


def stats_parts(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mergeable per-group partial sums: ``transaction_count`` (non-NULL ids),
    ``amount_total`` (sum of valid amounts) and ``amount_count``."""
    keys = keys or ["user_id"]
    # Split into columns first, each amount is converted once and not once per sum.
    return rows.withColumns(amount_parts(F.col("amount"))).groupBy(*keys).agg(
        F.count("transaction_id").alias("transaction_count"),
        F.struct(*[F.sum(part).alias(part) for part in PARTS]).alias("amount_total"),
        F.count("amount").alias("amount_count"),
    )


def finish_stats(parts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rounded statistics from partial sums."""
    keys = keys or ["user_id"]
    return parts.select(
        *keys,
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        money_sum(F.col("amount_total")).alias("total_amount"),
        money_mean(F.col("amount_total"), F.col("amount_count")).alias("avg_amount"),
    )


def user_stats(transactions: DataFrame) -> DataFrame:
    """Per-user ``transaction_count`` (rows with an id), ``total_amount`` and
    ``avg_amount`` (of valid amounts; NULL when there are none).  Works on a
    table or, in complete or update mode, on a stream."""
    return finish_stats(stats_parts(transactions))


def partition_hour_user_stats(transactions: DataFrame) -> DataFrame:
    """Per topic partition, arrival hour (UTC) and user: ``messages`` (records,
    repeats included), the user's statistics over those records, and
    ``share_of_messages``, the user's fraction of all records that partition
    received in that hour.  A producer flooding one partition shows up as a
    user with a large share.

    The per-group partial sums combine on the map side.  The partition-hour
    totals have one row per partition and hour, so adaptive execution can
    broadcast them for the join back when they fit.
    """
    keys = ["partition", "hour", "user_id"]
    rows = transactions.withColumn("hour", hour_of_instant(F.col("kafka_timestamp")))
    parts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("transaction_id").alias("transaction_count"),
        total(F.col("amount")).alias("amount_total"),
        F.count("amount").alias("amount_count"))
    # Counting records needs only their position and arrival time, so this
    # branch reads two columns and skips the payload parse.
    totals = (rows.groupBy("partition", "hour").agg(F.count(F.lit(1)).alias("_all"))
              .withColumnRenamed("partition", "_p").withColumnRenamed("hour", "_h"))
    # Null-safe keys: no record is dropped for a missing partition or time.
    joined = parts.join(totals, parts["partition"].eqNullSafe(totals["_p"])
                        & parts["hour"].eqNullSafe(totals["_h"]))
    return joined.select(
        *keys,
        F.col("messages").cast("bigint").alias("messages"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        money_sum(F.col("amount_total")).alias("total_amount"),
        money_mean(F.col("amount_total"), F.col("amount_count")).alias("avg_amount"),
        (F.col("messages") / F.col("_all")).alias("share_of_messages"),
    )


def overall_totals(stats: DataFrame) -> DataFrame:
    """One row from per-user statistics: active users (the NULL group counts),
    total transactions, the sum of the rounded user totals, and that sum per
    transaction.  Zeros on empty input."""
    agg = stats.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("total_transactions"),
        total(F.col("total_amount")).alias("_total"),
    )
    return agg.select(
        F.col("active_users").cast("bigint").alias("active_users"),
        "total_transactions",
        F.coalesce(money_sum(F.col("_total")), F.lit(0.0)).alias("total_amount"),
        F.coalesce(money_mean(F.col("_total"), F.col("total_transactions")),
                   F.lit(0.0)).alias("avg_per_transaction"),
    )


def high_value_share(transactions: DataFrame, threshold: float = 200) -> DataFrame:
    """Per user: valid amounts, how many exceed the threshold, their share of
    the valid amounts, and their exact total."""
    over = F.col("amount") > F.lit(threshold)
    agg = transactions.groupBy("user_id").agg(
        F.count("amount").alias("valid_amounts"),
        F.count(F.when(over, True)).alias("high_value_count"),
        total(F.when(over, F.col("amount"))).alias("_total"),
    )
    return agg.select(
        "user_id", "valid_amounts", "high_value_count",
        F.when(F.col("valid_amounts") > 0,
               F.col("high_value_count") / F.col("valid_amounts")).alias("share"),
        money_sum(F.col("_total")).alias("high_value_total"),
    )


def user_activity_span(transactions: DataFrame) -> DataFrame:
    """Per user: first and last transaction time, first and last arrival."""
    return transactions.groupBy("user_id").agg(
        F.min("transaction_timestamp").alias("first_event"),
        F.max("transaction_timestamp").alias("last_event"),
        F.min("kafka_timestamp").alias("first_arrival"),
        F.max("kafka_timestamp").alias("last_arrival"),
    )


def amount_outliers(transactions: DataFrame, sigmas: int = 3, min_rows: int = 10) -> DataFrame:
    """Rows whose amount is more than ``sigmas`` population standard
    deviations above their user's mean (users with fewer than ``min_rows``
    valid rows, or no spread, are skipped), with the z-score.

    An amount can lie exactly on the limit, like the odd one of ten, so the
    test is decided on exact sums (n, sum a, sum a^2) in millionths:
    ``n*a - sum a > 0`` and ``(n*a - sum a)^2 > sigmas^2 * (n * sum a^2 - (sum a)^2)``.
    Where these do not fit 38 digits, or an amount has more than six decimals,
    doubles decide, and what lies within a billionth of the limit is on it.  The
    per-user sums are a small aggregate joined back on the user id; adaptive
    execution broadcasts it when it is small and splits a hot user's rows across
    tasks otherwise.  Both sides need every row, so the four columns they use are
    stored once in the checkpoint folder and the transactions are read and parsed
    only for that.
    """
    whole = "decimal(38,0)"
    rows = materialize(transactions.filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
                       .select("partition", "offset", "user_id", "amount"))
    fits = F.abs(F.col("amount")) < F.lit(1e12)
    millionths = F.when(fits, F.col("amount")).cast("decimal(32,20)") * 1_000_000
    unit = F.when(F.col("_millionths") == F.col("_floor"), F.col("_floor")).cast("decimal(18,0)")
    scaled = F.col("amount") * F.lit(1e-160)  # amounts whose squares are not finite
    rows = (rows.withColumn("_millionths", millionths).withColumn("_floor", F.floor("_millionths"))
            .withColumn("_u", unit).drop("_millionths", "_floor"))
    moments = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).cast(whole).alias("_n"), F.count("_u").alias("_exact"),
        F.try_sum(F.col("_u")).cast(whole).alias("_s1"), F.try_sum(F.col("_u") * F.col("_u")).alias("_s2"),
        F.avg("amount").alias("_mean"), F.stddev_pop("amount").alias("_sd"),
        F.avg(scaled).alias("_mean_scaled"), F.stddev_pop(scaled).alias("_sd_scaled"),
        F.min("amount").alias("_least"), F.max("amount").alias("_most"))
    spread = F.try_subtract(F.try_multiply("_n", "_s2"), F.try_multiply("_s1", "_s1"))
    moments = (moments.filter((F.col("_n") >= min_rows) & (F.col("_least") < F.col("_most")))
               .withColumn("_d", F.when(F.col("_exact") == F.col("_n"), spread)))
    joined = rows.join(moments, "user_id")
    lead = F.try_subtract(F.try_multiply("_n", F.col("_u").cast(whole)), F.col("_s1"))
    limit = F.try_multiply(F.lit(sigmas * sigmas).cast(whole), F.col("_d"))
    rough = (F.when(F.col("_sd") < F.lit(float("inf")), F.try_divide(F.col("amount") - F.col("_mean"), "_sd"))
             .otherwise(F.try_divide(scaled - F.col("_mean_scaled"), "_sd_scaled")))
    above = F.coalesce((lead > 0) & (F.try_multiply(lead, lead) > limit), rough > sigmas + 1e-9)
    z = F.coalesce(lead.cast("double") / F.sqrt(F.col("_d").cast("double")), rough)
    return joined.filter(above).select("partition", "offset", "user_id", "amount", z.alias("z"))
