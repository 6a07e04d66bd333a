"""Approximate and sampled views for traffic too large to count exactly.

All are mergeable aggregates (HyperLogLog++ sketches, quantile sketches,
counts) that Spark combines partially on the map side, so hot users and hot
hours are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import hour_of_ntz
from ledgerflow.operators.ranking import side_by_side

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 1_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_users_hourly(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per hour of transaction time: estimated distinct non-NULL user ids."""
    rows = (transactions.filter(F.col("transaction_timestamp").isNotNull())
            .withColumn("hour", hour_of_ntz(F.col("transaction_timestamp"))))
    return rows.groupBy("hour").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))


def approx_amount_percentiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per user: approximate 50th, 90th and 99th percentile of valid amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = (transactions.filter(F.col("amount").isNotNull())
           .groupBy("user_id").agg(q.alias("_q")))
    return out.select("user_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitters(transactions: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Users sending at least ``share`` of all transaction records, with
    their record counts.  Per-user counts are an exact partial aggregate (its
    output is one row per user), so the counts carry no error at all."""
    per_user = (transactions.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_records")))
    total = transactions.agg(F.count(F.lit(1)).alias("_total"))
    return (side_by_side(per_user, total)
            .filter(F.col("approx_records") >= F.lit(share) * F.col("_total"))
            .select("user_id", F.col("approx_records").cast("bigint")))


def sample_transactions(transactions: DataFrame, fraction: float = SAMPLE_FRACTION,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Each topic record kept with probability ``fraction``, by a hash of the
    seed and its position: the same records however the input is stored.
    Copies of one record are kept or left together."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(1_000_000))
    return transactions.filter(drawn < F.lit(round(fraction * 1_000_000)))
