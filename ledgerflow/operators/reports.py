"""Report tables: alert and statistics text, spending segments, windowed
spend and the dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.formatting import alert_line, stats_line
from ledgerflow.functions.money import money_sum, total
from ledgerflow.functions.times import window_start_ntz
from ledgerflow.operators.ranking import recent_stats, side_by_side, timeline
from ledgerflow.operators.stats import high_value_share, overall_totals

WINDOW_SECONDS = 600


def alert_lines(high_value_rows: DataFrame) -> DataFrame:
    """One alert line per high-value row, with its partition and offset."""
    return high_value_rows.select(
        "partition", "offset",
        alert_line(F.col("transaction_id"), F.col("user_id"), F.col("amount")).alias("line"))


def stats_lines(stats: DataFrame) -> DataFrame:
    """One statistics line per user."""
    return stats.select("user_id", stats_line(F.col("user_id"), F.col("transaction_count"),
                                              F.col("total_amount"), F.col("avg_amount"))
                        .alias("line"))


def windowed_user_spend(transactions: DataFrame, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per user and tumbling window of transaction time (aligned to
    midnight): transactions with an id and the exact total of valid amounts.
    Works on a table or, in update mode, on a stream (no row is dropped for
    lateness)."""
    rows = (transactions.filter(F.col("transaction_timestamp").isNotNull())
            .withColumn("window_start", window_start_ntz(F.col("transaction_timestamp"),
                                                         width_seconds)))
    out = rows.groupBy("user_id", "window_start").agg(
        F.count("transaction_id").alias("transaction_count"),
        total(F.col("amount")).alias("_total"))
    return out.select("user_id", "window_start", F.col("transaction_count").cast("bigint"),
                      money_sum(F.col("_total")).alias("total_amount"))


# Spending segments: activity by transaction count, ticket size by mean
# amount, and high-value share.
ACTIVITY_BANDS = [(1, "one-off"), (10, "occasional"), (100, "regular")]
TICKET_BANDS = [(50.0, "small"), (200.0, "medium")]
HIGH_VALUE_SHARE_FOR_PREMIUM = 0.5


def user_spend_segments(stats: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user: activity band (one-off, occasional, regular, frequent),
    ticket band (small, medium, large; unknown without valid amounts),
    high-value share, and a segment label combining them (``premium`` when
    most valid amounts are high-value)."""
    share = high_value_share(transactions).select("user_id", "share", "high_value_count")
    joined = stats.alias("s").join(share.alias("h"),
                                   F.col("s.user_id").eqNullSafe(F.col("h.user_id")), "left")
    count = F.col("s.transaction_count")
    activity = F.lit("frequent")
    for bound, label in reversed(ACTIVITY_BANDS):
        activity = F.when(count <= bound, F.lit(label)).otherwise(activity)
    mean = F.col("s.avg_amount")
    ticket = F.when(mean.isNull(), F.lit("unknown"))
    for bound, label in TICKET_BANDS:
        ticket = ticket.when(mean < bound, F.lit(label))
    ticket = ticket.otherwise(F.lit("large"))
    share_col = F.col("h.share")
    segment = F.when(share_col > F.lit(HIGH_VALUE_SHARE_FOR_PREMIUM), F.lit("premium")).otherwise(
        F.concat_ws("-", activity, ticket))
    return joined.select(F.col("s.user_id").alias("user_id"),
                         count.alias("transaction_count"), mean.alias("avg_amount"),
                         share_col.alias("high_value_share"), activity.alias("activity"),
                         ticket.alias("ticket"), segment.alias("segment"))


def dashboard_summary(stats: DataFrame, high_value_rows: DataFrame,
                      batches_processed: DataFrame, n: int = 50) -> DataFrame:
    """The summary panel: overall totals, statistics of the ``n`` latest
    high-value amounts, and statistics refreshes processed."""
    totals = overall_totals(stats)
    recent = recent_stats(high_value_rows, n).select(
        F.col("high_value_count").alias("recent_count"),
        F.col("total_amount").alias("recent_total"),
        F.col("avg_amount").alias("recent_avg"),
        F.col("min_amount").alias("recent_min"),
        F.col("max_amount").alias("recent_max"))
    refreshes = batches_processed.agg(
        F.coalesce(F.sum("batches_processed"), F.lit(0)).cast("bigint").alias("batches_processed"))
    return side_by_side(totals, recent, refreshes)


def dashboard_tables(stats: DataFrame, high_value_rows: DataFrame,
                     batches_processed: DataFrame, n: int = 50) -> dict[str, DataFrame]:
    """Data for the dashboard panels: timeline, per-user count, total and
    mean series, and the summary."""
    return {
        "timeline": timeline(high_value_rows, n),
        "user_counts": stats.select("user_id", "transaction_count"),
        "user_totals": stats.select("user_id", "total_amount"),
        "user_means": stats.select("user_id", "avg_amount"),
        "summary": dashboard_summary(stats, high_value_rows, batches_processed, n),
    }
