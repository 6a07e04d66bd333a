"""Rankings of users and recent high-value activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_mean, money_sum, total
from ledgerflow.operators.ordering import global_rank, last_n
from ledgerflow.schemas import HIGH_VALUE_COLUMNS

TOP_USERS = 5
DASHBOARD_POINTS = 50
RETAINED_HIGH_VALUE = 100
EXPORTED_HIGH_VALUE = 10


def total_order() -> list[Column]:
    """Largest total first, NULL totals last; ties by user id in code point
    order (Spark compares strings by UTF-8 bytes), NULL user last."""
    return [F.col("total_amount").desc_nulls_last(), F.col("user_id").asc_nulls_last()]


def top_users(stats: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users with the largest rounded total, ranked 1..k."""
    top = stats.orderBy(*total_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*total_order())).cast("int").alias("rank"),
                      "user_id", "transaction_count", "total_amount", "avg_amount")


def rank_users(stats: DataFrame) -> DataFrame:
    """Every user with its rank by rounded total, largest first."""
    ranked = global_rank(stats.select("user_id", "total_amount"), total_order())
    return ranked.select("rank", "user_id", "total_amount")


def recent(high_value_rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest high-value rows by arrival, with ``position``."""
    return last_n(high_value_rows, n)


def recent_stats(high_value_rows: DataFrame, n: int = DASHBOARD_POINTS) -> DataFrame:
    """Count, exact total and mean, minimum and maximum of the ``n`` latest
    high-value amounts (count 0 and NULLs when there are none)."""
    agg = recent(high_value_rows, n).agg(
        F.count(F.lit(1)).alias("high_value_count"),
        total(F.col("amount")).alias("_total"),
        F.count("amount").alias("_n"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.select(
        F.col("high_value_count").cast("bigint").alias("high_value_count"),
        money_sum(F.col("_total")).alias("total_amount"),
        money_mean(F.col("_total"), F.col("_n")).alias("avg_amount"),
        "min_amount", "max_amount",
    )


def timeline(high_value_rows: DataFrame, n: int = DASHBOARD_POINTS) -> DataFrame:
    """The ``n`` latest high-value amounts indexed from 0 (oldest) for the
    timeline panel; the axis is position, not time."""
    return recent(high_value_rows, n).select(
        (F.col("position") - 1).cast("int").alias("point_index"), "amount")


def recent_high_value(high_value_rows: DataFrame, n: int = RETAINED_HIGH_VALUE) -> DataFrame:
    """The ``n`` latest high-value rows, oldest first, as the feed shows them."""
    return recent(high_value_rows, n).select("position", *HIGH_VALUE_COLUMNS)


def monitor_summary(high_value_rows: DataFrame, stats: DataFrame,
                    retain: int = RETAINED_HIGH_VALUE) -> DataFrame:
    """Retained high-value rows (capped at ``retain``) and users seen."""
    tagged = (high_value_rows.select(F.lit(1).alias("_hv"), F.lit(0).alias("_user"))
              .unionByName(stats.select(F.lit(0).alias("_hv"), F.lit(1).alias("_user"))))
    agg = tagged.agg(F.coalesce(F.sum("_hv"), F.lit(0)).alias("_hv"),
                     F.coalesce(F.sum("_user"), F.lit(0)).alias("_user"))
    return agg.select(F.least(F.col("_hv"), F.lit(retain)).cast("bigint").alias("total_high_value"),
                      F.col("_user").cast("bigint").alias("total_users"))


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put one-row results next to each other in one row (an equi-join on a
    constant key, so no pairs are ever formed beyond that single row)."""
    out = one_row[0].withColumn("_row", F.lit(0))
    for df in one_row[1:]:
        out = out.join(F.broadcast(df.withColumn("_row", F.lit(0))), "_row")
    return out.drop("_row")
