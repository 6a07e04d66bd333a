"""Hourly summaries of high-value transactions, small enough to keep for years.

A summary holds what can be added to that of other hours: exact counts and sums,
the least and greatest amount, and two sketches, one of the amounts (KLL) and one
of the users (HyperLogLog).  Any span of hours is then answered from its summaries,
without reading a transaction again.  However many records an hour has, its summary
takes at most about 40 KB, and Spark builds it from partial ones on the map side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import merged, money_mean, money_sum, total
from ledgerflow.functions.times import hour_of_instant
from ledgerflow.schemas import HOUR_SUMMARY

#: The median's rank is off by less than 0.4% of the rows in 99 of 100 spans.
AMOUNT_SKETCH_SIZE = 800
#: 2^14 registers: a standard error of 0.8% in the number of users.
USER_SKETCH_BITS = 14


def _stored(summaries: DataFrame) -> DataFrame:
    return summaries.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOUR_SUMMARY])


def hourly_summaries(high_value_rows: DataFrame) -> DataFrame:
    """One summary for each hour of arrival (UTC) that has rows."""
    # The sketch passes over empty text, which is a user id like any other.
    user = F.concat(F.lit("u"), F.col("user_id"))
    return _stored(high_value_rows.groupBy(hour_of_instant(F.col("kafka_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("high_value_count"), total(F.col("amount")).alias("amount_total"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.kll_sketch_agg_double("amount", AMOUNT_SKETCH_SIZE).alias("amounts"),
        F.hll_sketch_agg(user, USER_SKETCH_BITS).alias("users")))


def _together() -> list[Column]:
    return [F.sum("high_value_count").alias("high_value_count"), merged(F.col("amount_total")).alias("amount_total"),
            F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"),
            F.kll_merge_agg_double("amounts", AMOUNT_SKETCH_SIZE).alias("amounts"),
            F.hll_union_agg("users").alias("users")]


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One summary an hour from those stored and those of further records."""
    return _stored(stored.unionByName(new).groupBy("hour").agg(*_together()))


def _figures(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.select(
        *keys, "high_value_count", money_sum(F.col("amount_total")).alias("total_amount"),
        money_mean(F.col("amount_total"), F.col("high_value_count")).alias("avg_amount"), "min_amount", "max_amount",
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_amount"),
        F.hll_sketch_estimate("users").alias("approx_users"))


def span_figures(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """One row for the hours from ``start`` up to, not including, ``end``; none if
    they hold no high-value transaction.  Median and users are estimates."""
    hours = summaries.filter((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    return _figures(hours.groupBy(F.lit(True)).agg(*_together()))


def trailing_figures(summaries: DataFrame, hours: int) -> DataFrame:
    """For each stored hour, the figures of the ``hours`` hours that end with it."""
    if hours < 1:
        raise ValueError("a span has at least one hour")
    last = F.explode(F.sequence("hour", F.col("hour") + F.make_dt_interval(hours=F.lit(hours - 1)),
                                F.make_dt_interval(hours=F.lit(1))))
    pairs = (summaries.select("hour", last.alias("last"))
             .join(summaries.select(F.col("hour").alias("last")), "last", "left_semi"))
    spans = pairs.join(summaries, "hour").groupBy("last").agg(*_together())
    return _figures(spans.withColumnRenamed("last", "hour"), "hour")
