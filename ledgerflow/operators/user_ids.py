"""User ids that are only written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import merged
from ledgerflow.functions.text import trim_space
from ledgerflow.operators.stats import finish_stats, stats_parts

FULL_WIDTH_DIGITS = "".join(chr(0xFF10 + digit) for digit in range(10))


def canonical_id(user_id: Column) -> Column:
    """One spelling for each user: plain digits, no outer white space, and no
    ``.0`` after a whole number.  NULL when nothing is left."""
    trimmed = trim_space(F.translate(user_id, FULL_WIDTH_DIGITS, "0123456789"))
    return F.nullif(F.regexp_replace(trimmed, r"\A([0-9]+)\.0\z", "$1"), F.lit(""))


def spelling_parts(transactions: DataFrame) -> DataFrame:
    """The mapping from each ``user_id`` text to its ``canonical_id``, with
    the spelling's partial sums."""
    return stats_parts(transactions).withColumn("canonical_id", canonical_id(F.col("user_id")))


def unified_stats(parts: DataFrame) -> DataFrame:
    """Statistics per ``canonical_id`` and its number of ``spellings``, from
    :func:`spelling_parts`."""
    summed = parts.groupBy("canonical_id").agg(
        F.count("user_id").alias("spellings"), F.sum("transaction_count").alias("transaction_count"),
        merged(F.col("amount_total")).alias("amount_total"),
        F.sum("amount_count").alias("amount_count"))
    return finish_stats(summed, ["canonical_id", "spellings"])
