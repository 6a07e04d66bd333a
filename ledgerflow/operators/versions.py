"""Versions of transactions that a producer sends again with corrections.

A version of a transaction begins with its first record and with each record whose
contents differ from those of the record before it, in order of arrival.  Records
can be read late and in any order, so what is kept of them must allow a late one
to take its proper place: for each transaction and hour of arrival, all distinct
records.  Cutting by hour keeps entries small if one id is used over and over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import hour_of_instant
from ledgerflow.operators.running import with_previous
from ledgerflow.schemas import ARRIVAL

CONTENTS = ["user_id", "amount", "timestamp"]
ORDER = [*ARRIVAL, "topic"]
HOUR_KEY = ["transaction_id", "hour"]


def _contents(record: Column) -> Column:
    return F.struct(*[record[c].alias(c) for c in CONTENTS])


def hourly_changes(transactions: DataFrame) -> DataFrame:
    """For each transaction id and hour of arrival: the hour's first record of the
    transaction and those that changed it, as ``changes``.  Works on a table or, in
    update mode, on a stream; landed copies change nothing."""
    records = F.sort_array(F.collect_set(F.struct(*ORDER, *CONTENTS)))
    grouped = (transactions.filter(F.col("transaction_id").isNotNull())
               .groupBy("transaction_id", hour_of_instant(F.col("kafka_timestamp")).alias("hour"))
               .agg(records.alias("records")))
    return grouped.select(*HOUR_KEY, F.filter("records", lambda record, i: (i == 0) | ~_contents(record).eqNullSafe(
        _contents(F.get("records", i - 1)))).alias("changes"))


def version_chain(changes: DataFrame) -> DataFrame:
    """One row per version from the changes of all hours: its contents,
    ``valid_from`` and ``replaced``, the version before it (NULL for the first)."""
    records = changes.select("transaction_id", F.inline("changes"))
    contents = F.struct(*CONTENTS)
    begun = (with_previous(records, "transaction_id", ORDER, CONTENTS)
             .filter(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(contents)).drop("previous")
             .withColumn("valid_from", F.col("kafka_timestamp")))
    return with_previous(begun, "transaction_id", ORDER, [*CONTENTS, "valid_from"], "replaced")


def current_versions(chain: DataFrame) -> DataFrame:
    """Each transaction's latest version, with its number of ``versions``."""
    latest = F.max(F.struct(*ORDER, *CONTENTS, "valid_from")).alias("latest")
    return (chain.groupBy("transaction_id").agg(latest, F.count(F.lit(1)).alias("versions"))
            .select("transaction_id", *[f"latest.{c}" for c in CONTENTS], "versions", "latest.valid_from"))


def replaced_versions(chain: DataFrame) -> DataFrame:
    """Every version that a later one replaced, with the time of both."""
    return (chain.filter(F.col("replaced").isNotNull())
            .select("transaction_id", "replaced.*", F.col("kafka_timestamp").alias("valid_to")))
