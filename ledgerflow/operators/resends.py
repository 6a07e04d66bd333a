"""Audits of what a producer sent and what the topic lost.

A producer that starts over sends its file again, so a transaction reaches the
topic once in each run.  A topic deletes its oldest records after a while, and
a stream that reads on past them leaves no trace but a gap in the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import lossy_utf8
from ledgerflow.operators.dedup import POSITION, drop_landed_copies
from ledgerflow.operators.parse import type_fields, with_payload
from ledgerflow.operators.running import with_previous
from ledgerflow.operators.versions import CONTENTS, ORDER

#: Offsets of one topic partition are searched for gaps in slices this long.
SLICE = 1_000_000


def header_text(name: str) -> Column:
    """The value of a record's first header of that name; NULL without one."""
    return lossy_utf8(F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"])


def run_resends(envelopes: DataFrame) -> DataFrame:
    """Per producer run (header ``run_id``): how many records were new
    transactions, ``unchanged`` re-sends, ``changed`` re-sends, or had no id.

    Each record is compared with the one that last arrived with the same id,
    however many records one id has.  Records without an id need no order, so they
    take no part in the sort."""
    parsed = with_payload(envelopes.withColumn("run_id", header_text("run_id")), "run_id")
    typed = drop_landed_copies(parsed.select(*POSITION, "kafka_timestamp", "run_id", *type_fields(
        F.col("transaction_id"), F.col("user_id"), F.col("amount"), F.col("timestamp"))))
    contents = F.struct(*CONTENTS)
    judged = (with_previous(typed.filter("transaction_id IS NOT NULL"), "transaction_id", ORDER, CONTENTS, "_before")
              .select("run_id", "kafka_timestamp",
                      F.when(F.col("_before").isNull(), "new")
                      .when(F.col("_before").eqNullSafe(contents), "unchanged").otherwise("changed").alias("kind")))
    bare = typed.filter("transaction_id IS NULL").select("run_id", "kafka_timestamp", F.lit("bare").alias("kind"))
    return judged.unionAll(bare).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("kafka_timestamp").alias("first_arrival"),
        F.count_if(F.col("kind") == "new").alias("new_transactions"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged"),
        F.count_if(F.col("kind") == "changed").alias("changed"),
        F.count_if(F.col("kind") == "bare").alias("without_id"))


def lost_ranges(envelopes: DataFrame, width: int = SLICE) -> DataFrame:
    """Unbroken ranges of offsets, from 0 to the largest one present, that no
    record has, with the times of the records around them.

    Neighbours are compared inside slices of each partition, then the ends of
    slices with each other, so a partition with most of the records is spread
    over many tasks."""
    record = F.struct("offset", "timestamp")
    rows = (envelopes.select(*POSITION, "timestamp").dropDuplicates(POSITION)
            .withColumn("slice", F.floor(F.col("offset") / width)))
    partition = ["topic", "partition"]
    inside = rows.select(*partition, record.alias("after"), F.lag(record).over(
        Window.partitionBy(*partition, "slice").orderBy("offset")).alias("before")).filter("before IS NOT NULL")
    ends = rows.groupBy(*partition, "slice").agg(F.min(record).alias("after"), F.max(record).alias("last"))
    between = ends.select(*partition, "after", F.lag("last").over(
        Window.partitionBy(*partition).orderBy("slice")).alias("before"))
    first = F.coalesce(F.col("before.offset") + 1, F.lit(0))
    return (inside.unionByName(between).filter(F.col("after.offset") > first)
            .select(*partition, first.cast("bigint").alias("first_offset"),
                    (F.col("after.offset") - 1).alias("last_offset"),
                    (F.col("after.offset") - first).cast("bigint").alias("records"),
                    F.col("before.timestamp").alias("before_time"), F.col("after.timestamp").alias("after_time")))
