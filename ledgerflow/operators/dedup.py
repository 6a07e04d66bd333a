"""Exactly-once views and duplicate audits.

Two kinds of repeats reach the topic: landed copies (the same record, same
topic, partition and offset, stored twice) and re-sends (the same
transaction id published again as a new record).  Everything here is an
aggregation keyed by position or transaction id; Spark aggregates partially
before the shuffle, so an id repeated a huge number of times is combined on
the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import is_json_object, strict_utf8
from ledgerflow.operators.parse import type_fields, with_payload
from ledgerflow.schemas import ARRIVAL, PAYLOAD_FIELDS, TRANSACTION_COLUMNS

POSITION = ["topic", "partition", "offset"]


def drop_landed_copies(transactions: DataFrame) -> DataFrame:
    """One row per topic position (copies are identical)."""
    return transactions.dropDuplicates(POSITION)


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """The exactly-once view: one row per position, then, among rows sharing
    a transaction id, only the first by arrival.  Rows without an id are
    kept (once per position)."""
    without_id = drop_landed_copies(transactions.filter(F.col("transaction_id").isNull()))
    # The smallest struct led by the arrival columns is the first arrival;
    # min() merges partially, so a much-repeated id never gathers in one task.
    rest = [c for c in TRANSACTION_COLUMNS if c not in ARRIVAL and c != "transaction_id"]
    first = (transactions.filter(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id")
             .agg(F.min(F.struct(*ARRIVAL, *rest)).alias("_first"))
             .select("transaction_id", "_first.*"))
    return without_id.select(*TRANSACTION_COLUMNS).unionByName(first.select(*TRANSACTION_COLUMNS))


def transactions_with_value(envelopes: DataFrame) -> DataFrame:
    """Typed transactions that keep the raw message bytes as ``value``."""
    return with_payload(envelopes, "value").select(
        "topic", "partition", "offset", "kafka_timestamp", "value",
        *type_fields(F.col("transaction_id"), F.col("user_id"), F.col("amount"), F.col("timestamp")))


def duplicate_report(envelopes: DataFrame) -> DataFrame:
    """Transaction ids delivered in more than one topic record: how many
    records, how many extra landed copies, how many distinct payloads, and
    the first and last arrival."""
    tx = transactions_with_value(envelopes).filter(F.col("transaction_id").isNotNull())
    per_position = tx.groupBy("transaction_id", *POSITION).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("value").alias("value"),
        F.min("kafka_timestamp").alias("_first"),
        F.max("kafka_timestamp").alias("_last"),
    )
    report = per_position.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("landed_copies"),
        F.count_distinct("value").alias("distinct_payloads"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return report.filter(F.col("records") > 1).select(
        "transaction_id", F.col("records").cast("bigint"), F.col("landed_copies").cast("bigint"),
        F.col("distinct_payloads").cast("bigint"), "first_arrival", "last_arrival")


def conflicting_source_rows(source_rows: DataFrame) -> DataFrame:
    """Transaction ids of the source CSV seen with differing contents:
    ``rows`` with that id and ``versions`` (distinct user/amount/time texts,
    NULL equal to NULL)."""
    rows = source_rows.filter(F.col("transaction_id").isNotNull())
    # A struct is never NULL itself, so NULL fields count as a value.
    version = F.struct("user_id", "amount", "timestamp")
    per_version = rows.groupBy("transaction_id", version.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_version.groupBy("transaction_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return out.filter(F.col("versions") > 1).select(
        "transaction_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"))


def missing_rows(source_rows: DataFrame, envelopes: DataFrame) -> DataFrame:
    """The distinct source rows that no topic record carries with exactly the same
    four texts (NULL equals NULL): a correction is missing, a re-sent row is not.

    Both sides are reduced to distinct rows before the one shuffle, so rows that
    repeat without end cost nothing there."""
    payload = with_payload(envelopes, "value")
    # Without any field, only a real object (and not a broken record) says so.
    empty = F.coalesce(*PAYLOAD_FIELDS).isNull()
    sent = payload.filter(~empty | is_json_object(strict_utf8(F.col("value"))))
    both = (source_rows.select(*PAYLOAD_FIELDS, F.lit(False).alias("_sent"))
            .unionAll(sent.select(*PAYLOAD_FIELDS, F.lit(True))))
    return (both.groupBy(*PAYLOAD_FIELDS).agg(F.max("_sent").alias("_sent"))
            .filter(~F.col("_sent")).drop("_sent"))


def source_vs_topic(source: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per distinct source transaction id: whether the topic carries it,
    whether some published amount equals some source amount (NULL when not
    published), and how many distinct topic records carry it.

    Topic rows whose id the source lacks are dropped first, so the two
    aggregations hold no more ids than the source.  Every row is keyed by
    its (id, amount); topic rows are keyed by their (id, position) as well.
    The first aggregation removes repeats of those keys and notes which side
    each key came from; the second folds the keys of an id into its flags
    and its count of distinct positions.  Both combine on the map side, and
    a heavily repeated id spreads over many partitions by amount and
    position in the first shuffle.
    """
    topic = transactions.select("transaction_id", "amount", *POSITION, F.lit(False).alias("_src")).join(
        source.select("transaction_id"), "transaction_id", "left_semi")
    src = source.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "amount",
        *[F.lit(None).cast(topic.schema[c].dataType).alias(c) for c in POSITION],
        F.lit(True).alias("_src"))
    rows = src.unionByName(topic)
    amount_key = F.struct(F.lit(0).alias("kind"), F.col("amount").alias("amount"),
                          *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in POSITION])
    position_key = F.struct(F.lit(1).alias("kind"),
                            F.lit(None).cast("double").alias("amount"),
                            *[F.col(c) for c in POSITION])
    keyed = rows.select(
        "transaction_id", "_src",
        F.explode(F.when(F.col("_src"), F.array(amount_key))
                  .otherwise(F.array(amount_key, position_key))).alias("k"))
    keys = (keyed.groupBy("transaction_id", "k")
            .agg(F.max(F.col("_src").cast("int")).alias("s"),
                 F.max((~F.col("_src")).cast("int")).alias("t")))
    by_amount = F.col("k.kind") == F.lit(0)
    per_id = keys.groupBy("transaction_id").agg(
        F.max("s").alias("in_source"),
        F.max("t").alias("in_topic"),
        F.max(F.when(by_amount & F.col("k.amount").isNotNull(), F.col("s") * F.col("t")))
        .alias("agree"),
        F.count(F.when(F.col("k.kind") == F.lit(1), F.lit(1))).alias("topic_records"))
    published = F.col("in_topic") == F.lit(1)
    return per_id.filter(F.col("in_source") == F.lit(1)).select(
        "transaction_id",
        published.alias("published"),
        F.when(published, F.coalesce(F.col("agree") == F.lit(1), F.lit(False)))
        .alias("amount_agrees"),
        F.col("topic_records").cast("bigint").alias("topic_records"),
    )
