"""Audits of the topic: payload schema drift, validation outcomes, message
order and lateness, hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_sum, total
from ledgerflow.functions.text import STRICT_JSON, is_json_object, strict_utf8
from ledgerflow.functions.times import hour_of_instant, hour_of_ntz, lag_seconds
from ledgerflow.operators.dedup import POSITION
from ledgerflow.operators.parse import REASONS
from ledgerflow.schemas import PAYLOAD_FIELDS

LATE_AFTER_SECONDS = 600


def payload_field_census(envelopes: DataFrame) -> DataFrame:
    """Per top-level JSON field name: records carrying it (once per record),
    how many of those hold JSON null, and whether it is one of the four
    expected fields."""
    text = strict_utf8(F.col("value"))
    objects = envelopes.select(text.alias("_t")).filter(is_json_object(F.col("_t")))
    entries = F.map_entries(F.from_json(F.col("_t"), "map<string,string>", STRICT_JSON))
    listed = objects.select(entries.alias("_e"))
    # A repeated field counts once, with its last value.
    names = listed.select("_e", F.explode(F.array_distinct(F.col("_e")["key"])).alias("field"))
    last = F.element_at(F.filter("_e", lambda e: e["key"] == F.col("field")), -1)["value"]
    fields = names.select("field", last.alias("_v"))
    census = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_v").isNull(), True)).alias("null_values"),
    )
    return census.select("field", F.col("records").cast("bigint"),
                         F.col("null_values").cast("bigint"),
                         F.col("field").isin(*PAYLOAD_FIELDS).alias("expected"))


def validation_summary(checked: DataFrame) -> DataFrame:
    """Per partition and UTC arrival hour: records, clean ones, and records
    failing first at each reason (``checked`` has a ``reason`` column)."""
    counts = [F.count(F.lit(1)).alias("records"),
              F.count(F.when(F.col("reason").isNull(), True)).alias("clean")]
    counts += [F.count(F.when(F.col("reason") == F.lit(r), True)).alias(r) for r in REASONS]
    out = (checked.withColumn("hour", hour_of_instant(F.col("kafka_timestamp")))
           .groupBy("partition", "hour").agg(*counts))
    return out.select("partition", "hour",
                      *[F.col(c).cast("bigint") for c in ["records", "clean", *REASONS]])


def out_of_order_messages(envelopes: DataFrame) -> DataFrame:
    """Records whose message time is earlier than that of the record at the
    next lower offset of the same partition.  A self-join on the previous
    offset keeps the work spread by position; a window over a whole
    partition would put that partition in one task."""
    records = envelopes.select(*POSITION, "timestamp").dropDuplicates(POSITION)
    previous = records.select("topic", "partition", (F.col("offset") + 1).alias("offset"),
                              F.col("timestamp").alias("previous_timestamp"))
    return (records.join(previous, POSITION)
            .filter(F.col("previous_timestamp") > F.col("timestamp"))
            .select(*POSITION, "timestamp", "previous_timestamp"))


def late_transactions(transactions: DataFrame, max_lag_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Transactions whose own (UTC) time lies more than ``max_lag_seconds``
    before their message reached the topic."""
    lag = lag_seconds(F.col("kafka_timestamp"), F.col("transaction_timestamp"))
    return (transactions.filter(F.col("transaction_timestamp").isNotNull())
            .select("partition", "offset", "transaction_id", "user_id", lag.alias("lag_seconds"))
            .filter(F.col("lag_seconds") > F.lit(float(max_lag_seconds))))


def hourly_volume(transactions: DataFrame, threshold: float = 200) -> DataFrame:
    """Per hour of transaction time: rows, valid amounts and their exact
    total, high-value rows, and distinct users (exact)."""
    rows = (transactions.filter(F.col("transaction_timestamp").isNotNull())
            .withColumn("hour", hour_of_ntz(F.col("transaction_timestamp"))))
    out = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("amount").alias("valid_amounts"),
        total(F.col("amount")).alias("_total"),
        F.count(F.when(F.col("amount") > F.lit(threshold), True)).alias("high_value_count"),
        F.count_distinct("user_id").alias("distinct_users"),
    )
    return out.select("hour", F.col("transactions").cast("bigint"),
                      F.col("valid_amounts").cast("bigint"),
                      money_sum(F.col("_total")).alias("total_amount"),
                      F.col("high_value_count").cast("bigint"),
                      F.col("distinct_users").cast("bigint"))
