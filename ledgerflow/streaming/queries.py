"""The streaming queries.

Each builder takes a streaming DataFrame of topic records (from Kafka or a
folder of landed envelopes) and returns a configured ``DataStreamWriter`` or
a started query.  Every query is named, runs on a processing-time trigger
(10 seconds by default; ``available_now`` drains what is there and stops,
for jobs and tests), and keeps a checkpoint so that a restart resumes
without losing or repeating rows.  Sink callbacks are idempotent per batch
id, so at-least-once delivery of ``foreachBatch`` still gives exactly-once
output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.functions.times import ntz_as_instant
from ledgerflow.functions.money import money_sum, total
from ledgerflow.operators.batches import rows_of_query
from ledgerflow.operators.filters import HIGH_VALUE_THRESHOLD, high_value_rows
from ledgerflow.operators.parse import parse_transactions, with_payload_and_reason
from ledgerflow.operators.stats import stats_parts, user_stats
from ledgerflow.operators.reports import windowed_user_spend
from ledgerflow.schemas import HIGH_VALUE_COLUMNS

TRIGGER_EVERY = "10 seconds"
HIGH_VALUE_QUERY = "high_value"
USER_STATS_QUERY = "user_stats"

BatchFn = Callable[[DataFrame, int], None]


def start(writer: DataStreamWriter, name: str, checkpoint: str,
          every: str = TRIGGER_EVERY, available_now: bool = False) -> StreamingQuery:
    """Start a named query with its checkpoint on a processing-time trigger
    (or, with ``available_now``, process what is available and stop)."""
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def typed_stream(envelope_stream: DataFrame) -> DataFrame:
    """The decoded, parsed and typed transaction stream."""
    return parse_transactions(envelope_stream)


def high_value_feed(transactions: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD,
                    keep_arrival: bool = False) -> DataFrame:
    """Transactions above the threshold, projected to the feed columns (with
    the arrival columns too when ``keep_arrival``)."""
    rows = high_value_rows(transactions, threshold)
    if keep_arrival:
        return rows.select(*HIGH_VALUE_COLUMNS, "kafka_timestamp", "partition", "offset")
    return rows.select(*HIGH_VALUE_COLUMNS)


def write_appends(df: DataFrame, fn: BatchFn) -> DataStreamWriter:
    """Append mode: hand each micro-batch of new rows to ``fn(batch, id)``."""
    return df.writeStream.outputMode("append").foreachBatch(fn)


def write_snapshots(df: DataFrame, fn: BatchFn) -> DataStreamWriter:
    """Complete mode: hand the whole aggregate to ``fn(snapshot, id)`` on
    every batch.  Errors raised by ``fn`` fail the query."""
    return df.writeStream.outputMode("complete").foreachBatch(fn)


def write_updates(df: DataFrame, fn: BatchFn) -> DataStreamWriter:
    """Update mode: hand the rows changed by each batch to ``fn``."""
    return df.writeStream.outputMode("update").foreachBatch(fn)


def running_user_stats(transactions: DataFrame) -> DataFrame:
    """Per-user statistics over the whole history; the state never expires."""
    return user_stats(transactions)


def batch_user_parts(transactions: DataFrame, offset_log: DataFrame, query_name: str = USER_STATS_QUERY,
                     open_for: str = "1 day") -> DataFrame:
    """Partial sums of each user in each logged batch, for landed records that are
    read again in other micro-batches than the first time (run in update mode).

    A batch stays open for late records until batches planned ``open_for`` later
    arrive; then its state goes.  So the state holds the users of recent batches,
    whatever the length of the history."""
    planned = (offset_log.filter(F.col("query_name") == F.lit(query_name))
               .groupBy("batch_id").agg(F.min("planned_at").alias("planned_at")))
    rows = rows_of_query(transactions, offset_log, query_name).join(planned, "batch_id")
    return stats_parts(rows.withWatermark("planned_at", open_for), ["batch_id", "planned_at", "user_id"])


def to_memory(df: DataFrame, name: str, mode: str = "append") -> DataStreamWriter:
    """Keep the results in a driver-memory table queryable by ``name``; for
    inspecting small streams only (the rows live on the driver)."""
    return df.writeStream.outputMode(mode).format("memory").queryName(name)


def to_files(df: DataFrame, path: str, fmt: str = "parquet") -> DataStreamWriter:
    """Append the stream to files; the file sink's log, kept next to the
    data, makes each row appear once across restarts.  Aggregates in
    complete mode cannot use this sink (use a snapshot sink)."""
    return df.writeStream.outputMode("append").format(fmt).option("path", path)


def landing_stream(envelope_stream: DataFrame) -> DataFrame:
    """Typed transactions with their validation reason and raw value."""
    return with_payload_and_reason(envelope_stream)


def windowed_spend_stream(transactions: DataFrame, width_seconds: int = 600) -> DataFrame:
    """Per user and tumbling event-time window; every row counts, however
    late (run in update mode)."""
    return windowed_user_spend(transactions, width_seconds)


def watermarked_spend_stream(transactions: DataFrame, width: str = "10 minutes",
                             delay: str = "10 minutes") -> DataFrame:
    """Per user and tumbling event-time window behind a watermark: a window
    is final once the watermark (latest event time minus ``delay``) passes
    its end, and rows for windows already closed are dropped."""
    rows = (transactions.filter(F.col("transaction_timestamp").isNotNull())
            .withColumn("event_time", ntz_as_instant(F.col("transaction_timestamp")))
            .withWatermark("event_time", delay))
    out = rows.groupBy(F.window("event_time", width).alias("w"), "user_id").agg(
        F.count("transaction_id").alias("transaction_count"),
        total(F.col("amount")).alias("_total"))
    return out.select("user_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      F.col("transaction_count").cast("bigint"),
                      money_sum(F.col("_total")).alias("total_amount"))

