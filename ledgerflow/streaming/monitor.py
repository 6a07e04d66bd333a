"""The transaction monitor: both queries from one typed stream, then exports.

The high-value query keeps the rolling buffer of recent high-value rows and
the statistics query publishes the running per-user table.  The queries
advance independently.  When they stop (interrupted, or all input processed
with ``available_now``), both results are exported to time-stamped CSV
files, only after the queries are down.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sinks.files import export_high_value, export_user_stats, run_stamp
from ledgerflow.streaming import queries as q
from ledgerflow.streaming.callbacks import MonitorSink, RecentBuffer, SnapshotSink


def run_monitor(spark: SparkSession, envelope_stream: DataFrame, work: str,
                every: str = q.TRIGGER_EVERY, available_now: bool = False,
                timeout_seconds: float | None = None) -> DataFrame:
    """Run the monitor until it stops, export, and return one row per export
    (``export``, ``path``; path NULL when there was nothing to write)."""
    typed = q.typed_stream(envelope_stream)
    buffer = RecentBuffer(f"{work}/recent_high_value")
    published = SnapshotSink(f"{work}/user_stats")
    high = q.start(q.write_appends(q.high_value_feed(typed, keep_arrival=True), buffer),
                   q.HIGH_VALUE_QUERY, f"{work}/checkpoints/high_value", every, available_now)
    users = q.start(q.write_snapshots(q.running_user_stats(typed), published),
                    q.USER_STATS_QUERY, f"{work}/checkpoints/user_stats", every, available_now)
    try:
        if available_now:
            high.awaitTermination()
            users.awaitTermination()
        else:
            # Only these two count; other queries of the session may end.
            end = None if timeout_seconds is None else time.monotonic() + timeout_seconds
            while high.isActive and users.isActive and (end is None or time.monotonic() < end):
                high.awaitTermination(1)
    except KeyboardInterrupt:
        pass
    finally:
        for query in (high, users):
            if query.isActive:
                query.stop()
    for query in (high, users):
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"query {query.name} failed") from error
    return _export(spark, buffer.table.read(spark), published.read(spark), work)


def run_single_read_monitor(spark: SparkSession, envelope_stream: DataFrame, work: str,
                            every: str = q.TRIGGER_EVERY, available_now: bool = False,
                            timeout_seconds: float | None = None) -> DataFrame:
    """The monitor with one query for both results: it reads and parses the topic
    once, and the exports show the same records.  Otherwise like :func:`run_monitor`."""
    sink = MonitorSink(f"{work}/monitor")
    query = q.start(q.write_appends(q.typed_stream(envelope_stream), sink), "monitor",
                    f"{work}/checkpoints/monitor", every, available_now)
    try:
        query.awaitTermination(timeout_seconds)
    except KeyboardInterrupt:
        pass
    finally:
        if query.isActive:
            query.stop()
    return _export(spark, sink.high_value(spark), sink.user_stats(spark), work)


def _export(spark: SparkSession, high_value: DataFrame, users: DataFrame, work: str) -> DataFrame:
    stamp = run_stamp()
    exports = [("high_value_transactions", export_high_value(high_value, f"{work}/exports", stamp=stamp)),
               ("user_statistics", export_user_stats(users, f"{work}/exports", stamp=stamp))]
    return spark.createDataFrame(exports, "export string, path string")
