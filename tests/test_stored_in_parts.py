"""Streaming jobs over tables that are stored as folders of files."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import streams
from ledgerflow.schemas import ENVELOPE, OFFSET_LOG

# Made-up transactions: id, user, amount.
SENT = [("t1", "u1", "250.00"), ("t2", "u2", "10.50"), ("t3", "u1", "300.25"), ("t4", "u2", "400.00")]


@pytest.fixture(scope="module")
def in_parts(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-parts-")
    at = dt.datetime(2024, 3, 1, 9)
    records = [(None, json.dumps({"transaction_id": i, "user_id": u, "amount": a, "timestamp": str(at)}).encode(),
                "transactions", 0, offset, at, 0) for offset, (i, u, a) in enumerate(SENT)]
    topic = spark.createDataFrame(records, ENVELOPE).repartition(2, F.col("offset"))
    for name in ("tx_envelopes", "tx_run_envelopes"):
        topic.write.parquet(f"{folder}/{name}.parquet")
    log = [("user_stats", batch, "run", "transactions", 0, 2 * batch, 2 * batch + 2, at, at) for batch in (0, 1)]
    spark.createDataFrame(log, OFFSET_LOG).write.parquet(f"{folder}/offset_log.parquet")
    return folder


def test_console_inspection(spark, in_parts):
    assert [tuple(r) for r in streams.console_inspection(spark, in_parts).collect()] == [(0, 3)]


def test_current_transactions(spark, in_parts):
    current = streams.current_transactions(spark, in_parts).collect()
    assert sorted((r.transaction_id, r.user_id, f"{r.amount:.2f}") for r in current) == SENT


def test_land_typed_transactions(spark, in_parts):
    landed = streams.land_typed_transactions(spark, in_parts).collect()
    assert sorted((r.transaction_id, r.user_id, f"{r.amount:.2f}") for r in landed) == SENT


def test_live_batch_counts(spark, in_parts):
    assert [tuple(r) for r in streams.live_batch_counts(spark, in_parts).collect()] == [(0, 3, 0)]


def test_user_stats_update_stream(spark, in_parts):
    updates = streams.user_stats_updates(spark, in_parts).collect()
    assert sorted((r.batch_id, r.user_id, r.transaction_count, r.total_amount) for r in updates) == [
        (0, "u1", 1, 250.0), (0, "u2", 1, 10.5), (1, "u1", 2, 550.25), (1, "u2", 2, 410.5)]


def test_windowed_user_spend(spark, in_parts):
    spend = streams.windowed_user_spend(spark, in_parts).collect()
    assert sorted((r.user_id, r.transaction_count, r.total_amount) for r in spend) == [("u1", 2, 550.25), ("u2", 2, 410.5)]
