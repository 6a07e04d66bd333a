"""Streaming queries: any split into micro-batches, restarts from the
checkpoint and redelivered batch ids give the batch result."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import dedup, parse, stats
from ledgerflow.operators.filters import high_value_rows
from ledgerflow.operators.ordering import last_n
from ledgerflow.schemas import ENVELOPE, HIGH_VALUE_COLUMNS
from ledgerflow.sources.topic import stream_envelopes
from ledgerflow.streaming import queries as q
from ledgerflow.streaming.callbacks import (AppendSink, DashboardHistory, DedupSink, LandingSink,
                                            NamedTable, RecentBuffer, SnapshotSink, StatsTable)
from ledgerflow.streaming.monitor import run_monitor

CHUNKS = 4


@pytest.fixture(scope="module")
def odd_envelopes(data_dir):
    table = pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet")
    return table.sort_by([("timestamp", "ascending"), ("partition", "ascending"),
                          ("offset", "ascending")])


def stage(table, folder, parts):
    """Write ``parts`` ordered chunk files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i, chunk in enumerate(parts):
        lo, hi = n * chunk // CHUNKS, n * (chunk + 1) // CHUNKS
        path = f"{folder}/chunk-{chunk:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + chunk * 10, 1_700_000_000 + chunk * 10))


def run(writer, name, checkpoint):
    query = q.start(writer, name, checkpoint, available_now=True)
    query.awaitTermination()
    return query


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture()
def staged(odd_envelopes, scratch):
    folder = f"{scratch}/topic"
    stage(odd_envelopes, folder, range(CHUNKS))
    return folder


def batch_view(spark, staged):
    return parse.parse_transactions(spark.read.schema(ENVELOPE).parquet(staged))


def test_high_value_stream_equals_batch(spark, staged, scratch):
    src = stream_envelopes(spark, staged, max_files_per_trigger=1)
    sink = AppendSink(f"{scratch}/hv")
    query = run(q.write_appends(q.high_value_feed(q.typed_stream(src)), sink), "hv",
                f"{scratch}/ck")
    assert len(query.recentProgress) >= CHUNKS
    want = rows(high_value_rows(batch_view(spark, staged)), HIGH_VALUE_COLUMNS)
    got = rows(sink.read(spark, q_schema(spark)), HIGH_VALUE_COLUMNS)
    assert got == want


def q_schema(spark):
    from ledgerflow.plans.streams import HIGH_VALUE_SCHEMA
    return HIGH_VALUE_SCHEMA


def test_restart_resumes_without_loss_or_repeats(spark, odd_envelopes, scratch):
    folder = f"{scratch}/topic"
    stage(odd_envelopes, folder, [0, 1])
    sink = AppendSink(f"{scratch}/hv")

    def once():
        src = stream_envelopes(spark, folder, max_files_per_trigger=1)
        run(q.write_appends(q.high_value_feed(q.typed_stream(src)), sink), "hv",
            f"{scratch}/ck")

    once()
    stage(odd_envelopes, folder, [2, 3])
    once()
    once()
    want = rows(high_value_rows(batch_view(spark, folder)), HIGH_VALUE_COLUMNS)
    assert rows(sink.read(spark, q_schema(spark)), HIGH_VALUE_COLUMNS) == want


def test_file_sink_restart(spark, odd_envelopes, scratch):
    folder = f"{scratch}/topic"
    stage(odd_envelopes, folder, [0])
    for parts in ([], [1, 2], [3]):
        stage(odd_envelopes, folder, parts)
        src = stream_envelopes(spark, folder, max_files_per_trigger=1)
        run(q.to_files(q.high_value_feed(q.typed_stream(src)), f"{scratch}/out"), "files",
            f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out")
    want = rows(high_value_rows(batch_view(spark, folder)), HIGH_VALUE_COLUMNS)
    assert rows(got, HIGH_VALUE_COLUMNS) == want


def test_user_stats_stream_equals_batch(spark, staged, scratch):
    src = stream_envelopes(spark, staged, max_files_per_trigger=1)
    sink = SnapshotSink(f"{scratch}/stats")
    run(q.write_snapshots(q.running_user_stats(q.typed_stream(src)), sink), "us",
        f"{scratch}/ck")
    cols = ["user_id", "transaction_count", "total_amount", "avg_amount"]
    assert rows(sink.read(spark), cols) == rows(stats.user_stats(batch_view(spark, staged)), cols)


def test_rolling_buffer_equals_last_n(spark, staged, scratch):
    src = stream_envelopes(spark, staged, max_files_per_trigger=1)
    buffer = RecentBuffer(f"{scratch}/buf", 100)
    run(q.write_appends(q.high_value_feed(q.typed_stream(src), keep_arrival=True), buffer),
        "buf", f"{scratch}/ck")
    want = last_n(high_value_rows(batch_view(spark, staged)), 100)
    cols = ["position", "transaction_id", "amount"]
    assert rows(buffer.read(spark), cols) == rows(want, cols)


def test_rolling_buffer_redelivery_is_idempotent(spark, staged, scratch):
    hv = high_value_rows(batch_view(spark, staged)).select(
        *HIGH_VALUE_COLUMNS, "kafka_timestamp", "partition", "offset")
    buffer = RecentBuffer(f"{scratch}/buf", 7)
    first = hv.filter(F.col("offset") % 2 == 0)
    second = hv.filter(F.col("offset") % 2 == 1)
    buffer(first, 0)
    buffer(second, 1)
    buffer(second, 1)
    cols = ["position", "transaction_id", "amount"]
    assert rows(buffer.read(spark), cols) == rows(last_n(hv, 7), cols)


def test_landing_and_quarantine(spark, staged, scratch):
    src = stream_envelopes(spark, staged, max_files_per_trigger=1)
    sink = LandingSink(f"{scratch}/land")
    run(q.write_appends(q.landing_stream(src), sink), "land", f"{scratch}/ck")
    cols = ["partition", "offset", "transaction_id", "amount", "transaction_timestamp"]
    assert rows(sink.read_landed(spark), cols) == rows(batch_view(spark, staged), cols)
    env = spark.read.schema(ENVELOPE).parquet(staged)
    qcols = ["partition", "offset", "reason"]
    assert rows(sink.read_quarantine(spark), qcols) == rows(parse.quarantine(env), qcols)


def test_streaming_dedup_equals_batch_when_delivery_follows_arrival(spark, staged, scratch):
    src = stream_envelopes(spark, staged, max_files_per_trigger=1)
    sink = DedupSink(f"{scratch}/dedup")
    run(q.write_appends(q.typed_stream(src), sink), "dedup", f"{scratch}/ck")
    cols = ["partition", "offset", "transaction_id"]
    assert rows(sink.read(spark), cols) == rows(dedup.dedup_transactions(batch_view(spark, staged)),
                                                cols)


def test_stats_table_merge_is_idempotent(spark, scratch):
    snapshot = spark.createDataFrame(
        [("a", 1, 10.0, 10.0), (None, 2, 5.0, 2.5), ("b", 1, None, None)],
        "user_id string, transaction_count bigint, total_amount double, avg_amount double")
    changes = spark.createDataFrame(
        [(3, "a", 2, 30.0, 15.0), (4, "a", 3, 40.0, 13.33), (4, None, 3, 9.0, 3.0),
         (4, None, 3, 9.0, 3.0), (2, "c", 1, 1.0, 1.0)],
        "batch_id bigint, user_id string, transaction_count bigint, total_amount double, "
        "avg_amount double")
    table = StatsTable(f"{scratch}/stats")
    table.seed(snapshot)
    table(changes, 4)
    first = rows(table.read(spark), ["user_id", "transaction_count", "total_amount"])
    table(changes, 4)
    assert rows(table.read(spark), ["user_id", "transaction_count", "total_amount"]) == first
    assert first == sorted([("a", 3, 40.0), (None, 3, 9.0), ("b", 1, None), ("c", 1, 1.0)], key=repr)


def test_dashboard_history_redelivery(spark, scratch):
    history = DashboardHistory(f"{scratch}/dash")
    s0 = spark.createDataFrame([("a", 1, 10.0, 10.0)],
                               "user_id string, transaction_count bigint, total_amount double, "
                               "avg_amount double")
    s1 = s0.unionByName(spark.createDataFrame([(None, 2, None, None)], s0.schema))
    history(s0, 0)
    history(s1, 1)
    history(s1, 1)
    got = rows(history.read_history(spark), ["batch_id", "active_users", "total_transactions",
                                             "total_amount"])
    assert got == [(0, 1, 1, 10.0), (1, 2, 3, 10.0)]
    latest = history.read_latest(spark).first()
    assert (latest["batch_id"], latest["active_users"]) == (1, 2)


def test_memory_sink(spark, staged, scratch):
    src = stream_envelopes(spark, staged)
    query = q.to_memory(q.high_value_feed(q.typed_stream(src)), "hv_memory_test") \
        .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    want = rows(high_value_rows(batch_view(spark, staged)), HIGH_VALUE_COLUMNS)
    assert rows(spark.table("hv_memory_test"), HIGH_VALUE_COLUMNS) == want


def test_windowed_spend_update_stream(spark, staged, scratch):
    from ledgerflow.operators.reports import windowed_user_spend
    src = stream_envelopes(spark, staged, max_files_per_trigger=1)
    sink = AppendSink(f"{scratch}/win")
    run(q.write_updates(q.windowed_spend_stream(q.typed_stream(src)), sink), "win",
        f"{scratch}/ck")
    from ledgerflow.plans.streams import WINDOW_SCHEMA
    updates = sink.table.read(spark, WINDOW_SCHEMA)
    latest = (updates.groupBy("user_id", "window_start")
              .agg(F.max(F.struct("batch_id", "transaction_count", "total_amount")).alias("l"))
              .select("user_id", "window_start", "l.transaction_count", "l.total_amount"))
    cols = ["user_id", "window_start", "transaction_count", "total_amount"]
    assert rows(latest, cols) == rows(windowed_user_spend(batch_view(spark, staged)), cols)


def test_watermark_drops_rows_behind_it(spark, scratch):
    from datetime import datetime, timezone
    folder = f"{scratch}/topic"
    os.makedirs(folder)

    def msg(tid, ts):
        return f'{{"transaction_id": "{tid}", "user_id": "u", "amount": "1.00", "timestamp": "{ts}"}}'.encode()
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    batches = [[msg("a", "2026-03-02 10:00:00")],
               [msg("b", "2026-03-02 12:00:00")],
               [msg("d", "2026-03-02 12:30:00")],
               [msg("c", "2026-03-02 10:01:00")],
               [msg("e", "2026-03-02 13:00:00")]]
    offset = 0
    for i, values in enumerate(batches):
        table = pa.table({"key": pa.array([None] * len(values), pa.binary()),
                          "value": pa.array(values, pa.binary()),
                          "topic": ["t"] * len(values), "partition": pa.array([0] * len(values), pa.int32()),
                          "offset": pa.array(range(offset, offset + len(values)), pa.int64()),
                          "timestamp": pa.array([t0] * len(values), pa.timestamp("us", tz="UTC")),
                          "timestampType": pa.array([0] * len(values), pa.int32())})
        offset += len(values)
        path = f"{folder}/b{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    src = stream_envelopes(spark, folder, max_files_per_trigger=1)
    sink = AppendSink(f"{scratch}/wm")
    run(q.write_appends(q.watermarked_spend_stream(q.typed_stream(src)), sink), "wm",
        f"{scratch}/ck")
    from ledgerflow.plans.streams import WATERMARK_SCHEMA
    got = rows(sink.read(spark, WATERMARK_SCHEMA), ["window_start", "transaction_count"])
    starts = [(r[0].hour, r[0].minute, r[1]) for r in got]
    # "c" (10:01) arrives two batches after the watermark passed 11:50: dropped.
    assert (10, 0, 1) in starts
    assert all(not (h == 10 and c > 1) for h, _, c in starts)
    assert (12, 0, 1) in starts


def test_named_table_can_be_queried_between_batches(spark, scratch):
    schema = "transaction_id string, user_id string, amount double, timestamp string"
    batch = spark.createDataFrame([("a", "u", 250.0, None)], schema)
    table = NamedTable(spark, scratch, "seen_so_far", batch.schema)
    counts = [spark.table("seen_so_far").count()]
    for batch_id in (0, 1, 1):  # the last one is delivered again
        table(batch, batch_id)
        counts.append(spark.table("seen_so_far").count())
    assert counts == [0, 1, 2, 2]


def test_monitor_outlives_other_queries(spark, staged, scratch):
    source = spark.readStream.schema(ENVELOPE).parquet(staged)
    run(source.writeStream.format("noop"), "ends_early", f"{scratch}/other")
    started = time.monotonic()
    run_monitor(spark, source, f"{scratch}/monitor", every="1 second", timeout_seconds=8)
    assert time.monotonic() - started >= 8
