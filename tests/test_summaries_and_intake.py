"""Stored hourly summaries, counts of micro-batches, losses to a watermark, and the
intake of delivered files, each against a plain-Python model, for split, repeated and
interrupted deliveries."""

import csv
import math
import os
import shutil
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.filters import high_value_rows
from ledgerflow.operators.lateness import DELAYS
from ledgerflow.operators.summaries import add_summaries, hourly_summaries, span_figures, trailing_figures
from ledgerflow.plans import batch, streams
from ledgerflow.schemas import PAYLOAD_FIELDS
from ledgerflow.sources.csv import read_transactions_csv
from ledgerflow.sources.topic import stream_envelopes
from ledgerflow.streaming import queries as q
from ledgerflow.streaming.callbacks import CountedAppends, HourlySummaries
from ledgerflow.streaming.intake import FileIntake, delivered_files
from tests import model
from tests.test_versions_and_context import AWKWARD, deliver, drain

HOUR = timedelta(hours=1)


def hour_of(row):
    return row["kafka_timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)


def check_figures(got, rows):
    """Exact figures are equal, estimates within their stated errors."""
    amounts = sorted(r["amount"] for r in rows)
    n, total = len(rows), sum(map(model.dec, amounts))
    assert (got["high_value_count"], got["total_amount"], got["avg_amount"], got["min_amount"], got["max_amount"]) == (
        n, model.money(total), model.money(total / n), amounts[0], amounts[-1])
    ranks = [i for i, a in enumerate(amounts, 1) if a == got["median_amount"]]
    allowed = max(1, n * 0.01)
    assert ranks and ranks[0] <= math.ceil(n / 2) + allowed and ranks[-1] >= math.ceil(n / 2) - allowed
    users = len({r["user_id"] for r in rows} - {None})
    assert abs(got["approx_users"] - users) <= max(1, users * 0.05)


def test_summaries_answer_any_span_however_records_arrive(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet")
    pieces = [range(i, table.num_rows, 3) for i in range(3)]
    for delivered in (pieces[:1], pieces[1:]):
        deliver(table, f"{scratch}/topic", delivered)
        typed = q.typed_stream(stream_envelopes(spark, f"{scratch}/topic", max_files_per_trigger=1))
        sink = HourlySummaries(f"{scratch}/summaries")
        drain(spark, q.write_appends(q.high_value_feed(typed, keep_arrival=True), sink), scratch)
    stored = sink.read(spark)
    by_hour = {}
    for r in model.high_value([model.parse(r) for r in table.to_pylist()]):
        by_hour.setdefault(hour_of(r), []).append(r)
    assert stored.count() == len(by_hour)
    for hours in (1, 24):
        got = {r["hour"]: r for r in trailing_figures(stored, hours).collect()}
        assert got.keys() == by_hour.keys()
        for hour, figures in got.items():
            check_figures(figures, [r for back in range(hours) for r in by_hour.get(hour - back * HOUR, [])])
    start, end = min(by_hour) + 2 * HOUR, min(by_hour) + 9 * HOUR
    (figures,) = span_figures(stored, start, end).collect()
    check_figures(figures, [r for hour, rows in by_hour.items() if start <= hour < end for r in rows])
    assert span_figures(stored, end, end).count() == 0


def test_a_retried_batch_is_added_once(spark, data_dir, scratch):
    rows = high_value_rows(batch.transactions(spark, f"{data_dir}/odd")).limit(50)
    sink = HourlySummaries(f"{scratch}/summaries")
    for number in (0, 1, 1):
        sink(rows, number)
    assert sink.read(spark).agg(F.sum("high_value_count")).first()[0] == 100


def test_summaries_of_odd_users_and_of_nothing(spark):
    at = datetime(2026, 3, 2, 5, 30)
    rows = spark.createDataFrame([(at, None, 300.0), (at, "", 201.0), (at + HOUR, None, 1e30)],
                                 "kafka_timestamp timestamp, user_id string, amount double")
    stored = add_summaries(hourly_summaries(rows.limit(0)), hourly_summaries(rows))
    got = {r["hour"].hour: tuple(r)[1:] for r in trailing_figures(stored, 1).collect()}
    assert got == {5: (2, 501.0, 250.5, 201.0, 300.0, 201.0, 1), 6: (1, 1e30, 1e30, 1e30, 1e30, 1e30, 0)}
    assert trailing_figures(hourly_summaries(rows.limit(0)), 3).count() == 0


def test_batches_are_counted_while_they_are_written(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet")
    parsed = [model.parse(r) for r in table.to_pylist()]
    high = [i for i, r in enumerate(parsed) if r["amount"] is not None and r["amount"] > 200]
    low = [i for i, r in enumerate(parsed) if r["amount"] is not None and r["amount"] < 200]
    sink = CountedAppends(f"{scratch}/sink")
    for delivered in ([high[:3] + low[:50], low[50:90]], [high[3:40]]):
        deliver(table, f"{scratch}/topic", delivered)
        typed = q.typed_stream(stream_envelopes(spark, f"{scratch}/topic", max_files_per_trigger=1))
        drain(spark, q.write_appends(q.high_value_feed(typed), sink), scratch)
    want = [(0, 3, 0), (2, 37, 32)]
    assert sorted(map(tuple, sink.batch_counts(spark).collect())) == want
    again = batch.high_value(spark, f"{data_dir}/odd").limit(7)
    sink(again, 2)
    assert sorted(map(tuple, sink.batch_counts(spark).collect())) == [(0, 3, 0), (2, 7, 2)]
    assert streams.live_batch_counts(spark, f"{data_dir}/odd").agg(F.sum("row_count")).first()[0] == len(high)


def test_losses_to_each_watermark_delay(spark, data_dir):
    odd = f"{data_dir}/odd"
    log = [r for r in pq.read_table(f"{odd}/offset_log.parquet").to_pylist() if r["query_name"] == "user_stats"]
    parsed = [model.parse(r) for r in pq.read_table(f"{odd}/tx_envelopes.parquet").to_pylist()]
    read = [(b, r) for _, b, r in model.membership(parsed, log) if r["transaction_timestamp"] is not None]
    latest = {}
    for b, r in read:
        latest[b] = max(latest.get(b, datetime.min), r["transaction_timestamp"])
    before, top = {}, None
    for b in sorted(latest):
        before[b] = top
        top = latest[b] if top is None else max(top, latest[b])
    want = {}
    for delay in DELAYS:
        lost = []
        for b, r in read:
            at = r["transaction_timestamp"]
            start = at.replace(minute=at.minute - at.minute % 10, second=0, microsecond=0)
            if before[b] is not None and start + timedelta(minutes=10) <= before[b] - timedelta(minutes=delay):
                lost.append((r["user_id"], start, r["amount"]))
        money = model.money(sum((model.dec(a) for _, _, a in lost if a is not None), model.dec(0.0)))
        want[delay] = (len(lost), money, len({x[:2] for x in lost}))
    got = {r["delay_minutes"]: tuple(r)[1:] for r in batch.watermark_delay_loss(spark, odd).collect()}
    assert got == want and want[0][0] > want[360][0] > 0


def write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(PAYLOAD_FIELDS)
        writer.writerows(rows)


def typed(rows):
    return sorted(((t or None, u or None, model.amount_value(a), at or None, model.time_value(at)) for t, u, a, at in rows),
                  key=repr)


# Made-up source rows: awkward texts, repeated lines and a correction.
FIRST = [(f"t{i}", user, "1.50", "2026-03-02 10:00:00") for i, user in enumerate(AWKWARD)] + [("t0", "u", " 7 ", "x")] * 2
SECOND = [("t0", "u", " 7 ", "x"), ("t0", "u", "8", "2026-03-02 10:00:01"), (None, None, None, None)]


class StopsOnce(FileIntake):
    """Breaks off after the record of its first batch, before the batch is committed."""
    stopped = False

    def __call__(self, files, batch_id):
        super().__call__(files, batch_id)
        if not self.stopped:
            self.stopped = True
            raise RuntimeError("stopped before the commit")


def test_each_contents_is_taken_in_once(spark, scratch):
    inbox, store = f"{scratch}/inbox", f"{scratch}/store"
    write_csv(f"{inbox}/b [1]{{x}}*.csv", FIRST)
    shutil.copy(f"{inbox}/b [1]{{x}}*.csv", f"{inbox}/copy in the same batch.csv")
    write_csv(f"{inbox}/empty.csv", [])
    intake = StopsOnce(store)

    def once():
        q.start(q.write_appends(delivered_files(spark, inbox), intake), "files", f"{store}/checkpoint",
                available_now=True).awaitTermination()

    with pytest.raises(Exception, match="before the commit"):
        once()
    once()
    assert sorted(map(tuple, intake.transactions(spark).collect()), key=repr) == typed(FIRST)
    write_csv(f"{inbox}/later/second.csv", SECOND)
    shutil.copy(f"{inbox}/b [1]{{x}}*.csv", f"{inbox}/later/again.csv")
    os.utime(f"{inbox}/later/again.csv", (0, 0))
    once()
    once()
    assert sorted(map(tuple, intake.transactions(spark).collect()), key=repr) == typed(FIRST + SECOND)
    repeats = {os.path.basename(r["path"]): r["repeats"] and os.path.basename(r["repeats"])
               for r in intake.deliveries(spark).collect()}
    assert len(repeats) == 5 and repeats["second.csv"] is None and repeats["empty.csv"] is None
    copies = {"b [1]{x}*.csv", "copy in the same batch.csv", "again.csv"}
    (first,) = [name for name in copies if repeats[name] is None]
    assert {repeats[name] for name in copies - {first}} == {first}


def test_source_files_as_batch_and_as_stream(spark, scratch):
    """Both readers keep every text and drop header lines left inside a file."""
    write_csv(f"{scratch}/in/a.csv", FIRST + [tuple(PAYLOAD_FIELDS)])
    write_csv(f"{scratch}/in/b.csv", SECOND)
    stream = read_transactions_csv(spark, f"{scratch}/in", streaming=True)
    q.start(q.to_files(stream, f"{scratch}/out"), "csv_rows", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    want = sorted((tuple(v or None for v in row) for row in FIRST + SECOND), key=repr)
    for found in (read_transactions_csv(spark, f"{scratch}/in"), spark.read.parquet(f"{scratch}/out")):
        assert sorted(map(tuple, found.collect()), key=repr) == want


def test_high_value_of_the_last_day_by_hour(spark, data_dir):
    got = streams.high_value_any_span(spark, f"{data_dir}/odd")
    assert got.columns == ["hour", "high_value_count", "total_amount", "avg_amount", "min_amount", "max_amount",
                           "median_amount", "approx_users"]
    rows = model.high_value([model.parse(r) for r in pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet").to_pylist()])
    last = max(map(hour_of, rows))
    check_figures(got.filter(F.col("hour") == F.lit(last.replace(tzinfo=timezone.utc))).first(),
                  [r for r in rows if last - 24 * HOUR < hour_of(r)])
