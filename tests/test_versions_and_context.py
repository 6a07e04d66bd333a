"""Versions of transactions, statistics as they stood before a batch, exports
read back, and stored versions: against plain-Python models, for any split of the
input, any order of delivery, restarts and deliveries that repeat."""

import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_sum, total
from ledgerflow.operators import parse, progress, stats
from ledgerflow.operators.changelog import with_stats_before
from ledgerflow.operators.compare import changed_rows, compare_bags, judged_rows
from ledgerflow.operators.filters import high_value_rows
from ledgerflow.operators.running import with_previous
from ledgerflow.operators.versions import hourly_changes
from ledgerflow.plans import batch, streams
from ledgerflow.schemas import ENVELOPE, HIGH_VALUE_COLUMNS, USER_STATS
from ledgerflow.session import large_state
from ledgerflow.sinks.files import export_user_stats, read_export
from ledgerflow.sources.topic import stream_envelopes
from ledgerflow.streaming import queries as q
from ledgerflow.streaming.callbacks import CurrentTransactions, MonitorSink, RecentBuffer, StatsTable, UpdateTable
from tests import model


def rows_of(path):
    return pq.read_table(path).to_pylist()


def deliver(table, folder, pieces, name="part"):
    """Write the row numbers of each piece as one file, in order of delivery."""
    os.makedirs(folder, exist_ok=True)
    at = len(os.listdir(folder))
    for i, piece in enumerate(pieces, at):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(table.take(list(piece)), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def drain(spark, writer, folder):
    with large_state(spark):
        q.start(writer, "test_query", f"{folder}/checkpoint", available_now=True).awaitTermination()


def model_versions(envelopes):
    """Current row and replaced versions of each transaction."""
    records = {}
    for r in map(model.parse, envelopes):
        if r["transaction_id"] is not None:
            records.setdefault(r["transaction_id"], {})[(*model.arrival(r), r["topic"])] = (
                r["user_id"], r["amount"], r["timestamp"])
    current, replaced = {}, []
    for tid, found in records.items():
        chain = []
        for place in sorted(found):
            if not chain or chain[-1][1] != found[place]:
                chain.append((place[0].replace(tzinfo=None), found[place]))
        current[tid] = (*chain[-1][1], len(chain), chain[-1][0])
        replaced += [(tid, *old[1], old[0], new[0]) for old, new in zip(chain, chain[1:])]
    return current, replaced


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_of_transactions_for_any_delivery(spark, data_dir, scratch, seed):
    """Records arrive shuffled over files, half of them after a restart, and one
    file is delivered again."""
    table = pq.read_table(f"{data_dir}/odd/tx_run_envelopes.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    pieces = [order[i::5] for i in range(5)]
    sink = None
    for delivered in (pieces[:2], pieces[2:] + pieces[:1]):
        deliver(table, f"{scratch}/topic", delivered)
        changes = hourly_changes(q.typed_stream(stream_envelopes(spark, f"{scratch}/topic", max_files_per_trigger=1)))
        sink = CurrentTransactions(f"{scratch}/sink", changes.schema, publish_every=2)
        drain(spark, q.write_updates(changes, sink), scratch)
    sink.publish(spark)
    current, replaced = model_versions(table.to_pylist())
    assert {r[0]: tuple(r[1:]) for r in sink.current(spark).collect()} == current
    assert sorted(map(tuple, sink.history(spark).collect()), key=repr) == sorted(replaced, key=repr)
    assert replaced


def test_current_transactions_job(spark, data_dir):
    want, _ = model_versions(rows_of(f"{data_dir}/odd/tx_run_envelopes.parquet"))
    got = streams.current_transactions(spark, f"{data_dir}/odd")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert got.columns == ["transaction_id", "user_id", "amount", "timestamp", "versions", "valid_from"]


def test_previous_row_of_a_key_that_fills_many_partitions(spark):
    rows = [("hot", i, i % 7) for i in range(3000)] + [(k, i, i) for k in ("a", None, "z") for i in range(3)]
    df = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "k string, place int, v int")
    got = with_previous(df, "k", ["place"], ["v"], partitions=16)
    before = {(k, i): v for k, i, v in rows}
    assert {(r.k, r.place): r.previous and r.previous.v for r in got.collect()} == {
        (k, i): before.get((k, i - 1)) for k, i, _ in rows}


def emitted(df):
    return {(r["batch_id"], r["user_id"]): (r["transaction_count"], r["total_amount"], r["avg_amount"])
            for r in df.collect()}


def test_updates_by_logged_batch_for_any_split_and_a_restart(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet").sort_by("timestamp")
    log = batch.offset_log(spark, f"{data_dir}/odd")
    cuts = [0, 1000, 1001, 12000, table.num_rows]
    pieces = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    for delivered in (pieces[:2], pieces[2:]):
        deliver(table, f"{scratch}/topic", delivered)
        parts = q.batch_user_parts(q.typed_stream(stream_envelopes(
            spark, f"{scratch}/topic", max_files_per_trigger=1)), log)
        changes = UpdateTable(f"{scratch}/changes", ["batch_id", "user_id"], parts.schema)
        drain(spark, q.write_updates(parts, changes), scratch)
    got = emitted(stats.finish_stats(progress.accumulate(changes.latest(spark)), ["batch_id", "user_id"]))
    read = model.membership([model.parse(r) for r in table.to_pylist()],
                            [r for r in rows_of(f"{data_dir}/odd/offset_log.parquet") if r["query_name"] == "user_stats"])
    want, seen = {}, []
    for number in sorted({b for _, b, _ in read}):
        new = [r for _, b, r in read if b == number]
        seen += new
        now = model.user_stats([r for r in seen if r["user_id"] in {n["user_id"] for n in new}])
        want |= {(number, user): values for user, values in now.items()}
    assert got == want


def test_live_statistics_emit_only_changed_users(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet").sort_by("timestamp").slice(0, 3000)
    deliver(table, f"{scratch}/topic", [range(0, 2900), range(2900, 2950), range(2950, 3000)])
    running = q.running_user_stats(q.typed_stream(stream_envelopes(spark, f"{scratch}/topic", max_files_per_trigger=1)))
    changes = UpdateTable(f"{scratch}/changes", ["user_id"], USER_STATS)
    drain(spark, q.write_updates(running, changes), scratch)
    parsed = [model.parse(r) for r in table.to_pylist()]
    want = {}
    for number, (start, stop) in enumerate([(0, 2900), (2900, 2950), (2950, 3000)]):
        users = {r["user_id"] for r in parsed[start:stop]}
        want |= {(number, user): values for user, values in model.user_stats(parsed[:stop]).items() if user in users}
    assert emitted(changes.changes(spark).withColumnRenamed("micro_batch", "batch_id")) == want
    assert {r["user_id"]: tuple(r)[1:] for r in changes.latest(spark).collect()} == model.user_stats(parsed)


class FailsOnce(MonitorSink):
    """Breaks off after the first of the two tables of its second batch."""
    failed = False

    def __call__(self, transactions, batch_id):
        if batch_id == 1 and not self.failed:
            self.failed = True
            high_value_rows(transactions).write.mode("overwrite").parquet(self.tables._path(1, "high_value"))
            raise RuntimeError("stopped between the tables")
        super().__call__(transactions, batch_id)


def test_monitor_with_one_read_survives_a_failure_between_its_tables(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/odd/tx_envelopes.parquet").sort_by("timestamp").slice(0, 6000)
    deliver(table, f"{scratch}/topic", [range(0, 2000), range(2000, 4000), range(4000, 6000)])
    sink = FailsOnce(f"{scratch}/monitor", n=20)

    def once():
        typed = q.typed_stream(stream_envelopes(spark, f"{scratch}/topic", max_files_per_trigger=1))
        drain(spark, q.write_appends(typed, sink), scratch)

    with pytest.raises(Exception, match="between the tables"):
        once()
    assert sink.tables.latest_version(spark) == 0
    once()
    parsed = [model.parse(r) for r in table.to_pylist()]
    assert {r["user_id"]: tuple(r)[1:] for r in sink.user_stats(spark).collect()} == model.user_stats(parsed)
    want = [(r["transaction_id"], r["amount"]) for r in model.last_n(model.high_value(parsed), 20)]
    got = sink.high_value(spark).collect()
    assert sorted(((r["transaction_id"], r["amount"]) for r in got), key=repr) == sorted(want, key=repr)


def test_exports_of_the_monitor_with_one_read(spark, data_dir):
    want = model.user_stats([model.parse(r) for r in rows_of(f"{data_dir}/odd/tx_envelopes.parquet")])
    got = streams.single_read_monitor(spark, f"{data_dir}/odd")
    assert {r["user_id"]: tuple(r)[1:] for r in got.collect()} == want


def test_high_value_in_context(spark, data_dir):
    odd = f"{data_dir}/odd"
    log = [r for r in rows_of(f"{odd}/offset_log.parquet") if r["query_name"] == "high_value"]
    rows = model.high_value([model.parse(r) for r in rows_of(f"{odd}/tx_envelopes.parquet")])
    changes = {}
    for r in rows_of(f"{odd}/stats_changelog.parquet"):
        changes.setdefault(r["user_id"], {})[r["batch_id"]] = (r["transaction_count"], r["avg_amount"])
    want = []
    for _, number, r in model.membership(rows, log):
        earlier = {b: v for b, v in changes.get(r["user_id"], {}).items() if b < number}
        count, usual = earlier[max(earlier)] if earlier else (None, None)
        want.append((number, r["partition"], r["offset"], r["transaction_id"], r["user_id"], r["amount"], count, usual,
                     r["amount"] / usual if usual else None))
    got = batch.high_value_in_context(spark, odd)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert any(row[6] is not None for row in want)


def test_statistics_before_a_batch_leave_out_the_batch_itself(spark):
    rows = spark.createDataFrame([(None, 5, "x"), ("u", 5, "x"), ("u", 5, "x"), ("u", 1, "y"), ("v", 9, "z")],
                                 "user_id string, batch_id bigint, other string")
    changes = spark.createDataFrame(
        [(4, None, 1, 1.0, 1.0), (5, "u", 9, 9.0, 9.0), (3, "u", 2, None, None), (3, "u", 2, None, None)],
        "batch_id bigint, user_id string, transaction_count bigint, total_amount double, avg_amount double")
    got = with_stats_before(rows, changes).select("user_id", "batch_id", "transaction_count", "total_amount")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(None, 5, 1, 1.0), ("u", 5, 2, None), ("u", 5, 2, None), ("u", 1, None, None), ("v", 9, None, None)], key=repr)


def test_exports_survive_a_round_trip(spark, data_dir):
    got = streams.export_round_trip(spark, f"{data_dir}/odd").collect()
    assert not any(r["changed"] for r in got)
    want = []
    for source in ("tx_envelopes", "tx_run_envelopes"):
        parsed = [model.parse(r) for r in rows_of(f"{data_dir}/odd/{source}.parquet")]
        want += [(source, "high_value", *[r[c] for c in HIGH_VALUE_COLUMNS], None, None, None)
                 for r in model.last_n(model.high_value(parsed), 10)]
        want += [(source, "user_stats", None, user, None, None, *values) for user, values in model.user_stats(parsed).items()]
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted(want, key=repr)


# Made-up ids with everything that CSV readers trip over.
AWKWARD = ["", " ", "NULL", "null", "\\N", "a,b", 'say "x"', "back\\slash", "back\\", '\\"', "tab\there", "two\nlines",
           "old\r\nlines", "older\rlines", " outer ", "#note", "=1+1", "é€😀", "﻿mark", "'", '"', None]


def test_a_damaged_export_is_reported(spark, scratch):
    table = spark.createDataFrame([(user, i, float(i), None) for i, user in enumerate(AWKWARD)], USER_STATS)
    path = export_user_stats(table, scratch)
    read = read_export(spark, path, streams.EXPORT_USER_STATS_SCHEMA)
    assert not [r for r in judged_rows(compare_bags(table, read)).collect() if r["changed"]]
    for part in glob.glob(f"{path}/*.csv"):
        with open(part, newline="") as file:
            text = file.read()
        with open(part, "w", newline="") as file:
            file.write(text.replace("#note", "# note").replace("=1+1,16,16.0,", "=1+1,16,99.0,"))
        crc = os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc")
        os.path.exists(crc) and os.remove(crc)
    compared = compare_bags(table, read_export(spark, path, streams.EXPORT_USER_STATS_SCHEMA))
    assert sorted(r["user_id"] for r in judged_rows(compared).collect() if r["changed"]) == ["# note", "=1+1"]
    found = {(r["before"] and (r["before"]["user_id"], r["before"]["total_amount"]),
              r["after"] and (r["after"]["user_id"], r["after"]["total_amount"]))
             for r in changed_rows(compared, ["user_id"]).collect()}
    assert found == {(("=1+1", 16.0), ("=1+1", 99.0)), (("#note", 15.0), None), (None, ("# note", 15.0))}


def test_stored_versions_stay_bounded_and_retries_work(spark, scratch):
    schema = "transaction_id string, user_id string, amount double, timestamp string, kafka_timestamp timestamp, partition int, offset bigint"
    buffer = RecentBuffer(f"{scratch}/buffer", 3, keep=4)
    one = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in spark.createDataFrame([], schema).schema])
    for number in range(12):
        rows = one.withColumns({"transaction_id": F.lit(f"t{number}"), "offset": F.lit(number).cast("bigint"),
                                "kafka_timestamp": F.timestamp_seconds(F.lit(number)), "partition": F.lit(0)})
        buffer(rows, number)
    buffer(rows, number)
    assert [r["transaction_id"] for r in buffer.read(spark).orderBy("position").collect()] == ["t9", "t10", "t11"]
    assert len(os.listdir(f"{scratch}/buffer/versions")) == 4
    assert len(glob.glob(f"{scratch}/buffer/commits/slot=*")) == 4


def test_a_version_never_replaces_the_one_it_is_built_from(spark, scratch):
    """Also if their numbers are a multiple of the kept versions apart."""
    table = StatsTable(f"{scratch}/stats")
    columns = "user_id string, transaction_count bigint, total_amount double, avg_amount double"
    table.seed(spark.createDataFrame([("u1", 1, 5.0, 5.0), ("u2", 1, 7.0, 7.0)], columns))
    for batch_id in (24, 24, 49, 299):
        table(spark.createDataFrame([(batch_id, "u1", batch_id, 9.0, 9.0)], f"batch_id bigint, {columns}"), batch_id)
        assert sorted((r.user_id, r.transaction_count) for r in table.read(spark).collect()) == [("u1", batch_id), ("u2", 1)]


def test_totals_of_users_with_many_spellings(spark, data_dir):
    from ledgerflow.operators.user_ids import canonical_id
    tx = batch.transactions(spark, f"{data_dir}/odd").withColumn("canonical_id", canonical_id(F.col("user_id")))
    want = {r[0]: r[1] for r in tx.groupBy("canonical_id").agg(money_sum(total(F.col("amount")))).collect()}
    got = {r["canonical_id"]: r["total_amount"] for r in batch.unify_user_ids(spark, f"{data_dir}/odd").collect()}
    assert got == want
