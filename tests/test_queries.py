"""Jobs over the odd tables (nulls, repeated rows, repeated keys) compared
with the brute-force model."""

from collections import Counter, defaultdict
from datetime import timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import batch, streams
from tests import model


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def rows(odd):
    return [model.parse(e) for e in pq.read_table(f"{odd}/tx_envelopes.parquet").to_pylist()]


@pytest.fixture(scope="module")
def log(odd):
    return pq.read_table(f"{odd}/offset_log.parquet").to_pylist()


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_high_value(spark, odd, rows):
    want = Counter((r["transaction_id"], r["user_id"], r["amount"], r["timestamp"])
                   for r in model.high_value(rows))
    got = bag(batch.high_value(spark, odd), ["transaction_id", "user_id", "amount", "timestamp"])
    assert got == want


def test_overall_and_top_users(spark, odd, rows):
    stats = model.user_stats(rows)
    o = batch.overall_totals(spark, odd).first()
    assert tuple(o) == model.overall_totals(stats)
    order = sorted(stats.items(), key=lambda kv: (kv[1][1] is None, -(kv[1][1] or 0),
                                                  kv[0] is None, kv[0] or ""))
    top = batch.top_users(spark, odd).orderBy("rank").collect()
    assert [(r["user_id"], r["total_amount"]) for r in top] == [(u, s[1]) for u, s in order[:5]]
    ranked = batch.rank_users(spark, odd).orderBy("rank").collect()
    assert [r["user_id"] for r in ranked] == [u for u, _ in order]
    assert [r["rank"] for r in ranked] == list(range(1, len(order) + 1))


def test_recent_and_timeline(spark, odd, rows):
    last = model.last_n(model.high_value(rows), 50)
    tl = batch.timeline(spark, odd).orderBy("point_index").collect()
    assert [r["amount"] for r in tl] == [r["amount"] for r in last]
    s = batch.recent_high_value_stats(spark, odd).first()
    total = sum(model.dec(r["amount"]) for r in last)
    assert s["high_value_count"] == len(last)
    assert s["total_amount"] == model.money(total)
    assert s["avg_amount"] == model.money(total / len(last))
    assert s["max_amount"] == max(r["amount"] for r in last)


def test_dedup_and_duplicates(spark, odd, rows):
    want = Counter((r["partition"], r["offset"]) for r in model.dedup(rows))
    got = bag(batch.dedup_transactions(spark, odd), ["partition", "offset"])
    assert got == want
    positions = defaultdict(set)
    copies = Counter()
    payloads = defaultdict(set)
    for r in rows:
        if r["transaction_id"] is not None:
            positions[r["transaction_id"]].add((r["topic"], r["partition"], r["offset"]))
            copies[r["transaction_id"]] += 1
            payloads[r["transaction_id"]].add(r["value"])
    want_report = {t: (len(p), copies[t] - len(p), len(payloads[t]))
                   for t, p in positions.items() if len(p) > 1}
    got_report = {r["transaction_id"]: (r["records"], r["landed_copies"], r["distinct_payloads"])
                  for r in batch.duplicate_report(spark, odd).collect()}
    assert got_report == want_report


def test_hourly_volume(spark, odd, rows):
    groups = defaultdict(list)
    for r in rows:
        if r["transaction_timestamp"] is not None:
            groups[model.hour_floor(r["transaction_timestamp"])].append(r)
    want = {}
    for h, rs in groups.items():
        amounts = [model.dec(r["amount"]) for r in rs if r["amount"] is not None]
        want[h] = (len(rs), len(amounts), model.money(sum(amounts)) if amounts else None,
                   sum(1 for r in rs if r["amount"] is not None and r["amount"] > 200),
                   len({r["user_id"] for r in rs if r["user_id"] is not None}))
    got = {r["hour"]: (r["transactions"], r["valid_amounts"], r["total_amount"],
                       r["high_value_count"], r["distinct_users"])
           for r in batch.hourly_volume(spark, odd).collect()}
    assert got == want


def test_late_and_out_of_order(spark, odd, rows):
    want = Counter((r["partition"], r["offset"]) for r in rows
                   if r["transaction_timestamp"] is not None
                   and model.lag_seconds(r["kafka_timestamp"], r["transaction_timestamp"]) > 600)
    assert bag(batch.late_transactions(spark, odd), ["partition", "offset"]) == want
    records = {(r["topic"], r["partition"], r["offset"]): r["kafka_timestamp"] for r in rows}
    want_ooo = {k for k, ts in records.items()
                if (k[0], k[1], k[2] - 1) in records and records[(k[0], k[1], k[2] - 1)] > ts}
    got = {(r["topic"], r["partition"], r["offset"])
           for r in batch.out_of_order_messages(spark, odd).collect()}
    assert got == want_ooo


def test_batch_membership_and_counts(spark, odd, rows, log):
    member = model.membership(rows, log)
    want = Counter((q, b, r["topic"], r["partition"], r["offset"]) for q, b, r in member)
    got = bag(batch.batch_membership(spark, odd),
              ["query_name", "batch_id", "topic", "partition", "offset"])
    assert got == want
    hv = Counter(b for q, b, r in member
                 if q == "high_value" and r["amount"] is not None and r["amount"] > 200)
    got_counts = {r["batch_id"]: (r["row_count"], r["not_shown"])
                  for r in batch.batch_counts(spark, odd).collect()}
    assert got_counts == {b: (n, max(n - 5, 0)) for b, n in hv.items()}
    per_batch = defaultdict(list)
    for q, b, r in member:
        if q == "high_value" and r["amount"] is not None and r["amount"] > 200:
            per_batch[b].append(r)
    want_preview = Counter()
    for b, rs in per_batch.items():
        for i, r in enumerate(sorted(rs, key=model.arrival)[:5], start=1):
            want_preview[(b, i, r["transaction_id"], r["amount"])] += 1
    got_preview = bag(batch.batch_preview(spark, odd),
                      ["batch_id", "position", "transaction_id", "amount"])
    assert got_preview == want_preview


def test_resume_offsets(spark, odd, log):
    want = model.resume_offsets(log)
    got = {(r["query_name"], r["partition"]): (r["last_committed_batch"], r["next_batch_id"],
                                               r["resume_offset"])
           for r in batch.resume_offsets(spark, odd).collect()}
    assert got == want


def test_update_stream_and_dashboard(spark, odd, rows, log):
    member = [(b, r) for q, b, r in model.membership(rows, log) if q == "user_stats"]
    batches = sorted({r["batch_id"] for r in log
                      if r["query_name"] == "user_stats" and r["committed_at"] is not None})
    got = {(r["batch_id"], r["user_id"]): (r["transaction_count"], r["total_amount"],
                                          r["avg_amount"])
           for r in streams.user_stats_updates(spark, odd).collect()}
    want = {}
    dash = {}
    for b in batches:
        through = [r for bb, r in member if bb <= b]
        stats = model.user_stats(through)
        changed = {r["user_id"] for bb, r in member if bb == b}
        for u in changed:
            want[(b, u)] = stats[u]
        totals = [Decimal(repr(t)) for _, t, _ in stats.values() if t is not None]
        dash[b] = (len(stats), sum(c for c, _, _ in stats.values()),
                   model.money(sum(totals)) if totals else None)
    assert got == want
    got_dash = {r["batch_id"]: (r["active_users"], r["total_transactions"], r["total_amount"])
                for r in batch.dashboard_refreshes(spark, odd).collect()}
    assert got_dash == dash


def test_running_user_total(spark, odd, rows):
    want = Counter(model.running_totals(rows))
    got = bag(batch.running_user_total(spark, odd),
              ["partition", "offset", "user_id", "amount", "running_total"])
    assert got == want


def test_changelog_jobs(spark, odd):
    changelog = pq.read_table(f"{odd}/stats_changelog.parquet").to_pylist()
    snapshot = pq.read_table(f"{odd}/stats_snapshot.parquet").to_pylist()
    latest = model.latest_changes(changelog)
    merged = {r["user_id"]: (r["transaction_count"], r["total_amount"], r["avg_amount"])
              for r in snapshot}
    merged.update({u: (r["transaction_count"], r["total_amount"], r["avg_amount"])
                   for u, r in latest.items()})
    got = bag(batch.upsert_user_stats(spark, odd),
              ["user_id", "transaction_count", "total_amount", "avg_amount"])
    assert got == Counter((u, *v) for u, v in merged.items())
    bound = max(r["batch_id"] for r in changelog) // 2
    as_of = model.latest_changes(changelog, bound)
    got_as_of = {r["user_id"]: (r["as_of_batch"], r["transaction_count"])
                 for r in batch.stats_as_of_batch(spark, odd).collect()}
    assert got_as_of == {u: (bound, r["transaction_count"]) for u, r in as_of.items()}


def test_source_jobs(spark, odd, rows):
    src = [r for r in pq.read_table(f"{odd}/tx_source_rows.parquet").to_pylist()
           if (r["transaction_id"], r["user_id"], r["amount"], r["timestamp"])
           != ("transaction_id", "user_id", "amount", "timestamp")]
    typed = batch.load_source_csv(spark, odd)
    assert typed.count() == len(src)
    want_amounts = Counter(model.amount_value(r["amount"]) for r in src)
    assert bag(typed, ["amount"]) == Counter({(k,): v for k, v in want_amounts.items()})
    versions = defaultdict(set)
    counts = Counter()
    for r in src:
        if r["transaction_id"] is not None:
            versions[r["transaction_id"]].add((r["user_id"], r["amount"], r["timestamp"]))
            counts[r["transaction_id"]] += 1
    want = {t: (counts[t], len(v)) for t, v in versions.items() if len(v) > 1}
    got = {r["transaction_id"]: (r["rows"], r["versions"])
           for r in batch.conflicting_source_rows(spark, odd).collect()}
    assert got == want
    topic_positions = defaultdict(set)
    topic_amounts = defaultdict(set)
    for r in rows:
        if r["transaction_id"] is not None:
            topic_positions[r["transaction_id"]].add((r["topic"], r["partition"], r["offset"]))
            if r["amount"] is not None:
                topic_amounts[r["transaction_id"]].add(r["amount"])
    src_amounts = defaultdict(set)
    for r in src:
        if r["transaction_id"] is not None and model.amount_value(r["amount"]) is not None:
            src_amounts[r["transaction_id"]].add(model.amount_value(r["amount"]))
    want_rec = {}
    for t in versions:
        published = t in topic_positions
        want_rec[t] = (published, (bool(src_amounts[t] & topic_amounts[t]) if published else None),
                       len(topic_positions.get(t, ())))
    got_rec = {r["transaction_id"]: (r["published"], r["amount_agrees"], r["topic_records"])
               for r in batch.source_vs_topic_reconcile(spark, odd).collect()}
    assert got_rec == want_rec


def test_validation_summary_law(spark, odd, rows):
    got = batch.validation_summary(spark, odd).collect()
    assert sum(r["records"] for r in got) == len(rows)
    for r in got:
        assert r["records"] == (r["clean"] + r["undecodable"] + r["missing_id"]
                                + r["bad_amount"] + r["bad_time"])
    reasons = Counter(model.reason(r) for r in rows)
    assert sum(r["undecodable"] for r in got) == reasons["undecodable"]
    assert sum(r["clean"] for r in got) == reasons[None]


def test_payload_field_census(spark, odd, rows):
    records = Counter()
    nulls = Counter()
    for r in rows:
        obj = model.payload(r["value"])
        if obj is None:
            continue
        for k, v in obj.items():
            records[k] += 1
            nulls[k] += v is None
    got = {r["field"]: (r["records"], r["null_values"])
           for r in batch.payload_field_census(spark, odd).collect()}
    assert got == {k: (records[k], nulls[k]) for k in records}


def test_approximate_views_within_bounds(spark, odd, rows):
    users_by_hour = defaultdict(set)
    for r in rows:
        if r["transaction_timestamp"] is not None and r["user_id"] is not None:
            users_by_hour[model.hour_floor(r["transaction_timestamp"])].add(r["user_id"])
    for r in batch.approx_distinct_users_hourly(spark, odd).collect():
        exact = len(users_by_hour.get(r["hour"], ()))
        assert abs(r["approx_users"] - exact) <= 0.05 * exact
    n = len(rows)
    counts = Counter(r["user_id"] for r in rows if r["user_id"] is not None)
    got = {r["user_id"]: r["approx_records"] for r in batch.approx_top_users(spark, odd).collect()}
    for u, c in counts.items():
        if c >= 0.011 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, c in got.items():
        assert abs(c - counts[u]) <= 0.001 * n
    sample = batch.sample_transactions(spark, odd).count()
    f = 0.01
    assert abs(sample - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1


def test_percentiles_within_rank_error(spark, odd, rows):
    amounts = defaultdict(list)
    for r in rows:
        if r["amount"] is not None:
            amounts[r["user_id"]].append(r["amount"])
    for r in batch.approx_amount_percentiles(spark, odd).collect():
        values = sorted(amounts[r["user_id"]])
        n = len(values)
        slack = max(1, 0.01 * n)
        for p, got in (("p50", r["p50"]), ("p90", r["p90"]), ("p99", r["p99"])):
            target = -(-int(float(p[1:]) * n) // 100) if False else None
            q = {"p50": 0.5, "p90": 0.9, "p99": 0.99}[p]
            import math
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo <= target + slack and hi >= target - slack


def _utc_naive(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_user_stats_by_partition_hour(spark, odd, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["partition"], model.hour_floor(r["kafka_timestamp"]), r["user_id"])].append(r)
    per_hour = Counter()
    for (p, h, _), members in groups.items():
        per_hour[(p, h)] += len(members)
    want = {}
    for (p, h, u), members in groups.items():
        count, total, mean = model.user_stats(members)[u]
        want[(p, _utc_naive(h), u)] = (len(members), count, total, mean,
                                       len(members) / per_hour[(p, h)])
    got = {(r["partition"], _utc_naive(r["hour"]), r["user_id"]):
           (r["messages"], r["transaction_count"], r["total_amount"], r["avg_amount"],
            r["share_of_messages"])
           for r in batch.user_stats_by_partition_hour(spark, odd).collect()}
    assert got == want
