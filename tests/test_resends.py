"""Lost offsets, repeated producer runs, spellings of user ids and the compact
changelog, compared with plain loops over the odd tables."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import changelog, dedup, resends
from ledgerflow.plans import batch
from ledgerflow.sinks.kafka import encode_messages
from tests import model


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("width", [7, resends.SLICE])
def test_lost_ranges(spark, odd, width):
    times = defaultdict(dict)
    for r in table(odd, "tx_envelopes") + table(odd, "tx_run_envelopes"):
        times[r["topic"], r["partition"]][r["offset"]] = r["timestamp"].replace(tzinfo=None)
    want = Counter()
    for place, found in times.items():
        before = -1
        for offset in sorted(found):
            if offset > before + 1:
                want[(*place, before + 1, offset - 1, offset - before - 1, found.get(before), found[offset])] += 1
            before = offset
    columns = ["topic", "partition", "offset", "timestamp"]
    rows = batch.envelopes(spark, odd).select(*columns).unionByName(
        spark.read.parquet(f"{odd}/tx_run_envelopes.parquet").select(*columns))
    got = Counter((*r[:5], *(t and t.replace(tzinfo=None) for t in r[5:]))
                  for r in resends.lost_ranges(rows, width).collect())
    assert got == want and want


def test_run_resends(spark, odd):
    seen, last, want = set(), {}, defaultdict(Counter)
    records = [(model.parse(r), r) for r in table(odd, "tx_run_envelopes")]
    for t, r in sorted(records, key=lambda p: (*model.arrival(p[0]), p[0]["topic"])):
        if (place := (t["topic"], t["partition"], t["offset"])) in seen:
            continue
        seen.add(place)
        run = next((h["value"].decode() for h in r["headers"] or [] if h["key"] == "run_id" and h["value"] is not None), None)
        contents = t["user_id"], t["amount"], t["timestamp"]
        if (key := t["transaction_id"]) is None:
            want[run]["without_id"] += 1
        else:
            want[run]["new_transactions" if key not in last else "unchanged" if last[key] == contents else "changed"] += 1
            last[key] = contents
    got = batch.producer_run_resends(spark, odd).collect()
    kinds = ["new_transactions", "unchanged", "changed", "without_id"]
    assert {r.run_id: [r[k] for k in kinds] for r in got} == {run: [c[k] for k in kinds] for run, c in want.items()}
    assert all(r.records == sum(r[k] for k in kinds) for r in got)


def canonical(user_id):
    if user_id is None:
        return None
    text = user_id.translate({0xFF10 + d: str(d) for d in range(10)}).strip()
    return re.sub(r"\A([0-9]+)\.0\Z", r"\1", text) or None


def test_unified_users(spark, odd):
    rows = [model.parse(r) for r in table(odd, "tx_envelopes")]
    spellings = defaultdict(set)
    for r in rows:
        spellings[canonical(r["user_id"])].add(r["user_id"])
    stats = model.user_stats([{**r, "user_id": canonical(r["user_id"])} for r in rows])
    want = Counter((u, len(spellings[u] - {None}), *values) for u, values in stats.items())
    assert rows_of(batch.unify_user_ids(spark, odd)) == want


def test_compact_changelog_serves_later_reads(spark, odd):
    full = batch.read_table(spark, odd, "stats_changelog")
    last = full.agg({"batch_id": "max"}).first()[0]
    compact = batch.compact_stats_changelog(spark, odd)
    assert compact.count() < full.dropDuplicates().count()
    for as_of in (last // 2, last // 2 + 1, last):
        assert (rows_of(changelog.stats_as_of_batch(compact, as_of))
                == rows_of(changelog.stats_as_of_batch(full, as_of)))
    assert rows_of(changelog.compact_changelog(compact, last // 2)) == rows_of(compact)


def test_source_rows_still_to_send(spark, odd):
    fields = ["transaction_id", "user_id", "amount", "timestamp"]
    objects = [o for o in (model.payload(r["value"]) for r in table(odd, "tx_envelopes")) if o is not None]
    sent = {tuple(model.field_text(o, f) for f in fields) for o in objects}
    want = {tuple(r[f] for f in fields) for r in table(odd, "tx_source_rows")} - sent - {tuple(fields)}
    assert rows_of(batch.publish_missing_rows(spark, odd)) == Counter(want)
    assert want and sent & {tuple(r[f] for f in fields) for r in table(odd, "tx_source_rows")}


def test_nothing_is_missing_once_the_missing_rows_were_sent(spark):
    schema = "transaction_id string, user_id string, amount string, timestamp string"
    # Made-up rows: a correction, a repeated row, an empty text and a row without any field.
    source = spark.createDataFrame([("a", "u", "1.0", None), ("a", "u", "1.00", None), ("b", "", "2", "t"),
                                    ("b", "", "2", "t"), (None, None, None, None)], schema)

    def records(messages):
        return messages.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                               F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))

    topic = records(encode_messages(source.limit(1)).union(spark.sql("SELECT CAST(NULL AS BINARY), CAST('broken' AS BINARY)")))
    missing = dedup.missing_rows(source, topic)
    assert rows_of(missing) == Counter([("a", "u", "1.00", None), ("b", "", "2", "t"), (None, None, None, None)])
    assert dedup.missing_rows(source, topic.unionByName(records(encode_messages(missing)))).isEmpty()
