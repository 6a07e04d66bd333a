"""Parsing, validation and per-user statistics on hand-built dirty messages,
and parsing of a whole odd table against the brute-force model."""

import csv
import glob
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import parse_amount
from ledgerflow.operators import audit, parse, stats
from ledgerflow.operators.approx import sample_transactions
from ledgerflow.operators.ranking import rank_users, recent_stats
from ledgerflow.operators.filters import high_value_rows, keyword_messages
from ledgerflow.operators.reports import alert_lines
from ledgerflow.schemas import ENVELOPE
from ledgerflow.sinks.files import export_csv, read_export
from ledgerflow.sources.topic import kafka_options
from tests import model

T0 = datetime(2024, 3, 1, 9, 0, 0, tzinfo=timezone.utc)


def message(tid, uid, amount, ts="2024-03-01 09:00:00", raw_amount=False):
    parts = []
    for name, v in (("transaction_id", tid), ("user_id", uid)):
        if v is not None:
            parts.append(f'"{name}": "{v}"')
    if amount is not None:
        parts.append(f'"amount": {amount}' if raw_amount else f'"amount": "{amount}"')
    if ts is not None:
        parts.append(f'"timestamp": "{ts}"')
    return ("{" + ", ".join(parts) + "}").encode()


# Made-up messages covering the dirty cases: threshold, duplicates, bad and
# missing fields, malformed JSON, a NULL user, a long id.
EDGE = [
    message("a1", "u1", "200"),
    message("a2", "u1", "200.01"),
    message("a3", "u2", "450.50"),
    message("a3", "u2", "450.50"),
    message("a4", "u2", "abc"),
    message(None, "u3", "300"),
    message("a5", "u3", "-25.25", ts="03/01/2024"),
    message("a6", "u4", "nan"),
    b"not json",
    message("a7", None, "10"),
    message("abcdefghijklmnop", "u5", "400.01", raw_amount=True),
]


@pytest.fixture()
def edge(spark):
    rows = [(None, v, "transactions", 0, i, T0, 0) for i, v in enumerate(EDGE)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_edge_statistics(edge):
    got = {r["user_id"]: (r["transaction_count"], r["total_amount"], r["avg_amount"])
           for r in stats.user_stats(parse.parse_transactions(edge)).collect()}
    assert got == {
        "u2": (3, 901.00, 450.50),
        "u1": (2, 400.01, 200.01),
        "u5": (1, 400.01, 400.01),
        "u3": (1, 274.75, 137.38),
        None: (1, 10.00, 10.00),
        "u4": (1, None, None),
    }


def test_edge_ranking_breaks_ties_by_user(edge):
    ranked = rank_users(stats.user_stats(parse.parse_transactions(edge))).orderBy("rank").collect()
    assert [r["user_id"] for r in ranked] == ["u2", "u1", "u5", "u3", None, "u4"]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]


def test_edge_high_value_and_recent(edge):
    hv = high_value_rows(parse.parse_transactions(edge))
    assert sorted(r["offset"] for r in hv.collect()) == [1, 2, 3, 5, 10]
    r = recent_stats(hv, 3).first()
    assert (r["high_value_count"], r["total_amount"], r["avg_amount"], r["min_amount"],
            r["max_amount"]) == (3, 1150.51, 383.50, 300.00, 450.50)


def test_edge_times_and_overall(edge):
    tx = parse.parse_transactions(edge)
    null_times = sorted(r["offset"] for r in tx.filter("transaction_timestamp IS NULL").collect())
    assert null_times == [6, 8]
    o = stats.overall_totals(stats.user_stats(tx)).first()
    assert (o["active_users"], o["total_transactions"], o["total_amount"],
            o["avg_per_transaction"]) == (6, 9, 1985.77, 220.64)


def test_edge_alert_line(edge):
    lines = {r["offset"]: r["line"] for r in alert_lines(high_value_rows(
        parse.parse_transactions(edge))).collect()}
    assert lines[10] == "abcdefghijkl... | User: u5 | $400.01"
    assert lines[5] == "null... | User: u3 | $300.00"


def test_edge_quarantine_reasons(edge):
    got = {r["offset"]: r["reason"] for r in parse.quarantine(edge).collect()}
    assert got == {4: "bad_amount", 5: "missing_id", 6: "bad_time", 7: "bad_amount",
                   8: "undecodable", 9: "missing_id"}


def test_empty_null_and_invalid_utf8_values(spark):
    # Made-up bad messages: NULL, empty, invalid UTF-8, array, scalar, {}.
    values = [None, b"", b'{"transaction_id": "x\xff", "user_id": "u"}',
              b'[{"transaction_id": "a"}]', b'"text"', b"{}",
              b'{"transaction_id": "t", "user_id": "u", "amount": NaN}']
    rows = [(None, v, "t", 1, i, T0, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE)
    parsed = parse.parse_transactions(df).orderBy("offset").collect()
    assert all(r["transaction_id"] is None and r["user_id"] is None for r in parsed)
    reasons = {r["offset"]: r["reason"] for r in parse.quarantine(df).collect()}
    assert reasons == {0: "undecodable", 1: "undecodable", 2: "undecodable", 3: "undecodable",
                       4: "undecodable", 5: "missing_id", 6: "undecodable"}


def test_ansi_off_gives_same_parse(spark, edge):
    before = sorted(map(tuple, parse.parse_transactions(edge).collect()), key=repr)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(map(tuple, parse.parse_transactions(edge).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


def _rows(path):
    return pq.read_table(path).to_pylist()


def test_parse_matches_model_on_odd_table(spark, data_dir):
    path = f"{data_dir}/odd/tx_envelopes.parquet"
    envelopes = _rows(path)
    want = sorted(
        ((t["partition"], t["offset"], t["transaction_id"], t["user_id"], t["amount"],
          t["timestamp"], t["transaction_timestamp"], model.reason(t))
         for t in map(model.parse, envelopes)), key=repr)
    checked = parse.with_payload_and_reason(spark.read.schema(ENVELOPE).parquet(path))
    got = sorted(((r["partition"], r["offset"], r["transaction_id"], r["user_id"], r["amount"],
                   r["timestamp"], r["transaction_timestamp"], r["reason"])
                  for r in checked.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_user_stats_match_model_on_odd_table(spark, data_dir):
    path = f"{data_dir}/odd/tx_envelopes.parquet"
    want = model.user_stats([model.parse(e) for e in _rows(path)])
    got = {r["user_id"]: (r["transaction_count"], r["total_amount"], r["avg_amount"])
           for r in stats.user_stats(parse.parse_transactions(
               spark.read.schema(ENVELOPE).parquet(path)).repartition(7)).collect()}
    assert got == want


def record(spark, *values):
    return spark.createDataFrame([(None, v, "t", 1, i, T0, 0) for i, v in enumerate(values)], ENVELOPE)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_no_amount_can_fail_or_vanish(spark, ansi):
    # Made-up amounts: sub-cent ones, half cents, and some beyond any decimal.
    amounts = {"tiny": ["0.004"] * 3, "half": ["0.01", "0.02"], "minus": ["-0.01", "-0.02"], "big": ["1e17", "1"],
               "huge": ["1e300", "5", "1e300"], "none": ["x"]}
    rows = record(spark, *[message(f"t{k}", u, a) for u, found in amounts.items() for k, a in enumerate(found)])
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r.user_id: (r.total_amount, r.avg_amount)
               for r in stats.user_stats(parse.parse_transactions(rows)).collect()}
        assert stats.amount_outliers(parse.parse_transactions(rows), min_rows=1).count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == {"tiny": (0.01, 0.0), "half": (0.03, 0.02), "minus": (-0.03, -0.02), "big": (1e17 + 1, (1e17 + 1) / 2),
                   "huge": (2e300, 2e300 / 3), "none": (None, None)}


def test_only_one_whole_object_is_a_payload(spark):
    good = message("a", "u", "5")
    # Made-up malformed values: text after, before and between objects.
    bad = [good + b" junk", good + good, good + b"}", good + b"," + good, b"x" + good, good[:-1], b"[" + good + b"]"]
    rows = record(spark, b" \n" + good + b"\t", *bad)
    got = {r.offset: r.transaction_id for r in parse.parse_transactions(rows).collect()}
    assert got == {0: "a"} | {k + 1: None for k in range(len(bad))}
    assert {r.offset: r.reason for r in parse.quarantine(rows).collect()} == {k + 1: "undecodable" for k in range(len(bad))}


def test_a_time_with_a_line_break_is_no_time(spark):
    rows = record(spark, message("a", "u", "5", "2024-03-01 09:00:00\\n"))
    assert parse.parse_transactions(rows).first().transaction_timestamp is None


def test_each_record_is_parsed_once(spark):
    rows = high_value_rows(parse.parse_transactions(record(spark, message("a", "u", "500"))))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_texts_and_amounts_are_worked_out_once(spark):
    rows = parse.parse_transactions(record(spark, message("a", "u", "500")))
    plan = rows.select("transaction_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    plan = stats.user_stats(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "decimal(35,20)" in line]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_texts(spark, ansi):
    # Made-up amount texts, good and bad ones.
    amounts = {"12": 12.0, "+1.": 1.0, "-.5": -0.5, "1E2": 100.0, " \t7.25\r\n": 7.25, "\u00a0\u20093\u3000\x1f": 3.0,
               "1e-400": 0.0, "1e999": None, "-1e999": None, "": None, "  ": None, None: None, "1 2": None, ".": None,
               "1,5": None, "$5": None, "nan": None, "Infinity": None, "0x10": None, "1d": None, "1f": None, "٣": None,
               "5\x00": None, "1e": None, "--1": None, "1\n2": None}
    rows = spark.createDataFrame([(text,) for text in amounts], "text string")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r.text: r.amount for r in rows.select("text", parse_amount(F.col("text")).alias("amount")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == amounts


def test_hours_ignore_the_session_time_zone(spark):
    rows = parse.parse_transactions(record(spark, message("a", "u", "5", "2026-03-08 02:30:00")))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert audit.hourly_volume(rows).first().hour == datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_repeated_field_counts_once(spark):
    got = {r.field: (r.records, r.null_values) for r in audit.payload_field_census(record(spark, b'{"x": 1, "x": null}')).collect()}
    assert got == {"x": (1, 1)}


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(20_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    one, other = (sample_transactions(rows.repartition(n)) for n in (1, 7))
    assert sorted(one.collect()) == sorted(other.collect()) and 120 < one.count() < 290


def test_exports_are_standard_csv(spark, scratch):
    # Made-up texts with everything that CSV has to quote.
    texts = ['say "hi"', "a,b", "back\\slash", "two\nlines", "", None, '"', ' padded ', '\\"']
    rows = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "id string, text string").coalesce(1)
    path = export_csv(rows, scratch, "texts")
    assert {r.id: r.text for r in read_export(spark, path, "id string, text string").collect()} == dict(map(lambda r: (r.id, r.text), rows.collect()))
    with open(glob.glob(f"{path}/part-*.csv")[0], newline="") as file:
        assert [r[1] for r in csv.reader(file)][1:] == [t or "" for t in texts]


def test_messages_as_text(spark):
    """Made-up records: bytes that are not UTF-8 become replacement characters."""
    at = datetime(2026, 3, 2, 10)
    rows = spark.createDataFrame([(b"k\xff", "é€".encode() + b"\xc3", "t", 1, 2, at, 0), (None, None, "t", 1, 3, at, 0)], ENVELOPE)
    assert [tuple(r) for r in parse.decode_envelope(rows).orderBy("offset").collect()] == [
        ("k\ufffd", "é€\ufffd", "t", 1, 2, at), (None, None, "t", 1, 3, at)]
    assert [tuple(r) for r in keyword_messages(rows, "€").collect()] == [(1, 2, "é€\ufffd")]


def test_topic_options():
    assert kafka_options("host:9092", "transactions") == {
        "kafka.bootstrap.servers": "host:9092", "subscribe": "transactions", "startingOffsets": "earliest",
        "failOnDataLoss": "false"}
