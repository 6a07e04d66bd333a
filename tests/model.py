"""A brute-force, single-machine model of the jobs, written directly from
their definitions with the Python standard library (strict UTF-8 and JSON
decoding, exact Decimal money).  Tests compare the Spark jobs with it on
small inputs; it is deliberately simple, not fast."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME_FORM = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
CENT = Decimal("0.01")


def money(d: Decimal | None) -> float | None:
    return None if d is None else float(d.quantize(CENT, rounding=ROUND_HALF_UP))


def strict_text(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def payload(value: bytes | None) -> dict | None:
    """The JSON object of a message, by RFC 8259 (no NaN or Infinity tokens)."""
    text = strict_text(value)
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def field_text(obj: dict | None, name: str) -> str | None:
    if obj is None or name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def amount_value(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    if not NUMERAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def time_value(text: str | None) -> datetime | None:
    if text is None or not TIME_FORM.fullmatch(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse(env: dict) -> dict:
    obj = payload(env["value"])
    tid, uid, amt, ts = (field_text(obj, f) for f in
                         ("transaction_id", "user_id", "amount", "timestamp"))
    return {"topic": env["topic"], "partition": env["partition"], "offset": env["offset"],
            "kafka_timestamp": env["timestamp"], "transaction_id": tid, "user_id": uid,
            "amount": amount_value(amt), "timestamp": ts,
            "transaction_timestamp": time_value(ts), "value": env["value"]}


def reason(t: dict) -> str | None:
    def blank(s):
        return s is None or s.strip() == ""
    missing = blank(t["transaction_id"]) or blank(t["user_id"])
    if payload(t["value"]) is None:
        return "undecodable"
    if missing:
        return "missing_id"
    if t["amount"] is None:
        return "bad_amount"
    if t["transaction_timestamp"] is None:
        return "bad_time"
    return None


def dec(amount: float) -> Decimal:
    return Decimal(repr(amount))


def user_stats(rows: list[dict]) -> dict:
    groups = defaultdict(lambda: [0, Decimal(0), 0])
    for r in rows:
        g = groups[r["user_id"]]
        if r["transaction_id"] is not None:
            g[0] += 1
        if r["amount"] is not None:
            g[1] += dec(r["amount"])
            g[2] += 1
    return {u: (c, money(s) if n else None, money(s / n) if n else None)
            for u, (c, s, n) in groups.items()}


def arrival(t: dict):
    return (t["kafka_timestamp"], t["partition"], t["offset"])


def high_value(rows: list[dict], threshold: float = 200) -> list[dict]:
    return [r for r in rows if r["amount"] is not None and r["amount"] > threshold]


def last_n(rows: list[dict], n: int) -> list[dict]:
    return sorted(rows, key=arrival)[-n:] if n else []


def overall_totals(stats: dict) -> tuple:
    users = len(stats)
    tx = sum(c for c, _, _ in stats.values())
    total = sum((dec(t) for _, t, _ in stats.values() if t is not None), Decimal(0))
    return (users, tx, money(total), money(total / tx) if tx else 0.0)


def dedup(rows: list[dict]) -> list[dict]:
    by_pos = {}
    for r in rows:
        by_pos.setdefault((r["topic"], r["partition"], r["offset"]), r)
    first = {}
    out = []
    for r in by_pos.values():
        if r["transaction_id"] is None:
            out.append(r)
        elif r["transaction_id"] not in first or arrival(r) < arrival(first[r["transaction_id"]]):
            first[r["transaction_id"]] = r
    return out + list(first.values())


def committed_ranges(log: list[dict]) -> set:
    return {(r["query_name"], r["batch_id"], r["topic"], r["partition"], r["start_offset"],
             r["end_offset"]) for r in log if r["committed_at"] is not None}


def membership(rows: list[dict], log: list[dict]) -> list[tuple]:
    ranges = committed_ranges(log)
    out = []
    for r in rows:
        for (q, b, topic, part, start, end) in ranges:
            if topic == r["topic"] and part == r["partition"] and start <= r["offset"] < end:
                out.append((q, b, r))
    return out


def resume_offsets(log: list[dict]) -> dict:
    rows = {(r["query_name"], r["batch_id"], r["run_id"], r["topic"], r["partition"]): r
            for r in log}.values()
    last = {}
    for r in rows:
        if r["committed_at"] is not None:
            last[r["query_name"]] = max(last.get(r["query_name"], -1), r["batch_id"])
    out = {}
    for r in rows:
        key = (r["query_name"], r["partition"])
        lc = last.get(r["query_name"])
        out.setdefault(key, [lc, 0 if lc is None else lc + 1, 0])
        if lc is not None and r["committed_at"] is not None and r["batch_id"] == lc:
            out[key][2] = max(out[key][2], r["end_offset"])
    return {k: tuple(v) for k, v in out.items()}


def running_totals(rows: list[dict]) -> list[tuple]:
    kept = sorted((r for r in rows if r["user_id"] is not None and r["amount"] is not None),
                  key=arrival)
    acc = defaultdict(Decimal)
    out = []
    for r in kept:
        acc[r["user_id"]] += dec(r["amount"])
        out.append((r["partition"], r["offset"], r["user_id"], r["amount"],
                    money(acc[r["user_id"]])))
    return out


def hour_floor(t: datetime) -> datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def lag_seconds(kafka_ts: datetime, ntz: datetime) -> float:
    return (kafka_ts - ntz.replace(tzinfo=timezone.utc)) / timedelta(seconds=1)


def latest_changes(changelog: list[dict], as_of: int | None = None) -> dict:
    out = {}
    for r in changelog:
        if as_of is not None and r["batch_id"] > as_of:
            continue
        cur = out.get(r["user_id"])
        if cur is None or r["batch_id"] > cur["batch_id"]:
            out[r["user_id"]] = r
    return out
