"""DuckDB SQL stating what the batch jobs return, over the same tables
registered as views under their names.  Each statement is self-contained;
they share the typed-transaction definition ``TRANSACTIONS``.  Money is summed
in whole cents and means are rounded half away from zero, as in the jobs.
"""

from __future__ import annotations

# Decimal numeral accepted as an amount, and the one accepted time layout.
_NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _typed(text: str, amount: str, ts: str) -> str:
    return f"""CASE WHEN regexp_full_match(regexp_replace({amount}, '^\\s+|\\s+$', '', 'g'), '{_NUMERAL}')
              AND isfinite(TRY_CAST(regexp_replace({amount}, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace({amount}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""


def _time(ts: str) -> str:
    return (f"CASE WHEN regexp_full_match({ts}, '{_TIME}') "
            f"THEN try_strptime({ts}, '%Y-%m-%d %H:%M:%S') END")


# Typed transactions (T) from the landed topic records, plus helpers.
TRANSACTIONS = f"""
WITH env AS (
  SELECT *, try(decode(value)) AS _text FROM tx_envelopes),
obj AS (
  SELECT *, CASE WHEN _text IS NOT NULL AND json_valid(_text) AND json_type(_text) = 'OBJECT'
                 THEN _text END AS _j FROM env),
raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, value, _j,
         json_extract_string(_j, '$.transaction_id') AS transaction_id,
         json_extract_string(_j, '$.user_id') AS user_id,
         json_extract_string(_j, '$.amount') AS _amount,
         json_extract_string(_j, '$.timestamp') AS ts_text
  FROM obj),
tx AS (
  SELECT topic, "partition"::INTEGER AS "partition", "offset"::BIGINT AS "offset", kafka_timestamp,
         transaction_id, user_id, {_typed('_j', '_amount', 'ts_text')} AS amount,
         ts_text AS "timestamp", {_time('ts_text')} AS transaction_timestamp,
         value, _j
  FROM raw),
t AS (SELECT *, round(amount * 100)::BIGINT AS cents FROM tx),
hv AS (SELECT * FROM t WHERE amount > 200),
us AS (
  SELECT user_id, count(transaction_id)::BIGINT AS transaction_count,
         sum(cents)::DOUBLE / 100 AS total_amount,
         (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))))::DOUBLE / 100
           AS avg_amount
  FROM t GROUP BY user_id),
ranges AS (
  SELECT DISTINCT query_name, batch_id, topic, "partition", start_offset, end_offset
  FROM offset_log WHERE committed_at IS NOT NULL),
membership AS (
  SELECT r.query_name, r.batch_id, t.*
  FROM t JOIN ranges r ON t.topic = r.topic AND t."partition" = r."partition"
   AND t."offset" >= r.start_offset AND t."offset" < r.end_offset),
log AS (SELECT DISTINCT * FROM offset_log),
last_committed AS (
  SELECT query_name, max(batch_id) AS last_committed_batch FROM log
  WHERE committed_at IS NOT NULL GROUP BY query_name),
resume AS (
  SELECT p.query_name, p."partition"::INTEGER AS "partition", l.last_committed_batch,
         coalesce(l.last_committed_batch + 1, 0)::BIGINT AS next_batch_id,
         coalesce((SELECT max(end_offset) FROM log c
                   WHERE c.query_name = p.query_name AND c."partition" = p."partition"
                     AND c.committed_at IS NOT NULL AND c.batch_id = l.last_committed_batch), 0)::BIGINT
           AS resume_offset
  FROM (SELECT DISTINCT query_name, "partition" FROM log) p
  LEFT JOIN last_committed l USING (query_name))
"""

_MONEY_MEAN = "(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})))::DOUBLE / 100"


def _mean(s: str, n: str) -> str:
    return _MONEY_MEAN.format(s=s, n=n)


PARSE_TRANSACTIONS = TRANSACTIONS + """
SELECT topic, "partition", "offset", kafka_timestamp, transaction_id, user_id, amount, "timestamp",
       transaction_timestamp FROM t"""

QUARANTINE_BAD_MESSAGES = TRANSACTIONS + """
SELECT topic, "partition", "offset", reason,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw_value
FROM (SELECT *, CASE
        WHEN _j IS NULL THEN 'undecodable'
        WHEN transaction_id IS NULL OR trim(transaction_id) = '' OR user_id IS NULL
             OR trim(user_id) = '' THEN 'missing_id'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN transaction_timestamp IS NULL THEN 'bad_time' END AS reason FROM t)
WHERE reason IS NOT NULL AND (value IS NULL OR try(decode(value)) IS NOT NULL)"""

USER_STATS = TRANSACTIONS + "SELECT * FROM us"

HIGH_VALUE = TRANSACTIONS + 'SELECT transaction_id, user_id, amount, "timestamp" FROM hv'

TOP_USERS = TRANSACTIONS + """
SELECT (row_number() OVER (ORDER BY total_amount DESC NULLS LAST, user_id ASC NULLS LAST))::INTEGER
         AS "rank", user_id, transaction_count, total_amount, avg_amount
FROM us ORDER BY total_amount DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 5"""

RANK_USERS = TRANSACTIONS + """
SELECT (row_number() OVER (ORDER BY total_amount DESC NULLS LAST, user_id ASC NULLS LAST))::BIGINT
         AS "rank", user_id, total_amount FROM us"""

OVERALL_TOTALS = TRANSACTIONS + f"""
SELECT count(*)::BIGINT AS active_users, coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions,
       coalesce(sum(round(total_amount * 100)::BIGINT), 0)::DOUBLE / 100 AS total_amount,
       CASE WHEN coalesce(sum(transaction_count), 0) = 0 THEN 0.0
            ELSE {_mean('sum(round(total_amount * 100)::BIGINT)', 'sum(transaction_count)')} END
         AS avg_per_transaction
FROM us"""

RECENT_HIGH_VALUE_STATS = TRANSACTIONS + f"""
, recent AS (SELECT * FROM hv ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC LIMIT 50)
SELECT count(*)::BIGINT AS high_value_count, sum(cents)::DOUBLE / 100 AS total_amount,
       {_mean('sum(cents)', 'count(cents)')} AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount FROM recent"""

TIMELINE = TRANSACTIONS + """
, recent AS (SELECT * FROM hv ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC LIMIT 50)
SELECT (row_number() OVER (ORDER BY kafka_timestamp, "partition", "offset") - 1)::INTEGER AS point_index,
       amount FROM recent"""

ALERT_LINES = TRANSACTIONS + """
SELECT "partition", "offset",
       coalesce(left(transaction_id, 12), 'null') || '... | User: ' || coalesce(user_id, 'null')
       || ' | $' || coalesce(amount::DECIMAL(38, 2)::VARCHAR, 'null') AS line FROM hv"""

STATS_LINES = TRANSACTIONS + """
SELECT user_id, coalesce(user_id, 'null') || ' | Count: ' || transaction_count::VARCHAR
       || ' | Total: $' || coalesce(total_amount::DECIMAL(38, 2)::VARCHAR, 'null')
       || ' | Avg: $' || coalesce(avg_amount::DECIMAL(38, 2)::VARCHAR, 'null') AS line FROM us"""

KEYWORD_FILTER = """
SELECT "partition"::INTEGER AS "partition", "offset"::BIGINT AS "offset",
       decode(value) AS json_value
FROM tx_envelopes WHERE try(decode(value)) IS NOT NULL AND contains(decode(value), 'refund')"""

KEYWORD_HIGH_VALUE = TRANSACTIONS + """
SELECT "partition", "offset", transaction_id, user_id, amount, "timestamp"
FROM hv WHERE contains(decode(value), 'EUR')"""

LATE_TRANSACTIONS = TRANSACTIONS + """
SELECT "partition", "offset", transaction_id, user_id,
       (epoch_us(kafka_timestamp) - epoch_us(transaction_timestamp))::DOUBLE / 1e6 AS lag_seconds
FROM t WHERE transaction_timestamp IS NOT NULL
  AND (epoch_us(kafka_timestamp) - epoch_us(transaction_timestamp))::DOUBLE / 1e6 > 600"""

HOURLY_VOLUME = TRANSACTIONS + """
SELECT date_trunc('hour', transaction_timestamp) AS hour, count(*)::BIGINT AS transactions,
       count(amount)::BIGINT AS valid_amounts, sum(cents)::DOUBLE / 100 AS total_amount,
       count(*) FILTER (WHERE amount > 200)::BIGINT AS high_value_count,
       count(DISTINCT user_id)::BIGINT AS distinct_users
FROM t WHERE transaction_timestamp IS NOT NULL GROUP BY 1"""

USER_STATS_BY_PARTITION_HOUR = TRANSACTIONS + f"""
, g AS (
  SELECT "partition", date_trunc('hour', kafka_timestamp) AS hour, user_id,
         count(*)::BIGINT AS messages, count(transaction_id)::BIGINT AS transaction_count,
         sum(cents)::DOUBLE / 100 AS total_amount,
         CASE WHEN count(cents) > 0 THEN {_mean('sum(cents)', 'count(cents)')} END AS avg_amount
  FROM t GROUP BY 1, 2, 3)
SELECT *, messages / sum(messages) OVER (PARTITION BY "partition", hour) AS share_of_messages
FROM g"""

USER_ACTIVITY_SPAN = TRANSACTIONS + """
SELECT user_id, min(transaction_timestamp) AS first_event, max(transaction_timestamp) AS last_event,
       min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM t GROUP BY user_id"""

HIGH_VALUE_SHARE_BY_USER = TRANSACTIONS + """
SELECT user_id, count(amount)::BIGINT AS valid_amounts,
       count(*) FILTER (WHERE amount > 200)::BIGINT AS high_value_count,
       CASE WHEN count(amount) > 0
            THEN (count(*) FILTER (WHERE amount > 200))::DOUBLE / count(amount) END AS share,
       (sum(cents) FILTER (WHERE amount > 200))::DOUBLE / 100 AS high_value_total
FROM t GROUP BY user_id"""

_DEDUP = """
, positions AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
dedup AS (
  SELECT * FROM positions WHERE transaction_id IS NULL
  UNION ALL
  SELECT * FROM positions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY kafka_timestamp, "partition", "offset", topic) = 1)
"""

DEDUP_TRANSACTIONS = TRANSACTIONS + _DEDUP + """
SELECT topic, "partition", "offset", kafka_timestamp, transaction_id, user_id, amount, "timestamp",
       transaction_timestamp FROM dedup"""

USER_STATS_DEDUPLICATED = TRANSACTIONS + _DEDUP + f"""
SELECT user_id, count(transaction_id)::BIGINT AS transaction_count,
       sum(cents)::DOUBLE / 100 AS total_amount, {_mean('sum(cents)', 'count(cents)')} AS avg_amount
FROM dedup GROUP BY user_id"""

DUPLICATE_REPORT = TRANSACTIONS + """
SELECT transaction_id, count(DISTINCT (topic, "partition", "offset"))::BIGINT AS records,
       (count(*) - count(DISTINCT (topic, "partition", "offset")))::BIGINT AS landed_copies,
       count(DISTINCT value)::BIGINT AS distinct_payloads,
       min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM t WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(DISTINCT (topic, "partition", "offset")) > 1"""

VALIDATION_SUMMARY = TRANSACTIONS + """
, checked AS (SELECT *, CASE
        WHEN _j IS NULL THEN 'undecodable'
        WHEN transaction_id IS NULL OR trim(transaction_id) = '' OR user_id IS NULL
             OR trim(user_id) = '' THEN 'missing_id'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN transaction_timestamp IS NULL THEN 'bad_time' END AS reason FROM t)
SELECT "partition", to_timestamp((epoch_us(kafka_timestamp) // 3600000000) * 3600) AS hour,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS clean,
       count(*) FILTER (WHERE reason = 'undecodable')::BIGINT AS undecodable,
       count(*) FILTER (WHERE reason = 'missing_id')::BIGINT AS missing_id,
       count(*) FILTER (WHERE reason = 'bad_amount')::BIGINT AS bad_amount,
       count(*) FILTER (WHERE reason = 'bad_time')::BIGINT AS bad_time
FROM checked GROUP BY 1, 2"""

RESUME_OFFSETS = TRANSACTIONS + "SELECT * FROM resume"

QUERY_PROGRESS_GAP = TRANSACTIONS + """
SELECT p."partition"::INTEGER AS "partition",
       coalesce(h.resume_offset, 0)::BIGINT AS high_value_offset,
       coalesce(u.resume_offset, 0)::BIGINT AS user_stats_offset,
       (coalesce(h.resume_offset, 0) - coalesce(u.resume_offset, 0))::BIGINT AS gap
FROM (SELECT DISTINCT "partition" FROM offset_log) p
LEFT JOIN resume h ON h."partition" = p."partition" AND h.query_name = 'high_value'
LEFT JOIN resume u ON u."partition" = p."partition" AND u.query_name = 'user_stats'"""

BATCH_DURATIONS = TRANSACTIONS + """
, runs AS (
  SELECT query_name, batch_id, run_id, sum(end_offset - start_offset)::BIGINT AS records,
         min(planned_at) AS planned_at, max(committed_at) AS committed
  FROM log GROUP BY ALL),
picked AS (
  SELECT * FROM runs WHERE committed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY query_name, batch_id ORDER BY committed DESC, run_id) = 1)
SELECT p.query_name, p.batch_id, p.records, p.planned_at,
       (epoch_us(p.committed) - epoch_us(p.planned_at))::DOUBLE / 1e6 AS seconds,
       (SELECT count(DISTINCT run_id) FROM log l
        WHERE l.query_name = p.query_name AND l.batch_id = p.batch_id) > 1 AS replanned
FROM picked p"""

BATCH_MEMBERSHIP = TRANSACTIONS + """
SELECT query_name, batch_id, topic, "partition", "offset" FROM membership"""

BATCH_COUNTS = TRANSACTIONS + """
SELECT batch_id, count(*)::BIGINT AS row_count, greatest(count(*) - 5, 0)::BIGINT AS not_shown
FROM membership WHERE query_name = 'high_value' AND amount > 200 GROUP BY batch_id"""

BATCH_PREVIEW = TRANSACTIONS + """
SELECT batch_id, position, transaction_id, user_id, amount, "timestamp" FROM (
  SELECT *, (row_number() OVER (PARTITION BY batch_id
                                ORDER BY kafka_timestamp, "partition", "offset"))::INTEGER AS position
  FROM membership WHERE query_name = 'high_value' AND amount > 200)
WHERE position <= 5"""

BATCHES_PROCESSED = TRANSACTIONS + """
SELECT q.query_name, coalesce(n.batches, 0)::BIGINT AS batches_processed
FROM (SELECT DISTINCT query_name FROM offset_log) q
LEFT JOIN (SELECT query_name, count(DISTINCT batch_id) AS batches FROM membership GROUP BY 1) n
USING (query_name)"""

PENDING_AFTER_RESTART = TRANSACTIONS + """
SELECT r.query_name, r."partition", r.resume_offset,
       (SELECT max("offset") FROM tx_envelopes e WHERE e."partition" = r."partition") AS latest_offset,
       (SELECT count(DISTINCT "offset") FROM tx_envelopes e
        WHERE e."partition" = r."partition" AND e."offset" >= r.resume_offset)::BIGINT AS pending_records
FROM resume r"""

MONITOR_SUMMARY = TRANSACTIONS + """
SELECT least((SELECT count(*) FROM hv), 100)::BIGINT AS total_high_value,
       (SELECT count(*) FROM us)::BIGINT AS total_users"""

OUT_OF_ORDER_MESSAGES = """
WITH r AS (SELECT DISTINCT topic, "partition"::INTEGER AS "partition", "offset"::BIGINT AS "offset",
                  "timestamp" FROM tx_envelopes)
SELECT a.topic, a."partition", a."offset", a."timestamp", b."timestamp" AS previous_timestamp
FROM r a JOIN r b ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" = a."offset" - 1
WHERE b."timestamp" > a."timestamp" """

RUNNING_USER_TOTAL = TRANSACTIONS + """
SELECT "partition", "offset", user_id, amount,
       (sum(cents) OVER (PARTITION BY user_id ORDER BY kafka_timestamp, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 100 AS running_total
FROM t WHERE user_id IS NOT NULL AND amount IS NOT NULL"""

# Huge integers are read as doubles through their text, which rounds only once.
AMOUNT_OUTLIERS = TRANSACTIONS + """
, v AS (SELECT *, cents::HUGEINT * 10000 AS units FROM t WHERE user_id IS NOT NULL AND amount IS NOT NULL),
m AS (SELECT user_id, count(*) AS n, sum(units) AS s1, sum(units * units) AS s2
      FROM v GROUP BY 1),
d AS (SELECT *, n * s2 - s1 * s1 AS spread FROM m WHERE n >= 10),
x AS (SELECT v.*, d.n * v.units - d.s1 AS lead, d.spread
      FROM v JOIN d USING (user_id) WHERE d.spread > 0)
SELECT "partition", "offset", user_id, amount, lead::VARCHAR::DOUBLE / sqrt(spread::VARCHAR::DOUBLE) AS z
FROM x WHERE lead > 0 AND lead * lead > 9 * spread"""

_SOURCE = """
WITH src AS (
  SELECT * FROM tx_source_rows
  WHERE NOT (coalesce(transaction_id = 'transaction_id', false) AND coalesce(user_id = 'user_id', false)
             AND coalesce(amount = 'amount', false) AND coalesce("timestamp" = 'timestamp', false)))
"""

LOAD_SOURCE_CSV = _SOURCE + f"""
SELECT transaction_id, user_id, {_typed('', 'amount', '')} AS amount, "timestamp",
       {_time('"timestamp"')} AS transaction_timestamp FROM src"""

CONFLICTING_SOURCE_ROWS = _SOURCE + """
SELECT transaction_id, count(*)::BIGINT AS rows,
       count(DISTINCT (user_id, amount, "timestamp"))::BIGINT AS versions
FROM src WHERE transaction_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT (user_id, amount, "timestamp")) > 1"""

UPSERT_USER_STATS = """
WITH latest AS (
  SELECT user_id, transaction_count, total_amount, avg_amount FROM stats_changelog
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC) = 1)
SELECT * FROM stats_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id IS NOT DISTINCT FROM s.user_id)
UNION ALL SELECT * FROM latest"""

STATS_AS_OF_BATCH = """
WITH b AS (SELECT max(batch_id) // 2 AS as_of FROM stats_changelog)
SELECT user_id, (SELECT as_of FROM b)::BIGINT AS as_of_batch, transaction_count, total_amount, avg_amount
FROM stats_changelog WHERE batch_id <= (SELECT as_of FROM b)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC) = 1"""

USER_STATS_DELTA = TRANSACTIONS + """
SELECT coalesce(n.user_id, o.user_id) AS user_id, o.transaction_count AS old_count,
       n.transaction_count AS new_count, o.total_amount AS old_total, n.total_amount AS new_total,
       (coalesce(n.transaction_count, 0) - coalesce(o.transaction_count, 0))::BIGINT AS count_change
FROM us n FULL OUTER JOIN stats_snapshot o ON n.user_id IS NOT DISTINCT FROM o.user_id
WHERE n.transaction_count IS DISTINCT FROM o.transaction_count
   OR n.total_amount IS DISTINCT FROM o.total_amount OR n.avg_amount IS DISTINCT FROM o.avg_amount
   OR (n.transaction_count IS NULL) <> (o.transaction_count IS NULL)"""

PAYLOAD_FIELD_CENSUS = TRANSACTIONS + """
, fields AS (SELECT unnest(json_keys(_j)) AS field, _j FROM t WHERE _j IS NOT NULL)
SELECT field, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE json_type(_j, '$."' || replace(field, '"', '\\"') || '"') = 'NULL')::BIGINT
         AS null_values,
       field IN ('transaction_id', 'user_id', 'amount', 'timestamp') AS expected
FROM fields GROUP BY field"""

USER_STATS_UPDATE_STREAM = TRANSACTIONS + f"""
, m AS (SELECT * FROM membership WHERE query_name = 'user_stats'),
changed AS (SELECT DISTINCT batch_id, user_id FROM m)
SELECT c.batch_id, c.user_id, count(m.transaction_id)::BIGINT AS transaction_count,
       sum(m.cents)::DOUBLE / 100 AS total_amount, {_mean('sum(m.cents)', 'count(m.cents)')} AS avg_amount
FROM changed c JOIN m ON m.user_id IS NOT DISTINCT FROM c.user_id AND m.batch_id <= c.batch_id
GROUP BY c.batch_id, c.user_id"""

DASHBOARD_HISTORY = TRANSACTIONS + """
, m AS (SELECT * FROM membership WHERE query_name = 'user_stats'),
b AS (SELECT DISTINCT batch_id FROM log WHERE query_name = 'user_stats' AND committed_at IS NOT NULL),
per_user AS (
  SELECT b.batch_id, m.user_id, count(m.transaction_id) AS n, sum(m.cents) AS cents
  FROM b JOIN m ON m.batch_id <= b.batch_id GROUP BY b.batch_id, m.user_id)
SELECT b.batch_id, count(p.batch_id)::BIGINT AS active_users,
       coalesce(sum(p.n), 0)::BIGINT AS total_transactions, sum(p.cents)::DOUBLE / 100 AS total_amount
FROM b LEFT JOIN per_user p USING (batch_id) GROUP BY b.batch_id"""

EXPORT_HIGH_VALUE = TRANSACTIONS + """
, recent AS (SELECT * FROM hv ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC LIMIT 10)
SELECT (row_number() OVER (ORDER BY kafka_timestamp, "partition", "offset"))::INTEGER AS position,
       transaction_id, user_id, amount, "timestamp" FROM recent"""

RETAIN_RECENT_HIGH_VALUE = TRANSACTIONS + """
, recent AS (SELECT * FROM hv ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC LIMIT 100)
SELECT (row_number() OVER (ORDER BY kafka_timestamp, "partition", "offset"))::INTEGER AS position,
       transaction_id, user_id, amount, "timestamp" FROM recent"""

WINDOWED_USER_SPEND = TRANSACTIONS + """
SELECT user_id, time_bucket(INTERVAL 10 MINUTE, transaction_timestamp) AS window_start,
       count(transaction_id)::BIGINT AS transaction_count, sum(cents)::DOUBLE / 100 AS total_amount
FROM t WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2"""

DASHBOARD_SUMMARY = TRANSACTIONS + f"""
, recent AS (SELECT * FROM hv ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC LIMIT 50),
o AS (
  SELECT count(*)::BIGINT AS active_users, coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions,
         coalesce(sum(round(total_amount * 100)::BIGINT), 0)::DOUBLE / 100 AS total_amount,
         CASE WHEN coalesce(sum(transaction_count), 0) = 0 THEN 0.0
              ELSE {_mean('sum(round(total_amount * 100)::BIGINT)', 'sum(transaction_count)')} END
           AS avg_per_transaction FROM us),
r AS (
  SELECT count(*)::BIGINT AS recent_count, sum(cents)::DOUBLE / 100 AS recent_total,
         {_mean('sum(cents)', 'count(cents)')} AS recent_avg, min(amount) AS recent_min,
         max(amount) AS recent_max FROM recent),
p AS (SELECT count(DISTINCT batch_id)::BIGINT AS batches_processed FROM membership
      WHERE query_name = 'user_stats')
SELECT * FROM o, r, p"""

CHANGELOG_REGRESSIONS = """
WITH rows AS (SELECT DISTINCT * FROM stats_changelog),
per AS (SELECT user_id, batch_id, list(transaction_count) AS counts, count(*) AS versions
        FROM rows GROUP BY ALL),
w AS (SELECT *, lag(batch_id) OVER (PARTITION BY user_id ORDER BY batch_id) AS prev_batch,
             lag(counts) OVER (PARTITION BY user_id ORDER BY batch_id) AS prev_counts FROM per),
across AS (
  SELECT user_id, batch_id, prev_batch AS previous_batch_id, c AS transaction_count, pc AS previous_count
  FROM (SELECT user_id, batch_id, prev_batch, unnest(counts) AS c, prev_counts FROM w
        WHERE prev_batch IS NOT NULL) x, (SELECT unnest(x.prev_counts) AS pc)
  WHERE c < pc),
within AS (
  SELECT a.user_id, a.batch_id, a.batch_id AS previous_batch_id, a.transaction_count,
         b.transaction_count AS previous_count
  FROM rows a JOIN rows b ON a.batch_id = b.batch_id AND a.user_id IS NOT DISTINCT FROM b.user_id
  WHERE (a.transaction_count, a.total_amount, a.avg_amount)
        IS DISTINCT FROM (b.transaction_count, b.total_amount, b.avg_amount))
SELECT * FROM across UNION ALL SELECT * FROM within"""


# Statements keyed by the job they describe.
ORACLES = {
    "parse_transactions": PARSE_TRANSACTIONS,
    "load_source_csv": LOAD_SOURCE_CSV,
    "user_stats": USER_STATS,
    "stream_user_stats": USER_STATS,
    "export_user_stats": USER_STATS,
    "high_value": HIGH_VALUE,
    "stream_high_value": HIGH_VALUE,
    "file_sink_high_value": HIGH_VALUE,
    "memory_sink_high_value": HIGH_VALUE,
    "land_typed_transactions": PARSE_TRANSACTIONS,
    "top_users": TOP_USERS,
    "rank_users": RANK_USERS,
    "overall_totals": OVERALL_TOTALS,
    "recent_high_value_stats": RECENT_HIGH_VALUE_STATS,
    "timeline": TIMELINE,
    "alert_lines": ALERT_LINES,
    "stats_lines": STATS_LINES,
    "keyword_high_value": KEYWORD_HIGH_VALUE,
    "late_transactions": LATE_TRANSACTIONS,
    "hourly_volume": HOURLY_VOLUME,
    "user_activity_span": USER_ACTIVITY_SPAN,
    "user_stats_by_partition_hour": USER_STATS_BY_PARTITION_HOUR,
    "high_value_share_by_user": HIGH_VALUE_SHARE_BY_USER,
    "dedup_transactions": DEDUP_TRANSACTIONS,
    "user_stats_deduplicated": USER_STATS_DEDUPLICATED,
    "duplicate_report": DUPLICATE_REPORT,
    "validation_summary": VALIDATION_SUMMARY,
    "resume_offsets": RESUME_OFFSETS,
    "query_progress_gap": QUERY_PROGRESS_GAP,
    "batch_durations": BATCH_DURATIONS,
    "batch_membership": BATCH_MEMBERSHIP,
    "batch_counts": BATCH_COUNTS,
    "batch_preview": BATCH_PREVIEW,
    "batches_processed": BATCHES_PROCESSED,
    "pending_after_restart": PENDING_AFTER_RESTART,
    "monitor_summary": MONITOR_SUMMARY,
    "out_of_order_messages": OUT_OF_ORDER_MESSAGES,
    "running_user_total": RUNNING_USER_TOTAL,
    "amount_outliers": AMOUNT_OUTLIERS,
    "conflicting_source_rows": CONFLICTING_SOURCE_ROWS,
    "upsert_user_stats": UPSERT_USER_STATS,
    "stats_as_of_batch": STATS_AS_OF_BATCH,
    "user_stats_delta": USER_STATS_DELTA,
    "payload_field_census": PAYLOAD_FIELD_CENSUS,
    "user_stats_update_stream": USER_STATS_UPDATE_STREAM,
    "dashboard_history": DASHBOARD_HISTORY,
    "export_high_value": EXPORT_HIGH_VALUE,
    "retain_recent_high_value": RETAIN_RECENT_HIGH_VALUE,
    "windowed_user_spend": WINDOWED_USER_SPEND,
    "dashboard_summary": DASHBOARD_SUMMARY,
    "changelog_regressions": CHANGELOG_REGRESSIONS,
}
