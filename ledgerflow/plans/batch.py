"""Ready-made batch jobs over a folder of tables.

Each job takes a session and a folder holding the pipeline's tables as
``<folder>/<name>.parquet`` (``tx_envelopes``, ``tx_source_rows``,
``stats_snapshot``, ``stats_changelog``, ``offset_log``) and
returns a DataFrame; nothing is computed until it is read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import lossy_utf8
from ledgerflow.operators import (approx, audit, batches, changelog, dedup, filters, lateness, parse,
                                  progress, ranking, reports, resends, running, stats, user_ids)
from ledgerflow.operators.ordering import materialize
from ledgerflow.schemas import STATS_CHANGELOG
from ledgerflow.session import work_dir
from ledgerflow.sinks.kafka import encode_messages
from ledgerflow.sources.csv import drop_header_rows
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.versioned import VersionedTable

DEFAULT_KEYWORD = "refund"
CURRENCY_KEYWORD = "EUR"


# Inputs -------------------------------------------------------------------

def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tx_envelopes")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions, one per landed topic record."""
    return parse.parse_transactions(envelopes(spark, folder))


def offset_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_log")


def source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The producer CSV's rows as text, repeated header lines dropped."""
    return drop_header_rows(read_table(spark, folder, "tx_source_rows"))


def high_value_rows(spark: SparkSession, folder: str, threshold: float = 200) -> DataFrame:
    return filters.high_value_rows(transactions(spark, folder), threshold)


def user_stats_of(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_stats(transactions(spark, folder))


# Parsing and validation ---------------------------------------------------

def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return transactions(spark, folder)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records that fail a check to a table of their own and return
    it; clean records stay where the other jobs read them."""
    return materialize(parse.quarantine(envelopes(spark, folder)))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.validation_summary(parse.with_payload_and_reason(envelopes(spark, folder)))


def load_source_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows typed like the stream types its payloads."""
    rows = source_rows(spark, folder)
    return rows.select(*parse.type_fields(F.col("transaction_id"), F.col("user_id"),
                                          F.col("amount"), F.col("timestamp")))


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The topic messages the producer sends for the source rows."""
    return encode_messages(source_rows(spark, folder))


def publish_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The source rows that a stopped producer still has to send, so that it need
    not start at the first row again.  Their messages are stored in a new folder,
    from which they can be loaded into the topic."""
    missing = materialize(dedup.missing_rows(source_rows(spark, folder), envelopes(spark, folder)))
    encode_messages(missing).write.parquet(work_dir(spark, "missing_messages"))
    return missing


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    return audit.payload_field_census(envelopes(spark, folder))


def keyword_filter(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return filters.keyword_messages(envelopes(spark, folder), keyword)


def keyword_high_value(spark: SparkSession, folder: str, keyword: str = CURRENCY_KEYWORD,
                       threshold: float = 200) -> DataFrame:
    """Records mentioning the keyword whose amount exceeds the threshold."""
    env = envelopes(spark, folder)
    matching = filters.containing(
        env.withColumn("json_value", lossy_utf8(F.col("value"))), keyword)
    hv = filters.high_value_rows(parse.parse_transactions(matching.drop("json_value")), threshold)
    return hv.select("partition", "offset", "transaction_id", "user_id", "amount", "timestamp")


# Statistics and rankings --------------------------------------------------

def user_stats(spark: SparkSession, folder: str) -> DataFrame:
    return user_stats_of(spark, folder)


def user_stats_by_partition_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and arrival hour, each user's message count,
    statistics and share of that partition-hour's messages."""
    return stats.partition_hour_user_stats(transactions(spark, folder))


def high_value(spark: SparkSession, folder: str, threshold: float = 200) -> DataFrame:
    return filters.high_value(transactions(spark, folder), threshold)


def top_users(spark: SparkSession, folder: str, k: int = ranking.TOP_USERS) -> DataFrame:
    return ranking.top_users(user_stats_of(spark, folder), k)


def rank_users(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_users(user_stats_of(spark, folder))


def overall_totals(spark: SparkSession, folder: str) -> DataFrame:
    return stats.overall_totals(user_stats_of(spark, folder))


def recent_high_value_stats(spark: SparkSession, folder: str,
                            n: int = ranking.DASHBOARD_POINTS) -> DataFrame:
    return ranking.recent_stats(high_value_rows(spark, folder), n)


def timeline(spark: SparkSession, folder: str, n: int = ranking.DASHBOARD_POINTS) -> DataFrame:
    return ranking.timeline(high_value_rows(spark, folder), n)


def monitor_summary(spark: SparkSession, folder: str,
                    retain: int = ranking.RETAINED_HIGH_VALUE) -> DataFrame:
    tx = transactions(spark, folder)
    return ranking.monitor_summary(filters.high_value_rows(tx), stats.user_stats(tx), retain)


def alert_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alert_lines(high_value_rows(spark, folder))


def stats_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stats_lines(user_stats_of(spark, folder))


def high_value_share_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return stats.high_value_share(transactions(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_activity_span(transactions(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.amount_outliers(transactions(spark, folder))


def running_user_total(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_user_total(transactions(spark, folder))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return audit.hourly_volume(transactions(spark, folder))


def user_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    return reports.user_spend_segments(stats.user_stats(tx), tx)


def late_transactions(spark: SparkSession, folder: str,
                      max_lag_seconds: float = audit.LATE_AFTER_SECONDS) -> DataFrame:
    return audit.late_transactions(transactions(spark, folder), max_lag_seconds)


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return audit.out_of_order_messages(envelopes(spark, folder))


# Approximate views --------------------------------------------------------

def approx_distinct_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_users_hourly(transactions(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_percentiles(transactions(spark, folder))


def approx_top_users(spark: SparkSession, folder: str,
                     share: float = approx.HEAVY_HITTER_SHARE) -> DataFrame:
    return approx.heavy_hitters(transactions(spark, folder), share)


def sample_transactions(spark: SparkSession, folder: str, fraction: float = approx.SAMPLE_FRACTION,
                        seed: int = approx.SAMPLE_SEED) -> DataFrame:
    return approx.sample_transactions(transactions(spark, folder), fraction, seed)


# Duplicates and reconciliation --------------------------------------------

def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_transactions(transactions(spark, folder))


def user_stats_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_stats(dedup.dedup_transactions(transactions(spark, folder)))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.duplicate_report(envelopes(spark, folder))


def conflicting_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.conflicting_source_rows(source_rows(spark, folder))


def source_vs_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.source_vs_topic(load_source_csv(spark, folder), transactions(spark, folder))


# Offset log and micro-batches ---------------------------------------------

def batch_membership(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batch_membership(envelopes(spark, folder), offset_log(spark, folder))


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batch_counts(high_value_rows(spark, folder), offset_log(spark, folder))


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batch_preview(high_value_rows(spark, folder), offset_log(spark, folder))


def batches_processed(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batches_processed(envelopes(spark, folder), offset_log(spark, folder))


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return batches.resume_offsets(offset_log(spark, folder))


def pending_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    return batches.pending_after_restart(envelopes(spark, folder), offset_log(spark, folder))


def query_progress_gap(spark: SparkSession, folder: str) -> DataFrame:
    return batches.query_progress_gap(offset_log(spark, folder))


def batch_durations(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batch_durations(offset_log(spark, folder))


def dashboard_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    return progress.dashboard_refreshes(transactions(spark, folder), offset_log(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str, n: int = ranking.DASHBOARD_POINTS) -> DataFrame:
    env = envelopes(spark, folder)
    log = offset_log(spark, folder)
    tx = parse.parse_transactions(env)
    processed = (batches.batches_processed(env, log)
                 .filter(F.col("query_name") == F.lit(batches.USER_STATS_QUERY)))
    return reports.dashboard_summary(stats.user_stats(tx), filters.high_value_rows(tx), processed, n)


def watermark_delay_loss(spark: SparkSession, folder: str, delays: tuple[int, ...] = lateness.DELAYS) -> DataFrame:
    """What would the windowed spend job lose with each watermark delay?"""
    return lateness.watermark_losses(transactions(spark, folder), offset_log(spark, folder), delays)


# State tables --------------------------------------------------------------

def upsert_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.upsert_user_stats(read_table(spark, folder, "stats_snapshot"),
                                       read_table(spark, folder, "stats_changelog"))


def stats_as_of_batch(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    return changelog.stats_as_of_batch(read_table(spark, folder, "stats_changelog"), as_of)


def high_value_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each high-value transaction beside its user's usual spending before the
    micro-batch that read it, to tell what is unusual for the user."""
    rows = materialize(
        batches.rows_of_query(high_value_rows(spark, folder), offset_log(spark, folder), batches.HIGH_VALUE_QUERY)
        .select("batch_id", "partition", "offset", "transaction_id", "user_id", "amount"))
    known = changelog.with_stats_before(rows, read_table(spark, folder, "stats_changelog"))
    return known.select(*rows.columns, F.col("transaction_count").alias("earlier_transactions"),
                        F.col("avg_amount").alias("usual_amount"),
                        F.try_divide("amount", "avg_amount").alias("ratio"))


def changelog_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.changelog_regressions(read_table(spark, folder, "stats_changelog"))


def user_stats_delta(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.user_stats_delta(user_stats_of(spark, folder),
                                      read_table(spark, folder, "stats_snapshot"))


def compact_stats_changelog(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """Publish the changelog without the rows that nothing reads any more.
    Readers of the versioned table see the last complete version, so never a
    mixture of both."""
    full = read_table(spark, folder, "stats_changelog")
    if as_of is None:
        as_of = changelog.default_as_of(full).first()[0] or 0
    table = VersionedTable(work_dir(spark, "stats_changelog"), STATS_CHANGELOG)
    table.publish(changelog.compact_changelog(full, as_of), as_of)
    return table.read(spark)


# Producer runs, lost records and spellings --------------------------------

def producer_run_resends(spark: SparkSession, folder: str) -> DataFrame:
    """What did each run of the back office's producer add or repeat?"""
    return resends.run_resends(read_table(spark, folder, "tx_run_envelopes"))


def lost_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Which records left their topic before they were landed?"""
    columns = ["topic", "partition", "offset", "timestamp"]
    return resends.lost_ranges(envelopes(spark, folder).select(*columns).unionByName(
        read_table(spark, folder, "tx_run_envelopes").select(*columns)))


def unify_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per user whatever the spelling of the id.  The mapping of
    spellings is stored first, and the statistics are summed from it."""
    return user_ids.unified_stats(materialize(user_ids.spelling_parts(transactions(spark, folder))))
