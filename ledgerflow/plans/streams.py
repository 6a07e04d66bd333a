"""Ready-made streaming and sink jobs over a folder of tables.

Each job reads the folder's landed topic records as a file stream, runs the
streaming query until everything available is processed, and returns what its sink holds, read back with Spark.  Outputs and
checkpoints go to a fresh folder under the session's shared checkpoint
folder.  In production the same builders run on ``read_kafka`` with the
10-second processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import batches, dedup, filters, parse, progress, ranking, reports, stats, summaries
from ledgerflow.operators.compare import changed_rows, compare_bags, judged_rows
from ledgerflow.operators.ordering import materialize
from ledgerflow.operators.versions import hourly_changes
from ledgerflow.plans import batch
from ledgerflow.schemas import TRANSACTION
from ledgerflow.session import large_state, work_dir
from ledgerflow.sinks.files import export_high_value as write_high_value_export
from ledgerflow.sinks.files import export_user_stats as write_user_stats_export
from ledgerflow.sinks.files import publish_tables, read_export
from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.streaming import queries as q
from ledgerflow.streaming.callbacks import (AppendSink, CountedAppends, CurrentTransactions, DashboardHistory,
                                            HourlySummaries, Inspection, LandingSink, NamedTable, RecentBuffer,
                                            SnapshotSink, StatsTable, UpdateTable)
from ledgerflow.streaming.intake import FileIntake, delivered_files
from ledgerflow.streaming.monitor import run_monitor, run_single_read_monitor

HIGH_VALUE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])
WINDOW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
])
WATERMARK_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
])
ROUND_TRIP_SCHEMA = ("source string, export string, transaction_id string, user_id string, amount double, "
                     "timestamp string, transaction_count bigint, total_amount double, avg_amount double, "
                     "changed boolean")
EXPORT_HIGH_VALUE_SCHEMA = ("position int, transaction_id string, user_id string, amount double, "
                            "timestamp string")
EXPORT_USER_STATS_SCHEMA = ("user_id string, transaction_count bigint, total_amount double, "
                            "avg_amount double")


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return q.typed_stream(stream_table(spark, folder, "tx_envelopes"))


def _drain(writer, name: str, checkpoint: str) -> None:
    query = q.start(writer, name, checkpoint, available_now=True)
    query.awaitTermination()


def _catch_up(writer, name: str, checkpoint: str) -> None:
    """Run a query on its regular trigger until it has read all there is."""
    query = q.start(writer, name, checkpoint)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """The high-value feed as a streaming query handing each batch to an
    idempotent append callback."""
    work = work_dir(spark, "stream_high_value")
    sink = AppendSink(f"{work}/output")
    _catch_up(q.write_appends(q.high_value_feed(_typed(spark, folder)), sink),
           q.HIGH_VALUE_QUERY, f"{work}/checkpoint")
    return sink.read(spark, HIGH_VALUE_SCHEMA)


def live_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many high-value rows did each micro-batch of the running query carry, and
    how many beyond those shown?  Counted while the rows are written."""
    work = work_dir(spark, "live_batch_counts")
    sink = CountedAppends(f"{work}/output")
    _drain(q.write_appends(q.high_value_feed(_typed(spark, folder)), sink), "counted_high_value", f"{work}/checkpoint")
    return sink.batch_counts(spark)


def stream_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-user statistics in complete mode; each batch replaces the
    published table."""
    work = work_dir(spark, "stream_user_stats")
    sink = SnapshotSink(f"{work}/published")
    _catch_up(q.write_snapshots(q.running_user_stats(_typed(spark, folder)), sink),
           q.USER_STATS_QUERY, f"{work}/checkpoint")
    return sink.read(spark)


def user_stats_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed statistics batch: the users it changed, with running values.

    The landed records are read as a stream whose micro-batches need not be those
    of the log.  Each one emits the users and batches it changes; the values of a
    user's batches are then added up."""
    work = work_dir(spark, "user_stats_updates")
    parts = q.batch_user_parts(_typed(spark, folder), batch.offset_log(spark, folder))
    table = UpdateTable(f"{work}/changes", ["batch_id", "user_id"], parts.schema)
    with large_state(spark):
        _drain(q.write_updates(parts, table), "user_stats_updates", f"{work}/checkpoint")
    return stats.finish_stats(progress.accumulate(table.latest(spark)), ["batch_id", "user_id"])


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each transaction that the back office's producer sent,
    while its runs send corrected files again.  Replaced versions go to a history."""
    work = work_dir(spark, "current_transactions")
    changes = hourly_changes(q.typed_stream(stream_table(spark, folder, "tx_run_envelopes")))
    sink = CurrentTransactions(work, changes.schema)
    with large_state(spark):
        _drain(q.write_updates(changes, sink), "current_transactions", f"{work}/checkpoint")
    sink.publish(spark)
    return sink.current(spark)


def retain_recent_high_value(spark: SparkSession, folder: str,
                             n: int = ranking.RETAINED_HIGH_VALUE) -> DataFrame:
    """The rolling buffer of the latest high-value rows, kept across batches."""
    work = work_dir(spark, "retain_recent")
    buffer = RecentBuffer(f"{work}/buffer", n)
    _drain(q.write_appends(q.high_value_feed(_typed(spark, folder), keep_arrival=True), buffer),
           "retain_recent_high_value", f"{work}/checkpoint")
    return buffer.read(spark).select("position", "transaction_id", "user_id", "amount",
                                     "timestamp")


def high_value_any_span(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """For each hour with high-value transactions, the figures of the ``hours`` hours
    up to it, read from stored hourly summaries that the stream keeps up to date."""
    work = work_dir(spark, "high_value_summaries")
    sink = HourlySummaries(f"{work}/summaries")
    _drain(q.write_appends(q.high_value_feed(_typed(spark, folder), keep_arrival=True), sink),
           "high_value_summaries", f"{work}/checkpoint")
    return summaries.trailing_figures(sink.read(spark), hours)


def take_in_files(spark: SparkSession, inbox: str, store: str) -> FileIntake:
    """Take in the CSV files that arrived in ``inbox`` since the last run, each
    contents once; ``store`` keeps the rows, the record of files and the checkpoint."""
    intake = FileIntake(store)
    _drain(q.write_appends(delivered_files(spark, inbox), intake), "source_files", f"{store}/checkpoint")
    return intake


def file_sink_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """The high-value feed appended to Parquet files by the file sink."""
    work = work_dir(spark, "file_sink_high_value")
    _drain(q.to_files(q.high_value_feed(_typed(spark, folder)), f"{work}/data"),
           "high_value_files", f"{work}/checkpoint")
    return spark.read.schema(HIGH_VALUE_SCHEMA).parquet(f"{work}/data")


def memory_sink_high_value(spark: SparkSession, folder: str,
                           name: str = "high_value_transactions") -> DataFrame:
    """The high-value feed exposed as a session table named ``name``, which
    can be queried while the stream runs.  The rows are appended to files and
    the name is a view over them, so it is not bound by driver memory
    (``queries.to_memory`` is the driver-memory variant)."""
    work = work_dir(spark, "memory_sink_high_value")
    sink = NamedTable(spark, f"{work}/output", name, HIGH_VALUE_SCHEMA)
    _drain(q.write_appends(q.high_value_feed(_typed(spark, folder)), sink), name, f"{work}/checkpoint")
    return spark.table(name)


def console_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Print the first high-value rows of each micro-batch; returns every
    batch with its number of rows."""
    work = work_dir(spark, "console_inspection")
    sink = Inspection(f"{work}/printed")
    _drain(q.write_appends(q.high_value_feed(_typed(spark, folder)), sink), "console_inspection", f"{work}/checkpoint")
    return sink.table.read(spark, T.StructType([T.StructField("rows", T.LongType())])).select("batch_id", "rows")


def land_typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Land every typed transaction once, with the quarantine alongside."""
    work = work_dir(spark, "land_typed")
    sink = LandingSink(f"{work}/landed")
    _drain(q.write_appends(q.landing_stream(stream_table(spark, folder, "tx_envelopes")), sink),
           "land_typed_transactions", f"{work}/checkpoint")
    return sink.read_landed(spark)


def windowed_user_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 10-minute window spend in update mode; the final table holds
    each window's latest emitted values."""
    work = work_dir(spark, "windowed_spend")
    sink = AppendSink(f"{work}/updates")
    _drain(q.write_updates(q.windowed_spend_stream(_typed(spark, folder)), sink),
           "windowed_user_spend", f"{work}/checkpoint")
    updates = sink.table.read(spark, WINDOW_SCHEMA)
    latest = (updates.groupBy("user_id", "window_start")
              .agg(F.max(F.struct("batch_id", "transaction_count", "total_amount")).alias("_l")))
    return latest.select("user_id", "window_start", "_l.transaction_count", "_l.total_amount")


def watermarked_window_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user 10-minute window spend behind an event-time watermark, in
    append mode: each window is emitted once, when final."""
    work = work_dir(spark, "watermarked_spend")
    sink = AppendSink(f"{work}/windows")
    _drain(q.write_appends(q.watermarked_spend_stream(_typed(spark, folder)), sink),
           "watermarked_window_spend", f"{work}/checkpoint")
    return sink.read(spark, WATERMARK_SCHEMA)


def transaction_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run both monitor queries from one typed stream, stop, then export."""
    work = work_dir(spark, "transaction_monitor")
    return run_monitor(spark, stream_table(spark, folder, "tx_envelopes"), work,
                       available_now=True)


def single_read_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitor as one query that reads the topic once; returns the user
    statistics that it exported."""
    work = work_dir(spark, "single_read_monitor")
    exports = run_single_read_monitor(spark, stream_table(spark, folder, "tx_envelopes"), work, available_now=True)
    path = exports.filter("export = 'user_statistics'").first()["path"]
    if path is None:
        return spark.createDataFrame([], EXPORT_USER_STATS_SCHEMA)
    return read_export(spark, path, EXPORT_USER_STATS_SCHEMA)


def export_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """Run the high-value query into the rolling buffer, stop it, then write
    the last 10 rows to a time-stamped CSV; returns the CSV read back."""
    work = work_dir(spark, "export_high_value")
    buffer = RecentBuffer(f"{work}/buffer")
    _drain(q.write_appends(q.high_value_feed(_typed(spark, folder), keep_arrival=True), buffer),
           q.HIGH_VALUE_QUERY, f"{work}/checkpoint")
    path = write_high_value_export(buffer.table.read(spark), f"{work}/exports")
    if path is None:
        return spark.createDataFrame([], EXPORT_HIGH_VALUE_SCHEMA)
    return read_export(spark, path, EXPORT_HIGH_VALUE_SCHEMA)


def export_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run the statistics query, stop it, then write every user's row to a
    time-stamped CSV; returns the CSV read back."""
    work = work_dir(spark, "export_user_stats")
    sink = SnapshotSink(f"{work}/published")
    _drain(q.write_snapshots(q.running_user_stats(_typed(spark, folder)), sink),
           q.USER_STATS_QUERY, f"{work}/checkpoint")
    path = write_user_stats_export(sink.read(spark), f"{work}/exports")
    if path is None:
        return spark.createDataFrame([], EXPORT_USER_STATS_SCHEMA)
    return read_export(spark, path, EXPORT_USER_STATS_SCHEMA)


def export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Do the CSV exports hold what was exported?  Writes both for each topic, reads
    the files back and marks every row that is not as it was.  Changed and lost rows
    are stored with their values before and after."""
    work = work_dir(spark, "export_round_trip")
    result = spark.createDataFrame([], ROUND_TRIP_SCHEMA)
    for source in ("tx_envelopes", "tx_run_envelopes"):
        tx = parse.parse_transactions(read_table(spark, folder, source))
        rows = materialize(ranking.recent(filters.high_value_rows(tx), ranking.EXPORTED_HIGH_VALUE))
        users = materialize(stats.user_stats(tx))
        exports = [
            ("high_value", rows, "position", write_high_value_export(rows, f"{work}/{source}"), EXPORT_HIGH_VALUE_SCHEMA),
            ("user_stats", users, "user_id", write_user_stats_export(users, f"{work}/{source}"), EXPORT_USER_STATS_SCHEMA)]
        for export, exported, key, path, schema in exports:
            if path is None:
                continue
            compared = materialize(compare_bags(exported, read_export(spark, path, schema)))
            changed_rows(compared, [key]).write.parquet(f"{work}/changed/source={source}/export={export}")
            judged = judged_rows(compared).withColumns({"source": F.lit(source), "export": F.lit(export)})
            result = result.unionByName(judged.drop("position"), allowMissingColumns=True)
    return result


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exactly-once view of the transactions and read it back."""
    work = work_dir(spark, "dedup_transactions")
    view = dedup.dedup_transactions(batch.transactions(spark, folder))
    view.write.parquet(f"{work}/transactions")
    return spark.read.schema(TRANSACTION).parquet(f"{work}/transactions")


def upsert_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the changelog into a copy of the persisted statistics table and
    read the merged table back."""
    work = work_dir(spark, "upsert_user_stats")
    table = StatsTable(f"{work}/stats")
    table.seed(read_table(spark, folder, "stats_snapshot"))
    changes = read_table(spark, folder, "stats_changelog")
    top = changes.agg(F.max("batch_id").alias("b")).first()["b"]
    table(changes, int(top) if top is not None else 0)
    return table.read(spark)


def dashboard_history(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh per committed statistics batch, saved under its batch id
    with a latest copy; returns the saved history."""
    work = work_dir(spark, "dashboard_history")
    history = DashboardHistory(f"{work}/dashboard")
    refreshes = progress.dashboard_refreshes(batch.transactions(spark, folder),
                                             batch.offset_log(spark, folder))
    history.publish_all(refreshes)
    return history.read_history(spark).select("batch_id", "active_users", "total_transactions",
                                              "total_amount")


def dashboard_summary(spark: SparkSession, folder: str, n: int = ranking.DASHBOARD_POINTS) -> DataFrame:
    """Publish the dashboard tables (summary, per-user series, timeline) and
    return the summary read back."""
    work = work_dir(spark, "dashboard")
    env = batch.envelopes(spark, folder)
    log = batch.offset_log(spark, folder)
    tx = parse.parse_transactions(env)
    processed = (batches.batches_processed(env, log)
                 .filter(F.col("query_name") == F.lit(batches.USER_STATS_QUERY)))
    # The per-user statistics feed four panels and the latest high-value rows
    # two; each is computed once into the checkpoint folder and the panels
    # are read from there (the latest rows are at most n).
    user_stats = materialize(stats.user_stats(tx))
    latest = materialize(ranking.recent(filters.high_value_rows(tx), n))
    tables = reports.dashboard_tables(user_stats, latest, processed, n)
    paths = publish_tables(tables, work)
    return spark.read.parquet(paths["summary"])
