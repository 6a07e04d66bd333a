"""The streaming queries' offset log: which records each micro-batch read,
where each query resumes, how far behind one query is, and batch timings.

The log has one row per query, run, batch and topic partition, with the
planned offset range ``[start_offset, end_offset)`` and the commit time
(NULL if the batch never committed).  Copies of log rows count once.

Assigning records to batches is a range join.  It is run as an equi-join on
``(query, topic, partition, bucket)`` where ``bucket = offset div width``:
each committed range is expanded to the few buckets it covers.  The width is
chosen per query and partition from the log itself (a power of two near the
typical range length, capped), so a bucket meets only a handful of ranges,
no Kafka partition or huge batch ever lands in one task, and the expanded
range table stays a small multiple of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.times import instant_micros
from ledgerflow.operators.ordering import first_n_per_group
from ledgerflow.schemas import ARRIVAL, HIGH_VALUE_COLUMNS

LOG_KEY = ["query_name", "batch_id", "run_id", "topic", "partition"]
HIGH_VALUE_QUERY = "high_value"
USER_STATS_QUERY = "user_stats"
PREVIEW_ROWS = 5

# Largest bucket width: at most this many offsets of one partition meet in
# one join key.
MAX_BUCKET_WIDTH = 1 << 20


def distinct_log(offset_log: DataFrame) -> DataFrame:
    """The offset log with copied rows once."""
    return offset_log.dropDuplicates(LOG_KEY)


def committed_ranges(offset_log: DataFrame) -> DataFrame:
    """Committed, non-empty offset ranges: ``query_name, batch_id, topic,
    partition, start_offset, end_offset``, each once."""
    return (offset_log.filter(F.col("committed_at").isNotNull()
                              & (F.col("end_offset") > F.col("start_offset")))
            .select("query_name", "batch_id", "topic", "partition", "start_offset", "end_offset")
            .dropDuplicates())


def bucket_widths(ranges: DataFrame) -> DataFrame:
    """Per query, topic and partition: a power-of-two bucket width near the
    mean committed range length, between 1 and :data:`MAX_BUCKET_WIDTH`."""
    mean_len = F.avg(F.col("end_offset") - F.col("start_offset"))
    exponent = F.floor(F.log2(F.greatest(mean_len, F.lit(1.0))))
    width = F.least(F.pow(F.lit(2.0), exponent).cast("bigint"),
                    F.lit(MAX_BUCKET_WIDTH).cast("bigint"))
    return ranges.groupBy("query_name", "topic", "partition").agg(width.alias("width"))


def assign_batches(rows: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Every row (with ``topic, partition, offset``) once per query whose
    committed batch read it, with ``query_name`` and ``batch_id`` added.
    Landed copies of a record each keep their row; rows no committed range
    covers get no row for that query."""
    ranges = committed_ranges(offset_log)
    widths = bucket_widths(ranges)
    expanded = (ranges.join(widths, ["query_name", "topic", "partition"])
                .withColumn("bucket", F.explode(F.sequence(
                    F.call_function("div", F.col("start_offset"), F.col("width")),
                    F.call_function("div", F.col("end_offset") - 1, F.col("width"))))))
    # One row per query and topic partition: bounded by the topic's
    # partition count, so it is broadcast.
    keyed = (rows.join(F.broadcast(widths), ["topic", "partition"])
             .withColumn("bucket", F.call_function("div", F.col("offset"), F.col("width"))))
    joined = keyed.join(expanded.drop("width"), ["query_name", "topic", "partition", "bucket"])
    return (joined.filter((F.col("offset") >= F.col("start_offset"))
                          & (F.col("offset") < F.col("end_offset")))
            .drop("bucket", "width", "start_offset", "end_offset"))


def batch_membership(envelopes: DataFrame, offset_log: DataFrame) -> DataFrame:
    """``query_name, batch_id, topic, partition, offset`` for every landed
    record and every committed batch that read it."""
    rows = envelopes.select("topic", "partition", "offset")
    return assign_batches(rows, offset_log).select(
        "query_name", "batch_id", "topic", "partition", "offset")


def rows_of_query(rows: DataFrame, offset_log: DataFrame, query_name: str) -> DataFrame:
    """Rows read by one query, each with the ``batch_id`` that read it."""
    log = offset_log.filter(F.col("query_name") == F.lit(query_name))
    return assign_batches(rows, log).drop("query_name")


def batch_counts(high_value_rows: DataFrame, offset_log: DataFrame,
                 shown: int = PREVIEW_ROWS) -> DataFrame:
    """Per high-value batch holding high-value rows: how many, and how many
    beyond the ``shown`` ones."""
    per_batch = (rows_of_query(high_value_rows, offset_log, HIGH_VALUE_QUERY)
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count")))
    return per_batch.select(
        "batch_id", "row_count",
        F.greatest(F.col("row_count") - F.lit(shown), F.lit(0)).cast("bigint").alias("not_shown"))


def batch_preview(high_value_rows: DataFrame, offset_log: DataFrame,
                  shown: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``shown`` high-value rows of each high-value batch by arrival."""
    rows = rows_of_query(high_value_rows, offset_log, HIGH_VALUE_QUERY)
    first = first_n_per_group(rows, ["batch_id"], shown, [F.col(c).asc() for c in ARRIVAL])
    return first.select("batch_id", "position", *HIGH_VALUE_COLUMNS)


def batches_processed(envelopes: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Per query in the log: committed batches that read at least one record."""
    queries = offset_log.select("query_name").distinct()
    nonempty = (batch_membership(envelopes, offset_log)
                .select("query_name", "batch_id").distinct()
                .groupBy("query_name").agg(F.count(F.lit(1)).alias("batches_processed")))
    return (queries.join(nonempty, "query_name", "left")
            .select("query_name",
                    F.coalesce(F.col("batches_processed"), F.lit(0)).cast("bigint")
                    .alias("batches_processed")))


def resume_offsets(offset_log: DataFrame) -> DataFrame:
    """Per query and partition: the last committed batch, the batch to run
    next, and the offset to resume from (0 when nothing was committed).  An
    uncommitted later batch is re-run from there, whatever it planned."""
    log = distinct_log(offset_log)
    committed = log.filter(F.col("committed_at").isNotNull())
    last = committed.groupBy("query_name").agg(F.max("batch_id").alias("last_committed_batch"))
    pairs = log.select("query_name", "partition").distinct()
    ends = (committed.join(last, "query_name")
            .filter(F.col("batch_id") == F.col("last_committed_batch"))
            .groupBy("query_name", "partition").agg(F.max("end_offset").alias("_end")))
    return (pairs.join(last, "query_name", "left").join(ends, ["query_name", "partition"], "left")
            .select("query_name", "partition", "last_committed_batch",
                    F.coalesce(F.col("last_committed_batch") + 1, F.lit(0)).cast("bigint")
                    .alias("next_batch_id"),
                    F.coalesce(F.col("_end"), F.lit(0)).cast("bigint").alias("resume_offset")))


def pending_after_restart(envelopes: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Per query and partition: where it resumes, the partition's latest
    landed offset, and how many distinct offsets it still has to read."""
    resume = resume_offsets(offset_log).select("query_name", "partition", "resume_offset")
    offsets = envelopes.select("partition", "offset")
    latest = offsets.groupBy("partition").agg(F.max("offset").alias("latest_offset"))
    # resume has one row per query and partition: a broadcast-sized table.
    pending = (offsets.join(F.broadcast(resume), "partition")
               .filter(F.col("offset") >= F.col("resume_offset"))
               .select("query_name", "partition", "offset").distinct()
               .groupBy("query_name", "partition")
               .agg(F.count(F.lit(1)).alias("pending_records")))
    return (resume.join(latest, "partition", "left")
            .join(pending, ["query_name", "partition"], "left")
            .select("query_name", "partition", "resume_offset", "latest_offset",
                    F.coalesce(F.col("pending_records"), F.lit(0)).cast("bigint")
                    .alias("pending_records")))


def query_progress_gap(offset_log: DataFrame, leader: str = HIGH_VALUE_QUERY,
                       follower: str = USER_STATS_QUERY) -> DataFrame:
    """Per partition in the log: each query's resume offset and the gap."""
    resume = resume_offsets(offset_log)
    parts = offset_log.select("partition").distinct()

    def offsets_of(name: str, alias: str) -> DataFrame:
        return (resume.filter(F.col("query_name") == F.lit(name))
                .select("partition", F.col("resume_offset").alias(alias)))

    out = (parts.join(offsets_of(leader, "_lead"), "partition", "left")
           .join(offsets_of(follower, "_follow"), "partition", "left"))
    lead = F.coalesce(F.col("_lead"), F.lit(0)).cast("bigint")
    follow = F.coalesce(F.col("_follow"), F.lit(0)).cast("bigint")
    return out.select("partition", lead.alias(f"{leader}_offset"),
                      follow.alias(f"{follower}_offset"), (lead - follow).alias("gap"))


def batch_durations(offset_log: DataFrame) -> DataFrame:
    """Per query and committed batch: records read, planning time, seconds
    from planning to commit, and whether another run also planned it."""
    log = distinct_log(offset_log)
    per_run = log.groupBy("query_name", "batch_id", "run_id").agg(
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("records"),
        F.min("planned_at").alias("planned_at"),
        F.max("committed_at").alias("_committed"),
    )
    runs = log.groupBy("query_name", "batch_id").agg(
        F.count_distinct("run_id").alias("_runs"))
    # Several runs may have committed the same batch: keep the latest commit.
    w = Window.partitionBy("query_name", "batch_id").orderBy(
        F.col("_committed").desc(), F.col("run_id").asc())
    committing = (per_run.filter(F.col("_committed").isNotNull())
                  .withColumn("_pick", F.row_number().over(w))
                  .filter(F.col("_pick") == 1))
    seconds = (instant_micros(F.col("_committed")) - instant_micros(F.col("planned_at"))) / F.lit(1e6)
    return (committing.join(runs, ["query_name", "batch_id"])
            .select("query_name", "batch_id", F.col("records").cast("bigint").alias("records"),
                    "planned_at", seconds.alias("seconds"),
                    (F.col("_runs") > 1).alias("replanned")))
