"""Persisted per-user statistics and their changelog.

The statistics table holds one row per user id as received (NULL is a user
of its own).  An update-mode statistics query emits, per micro-batch, the
rows of the users it changed; retried batches repeat identical rows.
Merging takes each user's latest change; because changes carry running
values, applying the same changes again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import side_by_side

STAT_VALUES = ["transaction_count", "total_amount", "avg_amount"]


def _null_safe_key(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Key columns that make NULL a value of its own in an equi-join."""
    return (df.withColumn("_k_null", F.col(key).isNull())
            .withColumn("_k", F.coalesce(F.col(key), F.lit(""))))


def latest_changes(changelog: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per user (NULL a group): the values of its row with the largest batch
    id (at most ``as_of`` when given), with that ``batch_id``.  max() of a
    struct led by the batch id merges partially, so no user's changes
    gather in one task."""
    rows = changelog if as_of is None else changelog.filter(F.col("batch_id") <= as_of)
    latest = (rows.groupBy("user_id")
              .agg(F.max(F.struct("batch_id", *STAT_VALUES)).alias("_last"))
              .select("user_id", "_last.*"))
    return latest


def upsert_user_stats(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changelog rows into the statistics table: each changed user's
    latest row replaces (or adds) its row; other users keep theirs."""
    latest = latest_changes(changes).select("user_id", *STAT_VALUES)
    keep = (_null_safe_key(current)
            .join(_null_safe_key(latest).select("_k", "_k_null"), ["_k", "_k_null"], "left_anti")
            .select("user_id", *STAT_VALUES))
    return keep.unionByName(latest)


def default_as_of(changelog: DataFrame) -> DataFrame:
    """One row: half of the largest batch id, rounded down."""
    return changelog.agg(F.floor(F.max("batch_id") / 2).cast("bigint").alias("as_of_batch"))


def stats_as_of_batch(changelog: DataFrame, as_of: int | None = None) -> DataFrame:
    """The statistics table as it stood after batch ``as_of`` (default: half
    the largest batch id): each user's latest change at or before it.  Users
    first changed later are absent."""
    if as_of is None:
        bound = default_as_of(changelog)
    else:
        bound = changelog.sparkSession.range(1).select(F.lit(as_of).cast("bigint").alias("as_of_batch"))
    rows = side_by_side(changelog, bound).filter(F.col("batch_id") <= F.col("as_of_batch"))
    latest = (rows.groupBy("user_id")
              .agg(F.max(F.struct("batch_id", *STAT_VALUES, "as_of_batch")).alias("_last"))
              .select("user_id", "_last.*"))
    return latest.select("user_id", "as_of_batch", *STAT_VALUES)


def compact_changelog(changelog: DataFrame, as_of: int) -> DataFrame:
    """The changes after batch ``as_of`` and each user's latest one up to it:
    all that merging, and reading the table as of that batch or later, need."""
    columns = ["batch_id", "user_id", *STAT_VALUES]
    return (latest_changes(changelog, F.lit(as_of)).select(*columns)
            .unionByName(changelog.filter(F.col("batch_id") > as_of).select(*columns).dropDuplicates()))


def with_stats_before(rows: DataFrame, changelog: DataFrame) -> DataFrame:
    """Add to every row (with ``user_id`` and ``batch_id``) its user's statistics as
    they stood before the batch, NULL if there were none: the user's latest change
    in an earlier batch.

    Only the distinct users and batches of the rows are put in order with the
    changes, so a user's sort grows with the number of batches, not of
    transactions, and the rows of a busy user stay spread over batches."""
    values = F.struct(*STAT_VALUES)
    asked = rows.select("user_id", "batch_id").distinct()
    changed = changelog.groupBy("user_id", "batch_id").agg(F.max(values).alias("_stats"))
    both = (asked.withColumns({"_stats": F.lit(None).cast(changed.schema["_stats"].dataType), "_asked": F.lit(True)})
            .unionByName(changed.withColumn("_asked", F.lit(False))))
    # Of one batch, the question comes before the change.
    earlier = (Window.partitionBy("user_id").orderBy("batch_id", F.desc("_asked"))
               .rowsBetween(Window.unboundedPreceding, -1))
    answers = (both.withColumn("_stats", F.last("_stats", ignorenulls=True).over(earlier)).filter("_asked")
               .select(F.col("user_id").alias("_user"), F.col("batch_id").alias("_batch"), "_stats"))
    return (rows.join(answers, rows["user_id"].eqNullSafe(F.col("_user")) & (rows["batch_id"] == F.col("_batch")))
            .select(*rows.columns, "_stats.*"))


def changelog_regressions(changelog: DataFrame) -> DataFrame:
    """Consecutive changelog rows of a user (by batch id) where the running
    count went down.  Two different rows of one user in one batch have no
    order between them: each is reported against the other, with the same
    batch as its previous batch."""
    rows = changelog.dropDuplicates()
    # Rows per user and batch are few (a batch's conflicting versions), so
    # they are aggregated to one row per user and batch before any window.
    per_batch = rows.groupBy("user_id", "batch_id").agg(
        F.min("transaction_count").alias("_min"),
        F.max("transaction_count").alias("_max"),
        F.count(F.lit(1)).alias("_versions"),
        F.collect_list("transaction_count").alias("_counts"),
    )
    w = Window.partitionBy("user_id").orderBy("batch_id")
    with_prev = per_batch.withColumn("_prev_batch", F.lag("batch_id").over(w)).withColumn(
        "_prev_counts", F.lag("_counts").over(w))
    across = (with_prev.filter(F.col("_prev_batch").isNotNull())
              .select("user_id", "batch_id", F.col("_prev_batch").alias("previous_batch_id"),
                      F.explode("_counts").alias("transaction_count"), "_prev_counts")
              .select("user_id", "batch_id", "previous_batch_id", "transaction_count",
                      F.explode("_prev_counts").alias("previous_count"))
              .filter(F.col("transaction_count") < F.col("previous_count")))
    # Conflicting versions inside one batch: each against each other one.
    within = (per_batch.filter(F.col("_versions") > 1)
              .select("user_id", "batch_id", "_counts",
                      F.posexplode("_counts").alias("_i", "transaction_count"))
              .select("user_id", "batch_id", "transaction_count", "_i",
                      F.posexplode("_counts").alias("_j", "previous_count"))
              .filter(F.col("_i") != F.col("_j"))
              .select("user_id", "batch_id", F.col("batch_id").alias("previous_batch_id"),
                      "transaction_count", "previous_count"))
    return across.unionByName(within)


def user_stats_delta(fresh: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Users whose statistics differ between a fresh computation and the
    persisted snapshot (a missing side counts as different)."""
    new = _null_safe_key(fresh).select("_k", "_k_null", F.col("user_id").alias("_new_user"),
                                       F.col("transaction_count").alias("new_count"),
                                       F.col("total_amount").alias("new_total"),
                                       F.col("avg_amount").alias("_new_avg"),
                                       F.lit(True).alias("_in_new"))
    old = _null_safe_key(snapshot).select("_k", "_k_null", F.col("user_id").alias("_old_user"),
                                          F.col("transaction_count").alias("old_count"),
                                          F.col("total_amount").alias("old_total"),
                                          F.col("avg_amount").alias("_old_avg"),
                                          F.lit(True).alias("_in_old"))
    both = new.join(old, ["_k", "_k_null"], "full_outer")
    same = (F.coalesce(F.col("_in_new"), F.lit(False)) & F.coalesce(F.col("_in_old"), F.lit(False))
            & F.col("new_count").eqNullSafe(F.col("old_count"))
            & F.col("new_total").eqNullSafe(F.col("old_total"))
            & F.col("_new_avg").eqNullSafe(F.col("_old_avg")))
    return both.filter(~same).select(
        F.when(F.col("_in_new"), F.col("_new_user")).otherwise(F.col("_old_user")).alias("user_id"),
        "old_count", "new_count", "old_total", "new_total",
        (F.coalesce(F.col("new_count"), F.lit(0)) - F.coalesce(F.col("old_count"), F.lit(0)))
        .cast("bigint").alias("count_change"),
    )
