"""``foreachBatch`` callbacks: durable, idempotent per batch id.

Each callback is an object called as ``callback(batch_df, batch_id)``.  It
only runs distributed Spark writes; the driver reads at most one scalar (the
newest committed version) from a small commit log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import merged, money_sum, total
from ledgerflow.operators.batches import PREVIEW_ROWS
from ledgerflow.operators.changelog import STAT_VALUES, upsert_user_stats
from ledgerflow.operators.filters import high_value_rows
from ledgerflow.operators.ordering import last_n, materialize
from ledgerflow.operators.ranking import RETAINED_HIGH_VALUE
from ledgerflow.operators.stats import finish_stats, stats_parts
from ledgerflow.operators.summaries import add_summaries, hourly_summaries
from ledgerflow.operators.versions import HOUR_KEY, current_versions, replaced_versions, version_chain
from ledgerflow.schemas import (ARRIVAL, CURRENT_TRANSACTIONS, HIGH_VALUE_COLUMNS, HOUR_SUMMARY,
                                REPLACED_TRANSACTIONS, TRANSACTION, USER_PARTS, USER_STATS)
from ledgerflow.streaming.versioned import KEEP, PartitionedAppends, VersionedTable, VersionedTables


def _recent_schema() -> T.StructType:
    by_name = {f.name: f for f in TRANSACTION.fields}
    return T.StructType([by_name[c] for c in HIGH_VALUE_COLUMNS + ARRIVAL])


class AppendSink:
    """Append each batch's rows to a table partitioned by batch id."""

    def __init__(self, folder: str):
        self.table = PartitionedAppends(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return self.table.read(spark, schema).drop("batch_id")


class NamedTable(AppendSink):
    """An append table that the session can query by ``name`` from before the
    first batch on; every batch refreshes the name."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: T.StructType):
        super().__init__(folder)
        self.spark, self.name, self.schema = spark, name, schema
        self.refresh()

    def refresh(self) -> None:
        self.read(self.spark, self.schema).createOrReplaceTempView(self.name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        self.refresh()


class CountedAppends(AppendSink):
    """An append table that also keeps each batch's number of rows.  Rows are counted
    while they are written, so no batch is read twice, and a batch that is delivered
    again replaces its count."""

    def __init__(self, folder: str):
        super().__init__(f"{folder}/rows")
        self.counts = PartitionedAppends(f"{folder}/counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        written = Observation()
        super().__call__(batch.observe(written, F.count(F.lit(1)).alias("row_count")), batch_id)
        count = F.lit(written.get.get("row_count", 0)).cast("bigint")
        self.counts.write(batch.sparkSession.range(1).select(count.alias("row_count")), batch_id)

    def batch_counts(self, spark: SparkSession, shown: int = PREVIEW_ROWS) -> DataFrame:
        """Each batch that carried rows: how many, and how many beyond the ``shown``
        ones.  The number of these batches is the number of refreshes."""
        counts = self.counts.read(spark, T.StructType([T.StructField("row_count", T.LongType())]))
        return counts.filter("row_count > 0").select(
            "batch_id", "row_count", F.greatest(F.col("row_count") - shown, F.lit(0)).cast("bigint").alias("not_shown"))


class Inspection(AppendSink):
    """Prints the first ``rows`` rows of each batch, which is all that the
    driver receives, and keeps each batch's number of rows."""

    def __init__(self, folder: str, rows: int = 20, truncate: bool = False):
        super().__init__(folder)
        self.rows, self.truncate = rows, truncate

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(self.rows, self.truncate)
        super().__call__(batch.agg(F.count(F.lit(1)).alias("rows")), batch_id)


class UpdateTable:
    """What an update-mode query emits: the rows that each micro-batch changed,
    the newest of each key counting."""

    def __init__(self, folder: str, keys: list[str], schema: T.StructType):
        self.keys, self.schema = keys, schema
        self.table = PartitionedAppends(folder, "micro_batch")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.table.write(changed, batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        """All emitted rows, with the ``micro_batch`` that emitted them."""
        return self.table.read(spark, self.schema)

    def latest(self, spark: SparkSession) -> DataFrame:
        values = F.struct(*[c for c in self.schema.fieldNames() if c not in self.keys])
        return (self.changes(spark).groupBy(*self.keys).agg(F.max_by(values, "micro_batch").alias("_values"))
                .select(*self.keys, "_values.*").select(*self.schema.fieldNames()))


class CurrentTransactions:
    """The latest version of every transaction and a history of replaced ones,
    from a stream of :func:`~ledgerflow.operators.versions.hourly_changes`.

    Micro-batches store what they change.  Both tables are worked out from all of
    it, every ``publish_every`` batches, and become visible together."""

    def __init__(self, folder: str, schema: T.StructType, publish_every: int = 60):
        self.changes = UpdateTable(f"{folder}/changes", HOUR_KEY, schema)
        self.tables = VersionedTables(f"{folder}/published", {
            "current": CURRENT_TRANSACTIONS, "history": REPLACED_TRANSACTIONS})
        self.publish_every = publish_every

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.changes(changed, batch_id)
        if (batch_id + 1) % self.publish_every == 0:
            self.publish(changed.sparkSession)

    def publish(self, spark: SparkSession) -> None:
        newest = self.changes.changes(spark).agg(F.max("micro_batch")).first()[0]
        chain = materialize(version_chain(self.changes.latest(spark)))
        self.tables.publish({"current": current_versions(chain), "history": replaced_versions(chain)}, newest or 0)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "current")

    def history(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "history")


class RecentBuffer:
    """The ``n`` latest rows by arrival, kept across micro-batches: each batch
    is merged with the newest committed buffer below its id and stored as
    the buffer version of its own id."""

    def __init__(self, folder: str, n: int = RETAINED_HIGH_VALUE, keep: int = KEEP):
        self.n = n
        self.table = VersionedTable(folder, _recent_schema(), keep)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = self.table.read(spark, below=batch_id)
        rows = batch.select(*self.table.schema.fieldNames())
        merged = last_n(previous.unionByName(rows), self.n).drop("position")
        self.table.publish(merged, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest committed buffer, oldest first, with ``position``."""
        return last_n(self.table.read(spark), self.n)


class HourlySummaries:
    """Stored summaries of the high-value rows, one an hour; each micro-batch is added
    to them.  All are written again every time (at most 40 KB for each hour of the
    history), so run the query on a trigger of minutes, not seconds."""

    def __init__(self, folder: str, keep: int = KEEP):
        self.table = VersionedTable(folder, HOUR_SUMMARY, keep)

    def __call__(self, high_value: DataFrame, batch_id: int) -> None:
        stored = self.table.read(high_value.sparkSession, below=batch_id)
        self.table.publish(add_summaries(stored, hourly_summaries(high_value)), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class MonitorSink:
    """Both results of the monitor from one read of the topic: the latest high-value
    rows and every user's sums.  Each micro-batch is parsed once and added to the
    results before it, and both become visible together, so a failure between the
    two writes neither loses nor repeats a record."""

    def __init__(self, folder: str, n: int = RETAINED_HIGH_VALUE):
        self.n = n
        self.tables = VersionedTables(folder, {"high_value": _recent_schema(), "users": USER_PARTS})

    def __call__(self, transactions: DataFrame, batch_id: int) -> None:
        spark = transactions.sparkSession
        rows = transactions.persist()
        try:
            high = high_value_rows(rows).select(*_recent_schema().fieldNames())
            latest = last_n(self.tables.read(spark, "high_value", below=batch_id).unionByName(high), self.n)
            sums = self.tables.read(spark, "users", below=batch_id).unionByName(stats_parts(rows)).groupBy("user_id").agg(
                F.sum("transaction_count").alias("transaction_count"), merged(F.col("amount_total")).alias("amount_total"),
                F.sum("amount_count").alias("amount_count"))
            amounts = F.col("amount_total").cast(USER_PARTS["amount_total"].dataType)
            self.tables.publish({"high_value": latest, "users": sums.withColumn("amount_total", amounts)}, batch_id)
        finally:
            rows.unpersist()

    def high_value(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "high_value")

    def user_stats(self, spark: SparkSession) -> DataFrame:
        return finish_stats(self.tables.read(spark, "users"))


class SnapshotSink:
    """Replace the published statistics table with each complete snapshot."""

    def __init__(self, folder: str, schema: T.StructType = USER_STATS):
        self.table = VersionedTable(folder, schema)

    def __call__(self, snapshot: DataFrame, batch_id: int) -> None:
        self.table.publish(snapshot, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class DashboardHistory:
    """One dashboard refresh per statistics snapshot, saved under its batch
    id, plus a ``latest`` copy equal to the highest committed refresh."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.history = PartitionedAppends(f"{self.folder}/history")
        self.latest = VersionedTable(f"{self.folder}/latest", T.StructType([
            T.StructField("batch_id", T.LongType()),
            T.StructField("active_users", T.LongType()),
            T.StructField("total_transactions", T.LongType()),
            T.StructField("total_amount", T.DoubleType())]))

    @staticmethod
    def refresh(snapshot: DataFrame) -> DataFrame:
        """The refresh row of one statistics snapshot."""
        agg = snapshot.agg(
            F.count(F.lit(1)).cast("bigint").alias("active_users"),
            F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint")
            .alias("total_transactions"),
            total(F.col("total_amount")).alias("_total"))
        return agg.select("active_users", "total_transactions",
                          money_sum(F.col("_total")).alias("total_amount"))

    def __call__(self, snapshot: DataFrame, batch_id: int) -> None:
        row = self.refresh(snapshot)
        self.history.write(row, batch_id)
        newest = self.latest.latest_version(snapshot.sparkSession)
        if newest is None or batch_id >= newest:
            self.latest.publish(row.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")),
                                batch_id)

    def publish_all(self, refreshes: DataFrame) -> None:
        """Save many refreshes at once (``batch_id`` column), each replacing
        only its own batch, and point ``latest`` at the highest."""
        (refreshes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.history.folder))
        # The saved history holds one row per batch; reading it back spares
        # recomputing the refreshes for the highest batch and its row.
        written = (refreshes.sparkSession.read.schema(self.latest.schema)
                   .parquet(self.history.folder))
        top = written.agg(F.max("batch_id").alias("b")).first()["b"]
        if top is not None:
            self.latest.publish(written.filter(F.col("batch_id") == F.lit(top)), int(top))

    def read_history(self, spark: SparkSession) -> DataFrame:
        history = spark.read.parquet(self.history.folder)
        return history.withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def read_latest(self, spark: SparkSession) -> DataFrame:
        return self.latest.read(spark)


class LandingSink:
    """Land every typed transaction once (bad records keep their NULL
    fields) and write the quarantine of bad records alongside."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.landed = PartitionedAppends(f"{self.folder}/transactions")
        self.quarantined = PartitionedAppends(f"{self.folder}/quarantine")

    def __call__(self, checked: DataFrame, batch_id: int) -> None:
        checked = checked.persist()
        try:
            self.landed.write(checked.drop("reason", "raw_value"), batch_id)
            self.quarantined.write(
                checked.filter(F.col("reason").isNotNull())
                .select("topic", "partition", "offset", "reason", "raw_value"), batch_id)
        finally:
            checked.unpersist()

    def read_landed(self, spark: SparkSession) -> DataFrame:
        return self.landed.read(spark, TRANSACTION).drop("batch_id")

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantined.folder).drop("batch_id")


class DedupSink:
    """Streaming exactly-once view: remembers every transaction id (and, for
    rows without one, every topic position) for the whole history, and
    appends only the first arrival of each.

    Within a batch the first arrival wins; across batches the first batch
    that delivered an id wins, since rows already emitted are never taken
    back.  When delivery follows arrival order this equals the batch view.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.out = PartitionedAppends(f"{self.folder}/transactions")
        self.seen = PartitionedAppends(f"{self.folder}/seen")

    @staticmethod
    def key() -> Column:
        position = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                               F.col("offset").cast("string"))
        return F.when(F.col("transaction_id").isNotNull(),
                      F.concat(F.lit("t:"), F.col("transaction_id"))).otherwise(
            F.concat(F.lit("p:"), position))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rest = [c for c in TRANSACTION.fieldNames() if c not in ARRIVAL]
        firsts = (batch.withColumn("_key", self.key()).groupBy("_key")
                  .agg(F.min(F.struct(*ARRIVAL, *rest)).alias("_r"))
                  .select("_key", "_r.*"))
        try:
            seen = (self.seen.read(spark).filter(F.col("batch_id") < F.lit(int(batch_id)))
                    .select("_key"))
            fresh = firsts.join(seen, "_key", "left_anti")
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
            fresh = firsts
        fresh = fresh.persist()
        try:
            self.out.write(fresh.select(*TRANSACTION.fieldNames()), batch_id)
            self.seen.write(fresh.select("_key"), batch_id)
        finally:
            fresh.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.out.read(spark, TRANSACTION).drop("batch_id")


class StatsTable:
    """The persisted per-user statistics table, merged with changelog
    batches: version ``b`` is the merge of batch ``b`` into the newest
    version below ``b``, so a redelivered batch leaves the table unchanged."""

    def __init__(self, folder: str):
        self.table = VersionedTable(folder, USER_STATS)

    def seed(self, stats: DataFrame, version: int = -1) -> None:
        self.table.publish(stats.select("user_id", *STAT_VALUES), version)

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        current = self.table.read(spark, below=batch_id)
        self.table.publish(upsert_user_stats(current, changes), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
