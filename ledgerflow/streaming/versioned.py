"""Versioned tables for micro-batch sinks.

``foreachBatch`` sinks run at least once: a batch can be delivered again
after a failure.  Versioned tables store one complete version per batch id
and commit it once it is fully written.  Readers only use committed
versions, a redelivered batch rewrites its own version (never one it reads),
and a batch always builds on the newest committed version *below* its id, so
a retry never merges the same batch twice.

Versions are kept in ``keep`` folders: when all are taken, a new version takes the
place of the oldest one, whatever their numbers.  So storage is bounded, a retry still
finds the version it builds on, and a reader has ``keep - 1`` further batches to finish.
A slower one fails and can start again; it never sees a mixture of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = T.StructType([T.StructField("version", T.LongType()), T.StructField("slot", T.IntegerType())])
#: At a batch every ten seconds, readers have four minutes.
KEEP = 25


class VersionedTables:
    """Tables that change together: one commit publishes a version of all."""

    def __init__(self, folder: str, schemas: dict[str, T.StructType], keep: int = KEEP):
        if keep < 2:
            raise ValueError("a retry needs the version before its own")
        self.folder = folder.rstrip("/")
        self.schemas = schemas
        self.keep = keep

    def _path(self, slot: int, name: str) -> str:
        return f"{self.folder}/versions/slot={slot}/{name}"

    def _slot(self, spark: SparkSession, version: int) -> int:
        """Where to write a version: in its own place if it has one, else in a free
        one, else in that of the oldest, but never over the version it builds on."""
        stored = {row.version: row.slot for row in self._commits(spark).collect()}
        if version in stored:
            return stored[version]
        free = set(range(self.keep)) - set(stored.values())
        if free:
            return min(free)
        base = max((v for v in stored if v < version), default=None)
        return stored[min(v for v in stored if v != base)]

    def _commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(_COMMITS).parquet(f"{self.folder}/commits")
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return spark.createDataFrame([], _COMMITS)
            raise

    def _newest(self, spark: SparkSession, below: int | None = None) -> Row | None:
        commits = self._commits(spark)
        if below is not None:
            commits = commits.filter(F.col("version") < F.lit(below))
        # The commit log holds one row per stored version.
        return commits.agg(F.max(F.struct("version", "slot"))).first()[0]

    def latest_version(self, spark: SparkSession, below: int | None = None) -> int | None:
        """The newest committed version (below ``below`` when given)."""
        newest = self._newest(spark, below)
        return newest and newest.version

    def read(self, spark: SparkSession, name: str, below: int | None = None) -> DataFrame:
        """One table of the newest committed version, or an empty table."""
        newest = self._newest(spark, below)
        if newest is None:
            return spark.createDataFrame([], self.schemas[name])
        return spark.read.schema(self.schemas[name]).parquet(self._path(newest.slot, name))

    def publish(self, tables: dict[str, DataFrame], version: int) -> None:
        """Write every table as the complete ``version``, then commit them."""
        spark = next(iter(tables.values())).sparkSession
        slot = self._slot(spark, version)
        for name, schema in self.schemas.items():
            tables[name].select(*schema.fieldNames()).write.mode("overwrite").parquet(self._path(slot, name))
        commit = spark.range(1).select(F.lit(version).cast("bigint").alias("version"),
                                       F.lit(slot).alias("slot"))
        (commit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(f"{self.folder}/commits"))


class VersionedTable:
    """One table whose versions are keyed by micro-batch id."""

    def __init__(self, folder: str, schema: T.StructType, keep: int = KEEP):
        self.schema = schema
        self._tables = VersionedTables(folder, {"rows": schema}, keep)

    def latest_version(self, spark: SparkSession, below: int | None = None) -> int | None:
        """The newest committed version (below ``below`` when given)."""
        return self._tables.latest_version(spark, below)

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The newest committed version, or an empty table."""
        return self._tables.read(spark, "rows", below)

    def publish(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the complete ``version``, then commit it."""
        self._tables.publish({"rows": df}, version)


class PartitionedAppends:
    """An append-only table with one partition per micro-batch id; a
    redelivered batch replaces its own partition only."""

    def __init__(self, folder: str, column: str = "batch_id"):
        self.folder = folder.rstrip("/")
        self.column = column

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn(self.column, F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.column).parquet(self.folder))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """All rows; none, if ``schema`` is given and no batch was written yet."""
        if schema is None:
            return spark.read.parquet(self.folder)
        schema = T.StructType([*schema.fields, T.StructField(self.column, T.LongType())])
        try:
            return spark.read.schema(schema).parquet(self.folder)
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return spark.createDataFrame([], schema)
            raise
