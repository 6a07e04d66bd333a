"""Intake of the producer's CSV files as they arrive in a folder.

A folder stream alone takes in a file again when it is delivered under another
name.  Here every file's contents are recorded by their hash, and only contents not
recorded yet are read.  The record says of each repeated delivery which file it repeats.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.parse import type_fields
from ledgerflow.schemas import DELIVERED_FILE, SOURCE_TRANSACTION
from ledgerflow.sources.csv import read_transactions_csv
from ledgerflow.streaming.versioned import PartitionedAppends

_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def delivered_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The CSV files of a folder and its subfolders as a stream, one row each (at
    most 2 GB a file).  Files must not change once they are there.  Old ones are
    taken in too: a copied file can carry an early modification time."""
    return (spark.readStream.format("binaryFile").schema(_FILE).option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder))


def _literal(path: str) -> str:
    """The path with characters escaped that readers take for patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileIntake:
    """Callback for :func:`delivered_files`: types the rows of new files and keeps the
    record of all deliveries.  ``folder`` and the query's checkpoint belong together.

    A batch that is run again replaces its own rows and record only, and compares its
    files with those of earlier batches, so it comes to the same result."""

    def __init__(self, folder: str):
        self.record = PartitionedAppends(f"{folder.rstrip('/')}/files")
        self.rows = PartitionedAppends(f"{folder.rstrip('/')}/transactions")

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        same = Window.partitionBy("sha256").orderBy("modified_at", "path")
        found = files.select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("bytes"),
                             F.sha2("content", 256).alias("sha256")).withColumn("first", F.first("path").over(same))
        if batch_id > 0:
            known = self.deliveries(spark).filter((F.col("batch_id") < batch_id) & F.col("repeats").isNull())
            found = found.join(known.select("sha256", F.col("path").alias("known")), "sha256", "left")
        else:
            found = found.withColumn("known", F.lit(None).cast("string"))
        repeats = F.coalesce("known", F.when(F.col("first") != F.col("path"), F.col("first")))
        self.record.write(found.withColumn("repeats", repeats).select(*DELIVERED_FILE.fieldNames()), batch_id)
        # The names of one batch's files, as many as the stream takes in at a time.
        new = (self.deliveries(spark).filter((F.col("batch_id") == batch_id) & F.col("repeats").isNull())
               .select("path").collect())
        if new:
            rows = read_transactions_csv(spark, [_literal(r["path"]) for r in new])
            self.rows.write(rows.select(*type_fields(*[F.col(c) for c in rows.columns])), batch_id)

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Every file delivered so far; ``repeats`` names the file with the same
        contents that was taken in before it."""
        return self.record.read(spark, DELIVERED_FILE)

    def transactions(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark, SOURCE_TRANSACTION).drop("batch_id")
