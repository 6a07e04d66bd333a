"""Readers for a folder of Parquet tables named ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ENVELOPE, OFFSET_LOG, SOURCE_CSV, STATS_CHANGELOG, USER_STATS

# Declared schemas of the pipeline's own tables; other tables are read as stored.
KNOWN_SCHEMAS = {
    "tx_envelopes": ENVELOPE,
    "tx_source_rows": SOURCE_CSV,
    "stats_snapshot": USER_STATS,
    "stats_changelog": STATS_CHANGELOG,
    "offset_log": OFFSET_LOG,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder, with its declared schema when known."""
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the folder as a file stream, whether it is stored as one
    file or as a folder of files, to which more may be added."""
    schema = KNOWN_SCHEMAS.get(name)
    if schema is None:
        schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a single file only from a pattern; this one matches just the table.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
