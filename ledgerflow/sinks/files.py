"""File outputs: time-stamped CSV exports and versioned tables.

Every write is a distributed Spark write; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.ranking import EXPORTED_HIGH_VALUE, recent

EXPORT_STAMP = "%Y%m%d_%H%M%S"

# Values are written and read back exactly: with a header, white space kept,
# and quoted fields allowed to span lines.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
               "escape": '"'}
# A NULL is written as an empty unquoted field and an empty string as "";
# reading with a NUL null marker keeps the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def run_stamp(now: datetime | None = None) -> str:
    """The run time stamp used in export names, e.g. 20251219_114709."""
    return (now or datetime.now(timezone.utc)).strftime(EXPORT_STAMP)


def export_csv(df: DataFrame, folder: str, name: str, stamp: str | None = None) -> str | None:
    """Write ``df`` as headered CSV to ``<folder>/<name>_<stamp>.csv`` (a
    Spark output folder) and return that path; write nothing and return
    None when ``df`` is empty."""
    if df.isEmpty():
        return None
    path = f"{folder.rstrip('/')}/{name}_{stamp or run_stamp()}.csv"
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path))
    return path


def export_high_value(high_value_rows: DataFrame, folder: str, n: int = EXPORTED_HIGH_VALUE,
                      stamp: str | None = None) -> str | None:
    """Export the ``n`` latest high-value rows, oldest first, with ``position``."""
    rows = recent(high_value_rows, n).select("position", "transaction_id", "user_id", "amount",
                                             "timestamp")
    # At most n rows: one sorted output file keeps them in order.
    ordered = rows.repartition(1).sortWithinPartitions("position")
    return export_csv(ordered, folder, "high_value_transactions", stamp)


def export_user_stats(stats: DataFrame, folder: str, stamp: str | None = None) -> str | None:
    """Export every user's statistics row (any order)."""
    return export_csv(stats.select("user_id", "transaction_count", "total_amount", "avg_amount"),
                      folder, "user_statistics", stamp)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with its declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def publish_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each named table to ``<folder>/<name>`` and return the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
