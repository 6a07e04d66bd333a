"""Reader for the producer's transaction CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import PAYLOAD_FIELDS, SOURCE_CSV


def read_transactions_csv(spark: SparkSession, path: str | list[str], streaming: bool = False) -> DataFrame:
    """Read a headered CSV file, folder or list of files of transactions with a declared
    all-text schema (no inference).  Blank fields become NULL; values are
    otherwise kept exactly as written (no trimming).  With ``streaming`` the
    folder is read as a file stream.  Repeated header lines, as left by
    concatenated files, are dropped."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.schema(SOURCE_CSV)
          .option("header", "true")
          .option("mode", "PERMISSIVE")
          .option("multiLine", "true")
          .option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return drop_header_rows(df)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose four fields equal the header names."""
    is_header = F.lit(True)
    for name in PAYLOAD_FIELDS:
        is_header = is_header & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
    return df.filter(~is_header)
