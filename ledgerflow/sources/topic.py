"""Readers for the transaction topic.

The topic can be read live from Kafka, or from landed envelopes: Parquet
files holding the Kafka source's columns (``key, value, topic, partition,
offset, timestamp, timestampType``).  Both give the same DataFrame shape, so
every downstream operator works on either, as a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ENVELOPE

KAFKA_FORMAT = "kafka"


def read_kafka(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", fail_on_data_loss: bool = False,
               streaming: bool = True, **options: str) -> DataFrame:
    """Subscribe to one topic from its earliest offset, tolerating offsets
    that were removed from the topic (retention) instead of failing.

    Needs the ``spark-sql-kafka-0-10`` connector on the classpath.  Extra
    options are passed through (for example ``maxOffsetsPerTrigger``).
    """
    reader = spark.readStream if streaming else spark.read
    chosen = kafka_options(servers, topic, starting_offsets, fail_on_data_loss) | options
    return reader.format(KAFKA_FORMAT).options(**chosen).load()


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = False) -> dict[str, str]:
    """The source options used by :func:`read_kafka`."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records from Parquet (a file or a folder), as a batch table."""
    return spark.read.schema(ENVELOPE).parquet(path)


def stream_envelopes(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream: each new Parquet file in ``folder``
    (optionally only those matching ``file_glob``) is read once, in order of
    modification time, and the file source checkpoints which files it saw."""
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
