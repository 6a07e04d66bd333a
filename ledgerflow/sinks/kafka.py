"""Publishing transactions to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import PAYLOAD_FIELDS
from ledgerflow.sources.topic import KAFKA_FORMAT


def to_wire_fields(df: DataFrame) -> DataFrame:
    """The four payload fields, each as text (NULL stays NULL)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in PAYLOAD_FIELDS])


def encode_messages(df: DataFrame) -> DataFrame:
    """One unkeyed message per row: ``key`` NULL and ``value`` the UTF-8
    JSON object of the four texts, unchanged (JSON null for NULL)."""
    payload = F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})
    return to_wire_fields(df).select(F.lit(None).cast("binary").alias("key"),
                                     payload.cast("binary").alias("value"))


def publish(df: DataFrame, servers: str, topic: str) -> None:
    """Send every row to the topic as one message (batch write).  Needs the
    Kafka connector on the classpath."""
    (encode_messages(df).write.format(KAFKA_FORMAT)
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
