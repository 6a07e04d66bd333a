"""Sources: the topic (Kafka or landed Parquet), the producer CSV and the
state tables."""

from ledgerflow.sources.csv import drop_header_rows, read_transactions_csv
from ledgerflow.sources.tables import read_table, stream_table, table_path
from ledgerflow.sources.topic import (kafka_options, read_envelopes, read_kafka,
                                      stream_envelopes)

__all__ = [
    "drop_header_rows", "read_transactions_csv", "read_table", "stream_table", "table_path", "kafka_options",
    "read_envelopes", "read_kafka", "stream_envelopes",
]
