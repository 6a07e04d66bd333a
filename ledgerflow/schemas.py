"""Schemas of the data that flows through the pipeline."""

from pyspark.sql import types as T

# Payload of one topic message: four JSON strings, all nullable.
PAYLOAD = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

PAYLOAD_FIELDS = [f.name for f in PAYLOAD.fields]

# A landed topic record, as the Kafka source produces it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A typed transaction, one per topic record.
TRANSACTION = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("transaction_timestamp", T.TimestampNTZType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

# Rows of the producer's CSV file, every field read as text.
SOURCE_CSV = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Those rows with their amounts and times typed.
SOURCE_TRANSACTION = T.StructType([TRANSACTION[c] for c in PAYLOAD_FIELDS] + [TRANSACTION["transaction_timestamp"]])

# A CSV file as delivered by the producer, and the earlier file that it repeats.
DELIVERED_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("repeats", T.StringType()),
])

USER_STATS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("avg_amount", T.DoubleType()),
])

# A user's sums, which can be added to those of further records.
USER_PARTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("amount_total", T.StructType([
        T.StructField("whole", T.DecimalType(38, 0)),
        T.StructField("fraction", T.DecimalType(38, 20)),
        T.StructField("large", T.DoubleType())])),
    T.StructField("amount_count", T.LongType()),
])

# High-value transactions of one hour: exact figures, and sketches of amounts and users.
HOUR_SUMMARY = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("high_value_count", T.LongType()),
    USER_PARTS["amount_total"],
    T.StructField("min_amount", T.DoubleType()),
    T.StructField("max_amount", T.DoubleType()),
    T.StructField("amounts", T.BinaryType()),
    T.StructField("users", T.BinaryType()),
])

STATS_CHANGELOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("avg_amount", T.DoubleType()),
])

OFFSET_LOG = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("planned_at", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The latest version of each transaction, and the versions that were replaced.
CURRENT_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("versions", T.LongType()),
    T.StructField("valid_from", T.TimestampType()),
])

REPLACED_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

HIGH_VALUE_COLUMNS = ["transaction_id", "user_id", "amount", "timestamp"]

# Order in which records reached the topic.
ARRIVAL = ["kafka_timestamp", "partition", "offset"]
