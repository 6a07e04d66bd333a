"""From topic records to typed transactions.

Every record yields exactly one transaction row; records that cannot be
decoded keep their position columns and get NULL payload fields, so nothing
is lost and bad records can be audited (see :func:`quarantine`).

All of it is built-in column expressions: one projection over the scan, no
shuffle, nothing in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import parse_amount
from ledgerflow.functions.text import (is_blank, is_json_object, json_object, lossy_utf8, quote_numbers,
                                       strict_utf8)
from ledgerflow.functions.times import parse_time
from ledgerflow.schemas import PAYLOAD, PAYLOAD_FIELDS, TRANSACTION_COLUMNS

# Quarantine reasons, in the order they are checked.
UNDECODABLE = "undecodable"
MISSING_ID = "missing_id"
BAD_AMOUNT = "bad_amount"
BAD_TIME = "bad_time"
REASONS = [UNDECODABLE, MISSING_ID, BAD_AMOUNT, BAD_TIME]


def decode_envelope(envelopes: DataFrame) -> DataFrame:
    """Key and value as text (invalid UTF-8 replaced by U+FFFD) next to the
    record's position and time."""
    return envelopes.select(
        lossy_utf8(F.col("key")).alias("key"),
        lossy_utf8(F.col("value")).alias("json_value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
    )


def with_payload(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Each record's position, arrival and the columns ``keep``, with the four
    payload fields as text.

    A value that is NULL, not valid UTF-8, or not exactly one JSON object gives
    NULL fields.  JSON strings come back unescaped and otherwise untouched,
    numbers as they are written, JSON null or an absent field as NULL; extra fields are ignored.  Filters on
    the fields are not pushed below the expansion, so each record is parsed
    once, whatever follows."""
    # The text is a column of its own because it is used twice: as part of one
    # expression it would be worked out each time.
    texts = envelopes.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), *keep,
                             quote_numbers(strict_utf8(F.col("value")), PAYLOAD_FIELDS).alias("_text"))
    found = texts.select("topic", "partition", "offset", "kafka_timestamp", *keep,
                         json_object(F.col("_text"), T.ArrayType(PAYLOAD)).alias("_found"))
    return found.select("topic", "partition", "offset", "kafka_timestamp", *keep,
                        F.inline_outer(F.when(F.size("_found") == 1, F.col("_found"))))


def type_fields(transaction_id: Column, user_id: Column, amount_text: Column,
                time_text: Column) -> list[Column]:
    """Typed transaction columns from the four payload texts."""
    return [
        transaction_id.alias("transaction_id"),
        user_id.alias("user_id"),
        parse_amount(amount_text).alias("amount"),
        time_text.alias("timestamp"),
        parse_time(time_text).alias("transaction_timestamp"),
    ]


def parse_transactions(envelopes: DataFrame) -> DataFrame:
    """One typed transaction per topic record (repeats and replays stay):
    ``topic, partition, offset, kafka_timestamp, transaction_id, user_id,
    amount, timestamp, transaction_timestamp``."""
    return with_payload(envelopes).select(
        "topic", "partition", "offset", "kafka_timestamp",
        *type_fields(F.col("transaction_id"), F.col("user_id"), F.col("amount"), F.col("timestamp")),
    )


def with_payload_and_reason(envelopes: DataFrame) -> DataFrame:
    """Typed transactions plus ``reason`` (the first failed check, NULL when
    the record is clean) and ``raw_value`` (the value as lossy UTF-8)."""
    typed = with_payload(envelopes, "value").select(
        "topic", "partition", "offset", "kafka_timestamp", "value",
        *type_fields(F.col("transaction_id"), F.col("user_id"), F.col("amount"), F.col("timestamp")),
    )
    return typed.select(*TRANSACTION_COLUMNS, reason_of(typed).alias("reason"),
                        lossy_utf8(F.col("value")).alias("raw_value"))


def reason_of(typed: DataFrame) -> Column:
    """First failed validation check of a typed row that still has ``value``.

    The JSON-object test is only evaluated for rows that already fail a field
    check, so clean rows are parsed once.
    """
    missing_id = is_blank(F.col("transaction_id")) | is_blank(F.col("user_id"))
    bad_amount = F.col("amount").isNull()
    bad_time = F.col("transaction_timestamp").isNull()
    fails = missing_id | bad_amount | bad_time
    undecodable = (F.col("value").isNull()
                   | ~F.coalesce(is_json_object(strict_utf8(F.col("value"))), F.lit(False)))
    return (F.when(~fails, F.lit(None).cast("string"))
            .when(undecodable, F.lit(UNDECODABLE))
            .when(missing_id, F.lit(MISSING_ID))
            .when(bad_amount, F.lit(BAD_AMOUNT))
            .otherwise(F.lit(BAD_TIME)))


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Records that cannot yield a complete valid transaction, with the first
    reason they fail: ``topic, partition, offset, reason, raw_value``."""
    checked = with_payload_and_reason(envelopes)
    return (checked.filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "raw_value"))
