"""Row filters: the amount threshold and the keyword match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.parse import decode_envelope
from ledgerflow.schemas import HIGH_VALUE_COLUMNS

HIGH_VALUE_THRESHOLD = 200


def above(df: DataFrame, column: str = "amount", threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Rows whose column is strictly above the threshold (equal and NULL drop)."""
    return df.filter(F.col(column) > F.lit(threshold))


def high_value_rows(transactions: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """High-value transactions with all their columns (arrival order kept)."""
    return above(transactions, "amount", threshold)


def high_value(transactions: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The high-value feed: ids, amount and the raw time text."""
    return high_value_rows(transactions, threshold).select(*HIGH_VALUE_COLUMNS)


def containing(df: DataFrame, keyword: str, column: str = "json_value") -> DataFrame:
    """Rows whose text contains the keyword literally (case and accents
    significant, no normalization); NULL text never matches."""
    return df.filter(F.col(column).contains(F.lit(keyword)))


def keyword_messages(envelopes: DataFrame, keyword: str) -> DataFrame:
    """Topic records whose message text (lossy UTF-8) contains the keyword:
    ``partition, offset, json_value``."""
    return containing(decode_envelope(envelopes), keyword).select("partition", "offset", "json_value")
