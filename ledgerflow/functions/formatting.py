"""Text lines for alerts and statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a transaction id shown in an alert line.
ALERT_ID_CHARS = 12


def or_null(text: Column) -> Column:
    """The text, or the word null when it is NULL."""
    return F.coalesce(text, F.lit("null"))


def money_text(amount: Column) -> Column:
    """An amount with exactly two decimals, rounded half away from zero, no
    thousands separators, a leading '-' when negative; 'null' when NULL."""
    return or_null(amount.try_cast("decimal(38,2)").cast("string"))


def alert_line(transaction_id: Column, user_id: Column, amount: Column) -> Column:
    """'<first 12 characters of id>... | User: <user> | $<amount>'."""
    short_id = F.substring(transaction_id, 1, ALERT_ID_CHARS)
    return F.concat(or_null(short_id), F.lit("... | User: "), or_null(user_id),
                    F.lit(" | $"), money_text(amount))


def stats_line(user_id: Column, count: Column, total: Column, mean: Column) -> Column:
    """'<user> | Count: <n> | Total: $<total> | Avg: $<mean>'."""
    return F.concat(or_null(user_id), F.lit(" | Count: "), or_null(count.cast("string")),
                    F.lit(" | Total: $"), money_text(total),
                    F.lit(" | Avg: $"), money_text(mean))
