"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and never leave the JVM."""

from ledgerflow.functions.formatting import alert_line, money_text, stats_line
from ledgerflow.functions.money import money_mean, money_sum, parse_amount, round_money, total
from ledgerflow.functions.text import (is_blank, is_json_object, is_valid_utf8, lossy_utf8,
                                       strict_utf8, trim_space)
from ledgerflow.functions.times import (hour_of_instant, hour_of_ntz, lag_seconds, parse_time,
                                        window_start_ntz)

__all__ = [
    "alert_line", "money_text", "stats_line", "total", "money_mean", "money_sum", "parse_amount", "round_money", "is_blank", "is_json_object",
    "is_valid_utf8", "lossy_utf8", "strict_utf8", "trim_space", "hour_of_instant",
    "hour_of_ntz", "lag_seconds", "parse_time", "window_start_ntz",
]
