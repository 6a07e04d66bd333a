"""Column expressions for transaction and message times.

Transaction times are zone-less (``timestamp_ntz``); message times are
instants (``timestamp``).  None of these depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted transaction time layout: yyyy-MM-dd HH:mm:ss, ASCII digits.
TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Zone-less time from text of exactly the form yyyy-MM-dd HH:mm:ss;
    NULL for any other form or an impossible date."""
    return F.when(text.rlike(TIME_LAYOUT), text.try_cast("timestamp_ntz"))


def ntz_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    seconds = (F.unix_date(ntz.cast("date")).cast("bigint") * 86_400 + F.hour(ntz) * 3_600 + F.minute(ntz) * 60)
    return seconds * MICROS_PER_SECOND + (F.date_part(F.lit("SECOND"), ntz) * MICROS_PER_SECOND).cast("bigint")


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(ts)


def lag_seconds(instant: Column, ntz: Column) -> Column:
    """Seconds, with fractions, from a zone-less UTC time to an instant."""
    return (instant_micros(instant) - ntz_micros(ntz)) / F.lit(float(MICROS_PER_SECOND))


def hour_of_ntz(ntz: Column) -> Column:
    """A zone-less time truncated to the hour."""
    micros = ntz_micros(ntz)
    floor = micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))
    return F.timestamp_add("MICROSECOND", floor, F.expr(_NTZ_EPOCH))


def hour_of_instant(ts: Column) -> Column:
    """An instant truncated to the hour in UTC."""
    micros = instant_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def window_start_ntz(ntz: Column, width_seconds: int) -> Column:
    """Start of the tumbling window of the given width, aligned to midnight
    (that is, to the epoch), holding a zone-less time."""
    width = width_seconds * MICROS_PER_SECOND
    micros = ntz_micros(ntz)
    floor = micros - F.pmod(micros, F.lit(width))
    return F.timestamp_add("MICROSECOND", floor, F.expr(_NTZ_EPOCH))


def ntz_as_instant(ntz: Column) -> Column:
    """A zone-less UTC time as an instant (for event-time windows/watermarks)."""
    return F.timestamp_micros(ntz_micros(ntz))


def instant_as_ntz(ts: Column) -> Column:
    """An instant as a zone-less UTC time."""
    return F.timestamp_add("MICROSECOND", instant_micros(ts), F.expr(_NTZ_EPOCH))


def format_time(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss text of a zone-less time."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
