"""Parsing, bucketing and formatting of UTC timestamps.

All functions work on microseconds since the epoch, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
TEN_MINUTES = 600
HOUR = 3600
DAY = 86_400

# Duration of the batches in which ad opportunities are detected and auctioned.
BATCH_SECONDS = 10

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Matches a date, `T` or a space, and a time with up to six fractional digits. The cast rejects invalid dates.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def parse_time(text: Column) -> Column:
    """Parse `text` as a UTC timestamp, or return null if it is invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_time(ts: Column | str, pattern: str = ISO_SECONDS) -> Column:
    """Format `ts` in UTC. Uses `to_csv` because, unlike `date_format`, it accepts a time zone."""
    return F.when(
        F.isnotnull(ts),
        F.to_csv(F.struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(ts, DAY)) / DAY).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), F.lit(DAY)) / HOUR).cast("int")


def shift_time(ts: Column | str, seconds: int) -> Column:
    """Add `seconds` to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned window of length `seconds` that contains `ts`."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def batch_end(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Return the end of the epoch-aligned window `[start, end)` that contains `ts`."""
    return shift_time(floor_time(ts, seconds), seconds)


def last_instant(end: Column | str) -> Column:
    """Return the last microsecond before the exclusive bound `end`."""
    return F.timestamp_micros(F.unix_micros(end) - 1)


def nearest_time(ts: Column | str, seconds: int) -> Column:
    """Truncate `ts` to whole seconds, then round half up to the nearest multiple of `seconds`."""
    return floor_time(shift_time(ts, seconds // 2), seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def is_fresh(ts: Column | str, now: Column | str) -> Column:
    """Check whether `ts` is strictly between zero and one second old at `now`."""
    return (F.unix_micros(now) - F.unix_micros(ts)).between(1, MICROS_PER_SECOND - 1)
