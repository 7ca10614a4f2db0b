"""Parsing, formatting and arithmetic for meter timestamps.

Meter times have no time zone and every day has 96 quarter hours, so they use ``timestamp_ntz``.
Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone
and shift times that fall in a daylight-saving gap; the functions here do not.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.values import ColumnOrName, as_column

QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400
SLOTS_PER_DAY = DAY // QUARTER_HOUR

_DATE_PATTERN = r" *(\d\d?)/(\d\d?)/(?:20)?(\d\d) *"
_ISO_DATE_PATTERN = r" *(\d{4}-\d\d-\d\d) *"
_TIME_PATTERN = r" *(\d\d?:\d\d?:\d\d?) *"
_LOG_TIME_PATTERN = r"(\d\d)/(\d\d)/(\d{4}) ((?:0?[1-9]|1[0-2]):\d\d:\d\d) [AP]M"


def _reformat_match(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Expand ``replacement`` from a full match of ``pattern``, with empty groups if none."""
    return F.regexp_replace(text, rf"(?s)\A(?:{pattern}|.*)\z", replacement)


def parse_date(text: ColumnOrName) -> Column:
    """Parse an ``M/d/yy`` or ``M/d/20yy`` date, ignoring surrounding spaces; null if invalid."""
    return _reformat_match(text, _DATE_PATTERN, "20$3-$1-$2").try_cast("date")


def parse_holiday(text: ColumnOrName) -> Column:
    """Parse a date in the meter format or as ``yyyy-MM-dd``; null if invalid."""
    return F.coalesce(
        parse_date(text),
        _reformat_match(text, _ISO_DATE_PATTERN, "$1").try_cast("date"),
    )


def parse_timestamp(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Parse a date and an ``H:m:s`` time into a timestamp; null if either is invalid.

    Out-of-range fields are treated as invalid instead of rolling over.
    """
    combined = F.concat(date, F.lit("|"), time)
    return _reformat_match(
        combined, rf"{_DATE_PATTERN}\|{_TIME_PATTERN}", "20$3-$1-$2 $4"
    ).try_cast("timestamp_ntz")


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse an audit log timestamp in ``MM/dd/yyyy h:mm:ss AM`` format; null if invalid."""
    ts_12h = _reformat_match(text, _LOG_TIME_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    half_day_offset = as_column(text).endswith("PM").cast("int") - (
        F.hour(ts_12h) == 12
    ).cast("int")
    return add_seconds(ts_12h, half_day_offset * 12 * HOUR)


def format_date(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``MM/dd/yy``."""
    return F.format_string(
        "%02d/%02d/%02d", F.month(ts), F.dayofmonth(ts), F.year(ts) % 100
    )


def format_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def format_log_time(ts: ColumnOrName) -> Column:
    """The time layout of file audits, such as ``03/20/2024 2:05:09 PM``."""
    return F.format_string(
        "%02d/%02d/%04d %d:%02d:%02d %s",
        F.month(ts),
        F.dayofmonth(ts),
        F.year(ts),
        (F.hour(ts) + 11) % 12 + 1,
        F.minute(ts),
        F.second(ts),
        F.when(F.hour(ts) < 12, "AM").otherwise("PM"),
    )


def format_long_time(ts: ColumnOrName) -> Column:
    """Format a timestamp for dataset audits, e.g. ``Wed Mar 20 14:05:09 UTC 2024``."""
    parts = (
        F.dayname(ts),
        F.monthname(ts),
        F.dayofmonth(ts),
        format_time(ts),
        F.year(ts),
    )
    return F.format_string("%s %s %02d %s UTC %d", *parts)


def year_month(day: ColumnOrName) -> Column:
    """Return the ``yyMM`` month label used in reports."""
    return F.lpad((F.year(day) % 100 * 100 + F.month(day)).cast("string"), 4, "0")


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be UTC; None gives the current time."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return the wall-clock time of ``dt`` as a literal, regardless of host or session time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00:00."""
    return F.unix_timestamp(ts)


def from_epoch(amount: ColumnOrName, unit: str = "SECOND") -> Column:
    """Return the ``timestamp_ntz`` that is ``amount`` units after 1970-01-01 00:00:00."""
    return F.timestamp_add(unit, amount, timestamp_literal(datetime(1970, 1, 1)))


def add_seconds(ts: ColumnOrName, seconds: Column) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_add("SECOND", seconds, ts)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, ignoring fractional seconds in both."""
    return epoch_seconds(end) - epoch_seconds(start)


def period_start(ts: ColumnOrName, seconds: int = QUARTER_HOUR) -> Column:
    """Truncate a timestamp to the start of its period (15 minutes by default)."""
    return from_epoch(epoch_seconds(ts) - F.pmod(epoch_seconds(ts), F.lit(seconds)))


def second_of_day(ts: ColumnOrName) -> Column:
    """Return the number of seconds since midnight."""
    return F.pmod(epoch_seconds(ts), F.lit(DAY))


def slot_of_day(ts: ColumnOrName) -> Column:
    """Return the index of the timestamp's 15-minute slot within its day, from 0 to 95."""
    return (second_of_day(ts) / QUARTER_HOUR).cast("int")
