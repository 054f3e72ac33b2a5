"""Strict date and timestamp parsing.

Each parser validates the format first, because Spark's casts trim whitespace and accept many other formats.
Invalid dates return null. Results do not depend on the session or system time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_TIME = rf"{_DATE}[ T]{_TIME}(?:\.\d{{1,6}})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_DAY_FIRST_TIME = rf"(\d\d)\.(\d\d)\.({_YEAR}) ({_TIME})"

_SECONDS_PER_HOUR = 3600


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date, ignoring the rest of the string."""
    return parse_iso_date(F.substring(text, 1, len("yyyy-MM-dd")))


def compact_date(text: Column) -> Column:
    """Parse a date in strict yyyyMMdd format."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(text.rlike(rf"^{_YEAR}\d{{4}}\z"), iso_text.try_cast("date"))


def prefix_at_most(text: Column, max_prefix: str) -> Column:
    """Check whether the string's prefix is <= `max_prefix`. Unlike date parsing, this allows predicate pushdown."""
    return text < max_prefix[:-1] + chr(ord(max_prefix[-1]) + 1)


def month_label(day: Column) -> Column:
    """Format a date as yyyy-MM, or return "none" if it is null."""
    return F.coalesce(F.left(day.cast("string"), F.lit(len("yyyy-MM"))), F.lit("none"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format, with optional milliseconds."""
    return F.when(
        text.rlike(rf"^{_DATE} {_TIME}(?:\.\d{{3}})?\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def any_instant(text: Column) -> Column:
    """Parse an ISO timestamp (optional fractional seconds and offset) or dd.MM.yyyy HH:mm:ss, defaulting to UTC."""
    text_with_zone = (
        F.when(text.rlike(rf"^{_ISO_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_ISO_TIME}{_ZONE}\z"), text)
        .when(
            text.rlike(rf"^{_DAY_FIRST_TIME}\z"),
            F.regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4Z"),
        )
    )
    return text_with_zone.try_cast("timestamp")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, _SECONDS_PER_HOUR))


def day_number(day: Column | date) -> Column:
    """Return the number of days since the Unix epoch."""
    return F.unix_date(F.lit(day))


def month_number(day: Column | date) -> Column:
    """Return a month index in which consecutive months differ by 1."""
    return F.year(F.lit(day)) * 12 + F.month(F.lit(day)) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
