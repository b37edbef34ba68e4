"""Helpers for date parsing, yyyymmdd date keys and calendar attributes."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    quarter,
    rpad,
    substring,
    trunc,
    weekday,
    when,
)

from marketmart.settings import CALENDAR_END, CALENDAR_START

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Day and month names are space-padded to the longest names, "Wednesday" and "September".
_NAME_WIDTH = 9


def parse_date(text: Column) -> Column:
    """Parse the first ten characters as year-month-day, or return null. Ignores time and offset."""
    date_str = substring(text, 1, 10)
    return when(date_str.rlike(_DAY_PATTERN), date_str.try_cast("date"))


def key_of(day: date) -> int:
    """Convert a Python date to an integer yyyymmdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_key(day: Column) -> Column:
    """Convert a date column to an integer yyyymmdd key."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a yyyymmdd key to a date, or null if it is not a valid date."""
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    first_of_month = add_months(lit(date(2000, 1, 1)), (year - 2000) * 12 + month - 1)
    day = date_add(first_of_month, key % 100 - 1)
    # An out-of-range month or day rolls over into a different month.
    return when(F.month(day) == month, day)


def in_calendar(day: Column) -> Column:
    """Check whether a date falls within the warehouse calendar."""
    return day.between(CALENDAR_START, CALENDAR_END)


def date_key_in_calendar() -> Column:
    """Check whether `date_key` falls within the warehouse calendar's key range."""
    return col("date_key").between(key_of(CALENDAR_START), key_of(CALENDAR_END))


def date_keys_from(key: int) -> range:
    """Return the range of date keys from `key` onward, for pruning table reads."""
    return range(key, 1 << 31)


def date_keys_before(key: int) -> range:
    """Return the range of date keys before `key`, for pruning table reads."""
    return range(-(1 << 31), key)


def trailing_date_keys(as_of: date, days: int) -> range:
    """Return the range of date keys matched by `in_trailing_window`."""
    return date_keys_from(key_of(as_of - timedelta(days=days)))


def in_trailing_window(as_of: date, days: int) -> Column:
    """Check whether a fact is dated on or after `as_of` minus `days`, including future dates.

    The predicate is on `date_key`, so it is pushed down to the Parquet scan.
    """
    return col("date_key") >= trailing_date_keys(as_of, days).start


def on_or_before(day: date) -> Column:
    """Check whether a fact is dated on or before `day`, using a predicate on `date_key`."""
    return col("date_key") <= key_of(day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar dimension columns for a date."""
    return {
        "date_key": date_key(day),
        "day_name": rpad(date_format(day, "EEEE"), _NAME_WIDTH, " "),
        "month_name": rpad(date_format(day, "MMMM"), _NAME_WIDTH, " "),
        "month_num": F.month(day),
        "quarter": quarter(day),
        "year": F.year(day),
        "is_weekend": weekday(day) >= 5,
        "is_holiday": lit(False),
    }


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def load_timestamp() -> Column:
    """Return the current UTC time as a literal, so it is constant across rows and task retries."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return lit(now.isoformat()).cast("timestamp_ntz")
