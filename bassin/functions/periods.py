"""Calendar arithmetic, plus archive labels and partition paths for each collection frequency."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    expr,
    floor,
    format_string,
    hour,
    make_dt_interval,
    month,
    quarter,
    timestamp_add,
    unix_micros,
    weekday,
    weekofyear,
    when,
    year,
)

from bassin.functions.columns import ColumnOrName, as_column

# (archive label, partition path) templates per frequency. Placeholders are keys of `_CALENDAR_PARTS`.
PERIOD_FORMATS = {
    "hourly": (
        "{year:04}{month:02}{day:02}_{hour:02}",
        "year={year:04}/month={month:02}/day={day:02}/hour={hour:02}",
    ),
    "daily": (
        "{year:04}{month:02}{day:02}",
        "year={year:04}/month={month:02}/day={day:02}",
    ),
    "weekly": ("{year:04}_W{monday_week:02}", "year={year:04}/week={iso_week:02}"),
    "monthly": ("{year:04}{month:02}", "year={year:04}/month={month:02}"),
    "quarterly": ("{year:04}_Q{quarter}", "year={year:04}/quarter=Q{quarter}"),
    "yearly": ("{year:04}", "year={year:04}"),
}
FREQUENCIES = tuple(PERIOD_FORMATS)


def monday_week(day: ColumnOrName) -> Column:
    """Return the week number counted from the year's first Monday. Earlier days are in week 0."""
    return floor((dayofyear(day) + 6 - weekday(day)) / 7)


_CALENDAR_PARTS = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
    "iso_week": weekofyear,
    "monday_week": monday_week,
}


def period_label(timestamp: ColumnOrName, frequency: str) -> Column:
    """Return the period label used in the name of an archive created at `timestamp`."""
    return _format_period(_get_period_formats(frequency)[0], timestamp)


def period_partition_path(timestamp: ColumnOrName, frequency: str) -> Column:
    """Return the partition path for `timestamp`."""
    return _format_period(_get_period_formats(frequency)[1], timestamp)


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(day) * 12 + month(day)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates. For example, 31 January to 1 February is one."""
    return month_index(end) - month_index(start)


def calendar_month_window(partition_cols: Sequence[str], month_col: str) -> WindowSpec:
    """Build a window whose `rangeBetween` offsets are calendar months, including months with no rows."""
    return Window.partitionBy(*partition_cols).orderBy(month_index(month_col))


def value_at_month_offset(
    value: ColumnOrName, offset: int, window: WindowSpec
) -> Column:
    """Return the value exactly `offset` months ahead or back in a `calendar_month_window`, or null if that month is missing."""
    return F.max(value).over(window.rangeBetween(offset, offset))


def parse_four_digit_year(text: ColumnOrName) -> Column:
    """Parse a string of exactly four digits as a year, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"^\d{4}\z"), text.try_cast("int"))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, the convention used by all tables."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two TIMESTAMP_NTZ values in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast("double")


def _get_period_formats(frequency: str) -> tuple[str, str]:
    if frequency not in PERIOD_FORMATS:
        raise ValueError(
            f"unknown frequency {frequency!r}; expected one of {FREQUENCIES}"
        )
    return PERIOD_FORMATS[frequency]


def _format_period(template: str, timestamp: ColumnOrName) -> Column:
    segments = list(Formatter().parse(template))
    pattern = "".join(f"{text}%{width}d" for text, _, width, _ in segments)
    return format_string(
        pattern, *(_CALENDAR_PARTS[part](timestamp) for _, part, _, _ in segments)
    )
