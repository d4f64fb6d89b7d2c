"""Parsing of publishers' date formats, and date arithmetic independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    unix_micros,
    weekday,
    when,
)

from priceproof.functions.text import padded_pattern

MONTHS = "january february march april may june july august september october november december".split()

_YEAR = "((?!0000)[0-9]{4})"
_NUMBER = "([0-9][0-9]?)"
# Matches an abbreviated or full month name and captures its first three letters.
_MONTH_NAME = "(?i:({})(?:{})?)".format(
    "|".join(month[:3] for month in MONTHS),
    "|".join(f"(?<={month[:3]}){month[3:]}" for month in MONTHS),
)

# Supported date patterns, each mapped to the replacement that rewrites it as year-month-day.
_NUMERIC_DATE_PATTERNS = {
    f"{_NUMBER}/{_NUMBER}/{_YEAR}": "$3-$1-$2",
    f"{_YEAR}-{_NUMBER}-{_NUMBER}(?s:[T ].*)?": "$1-$2-$3",
    f"{_YEAR}/{_NUMBER}/{_NUMBER}": "$1-$2-$3",
}
_NAMED_MONTH_PATTERNS = {
    f"{_MONTH_NAME} {_NUMBER}, {_YEAR}": "$3-$1-$2",
    rf"{_NUMBER}([ -]){_MONTH_NAME}\2{_YEAR}": "$4-$3-$1",
}

_MICROS_PER_DAY = 86_400_000_000
_FIRST_MONDAY = dt.date(1970, 1, 5)

# Epochs of Excel's 1900 and 1904 date systems, and the range in which serial dates convert correctly.
_DAY_ZERO = dt.date(1899, 12, 30)
_DAY_ZERO_1904 = dt.date(1904, 1, 1)
_FIRST_SERIAL_DATE = dt.date(1900, 3, 1)
_LAST_SERIAL_DATE = dt.date(9999, 12, 31)
# Matches the literals, conditions, colours and locale codes in an Excel number format.
_FORMAT_LITERALS = r'(?s)"[^"]*"?|\[[^\]]*\]?|\\.'


def parse_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null for invalid dates and unsupported formats.

    Accepts 3/7/2025 (month first), 2025-03-07 with or without a time, 2025/03/07, Mar 7, 2025,
    7 Mar 2025 and 7-Mar-2025. A missing year is never inferred, so the result does not depend on
    the day the job runs.
    """

    def to_ymd_sql(patterns: dict[str, str]) -> str:
        cases = (
            f"WHEN {col_name} RLIKE r'{pattern}' THEN regexp_replace({col_name}, r'{pattern}', '{replacement}')"
            for pattern, replacement in zip(
                map(padded_pattern, patterns), patterns.values()
            )
        )
        return f"CASE {' '.join(cases)} END"

    named_month_sql = f"lower({to_ymd_sql(_NAMED_MONTH_PATTERNS)})"
    for month_number, month in enumerate(MONTHS, start=1):
        named_month_sql = f"replace({named_month_sql}, '{month[:3]}', '{month_number}')"
    return expr(
        f"try_cast(coalesce({to_ymd_sql(_NUMERIC_DATE_PATTERNS)}, {named_month_sql}) AS DATE)"
    )


def parse_excel_date(serial: Column, number_format: Column, is_1904: Column) -> Column:
    """Convert an Excel serial number to a date; null if it is out of range or its format has no day or year."""
    is_date_format = regexp_replace(number_format, _FORMAT_LITERALS, "").rlike("[dDyY]")
    epoch = when(is_1904, _DAY_ZERO_1904).otherwise(_DAY_ZERO)
    days = floor(serial.try_cast("decimal(38, 30)"))
    in_range = days.between(
        *(
            datediff(lit(bound), epoch)
            for bound in (_FIRST_SERIAL_DATE, _LAST_SERIAL_DATE)
        )
    )
    date = when(
        in_range & (serial.try_cast("double") >= 0), date_add(epoch, days.cast("int"))
    )
    return when(is_date_format, date)


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    width = lit(bucket_micros)
    return call_function("div", epoch_micros - pmod(epoch_micros, width), width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, _MICROS_PER_DAY).cast("int"))


def within_utc_days(
    timestamp_col: str, start_date: dt.date, end_date: dt.date
) -> Column:
    """Check whether a timestamp is within an inclusive UTC date range. Supports Parquet predicate pushdown."""
    start = dt.datetime.combine(start_date, dt.time.min, dt.timezone.utc)
    return (col(timestamp_col) >= start) & on_or_before_utc_day(timestamp_col, end_date)


def on_or_before_utc_day(timestamp_col: str, end_date: dt.date) -> Column:
    """Check whether a timestamp falls on or before the given UTC date."""
    return col(timestamp_col) <= dt.datetime.combine(
        end_date, dt.time.max, dt.timezone.utc
    )


def business_day_index(date: Column | str) -> Column:
    """Map business days (Monday to Friday) to consecutive integers, skipping weekends."""
    return (floor(datediff(date, lit(_FIRST_MONDAY)) / 7) * 5 + weekday(date)).cast(
        "int"
    )


def business_day_to_date(index: Column) -> Column:
    """Convert a ``business_day_index`` value back to a date."""
    return date_add(
        lit(_FIRST_MONDAY), (floor(index / 5) * 7 + pmod(index, 5)).cast("int")
    )
