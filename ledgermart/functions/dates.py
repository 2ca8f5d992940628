"""Date parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermart.functions.numbers import read_integer

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def date_from_yymmdd(yymmdd: Column, century: int = 1900) -> Column:
    """Convert a YYMMDD integer (0 to 999999) to a date, or null if the date is invalid."""
    year = century + integer_divide(yymmdd, 10_000)
    month = integer_divide(yymmdd, 100) % 100
    day = yymmdd % 100
    # In ANSI mode, make_date raises an error on an invalid date, and it has no try_ variant.
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(yymmdd.between(0, 999_999), midnight.cast("date"))


def yymmdd_to_date(text: Column, century: int = 1900) -> Column:
    """Parse a YYMMDD string as a date, or null if invalid. The century is never inferred."""
    return date_from_yymmdd(read_integer(text), century)


def date_key(day: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_key(day) * 100 + F.dayofmonth(day)


def month_key(day: Column) -> Column:
    """Return the date's month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


def month_start(day: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column) -> Column:
    """Count the months since January of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_starts(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month in the inclusive range, or null if there are none."""
    start = month_start(start_date)
    return F.when(
        start <= end_date, F.sequence(start, end_date, F.expr("interval 1 month"))
    )


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return F.date_format(day, "MMMM")


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def time_bucket_index(moment: Column, width_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    micros = F.unix_micros(moment)
    return integer_divide(micros - F.pmod(micros, F.lit(width_micros)), width_micros)


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(moment, MICROS_PER_DAY).cast("int"))
