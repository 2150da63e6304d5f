"""Display formatting for reports. Rounding is half-even, and zero is shown without a sign."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from commonpot.functions import ColumnOrName, as_column

CHECK_MARK = "✓"
CROSS_MARK = "✗"

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def format_flag(flag: ColumnOrName, otherwise: str = "") -> Column:
    """Format true as a check mark, and false or null as `otherwise`."""
    return F.when(as_column(flag), CHECK_MARK).otherwise(otherwise)


def format_thousands(number: ColumnOrName) -> Column:
    """Format an integer with thousands separators, e.g. `1,234`."""
    return F.format_number(number, 0)


def dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars, e.g. `$1,234` or `-$1,234`."""
    rounded = F.bround(amount, 0)
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"), format_thousands(F.abs(rounded))
    )


def millions(amount: ColumnOrName, *, group_digits: bool = False) -> Column:
    """Format an amount as whole millions, e.g. `$1200M`, or `$1,200M` with `group_digits`."""
    in_millions = (F.bround(amount, -6) / 1_000_000).cast(_INTEGER_DECIMAL_TYPE)
    digits = (
        format_thousands(in_millions) if group_digits else in_millions.cast("string")
    )
    return F.concat(F.lit("$"), digits, F.lit("M"))


def format_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format the ratio of two amounts as a percentage, e.g. `85%`; null if `whole` is 0.

    Rounding is based on the exact remainder, because a fixed-precision quotient can turn a value
    close to .5 into an exact tie.
    """
    part, whole = as_column(part), as_column(whole)
    dividend = F.abs(part) * 100
    divisor = F.abs(whole)
    remainder = F.try_mod(dividend, divisor)
    quotient = F.try_divide(dividend - remainder, divisor).cast(_INTEGER_DECIMAL_TYPE)
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (quotient % 2 == 1)
    )
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return F.concat(
        ((quotient + round_up.cast("int")) * sign).cast("string"), F.lit("%")
    )


def format_count(count: Column, noun: str) -> Column:
    """Format a count followed by a noun, e.g. `17 countries`."""
    return F.concat(count.cast("string"), F.lit(f" {noun}"))


def coverage_label(in_first: ColumnOrName, in_second: ColumnOrName) -> Column:
    """Return a label for the announcements that list a country, using their published titles."""
    first = as_column(in_first)
    second = as_column(in_second)
    return (
        F.when(first & second, "Dec MOU + May Notice")
        .when(first, "Dec MOU only")
        .when(second, "May Notice only")
        .otherwise("Not announced")
    )


def format_long_date(run_date: date) -> Column:
    """Print a run date like `October 05, 2026`, whatever the machine's language."""
    return F.date_format(
        F.lit(date(run_date.year, run_date.month, run_date.day)), "MMMM dd, yyyy"
    )


def format_timestamp(run_time: datetime) -> Column:
    """Format a run time as e.g. `2026-10-05 14:30:00`."""
    return F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}")
