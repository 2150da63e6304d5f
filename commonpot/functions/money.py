"""Exact money arithmetic. Empty sums return 0, and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from commonpot.functions import ColumnOrName, as_column
from commonpot.schemas import MONEY_TOTAL_TYPE


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum amounts, skipping nulls."""
    return amount_or_zero(F.sum(amount))


def sum_counts(count: ColumnOrName) -> Column:
    """Sum counts, skipping nulls."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Divide as doubles, since high-precision decimal division keeps only six decimal places."""
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def outstanding(pledged: ColumnOrName, *deductions: ColumnOrName) -> Column:
    """Subtract payments, and write-offs if given, from a pledge; the balance may be negative."""
    balance = amount_or_zero(pledged)
    for amount in deductions:
        balance = balance - amount_or_zero(amount)
    return balance.cast(MONEY_TOTAL_TYPE)
