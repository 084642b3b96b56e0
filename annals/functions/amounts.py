"""Monetary sums that do not depend on aggregation order across tasks.

Amounts are summed as decimals. The rare finite amount that is too large for a decimal is summed
separately as a double, so it causes neither overflow nor precision loss in the decimal sum.
Null, NaN and infinite amounts are excluded from both parts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when, zeroifnull

_DECIMAL_LIMIT = 1e15


def decimal_part(amount: Column) -> Column:
    return when(F.abs(amount) < _DECIMAL_LIMIT, amount.cast("decimal(27,12)"))


def overflow_part(amount: Column) -> Column:
    return when(
        (F.abs(amount) >= _DECIMAL_LIMIT) & (F.abs(amount) < float("inf")), amount
    )


def combine_amount_parts(decimal_sum: Column, overflow_sum: Column) -> Column:
    """Combine both sums into a double rounded to two decimal places, treating nulls as zero."""
    return zeroifnull(F.round(decimal_sum, 2)).cast("double") + zeroifnull(overflow_sum)


def total(amount: Column) -> Column:
    """Return an aggregate that sums the finite amounts, rounded to two decimal places."""
    return combine_amount_parts(
        F.sum(decimal_part(amount)), F.sum(overflow_part(amount))
    )


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return coalesce(left + right, left, right)
