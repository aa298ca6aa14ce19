"""Overflow-checked sum aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERFLOW_MESSAGE = "a score total does not fit in 64 bits"

_HALF_WORD = 2**32


def fail_on_overflow(result: Column) -> Column:
    """Return a ``try_*`` result, failing the job on overflow. Assumes its inputs were non-null."""
    return F.coalesce(result, F.raise_error(OVERFLOW_MESSAGE))


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none.

    A total that overflows 64 bits fails the job, regardless of ANSI mode. The high and low 32 bits
    are summed separately, which avoids intermediate overflow for any row order as long as the
    final total fits.
    """
    values = F.col(values) if isinstance(values, str) else values
    high_sum = F.try_sum(F.call_function("div", values, F.lit(_HALF_WORD)))
    low_sum = F.try_sum(values % _HALF_WORD)
    high_with_carry = F.try_add(high_sum, F.shiftright(low_sum, 32))
    result = F.try_multiply(high_with_carry, F.lit(_HALF_WORD)) + low_sum.bitwiseAND(
        _HALF_WORD - 1
    )
    return F.when(F.count(values) == 0, 0).otherwise(fail_on_overflow(result))


def checked_sum_if(condition: Column, column_name: str) -> Column:
    """Apply ``total`` to a column over the rows that match a condition."""
    return total(F.when(condition, F.col(column_name)))
