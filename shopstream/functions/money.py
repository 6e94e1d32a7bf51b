"""Reproducible money arithmetic.

A plain DOUBLE sum depends on the order in which Spark adds partial sums, so
two runs (or two engines) can disagree in the last digits. Amounts are
summed as DECIMAL(24,8), which is exact and order-independent and keeps parts
of a cent, and the total is turned back into a DOUBLE once. A value that has no decimal form
(NaN, infinity or a magnitude beyond the decimal range) switches the group to
IEEE double arithmetic, so NaN still makes a sum NaN, as a double sum would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(24, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_exact(amount: Column | str) -> Column:
    """The amount as DECIMAL(24,8), rounded half up; NULL when it has no decimal form."""
    return _col(amount).try_cast(EXACT)


def money_sum(amount: Column | str) -> Column:
    """Aggregate: exact sum of the non-NULL amounts as a DOUBLE (NULL when there are none)."""
    amount = _col(amount)
    exact = to_exact(amount)
    without_decimal_form = F.count_if(amount.isNotNull() & exact.isNull())
    return F.when(without_decimal_form > 0, F.sum(amount)).otherwise(
        F.sum(exact).cast(T.DoubleType())
    )


def money_average(amount: Column | str, rows: Column | None = None) -> Column:
    """Aggregate: exact sum divided by ``rows`` (default: the non-NULL amounts).

    NULL when the divisor is 0.
    """
    amount = _col(amount)
    divisor = F.count(amount) if rows is None else rows
    return F.when(divisor > 0, money_sum(amount) / divisor.cast(T.DoubleType()))


def weighted_money_sum(amount: Column | str, weight: Column | str) -> Column:
    """Aggregate: exact sum of ``amount`` times an integer ``weight``, as a DOUBLE.

    For rows that stand for several equal rows (a count of copies); like
    ``money_sum``, a value without decimal form switches the group to doubles.
    """
    amount = _col(amount)
    weight = _col(weight)
    exact = to_exact(amount)
    without_decimal_form = F.count_if(amount.isNotNull() & exact.isNull())
    return F.when(without_decimal_form > 0, F.sum(amount * weight)).otherwise(
        F.sum(exact * weight.cast(T.DecimalType(10, 0))).cast(T.DoubleType())
    )


def money_parts(amount: Column | str) -> Column:
    """Aggregate: a struct from which ``merged_money_sum`` makes the sum over several groups."""
    amount = _col(amount)
    exact = to_exact(amount)
    return F.struct(
        F.sum(exact).alias("exact"),
        F.sum(amount).alias("plain"),
        F.count_if(amount.isNotNull() & exact.isNull()).alias("without_decimal_form"),
        F.count(amount).alias("amounts"),
    )


def merged_money_sum(parts: str) -> Column:
    """Aggregate: what ``money_sum`` gives over the rows of all groups whose ``money_parts`` these are."""
    return F.when(F.sum(f"{parts}.without_decimal_form") > 0, F.sum(f"{parts}.plain")).otherwise(
        F.sum(f"{parts}.exact").cast(T.DoubleType())
    )
