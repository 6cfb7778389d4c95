"""Column expressions for measures. Monetary amounts stay decimal end to end and are never cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import MONEY_TOTAL_TYPE


def gross_margin(
    amount: str = "sales_amount",
    unit_cost: str = "unit_cost",
    quantity: str = "quantity",
) -> Column:
    """Return a line's amount minus its cost. A null cost yields null because an unknown cost is not zero."""
    return (F.col(amount) - F.col(unit_cost) * F.col(quantity)).cast("decimal(30,2)")


def on_time_flag(
    days_to_ship: str = "days_to_ship", days_to_due: str = "days_to_due"
) -> Column:
    """Return 1 if a line shipped on or before its due date, otherwise 0 (including when either input is null)."""
    return F.when(F.col(days_to_ship) <= F.col(days_to_due), 1).otherwise(0)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0 and cast to ``MONEY_TOTAL_TYPE``."""
    return or_zero(amount).cast(MONEY_TOTAL_TYPE)


def or_zero(number: Column | str) -> Column:
    """Coalesce a null number to 0."""
    return F.coalesce(number, F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def integer_average(total: Column, count: Column) -> Column:
    """Return the average truncated toward zero: 1.5 becomes 1 and -1.5 becomes -1.

    Takes a sum and a count because they are additive across batches, while an average is not.
    """
    return integer_divide(total, count).cast("int")


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` with exact half-up rounding: 23 of 160 gives 14.38."""
    basis_points = integer_divide(
        count.cast("decimal(20,0)") * 20000 + total, total * 2
    )
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is null or zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
