"""Column expressions for monetary measures and ratios.

``sales`` is the list price before discount, and ``discount`` is a fraction of it. Revenue always
means net sales. Monetary values stay decimal, so totals are exact regardless of summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, try_divide

# Result types for sums of net sales and of amounts with two decimal places, such as profit.
REVENUE_TOTAL_TYPE = "decimal(34,4)"
AMOUNT_TOTAL_TYPE = "decimal(20,2)"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, towards negative infinity."""
    return _to_column(value) - pmod(value, lit(step))


def net_sales() -> Column:
    """Return sales after discount, without rounding. A null discount is treated as 0."""
    return col("sales") * (1 - zero_if_null("discount"))


def discount_amount() -> Column:
    """Return the discount amount, rounded to two decimal places."""
    return F.round(col("sales") * zero_if_null("discount"), 2)


def profit_margin() -> Column:
    """Return profit as a fraction of the list price."""
    return safe_divide("profit", "sales")


def unit_price() -> Column:
    """Return the list price per unit, rounded half away from zero to two decimal places."""
    return try_divide("sales", "quantity").cast("decimal(11,2)")


def is_profitable() -> Column:
    """Return whether the line item's profit is positive. A null profit yields false."""
    return coalesce(col("profit") > 0, lit(False))


def sum_revenue(column: Column | str = "net_sales") -> Column:
    """Sum net sales, with the same result type for line items and subtotals."""
    return F.sum(column).cast(REVENUE_TOTAL_TYPE)


def sum_amount(column: Column | str) -> Column:
    """Sum a two-decimal amount, with the same result type for line items and subtotals."""
    return F.sum(column).cast(AMOUNT_TOTAL_TYPE)


def sum_revenue_and_profit() -> list[Column]:
    """Return the net sales and profit sums most reports use, aliased to their input columns."""
    return [sum_revenue().alias("net_sales"), sum_amount("profit").alias("profit")]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
