"""Business rules for priced order lines. Each predicate is true on a violation; nulls pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def has_invalid_quantity() -> Column:
    """Flag zero or negative quantities."""
    return col("quantity") <= 0


def has_invalid_discount() -> Column:
    """Flag discounts outside the range [0, 1]."""
    return ~col("discount").between(0, 1)


def is_net_above_gross() -> Column:
    """Flag net sales that exceed gross sales. This also flags discounted returns."""
    return col("net_sales") > col("sales")


def has_extreme_margin() -> Column:
    """Flag a profit or loss larger than the list price, which can be valid but warrants review."""
    return F.abs("profit_margin") > 1


def has_future_date(today: Column) -> Column:
    """Flag orders dated after ``today``."""
    return col("order_date") > today
