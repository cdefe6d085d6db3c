"""Customer lifecycle reports: first and repeat purchase timing, which the customer fact lacks.

Orders can be heavily skewed: one shared account may have a third of them. Per-customer windows
therefore run only on monthly aggregates, and order sequences are split into ranges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from tillhouse.functions.dates import month_start, month_diff
from tillhouse.functions.measures import (
    REVENUE_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_revenue,
)
from tillhouse.operators.ranking import add_running_totals
from tillhouse.reports.star import get_dated_lines
from tillhouse.sources.schemas import Tables

ORDER_SEQUENCE = ("order_date", "order_id")


def customer_orders(marts: Tables) -> DataFrame:
    """Return one row per customer and order, dated by its earliest line.

    Lines with a null customer ID, order ID or order date are excluded.
    """
    lines = get_dated_lines(marts).filter(
        isnotnull("customer_id") & isnotnull("order_id")
    )
    return lines.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"), sum_revenue().alias("net_sales")
    )


def repurchase_gaps(marts: Tables) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative revenue."""
    orders = customer_orders(marts).withColumn("net_sales", zero_if_null("net_sales"))
    sequenced_orders = add_running_totals(
        orders, ["customer_id"], ORDER_SEQUENCE, "net_sales", "order_date"
    )
    return sequenced_orders.select(
        *("customer_id", "order_id", "order_date"),
        col("position").alias("order_number"),
        datediff("order_date", "previous").alias("days_since_previous"),
        "net_sales",
        col("running_total").cast(REVENUE_TOTAL_TYPE).alias("net_sales_to_date"),
    )


def new_vs_returning_by_month(marts: Tables) -> DataFrame:
    """Return monthly orders, customers and revenue, split into first and repeat purchases."""
    customer_months = (
        customer_orders(marts)
        .groupBy("customer_id", month_start("order_date").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            count("net_sales").alias("priced_orders"),
            sum_revenue().alias("net_sales"),
            F.min(struct(*ORDER_SEQUENCE, "net_sales"))["net_sales"].alias(
                "earliest_net_sales"
            ),
        )
    )
    # Only the earliest order of a customer's earliest month is a first purchase.
    is_first_month = col("month_start") == F.min("month_start").over(
        Window.partitionBy("customer_id")
    )
    customer_months = customer_months.withColumn(
        "first_orders", is_first_month.cast("bigint")
    ).withColumn(
        "first_net_sales", when(col("first_orders") == 1, col("earliest_net_sales"))
    )
    has_priced_repeat_orders = col("priced_orders") > isnotnull("first_net_sales").cast(
        "int"
    )
    repeat_net_sales = (col("net_sales") - zero_if_null("first_net_sales")).cast(
        REVENUE_TOTAL_TYPE
    )
    purchase_type_rows = stack(
        lit(2),
        *(lit(False), col("first_orders"), col("first_net_sales")),
        lit(True),
        col("orders") - col("first_orders"),
        when(has_priced_repeat_orders, repeat_net_sales),
    )
    return (
        customer_months.select(
            "month_start", purchase_type_rows.alias("is_repeat", "orders", "net_sales")
        )
        .filter(col("orders") > 0)
        .groupBy("month_start", "is_repeat")
        .agg(
            F.sum("orders").alias("orders"),
            count("*").alias("customers"),
            sum_revenue().alias("net_sales"),
        )
    )


def cohort_retention(marts: Tables) -> DataFrame:
    """Return retention and revenue for each monthly cohort by months since first purchase."""
    activity = (
        get_dated_lines(marts)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id", month_start("order_date").alias("active_month"))
        .agg(sum_revenue().alias("net_sales"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
    )
    months_since = month_diff("cohort_month", "active_month").alias("months_since")
    cohort_totals = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), sum_revenue().alias("net_sales")
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        *("cohort_month", "months_since", "cohort_size", "active_customers"),
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "net_sales",
    )
