"""Customer page reports: demographics, purchase behavior and revenue contribution.

The customer fact holds lifetime totals, so none of these reports can be filtered by period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc_nulls_last,
    grouping,
    isnotnull,
    struct,
    when,
)

from tillhouse.functions.measures import (
    REVENUE_TOTAL_TYPE,
    floor_to_multiple,
    zero_if_null,
    safe_divide,
    sum_revenue,
)
from tillhouse.operators.frames import global_aggregate
from tillhouse.operators.ranking import add_running_totals, get_top_n
from tillhouse.reports.star import add_dimension_attributes, select_dimension
from tillhouse.sources.schemas import Tables

AGE_BAND_YEARS = 10
INCOME_BAND_WIDTH = 25_000
RECENCY_BIN_DAYS = 30


def customer_demographics(marts: Tables) -> DataFrame:
    """Return customer counts and mean income by age band and gender, and by education level."""
    customers = marts["dim_customer"].withColumn(
        "age_band", floor_to_multiple("age", AGE_BAND_YEARS)
    )
    group_cols = ("age_band", "gender", "edu_level")
    breakdown = when(grouping("edu_level") == 1, "age_gender").otherwise("education")
    totals = customers.groupingSets(
        [["age_band", "gender"], ["edu_level"]], *group_cols
    ).agg(
        breakdown.alias("breakdown"),
        F.count("*").alias("customers"),
        safe_divide(F.sum("annual_income"), F.count("annual_income")).alias(
            "avg_income"
        ),
    )
    return totals.select("breakdown", *group_cols, "customers", "avg_income")


def customer_income_bands(marts: Tables) -> DataFrame:
    """Return revenue and customer, buyer and returning buyer counts by annual income band."""
    customers = select_dimension(marts, "customer", "annual_income")
    income_from = floor_to_multiple(
        col("annual_income").cast("bigint"), INCOME_BAND_WIDTH
    )
    return (
        customers.join(marts["fct_customer_summary"], "customer_id", "left")
        .groupBy(income_from.alias("income_from"))
        .agg(
            F.count("*").alias("customers"),
            F.count("total_orders").alias("buyers"),
            count_if("is_returning_customer").alias("returning_buyers"),
            sum_revenue("total_net_sales").alias("net_sales"),
        )
    )


def top_customers(marts: Tables, count: int = 10) -> DataFrame:
    """Return the top buyers by revenue, including those missing from the customer dimension.

    Ties are broken by the lowest customer ID.
    """
    buyers = marts["fct_customer_summary"].filter(isnotnull("customer_id"))
    enriched = buyers.join(
        select_dimension(marts, "customer", "full_name"), "customer_id", "left"
    )
    top_buyers = get_top_n(enriched, _order_by_revenue_desc(), count, "sales_rank")
    return top_buyers.select(
        "sales_rank", "customer_id", "full_name", "total_orders", "total_net_sales"
    )


def new_vs_returning(marts: Tables) -> DataFrame:
    """Compare one-time and returning buyers by their share of customers and revenue."""
    by_buyer_type = marts["fct_customer_summary"].groupBy("is_returning_customer")
    totals = by_buyer_type.agg(
        F.count("*").alias("customers"),
        sum_revenue("total_net_sales").alias("net_sales"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("customers", "net_sales")]
    grand_totals = global_aggregate(totals, struct(sum_exprs))
    return totals.withColumns(
        {
            "customer_share": safe_divide("customers", grand_totals["customers"]),
            "revenue_share": safe_divide("net_sales", grand_totals["net_sales"]),
        }
    )


def recency_distribution(marts: Tables) -> DataFrame:
    """Bin buyers by days since their last order. Buyers with no dated order get a null bin."""
    return _compute_distribution(
        marts,
        floor_to_multiple("days_since_last_order", RECENCY_BIN_DAYS).alias("days_from"),
    )


def orders_distribution(marts: Tables) -> DataFrame:
    """Count buyers by number of orders. The row with ``total_orders`` = 1 is one-time buyers."""
    return _compute_distribution(marts, col("total_orders"))


def revenue_concentration(marts: Tables) -> DataFrame:
    """Rank all buyers by revenue and compute the cumulative revenue share at each rank."""
    identified_buyers = marts["fct_customer_summary"].filter(isnotnull("customer_id"))
    buyers = identified_buyers.select(
        "customer_id", zero_if_null("total_net_sales").alias("total_net_sales")
    )
    ranked = add_running_totals(buyers, [], _order_by_revenue_desc(), "total_net_sales")
    return ranked.select(
        "customer_id",
        col("position").alias("sales_rank"),
        "total_net_sales",
        col("running_total").cast(REVENUE_TOTAL_TYPE).alias("cumulative_net_sales"),
        safe_divide(
            "running_total", global_aggregate(ranked, F.sum("total_net_sales"))
        ).alias("cumulative_share"),
    )


def spend_by_demographics(marts: Tables) -> DataFrame:
    """Return total and returning buyer counts and revenue by age band, gender and category."""
    lines = add_dimension_attributes(marts["fct_sales"], marts, product=["category"])
    spend = lines.groupBy("customer_id", "category").agg(
        sum_revenue().alias("net_sales")
    )
    buyers = marts["fct_customer_summary"].select(
        "customer_id", "is_returning_customer"
    )
    matched_buyers = buyers.join(
        select_dimension(marts, "customer", "age", "gender"), "customer_id"
    )
    is_returning = col("is_returning_customer")
    return (
        spend.join(matched_buyers, "customer_id")
        .groupBy(
            floor_to_multiple("age", AGE_BAND_YEARS).alias("age_band"),
            "gender",
            "category",
        )
        .agg(
            F.count("*").alias("buyers"),
            sum_revenue().alias("net_sales"),
            count_if(is_returning).alias("returning_buyers"),
            sum_revenue(when(is_returning, col("net_sales"))).alias(
                "returning_net_sales"
            ),
        )
    )


def _compute_distribution(marts: Tables, group_col: Column) -> DataFrame:
    counts = (
        marts["fct_customer_summary"]
        .groupBy(group_col)
        .agg(F.count("*").alias("customers"))
    )
    total_customers = global_aggregate(counts, F.sum("customers"))
    return counts.withColumn(
        "customer_share", safe_divide("customers", total_customers)
    )


def _order_by_revenue_desc() -> list[Column]:
    return [desc_nulls_last("total_net_sales"), asc("customer_id")]
