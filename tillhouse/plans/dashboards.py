"""The data behind the three dashboard pages: stored for all lines, or answered under filters."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.models.catalog import MARTS
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.reports import customers, overview, products
from tillhouse.reports.slicers import filter_marts
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import Tables
from tillhouse.storage.scratch import materialize
from tillhouse.tasks import limit_aggregation_task_size

PAGES = {
    "overview": (
        overview.kpi_overview,
        overview.revenue_by_month,
        overview.revenue_by_market_region,
        overview.revenue_by_segment,
        overview.revenue_by_country,
    ),
    "product": (
        products.revenue_profit_by_category,
        products.top_products,
        products.discount_vs_margin,
        products.quantity_by_month,
        products.unit_price_compare,
        products.discount_amount_by_category,
        products.loss_share_by_category,
    ),
    "customers": (
        customers.customer_demographics,
        customers.top_customers,
        customers.new_vs_returning,
        customers.recency_distribution,
        customers.orders_distribution,
        overview.revenue_by_segment,
    ),
}
REPORTS = {report.__name__: report for page in PAGES.values() for report in page}
# These rest on the customer fact or dimension, which no filter reaches.
ALL_TIME_REPORTS = set(PAGES["customers"]) - set(PAGES["overview"])


def query_dashboard_page(
    marts: Tables, page: str | Sequence[Callable], **filters
) -> DataFrame:
    """Every row of a page's reports under the ``filters`` of ``sliced``, with its ``report``.

    ``page`` is one of ``PAGES`` or any list of reports. The lines are selected once, from one state
    of the marts. Reports that ignore the filters are marked ``all_time``, and the columns that a
    report lacks are null.
    """
    chosen = filter_marts(marts, **filters)
    if any(value is not None for value in filters.values()):
        chosen["fct_sales"] = materialize(chosen["fct_sales"], "selected")
    return union_all(
        report(chosen).select(
            lit(report.__name__).alias("report"),
            lit(report in ALL_TIME_REPORTS).alias("all_time"),
            "*",
        )
        for report in (PAGES[page] if isinstance(page, str) else page)
    )


def refresh_dashboards(warehouse: Warehouse) -> DataFrame:
    """Replace the table of every report under ``reports/``, and list them by page with their size.

    The marts' versions are fixed first and noted with each result, so all pages agree with each
    other even if a mart is replaced meanwhile. A report on two pages is computed once.
    """
    versions = {name: warehouse.table(name).version() for name in MARTS}
    marts = {
        name: warehouse.table(name).read(version) for name, version in versions.items()
    }
    notes = {name: version.number for name, version in versions.items()}

    def store(name: str) -> tuple[str, int]:
        table = warehouse.table(name, "reports")
        table.replace(REPORTS[name](totalled), notes)
        return name, table.read().count()

    with limit_aggregation_task_size(marts["fct_sales"]):
        totalled = products.with_product_totals(marts)
        sizes = dict(map_concurrently(warehouse.spark, store, REPORTS))
    rows = [
        (page, report.__name__, sizes[report.__name__])
        for page, shown in PAGES.items()
        for report in shown
    ]
    return create_literal_df(
        warehouse.spark, rows, "page string, report string, row_count bigint"
    )
