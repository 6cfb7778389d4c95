"""Ad hoc SQL queries on the warehouse.

Sales are partitioned by order month. Partition pruning applies when a query filters on
``order_date_id`` or ``order_month_id`` of ``fact_sales``. To filter through ``dim_time``, join on both:

    FROM fact_sales JOIN dim_time ON date_id = order_date_id AND month_id = order_month_id
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.loads.appends import stage_delivery
from starmart.loads.corrections import DEFAULT_RELOAD_SINCE
from starmart.loads.rebuild import rebuild, get_or_build_warehouse
from starmart.loads.tables import Load, OnViolation, get_cached_sales_lookups
from starmart.model import DIM_TIME, FACT_SALES, GOLD, ORDER_MONTH, WAREHOUSE_TABLES
from starmart.sources.extracts import arrived_since_condition
from starmart.storage.catalog import create_views
from starmart.storage.store import Store

# The fact view takes its order date from dim_time. A filter on that column is therefore applied to the
# dimension first, and Spark's dynamic partition pruning maps the matching days to month partitions.
_FACT_COLUMNS = ", ".join(FACT_SALES.columns).replace(
    "order_date_id", "date_id AS order_date_id"
)
VIEW_QUERIES = {
    DIM_TIME: "SELECT *, int(date_id div 100) AS month_id FROM {stored}",
    FACT_SALES: f"""
        SELECT {_FACT_COLUMNS}, {ORDER_MONTH}
        FROM {{stored}} JOIN {{prefix}}dim_time ON date_id = order_date_id AND month_id = {ORDER_MONTH}
    """,
}

MONTHLY_SALES_BY_REGION = """
    SELECT :stage AS stage, trunc(full_date, 'month') AS order_month, region, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, CAST(sum(sales_amount) AS decimal(38, 2)) AS sales_amount
    FROM IDENTIFIER(:database || '.fact_sales')
    JOIN IDENTIFIER(:database || '.dim_time') ON date_id = order_date_id AND month_id = order_month_id
    JOIN IDENTIFIER(:database || '.dim_location') USING (location_id)
    WHERE year = :year
    GROUP BY order_month, region
"""

# Aggregate before joining to dim_product so that best-selling products don't skew the join.
RETURNS_BY_PRODUCT_LINE = """
    SELECT year, product_line, maintenance_flag, sum(sold) AS units_sold, sum(returned) AS units_returned
    FROM (
        SELECT year, product_id, sum(greatest(quantity, 0)) AS sold, -sum(least(quantity, 0)) AS returned
        FROM fact_sales JOIN dim_time ON date_id = order_date_id
        GROUP BY ALL
    )
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
    GROUP BY ALL
"""


def query_warehouse(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    sql: str = RETURNS_BY_PRODUCT_LINE,
    database: str | None = None,
) -> DataFrame:
    """Run Spark SQL on the seven warehouse tables; by default, units sold and returned per product line and year.

    The tables are available under their unqualified names. With a ``database`` such as ``gold`` they
    are also published in the catalog (e.g. ``gold.fact_sales``) and reflect every later load.
    ``source`` is the root of a stored warehouse, or a folder of extracts from which any tables
    missing from ``root`` are loaded first.
    """
    store = get_or_build_warehouse(spark, source, root, *WAREHOUSE_TABLES)
    register_warehouse_views(store)
    if database:
        if store.is_scratch:
            raise ValueError(
                "tables without a root vanish with the application, so they can't be published"
            )
        register_warehouse_views(store, database)
    return spark.sql(sql)


def publish_gold_tables(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    since: date = DEFAULT_RELOAD_SINCE,
    database: str = GOLD,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Rebuild from the sales extracted before ``since``, publish the views, then append the remaining sales.

    Returns that year's sales per month and region, as read through the views by a second session:
    ``before`` the append, ``during`` it (files written but not yet committed), and ``after`` it.
    """
    context = Load.open(spark, source, root, on_violation=on_violation)
    if (
        context.store.is_scratch
        and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    ):
        raise ValueError(
            "tables without a root vanish with the application, so a lasting catalog can't name them"
        )
    rebuild(replace(context, extracts=context.extracts.before(since, "crm_sales")))
    register_warehouse_views(context.store, database)
    reader_session = spark.newSession()

    def collect_monthly_sales(stage: str) -> pa.Table:
        """Collect sales per month and region eagerly, because the views will soon point to newer data."""
        return reader_session.sql(
            MONTHLY_SALES_BY_REGION,
            {"stage": stage, "database": database, "year": since.year},
        ).toArrow()

    before = collect_monthly_sales("before")
    lookups = get_cached_sales_lookups(context)
    with context.store.transaction() as transaction:
        new_sales = context.extracts["crm_sales"].filter(arrived_since_condition(since))
        stage_delivery(
            context,
            transaction,
            lookups.screen(new_sales),
            f"{context.extracts.uri} since {since}",
        )
        during = collect_monthly_sales("during")
    return spark.createDataFrame(
        pa.concat_tables(
            [before, during, collect_monthly_sales("after")], promote_options="default"
        )
    )


def register_warehouse_views(store: Store, database: str | None = None) -> None:
    """Register the seven warehouse tables as session views, or publish the views in ``database``."""
    create_views(store, WAREHOUSE_TABLES, database, VIEW_QUERIES)
