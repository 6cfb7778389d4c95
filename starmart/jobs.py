"""Job registry. Each job takes a SparkSession and a source directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.analytics import (
    baskets,
    customers,
    logistics,
    margins,
    products,
    sales,
    sketches,
)
from starmart.learning import (
    anomalies,
    demand,
    late_shipment,
    missing_costs,
    recommendations,
    segments,
)
from starmart.loads import (
    appends,
    corrections,
    histories,
    merges,
    rebuild,
    removals,
    summaries,
    tables,
    upkeep,
)
from starmart.plans import costs
from starmart.quality import extracts, files, master_data, sales_lines, warehouse
from starmart.reports import adhoc, lookups, standard
from starmart.sources import exports, feeds
from starmart.streaming import ingest, totals

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        rebuild.rebuild_warehouse,
        rebuild.rebuild_from_files,
        rebuild.resume_rebuild,
        upkeep.refresh_warehouse,
        upkeep.compact_sales,
        removals.archive_old_sales,
        removals.merge_duplicate_customers,
        summaries.refresh_sales_summary,
        tables.load_dim_category,
        tables.load_dim_customer,
        tables.load_dim_location,
        tables.load_dim_product,
        tables.load_fact_product_price,
        tables.load_fact_sales,
        tables.quarantine_sales,
        appends.append_sales_batches,
        appends.load_sales_files,
        appends.insert_sales_strict,
        merges.upsert_dim_customer,
        merges.upsert_dim_product,
        merges.extend_dim_time,
        merges.absent_members,
        histories.merge_cost_history,
        histories.conform_source_periods,
        histories.monthly_cost_snapshot,
        corrections.reload_changed_months,
        corrections.replay_quarantined_sales,
        corrections.restate_unit_cost,
        costs.cost_as_of,
        feeds.read_product_files,
        feeds.read_category_files,
        feeds.read_customer_files,
        feeds.read_sales_files,
        feeds.read_erp_files,
        exports.export_sorted_sales,
        exports.sample_orders,
        standard.sales_detail,
        standard.stored_sales_detail,
        standard.price_history,
        standard.profit_analysis,
        standard.delivery_performance,
        adhoc.query_warehouse,
        adhoc.publish_gold_tables,
        lookups.write_clustered_sales,
        lookups.current_prices,
        lookups.lookup_sales_by_key,
        lookups.lookup_sales_by_date_range,
        lookups.trace_orders,
        warehouse.table_inventory,
        warehouse.relationship_audit,
        warehouse.reconcile_sales_load,
        warehouse.audit_fact_drift,
        files.audit_extract_files,
        files.check_type_fit,
        extracts.check_primary_key,
        extracts.check_foreign_key,
        extracts.check_not_null,
        extracts.check_text_length,
        extracts.check_domain,
        extracts.check_periods,
        sales_lines.check_sales_consistency,
        sales_lines.repeated_sales_lines,
        sales_lines.profile_sales_extract,
        master_data.reconcile_customer_sources,
        master_data.category_link,
        master_data.customer_locations,
        master_data.child_counts,
        logistics.weekly_activity_by_role,
        logistics.surrogate_keys,
        logistics.order_fulfilment,
        logistics.daily_backlog,
        logistics.approx_lead_time_quantiles,
        sales.margin_rollup,
        margins.margin_bridge,
        sales.monthly_sales_trend,
        sales.top_products_by_region,
        sales.sales_by_demographics,
        customers.customer_value_scores,
        customers.cohort_retention,
        customers.duplicate_customer_groups,
        products.product_abc_classes,
        products.cost_change_impact,
        baskets.products_bought_together,
        baskets.product_families,
        baskets.frequent_baskets,
        sketches.approx_distinct_orders,
        sketches.approx_heavy_keys,
        late_shipment.predict_late_shipment,
        demand.forecast_monthly_demand,
        missing_costs.estimate_missing_costs,
        segments.segment_customers,
        recommendations.recommend_products,
        anomalies.flag_unusual_sales,
        ingest.stream_load_sales,
        ingest.stream_sales_files,
        ingest.stream_upsert_customers,
        totals.stream_daily_sales,
        totals.stream_delivery_performance,
    )
}
