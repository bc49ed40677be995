"""Registry of jobs by name. Each job takes a SparkSession and the raw data directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    back_room,
    baskets,
    customers,
    estimates,
    identity,
    products,
    replenishment,
    revenue,
    stock_history,
    stock_performance,
)
from tillhouse.learning import (
    anomalies,
    churn,
    demand,
    pricing,
    recommendations,
    segments,
)
from tillhouse.maintenance import layout
from tillhouse.plans import (
    bronze,
    daily_summary,
    dashboard,
    dimensions,
    facts,
    history,
    nightly,
    silver,
    staging,
    warehouse,
)
from tillhouse.quality import (
    completeness,
    declared,
    message_logs,
    monitoring,
    notifications,
    profiling,
)
from tillhouse.sources import messages, publisher, store_locations
from tillhouse.streaming import (
    alerts,
    change_logs,
    evolution,
    hourly,
    landing,
    stock_match,
    topic_sales,
    visits,
    windows,
)

JOBS: Mapping[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        nightly.nightly_summary,
        nightly.audited_nights,
        warehouse.build_warehouse,
        bronze.set_up_bronze,
        bronze.extract_sales_days,
        bronze.extract_customer_days,
        bronze.extract_inventory_days,
        staging.append_staging_load,
        staging.staged_sales,
        staging.staged_customers,
        staging.staged_inventory,
        silver.store_revenue_summary,
        silver.silver_sales,
        silver.silver_inventory,
        facts.fact_sales,
        facts.fact_sales_by_sale_time,
        facts.fact_sales_by_load_time,
        dimensions.customer_profile,
        dimensions.store_inventory,
        dimensions.product_metrics,
        history.customer_history,
        daily_summary.daily_sales_summary,
        daily_summary.merged_daily_summary,
        daily_summary.refreshed_daily_summary,
        daily_summary.estimated_daily_summary,
        daily_summary.daily_summary_restatement,
        daily_summary.batch_stream_overlay,
        dashboard.refreshed_dashboard,
        publisher.publish_sales_json,
        store_locations.store_dimension,
        messages.inventory_change_log,
        landing.landed_sales,
        landing.streamed_dashboard,
        topic_sales.ingested_sales,
        topic_sales.live_fact_sales,
        hourly.hourly_sales,
        change_logs.current_sales,
        change_logs.live_inventory,
        change_logs.live_daily_summary,
        evolution.evolving_sales,
        alerts.stock_alerts,
        windows.closed_hours,
        windows.feed_health,
        windows.hourly_uniques,
        stock_match.sale_stock_matches,
        visits.customer_visits,
        declared.quality_report,
        declared.range_violations,
        declared.orphan_keys,
        declared.amount_mismatches,
        profiling.duplicate_keys,
        profiling.column_profile,
        monitoring.load_monitor,
        monitoring.store_reporting_gaps,
        monitoring.source_reconciliation,
        completeness.load_arrivals,
        completeness.late_arrival_curve,
        completeness.fact_coverage,
        notifications.quality_notifications,
        message_logs.topic_monitor,
        message_logs.dead_letters,
        message_logs.schema_compatibility,
        layout.tune_sales_layout,
        revenue.margin_rollup,
        revenue.store_revenue_trend,
        revenue.weekly_revenue_bridge,
        revenue.payment_mix,
        products.top_products_per_store,
        products.product_abc_classes,
        customers.customer_rfm,
        customers.cohort_retention,
        customers.sales_tier_as_of,
        customers.loyalty_tier_moves,
        customers.refund_matching,
        identity.customer_identities,
        baskets.basket_product_pairs,
        baskets.frequent_product_sets,
        replenishment.inventory_days_of_supply,
        replenishment.restock_orders,
        replenishment.stock_transfer_plan,
        stock_history.stockout_episodes,
        stock_history.daily_stock_value,
        stock_history.sales_beyond_book_stock,
        stock_performance.stock_turnover,
        stock_performance.stockout_lost_sales,
        stock_performance.reorder_points,
        back_room.stock_shrinkage,
        back_room.delivery_lead_times,
        estimates.rolling_customer_reach,
        estimates.sale_amount_quantiles,
        estimates.sales_heavy_hitters,
        demand.intermittent_demand_rate,
        demand.demand_forecast,
        pricing.price_elasticity,
        churn.customer_churn_scores,
        segments.customer_segments,
        recommendations.product_recommendations,
        anomalies.sales_anomaly_scores,
    )
}
