"""Every job by name. A job takes a session and a data folder, does its work and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderlake.analytics import (
    activity,
    bidders,
    facts,
    identity,
    prices,
    risk,
    spend,
    suppliers,
    tenders,
)
from tenderlake.audits import (
    columns,
    keys,
    lake_state,
    migration,
    order_totals,
    parsing,
    raw_files,
    raw_records,
)
from tenderlake.models import bid_wins, demand, segments, trades, unusual_orders
from tenderlake.plans import (
    company_history,
    current_orders,
    dashboard_model,
    extraction,
    gold,
    lake,
    landing,
    packed_bidders,
    refine,
    silver,
    silver_runs,
    staged_tables,
    staging,
    star_schema,
    supplier_dimension,
    width_gate,
)
from tenderlake.streaming import daily_spend, drops, order_streams, tender_streams

type Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Raw files": (
        extraction.extract_from_service,
        extraction.api_reply_audit,
        raw_files.raw_file_profile,
        raw_files.raw_schema_extract,
        raw_files.schema_drift_report,
        raw_records.ragged_record_quarantine,
        raw_records.twin_drop_audit,
        landing.zip_landing,
        landing.raw_transcode_utf8,
    ),
    "Staging": (
        staging.stage_csv_zip,
        staging.stage_registry_txt,
        staging.staging_row_counts,
        lake_state.validate_staging,
        staged_tables.raw_to_staged_tables,
        width_gate.schema_width_gate,
        packed_bidders.packed_bidders_repair,
        packed_bidders.packed_bidders_sample,
    ),
    "Silver": (
        silver.silver_companies,
        silver.silver_bidders,
        silver.silver_orders,
        silver.silver_tenders,
        silver_runs.silver_full_run,
        silver_runs.resume_silver,
    ),
    "Warehouse": (
        lake.raw_to_warehouse,
        lake_state.table_inventory,
        lake_state.expired_versions,
        star_schema.warehouse_build,
        star_schema.resume_warehouse,
        gold.gold_companies,
        gold.gold_bidders,
        gold.gold_tenders,
        gold.gold_orders,
        star_schema.partitioned_warehouse_scan,
        supplier_dimension.suppliers_consolidate,
        refine.warehouse_refine,
        refine.tenders_clean_view,
        refine.orders_clean_view,
        refine.tenders_dated_view,
        refine.outliers_nulled,
        current_orders.orders_monthly_upsert,
        company_history.company_history,
        dashboard_model.refresh_dashboard_model,
    ),
    "Data quality": (
        keys.rut_normalize_validate,
        keys.key_integrity_report,
        keys.supplier_registry_match,
        keys.region_map_coverage,
        parsing.date_format_audit,
        parsing.amount_parse_modes,
        parsing.count_parse_modes,
        parsing.typing_loss_report,
        parsing.column_type_profile,
        columns.null_token_audit,
        columns.null_rate_report,
        columns.approx_column_cardinality,
        order_totals.order_totals_check,
        migration.legacy_reading_impact,
    ),
    "Streams": (
        drops.stream_stage_drops,
        order_streams.stream_silver_orders,
        order_streams.stream_supplier_upsert,
        order_streams.stream_quality_monitor,
        daily_spend.stream_daily_spend,
        tender_streams.stream_tender_status,
        tender_streams.stream_bid_dedup,
    ),
    "Market reports": (
        facts.prepare_spend_lines,
        activity.calendar_activity,
        spend.monthly_regional_spend,
        spend.spend_cube,
        spend.approx_distinct_suppliers,
        spend.regional_flows,
        spend.spend_by_company_size,
        spend.buyer_profile,
        suppliers.top_suppliers_by_segment,
        suppliers.market_concentration,
        suppliers.supplier_retention,
        suppliers.supplier_opportunities,
        prices.price_index,
        prices.unit_price_anomalies,
        prices.approx_price_quantiles,
        prices.direct_purchase_premium,
        prices.offer_price_position,
        tenders.tender_competition,
        tenders.award_savings,
        tenders.tender_working_days,
        tenders.sustainability_adoption,
        tenders.tender_order_link,
        bidders.supplier_scorecard,
        bidders.bidder_rivalry,
        bidders.bidder_strength_rank,
        risk.direct_purchase_bursts,
        risk.orders_after_closure,
        identity.supplier_name_match,
        identity.supplier_identity_clusters,
    ),
    "Models": (
        segments.supplier_segments,
        bid_wins.bid_win_model,
        demand.demand_forecast,
        trades.tender_trade_classifier,
        unusual_orders.order_anomaly_model,
        unusual_orders.recurring_order_anomalies,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
