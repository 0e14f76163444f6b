"""Every job with a DuckDB statement of its result must agree with it, on the
regular tables and on the small copy with NULLs, repeated rows and keys."""

import pytest

from helpers import data_dir, diff, duck, duck_rows, spark_rows
from tierwright.plans import (customers, gates, histories, landing, migration, order_items, orders, products,
                              quality, repair, retention, silver_gate)

PAIRS = [
    (orders.order_history_backfill, orders.SILVER_ORDERS_SQL),
    (orders.monthly_sales, orders.MONTHLY_SALES_SQL),
    (orders.monthly_sales_refresh, orders.MONTHLY_SALES_SQL),
    (orders.customer_totals, orders.CUSTOMER_TOTALS_SQL),
    (orders.current_orders_preview, orders.CURRENT_ORDERS_PREVIEW_SQL),
    (orders.monthly_status_pivot, orders.MONTHLY_STATUS_PIVOT_SQL),
    (orders.retention_purge, orders.RETENTION_PURGE_SQL),
    (orders.fact_orders_build, orders.FACT_ORDERS_SQL),
    (orders.fact_orders_refresh, orders.FACT_ORDERS_SQL),
    (orders.dim_customers_build, orders.DIM_CUSTOMERS_SQL),
    (orders.country_totals, orders.COUNTRY_TOTALS_SQL),
    (orders.enrich_orders_lookup, orders.ENRICH_ORDERS_LOOKUP_SQL),
    (orders.current_orders_with_customers, orders.CURRENT_ORDERS_WITH_CUSTOMERS_SQL),
    (orders.orders_missing_customer, orders.ORDERS_MISSING_CUSTOMER_SQL),
    (orders.order_scd2_daily_merge, orders.SILVER_ORDERS_SQL),
    (landing.exact_dedup, landing.EXACT_DEDUP_SQL),
    (landing.latest_per_order, landing.LATEST_PER_ORDER_SQL),
    (landing.split_valid_orders, landing.SPLIT_VALID_ORDERS_SQL),
    (landing.extract_load_window, landing.EXTRACT_LOAD_WINDOW_SQL),
    (landing.recent_partitions_scan, landing.RECENT_PARTITIONS_SCAN_SQL),
    (landing.sample_orders_by_key, landing.SAMPLE_ORDERS_BY_KEY_SQL),
    (landing.high_watermark, landing.HIGH_WATERMARK_SQL),
    (landing.incremental_extract, landing.INCREMENTAL_EXTRACT_SQL),
    (landing.incremental_with_grace, landing.INCREMENTAL_WITH_GRACE_SQL),
    (landing.bronze_as_of, landing.BRONZE_AS_OF_SQL),
    (landing.bronze_audit_diff, landing.BRONZE_AUDIT_DIFF_SQL),
    (landing.orders_incremental_scd1, landing.ORDERS_INCREMENTAL_SCD1_SQL),
    (customers.customer_master_scd2_sync, customers.SILVER_CUSTOMERS_SQL),
    (customers.masked_customer_view, customers.MASKED_CUSTOMER_VIEW_SQL),
    (customers.customers_as_of, customers.CUSTOMERS_AS_OF_SQL),
    (customers.segment_transitions, customers.SEGMENT_TRANSITIONS_SQL),
    (customers.customer_timeline, customers.CUSTOMER_TIMELINE_SQL),
    (customers.snapshot_table_changes, customers.SNAPSHOT_TABLE_CHANGES_SQL),
    (customers.changes_to_bronze, customers.CHANGES_TO_BRONZE_SQL),
    (customers.customer_scd1_upsert, customers.CUSTOMER_SCD1_UPSERT_SQL),
    (customers.full_sync_customers, customers.FULL_SYNC_CUSTOMERS_SQL),
    (customers.customer_change_feed, customers.CUSTOMER_CHANGE_FEED_SQL),
    (migration.reconcile_counts, migration.RECONCILE_COUNTS_SQL),
    (migration.reconcile_hashes, migration.RECONCILE_HASHES_SQL),
    (migration.dual_run_report, migration.DUAL_RUN_REPORT_SQL),
    (migration.reconcile_sample, migration.RECONCILE_SAMPLE_SQL),
    (migration.migrated_except_rows, migration.MIGRATED_EXCEPT_ROWS_SQL),
    (repair.migrated_orders_repair, repair.MIGRATED_ORDERS_REPAIR_SQL),
    (silver_gate.silver_publish_gate, silver_gate.SILVER_PUBLISH_GATE_SQL),
    (histories.silver_orders_restore, histories.SILVER_ORDERS_RESTORE_SQL),
    (products.product_price_scd3, products.PRODUCT_PRICE_SCD3_SQL),
    (quality.quality_dashboard, quality.QUALITY_DASHBOARD_SQL),
    (quality.latest_audit_runs, quality.LATEST_AUDIT_RUNS_SQL),
    (quality.load_deadline_check, quality.LOAD_DEADLINE_CHECK_SQL),
    (quality.row_count_check, quality.ROW_COUNT_CHECK_SQL),
    (orders.orders_with_customer_as_of, orders.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    (quality.foreign_key_check, quality.FOREIGN_KEY_CHECK_SQL),
    (quality.value_rules_check, quality.VALUE_RULES_CHECK_SQL),
    (quality.uniqueness_check, quality.UNIQUENESS_CHECK_SQL),
    (quality.scd2_integrity_check, quality.SCD2_INTEGRITY_CHECK_SQL),
    (quality.freshness_check, quality.FRESHNESS_CHECK_SQL),
    (quality.quality_alerts, quality.QUALITY_ALERTS_SQL),
    (quality.orphan_lines, quality.ORPHAN_LINES_SQL),
    (order_items.order_items_load, order_items.ORDER_ITEMS_SQL),
    (order_items.fact_order_items_build, order_items.FACT_ORDER_ITEMS_SQL),
    (gates.bronze_load_gate, gates.BRONZE_LOAD_GATE_SQL),
    (histories.scd2_gaps_overlaps, histories.SCD2_GAPS_OVERLAPS_SQL),
    (lambda spark, folder: histories.customer_hash_sync(spark, folder).drop("row_hash"), histories.CUSTOMER_HASH_SYNC_SQL),
    (retention.warehouse_retention, retention.WAREHOUSE_RETENTION_SQL),
]

_cons = {}


def _con(scale):
    if scale not in _cons:
        _cons[scale] = duck(data_dir(scale))
    return _cons[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_job_matches_duckdb(spark, scale, job, sql):
    got = spark_rows(job(spark, data_dir(scale)))
    want = duck_rows(_con(scale), sql)
    assert got == want, diff(got, want)
