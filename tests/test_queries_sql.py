"""Every job whose result can be stated in plain SQL, compared with that SQL run
by DuckDB over the same tables (a small clean set and the odd set)."""

from __future__ import annotations

import pytest

from pageflow.jobs import integrity, loads, maintenance, normalize, orders, pageviews, rawlog, visitors
from pageflow.streaming import jobs as streaming
from tests.conftest import assert_same_as_sql, data_dir, duck

CASES = [
    (pageviews.top_pages, pageviews.TOP_PAGES_SQL),
    (pageviews.filter_country_time_range, pageviews.FILTER_COUNTRY_TIME_RANGE_SQL),
    (pageviews.distinct_page_users, pageviews.DISTINCT_PAGE_USERS_SQL),
    (pageviews.unique_users_by_page, pageviews.UNIQUE_USERS_BY_PAGE_SQL),
    (pageviews.top_pages_by_views, pageviews.TOP_PAGES_BY_VIEWS_SQL),
    (pageviews.top_pages_per_country, pageviews.TOP_PAGES_PER_COUNTRY_SQL),
    (pageviews.top_pages_by_device, pageviews.TOP_PAGES_BY_DEVICE_SQL),
    (pageviews.daily_unique_users_by_page, pageviews.DAILY_UNIQUE_USERS_BY_PAGE_SQL),
    (pageviews.page_traffic_summary, pageviews.PAGE_TRAFFIC_SUMMARY_SQL),
    (pageviews.views_by_country_device, pageviews.VIEWS_BY_COUNTRY_DEVICE_SQL),
    (pageviews.sort_recent_first, pageviews.SORT_RECENT_FIRST_SQL),
    (pageviews.event_details, pageviews.EVENT_DETAILS_SQL),
    (rawlog.parse_datetime, rawlog.PARSE_DATETIME_SQL),
    (rawlog.filter_time_range_text, rawlog.FILTER_TIME_RANGE_TEXT_SQL),
    (rawlog.url_hash, rawlog.URL_HASH_SQL),
    (rawlog.unique_users_by_url, rawlog.UNIQUE_USERS_BY_URL_SQL),
    (rawlog.top_pages_raw, rawlog.TOP_PAGES_RAW_SQL),
    (rawlog.compare_top_pages_models, rawlog.COMPARE_TOP_PAGES_MODELS_SQL),
    (rawlog.top_pages_raw_case_insensitive, rawlog.TOP_PAGES_RAW_CASE_INSENSITIVE_SQL),
    (pageviews.filter_country, pageviews.FILTER_COUNTRY_SQL),
    (pageviews.filter_time_range, pageviews.FILTER_TIME_RANGE_SQL),
    (pageviews.join_pages, pageviews.JOIN_PAGES_SQL),
    (pageviews.left_join_devices, pageviews.LEFT_JOIN_DEVICES_SQL),
    (pageviews.user_activity_summary, pageviews.USER_ACTIVITY_SUMMARY_SQL),
    (normalize.rejects_by_reason, normalize.REJECTS_BY_REASON_SQL),
    (orders.duplicate_payments, orders.DUPLICATE_PAYMENTS_SQL),
    (pageviews.late_pageviews, pageviews.LATE_PAGEVIEWS_SQL),
    (orders.filter_paid, orders.FILTER_PAID_SQL),
    (orders.numeric_amount, orders.NUMERIC_AMOUNT_SQL),
    (orders.format_amount, orders.FORMAT_AMOUNT_SQL),
    (orders.filter_valid_orders, orders.FILTER_VALID_ORDERS_SQL),
    (orders.total_paid_unvalidated, orders.TOTAL_PAID_UNVALIDATED_SQL),
    (orders.order_summary, orders.ORDER_SUMMARY_SQL),
    (orders.render_report, orders.RENDER_REPORT_SQL),
    (orders.paid_orders_report, orders.PAID_ORDERS_REPORT_SQL),
    (orders.legacy_paid_report, orders.LEGACY_PAID_REPORT_SQL),
    (orders.payment_rejects, orders.PAYMENT_REJECTS_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_foreign_key, integrity.CHECK_FOREIGN_KEY_SQL),
    (integrity.check_domains, integrity.CHECK_DOMAINS_SQL),
    (integrity.check_page_hashes, integrity.CHECK_PAGE_HASHES_SQL),
    (integrity.check_unique_url_hash, integrity.CHECK_UNIQUE_URL_HASH_SQL),
    (integrity.unused_pages, integrity.UNUSED_PAGES_SQL),
    (integrity.delete_restrict_pages, integrity.DELETE_RESTRICT_PAGES_SQL),
    (integrity.insert_ignore_devices, integrity.INSERT_IGNORE_DEVICES_SQL),
    (integrity.dedupe_pageview_fact, integrity.DEDUPE_PAGEVIEW_FACT_SQL),
    (normalize.encode_devices, normalize.ENCODE_DEVICES_SQL),
    (normalize.build_page_dim, normalize.BUILD_PAGE_DIM_SQL),
    (normalize.incremental_page_dim_by_day, normalize.INCREMENTAL_PAGE_DIM_BY_DAY_SQL),
    (normalize.normalize_pageviews, normalize.NORMALIZE_PAGEVIEWS_SQL),
    (normalize.export_flat_pageviews, normalize.EXPORT_FLAT_PAGEVIEWS_SQL),
    (loads.scan_pageview_fact, loads.SCAN_TABLE_SQL),
    (loads.validate_pageview_batches, loads.VALIDATE_PAGEVIEW_BATCHES_SQL),
    (loads.assign_ids, loads.ASSIGN_IDS_SQL),
    (loads.batch_append, loads.BATCH_APPEND_SQL),
    (loads.atomic_append, loads.ATOMIC_APPEND_SQL),
    (loads.replay_batches_in_order, loads.REPLAY_BATCHES_IN_ORDER_SQL),
    (loads.reset_raw_pageview_table, loads.RESET_RAW_PAGEVIEW_TABLE_SQL),
    (loads.reset_star_tables, loads.RESET_STAR_TABLES_SQL),
    (loads.clustered_write_fact, loads.CLUSTERED_WRITE_FACT_SQL),
    (loads.clustered_write_pages, loads.CLUSTERED_WRITE_PAGES_SQL),
    (loads.load_pageview_files, loads.LOAD_PAGEVIEW_FILES_SQL),
    (maintenance.merge_duplicate_pages, maintenance.MERGE_DUPLICATE_PAGES_SQL),
    (maintenance.compact_result_segments, maintenance.COMPACT_RESULT_SEGMENTS_SQL),
    (maintenance.forget_visitors, maintenance.FORGET_VISITORS_SQL),
    (maintenance.refresh_daily_page_stats, maintenance.REFRESH_DAILY_PAGE_STATS_SQL),
    (pageviews.shift_format_datetime, pageviews.SHIFT_FORMAT_DATETIME_SQL),
    (rawlog.page_first_seen, rawlog.PAGE_FIRST_SEEN_SQL),
    (visitors.visitor_sessions, visitors.VISITOR_SESSIONS_SQL),
    (visitors.checkout_funnel, visitors.CHECKOUT_FUNNEL_SQL),
    (visitors.visitor_retention, visitors.VISITOR_RETENTION_SQL),
    (visitors.active_visitors, visitors.ACTIVE_VISITORS_SQL),
    (visitors.site_section_traffic, visitors.SITE_SECTION_TRAFFIC_SQL),
    (streaming.stream_dedupe_pageviews, streaming.STREAM_DEDUPE_PAGEVIEWS_SQL),
    (streaming.stream_domain_violations, integrity.CHECK_DOMAINS_SQL),
    (streaming.stream_unique_users_by_page, pageviews.UNIQUE_USERS_BY_PAGE_SQL),
    (streaming.stream_hourly_page_views, streaming.STREAM_HOURLY_PAGE_VIEWS_SQL),
    (streaming.stream_top_pages, pageviews.TOP_PAGES_SQL),
    (streaming.stream_paid_orders_summary, orders.ORDER_SUMMARY_SQL),
    (streaming.stream_ingest_pageview_batches, loads.STREAM_INGEST_VERDICTS_SQL),
    (streaming.stream_normalize_raw_pageviews, normalize.STREAM_NORMALIZE_OUTCOME_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}"
                                                  for j, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    root = data_dir(tables)
    assert_same_as_sql(job(spark, root), duck(root), sql)


def test_jdbc_append_round_trip(spark):
    root = data_dir("sf0.001")
    assert_same_as_sql(loads.jdbc_batch_append(spark, root), duck(root), loads.JDBC_BATCH_APPEND_SQL)
