"""Catalog of the named jobs, for the command line and for callers that pick by name.

Each job is a function ``(spark, folder) -> DataFrame`` where ``folder`` holds the input
tables.
"""

from __future__ import annotations

from tidelog.plans import app_events as app
from tidelog.plans import audit, locations, measures, pairs, quality, timed, traffic, users, words

JOBS = {
    "client_peak_rate": users.client_peak_rate,
    "new_user_retention": users.new_user_retention,
    "purchase_funnel": users.purchase_funnel,
    "household_groups": users.household_groups,
    "rolling_active_users": users.rolling_active_users,
    "new_user_flag_audit": users.new_user_flag_audit,
    "ip_province_suggest": locations.ip_province_suggest,
    "traffic_with_measure": traffic.traffic_with_measure,
    "traffic_level_shifts": traffic.traffic_level_shifts,
    "silent_client_alerts": users.silent_client_alerts,
    "browse_conversion": users.browse_conversion,
    "quarantine_reasons": quality.quarantine_reasons,
    "json_event_ingest": app.json_event_ingest,
    "filter_event_type": app.filter_event_type,
    "filter_non_empty": app.filter_non_empty,
    "lookup_enrich": app.lookup_enrich_job,
    "lookup_enrich_async": app.lookup_enrich_async_job,
    "launches_by_new_user": app.launches_by_new_user,
    "launches_by_os": app.launches_by_os,
    "launches_by_province": app.launches_by_province,
    "launches_by_province_async": app.launches_by_province_async,
    "province_count_trace": app.province_count_trace,
    "distinct_users_by_province": app.distinct_users_by_province,
    "approx_distinct_users_by_province": app.approx_distinct_users_by_province,
    "daily_active_users": app.daily_active_users,
    "hourly_launches_by_province": app.hourly_launches_by_province,
    "ip_lookup_misses": app.ip_lookup_misses,
    "new_user_share_by_os_daily": app.new_user_share_by_os_daily,
    "user_sessions": app.user_sessions,
    "app_event_dedup": app.app_event_dedup_stream,
    "arrival_lag_quantiles": app.arrival_lag_quantiles,
    "traffic_ingest": traffic.traffic_ingest,
    "traffic_running_sum": traffic.traffic_running_sum,
    "traffic_running_trace": traffic.traffic_running_trace,
    "traffic_totals_db": traffic.traffic_totals_db,
    "traffic_totals_kv": traffic.traffic_totals_kv,
    "filter_threshold": traffic.filter_threshold,
    "partition_by_key": traffic.partition_by_key_job,
    "partition_custom": traffic.partition_custom,
    "traffic_by_site_hour": traffic.traffic_by_site_hour,
    "top_websites": traffic.top_websites,
    "consume_quantiles_by_site": traffic.consume_quantiles_by_site,
    "co_map_record": traffic.co_map_record,
    "tokenize_raw": words.tokenize_raw,
    "tokenize_normalized": words.tokenize_normalized,
    "word_count_batch": words.word_count_batch,
    "word_count_stream": words.word_count_stream,
    "raw_token_count": words.raw_token_count,
    "filter_exclude": words.filter_exclude,
    "top_words": words.top_words,
    "word_count_trace": words.word_count_trace,
    "approx_top_words": words.approx_top_words,
    "co_map_scalar": words.co_map_scalar,
    "stream_union": words.stream_union,
    "text_sink": words.text_sink,
    "measure_ingest": measures.measure_ingest,
    "window_all_sum": measures.window_all_sum,
    "window_keyed_sum": measures.window_keyed_sum,
    "window_keyed_reduce": measures.window_keyed_reduce,
    "window_process_max": measures.window_process_max,
    "timed_ingest": timed.timed_ingest,
    "watermark_assign": timed.watermark_assign,
    "event_window_sum": timed.event_window_sum,
    "event_window_report": timed.event_window_report,
    "late_side_output": timed.late_side_output,
    "event_window_sum_native": timed.event_window_sum_native,
    "sliding_window_sum": timed.sliding_window_sum,
    "session_window_sum": timed.session_window_sum,
    "late_rate_by_key": timed.late_rate_by_key,
    "project_map": pairs.project_map,
    "stateful_block_average": pairs.stateful_block_average,
    "ingest_reject_summary": quality.ingest_reject_summary,
    "launches_by_channel_version": app.launches_by_channel_version,
    "late_rows_by_window": timed.late_rows_by_window,
    "rejected_lines": quality.rejected_lines,
    "measure_window_monitor": measures.measure_window_monitor,
    "window_report_corrections": timed.window_report_corrections,
    "smoothed_measure_trace": timed.smoothed_measure_trace,
    "published_store_audit": audit.published_store_audit,
}
