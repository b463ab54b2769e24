"""Reference SQL by job name, for jobs whose result can be stated exactly in SQL."""

from sparkmarts.plans import attendance_sql as a
from sparkmarts.plans import fraud_sql as f
from sparkmarts.plans import passengers_sql as p
from sparkmarts.plans import postings_sql as j
from sparkmarts.plans import retail_sql as r

ORACLE_SQL: dict[str, str] = {
    "parse_json_events": f.PARSE_JSON_EVENTS_SQL,
    "event_time_columns": f.EVENT_TIME_COLUMNS_SQL,
    "bronze_bad_messages": f.BRONZE_BAD_MESSAGES_SQL,
    "lookup_enrich": f.LOOKUP_ENRICH_SQL,
    "fraud_rule_flags": f.FRAUD_RULE_FLAGS_SQL,
    "alert_filter": f.ALERT_FILTER_SQL,
    "alert_reason": f.ALERT_REASON_SQL,
    "alert_severity": f.ALERT_SEVERITY_SQL,
    "alert_identity": f.ALERT_IDENTITY_SQL,
    "risk_signals": f.RISK_SIGNALS_SQL,
    "baseline_risk_score": f.BASELINE_RISK_SCORE_SQL,
    "velocity_check": f.VELOCITY_CHECK_SQL,
    "velocity_check_stream": f.VELOCITY_CHECK_STREAM_SQL,
    "feed_counters": f.FEED_COUNTERS_SQL,
    "feed_counters_stream": f.FEED_COUNTERS_SQL,
    "fraud_rule_quality": f.FRAUD_RULE_QUALITY_SQL,
    "ml_metrics": f.ML_METRICS_SQL,
    "fraud_gold_daily_refresh": f.DAILY_SUMMARY_SQL,
    "gold_late_date_merge": f.DAILY_SUMMARY_SQL,
    "fraud_customer_mart_build": f.CUSTOMER_FRAUD_MART_SQL,
    "payment_replay_dedup": f.REPLAY_DEDUP_SQL,
    "conform_schema": r.CONFORM_SCHEMA_SQL,
    "line_total": r.LINE_TOTAL_SQL,
    "retail_daily_sales": r.DAILY_SALES_SQL,
    "retail_medallion_build": r.DAILY_SALES_SQL,
    "retail_kpis": r.KPIS_SQL,
    "retail_sales_trend": r.SALES_TREND_SQL,
    "retail_store_sales": r.STORE_SALES_SQL,
    "retail_category_share": r.CATEGORY_SHARE_SQL,
    "retail_best_sellers": r.BEST_SELLERS_SQL,
    "check_unique_key": r.UNIQUE_KEY_SQL,
    "check_foreign_key": r.FOREIGN_KEY_SQL,
    "parse_clock_time": a.PARSE_CLOCK_TIME_SQL,
    "working_hours": a.WORKING_HOURS_SQL,
    "attendance_flags": a.ATTENDANCE_FLAGS_SQL,
    "attendance_kpis": a.ATTENDANCE_KPIS_SQL,
    "drop_incomplete": a.DROP_INCOMPLETE_SQL,
    "check_not_null": a.CHECK_NOT_NULL_SQL,
    "check_time_order": a.CHECK_TIME_ORDER_SQL,
    "impute_median": p.IMPUTE_MEDIAN_SQL,
    "impute_mode": p.IMPUTE_MODE_SQL,
    "encode_categories": p.ENCODE_CATEGORIES_SQL,
    "drop_columns": p.DROP_COLUMNS_SQL,
    "passenger_cleaning_etl": p.PASSENGER_CLEANING_SQL,
    "flatten_api_results": j.FLATTEN_API_RESULTS_SQL,
    "latest_snapshot_postings": j.LATEST_SNAPSHOT_POSTINGS_SQL,
    "filter_keywords": j.FILTER_KEYWORDS_SQL,
    "clean_text": j.CLEAN_TEXT_SQL,
    "dedup_keep_first": j.DEDUP_KEEP_FIRST_SQL,
    "classify_seniority": j.CLASSIFY_SENIORITY_SQL,
    "classify_role": j.CLASSIFY_ROLE_SQL,
    "extract_skills": j.EXTRACT_SKILLS_SQL,
    "job_search_union": j.JOB_SEARCH_UNION_SQL,
    "job_postings_etl": j.JOB_POSTINGS_ETL_SQL,
    "job_postings_backfill": j.JOB_POSTINGS_BACKFILL_SQL,
    "jobs_skill_demand": j.JOBS_SKILL_DEMAND_SQL,
    "jobs_role_distribution": j.JOBS_ROLE_DISTRIBUTION_SQL,
    "jobs_seniority_trend": j.JOBS_SENIORITY_TREND_SQL,
    "jobs_company_hiring": j.JOBS_COMPANY_HIRING_SQL,
    "payment_offset_gaps": f.OFFSET_GAPS_SQL,
    "fraud_layer_reconciliation": f.LAYER_RECONCILIATION_SQL,
    "retail_customer_segments": r.CUSTOMER_SEGMENTS_SQL,
    "attendance_quarantine_load": a.QUARANTINE_LOAD_SQL,
    "attendance_csv_ingest": a.CSV_INGEST_SQL,
    "passenger_csv_ingest": p.CSV_INGEST_SQL,
    "job_snapshot_landing": j.SNAPSHOT_LANDING_SQL,
    "job_posting_lifetimes": j.POSTING_LIFETIMES_SQL,
    "retail_customer_quality": r.CUSTOMER_QUALITY_SQL,
    "retail_customer_json_ingest": r.CUSTOMER_JSON_SQL,
    "payment_topic_lag": f.TOPIC_LAG_SQL,
    "payment_schema_drift": f.SCHEMA_DRIFT_SQL,
}
