"""Compare queries with their reference SQL in DuckDB on sample, edge-case, sparse and empty tables."""

from burnish.queries import (
    analytics,
    analytics_sql,
    changes,
    changes_sql,
    deliveries,
    deliveries_sql,
    duplicates,
    duplicates_sql,
    jobs,
    jobs_sql,
    layers,
    layers_sql,
    nested,
    nested_sql,
    quality,
    quality_sql,
    repair,
    repair_sql,
    standardizing,
    standardizing_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql, parametrize_queries

REFERENCE_SQL = {
    jobs.default_cleaning_job: jobs_sql.CLEANED_RECORDS,
    jobs.unvalidated_cleaning_job: jobs_sql.CLEANED_PROFILES,
    jobs.custom_steps_job: jobs_sql.CUSTOM_CLEANED_RECORDS,
    jobs.country_age_summary: jobs_sql.COUNTRY_AGE_SUMMARY,
    jobs.gated_run_outcomes: jobs_sql.RUN_OUTCOMES,
    jobs.run_audit: jobs_sql.STEP_SHAPES,
    jobs.repair_change_log: jobs_sql.REPAIRED_CELLS,
    layers.bronze_core_table: layers_sql.CORE_BRONZE,
    layers.silver_core_table: layers_sql.CORE_SILVER,
    layers.gold_core_table: layers_sql.CORE_GOLD,
    layers.build_to_level: layers_sql.LEVEL_SHAPES,
    layers.build_from_settings: layers_sql.LENIENT_SILVER,
    deliveries.export_csv: deliveries_sql.RECORDS_THROUGH_CSV,
    standardizing.clean_control_characters: standardizing_sql.TEXT_WITHOUT_CONTROLS,
    standardizing.standardize_null_tokens: standardizing_sql.TEXT_WITHOUT_NULL_TOKENS,
    standardizing.standardize_identifiers: standardizing_sql.STANDARD_IDENTIFIERS,
    standardizing.standardize_categories: standardizing_sql.CANONICAL_LABELS,
    standardizing.normalize_phones: standardizing_sql.INTERNATIONAL_PHONES,
    standardizing.parse_currency: standardizing_sql.PARSED_REVENUE,
    standardizing.cast_declared_types: standardizing_sql.TYPED_CONTACTS,
    standardizing.parse_signup_dates: standardizing_sql.SIGNUP_DATES,
    standardizing.normalize_time_zones: standardizing_sql.ZONED_SIGNUPS,
    standardizing.tenure_and_age_buckets: standardizing_sql.TENURE_AND_AGE,
    standardizing.ingestion_lineage: standardizing_sql.LINEAGE,
    nested.flatten_struct_column: nested_sql.FLAT_UPDATES,
    repair.drop_sparse_columns: repair_sql.COLUMN_DECISIONS,
    repair.remove_pii_columns: repair_sql.RECORDS_WITHOUT_PII,
    repair.null_out_of_range: repair_sql.MEASURES_IN_RANGE,
    repair.clip_outliers: repair_sql.CLIPPED_MEASURES,
    repair.missingness_flags: repair_sql.MISSINGNESS_FLAGS,
    repair.impute_numeric: repair_sql.IMPUTED_MEASURES,
    repair.impute_text: repair_sql.IMPUTED_TEXT,
    repair.flag_high_value: repair_sql.HIGH_VALUE_PURCHASES,
    duplicates.drop_exact_duplicates: duplicates_sql.DISTINCT_RECORDS,
    duplicates.keep_first_per_key: duplicates_sql.FIRST_PURCHASES,
    duplicates.resolve_key_duplicates: duplicates_sql.MOST_COMPLETE_CONTACTS,
    quality.validation_report: quality_sql.FINDINGS,
    quality.invalid_email_report: quality_sql.INVALID_EMAILS,
    quality.outlier_report: quality_sql.OUTLIER_COLUMNS,
    quality.profile_columns: quality_sql.RECORD_PROFILE,
    quality.quarantine_incomplete_rows: quality_sql.RECORD_DESTINATIONS,
    quality.replay_quarantine: quality_sql.REPLAYED_RECORDS,
    quality.data_quality_scores: quality_sql.QUALITY_SCORES,
    quality.source_quality_scorecard: quality_sql.SOURCE_SCORECARD,
    quality.unmapped_labels: quality_sql.UNMAPPED_LABELS,
    quality.compare_sources: quality_sql.SOURCE_COMPARISON,
    analytics.customer_lifetime_value: analytics_sql.LIFETIME_VALUE,
    analytics.rfm_scores: analytics_sql.RFM_SCORES,
    analytics.customer_segments: analytics_sql.SEGMENTS,
    analytics.segment_migration: analytics_sql.SEGMENT_TRANSITIONS,
    analytics.period_aggregates: analytics_sql.PERIOD_TOTALS,
    analytics.dimension_keys: analytics_sql.PURCHASE_FACTS,
    analytics.cohort_features: analytics_sql.COHORT_FEATURES,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    changes.merge_customer_updates: changes_sql.MERGED_CUSTOMERS,
    changes.customer_history: changes_sql.CUSTOMER_VERSIONS,
    changes.point_in_time_purchases: changes_sql.PURCHASES_AS_OF_SALE,
    changes.refresh_period_aggregates: changes_sql.REFRESHED_MONTHS,
    streams.stream_quarantine: streams_sql.ROUTED_RECORDS_SQL,
    streams.stream_deduplicate: streams_sql.UNIQUE_PURCHASES_SQL,
    streams.stream_frozen_repair: streams_sql.REPAIRED_UPDATES_SQL,
    streams.stream_most_complete_contact: streams_sql.MOST_COMPLETE_CONTACTS_SQL,
    streams.stream_daily_aggregates: streams_sql.DAILY_TOTALS_SQL,
    streams.stream_customer_upsert: changes_sql.LATEST_UPDATES,
    streams.stream_lifetime_value: streams_sql.CUSTOMER_TOTALS_SQL,
    streams.stream_quality_monitor: streams_sql.MISSING_RATES_SQL,
}


@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])
